"""Exact duplicate documents by content-defined chunk recipes.

Each text is cut where its own characters say so, each distinct chunk gets an identifier,
and a document becomes its ordered list of identifiers. Equal lists are equal texts.
A chunk travels once per distinct content to verify the identifiers; after that only
lists of numbers are grouped and joined, however long the documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.llm.tables import keep, table

# A chunk ends behind the first of these two-letter word ends after 512 characters, or at 4096.
CHUNK = r"(?s).{512,4095}?(?<=[aeiou][nrst] )|.{1,4096}"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null reads as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined, they give the text back."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _identifier(chunk: Column, hashes: int, bits: int) -> Column:
    """An identifier of `hashes` independent numbers of `bits` bits."""
    return F.array(*(F.shiftrightunsigned(F.xxhash64(F.lit(i), chunk), 64 - bits) for i in range(hashes)))


def recipes(docs: DataFrame, hashes: int = 2, bits: int = 64) -> DataFrame:
    """doc_id, recipe and text_sha256 of every row, equal recipes meaning equal normalised texts.

    All distinct chunks are compared under their identifiers. Should two ever share one,
    identifiers get another hash and the table is made again.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    pieces = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
    shared = (
        pieces.groupBy(_identifier(F.col("chunk"), hashes, bits).alias("id")).agg(F.count("*").alias("n")).where("n > 1")
    )
    if not shared.isEmpty():
        return recipes(docs, hashes + 1, bits)
    return keep(
        texts.select(
            "doc_id",
            F.flatten(F.transform(chunks(F.col("text")), lambda c: _identifier(c, hashes, bits))).alias("recipe"),
            F.sha2(F.col("text"), 256).alias("text_sha256"),
        ),
        "recipes",
    )


def exact_duplicates(docs: DataFrame, hashes: int = 2, bits: int = 64) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256, one row per input row.

    Texts are equal when identical after lower-casing A-Z; null equals empty. The largest
    doc_id of a group stays. Repeated rows of that doc_id are all marked kept, as nothing
    tells them apart. In a group without any doc_id, keep_id is null and all rows are kept.
    Other columns are ignored.
    """
    rows = recipes(docs, hashes, bits)
    groups = keep(
        rows.groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "groups",
    )
    return (
        rows.join(groups, "recipe", "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate groups of the folder's documents."""
    return exact_duplicates(table(spark, folder, "documents"))
