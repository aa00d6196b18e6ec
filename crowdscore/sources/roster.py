"""Rosters: ordered player records read from a roster text, and their name aliases.

Record order is the match priority: an earlier record owns a shared surname.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdscore.functions.text import first_token, normalize

RECORD_BREAK = "\r\n|\r|\n"

# Priority of a surname match over a first-name match: surnames rank below 2^32.
TIER_STEP = 1 << 32


class RosterNotFound(ValueError):
    """Raised when the asked-for roster does not exist."""


def _clean(field: Column) -> Column:
    """Trim surrounding white space and reduce inner runs of spaces to one."""
    return F.regexp_replace(F.regexp_replace(field, r"\A\s+|\s+\z", ""), " {2,}", " ")


def roster_records(contents: DataFrame) -> DataFrame:
    """Split roster texts (roster_id, content) into all records, blank ones included.

    line_no counts records from 1; a final line ending does not start a record.
    """
    parts = contents.select(
        "roster_id",
        F.posexplode(F.split(F.col("content"), RECORD_BREAK)).alias("idx", "record"),
        F.size(F.split(F.col("content"), RECORD_BREAK)).alias("n"),
    )
    parts = parts.where(~((F.col("idx") == F.col("n") - 1) & (F.col("record") == "")))
    return parts.select(
        "roster_id", (F.col("idx") + 1).cast("int").alias("line_no"), "record"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Non-blank records numbered from 1 in file order and split into fields."""
    kept = records.where(~F.col("record").rlike(r"\A\s*\z"))
    w = Window.partitionBy("roster_id").orderBy("line_no")
    fields = F.split(F.col("record"), ";")
    return kept.select(
        "roster_id",
        F.row_number().over(w).cast("int").alias("pos"),
        _clean(fields.getItem(0)).alias("player"),
        _clean(F.try_element_at(fields, F.lit(2))).alias("country"),
        _clean(F.try_element_at(fields, F.lit(3))).alias("position"),
    )


def load_roster(roster_files: DataFrame, roster_id: int = 1) -> DataFrame:
    """Ordered player records of one roster of a roster table; a missing roster is an error.

    The roster table is small and of fixed size; the existence check reads only it.
    """
    chosen = roster_files.where(F.col("roster_id") == F.lit(roster_id)).select(
        F.col("roster_id").cast("bigint"), "content"
    )
    if chosen.limit(1).count() == 0:
        raise RosterNotFound(f"roster {roster_id} does not exist")
    return parse_records(roster_records(chosen))


def load_roster_file(spark: SparkSession, path: str, roster_id: int = 1) -> DataFrame:
    """Ordered player records of a roster file with CR, LF or CRLF line endings.

    A missing file raises (Spark reports the path as not found).
    """
    content = spark.read.text(path, wholetext=True).select(
        F.lit(roster_id).cast("bigint").alias("roster_id"), F.col("value").alias("content")
    )
    return parse_records(roster_records(content))


def roster_name_parts(roster: DataFrame, pairs=None, *keep: str) -> DataFrame:
    """Display name, surname (last token) and first name (first of two or more tokens).

    Aliases are lower-cased and folded like tweet text; punctuation stays inside a token.
    """
    toks = F.split(F.col("player"), " ")
    fold = (lambda c: normalize(c)) if pairs is None else (lambda c: normalize(c, pairs))
    return roster.select(
        "pos",
        F.array_join(toks, " ").alias("display"),
        fold(F.element_at(toks, -1)).alias("surname"),
        F.when(F.size(toks) >= 2, fold(toks.getItem(0))).alias("first_name"),
        *keep,
    )


def roster_aliases(roster: DataFrame, pairs=None, *keep: str) -> DataFrame:
    """One row per record and tier with its alias, join key and match priority.

    priority orders all surname matches before all first-name matches, then by
    roster position; key is the alias's first word token, the equi-join key
    against tweet tokens. Empty aliases cannot be searched for and are left out.
    """
    parts = roster_name_parts(roster, pairs, *keep)

    def tier(name, alias, priority):
        return F.struct(F.lit(name).alias("tier"), F.col(alias).alias("alias"), priority.cast("bigint").alias("priority"))

    tiers = F.array(tier("surname", "surname", F.col("pos")), tier("first_name", "first_name", F.lit(TIER_STEP) + F.col("pos")))
    both = parts.select("pos", "display", *keep, F.inline(tiers)).where(F.col("alias") != "")
    return both.select(
        "*",
        first_token(F.col("alias")).alias("key"),
        (first_token(F.col("alias")) == F.col("alias")).alias("single_token"),
    ).where(F.col("key") != "")
