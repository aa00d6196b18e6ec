"""Mixing sources to target weights with equal-token blocks, by Sainte-Laguë apportionment.

The mix is cut into blocks of equally many words. Blocks go to sources one by one, always
to the source with the highest quotient target / (2 * blocks so far + 1), which gives
whole numbers that follow the targets without favouring large or small sources. Each
source's blocks are dealt to its shards the same way. Within a shard the documents stand
in a seeded order, and its quota is taken from the front, going round again for repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crowdscore.llm.tables import keep, table

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
BLOCK_WORDS = 16
SHARDS = 16
# Documents of a shard are numbered in this many lanes at once.
LANES = 256


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds `target` to a table of source and source_size.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and share the sum of
    all sizes. No target exceeds three times its source's size; what is over goes to the
    others by weight. With sources ordered by how soon they fill up, the common level of
    target per weight is the highest one that any number of filled sources leaves.
    """
    all_rows = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weighed = sizes.withColumn("weight", F.pmod(place - 1, F.lit(3)) + 1).withColumn("cap", F.col("source_size") * MAX_REPEATS)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    filled = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(all_rows)
    return (
        weighed.withColumn("level", (total - filled) / open_weight)
        .withColumn("level", F.max("level").over(all_rows))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def apportion(units: DataFrame, group: list[str], unit: list[str]) -> DataFrame:
    """Adds `seats` to units: the group's `seats_in_all` dealt by `votes` after Sainte-Laguë.

    The divisor that fits lies so close to votes per seat that all but about two seats per
    unit are known beforehand. Only the open ones are ranked by quotient.
    """
    whole = Window.partitionBy(*group)
    share = lambda seats: F.floor(F.col("votes") * F.greatest(seats, F.lit(0.0)) / F.col("all_votes") + 0.5)
    bounds = (
        units.where("votes > 0")
        .withColumn("all_votes", F.sum("votes").over(whole))
        .withColumn("n", F.count("*").over(whole))
        .withColumn("sure", share(F.col("seats_in_all") - F.col("n") / 2 - 1))
        .withColumn("most", share(F.col("seats_in_all") + F.col("n") / 2 + 1))
        .withColumn("open", F.col("seats_in_all") - F.sum("sure").over(whole))
    )
    ranked = bounds.where("most > sure").select(
        *group, *unit, "open", "votes", F.explode(F.sequence("sure", F.col("most") - 1)).alias("k")
    ).withColumn("rank", F.row_number().over(whole.orderBy(F.desc(F.col("votes") / (2 * F.col("k") + 1)), *unit)))
    won = ranked.where("rank <= open").groupBy(*group, *unit).agg(F.count("*").alias("won"))
    return (
        bounds.join(won, [*group, *unit], "left")
        .withColumn("seats", F.col("sure") + F.coalesce("won", F.lit(0)))
        .drop("all_votes", "n", "sure", "most", "open", "won", "votes", "seats_in_all")
    )


def mix(docs: DataFrame, columns: list[str], seed: int = 0) -> DataFrame:
    """What the mix takes of every document: struct `row` of the given columns, size, source_size, target, taken.

    `taken` counts words with repeats: whole passes over the document, plus its front part
    where a quota ends inside it. It never exceeds three times the size. Null texts have no
    words; a null source is a source of its own. Reruns agree.
    """
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = keep(
        docs.select(
            F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"),
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key"),
            F.col("source").cast("string").alias("source"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", crc).alias("draw"),
        )
        .withColumn("shard", F.pmod("draw", F.lit(SHARDS)))
        .withColumn("lane", F.pmod(F.shiftright("draw", 20), F.lit(LANES))),
        "mix",
    )
    lanes = keep(rows.groupBy("key", "source", "shard", "lane").agg(F.sum("size").alias("words")), "lanes")
    sources = keep(source_targets(lanes.groupBy("source").agg(F.sum("words").alias("source_size"))), "sources").withColumn(
        "key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    blocks = sources.select("key", F.lit(0).alias("all"), F.col("target").alias("votes")).withColumn(
        "seats_in_all", F.round(F.sum("votes").over(Window.partitionBy("all")) / BLOCK_WORDS).cast("long")
    )
    per_source = apportion(blocks, ["all"], ["key"]).select("key", F.col("seats").alias("seats_in_all"))
    shards = lanes.groupBy("key", "shard").agg(F.sum("words").alias("votes"))
    quotas = apportion(shards.join(per_source, "key"), ["key"], ["shard"]).withColumn("quota", F.col("seats") * BLOCK_WORDS)
    ahead = Window.partitionBy("key", "shard").orderBy("lane")
    lines = keep(
        lanes.withColumn("ahead", F.sum("words").over(ahead) - F.col("words"))
        .withColumn("line", F.sum("words").over(Window.partitionBy("key", "shard")))
        .join(quotas.select("key", "shard", "quota"), ["key", "shard"], "left")
        .join(sources.select("key", "source_size", "target"), "key")
        .select(
            "key", "shard", "lane", "ahead", "line", "source_size", "target",
            F.least(F.coalesce("quota", F.lit(0)), F.col("line") * MAX_REPEATS).alias("quota"),
        ),
        "lines",
    )
    order = Window.partitionBy("key", "shard", "lane").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("ahead") + F.col("upto") - F.col("size")
    passes = F.when(F.col("line") > 0, F.floor(F.col("quota") / F.col("line"))).otherwise(0)
    left = F.col("quota") - passes * F.col("line")
    return (
        rows.withColumn("upto", F.sum("size").over(order))
        .join(lines, ["key", "shard", "lane"])
        .select(
            "row", "draw", "size", "source_size", "target",
            (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", left - start))).cast("long").alias("taken"),
        )
    )


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of docs: documents left out, kept or repeated up to three times.

    Documents stay whole: one that a quota's end cuts is taken with the chance of its part
    before the cut, decided by its seeded hash. Documents without words are left out.
    """
    chance = F.pmod(F.shiftrightunsigned("draw", 8), F.lit(1 << 20)) / (1 << 20)
    return (
        mix(docs, docs.columns, seed)
        .where("taken > 0")
        .withColumn("copies", F.floor(F.col("taken") / F.col("size") + chance).cast("int"))
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
        .select("row.*")
    )


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each of the folder's documents."""
    return mix(table(spark, folder, "documents"), ["doc_id"]).select("row.doc_id", "size", "source_size", "target", "taken")
