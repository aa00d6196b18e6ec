"""What the learned text operators share: which rows they may learn from, and how much text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crowdscore.llm.tables import keep

# Most bytes of text that reach the driver to learn from, and of one document among them.
# Longer documents are scored like all others, but not learned from.
TRAINING_BYTES = 1 << 26
LONGEST_TEXT = 1 << 20


def held_out(doc_id: Column) -> Column:
    """Whether a row is set aside for testing: one in five, by a checksum of its id. Rows without an id are."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(True))


def within_bytes(sample: DataFrame, limit: int = TRAINING_BYTES, *per: str, longest: int = LONGEST_TEXT) -> DataFrame:
    """The rows of a bounded sample (doc_id, text, ...) whose texts add up to at most `limit` bytes.

    They are taken in the order of a hash, the same on every run; with `per`, the limit holds
    for each value of those columns. Documents of more than `longest` bytes are left out.
    """
    sample = keep(sample, "sample")
    sizes = sample.groupBy("doc_id", *per).agg(F.sum(F.octet_length("text")).alias("size")).where(F.col("size") <= longest)
    # Only ids and sizes of the sample's rows go through the window.
    order = Window.partitionBy(*per).orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = sizes.withColumn("total", F.sum("size").over(order)).where(F.col("total") <= limit).select("doc_id", *per)
    return sample.join(F.broadcast(ids), ["doc_id", *per], "left_semi")
