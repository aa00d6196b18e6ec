"""Turns a folder's documents into a training corpus, one stage after the other.

Each stage gets what the one before it kept, as a table in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdscore.llm.decontaminate import drop_contaminated
from crowdscore.llm.mixing import mix_documents
from crowdscore.llm.near_dedup import drop_near_duplicates
from crowdscore.llm.quality import keep_good
from crowdscore.llm.sharding import shard_documents
from crowdscore.llm.tables import keep, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, table(spark, folder, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents until sources stand in their target proportions."""
    return mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard that each document goes to."""
    return shard_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", no_benchmark),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the sharded corpus."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name)
    return docs
