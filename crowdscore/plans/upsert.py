"""Stored tables updated batch by batch: vote counts per bucket and player, and saved scorer runs.

Every merge writes a new numbered version folder; a version is complete when its
manifest (the list of merged batches) is committed, and readers use the newest
complete version. Merging is idempotent: a batch already in the manifest is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.functions.patterns import MIN_VOTES, SENTINEL
from crowdscore.operators.attribute import bucket_winner, vote_threshold
from crowdscore.operators.tally import goals_per_player, leaderboard_sort
from crowdscore.session import list_folders, path_exists


class VersionedTable:
    """A table stored as numbered version folders, each with `data` and a `batches` manifest."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._known: tuple[str | None, set[str]] | None = None

    def _complete_versions(self) -> list[str]:
        return [v for v in list_folders(self.spark, self.folder)
                if v.rsplit("/", 1)[-1].startswith("v-") and path_exists(self.spark, f"{v}/batches/_SUCCESS")]

    def latest(self) -> str | None:
        versions = self._complete_versions()
        return versions[-1] if versions else None

    def data(self) -> DataFrame | None:
        v = self.latest()
        return None if v is None else self.spark.read.parquet(f"{v}/data")

    def batches(self) -> set[str]:
        """Batches merged into the newest complete version (re-read only when another writer
        has committed since this object last did)."""
        v = self.latest()
        if self._known is not None and self._known[0] == v:
            return set(self._known[1])
        done = set() if v is None else {r.batch for r in self.spark.read.parquet(f"{v}/batches").collect()}
        self._known = (v, done)
        return set(done)

    def commit(self, data: DataFrame, batches: set[str], derived=None) -> str:
        """Write a new version: its data, then derived tables (name -> function of the
        written data), then the manifest that marks it complete."""
        n = len(list_folders(self.spark, self.folder)) + 1
        path = f"{self.folder}/v-{n:06d}"
        data.write.mode("errorifexists").parquet(f"{path}/data")
        for name, build in (derived or {}).items():
            build(self.spark.read.parquet(f"{path}/data")).write.mode("errorifexists").parquet(f"{path}/{name}")
        manifest = self.spark.createDataFrame([(b,) for b in sorted(batches)], "batch string")
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{path}/batches")
        self._known = (path, set(batches))
        return path


def merge_vote_batch(store: VersionedTable, batch_id: str, batch_votes: DataFrame) -> bool:
    """Add a batch's vote counts (bucket_key, player) into the store; False if it was merged before."""
    done = store.batches()
    if batch_id in done:
        return False
    counts = batch_votes.groupBy("bucket_key", "player").agg(F.count(F.lit(1)).alias("votes"))
    current = store.data()
    rows = counts if current is None else current.unionByName(counts)
    merged = rows.groupBy("bucket_key", "player").agg(F.sum("votes").cast("bigint").alias("votes"))
    store.commit(merged, done | {batch_id}, {"leaderboard": leaderboard_from_counts})
    return True


def published_leaderboard(store: VersionedTable) -> DataFrame | None:
    """The leaderboard rebuilt with the newest complete version of the vote counts."""
    v = store.latest()
    return None if v is None else store.spark.read.parquet(f"{v}/leaderboard").orderBy("rank")


def leaderboard_from_counts(counts: DataFrame, min_votes: int = MIN_VOTES, sentinel: str = SENTINEL) -> DataFrame:
    """The ranked leaderboard from stored vote counts per bucket and player."""
    scorers = vote_threshold(bucket_winner(counts), min_votes, sentinel)
    return leaderboard_sort(goals_per_player(scorers))


def merge_run_batch(store: VersionedTable, batch_id: str, merged: DataFrame) -> bool:
    """Commit a merged scorer table for a run; False if the run had been merged before.

    The merge keeps the newest line per bucket, so a run that arrives again changes
    nothing, and one that arrives in parts is complete after its last part.
    """
    done = store.batches()
    store.commit(merged, done | {batch_id})
    return batch_id not in done
