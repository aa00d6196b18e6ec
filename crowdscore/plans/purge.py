"""Votes stored batch by batch, from which tweets vanish when their authors delete them.

The folder holds `tweets` (every tweet id once, with its text and vote if it is a goal tweet)
and `notices` (deleted ids), both by batch, and `scorers`, the winner of every bucket. A
notice erases its tweet from whichever batch stored it and bars it from later ones. Only
the batches that lose a goal tweet are rewritten, and of those only the goal tweets: of other
tweets nothing is stored but the id, which a notice has to keep anyway.

A batch's goal tweets are rewritten beside the old ones, as its other copy, and the old copy is
cleared once all are written. `touched` keeps what a batch found stored of the ids it names, so
a merge that was interrupted is finished by merging the same batch again, with the same tables.
A batch counts as merged once its mark under `merged` is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.functions.json import string_member
from crowdscore.functions.patterns import MIN_VOTES, SENTINEL
from crowdscore.operators.attribute import BUCKET, elect
from crowdscore.operators.decode import classify_lines
from crowdscore.operators.records import dedupe_tweets_by_id, deleted_id
from crowdscore.operators.row_votes import tweet_votes
from crowdscore.session import create_file, path_exists

_TWEETS = "id_str string, line_id bigint, bucket_key string, bucket_start timestamp, text string, player string, goal boolean, copy int"


def decode_batch(lines: DataFrame, roster: DataFrame, *keep: str) -> DataFrame:
    """What a batch's lines say: tweets with an id and their votes, and deleted ids.

    Texts are kept of goal tweets only. Lines that are neither are left out.
    """
    c = classify_lines(lines, "received_at", *keep)
    ids = F.struct(F.when(F.col("text").isNotNull(), string_member(F.col("doc"), "$.id_str")).alias("id_str"), deleted_id().alias("deleted"))
    named = c.select("line_id", "received_at", *keep, "text", "created", F.inline(F.array(ids)))
    voted = tweet_votes(named.where("id_str is not null or deleted is not null"), roster, "line_id", "received_at", *keep, "id_str", "deleted")
    return voted.withColumn("text", F.when(F.col("is_goal"), F.col("text"))).drop("is_goal")


class PurgedVotes:
    """The stored tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, min_votes: int = MIN_VOTES, sentinel: str = SENTINEL):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.min_votes, self.sentinel = min_votes, sentinel

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], f"{schema}, batch string")
        return self.spark.read.schema(f"{schema}, batch string").parquet(path)

    def _stored(self) -> DataFrame:
        return self._read("tweets", _TWEETS).where("id_str is not null")

    def _goal_tweets(self) -> DataFrame:
        return self._stored().where("goal")

    def tweets(self) -> DataFrame:
        """Every stored tweet id once; text, bucket and player of goal tweets."""
        others = self._stored().where("not goal").join(self.notices().select("id_str"), "id_str", "left_anti")
        return self._goal_tweets().unionByName(others).drop("goal", "copy")

    def notices(self) -> DataFrame:
        """The ids of deleted tweets."""
        return self._read("notices", "id_str string")

    def scorers(self) -> DataFrame:
        """The scorer of every bucket with a vote left: bucket_key, bucket_start, scorer, votes."""
        return self.spark.read.parquet(f"{self.folder}/scorers")

    def merge(self, batch: str, rows: DataFrame) -> bool:
        """Merge a batch from decode_batch; False, and nothing changes, if it was merged before.

        Batches come in the order in which their lines were received. batch names a folder.
        """
        if self._marked("merged", batch):
            return False
        deleted = rows.where("deleted is not null").select(F.col("deleted").alias("id_str")).distinct()
        deleted.write.mode("overwrite").parquet(f"{self.folder}/notices/batch={batch}")

        touched = self._touched(batch, rows)
        known = touched.select("id_str").union(self.notices().select("id_str"))
        new = dedupe_tweets_by_id(rows, "bucket_key", "bucket_start", "text", "player").join(known, "id_str", "left_anti")
        goal = F.col("text").isNotNull()
        only_goals = [F.when(goal, F.col(c)).alias(c) for c in ("line_id", "bucket_key", "bucket_start", "text", "player")]
        self._write_parts(new.select("id_str", *only_goals, goal.alias("goal"), F.lit(batch).alias("batch"), F.lit(0).alias("copy")))

        self._erase(batch, touched)
        votes = self._goal_tweets().where("player is not null")
        elect(votes, self.min_votes, self.sentinel, BUCKET).write.mode("overwrite").parquet(f"{self.folder}/scorers")
        self._mark("merged", batch)
        return True

    def _marked(self, step: str, batch: str) -> bool:
        return path_exists(self.spark, f"{self.folder}/{step}/batch={batch}/_SUCCESS")

    def _mark(self, step: str, batch: str) -> None:
        create_file(self.spark, f"{self.folder}/{step}/batch={batch}/_SUCCESS")

    def _touched(self, batch: str, rows: DataFrame) -> DataFrame:
        """The tweets stored by earlier batches that a batch names, from one pass over all stored ids.

        id_str, whether the batch deletes it (is_notice 1), and the batch and copy that hold it.
        """
        path = f"{self.folder}/touched/batch={batch}"
        if not self._marked("touched", batch):
            named = rows.select(F.posexplode(F.array("id_str", "deleted")).alias("is_notice", "id_str")).where("id_str is not null")
            stored = self._stored().where(F.col("batch") != batch).select("id_str", "goal", F.col("batch").alias("held_in"), "copy")
            # A batch names few ids next to all that are stored, so its side is hashed and the other not sorted.
            ids = named.groupBy("id_str").agg(F.max("is_notice").alias("is_notice"))
            found = stored.join(ids.hint("shuffle_hash"), "id_str")
            found.write.mode("overwrite").parquet(path)
        return self.spark.read.schema("id_str string, goal boolean, held_in string, copy int, is_notice int").parquet(path)

    def _erase(self, batch: str, touched: DataFrame) -> None:
        """Rewrite the goal tweets of the batches that hold one deleted by this batch, without it."""
        deleted = touched.where("goal and is_notice = 1")
        # One row per batch reaches the driver, which lets the scan skip all others.
        parts = deleted.select("held_in", "copy").distinct().collect()
        if not parts:
            return
        if not self._marked("rewritten", batch):
            held = [(F.col("copy") == c) & F.col("batch").isin([p.held_in for p in parts if p.copy == c]) for c in (0, 1)]
            left = self._goal_tweets().where(held[0] | held[1]).join(deleted.select("id_str"), "id_str", "left_anti")
            self._write_parts(left.withColumn("copy", 1 - F.col("copy")).hint("rebalance", "batch"))
            self._mark("rewritten", batch)
        # A blank row takes the place of each old copy.
        blank = self.spark.createDataFrame([(None, True, *p) for p in parts], "id_str string, goal boolean, batch string, copy int")
        self._write_parts(blank.coalesce(1))

    def _write_parts(self, rows: DataFrame) -> None:
        """Write stored tweets, replacing those of the same batches, kind and copy."""
        parts = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("goal", "batch", "copy")
        parts.parquet(f"{self.folder}/tweets")
