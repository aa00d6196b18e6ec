"""The tweet archive: raw lines turned into one clean, typed tweet table stored by day.

Every line gets exactly one outcome. Tweets that pass go to the archive, unusable lines to
a quarantine table with their reason, and a small table counts the lines per outcome. All
three belong to one numbered version, which counts once its last table is complete; a run
that stops halfway leaves the version before it in use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.functions.dates import utc_date
from crowdscore.operators.decode import classify_lines
from crowdscore.operators.records import deleted_id, record_columns
from crowdscore.session import list_folders, new_work_folder, path_exists

# What can become of a line; the first that applies does.
OUTCOMES = ("rejected", "no_id", "repeated", "deleted", "undated", "stored")

TWEET_COLUMNS = ("id_str", "day", "line_id", "created", "user_id", "lang", "text", "hashtags", "retweet_of")


@dataclass(frozen=True)
class TweetArchive:
    """One complete version of the archive."""

    spark: SparkSession
    path: str

    def tweets(self) -> DataFrame:
        """One row per tweet id, partitioned by the UTC day it was written on."""
        return self.spark.read.parquet(f"{self.path}/tweets").select(*TWEET_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Unusable lines, unchanged: line_id, source_file, reason, value."""
        return self.spark.read.parquet(f"{self.path}/quarantine")

    def outcomes(self) -> DataFrame:
        """Lines per outcome, zeros included."""
        return self.spark.read.parquet(f"{self.path}/outcomes").select("outcome", "lines")


def newest_archive(spark: SparkSession, folder: str) -> TweetArchive | None:
    """The newest complete version under folder, if there is one."""
    done = [v for v in list_folders(spark, folder) if path_exists(spark, f"{v}/outcomes/_SUCCESS")]
    return TweetArchive(spark, done[-1]) if done else None


def _fingerprint(lines: DataFrame) -> str:
    """Tells one set of lines from another, whatever their order."""
    row = F.xxhash64("line_id", "source_file", "received_at", "value")
    return "-".join(str(x) for x in lines.agg(F.count("*"), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).first())


def _decoded(lines: DataFrame) -> DataFrame:
    """Each line decoded once: what is needed of tweets, of delete notices and of rejected lines."""
    c = classify_lines(lines, "source_file", "received_at", "value")
    usable = F.col("reason").isin("ok", "bad_date")
    return c.select(
        "line_id", "source_file", "received_at", "reason", usable.alias("usable"), "created", "text", *record_columns(),
        deleted_id().alias("deletes"), F.when(~usable, F.col("value")).alias("value"),
    )


def _chosen_lines(decoded: DataFrame) -> DataFrame:
    """The line that stands for each tweet id (earliest received, then smallest line_id), and whether the tweet was deleted."""
    tweet = F.when(F.col("usable"), F.col("id_str"))
    named = decoded.select("received_at", "line_id", F.posexplode(F.array(tweet, "deletes")).alias("is_notice", "id"))
    line = F.when(F.col("is_notice") == 0, F.struct("received_at", "line_id"))
    per_id = named.where("id is not null").groupBy("id").agg(F.min(line).alias("first"), F.max("is_notice").alias("notices"))
    return per_id.where("first is not null").select("first.line_id", (F.col("notices") == 1).alias("deleted"))


def _with_outcome(decoded: DataFrame, chosen: DataFrame) -> DataFrame:
    outcome = (
        F.when(~F.col("usable"), "rejected")
        .when(F.col("id_str").isNull(), "no_id")
        .when(F.col("deleted").isNull(), "repeated")
        .when(F.col("deleted"), "deleted")
        .when(F.col("created").isNull(), "undated")
        .otherwise("stored")
    )
    return decoded.join(chosen, "line_id", "left").withColumn("outcome", outcome)


def build_tweet_archive(lines: DataFrame, folder: str) -> TweetArchive:
    """Archive lines (line_id, source_file, received_at, value) under folder and return the version that holds them.

    Per tweet id the earliest received line counts; tweets named by a delete notice, wherever
    it arrived, and tweets without a readable date are left out. The lines are parsed once.
    Running again over the same lines writes nothing; other lines make the next version.
    """
    spark = lines.sparkSession
    fingerprint = _fingerprint(lines)
    newest = newest_archive(spark, folder)
    if newest is not None and not spark.read.parquet(f"{newest.path}/outcomes").where(F.col("input") != fingerprint).count():
        return newest
    work = new_work_folder(spark, "decoded-lines")
    _decoded(lines).write.parquet(work)
    decoded = spark.read.parquet(work)
    path = f"{folder.rstrip('/')}/v-{len(list_folders(spark, folder)) + 1:06d}"
    decoded.where("not usable").select("line_id", "source_file", "reason", "value").write.parquet(f"{path}/quarantine")
    chosen = _chosen_lines(decoded)
    tweets = _with_outcome(decoded, chosen).where("outcome = 'stored'").withColumn("day", utc_date(F.col("created")))
    # Balanced by day, so that a day has few files and a big day is split over tasks.
    tweets.select(*TWEET_COLUMNS).hint("rebalance", "day").write.partitionBy("day").parquet(f"{path}/tweets")
    counts = _with_outcome(decoded, chosen).groupBy("outcome").agg(F.count("*").alias("lines"))
    every = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    report = every.join(counts, "outcome", "left").select("outcome", F.coalesce("lines", F.lit(0)).alias("lines"), F.lit(fingerprint).alias("input"))
    report.coalesce(1).write.parquet(f"{path}/outcomes")
    return TweetArchive(spark, path)
