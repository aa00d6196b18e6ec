"""Goal tweets stored by UTC day: a rerun replaces only the days it covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.dates import utc_date


def write_goal_tweets_by_day(goal_tweets: DataFrame, path: str) -> None:
    """Write goal tweets partitioned by day, overwriting only the day partitions present in the input."""
    out = goal_tweets.select("line_id", "bucket_key", "bucket_start", "text", utc_date(F.col("bucket_start")).alias("day"))
    # Balanced by day, so that few files are written per day and a big day is split over tasks.
    out.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def quarantine_and_detect(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write every unusable line with its reason to a quarantine table and return the goal
    tweets of the usable ones. The lines are decoded for each: storing the decoded corpus costs more."""
    from crowdscore.operators.decode import classify_lines
    from crowdscore.operators.detect import detect_from_tweets

    classified = classify_lines(lines, "source_file", "value")
    classified.where(F.col("reason") != "ok").select("line_id", "source_file", "reason", "value").write.mode(
        "errorifexists"
    ).parquet(quarantine_path)
    return detect_from_tweets(classified.where(F.col("reason") == "ok"))
