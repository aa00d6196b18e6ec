"""Streaming jobs over collected lines (line_id, source_file, received_at, value).

* Detection and late-tweet capture are stateless appends to Parquet tables.
* Reject counts and the leaderboard keep running aggregates in Spark's state store
  and publish the complete table after every micro-batch.
* Bucket scorers aggregate in event time: each tweet's vote is picked in its own row,
  votes are counted per bucket and player, and each bucket elects. State holds a row per
  bucket and player, and a watermark of the allowed lateness evicts it. A bucket's row
  is appended once, when the watermark passes it.
* Goal alerts keep a few times per bucket and player and are raised at once, when the
  deciding vote arrives.

Every query writes a checkpoint; a restarted query resumes from it without loss or
duplicates (file sinks and the per-epoch publishing are idempotent per batch id).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crowdscore.functions.dates import bucket_key, bucket_start
from crowdscore.functions.patterns import BUCKET_MINUTES, MIN_VOTES, SENTINEL
from crowdscore.operators.decode import classify_lines, dated_tweets
from crowdscore.functions.text import flatten_newlines, name_search_text
from crowdscore.operators.detect import detect_from_tweets, is_goal_tweet
from crowdscore.operators.records import late_tweets
from crowdscore.operators.row_votes import RowVotes
from crowdscore.operators.tally import leaderboard_sort
from crowdscore.session import at_most_shuffle_partitions, list_folders, path_exists

LINE_SCHEMA = "line_id bigint, source_file string, received_at timestamp, value string"


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Collected-line Parquet files of a folder as a stream, oldest files first.

    With files_per_batch None, a batch takes all files that have arrived.
    """
    stream = spark.readStream.schema(LINE_SCHEMA).option("latestFirst", "false")
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(path)


def _writer(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "append") -> DataStreamWriter:
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")


def _start(spark: SparkSession, writer: DataStreamWriter, output: str | None = None) -> StreamingQuery:
    """Start a query that keeps its state in at most one partition per core.

    State holds counts per bucket and player or less, however many tweets arrive, while every
    partition of it writes files in every batch. A query keeps the number it first started with.
    """
    with at_most_shuffle_partitions(spark, spark.sparkContext.defaultParallelism):
        return writer.start(output)


def start_goal_detection(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append goal tweets (line_id, bucket_key, bucket_start, text) to a Parquet table."""
    goal = detect_from_tweets(dated_tweets(lines)).select("line_id", "bucket_key", "bucket_start", "text")
    return _start(lines.sparkSession, _writer(goal, checkpoint, available_now).format("parquet"), output)


def start_late_tweets(
    lines: DataFrame, output: str, checkpoint: str, delay_seconds: int = 600, available_now: bool = True
) -> StreamingQuery:
    """Append tweets that arrived more than delay_seconds after they were written to a side table."""
    tweets = dated_tweets(lines, "received_at")
    return _start(lines.sparkSession, _writer(late_tweets(tweets, delay_seconds), checkpoint, available_now).format("parquet"), output)


def publish_epochs(output: str):
    """foreachBatch sink writing each batch's complete table to its own epoch folder, once."""

    def publish(df: DataFrame, batch_id: int) -> None:
        path = f"{output.rstrip('/')}/epoch-{batch_id:012d}"
        if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
            return
        # A crash may have left this epoch half written.
        df.write.mode("overwrite").parquet(path)

    return publish


def latest_epoch(spark: SparkSession, output: str) -> DataFrame | None:
    """The newest completely written epoch of a published table."""
    done = [p for p in list_folders(spark, output) if path_exists(spark, f"{p}/_SUCCESS")]
    return spark.read.parquet(done[-1]) if done else None


def start_reject_counts(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running line counts per rejection reason, the complete table published after every batch."""
    counts = classify_lines(lines).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    return _start(lines.sparkSession, _writer(counts, checkpoint, available_now, "complete").foreachBatch(publish_epochs(output)))


def vote_stream(
    lines: DataFrame, roster: DataFrame | RowVotes, event_time: str, delay: str, minutes: int = BUCKET_MINUTES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per voting tweet: bucket_key, bucket_start, player and the kept columns, without any state.

    The watermark on event_time follows every dated tweet, not only goal tweets, so it
    advances with the whole stream. A query that is restarted often can pass the RowVotes of
    its roster, so that the roster is read once.
    """
    tweets = classify_lines(lines, *keep).where(F.col("reason") == "ok")
    dated = tweets.withColumn("bucket_start", bucket_start(F.col("created"), minutes)).withWatermark(event_time, delay)
    rules = roster if isinstance(roster, RowVotes) else RowVotes(roster)
    columns = dict.fromkeys(("bucket_start", event_time, *keep))

    def step(rows: DataFrame, name: str, value: Column) -> DataFrame:
        # Behind a generator, each value is made once and no test of it can be pushed below the watermark.
        return rows.select(*columns, F.inline(F.array(F.struct(value.alias(name)))))

    text = F.col("text")
    flat = step(dated, "text", flatten_newlines(text))
    searched = step(flat, "searched", F.when(is_goal_tweet(text), name_search_text(text))).where("searched is not null")
    found = step(searched, "priority", rules.priority(F.col("searched"))).where("priority is not null")
    # Few tweets vote, so only theirs get the text form of the bucket.
    key = bucket_key(F.col("bucket_start"), minutes).alias("bucket_key")
    return found.select(key, *columns, rules.player(F.col("priority")).alias("player"))


def _alert_rule(min_votes: int, width_ms: int):
    """Raises an alert once, when a player's votes in a bucket reach min_votes."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        now = state.getCurrentWatermarkMs()
        times, raised = state.get if state.exists else ([], False)
        closes = None
        for rows in batches:
            closes = int(rows["start"].iloc[0]) // 1000 + width_ms
            # Only the earliest votes matter, so state stays small however many there are.
            times = sorted([*times, *rows["received"].tolist()])[:min_votes]
        if closes <= now:
            return
        if len(times) == min_votes and not raised:
            yield pd.DataFrame({"bucket_key": [key[0]], "player": [key[1]], "start": [closes * 1000 - width_ms * 1000], "alert": [times[-1]]})
            raised = True
        state.update(([] if raised else times, raised))
        state.setTimeoutTimestamp(closes)

    return update


def goal_alert_stream(
    lines: DataFrame, roster: DataFrame | RowVotes, lateness: str = "7 days", minutes: int = BUCKET_MINUTES, min_votes: int = MIN_VOTES
) -> DataFrame:
    """An alert per bucket and player as soon as min_votes votes have arrived: bucket_key, player, bucket_start, alert_at.

    alert_at is when the deciding vote was received; lines must arrive in the order of
    received_at. A bucket may have alerts for several players, and none is withdrawn. Votes
    for a bucket that ended more than `lateness` before the latest tweet seen are ignored,
    and its state is dropped.
    """
    votes = vote_stream(lines, roster, "created", lateness, minutes, ("received_at",))
    numbers = votes.select("bucket_key", "player", "created", F.unix_micros("bucket_start").alias("start"), F.unix_micros("received_at").alias("received"))
    alerts = numbers.groupBy("bucket_key", "player").applyInPandasWithState(
        _alert_rule(min_votes, minutes * 60_000), "bucket_key string, player string, start long, alert long",
        "times array<long>, raised boolean", "append", GroupStateTimeout.EventTimeTimeout,
    )
    return alerts.select("bucket_key", "player", F.timestamp_micros("start").alias("bucket_start"), F.timestamp_micros("alert").alias("alert_at"))


def start_goal_alerts(
    lines: DataFrame, roster: DataFrame | RowVotes, output: str, checkpoint: str, lateness: str = "7 days", available_now: bool = True
) -> StreamingQuery:
    """Append goal alerts to a Parquet table in the batch that decides them."""
    return _start(lines.sparkSession, _writer(goal_alert_stream(lines, roster, lateness), checkpoint, available_now).format("parquet"), output)


def bucket_scorer_stream(
    lines: DataFrame,
    roster: DataFrame | RowVotes,
    lateness: str = "7 days",
    minutes: int = BUCKET_MINUTES,
    min_votes: int = MIN_VOTES,
    sentinel: str = SENTINEL,
) -> DataFrame:
    """Event-time bucket scorers: (bucket_key, bucket_start, scorer, votes), each emitted once when final."""
    # A bucket closes by its start, so the delay holds its width too: it stays open for
    # every tweet that comes at most `lateness` after the bucket's end.
    votes = vote_stream(lines, roster, "bucket_start", f"{lateness} {minutes * 60} seconds", minutes)
    per_bucket = votes.groupBy("bucket_key", "bucket_start", "player").agg(F.count(F.lit(1)).alias("votes"))
    best = F.min(F.struct((-F.col("votes")).alias("neg"), F.col("player").alias("player")))
    winners = per_bucket.groupBy("bucket_key", "bucket_start").agg(best.alias("w"))
    return winners.select(
        "bucket_key", "bucket_start",
        F.when(-F.col("w.neg") >= min_votes, F.col("w.player")).otherwise(F.lit(sentinel)).alias("scorer"),
        (-F.col("w.neg")).cast("bigint").alias("votes"),
    )


def start_bucket_scorers(
    lines: DataFrame, roster: DataFrame | RowVotes, output: str, checkpoint: str, lateness: str = "7 days", available_now: bool = True
) -> StreamingQuery:
    """Append final bucket scorers to a Parquet table."""
    return _start(lines.sparkSession, _writer(bucket_scorer_stream(lines, roster, lateness), checkpoint, available_now).format("parquet"), output)


def read_scorer_stream(spark: SparkSession, path: str) -> DataFrame:
    """The bucket-scorer table as a stream, for the leaderboard query."""
    schema = "bucket_key string, bucket_start timestamp, scorer string, votes bigint"
    return spark.readStream.schema(schema).parquet(path)


def start_leaderboard(scorers: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running buckets won per scorer; the complete ranked leaderboard is published after every batch."""
    goals = scorers.groupBy("scorer").agg(F.count(F.lit(1)).alias("goals"))

    def publish(df: DataFrame, batch_id: int) -> None:
        publish_epochs(output)(leaderboard_sort(df), batch_id)

    return _start(scorers.sparkSession, _writer(goals, checkpoint, available_now, "complete").foreachBatch(publish))
