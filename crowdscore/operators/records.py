"""Tweet records: one line per tweet id, delete notices, lateness and per-user reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.dates import utc_date
from crowdscore.functions.json import string_member
from crowdscore.operators.decode import classify_lines


def record_columns() -> list[Column]:
    """The typed members that reports and the archive need, from the parsed object `doc`."""
    doc = F.col("doc")
    raw_tags = F.try_variant_get(doc, "$.entities.hashtags", "array<variant>")
    tags = F.filter(F.transform(raw_tags, lambda h: string_member(h, "$.text")), lambda t: t.isNotNull())
    return [
        string_member(doc, "$.id_str").alias("id_str"),
        string_member(doc, "$.user.id_str").alias("user_id"),
        string_member(doc, "$.lang").alias("lang"),
        string_member(doc, "$.retweeted_status.id_str").alias("retweet_of"),
        tags.alias("hashtags"),
    ]


def deleted_id() -> Column:
    """The id of the tweet that a delete notice names, from the parsed object `doc`; null for other lines."""
    return string_member(F.col("doc"), "$.delete.status.id_str")


def tweet_records(lines: DataFrame) -> DataFrame:
    """Usable tweets (string text) with the typed members the reports need, decoded once.

    Columns: line_id, received_at, text, created (null when the date does not parse),
    id_str, user_id, lang, retweet_of, hashtags.
    """
    c = classify_lines(lines, "received_at").where(F.col("reason").isin("bad_date", "ok"))
    return c.select("line_id", "received_at", "text", "created", *record_columns())


def dedupe_tweets_by_id(records: DataFrame, *keep: str) -> DataFrame:
    """One row per tweet id: its earliest received line (ties to the smallest line_id) and copies.

    keep names further record columns carried from the chosen line.
    """
    first = F.min(F.struct("received_at", "line_id", *keep)).alias("first")
    agg = records.where(F.col("id_str").isNotNull()).groupBy("id_str").agg(
        first, F.count(F.lit(1)).alias("copies")
    )
    return agg.select(
        "id_str", "first.line_id", "first.received_at", *[f"first.{k}" for k in keep], "copies"
    )


def apply_delete_notices(lines: DataFrame) -> DataFrame:
    """One line per tweet id, as dedupe_tweets_by_id picks it, without the tweets that a delete
    notice (a string delete.status.id_str) names, wherever the notice arrived.

    Tweets and notices come from one decoding and meet in one aggregate by tweet id.
    """
    c = classify_lines(lines, "received_at")
    tweet = F.when(F.col("text").isNotNull(), string_member(F.col("doc"), "$.id_str"))
    notice = deleted_id()
    named = c.select("received_at", "line_id", F.posexplode(F.array(tweet, notice)).alias("is_notice", "id_str"))
    line = F.when(F.col("is_notice") == 0, F.struct("received_at", "line_id"))
    agg = named.where(F.col("id_str").isNotNull()).groupBy("id_str").agg(
        F.min(line).alias("first"), F.max("is_notice").alias("deleted")
    )
    return agg.where(F.col("deleted") == 0).select("id_str", "first.line_id", "first.received_at")


def late_tweet_report(records: DataFrame) -> DataFrame:
    """Per UTC creation day: tweets, late over 10 minutes and 1 day, early, and the largest delay."""
    dated = records.where(F.col("created").isNotNull())
    delay_us = F.unix_micros("received_at") - F.unix_micros("created")
    d = dated.select(utc_date(F.col("created")).alias("day"), delay_us.alias("d"))
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count(F.when(F.col("d") > 600 * 1_000_000, 1)).alias("late_10m"),
        F.count(F.when(F.col("d") > 86400 * 1_000_000, 1)).alias("late_1d"),
        F.count(F.when(F.col("d") < 0, 1)).alias("early"),
        F.floor(F.max("d") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
    )


def late_tweets(records: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Tweets that reached the collector more than delay_seconds after they were written."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("created")
    return records.where(F.col("created").isNotNull()).select(
        "line_id", "created", "received_at",
        F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"),
        delay_us.alias("_d"),
    ).where(F.col("_d") > delay_seconds * 1_000_000).drop("_d")


def top_posters(deduped: DataFrame, goal_line_ids: DataFrame | None = None, k: int = 20) -> DataFrame:
    """Accounts with the most tweets (ties by user_id), with their goal tweets; first k.

    Counting is a partial-then-final aggregate, so the heavy live-score account
    collapses before the shuffle; the top k is taken per partition then merged.
    """
    users = deduped.where(F.col("user_id").isNotNull())
    if "is_goal" in deduped.columns:
        flagged = users.withColumn("g", F.when(F.col("is_goal"), 1))
    else:
        flagged = users.join(goal_line_ids.select("line_id", F.lit(1).alias("g")), "line_id", "left")
    per_user = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tweets"), F.count("g").alias("goal_tweets")
    )
    top = per_user.orderBy(F.col("tweets").desc(), F.col("user_id")).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("tweets").desc(), F.col("user_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "user_id", "tweets", "goal_tweets"
    )
