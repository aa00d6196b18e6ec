"""User sessions: a user's tweets split wherever ten quiet minutes pass, to spot bursts and bots.

A single account may post a large share of the stream, so no window runs over tweets.
They are first counted in slots as long as the quiet time: two tweets of one slot are
always in one session, so only a slot's first and last instant matter. The windows run
over slots, whose number per user is bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_sessions(tweets: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Sessions of (user_id, created) tweets: user_id, session_start, session_end, tweets.

    A tweet starts a session when the same user's previous tweet is more than
    gap_minutes earlier, or there is none. Tweets without a user or date are left out.
    """
    gap = gap_minutes * 60 * 1_000_000
    at = F.unix_micros("created")
    slots = (
        tweets.where(F.col("user_id").isNotNull() & F.col("created").isNotNull())
        .groupBy("user_id", F.floor(at / gap).alias("slot"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"))
    )
    by_time = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(by_time)
    begins = F.when(before.isNull() | (F.col("first") - before > gap), 1).otherwise(0)
    numbered = slots.withColumn("begins", begins).withColumn("session", F.sum("begins").over(by_time))
    return numbered.groupBy("user_id", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("n").alias("tweets"),
    ).drop("session")
