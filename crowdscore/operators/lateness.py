"""What a limit on lateness costs the live leaderboard: votes that come too late to count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdscore.functions.patterns import MIN_VOTES
from crowdscore.operators.attribute import elect_counts
from crowdscore.operators.row_votes import tweet_votes
from crowdscore.session import stored

LIMITS = (1, 10, 60, 1440, 10080)


def newest_before(tweets: DataFrame) -> DataFrame:
    """For each received_at, the largest `created` of all tweets received strictly earlier, as `newest`.

    A running maximum over the whole stream, without putting the stream into one task: tweets
    are first reduced to one row per instant, windows run within a minute, and only one row per
    minute goes through a window over everything.
    """
    minute = F.floor(F.unix_seconds("received_at") / 60).alias("minute")
    instants = stored(tweets.groupBy("received_at").agg(F.max("created").alias("created")).select(minute, "*"), "instants")
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy("minute").agg(F.max("created").alias("most")).select("minute", F.max("most").over(earlier).alias("before"))
    within = Window.partitionBy("minute").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    return instants.withColumn("within", F.max("created").over(within)).join(minutes, "minute").select(
        "received_at", F.greatest("within", "before").alias("newest")
    )


def lateness_limit_cost(tweets: DataFrame, roster: DataFrame, limits: Sequence[int] = LIMITS, min_votes: int = MIN_VOTES) -> DataFrame:
    """What each limit would lose: limit_minutes, late_goal_tweets, late_votes, changed_buckets.

    tweets are decoded ones with received_at. A tweet is late if it was written more than the
    limit before the newest tweet that had been received earlier. changed_buckets counts
    buckets whose scorer would be another one, or that would have none.
    """
    limits = sorted(set(limits))
    dated = tweets.where("created is not null")
    rows = stored(tweet_votes(dated, roster, "received_at", "created").drop("text", "bucket_key"), "votes")
    late_us = F.unix_micros("newest") - F.unix_micros("created")
    # A tweet that is late for a limit is late for all smaller ones, so their number says it all.
    missed = sum(F.coalesce(late_us > m * 60_000_000, F.lit(False)).cast("int") for m in limits)
    goal = rows.where("is_goal").join(newest_before(rows), "received_at", "left")
    counts = stored(goal.groupBy("bucket_start", "player", missed.alias("missed")).agg(F.count("*").alias("votes")), "vote-counts")

    spark = tweets.sparkSession
    each = F.posexplode(F.lit(limits)).alias("place", "limit_minutes")
    by_limit = counts.select("*", each)
    late = F.col("missed") > F.col("place")
    lost = by_limit.where(late).groupBy("limit_minutes").agg(
        F.sum("votes").alias("late_goal_tweets"), F.sum(F.when(F.col("player").isNotNull(), F.col("votes"))).alias("late_votes")
    )
    votes = by_limit.where("player is not null")
    keep = ("limit_minutes", "bucket_start")
    # Only buckets that lose votes can change.
    hit = votes.where(late).select(*keep).distinct()
    every = elect_counts(votes.join(hit, list(keep), "left_semi"), min_votes, keep=keep)
    timely = elect_counts(votes.where(~late).join(hit, list(keep), "left_semi"), min_votes, keep=keep)
    changed = every.join(timely.select(*keep, F.col("scorer").alias("left")), list(keep), "left").where(~F.col("scorer").eqNullSafe(F.col("left")))
    changed = changed.groupBy("limit_minutes").agg(F.count("*").alias("changed_buckets"))
    grid = spark.createDataFrame([(m,) for m in limits], "limit_minutes int")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return grid.join(lost, "limit_minutes", "left").join(changed, "limit_minutes", "left").select(
        "limit_minutes", zero("late_goal_tweets"), zero("late_votes"), zero("changed_buckets")
    )
