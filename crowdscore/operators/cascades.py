"""Retweet cascades: every retweet traced back to the report it started from.

Each retweet first points to its source. In every round it jumps to where its target
points, so the distance it has covered doubles, and chains of any length are followed in a
number of rounds logarithmic in the longest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdscore.session import stored


def trace_roots(sources: DataFrame) -> DataFrame:
    """id, root and steps for each row of sources (id, source; id unique, source not null).

    The root is the first id on the way that has no source. Ids whose way runs into a loop
    have none and are left out.
    """
    ids = sources.select(F.col("id").alias("target"), F.lit(True).alias("goes_on"))
    start = sources.select("id", F.col("source").alias("target"), F.lit(1).cast("long").alias("steps"))
    ways = stored(start.join(ids, "target", "left").select("id", "target", "steps", F.col("goes_on").isNull().alias("done")), "ways")
    left, before = ways.where("not done").count(), -1
    # While some way ends, each round lets another one end: only loops are left once none does.
    while left not in (0, before):
        onward = ways.select(F.col("id").alias("target"), F.col("target").alias("next"), F.col("steps").alias("more"), F.col("done").alias("ends"))
        moved = ways.where("not done").join(onward, "target").select("id", F.col("next").alias("target"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("done"))
        ways = stored(ways.where("done").unionByName(moved), "ways")
        left, before = ways.where("not done").count(), left
    return ways.where("done").select("id", F.col("target").alias("root"), "steps")


def retweet_cascades(tweets: DataFrame) -> DataFrame:
    """Per root with a retweet: root_id, root_user, retweets, direct and depth.

    tweets: one row per id_str with user_id and retweet_of. retweets counts all that lead to
    the root over any number of steps, direct those of the root itself, depth is the
    longest way. root_user is null if the root's own tweet was not collected.
    """
    kept = stored(tweets.select("id_str", "user_id", "retweet_of"), "tweets-by-id")
    found = trace_roots(kept.where("retweet_of is not null").select(F.col("id_str").alias("id"), F.col("retweet_of").alias("source")))
    per_root = found.groupBy(F.col("root").alias("root_id")).agg(
        F.count("*").alias("retweets"), F.count(F.when(F.col("steps") == 1, 1)).alias("direct"), F.max("steps").cast("int").alias("depth")
    )
    users = kept.where("retweet_of is null").select(F.col("id_str").alias("root_id"), F.col("user_id").alias("root_user"))
    return per_root.join(users, "root_id", "left").select("root_id", "root_user", "retweets", "direct", "depth")
