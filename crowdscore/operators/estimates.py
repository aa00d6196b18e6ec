"""Estimates with bounded memory: distinct counts, vote percentiles, hashtag tops, sampled leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.dates import utc_date
from crowdscore.operators.timeline import top_per_group

# Sketch size of the distinct counts per bucket: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14
# The one count over everything can afford 2^17 registers, about 0.3%.
HLL_LG_K_TOTAL = 17


def approx_distinct_tweets(records: DataFrame) -> DataFrame:
    """Estimated number of distinct tweet ids, from mergeable HyperLogLog sketches."""
    return records.where(F.col("id_str").isNotNull()).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_str", HLL_LG_K_TOTAL)).cast("bigint").alias("tweets_est")
    )


def approx_distinct_users_per_bucket(records: DataFrame, bucket_col: str = "bucket_key") -> DataFrame:
    """Estimated distinct users per bucket; the per-bucket sketches could be stored and merged later."""
    return records.groupBy(bucket_col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("bigint").alias("users_est")
    )


def approx_vote_percentiles(winners: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Percentiles of the per-bucket vote totals from a bounded-memory quantile summary."""
    p = winners.agg(F.percentile_approx("total", list(qs), accuracy).alias("p"))
    return p.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("p").alias("votes")))
    ).select(F.col("q").cast("double"), F.col("votes").cast("bigint"))


def tweet_tags(deduped: DataFrame) -> DataFrame:
    """(tweet, tag) pairs: lower-cased hashtags, each distinct tag once per tweet."""
    return deduped.select(
        "id_str", "created", F.explode(F.array_distinct(F.transform("hashtags", lambda t: F.lower(t)))).alias("hashtag")
    )


def top_hashtags_per_day(deduped: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day the k tags in most tweets (ties by tag)."""
    pairs = tweet_tags(deduped.where(F.col("created").isNotNull()))
    per = pairs.groupBy(utc_date(F.col("created")).alias("day"), "hashtag").agg(F.count(F.lit(1)).alias("tweets"))
    top = top_per_group(per, "day", [F.col("tweets").desc(), F.col("hashtag")], k)
    return top.select("day", "rank", "hashtag", "tweets")


def top_hashtags(deduped: DataFrame, k: int = 20) -> DataFrame:
    """The k most used tags over all tweets with their counts.

    Counts are partial per task and merged after one shuffle keyed by tag; the
    top k is then taken per partition and merged, so no task holds all tags.
    """
    pairs = tweet_tags(deduped)
    per = pairs.groupBy("hashtag").agg(F.count(F.lit(1)).alias("tweets_est"))
    return per.orderBy(F.col("tweets_est").desc(), F.col("hashtag")).limit(k)


def sample_lines(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """A Bernoulli sample of lines, the same for the same seed and input."""
    return lines.sample(withReplacement=False, fraction=fraction, seed=seed)
