"""Time-series reports over goal chatter: events, sliding windows, spikes, hourly and bucket volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdscore.functions.dates import bucket_key, bucket_start, utc_date, utc_hour
from crowdscore.functions.patterns import GOAL_WORDS, MIN_VOTES, SENTINEL
from crowdscore.functions.text import flatten_newlines, has_goal_word, has_scoreline
from crowdscore.operators.attribute import elect
from crowdscore.session import bounded_broadcast, stored


def goal_events_merged(scorers: DataFrame, minutes: int = 5, sentinel: str = SENTINEL) -> DataFrame:
    """Runs of consecutive buckets won by one scorer merged into one event each.

    Windows partition by scorer; a scorer holds at most one row per bucket of the
    tournament, so each partition is bounded by the time span, not by tweet volume.
    """
    s = scorers.where(F.col("scorer") != sentinel).select("scorer", "bucket_start", "votes")
    w = Window.partitionBy("scorer").orderBy("bucket_start")
    gap = F.unix_seconds("bucket_start") - F.unix_seconds(F.lag("bucket_start").over(w))
    starts = s.select("*", F.when(gap == minutes * 60, 0).otherwise(1).alias("new"))
    runs = starts.select("*", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    return runs.groupBy("scorer", "run").agg(
        F.min("bucket_start").alias("first_start"),
        F.max("bucket_start").alias("last_start"),
        F.count(F.lit(1)).alias("buckets"),
        F.sum("votes").cast("bigint").alias("votes"),
    ).drop("run")


def sliding_window_votes(
    votes: DataFrame, width_minutes: int = 10, slide_minutes: int = 5,
    min_votes: int = MIN_VOTES, sentinel: str = SENTINEL,
) -> DataFrame:
    """Scorers over windows [s, s+width) at every multiple of slide; each vote counts in every window holding it."""
    win = F.window("created", f"{width_minutes} minutes", f"{slide_minutes} minutes")
    v = votes.select(win.alias("w"), "player").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "player"
    )
    return elect(v, min_votes, sentinel, keep=("window_start", "window_end"))


def goal_spike_buckets(goal_tweets: DataFrame, min_tweets: int = 20, factor: float = 3.0, minutes: int = 5, history: int = 12) -> DataFrame:
    """Buckets whose goal-tweet count is at least min_tweets and factor times the mean of the prior buckets.

    Each bucket's count is spread to the `history` buckets after it and summed by
    target, so the baseline is computed without a global window.
    """
    width = minutes * 60
    counts = goal_tweets.groupBy("bucket_start").agg(F.count(F.lit(1)).alias("goal_tweets"))
    spread = counts.select(
        F.explode(F.sequence(F.lit(1), F.lit(history))).alias("i"), "bucket_start", "goal_tweets"
    ).select(
        F.timestamp_seconds(F.unix_seconds("bucket_start") + F.col("i") * width).alias("bucket_start"),
        F.col("goal_tweets").alias("prior"),
    ).groupBy("bucket_start").agg(F.sum("prior").alias("prior_sum"))
    cand = counts.where(F.col("goal_tweets") >= min_tweets)
    out = cand.join(spread, "bucket_start", "left").select(
        bucket_key(F.col("bucket_start"), minutes).alias("bucket_key"),
        "bucket_start",
        F.col("goal_tweets").cast("bigint").alias("goal_tweets"),
        (F.coalesce(F.col("prior_sum"), F.lit(0)) / F.lit(float(history))).alias("baseline"),
    )
    return out.where(F.col("goal_tweets") >= F.lit(factor) * F.col("baseline"))


def fill_hours(counts: DataFrame) -> DataFrame:
    """Hourly counts (hour and count columns) with the hours between them added as zeros.

    Each hour adds the empty ones up to the next. The window sees one row per hour that
    has tweets, so it is bounded by the time span and not by the tweet volume.
    """
    following = F.lead("hour").over(Window.orderBy("hour"))
    step = F.expr("INTERVAL 1 HOUR")
    until = counts.select("*", F.coalesce(following - step, F.col("hour")).alias("until"))
    filled = until.select("*", F.explode(F.sequence("hour", "until", step)).alias("at"))
    return filled.select(
        F.col("at").alias("hour"),
        *(F.when(F.col("at") == F.col("hour"), F.col(c)).otherwise(0).alias(c) for c in counts.columns if c != "hour"),
    )


def tweet_volume_per_bucket(dated: DataFrame, goal_line_ids: DataFrame | None = None, minutes: int = 5) -> DataFrame:
    """Per bucket with a tweet: tweets, goal tweets and exact distinct users.

    When the tweets carry an `is_goal` flag it is used directly (one pass over the
    corpus); otherwise goal lines are given as a line_id table.
    """
    if "is_goal" in dated.columns:
        flagged = dated.withColumn("g", F.when(F.col("is_goal"), 1))
    else:
        flagged = dated.join(goal_line_ids.select("line_id", F.lit(1).alias("g")), "line_id", "left")
    return flagged.groupBy(
        bucket_key(F.col("created"), minutes).alias("bucket_key"), bucket_start(F.col("created"), minutes).alias("bucket_start")
    ).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count("g").alias("goal_tweets"),
        F.countDistinct("user_id").alias("users"),
    )


def retweet_share_per_bucket(goal_records: DataFrame) -> DataFrame:
    """Per bucket of goal tweets: how many are retweets ('RT @' text or a retweet source) and the share."""
    rt = F.col("text").startswith("RT @") | F.col("retweet_of").isNotNull()
    agg = goal_records.groupBy("bucket_key").agg(
        F.count(F.lit(1)).alias("goal_tweets"), F.count(F.when(rt, 1)).alias("retweets")
    )
    return agg.select("bucket_key", "goal_tweets", "retweets", (F.col("retweets") / F.col("goal_tweets")).alias("share"))


def keyword_hits_per_keyword(tweets: DataFrame, words=GOAL_WORDS) -> DataFrame:
    """Rows caught by each goal word, by the scoreline rule and by either; every row always present.

    One pass computes all counters as conditional sums, then they are unpivoted.
    """
    flat = tweets.select(flatten_newlines(F.col("text")).alias("t"))
    names = list(words) + ["scoreline", "any"]
    exprs = [F.count(F.when(has_goal_word(F.col("t"), [w]), 1)).alias(f"c{i}") for i, w in enumerate(words)]
    exprs.append(F.count(F.when(has_scoreline(F.col("t")), 1)).alias(f"c{len(words)}"))
    exprs.append(F.count(F.when(has_goal_word(F.col("t"), words) | has_scoreline(F.col("t")), 1)).alias(f"c{len(words) + 1}"))
    counts = flat.agg(*exprs)
    pairs = F.array(*[F.struct(F.lit(n).alias("keyword"), F.col(f"c{i}").cast("bigint").alias("tweets")) for i, n in enumerate(names)])
    return counts.select(F.inline(pairs))


def vote_tier_breakdown(votes: DataFrame, scorers: DataFrame) -> DataFrame:
    """Per player: all votes, those by surname, those by first name, and buckets won."""
    per = votes.groupBy("player").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count(F.when(F.col("tier") == "surname", 1)).alias("surname_votes"),
        F.count(F.when(F.col("tier") == "first_name", 1)).alias("first_name_votes"),
    )
    won = scorers.groupBy(F.col("scorer").alias("player")).agg(F.count(F.lit(1)).alias("buckets_won"))
    return per.join(won, "player", "left").select(
        "player", "votes", "surname_votes", "first_name_votes",
        F.coalesce("buckets_won", F.lit(0)).cast("bigint").alias("buckets_won"),
    )


def top_per_group(df: DataFrame, group: str, order, k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows of each group by the given order, numbered from 1.

    A row_number filter lets Spark keep only k rows per group in each partition
    before the shuffle (window group limit).
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.select("*", F.row_number().over(w).cast("int").alias(rank_name)).where(F.col(rank_name) <= k)


def player_mentions_per_match(votes: DataFrame, hours: DataFrame, k: int = 3) -> DataFrame:
    """The k players with most votes from tweets created inside each match window."""
    v = votes.select("player", "created", utc_hour(F.col("created")).alias("hour"))
    inside = v.join(bounded_broadcast(hours), "hour").where(
        (F.col("created") >= F.col("win_start")) & (F.col("created") < F.col("win_end"))
    )
    per = inside.groupBy("match_id", "player").agg(F.count(F.lit(1)).alias("mentions"))
    top = top_per_group(per, "match_id", [F.col("mentions").desc(), F.col("player")], k)
    return top.select("match_id", "rank", "player", "mentions")


def top_scorer_race(scorers: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """The standings after each UTC day on which a player won a bucket: day, scorer, goals, total, place.

    Everyone who has won a bucket so far has a row, also on days without one. Equal totals share a place.
    """
    won = scorers.where(F.col("scorer") != sentinel).groupBy(utc_date(F.col("bucket_start")).alias("day"), "scorer")
    daily = stored(won.agg(F.count(F.lit(1)).alias("goals")), "goals-per-day")
    last = daily.agg(F.max("day")).first()[0]
    days = bounded_broadcast(daily.select("day").distinct())
    since = daily.groupBy("scorer").agg(F.min("day").alias("first"))
    grid = since.select("scorer", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("day")).join(days, "day", "left_semi")
    filled = grid.join(daily, ["day", "scorer"], "left").withColumn("goals", F.coalesce("goals", F.lit(0).cast("long")))
    running = filled.withColumn("total", F.sum("goals").over(Window.partitionBy("scorer").orderBy("day")))
    place = F.rank().over(Window.partitionBy("day").orderBy(F.col("total").desc()))
    return running.select("day", "scorer", "goals", "total", place.cast("int").alias("place"))
