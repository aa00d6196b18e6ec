"""Words that surge right after official goals, as candidates for the detector's word list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.dates import bucket_start, utc_hour
from crowdscore.functions.patterns import GOAL_WORDS
from crowdscore.functions.text import flatten_newlines, normalize, tokens
from crowdscore.operators.official import goal_wall_time, match_hours
from crowdscore.operators.records import dedupe_tweets_by_id
from crowdscore.session import bounded_broadcast, stored
from crowdscore.sources.roster import roster_aliases

HOT_SECONDS = 5 * 60


def with_excitement(records: DataFrame, schedule: DataFrame, goals: DataFrame) -> DataFrame:
    """Records with `hot`: true in the five minutes after an official goal, false in the rest of a match, else null.

    Goals and matches are looked up by the time slots that they touch, one row for each slot.
    """
    t = F.unix_seconds("t")
    slots = goal_wall_time(goals, schedule).select("t", F.explode(F.array(F.col("t"), F.timestamp_seconds(t + HOT_SECONDS))).alias("at"))
    per_slot = slots.groupBy(bucket_start(F.col("at")).alias("slot")).agg(F.collect_set(F.unix_micros("t")).alias("goal_times"))
    per_hour = match_hours(schedule).groupBy("hour").agg(F.collect_set(F.struct("win_start", "win_end")).alias("matches"))
    created = F.unix_micros("created")

    def after_goal(g: Column) -> Column:
        return (created >= g) & (created < g + HOT_SECONDS * 1_000_000)

    def during(m: Column) -> Column:
        return (F.col("created") >= m.win_start) & (F.col("created") < m.win_end)

    keyed = records.withColumns({"slot": bucket_start(F.col("created")), "hour": utc_hour(F.col("created"))})
    found = keyed.join(bounded_broadcast(per_slot), "slot", "left").join(bounded_broadcast(per_hour), "hour", "left")
    hot = F.when(F.exists("goal_times", after_goal), True).when(F.exists("matches", during), False)
    return found.withColumn("hot", hot).drop("slot", "hour", "goal_times", "matches")


def discover_goal_words(
    records: DataFrame, roster: DataFrame, schedule: DataFrame, goals: DataFrame, min_hot: int = 20, min_lift: float = 2.0
) -> DataFrame:
    """Words that occur more often after goals than in the rest of the matches: word, hot, calm, lift, known.

    records are tweet records; each tweet id counts once and each word once per tweet. Names
    of the roster are left out. lift is the ratio of the two shares of tweets with the word,
    each a little evened out; known marks words that the detector has already.
    """
    # Texts outside matches are dropped before tweets are compared by id.
    marked = with_excitement(records, schedule, goals).withColumn("text", F.when(F.col("hot").isNotNull(), F.col("text")))
    tweets = dedupe_tweets_by_id(marked, "hot", "text").where("hot is not null")
    # The row without a word counts the tweet itself.
    itself = F.array(F.lit(None).cast("string"))
    words = tweets.select("hot", F.explode(F.concat(itself, tokens(F.lower(flatten_newlines(F.col("text")))))).alias("word"))
    counts = stored(
        words.groupBy("word").agg(F.count(F.when(F.col("hot"), 1)).alias("hot"), F.count(F.when(~F.col("hot"), 1)).alias("calm")), "word-counts"
    )
    every = counts.where("word is null").first()
    all_hot, all_calm = (every.hot, every.calm) if every else (0, 0)
    lift = ((F.col("hot") + 0.5) / (all_hot + 1)) / ((F.col("calm") + 0.5) / (all_calm + 1))
    surging = counts.where("word is not null").withColumn("lift", lift).where((F.col("hot") >= min_hot) & (F.col("lift") >= min_lift))
    names = bounded_broadcast(roster_aliases(roster).select(F.col("alias").alias("name")).distinct())
    return surging.join(names, normalize(F.col("word")) == F.col("name"), "left_anti").select(
        "word", "hot", "calm", "lift", F.col("word").isin(*GOAL_WORDS).alias("known")
    )
