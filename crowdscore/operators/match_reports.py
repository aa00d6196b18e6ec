"""What the tweets say about each official goal and each match, next to the official record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.dates import bucket_start
from crowdscore.functions.patterns import BUCKET_MINUTES, MIN_VOTES
from crowdscore.functions.text import flatten_newlines, has_scoreline, name_search_text
from crowdscore.operators.detect import is_goal_tweet
from crowdscore.operators.official import goal_wall_time
from crowdscore.operators.records import dedupe_tweets_by_id
from crowdscore.operators.row_votes import RowVotes
from crowdscore.session import bounded_broadcast, stored

# Two digits with a hyphen between that are no part of a date or a longer number.
FINAL_SCORE = r"(?<![0-9-])([0-9])(?:-| - )([0-9])(?![0-9-])"


def bucket_counts(tweets: DataFrame, roster: DataFrame) -> DataFrame:
    """Dated tweets per bucket_start and the player they vote for (null if none): tweets, goal_tweets."""
    rules = RowVotes(roster)
    text = flatten_newlines(F.col("text"))
    seen = tweets.where("created is not null").select(
        bucket_start(F.col("created")).alias("bucket_start"), text.alias("text"), F.inline(F.array(F.struct(is_goal_tweet(text).alias("is_goal"))))
    )
    priority = F.when(F.col("is_goal"), rules.priority(name_search_text(F.col("text"))))
    counts = seen.select("bucket_start", "is_goal", priority.alias("priority")).groupBy("bucket_start", "priority").agg(
        F.count("*").alias("tweets"), F.count(F.when(F.col("is_goal"), 1)).alias("goal_tweets")
    )
    return counts.groupBy("bucket_start", rules.player(F.col("priority")).alias("named")).agg(F.sum("tweets").alias("tweets"), F.sum("goal_tweets").alias("goal_tweets"))


def explain_missed_goals(tweets: DataFrame, roster: DataFrame, schedule: DataFrame, goals: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """How far the tweets got towards each official goal: goal_id, tweets, goal_tweets, votes, rival, outcome.

    Counted are the buckets that start from 5 minutes before the goal to 15 minutes after it.
    votes are those for the goal's player, rival is the other player with most. outcome is
    the first that applies of no_match, found, no_tweets, no_goal_tweets, no_votes,
    too_few_votes (in every single bucket) and outvoted.
    """
    counts = stored(bucket_counts(tweets, roster), "bucket-counts")
    best = F.min(F.struct((-F.col("goal_tweets")).alias("neg"), F.col("named").alias("scorer")))
    won = counts.where("named is not null").groupBy("bucket_start").agg(best.alias("b")).where(F.col("b.neg") <= -min_votes)
    t = F.unix_seconds("t")
    # The first bucket that starts at least 5 minutes before the goal, and those after it.
    first = F.ceil((t - 300) / (BUCKET_MINUTES * 60)) * BUCKET_MINUTES * 60
    starts = F.transform(F.sequence(first, t + 15 * 60 - 1, F.lit(BUCKET_MINUTES * 60).cast("long")), F.timestamp_seconds)
    dated = goal_wall_time(goals, schedule)
    slots = bounded_broadcast(dated.select("goal_id", "player", F.explode(starts).alias("bucket_start")))
    near = stored(counts.join(slots, "bucket_start").join(won.select("bucket_start", "b.scorer"), "bucket_start", "left"), "near-goals")
    own = F.when(F.col("named") == F.col("player"), F.col("goal_tweets")).otherwise(0)
    sums = near.groupBy("goal_id").agg(
        F.sum("tweets").alias("tweets"), F.sum("goal_tweets").alias("goal_tweets"), F.sum(own).alias("votes"), F.max(own).alias("most"),
        F.max(F.col("scorer") == F.col("player")).alias("found"),
    )
    rivals = near.where("named <> player").groupBy("goal_id", "named").agg(F.sum("goal_tweets").alias("n")).groupBy("goal_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "named")).getField("named").alias("rival")
    )
    numbers = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("tweets", "goal_tweets", "votes", "most")}
    every = goals.select("goal_id").join(dated.select("goal_id", "t"), "goal_id", "left").join(sums, "goal_id", "left").join(rivals, "goal_id", "left")
    outcome = (
        F.when(F.col("t").isNull(), "no_match").when(F.col("found"), "found").when(F.col("tweets") == 0, "no_tweets")
        .when(F.col("goal_tweets") == 0, "no_goal_tweets").when(F.col("votes") == 0, "no_votes")
        .when(F.col("most") < min_votes, "too_few_votes").otherwise("outvoted")
    )
    return every.withColumns(numbers).select("goal_id", "tweets", "goal_tweets", "votes", "rival", outcome.alias("outcome"))


def crowd_match_results(records: DataFrame, schedule: DataFrame, goals: DataFrame, from_minute: int = 105, to_minute: int = 150) -> DataFrame:
    """Each match's final score as most tweets give it, next to the official one.

    Counted are tweets, each id once, with the match's hashtag and a score, written from
    from_minute after kickoff until before to_minute. Ties go to fewer home goals, then to
    fewer away goals. Without votes the score and `correct` are null.
    """
    text = flatten_newlines(F.col("text"))
    score = F.when(has_scoreline(text), F.regexp_extract(text, FINAL_SCORE, 0))
    # Only scores and hashtags move when tweets are compared by id, not texts.
    short = records.select("id_str", "received_at", "line_id", "created", score.alias("score"), F.when(score != "", F.col("hashtags")).alias("hashtags"))
    said = dedupe_tweets_by_id(short, "created", "score", "hashtags").where("score <> ''")
    tagged = said.select("created", "score", F.explode(F.array_distinct(F.transform("hashtags", F.lower))).alias("tag"))
    kickoff = F.unix_seconds("kickoff")
    ends = bounded_broadcast(
        schedule.select(
            "match_id", F.lower(F.regexp_replace("hashtag", "^#", "")).alias("tag"),
            F.timestamp_seconds(kickoff + from_minute * 60).alias("opens"), F.timestamp_seconds(kickoff + to_minute * 60).alias("closes"),
        )
    )
    digit = {"home_goals": F.substring("score", 1, 1).cast("int"), "away_goals": F.substring("score", -1, 1).cast("int")}
    votes = tagged.join(ends, "tag").where("created >= opens and created < closes").withColumns(digit)
    counts = votes.groupBy("match_id", "home_goals", "away_goals").agg(F.count("*").alias("n"))
    best = counts.groupBy("match_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), "home_goals", "away_goals")).alias("b"), F.sum("n").alias("total"))
    scored = goals.groupBy("match_id", "credited_to").agg(F.count("*").alias("n"))
    home = scored.select("match_id", F.col("credited_to").alias("home"), F.col("n").alias("official_home"))
    away = scored.select("match_id", F.col("credited_to").alias("away"), F.col("n").alias("official_away"))
    every = schedule.select("match_id", "home", "away").join(home, ["match_id", "home"], "left").join(away, ["match_id", "away"], "left")
    official = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("official_home", "official_away")}
    return every.withColumns(official).join(best, "match_id", "left").select(
        "match_id", "b.home_goals", "b.away_goals", F.coalesce(-F.col("b.neg"), F.lit(0)).cast("long").alias("votes"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"), "official_home", "official_away",
        ((F.col("b.home_goals") == F.col("official_home")) & (F.col("b.away_goals") == F.col("official_away"))).alias("correct"),
    )
