"""How bucket width and minimum votes change what is found: one decoding, many settings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.dates import check_bucket_minutes
from crowdscore.functions.patterns import FOLD_PAIRS, GOAL_WORDS, SENTINEL
from crowdscore.functions.text import name_search_text
from crowdscore.operators.detect import detect_goal_tweets
from crowdscore.operators.official import goal_wall_time
from crowdscore.operators.row_votes import RowVotes
from crowdscore.session import bounded_broadcast, stored

WIDTHS = (5, 10, 15)
MIN_VOTES = (1, 3, 5, 10)


def vote_counts(lines: DataFrame, roster: DataFrame, minutes: int, words: Iterable[str] = GOAL_WORDS, fold=FOLD_PAIRS) -> DataFrame:
    """Votes per bucket_start and player, counted before anything is shuffled."""
    rules = RowVotes(roster, fold)
    goal = detect_goal_tweets(lines, minutes, words)
    vote = F.struct(rules.priority(name_search_text(F.col("text"), fold)).alias("priority"))
    voting = goal.select("bucket_start", F.inline(F.array(vote))).where("priority is not null")
    counts = voting.groupBy("bucket_start", "priority").agg(F.count("*").alias("votes"))
    return counts.groupBy("bucket_start", rules.player(F.col("priority")).alias("player")).agg(F.sum("votes").alias("votes"))


def tune_attribution_settings(
    lines: DataFrame, roster: DataFrame, schedule: DataFrame, goals: DataFrame,
    widths: Sequence[int] = WIDTHS, min_votes: Sequence[int] = MIN_VOTES,
    words: Iterable[str] = GOAL_WORDS, fold=FOLD_PAIRS, sentinel: str = SENTINEL,
) -> DataFrame:
    """Precision and recall against the official goals for each bucket width and minimum vote.

    A bucket and a goal match if the bucket's scorer is the goal's player and the bucket
    starts from one width before the goal to 15 minutes after it. won counts buckets won by
    players, confirmed those that match a goal, found the goals that match a bucket.
    precision and recall are null where nothing was won or no goal is on record. Votes are
    counted once, for the largest width that divides all others, and added up from there.
    """
    for w in widths:
        check_bucket_minutes(w)
    counts = stored(vote_counts(lines, roster, gcd(*widths), words, fold), "vote-counts")
    secs = F.unix_seconds("bucket_start")
    wide = counts.select(F.explode(F.lit(list(widths))).alias("w"), "bucket_start", "player", "votes").select(
        "w", F.timestamp_seconds(secs - F.pmod(secs, F.col("w") * 60)).alias("start"), "player", "votes"
    )
    totals = wide.groupBy("w", "start", "player").agg(F.sum("votes").alias("votes"))
    best = totals.groupBy("w", "start").agg(F.min(F.struct((-F.col("votes")).alias("neg"), F.col("player").alias("player"))).alias("b"))
    won = stored(best.select("w", "start", F.col("b.player").alias("player"), (-F.col("b.neg")).alias("votes")).where(F.col("player") != sentinel), "won-buckets")
    times = bounded_broadcast(goal_wall_time(goals, schedule).select("goal_id", "player", F.unix_seconds("t").alias("t")))
    after = F.unix_seconds("start") - F.col("t")
    matches = won.join(times, "player").where((after >= F.col("w") * -60) & (after < 15 * 60))
    # The most votes with which a bucket or a goal has a match decide for every minimum at once.
    buckets = matches.select("w", "start", "votes").distinct().withColumn("kind", F.lit("confirmed"))
    found = matches.groupBy("w", "goal_id").agg(F.max("votes").alias("votes")).withColumn("kind", F.lit("found"))
    rows = won.select("w", "votes", F.lit("won").alias("kind")).unionByName(buckets.drop("start")).unionByName(found.drop("goal_id"))
    per_setting = rows.select("w", "kind", "votes", F.explode(F.lit(list(min_votes))).alias("m")).where("votes >= m").groupBy("w", "m").agg(
        *(F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("won", "confirmed", "found"))
    )
    grid = lines.sparkSession.createDataFrame([(w, m) for w in widths for m in min_votes], "w int, m int")
    official = goals.count()
    filled = {k: F.coalesce(k, F.lit(0).cast("long")) for k in ("won", "confirmed", "found")}
    return grid.join(per_setting, ["w", "m"], "left").withColumns(filled).select(
        F.col("w").alias("bucket_minutes"), F.col("m").alias("min_votes"), "won", "confirmed", "found",
        F.when(F.col("won") > 0, F.col("confirmed") / F.col("won")).alias("precision"),
        (F.col("found") / official if official else F.lit(None).cast("double")).alias("recall"),
    )
