"""How certain the leaderboard is, by resampling its votes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdscore.functions.patterns import MIN_VOTES
from crowdscore.session import stored

RUNS = 200


def _resample(runs: int):
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 1000):
                some = rows.iloc[at : at + 1000]
                votes = np.stack([np.random.Generator(np.random.Philox(s % (1 << 64))).poisson(v, runs) for s, v in zip(some["seed"].tolist(), some["votes"])])
                row, run = np.nonzero(votes)
                picked = some.iloc[row]
                yield pd.DataFrame({"bucket_key": picked["bucket_key"].values, "player": picked["player"].values, "run": run, "votes": votes[row, run]})

    return draw


def leaderboard_confidence(per_bucket: DataFrame, runs: int = RUNS, seed: int = 1, min_votes: int = MIN_VOTES, level: float = 0.9) -> DataFrame:
    """Per player: goals as counted and, over resampled votes, the usual range and how often they lead.

    per_bucket: bucket_key, player, votes. In each run every vote counts as often as chance
    has it, once on average, and the buckets elect anew; so the work grows with buckets and
    players and not with tweets. Only buckets that somebody won take part: of the many with a
    vote or two, chance alone would lift some over the minimum in every run. Columns: player, goals, mean_goals, low_goals and
    high_goals (between them lies the share `level` of all runs) and lead_share (of the runs
    led; players who lead together share the run). The same seed gives the same result.
    """
    most = F.max("votes").over(Window.partitionBy("bucket_key"))
    won = per_bucket.select("bucket_key", "player", "votes", most.alias("most")).where(F.col("most") >= min_votes)
    counts = stored(won.drop("most"), "vote-counts")
    seeded = counts.withColumn("seed", F.xxhash64("bucket_key", "player", F.lit(seed)))
    drawn = seeded.mapInPandas(_resample(runs), "bucket_key string, player string, run int, votes long")
    # Run -1 is the vote as it was cast.
    votes = drawn.unionByName(counts.select("bucket_key", "player", F.lit(-1).alias("run"), "votes"))
    best = F.min(F.struct((-F.col("votes")).alias("neg"), F.col("player").alias("player")))
    winners = votes.groupBy("run", "bucket_key").agg(best.alias("b")).where(F.col("b.neg") <= -min_votes)
    goals = stored(winners.groupBy("run", F.col("b.player").alias("player")).agg(F.count("*").alias("goals")), "goals-per-run")
    led = Window.partitionBy("run")
    ahead = goals.withColumn("ahead", F.col("goals") == F.max("goals").over(led))
    shared = ahead.withColumn("lead", F.when(F.col("ahead"), 1 / F.count(F.when(F.col("ahead"), 1)).over(led)).otherwise(0.0))
    resampled = F.col("run") >= 0
    per_player = shared.groupBy("player").agg(
        F.coalesce(F.max(F.when(~resampled, F.col("goals"))), F.lit(0).cast("long")).alias("goals"),
        F.collect_list(F.when(resampled, F.col("goals"))).alias("won"),
        (F.sum(F.when(resampled, F.col("lead")).otherwise(0.0)) / runs).alias("lead_share"),
    )
    # Runs in which a player won nothing have no row.
    ordered = F.sort_array(F.concat("won", F.array_repeat(F.lit(0).cast("long"), F.lit(runs) - F.size("won"))))
    low = int((1 - level) / 2 * (runs - 1))
    return per_player.withColumn("all", ordered).select(
        "player", "goals",
        (F.aggregate("all", F.lit(0).cast("long"), lambda a, g: a + g) / runs).alias("mean_goals"),
        F.get("all", F.lit(low)).alias("low_goals"), F.get("all", F.lit(runs - 1 - low)).alias("high_goals"), "lead_share",
    )
