"""The leaderboard as three jobs handing over 'key TAB value' folders, resumable after a stop.

Each stage has one folder. It is written elsewhere first and takes its place once it is
complete, so a stopped and restarted run leaves the same stage files as one that was never
stopped. Complete stages are reused; what an incomplete one left is set aside.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.functions.patterns import MIN_VOTES, SENTINEL
from crowdscore.operators.attribute import attribute_scorers
from crowdscore.operators.detect import detect_goal_tweets
from crowdscore.operators.tally import leaderboard_sort, scorer_lines_to_scorers
from crowdscore.session import move_folder, path_exists
from crowdscore.sources.stage_files import split_stage_line, write_stage_tsv

STAGES = ("goal_definer_output", "goal_scorer_definer_output", "goal_player_count_output")


def read_stage_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a stage folder split only at LF, so a CR inside a text stays in its line."""
    return spark.read.option("lineSep", "\n").text(path)


def _run_stage(spark: SparkSession, base: str, stage: str, build, key: str, value: str) -> str:
    folder, attempt = f"{base}/{stage}", f"{base}/.attempts/{stage}-{uuid.uuid4().hex[:12]}"
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return folder
    write_stage_tsv(build(), key, value, attempt)
    if path_exists(spark, folder):
        move_folder(spark, folder, f"{attempt}-before")
    move_folder(spark, attempt, folder)
    return folder


def top_scorers_staged(
    spark: SparkSession,
    lines: DataFrame,
    roster: DataFrame,
    run_folder: str,
    min_votes: int = MIN_VOTES,
    sentinel: str = SENTINEL,
) -> DataFrame:
    """Detect, attribute and tally as three file-connected jobs under run_folder; returns the ranked leaderboard."""
    base = run_folder.rstrip("/")
    s1 = _run_stage(spark, base, STAGES[0], lambda: detect_goal_tweets(lines), "bucket_key", "text")

    def stage2():
        k, v = split_stage_line(F.col("value"))
        saved = read_stage_lines(spark, s1).where(F.instr("value", "\t") > 0).select(
            F.monotonically_increasing_id().alias("line_id"), k.alias("bucket_key"), v.alias("text")
        ).where(F.col("text") != "")
        return attribute_scorers(saved, roster, min_votes, sentinel, keep=("bucket_key",))

    s2 = _run_stage(spark, base, STAGES[1], stage2, "bucket_key", "scorer")

    def stage3():
        scorers = scorer_lines_to_scorers(read_stage_lines(spark, s2))
        return scorers.groupBy("scorer").agg(F.count(F.lit(1)).cast("string").alias("goals"))

    s3 = _run_stage(spark, base, STAGES[2], stage3, "scorer", "goals")
    k, v = split_stage_line(F.col("value"))
    final = read_stage_lines(spark, s3).select(k.alias("scorer"), v.cast("bigint").alias("goals"))
    return leaderboard_sort(final)
