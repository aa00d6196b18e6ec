"""The three jobs and the whole run over files: input paths or globs in, a new output folder out.

These mirror a file-based workflow: detection writes goal tweets as 'bucket TAB text',
attribution reads such folders (or raw lines) and writes 'bucket TAB scorer', the tally
reads scorer folders of any number of runs and writes 'scorer TAB goals'. Output
folders must not exist yet; a missing roster or input raises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.functions.patterns import FOLD_PAIRS, MIN_VOTES, SENTINEL
from crowdscore.operators.attribute import attribute_scorers
from crowdscore.operators.detect import detect_goal_tweets
from crowdscore.operators.settings import tune_attribution_settings
from crowdscore.operators.tally import goals_per_player, leaderboard_sort, scorer_lines_to_scorers
from crowdscore.plans.leaderboard import top_scorers
from crowdscore.sources.lines import read_line_files
from crowdscore.sources.roster import load_roster_file
from crowdscore.sources.stage_files import split_stage_line, write_stage_tsv


def _stage_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.option("lineSep", "\n").text(list(paths))


def detect_files(spark: SparkSession, inputs: Sequence[str] | str, output: str, **settings) -> DataFrame:
    """Raw tweet line files to a goal-tweet folder; returns the goal tweets.

    settings are those of detect_goal_tweets: minutes, words, compat.
    """
    goal = detect_goal_tweets(read_line_files(spark, inputs), **settings)
    write_stage_tsv(goal, "bucket_key", "text", output)
    return goal


def attribute_files(
    spark: SparkSession, inputs: Sequence[str] | str, roster_path: str, output: str,
    min_votes: int = MIN_VOTES, sentinel: str = SENTINEL, fold=FOLD_PAIRS, compat: bool = True,
) -> DataFrame:
    """Goal-tweet folders to a scorer folder; returns (bucket_key, scorer, votes)."""
    k, v = split_stage_line(F.col("value"))
    saved = _stage_lines(spark, inputs).where(F.instr("value", "\t") > 0).select(
        F.monotonically_increasing_id().alias("line_id"), k.alias("bucket_key"), v.alias("text")
    ).where(F.col("text") != "")
    roster = load_roster_file(spark, roster_path)
    scorers = attribute_scorers(saved, roster, min_votes, sentinel, ("bucket_key",), fold, compat)
    write_stage_tsv(scorers, "bucket_key", "scorer", output)
    return scorers


def tally_files(spark: SparkSession, inputs: Sequence[str] | str, output: str) -> DataFrame:
    """Scorer folders of one or more runs to 'scorer TAB goals'; returns the ranked leaderboard."""
    goals = goals_per_player(scorer_lines_to_scorers(_stage_lines(spark, inputs)))
    write_stage_tsv(goals.select("scorer", F.col("goals").cast("string").alias("goals")), "scorer", "goals", output)
    return leaderboard_sort(goals)


def top_scorers_files(
    spark: SparkSession, inputs: Sequence[str] | str, roster_path: str, output: str,
    **settings,
) -> DataFrame:
    """Raw line files and a roster file to the leaderboard folder ('scorer TAB goals'); returns
    the ranked leaderboard.

    settings are those of top_scorers: minutes, min_votes, sentinel, include_sentinel, words,
    fold, compat, and goal_tweets_out and scorers_out, which save the stages between.
    """
    board = top_scorers(read_line_files(spark, inputs), load_roster_file(spark, roster_path), **settings)
    write_stage_tsv(board.select("scorer", F.col("goals").cast("string").alias("goals")), "scorer", "goals", output)
    return board


def tune_files(
    spark: SparkSession, inputs: Sequence[str] | str, roster_path: str, schedule: DataFrame, goals: DataFrame, **settings
) -> DataFrame:
    """Precision and recall over raw line files for several settings, against the official record.

    settings are those of tune_attribution_settings: widths, min_votes, words, fold, sentinel.
    """
    return tune_attribution_settings(read_line_files(spark, inputs), load_roster_file(spark, roster_path), schedule, goals, **settings)
