"""Reports whose exact columns other jobs rely on, with rows checked against their definitions."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from crowdscore import jobs
from crowdscore.operators.roster_checks import unreachable_roster_players
from crowdscore.sources.roster import load_roster
from tests.helpers import INVENTED_ROSTER, lines_df, roster_df, tweet_line


def test_stage_lines_hold_the_tally(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.write_stage_tsv(spark, folder)
    assert got.columns == ["line"]
    assert sorted(r.line for r in got.collect()) == sorted(f"{r.scorer}\t{r.goals}" for r in jobs.tally_scorer_files(spark, folder).collect())


def test_votes_by_tier_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.vote_tier_breakdown(spark, folder)
    assert got.columns == ["player", "votes", "surname_votes", "first_name_votes", "buckets_won"]
    votes = jobs.match_first_name_fallback(spark, folder).collect()
    assert {r.player: r.votes for r in got.collect()} == Counter(r.player for r in votes)
    assert all(r.votes == r.surname_votes + r.first_name_votes for r in got.collect())


def test_tweet_volume_has_the_bucket_start(spark, data_dir):
    got = jobs.tweet_volume_per_bucket(spark, os.path.join(data_dir, "sf0.001"))
    assert got.columns == ["bucket_key", "bucket_start", "tweets", "goal_tweets", "users"]
    buckets = Counter(tuple(r)[1:] for r in jobs.five_minute_bucket(spark, os.path.join(data_dir, "sf0.001")).collect())
    assert {(r.bucket_key, r.bucket_start): r.tweets for r in got.collect()} == buckets


def test_part_of_a_hyphenated_first_name_can_belong_to_others(spark):
    """Invented players: 'Jan-Erik' also names the earlier Jan."""
    records = ["Jan KOWAL;N;1", "Ana RIVERA;N;1", "Jan-Erik RIVERA;N;1", "Bo RIVERA;N;1"]
    got = unreachable_roster_players(load_roster(roster_df(spark, records), 1))
    assert [tuple(r) for r in got.select("player").collect()] == [("Jan-Erik RIVERA",)] and got.columns == ["pos", "player"]


def test_surname_owners_and_votes_by_language(spark):
    """Tweets made up for the test: Rivera is the surname of two players, Dana a first name."""
    folder = tempfile.mkdtemp(prefix="tables-")
    values = [
        tweet_line("GOAL Tavo, not Rivera", lang="es"), tweet_line("GOAL Dana! Dana!", lang="es"), tweet_line("Rivera rests", lang="es"),
        tweet_line("2-1 and nobody knows", lang="fr"), tweet_line("GOAL Mueller to Rivera"), tweet_line("GOAL Rivera", "no date"), "not json",
    ]
    lines_df(spark, values).withColumn("received_at", F.current_timestamp()).write.parquet(f"{folder}/tweet_lines.parquet")
    roster_df(spark, INVENTED_ROSTER).write.parquet(f"{folder}/roster_files.parquet")
    got = jobs.match_surname(spark, folder)
    assert got.columns == ["line_id", "pos", "player"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, "Ana RIVERA"), (5, 1, "Ana RIVERA")]
    got = jobs.tweets_per_language(spark, folder)
    assert got.columns == ["lang", "tweets", "goal_tweets", "votes"]
    assert {tuple(r) for r in got.collect()} == {("es", 3, 2, 2), ("fr", 1, 1, 0), (None, 2, 1, 1)}
