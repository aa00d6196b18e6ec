"""The pipeline agrees with a slow, independent model on the small and the odd tables."""

import os

import pytest

from tests import brute

from crowdscore import jobs
from crowdscore.operators import detect


def _lines(spark, folder):
    return [(r.line_id, r.value) for r in jobs.table(spark, folder, "tweet_lines").select("line_id", "value").collect()]


def _roster_content(spark, folder, rid=1):
    return [r.content for r in jobs.table(spark, folder, "roster_files").where(f"roster_id = {rid}").collect()][0]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def model(spark, folder):
    lines = _lines(spark, folder)
    recs = brute.roster_records(_roster_content(spark, folder))
    al = brute.aliases(recs)
    goal = brute.detect(lines)
    votes = brute.votes(goal, al)
    scorers = brute.elect((v[0], v[2]) for v in votes.values())
    return {"lines": lines, "recs": recs, "aliases": al, "goal": goal, "votes": votes, "scorers": scorers}


def test_roster_matches_model(spark, folder, model):
    got = [(r.pos, r.player, r.country) for r in jobs.load_roster(spark, folder).orderBy("pos").collect()]
    assert got == model["recs"]


def test_detection_matches_model(spark, folder, model):
    got = {r.line_id: (r.bucket_key, r.bucket_start.replace(tzinfo=None), r.text)
           for r in jobs.detect_goal_tweets(spark, folder).collect()}
    want = {k: (v[0], v[1].replace(tzinfo=None), v[2]) for k, v in model["goal"].items()}
    assert len(want) > 0
    assert got == want


def test_mentions_match_regex_theta_join(spark, folder, model):
    got = {(r.line_id, r.pos, r.tier, r.alias) for r in jobs.mention_join(spark, folder).collect()}
    want = brute.mentions(model["goal"], model["aliases"])
    assert len(want) > 0
    assert got == want


def test_votes_match_model(spark, folder, model):
    got = {r.line_id: (r.bucket_key, r.pos, r.player, r.tier) for r in jobs.match_first_name_fallback(spark, folder).collect()}
    assert got == model["votes"]


def test_scorers_match_model(spark, folder, model):
    got = {r.bucket_key: (r.scorer, r.votes) for r in jobs.attribute_scorers(spark, folder).collect()}
    assert got == model["scorers"]


def test_leaderboard_matches_model(spark, folder, model):
    got = [(r.scorer, r.goals, r.rank) for r in jobs.top_scorers(spark, folder).collect()]
    assert got == brute.leaderboard(model["scorers"])
    assert sum(g for _, g, _ in got) == len(model["scorers"])
