"""Scorer attribution on an invented roster: priority, tiers, boundaries and elections."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import INVENTED_ROSTER, lines_df, roster_df, tweet_line

from crowdscore.operators import attribute as att
from crowdscore.operators.detect import detect_goal_tweets
from crowdscore.sources.roster import load_roster


@pytest.fixture(scope="module")
def roster(spark):
    return load_roster(roster_df(spark, INVENTED_ROSTER))


def _vote(spark, roster, texts):
    df = lines_df(spark, [tweet_line(t) for t in texts])
    votes = {r.line_id: r.player for r in att.attribute_votes(detect_goal_tweets(df), roster).collect()}
    return [votes.get(i + 1) for i in range(len(texts))]


MATCH_CASES = [
    ("1-0 Kowal beats Müller", "Ben MUELLER"),
    ("1-0 Ana and Solberg", "Jan-Erik SOLBERG"),
    ("1-0 Dana Rivera", "Ana RIVERA"),
    ("1-0 Dana", "Dana RIVERA"),
    ("1-0 Jan-Erik", "Jan-Erik SOLBERG"),
    ("1-0 Jan Erik", "Jan KOWAL"),
    ("1-0 Tavo's shot", "TAVO"),
    ("1-0 ⚽️Tavo", "TAVO"),
    ("1-0 van Riveras", None),
    ("1-0 Rivera $5 Kowal", "Jan KOWAL"),
    ("goal\u2028Rivera", None),
    ("1-0 goal\tRivera", None),
    ("1-0 MÜLLER", "Ben MUELLER"),
    ("1-0 kim", "KIM Minho"),
    ("1-0 minho", "KIM Minho"),
    ("1-0 nobody here", None),
    ("1-0 Doren", "Carl VAN DOREN"),
    ("1-0 Rivera\u0301", None),
]


def test_match_cases(spark, roster):
    assert _vote(spark, roster, [t for t, _ in MATCH_CASES]) == [p for _, p in MATCH_CASES]


def test_three_player_roster_cases(spark):
    roster = load_roster(roster_df(spark, ["Clint DEMPSEY;USA;1", "John BROOKS;USA;3", "Thomas MUELLER;GER;1"]))
    texts = ["we did not score!", "RT 2-1. Clint Dempsey, then John Brooks", "that was Mueller", "that was Müller", "that was Thomas"]
    df = lines_df(spark, [tweet_line(t if "2-1" in t else "goal " + t) for t in texts])
    votes = {r.line_id: r.player for r in att.attribute_votes(detect_goal_tweets(df), roster).collect()}
    assert [votes.get(i + 1) for i in range(len(texts))] == [None, "Clint DEMPSEY", "Thomas MUELLER", "Thomas MUELLER", "Thomas MUELLER"]


def _elect(spark, votes, parts=1):
    df = spark.createDataFrame([("b", p) for p in votes], "bucket_key string, player string").repartition(parts)
    return [(r.scorer, r.votes) for r in att.elect(df).collect()]


@pytest.mark.parametrize(
    "votes,want",
    [
        (["A"] * 3 + ["B"], [("A", 3)]),
        (["A", "A", "B", "B"], [("NO REAL GOAL", 2)]),
        (["B"] * 3 + ["A"] * 3, [("A", 3)]),
        (["A"] * 5 + ["B"], [("A", 5)]),
        ([], []),
    ],
)
def test_elections(spark, votes, want):
    assert _elect(spark, votes) == want


def test_election_does_not_depend_on_partitioning(spark):
    assert _elect(spark, ["A"] * 1000, 1) == _elect(spark, ["A"] * 1000, 16) == [("A", 1000)]


def test_bucket_winner_total_and_breakdown(spark):
    df = spark.createDataFrame([("b", "A", 3), ("b", "B", 3), ("b", "C", 1)], "bucket_key string, player string, votes bigint")
    w = att.bucket_winner(df).collect()[0]
    assert (w.player, w.votes, w.total) == ("A", 3, 7)
    places = {r.player: (r.place, round(r.share, 4)) for r in att.bucket_vote_breakdown(df).collect()}
    assert places == {"A": (1, 0.4286), "B": (2, 0.4286), "C": (3, 0.1429)}


def test_each_goal_tweet_votes_at_most_once(spark, roster):
    df = lines_df(spark, [tweet_line("goal Rivera Mueller Tavo Dana Jan Kim")] * 4)
    votes = att.attribute_votes(detect_goal_tweets(df), roster)
    assert votes.groupBy("line_id").count().where(F.col("count") > 1).count() == 0
    assert votes.count() == 4


def test_fold_and_compat_parameters(spark, roster):
    df = lines_df(spark, [tweet_line("1-0 Rodríguez"), tweet_line("goal x $5 Tavo\tKowal")])
    goal = detect_goal_tweets(df, compat=False)
    r2 = load_roster(roster_df(spark, ["Ana RODRIGUEZ;N;F"]))
    plain = att.attribute_votes(goal, r2).count()
    folded = att.attribute_votes(goal, r2, pairs=(("í", "i"),)).count()
    assert (plain, folded) == (0, 1)
    votes = {r.line_id: r.player for r in att.attribute_votes(goal, roster, compat=False).collect()}
    assert votes[2] == "TAVO"
