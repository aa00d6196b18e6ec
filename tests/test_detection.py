"""Goal detection: goal words, scorelines, the '$' and line-terminator rules, dates and buckets."""

import pytest

from tests.helpers import lines_df, tweet_line

from crowdscore.operators.detect import detect_goal_tweets


def _kept(spark, texts, created_at="Thu Jul 03 05:17:20 +0000 2031"):
    df = lines_df(spark, [tweet_line(t, created_at) for t in texts])
    got = {r.line_id for r in detect_goal_tweets(df).collect()}
    return [i + 1 in got for i in range(len(texts))]


CASES = [
    ("we did not score!", False),
    ("مرحبا #cup 1st Goal today…", True),
    ("what a ゴール!", True),
    ("it is 1-1!", True),
    ("#GOAL", True),
    ("x ประตู!", True),
    ("⚽️goal", True),
    ("goals motor goal_x golé", False),
    ("ナイスゴール", False),
    ("agoal", False),
    ("3 - 0", True),
    ("(3-1)", True),
    ("2031-06-14", True),
    ("1 -0 or 1:0", False),
    ("١-٠", False),
    ("goal $5", False),
    ("$5 goal", True),
    ("1-0 $5", True),
    ("a\ngoal", True),
    ("a\rgoal", False),
    ("goal\ra", True),
    ("1-0\rx", False),
    ("goal x", True),
    ("x goal", False),
    ("Doelpunt!", True),
    ("TOR für uns", True),
    ("tornado", False),
]


def test_goal_word_and_scoreline_cases(spark):
    texts = [t for t, _ in CASES]
    assert _kept(spark, texts) == [k for _, k in CASES]


def test_text_is_flattened_but_otherwise_unchanged(spark):
    df = lines_df(spark, [tweet_line("GOAL\nby\tMüller\r!")])
    row = detect_goal_tweets(df).collect()[0]
    assert row.text == "GOAL by\tMüller\r!"


@pytest.mark.parametrize(
    "created_at,key,start",
    [
        ("Thu Jul 03 05:04:59 +0000 2031", "20310703050", "2031-07-03 05:00:00"),
        ("Thu Jul 03 05:05:00 +0000 2031", "20310703051", "2031-07-03 05:05:00"),
        ("Thu Jul 03 05:55:00 +0000 2031", "203107030511", "2031-07-03 05:55:00"),
        ("Thu Jul 03 01:04:59 +0200 2031", "20310702230", "2031-07-02 23:00:00"),
        ("Mon Jul 03 05:17:20 +0000 2031", "20310703053", "2031-07-03 05:15:00"),
    ],
)
def test_bucket_keys(spark, created_at, key, start):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = detect_goal_tweets(lines_df(spark, [tweet_line("goal", created_at)])).collect()
    assert [(r.bucket_key, str(r.bucket_start)) for r in rows] == [(key, start)]


def test_bucket_keys_ignore_session_time_zone(spark):
    df = lines_df(spark, [tweet_line("goal", "Thu Jul 03 23:59:59 +0000 2031")])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        key = detect_goal_tweets(df).collect()[0].bucket_key
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert key == "203107032311"


@pytest.mark.parametrize(
    "created_at",
    ["Tue Jun 31 05:17:20 +0000 2031", "junk", "Sun Jun 15 20:11:00 CEST 2031", "Thu Jul 3 05:17:20 +0000 2031",
     "Xyz Jul 03 05:17:20 +0000 2031", "Thu Jul 03 05:17:20 +0000 2031 extra", ""],
)
def test_unreadable_dates_drop_the_tweet(spark, created_at):
    assert _kept(spark, ["goal"], created_at) == [False]


def test_repeated_lines_are_each_kept(spark):
    v = tweet_line("goal")
    assert detect_goal_tweets(lines_df(spark, [v, v, v])).count() == 3


def test_whole_text_search_without_compat(spark):
    texts = ["goal $5", "a\rgoal", "1-0\rx", "x goal"]
    df = lines_df(spark, [tweet_line(t) for t in texts])
    kept = {r.line_id for r in detect_goal_tweets(df, compat=False).collect()}
    assert kept == {1, 2, 3, 4}


def test_detection_flattens_each_text_once(spark):
    plan = detect_goal_tweets(lines_df(spark, [tweet_line("goal")]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("replace(text") == 1 and "translate(" not in plan
