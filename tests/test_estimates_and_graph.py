"""Estimators stay within their stated error; graph jobs match plain-Python versions; the
learned detector is at least as accurate as the rule under cross-validation."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crowdscore import jobs
from crowdscore.operators import classifier, decode, graph, labels


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_distinct_estimates(spark, folder):
    exact = jobs.dedupe_tweets_by_id(spark, folder).count()
    est = jobs.approx_distinct_tweets(spark, folder).collect()[0].tweets_est
    assert abs(est - exact) <= 0.02 * exact
    recs = jobs._dated_records(spark, folder)
    from crowdscore.functions.dates import bucket_key

    exact_users = {r.k: r.n for r in recs.groupBy(bucket_key(F.col("created")).alias("k")).agg(F.countDistinct("user_id").alias("n")).collect()}
    est_users = {r.bucket_key: r.users_est for r in jobs.approx_distinct_users_per_bucket(spark, folder).collect()}
    assert set(est_users) == set(exact_users)
    for k, n in exact_users.items():
        assert abs(est_users[k] - n) <= max(5, 0.05 * n)


def test_vote_percentiles_rank_error(spark, folder):
    totals = sorted(r.total for r in jobs.bucket_winner(spark, folder).collect())
    n = len(totals)
    for r in jobs.approx_vote_percentiles(spark, folder).collect():
        target = -(-int(r.q * n * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.votes]
        assert ranks and min(abs(p - target) for p in ranks) <= max(1, 0.01 * n)


def test_top_hashtags_bounds(spark, folder):
    deduped = jobs._deduped(spark, folder, "created", "hashtags").where(F.col("created").isNotNull()).collect()
    exact = Counter(t for r in deduped if r.hashtags for t in {x.lower() for x in r.hashtags})
    n_pairs = sum(exact.values())
    got = {r.hashtag: r.tweets_est for r in jobs.approx_top_hashtags(spark, folder).collect()}
    assert len(got) <= 20
    for t, e in got.items():
        assert abs(e - exact[t]) <= 0.001 * n_pairs
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for t, c in exact.items():
        if c > twentieth + 0.002 * n_pairs:
            assert t in got
        if c < twentieth - 0.002 * n_pairs:
            assert t not in got


def _python_pagerank(sets, d=0.85, iters=2000):
    w = defaultdict(float)
    for members, mult in sets:
        for a in members:
            for b in members:
                if a != b:
                    w[(a, b)] += mult
    nodes = sorted({a for a, _ in w})
    out = {a: sum(v for (x, _), v in w.items() if x == a) for a in nodes}
    s = {a: 1 / len(nodes) for a in nodes}
    for _ in range(iters):
        s = {a: (1 - d) / len(nodes) + d * sum(s[b] * w.get((b, a), 0) / out[b] for b in nodes) for a in nodes}
    return s, w


def test_pagerank_and_components_small_graph(spark):
    sets = [([1, 2], 3), ([2, 3], 1), ([1, 2, 3], 2), ([4, 5], 6), ([5, 6], 1), ([7, 8], 5)]
    df = spark.createDataFrame(sets, "members array<int>, mult bigint")
    roster = spark.createDataFrame([(i, f"P{i}") for i in range(1, 9)], "pos int, player string")
    got = {r.pos: r.score for r in graph.comention_pagerank(df, roster).collect()}
    want, w = _python_pagerank(sets)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9
    with pytest.raises(RuntimeError):
        graph.comention_pagerank(df, roster, max_steps=5)
    assert graph.comention_pagerank(df.limit(0), roster).count() == 0
    comps = {r.pos: (r.component, r.size) for r in graph.comention_components(df, 5).collect()}
    assert comps == {1: (1, 2), 2: (1, 2), 4: (4, 2), 5: (4, 2), 7: (7, 2), 8: (7, 2)}


def test_learned_detector_matches_or_beats_rule(spark, folder):
    tweets = decode.parse_tweets(jobs._lines(spark, folder)).select("line_id", "text")
    verdicts = labels.line_verdicts(jobs._usable_labels(spark, folder))
    result = classifier.train_and_score(tweets, verdicts)
    assert result.cv_accuracy >= result.rule_accuracy
    rows = result.scores.collect()
    assert len(rows) == tweets.count()
    assert all(0 <= r.p_goal <= 1 and r.is_goal == (r.p_goal >= 0.5) for r in rows)
