"""Settings, goal words, the daily race and the leaderboard's certainty against plain-Python models."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
import regex

from crowdscore import jobs
from crowdscore.operators.confidence import leaderboard_confidence
from crowdscore.operators.goal_words import discover_goal_words
from crowdscore.plans.files import tune_files
from tests import brute
from tests.test_reports_against_brute_force import _dedupe, folder, world

MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def official(spark, folder):
    """Matches by id, and goals as (goal_id, player, time)."""
    matches = {m.match_id: m for m in jobs.table(spark, folder, "match_schedule").collect()}
    goals = []
    for g in jobs.table(spark, folder, "official_goals").collect():
        if g.match_id in matches:
            late = (15 if g.minute > 45 else 0) + (5 if g.minute > 90 else 0)
            goals.append((g.goal_id, g.player, matches[g.match_id].kickoff + MINUTE * (g.minute + (g.stoppage or 0) + late)))
    return matches, goals


def test_settings(spark, folder, world, official):
    votes = [(r.line_id, r.player) for r in jobs.match_first_name_fallback(spark, folder).collect()]
    _, goals = official
    every = jobs.table(spark, folder, "official_goals").count()
    want = set()
    for w in (5, 10, 15):
        per = defaultdict(Counter)
        for line, player in votes:
            t = world["recs"][line]["created"]
            per[t.replace(minute=t.minute - t.minute % w, second=0, microsecond=0)][player] += 1
        best = {s: min((-n, p) for p, n in c.items()) for s, c in per.items()}
        for m in (1, 3, 5, 10):
            won = {(s, p) for s, (n, p) in best.items() if -n >= m}
            pairs = [(s, g) for s, p in won for g, q, t in goals if p == q and t - MINUTE * w <= s < t + MINUTE * 15]
            confirmed, found = len({s for s, _ in pairs}), len({g for _, g in pairs})
            want.add((w, m, len(won), confirmed, found, confirmed / len(won) if won else None, found / every if every else None))
    assert {tuple(r) for r in jobs.tune_attribution_settings(spark, folder).collect()} == want


def test_settings_over_files(spark, folder, tmp_path):
    jobs.table(spark, folder, "tweet_lines").select("value").where("not value rlike '[\\r\\n]'").write.text(str(tmp_path / "lines"))
    (tmp_path / "roster.csv").write_text(jobs.table(spark, folder, "roster_files").where("roster_id = 1").first().content, newline="")
    record = jobs._official(spark, folder)
    got = tune_files(spark, str(tmp_path / "lines"), str(tmp_path / "roster.csv"), *record, widths=[30], min_votes=[2, 4], words=["goal"]).collect()
    assert sorted((r.bucket_minutes, r.min_votes) for r in got) == [(30, 2), (30, 4)] and any(r.won for r in got)


def test_goal_words(spark, folder, world, official):
    matches, goals = official
    names = {a for r in jobs.roster_name_parts(spark, folder).collect() for a in (r.surname, r.first_name) if a}
    hot, calm, size = Counter(), Counter(), Counter()
    for line, _ in _dedupe(world).values():
        t, text = world["recs"][line]["created"], world["recs"][line]["text"]
        if t is None:
            continue
        if any(g <= t < g + MINUTE * 5 for _, _, g in goals):
            count, kind = hot, "hot"
        elif any(m.kickoff - MINUTE * 15 <= t < m.kickoff + MINUTE * 150 for m in matches.values()):
            count, kind = calm, "calm"
        else:
            continue
        size[kind] += 1
        count.update(set(regex.findall(r"[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*", text.lower())))
    want = {}
    for word, n in hot.items():
        lift = ((n + 0.5) / (size["hot"] + 1)) / ((calm[word] + 0.5) / (size["calm"] + 1))
        if n >= 3 and lift >= 2 and brute.normalize(word) not in names:
            want[word] = (n, calm[word], pytest.approx(lift), word in brute.GOALS)
    found = discover_goal_words(jobs._records(spark, folder), jobs.load_roster(spark, folder), *jobs._official(spark, folder), min_hot=3)
    assert {r.word: (r.hot, r.calm, r.lift, r.known) for r in found.collect()} == want and want


def test_race(spark, folder):
    won = [(r.bucket_start.date(), r.scorer) for r in jobs.attribute_scorers(spark, folder).collect() if r.scorer != "NO REAL GOAL"]
    want = set()
    for day in {d for d, _ in won}:
        total, today = Counter(s for d, s in won if d <= day), Counter(s for d, s in won if d == day)
        want |= {(day, s, today[s], n, 1 + sum(m > n for m in total.values())) for s, n in total.items()}
    assert {tuple(r) for r in jobs.top_scorer_race(spark, folder).collect()} == want


def test_confidence(spark):
    rows = [(f"b{i}", "Sure", 40) for i in range(5)] + [("b9", "Close", 3), ("b8", "Even", 30), ("b8", "Odd", 30)]
    rows += [(f"w{i}", "Weak", 2) for i in range(50)]
    votes = spark.createDataFrame(rows, "bucket_key string, player string, votes long")
    got = {r.player: r for r in leaderboard_confidence(votes, runs=2000).collect()}
    assert (got["Sure"].goals, got["Sure"].low_goals, got["Sure"].high_goals, got["Sure"].lead_share) == (5, 5, 5, 1)
    # Three votes reach the minimum of three again in 57.7% of all draws.
    assert got["Close"].mean_goals == pytest.approx(0.577, abs=0.04) and got["Close"].goals == 1
    assert got["Even"].mean_goals + got["Odd"].mean_goals == pytest.approx(1, abs=0.01)
    assert "Weak" not in got
    assert (got["Odd"].goals, got["Odd"].low_goals, got["Odd"].high_goals) == (0, 0, 1)
    again = leaderboard_confidence(votes.repartition(5), runs=2000).collect()
    assert {r.player: r for r in again} == got
    assert leaderboard_confidence(votes.limit(0)).isEmpty()


def test_confidence_over_the_tables(spark, folder):
    got = jobs.leaderboard_confidence(spark, folder).collect()
    board = {r.scorer: r.goals for r in jobs.top_scorers(spark, folder).collect() if r.scorer != "NO REAL GOAL"}
    assert {r.player: r.goals for r in got if r.goals} == board
    assert all(r.low_goals <= r.high_goals and 0 <= r.lead_share <= 1 for r in got)
