"""Missed goals and crowd results against plain-Python models."""

from collections import Counter
from datetime import timedelta

import regex

from crowdscore import jobs
from tests import brute
from tests.test_reports_against_brute_force import _dedupe, folder, world
from tests.test_settings_words_and_race import MINUTE, official


def test_missed_goals(spark, folder, world, official):
    _, goals = official
    votes = Counter((brute.bucket(world["recs"][r.line_id]["created"])[1], r.player) for r in jobs.match_first_name_fallback(spark, folder).collect())
    scorer = {r.bucket_start: r.scorer for r in jobs.attribute_scorers(spark, folder).collect()}
    tweets = Counter(brute.bucket(r["created"])[1] for r in world["recs"].values() if r["created"])
    goal_tweets = Counter(s for _, s, _ in world["goal"].values())
    want = {r.goal_id: (0, 0, 0, None, "no_match") for r in jobs.table(spark, folder, "official_goals").collect()}
    for goal_id, player, t in goals:
        near = {s for s in tweets if t - MINUTE * 5 <= s < t + MINUTE * 15}
        a, b, own = sum(tweets[s] for s in near), sum(goal_tweets[s] for s in near), [votes[s, player] for s in near]
        others = Counter()
        for (s, p), n in votes.items():
            if s in near and p != player:
                others[p] += n
        rival = min(((-n, p) for p, n in others.items()), default=(0, None))[1]
        outcome = (
            "found" if any(scorer.get(s) == player for s in near) else "no_tweets" if not a else "no_goal_tweets" if not b
            else "no_votes" if not sum(own) else "too_few_votes" if max(own) < 3 else "outvoted"
        )
        want[goal_id] = (a, b, sum(own), rival, outcome)
    got = {r.goal_id: tuple(r)[1:] for r in jobs.explain_missed_goals(spark, folder).collect()}
    assert got == want
    assert {r.goal_id for r in jobs.official_goal_recall(spark, folder).collect() if r.detected} == {g for g, w in want.items() if w[4] == "found"}


def test_crowd_results(spark, folder, world, official):
    matches, _ = official
    credited = Counter((g.match_id, g.credited_to) for g in jobs.table(spark, folder, "official_goals").collect())
    want = {}
    for m in matches.values():
        votes = Counter()
        for line, _ in _dedupe(world).values():
            r = world["recs"][line]
            flat = r["text"].replace("\n", " ")
            score = regex.search(r"(?<![0-9-])([0-9])(?:-| - )([0-9])(?![0-9-])", flat)
            tags = {t.lower() for t in r["tags"] or []}
            if r["created"] and brute.SCORE.search(flat) and score and m.hashtag.lower().lstrip("#") in tags:
                votes[int(score[1]), int(score[2])] += m.kickoff + MINUTE * 105 <= r["created"] < m.kickoff + MINUTE * 150
        votes = +votes
        n, *score = min((-n, *s) for s, n in votes.items()) if votes else (0, None, None)
        real = [credited[m.match_id, m.home], credited[m.match_id, m.away]]
        want[m.match_id] = (*score, -n, votes.total(), *real, score == real if votes else None)
    assert {r.match_id: tuple(r)[1:] for r in jobs.crowd_match_results(spark, folder).collect()} == want
