"""Run audits, lateness limits, reporter trust and purged votes against plain-Python models."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from crowdscore import jobs
from crowdscore.operators.trust import reporter_trust
from crowdscore.plans.purge import PurgedVotes, decode_batch
from tests import brute
from tests.helpers import INVENTED_ROSTER, roster_df, tweet_line
from tests.test_reports_against_brute_force import _dedupe, folder, world


@pytest.fixture(scope="module")
def rules(spark, folder):
    rosters = {r.roster_id: r.content for r in jobs.table(spark, folder, "roster_files").collect()}
    return brute.aliases(brute.roster_records(rosters[1]))


@pytest.fixture(scope="module")
def votes(world, rules):
    """line_id to (bucket_key, player)."""
    return {line: (v[0], v[2]) for line, v in brute.votes(world["goal"], rules).items()}


def _fields(value):
    parts = value.split("\t")
    return (parts[0], parts[1]) if len(parts) > 1 and parts[1] else None


def test_run_audit(spark, folder, rules):
    goal, saved = {}, {}
    for r in jobs.table(spark, folder, "goal_tweet_lines").collect():
        run, inside, _ = r.source_file.partition("/goal_definer_output")
        if inside and _fields(r.value):
            key, text = _fields(r.value)
            goal[r.line_id] = ((run, key), None, text)
    for r in jobs.table(spark, folder, "scorer_lines").collect():
        run, inside, _ = r.source_file.partition("/goal_scorer_definer_output")
        if inside and _fields(r.value):
            key, name = _fields(r.value)
            saved[run, key] = max(saved.get((run, key), (datetime.min, 0, "")), (r.modified_at, r.line_id, name))
    recount = brute.elect((v[0], v[2]) for v in brute.votes(goal, rules).values())
    want = set()
    for at in saved.keys() | recount.keys():
        a, b = saved.get(at, (0, 0, None))[2], recount.get(at, (None,))[0]
        want.add((*at, a, b, "not_saved" if a is None else "no_votes" if b is None else "same" if a == b else "different"))
    assert {tuple(r) for r in jobs.audit_saved_runs(spark, folder).collect()} == want and want


def test_lateness_limits(spark, folder, world, votes):
    dated = sorted((r["received"], r["created"], line) for line, r in world["recs"].items() if r["created"])
    newest, before, lag = None, {}, {}
    for received, created, line in dated:
        before.setdefault(received, newest)
        lag[line] = before[received] - created if before[received] else timedelta(0)
        newest = max(newest or created, created)
    every = brute.elect(votes.values())
    want = set()
    for m in (1, 10, 60, 1440, 10080):
        late = {line for line in lag if lag[line] > timedelta(minutes=m)}
        left = brute.elect(v for line, v in votes.items() if line not in late)
        changed = sum(left.get(b, (None,))[0] != s for b, (s, _) in every.items())
        want.add((m, len(late & world["goal"].keys()), len(late & votes.keys()), changed))
    assert {tuple(r) for r in jobs.lateness_limit_cost(spark, folder).collect()} == want


def _trust(found, rounds=10):
    """Trust from a set of (user, bucket, player)."""
    trust = dict.fromkeys((u for u, _, _ in found), 1.0)
    for _ in range(rounds):
        named, total, support = Counter(), Counter(), defaultdict(list)
        for u, b, p in found:
            named[b, p] += trust[u]
            total[b] += trust[u]
        for u, b, p in found:
            support[u].append(named[b, p] / total[b])
        trust = {u: sum(s) / len(s) for u, s in support.items()}
    return {u: (sum(x[0] == u for x in found), pytest.approx(t)) for u, t in trust.items()}


def test_reporter_trust(spark, folder, world, votes):
    found = {(world["recs"][line]["user_id"], *votes[line]) for line, _ in _dedupe(world).values() if line in votes}
    found = {x for x in found if x[0] is not None}
    accounts = Counter(b for _, b in {(u, b) for u, b, _ in found})
    found = {x for x in found if accounts[x[1]] >= 3}
    assert {r.user_id: (r.reports, r.trust) for r in jobs.reporter_trust(spark, folder).collect()} == _trust(found)


def test_trust_tells_a_joker_from_the_others(spark):
    found = {(u, f"b{i}", "RIVERA") for u in "abcd" for i in range(4)} | {("joker", f"b{i}", "KOWAL") for i in range(3)} | {("a", "b0", "KOWAL")}
    rows = spark.createDataFrame(sorted(found), "user_id string, bucket_key string, player string")
    got = {r.user_id: (r.reports, r.trust) for r in reporter_trust(rows).collect()}
    assert got == _trust(found)
    assert got["joker"][1] < 0.2 < 0.8 < got["b"][1] <= 1
    assert reporter_trust(rows.limit(0)).isEmpty()


def test_purged_votes_over_the_tables(spark, folder, world, votes):
    kept = [line for i, (line, _) in _dedupe(world).items() if i not in world["notices"] and line in votes]
    want = brute.elect(votes[line] for line in kept)
    got = jobs.purge_deleted_tweets(spark, folder)
    assert got.columns == ["bucket_key", "bucket_start", "scorer", "votes"]
    assert {r.bucket_key: (r.scorer, r.votes) for r in got.collect()} == want


def test_deleted_tweets_leave_every_stored_table(spark, tmp_path):
    """Made-up tweets of two days; the notices of the second reach back to the first."""
    notice = lambda i: f'{{"delete":{{"status":{{"id_str":"{i}"}}}}}}'
    days = {
        "day-1": [tweet_line("goal Rivera", id_str="1"), tweet_line("goal Kowal", id_str="2"), notice("9")],
        "day-2": [notice("1"), notice("2"), tweet_line("goal Tavo", id_str="9"), tweet_line("goal Tavo", id_str="3"), tweet_line("goal Tavo")],
        "day-3": [tweet_line("goal Rivera", id_str="1"), tweet_line("goal Kowal", id_str="3"), tweet_line("lunch", id_str="4")],
    }
    from crowdscore.sources.roster import load_roster

    roster = load_roster(roster_df(spark, INVENTED_ROSTER), 1)
    store = PurgedVotes(spark, str(tmp_path / "votes"), min_votes=1)
    seen = []
    for n, (day, values) in enumerate(days.items()):
        lines = [(n * 10 + i, datetime(2031, 7, 3 + n, 6), "f", v) for i, v in enumerate(values)]
        batch = decode_batch(spark.createDataFrame(lines, "line_id long, received_at timestamp, source_file string, value string"), roster)
        assert store.merge(day, batch)
        state = lambda: (sorted(map(tuple, store.tweets().select("id_str", "player", "batch").collect())), [tuple(r)[2:] for r in store.scorers().collect()])
        seen.append(state())
        assert not store.merge(day, batch) and state() == seen[-1]
    assert seen[0] == ([("1", "Ana RIVERA", "day-1"), ("2", "Jan KOWAL", "day-1")], [("Ana RIVERA", 1)])
    assert seen[1] == ([("3", "TAVO", "day-2")], [("TAVO", 1)])
    assert seen[2] == ([("3", "TAVO", "day-2"), ("4", None, "day-3")], [("TAVO", 1)])

    # Stopped while merging: without its mark, the batch is merged again to the same tables.
    (tmp_path / "votes/merged/batch=day-3/_SUCCESS").unlink()
    assert store.merge("day-3", batch) and state() == seen[2]


def test_deleting_a_tweet_without_a_goal_rewrites_nothing(spark, tmp_path):
    """Made-up tweets. Only the id of such a tweet is stored, so its notice hides it and bars copies."""
    from crowdscore.sources.roster import load_roster

    roster = load_roster(roster_df(spark, INVENTED_ROSTER), 1)
    store = PurgedVotes(spark, str(tmp_path / "votes"), min_votes=1)
    days = {
        "day-1": [tweet_line("goal Rivera", id_str="1"), tweet_line("lunch", id_str="2"), tweet_line("dinner", id_str="3")],
        "day-2": ['{"delete":{"status":{"id_str":"2"}}}', tweet_line("lunch", id_str="2"), tweet_line("goal Kowal", id_str="3")],
    }
    files = []
    for n, (day, values) in enumerate(days.items()):
        lines = [(n * 10 + i, datetime(2031, 7, 3 + n, 6), v) for i, v in enumerate(values)]
        store.merge(day, decode_batch(spark.createDataFrame(lines, "line_id long, received_at timestamp, value string"), roster))
        files.append({str(f) for f in (tmp_path / "votes/tweets").rglob("*.parquet") if "batch=day-1" in str(f)})
    assert files[0] == files[1] != set()
    assert sorted(map(tuple, store.tweets().select("id_str", "text").collect())) == [("1", "goal Rivera"), ("3", None)]


@pytest.mark.parametrize("stop", [None, "touched", "rewritten", "cleared"])
def test_a_tweet_is_rewritten_once_and_a_stopped_merge_can_be_finished(spark, tmp_path, monkeypatch, stop):
    """Made-up tweets; the second day deletes one of two goal tweets of the first and repeats the other."""
    from crowdscore.sources.roster import load_roster

    roster = load_roster(roster_df(spark, INVENTED_ROSTER), 1)
    folder = tmp_path / "votes"
    store = PurgedVotes(spark, str(folder), min_votes=1)
    days = {
        "day-1": [tweet_line("goal Rivera", id_str="1"), tweet_line("goal Kowal", id_str="2"), tweet_line("lunch", id_str="3")],
        "day-2": ['{"delete":{"status":{"id_str":"1"}}}', tweet_line("goal Tavo", id_str="2"), tweet_line("goal Tavo", id_str="4")],
        "day-3": ['{"delete":{"status":{"id_str":"4"}}}', '{"delete":{"status":{"id_str":"5"}}}', tweet_line("goal Tavo", id_str="5")],
    }
    batches = {}
    for n, (day, values) in enumerate(days.items()):
        lines = [(n * 10 + i, datetime(2031, 7, 3 + n, 6), v) for i, v in enumerate(values)]
        batches[day] = decode_batch(spark.createDataFrame(lines, "line_id long, received_at timestamp, value string"), roster)
    store.merge("day-1", batches["day-1"])

    if stop:
        # The second day writes its new tweets, then those left of the first, then clears the old ones.
        last, write = ["touched", "rewritten", "cleared"].index(stop) + 1, PurgedVotes._write_parts
        written = []

        def stopping(self, rows):
            write(self, rows)
            written.append(1)
            if len(written) == last:
                raise InterruptedError

        with monkeypatch.context() as patched:
            patched.setattr(PurgedVotes, "_write_parts", stopping)
            with pytest.raises(InterruptedError):
                store.merge("day-2", batches["day-2"])
    assert store.merge("day-2", batches["day-2"])

    def on_disk():
        """Every text in any file of the store."""
        files = [spark.read.parquet(str(f)) for f in folder.rglob("*.parquet")]
        return sorted(r.text for f in files if "text" in f.columns for r in f.where("text is not null").collect())

    assert on_disk() == ["goal Kowal", "goal Tavo"]
    assert sorted(map(tuple, store.tweets().select("id_str", "player", "batch").collect())) == [
        ("2", "Jan KOWAL", "day-1"), ("3", None, "day-1"), ("4", "TAVO", "day-2"),
    ]
    store.merge("day-3", batches["day-3"])
    assert on_disk() == ["goal Kowal"] and [tuple(r)[2:] for r in store.scorers().collect()] == [("Jan KOWAL", 1)]


def test_batches_without_tweets_and_tweets_without_an_id(spark, tmp_path):
    """Made-up lines: an empty first batch, then tweets with no id, a repeated one and a notice that names nothing stored."""
    from crowdscore.sources.roster import load_roster

    roster = load_roster(roster_df(spark, INVENTED_ROSTER), 1)
    store = PurgedVotes(spark, str(tmp_path / "votes"), min_votes=1)
    values = [tweet_line("goal Kowal"), tweet_line("goal Rivera", id_str="1"), tweet_line("goal Tavo", id_str="1"), '{"delete":{"status":{"id_str":"7"}}}', None, "{"]
    for n, lines in enumerate([[], values, values, []]):
        rows = [(n * 10 + i, datetime(2031, 7, 3 + n, 6), v) for i, v in enumerate(lines)]
        assert store.merge(f"day-{n}", decode_batch(spark.createDataFrame(rows, "line_id long, received_at timestamp, value string"), roster))
        if n:
            assert [tuple(r) for r in store.tweets().select("id_str", "player", "batch").collect()] == [("1", "Ana RIVERA", "day-1")]
            assert [tuple(r)[2:] for r in store.scorers().collect()] == [("Ana RIVERA", 1)]
