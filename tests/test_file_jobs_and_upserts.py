"""File-based jobs, the day-by-day vote upsert, run merges, line globs and invariance."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import INVENTED_ROSTER, tweet_line

from crowdscore import jobs
from crowdscore.operators import attribute as att
from crowdscore.operators import detect, runs
from crowdscore.plans import files
from crowdscore.plans.upsert import VersionedTable, leaderboard_from_counts, merge_run_batch, merge_vote_batch
from crowdscore.session import new_work_folder
from crowdscore.sources.lines import scan_tweet_lines
from crowdscore.sources.roster import load_roster_file


def _write(path, text, newline=""):
    with open(path, "w", encoding="utf-8", newline=newline) as f:
        f.write(text)


@pytest.fixture(scope="module")
def raw(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    os.makedirs(f"{root}/collect/d1")
    os.makedirs(f"{root}/collect/d2")
    a = [tweet_line(f"GOAL Rivera {i}", "Thu Jul 03 05:01:00 +0000 2031") for i in range(3)] + ["not json", ""]
    b = [tweet_line("GOAL Tavo", "Thu Jul 03 05:11:00 +0000 2031")] * 3 + [tweet_line("1-0 Dana", "Thu Jul 03 05:21:00 +0000 2031")]
    _write(f"{root}/collect/d1/s.jsonl", "\n".join(a) + "\n")
    _write(f"{root}/collect/d2/s.jsonl", "\n".join(b) + "\n")
    _write(f"{root}/players.csv", "\r".join(INVENTED_ROSTER))
    return root


def test_file_jobs_chain_and_whole_run_agree(spark, raw):
    out = tempfile.mkdtemp(prefix="out-")
    goal = files.detect_files(spark, [f"{raw}/collect/*/*.jsonl"], f"{out}/goals")
    assert goal.count() == 7
    files.attribute_files(spark, f"{out}/goals", f"{raw}/players.csv", f"{out}/scorers")
    staged = [tuple(r) for r in files.tally_files(spark, [f"{out}/scorers"], f"{out}/tally").collect()]
    whole = [tuple(r) for r in files.top_scorers_files(spark, [f"{raw}/collect/d1", f"{raw}/collect/d2"], f"{raw}/players.csv", f"{out}/board").collect()]
    assert staged == whole == [("Ana RIVERA", 1, 1), ("NO REAL GOAL", 1, 2), ("TAVO", 1, 3)]
    one_vote = files.top_scorers_files(spark, f"{raw}/collect/*", f"{raw}/players.csv", f"{out}/one-vote", min_votes=1)
    assert {r.scorer for r in one_vote.collect()} == {"Ana RIVERA", "Dana RIVERA", "TAVO"}
    with pytest.raises(Exception):
        files.tally_files(spark, [f"{out}/scorers"], f"{out}/tally")


def test_missing_roster_file_fails(spark, raw):
    with pytest.raises(Exception):
        load_roster_file(spark, f"{raw}/no-such-roster.csv").count()


def test_line_globs(spark):
    rows = [(1, "collect/2031-06-12/stream-00.jsonl", "a"), (2, "collect/2031-06-13/stream-01.jsonl", "b"),
            (3, "runs/r1/x", "c"), (4, "collect/2031-06-13/sub/stream-02.jsonl", "d")]
    df = spark.createDataFrame(rows, "line_id bigint, source_file string, value string")
    ids = lambda g: sorted(r.line_id for r in scan_tweet_lines(df, g).collect())
    assert ids(["collect/**"]) == [1, 2, 4]
    assert ids(["collect/*/stream-0?.jsonl"]) == [1, 2]
    assert ids(["collect/2031-06-13/*", "collect/*/stream-01.jsonl"]) == [2]


def test_vote_upsert_equals_full_recompute_and_ignores_replays(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines = jobs._lines(spark, folder)
    roster = jobs.load_roster(spark, folder)
    aliases = att.alias_table(roster)
    day = F.to_date(F.col("received_at"))
    days = sorted(r.d for r in lines.select(day.alias("d")).distinct().collect())
    store = VersionedTable(spark, new_work_folder(spark, "votes-test"))
    for d in days[:3] + days[:3] + days[3:]:
        batch = lines.where(day == F.lit(d))
        merge_vote_batch(store, d.isoformat(), att.pick_votes(att.mention_join(detect.detect_goal_tweets(batch), aliases), aliases))
    full = [tuple(r) for r in jobs.top_scorers(spark, folder).collect()]
    assert [tuple(r) for r in leaderboard_from_counts(store.data()).collect()] == full
    assert store.batches() == {d.isoformat() for d in days}


def test_run_merges_are_order_free_and_idempotent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines = jobs.table(spark, folder, "scorer_lines")
    run = F.regexp_extract("source_file", r"\A(.*)/goal_scorer_definer_output", 1)
    names = sorted(r.r for r in lines.select(run.alias("r")).distinct().collect())
    results = []
    for order in (names, list(reversed(names))):
        store = VersionedTable(spark, new_work_folder(spark, "runs-test"))
        for n in order + order[:1]:
            merge_run_batch(store, n, runs.merge_runs(store.data(), lines.where(run == n)))
        results.append(sorted(map(tuple, store.data().collect())))
    assert results[0] == results[1] == sorted(map(tuple, jobs.merge_scorer_runs(spark, folder).collect()))


def test_results_do_not_depend_on_partitioning_or_order(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    roster = jobs.load_roster(spark, folder)
    lines = jobs._lines(spark, folder)
    base = sorted(map(tuple, att.attribute_scorers(detect.detect_goal_tweets(lines), roster).collect()))
    shuffled = lines.repartition(13).orderBy(F.rand(3))
    again = sorted(map(tuple, att.attribute_scorers(detect.detect_goal_tweets(shuffled), roster).collect()))
    assert base == again


def test_fail_fast_reject_report(spark):
    from crowdscore.operators.decode import RejectedLine, json_reject_report
    from tests.helpers import lines_df

    good = tweet_line("goal")
    df = lines_df(spark, [good, "{broken", good])  # a broken line made up for the test
    with pytest.raises(RejectedLine):
        json_reject_report(df, fail_fast=True)
    assert json_reject_report(lines_df(spark, [good]), fail_fast=True).where("reason = 'ok'").first().lines == 1


def test_day_partitions_replace_only_covered_days(spark):
    from tests.helpers import lines_df

    from crowdscore.plans.storage import write_goal_tweets_by_day

    path = new_work_folder(spark, "days-test")
    first = lines_df(spark, [tweet_line("goal a", "Thu Jul 03 05:00:00 +0000 2031"), tweet_line("goal b", "Fri Jul 04 05:00:00 +0000 2031")])
    write_goal_tweets_by_day(detect.detect_goal_tweets(first), path)
    rerun = lines_df(spark, [tweet_line("goal c", "Fri Jul 04 06:00:00 +0000 2031")], start_id=10)
    write_goal_tweets_by_day(detect.detect_goal_tweets(rerun), path)
    got = sorted((str(r.day), r.text) for r in spark.read.parquet(path).collect())
    assert got == [("2031-07-03", "goal a"), ("2031-07-04", "goal c")]


def test_sampled_leaderboard_is_repeatable(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    a = [tuple(r) for r in jobs.sampled_leaderboard(spark, folder).collect()]
    b = [tuple(r) for r in jobs.sampled_leaderboard(spark, folder).collect()]
    assert a == b and a
