"""The tweet archive against the plain-Python model, on small and odd tables and after a stop."""

import os
from collections import Counter

from crowdscore import jobs
from crowdscore.plans import archive
from tests import brute
from tests.test_reports_against_brute_force import _dedupe, folder, world


def test_archive_holds_each_tweet_once_and_accounts_for_every_line(spark, folder, world, tmp_path):
    lines = jobs.table(spark, folder, "tweet_lines")
    built = archive.build_tweet_archive(lines, str(tmp_path))
    chosen = {key: line for key, (line, _) in _dedupe(world).items()}
    recs, want, outcomes = world["recs"], {}, Counter()
    for r in world["lines"]:
        t = recs.get(r.line_id)
        if t is None:
            outcomes["rejected"] += 1
        elif t["id_str"] is None:
            outcomes["no_id"] += 1
        elif chosen[t["id_str"]] != r.line_id:
            outcomes["repeated"] += 1
        elif t["id_str"] in world["notices"]:
            outcomes["deleted"] += 1
        elif t["created"] is None:
            outcomes["undated"] += 1
        else:
            outcomes["stored"] += 1
            want[t["id_str"]] = (t["created"].date(), r.line_id, t["created"], t["user_id"], t["text"], t["tags"], t["retweet_of"])
    got = {r.id_str: (r.day, r.line_id, r.created, r.user_id, r.text, r.hashtags, r.retweet_of) for r in built.tweets().collect()}
    assert got == want
    assert {r.outcome: r.lines for r in built.outcomes().collect()} == {o: outcomes[o] for o in archive.OUTCOMES}
    rejected = {r.line_id: r.value for r in world["lines"] if r.line_id not in recs}
    assert {r.line_id: r.value for r in built.quarantine().collect()} == rejected
    assert os.path.isdir(f"{built.path}/tweets/day={min(d for d, *_ in want.values())}")


def test_a_rerun_writes_nothing_and_a_broken_version_is_passed_over(spark, data_dir, tmp_path):
    lines = jobs.table(spark, os.path.join(data_dir, "odd"), "tweet_lines")
    first = archive.build_tweet_archive(lines, str(tmp_path))
    files = sorted(p for p in tmp_path.rglob("*"))
    assert archive.build_tweet_archive(lines.repartition(3), str(tmp_path)).path.endswith("v-000001")
    assert sorted(p for p in tmp_path.rglob("*")) == files
    (tmp_path / "v-000002" / "tweets").mkdir(parents=True)
    assert archive.newest_archive(spark, str(tmp_path)).path.endswith("v-000001")
    fewer = archive.build_tweet_archive(lines.where("line_id % 2 = 0"), str(tmp_path))
    assert fewer.path.endswith("v-000003") and fewer.tweets().count() < first.tweets().count()


def test_no_lines(spark, data_dir, tmp_path):
    lines = jobs.table(spark, os.path.join(data_dir, "odd"), "tweet_lines").limit(0)
    built = archive.build_tweet_archive(lines, str(tmp_path))
    assert {r.lines for r in built.outcomes().collect()} == {0}
