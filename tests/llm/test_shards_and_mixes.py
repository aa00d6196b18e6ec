"""Sharding and mixing on small tables that the tests build."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from crowdscore.llm.mixing import apportion, mix, mix_documents, source_targets
from crowdscore.llm.sharding import assign_slots, load_map, newest_version, save_map, shard_addresses, shard_documents

DOCS = "doc_id long, text string, source string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, "wörd " * rng.randint(0, 60), rng.choice("aaaaaabcdé"), "x") for i in range(600)]
    rows += [(None, "no id", None, "x"), (9001, None, "b", None), (9002, "", None, "x"), rows[5], rows[5]]
    return spark.createDataFrame(rows, DOCS)


def test_addresses_are_even_and_gapless(docs):
    rows = shard_addresses(docs, shards=4, slots=64).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert len(rows) == docs.count()
    places, filled = defaultdict(list), Counter()
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
        places[r.shard].append(r.slot)
        filled[r.shard] += r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sorted(places) == [0, 1, 2, 3] and max(filled.values()) < 1.05 * min(filled.values())


def test_sharded_documents_keep_their_columns(docs):
    got = shard_documents(docs, shards=3)
    assert got.columns == ["doc_id", "text", "source", "shard"]
    assert Counter(tuple(r)[:3] for r in got.collect()) == Counter(tuple(r)[:3] for r in docs.collect())


def test_growing_and_evening_out_edit_the_map(spark, tmp_path):
    sizes = {s: 100 + s % 7 for s in range(512)}
    first = assign_slots(sizes, 4)
    grown = assign_slots(sizes, 5, first)
    moved = {s for s in sizes if first[s] != grown[s]}
    assert {grown[s] for s in moved} == {4} and len(moved) < 512 / 5 + 5
    path = str(tmp_path / "map")
    assert [save_map(spark, path, m) for m in (first, grown)] == [1, 2]
    assert {r.virtual_slot: r.shard for r in load_map(spark, path, 1).collect()} == first


def test_targets_share_by_weight_below_the_cap(spark):
    sizes = {"a": 1000, "b": 10, "c": 50, "d": 400, None: 5}
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2], strict=True))
    want, open_, rest = {}, set(sizes), sum(sizes.values())
    while full := {s for s in open_ if rest * weights[s] / sum(weights[o] for o in open_) > 3 * sizes[s]}:
        want |= {s: 3 * sizes[s] for s in full}
        rest -= sum(3 * sizes[s] for s in full)
        open_ -= full
    want |= {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
    assert got == pytest.approx(want)


def test_apportionment_takes_the_highest_quotients(spark):
    rng = random.Random(8)
    rows = [(g, u, rng.choice([0.0, rng.random() * 10 ** rng.randint(0, 5)]) + u / 1000, seats) for g, seats in (("x", 0), ("y", 7), ("z", 5000)) for u in range(12)]
    got = {(r.g, r.u): r.seats for r in apportion(spark.createDataFrame(rows, "g string, u int, votes double, seats_in_all long"), ["g"], ["u"]).collect()}
    for g, seats in (("x", 0), ("y", 7), ("z", 5000)):
        votes, won = {u: v for h, u, v, _ in rows if h == g and v > 0}, Counter()
        for _ in range(seats):
            won[max(votes, key=lambda u: (votes[u] / (2 * won[u] + 1), -u))] += 1
        assert {u: got[g, u] for u in votes} == {u: won[u] for u in votes}


def test_mix_meets_targets_without_overuse(docs):
    rows = mix(docs, ["doc_id", "source"]).collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
    assert all(abs(taken[s] - t) <= 16 + 0.03 * t for s, t in target.items())
    assert Counter(map(str, rows)) == Counter(map(str, mix(docs, ["doc_id", "source"]).collect()))


def test_mixed_documents_stay_whole(docs):
    known = Counter(tuple(r) for r in docs.collect())
    got = mix_documents(docs)
    assert got.columns == docs.columns
    assert all(n <= 3 * known[row] for row, n in Counter(tuple(r) for r in got.collect()).items())


def test_a_grown_corpus_edits_the_stored_map(spark, docs, tmp_path):
    path = str(tmp_path / "map")
    size = lambda rows: Counter({s: sum(len((r.text or "").encode()) + 1 for r in rows if r.shard == s) for s in range(5)})
    before = {r.doc_id: r.shard for r in shard_documents(docs, 4, 256, path).collect()}
    more = spark.createDataFrame([(20_000 + i, "more " * (i % 40), "a", "x") for i in range(60)], DOCS)
    after = shard_documents(docs.union(more), 4, 256, path).collect()
    assert newest_version(spark, path) == 2
    assert sum(before.get(r.doc_id, r.shard) != r.shard for r in after) < 0.1 * len(after)
    sizes = size(after)
    assert max(sizes.values()) < 1.1 * min(sizes[s] for s in range(4))
    # One more shard takes about a fifth of the rows, and rows move nowhere else.
    grown = {r.doc_id: r.shard for r in shard_addresses(docs.union(more), 5, 256, path).collect()}
    moved = {r.doc_id for r in after if grown[r.doc_id] != r.shard}
    assert {grown[d] for d in moved} == {4} and 0.1 * len(after) < len(moved) < 0.3 * len(after)
    with pytest.raises(ValueError, match="256 slots"):
        shard_documents(docs, 4, 128, path)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert shard_addresses(docs).count() == shard_documents(docs).count() == mix_documents(docs).count() == 0
