"""Subtree totals and the conversation trie against brute force. All chat turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from crowdscore.llm.conversation_trie import conversation_trie
from crowdscore.llm.tree_totals import subtree_totals

TURNS = "conv_id long, turn int, role string, text string, node string, depth int"


def brute_trie(rows, ids):
    talks = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(talks[c])] for c in {*ids, *talks}}
    nodes = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    found = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(talks[c]) == len(path))
        found.add(
            (min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children), len(leaves),
             saved, hashlib.sha256(ends.encode()).hexdigest())
        )
    return found


def test_trie_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["Hello", "Grüezi", "", None, "What is the time?"]
    rows = [(c, t, rng.choice(["user", "assistant", None]) if t > 1 else "user", rng.choice(words[: 2 + t % 4]), "x", 9)
            for c in range(60) for t in range(rng.choice([1, 2, 3, 5, 8]))]
    rows += [(9000 + c, t, "user", "same", "x", 9) for c in range(40) for t in range(4)]
    rows += [(70, None, "user", "no number", "x", 9), (70, 3, "user", "tie b", "x", 9), (70, 3, "user", "tie a", "x", 9), (None, 1, "user", "nobody", "x", 9)]
    rows += rows[:20] + [(71, t, "user", f"line {t}", "x", 9) for t in range(50)]
    ids = [500, 501, -3]
    got = conversation_trie(
        spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in {*ids, *(r[0] for r in rows)}], "conv_id long")
    ).collect()
    want = brute_trie(rows, ids)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_conversations_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).isEmpty()


@pytest.mark.parametrize("shape", ["chain", "star", "caterpillar", "random"])
def test_subtree_totals(spark, shape):
    rng = random.Random(8)
    parent = {0: None} | {
        i: {"chain": i - 1, "star": 0, "caterpillar": i - 1 if i % 2 else max(0, i - 2), "random": rng.randrange(i)}[shape] for i in range(1, 70)
    }
    depth, total = {}, {i: i * i for i in parent}
    for i, p in parent.items():
        depth[i] = 0 if p is None else depth[p] + 1
    for i in reversed(parent):
        if parent[i] is not None:
            total[parent[i]] += total[i]
    tree = spark.createDataFrame([(i, p, depth[i], i * i) for i, p in parent.items()], "node long, parent long, depth int, size long")
    assert {r.node: r["size"] for r in subtree_totals(tree, "size").collect()} == total
