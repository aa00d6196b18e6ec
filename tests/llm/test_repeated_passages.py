"""Removal of repeated passages against brute force. All texts are made up."""

import random
import re

import pytest

from crowdscore.llm.repeated_passages import drop_repeated_passages

DOCS = "doc_id long, text string, part string, window int"


def brute_force(rows, window):
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        found.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)

    def words(n):
        return ["".join(rng.choices("aeiknrstüß 　", k=rng.randint(1, 4))) for _ in range(n)]

    passages = [words(n) for n in (19, 20, 21, 60, 300)]
    found = [None, "", " \t\n", "one", " ".join(["again"] * 70), " ".join(passages[3])]
    for _ in range(60):
        parts = [words(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            parts += [passage[start:], words(rng.randint(0, 5))]
        found.append(rng.choice([" ", "\n", "\t "]).join(w for p in parts for w in p))
    return found + found[10:30] + [found[12].upper(), " ".join(words(30_000) + passages[4])]


@pytest.mark.parametrize("part_bytes", [300, 4 << 20])
def test_equals_brute_force(spark, texts, part_bytes):
    rows = list(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    rows += [(rows[9][0], rows[20][1]), rows[15], (None, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    got = [tuple(r) for r in drop_repeated_passages(docs, part_bytes=part_bytes).collect()]
    assert sorted(got, key=repr) == brute_force(rows, 20)


def test_smaller_window_and_empty_table(spark, texts):
    rows = list(enumerate(texts[:30]))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    got = [tuple(r) for r in drop_repeated_passages(docs, window=6, phrase=3, part_bytes=500).collect()]
    assert sorted(got, key=repr) == brute_force(rows, 6)
    assert drop_repeated_passages(docs.limit(0)).isEmpty()


def test_texts_are_dealt_out_once(spark, texts, tmp_path):
    spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).write.parquet(str(tmp_path / "docs"))
    kept = drop_repeated_passages(spark.read.parquet(str(tmp_path / "docs")), part_bytes=500)
    kept.collect()
    plan = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 2
