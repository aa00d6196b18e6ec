"""Exact and near duplicates, components and contamination against brute force. All texts are made up."""

import hashlib
import random
from collections import Counter

import pytest

from crowdscore.llm.components import connected_components
from crowdscore.llm.decontaminate import contaminated, drop_contaminated
from crowdscore.llm.exact_dedup import exact_duplicates
from crowdscore.llm.near_dedup import drop_near_duplicates, near_duplicates

DOCS = "doc_id long, text string, size string"


def made_up(rng, n):
    return " ".join("".join(rng.choices("abcdeghilmnorst", k=rng.randint(2, 6))) for _ in range(n))


def edited(rng, text, changes):
    words = text.split(" ")
    for i in rng.sample(range(len(words)), changes):
        words[i] = made_up(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    found = [None, "", " \t\n", "one", "ONE", "two words", "Two  Words"]
    for size in (5, 40, 200, 700):
        base = made_up(rng, size)
        found += [base, base, base.upper()] + [edited(rng, base, max(1, size // k)) for k in (200, 100, 50, 30, 20, 10)]
    found += [made_up(rng, 60) for _ in range(20)] + ["Straße ÄÖ " + "x" * 9000, "Straße äö " + "x" * 9000, "straße ÄÖ " + "X" * 9000]
    return found


def shingle_set(text, k):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, texts, words, percent):
    sets = [shingle_set(t, words) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and root[i] > root[j] and 100 * len(a & b) >= percent * len(a | b):
                    root[i], changed = root[j], True
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words, percent).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_copies_that_only_resemble_the_original_are_one_group(spark, words, percent):
    rng = random.Random(6)
    original = made_up(rng, 100)
    texts = [edited(rng, original, 2) for _ in range(300)]
    texts.insert(150, original)
    want = shingle_set(original, words)
    near = {i for i, t in enumerate(texts) if 100 * len(want & shingle_set(t, words)) >= percent * len(want | shingle_set(t, words))}
    assert len(near) > 290
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, words, percent).collect()}
    assert {got[i] for i in near} == {min(near)}


def test_one_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(1, text, "x"), (1, text, "x"), (2, text, "x"), (None, "q r s", "x"), (3, None, "x"), (4, "", "x")]
    left = drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert left.columns == ["doc_id", "text", "size"]
    assert sorted(left.collect(), key=str) == sorted([rows[0], rows[3], rows[4], rows[5]], key=str)


@pytest.mark.parametrize("hashes,bits", [(2, 64), (1, 3)])
def test_exact_duplicates_equal_brute_force(spark, texts, hashes, bits):
    """Also with identifiers so short that different chunks first share one."""
    normal = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    got = {tuple(r) for r in exact_duplicates(docs, hashes, bits).collect()}
    last = {t: i for i, t in enumerate(normal)}
    want = {(i, last[t], normal.count(t), last[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(normal)}
    assert got == want


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, k) for k in range(101, 140)] + [(7, 8), (8, 9), (9, 7), (5, 5)]
    got = {(r.node, r.root) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(k, 10) for k in range(10, 61)} | {(k, 100) for k in range(100, 140)} | {(7, 7), (8, 7), (9, 7)}


def test_benchmark_items_are_found_whole_edited_and_short(spark):
    rng = random.Random(9)
    long, other = made_up(rng, 40), made_up(rng, 25)
    around = lambda x: f"{made_up(rng, 300)} {x} {made_up(rng, 50)}"
    docs = [
        (1, around(long), "x"),
        (2, around(long.upper().replace(" ", "\n")), "x"),
        (3, around(edited(rng, long, 0) + " " + other), "x"),
        (4, around(" ".join(long.split()[:20])), "x"),
        (5, around("zig zag"), "x"),
        (6, made_up(rng, 500), "x"),
        (7, None, "x"),
        (8, "", "x"),
        (9, long + " tail", "x"),
        (10, "zig zag", "x"),
        (11, around(long[: long.rindex(" ")] + " changed"), "x"),
    ]
    items = spark.createDataFrame([(70, long), (71, other), (72, "Zig zag"), (73, None), (74, " ")], "item_id long, text string")
    frame = spark.createDataFrame(docs, DOCS)
    found = contaminated(frame, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 70), (2, 70), (3, 70), (3, 71), (5, 72), (9, 70), (10, 72), (11, 70)}
    assert {r.first_word for r in found if r.doc_id == 1} == {300}
    assert sorted(r.doc_id for r in drop_contaminated(frame, items).collect()) == [4, 6, 7, 8]


def test_contamination_equals_brute_force(spark):
    """Thousands of items in one pass; documents hold edited ones, some of them too far from the item."""
    rng = random.Random(12)
    items = [(i, made_up(rng, rng.choice([4, 12, 30, 31, 60]))) for i in range(3000)]
    docs = []
    for i in range(120):
        inner = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 3)):
            inner[rng.randrange(len(inner))] = "other"
        docs.append((i, f"{made_up(rng, rng.randint(0, 20))} {' '.join(inner)} {made_up(rng, rng.randint(0, 20))}", "x"))

    def weights(words):
        k = min(5, len(words))
        return Counter(tuple(words[i : i + k]) for i in range(len(words) - k + 1))

    bags = [(i, len(t.split()), weights(t.split())) for i, t in items]
    want = {}
    for d, text, _ in docs:
        words = text.split()
        windows = {n: [weights(words[s : s + n]) for s in range(max(1, len(words) - n + 1))] for n in {n for _, n, _ in bags}}
        held = {n: set().union(*w) for n, w in windows.items()}
        for item, n, bag in bags:
            if held[n].isdisjoint(bag):
                continue
            best = max((bag & w).total() / (bag | w).total() for w in windows[n])
            if best >= 0.8:
                want[d, item] = pytest.approx(best)
    found = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.similarity for r in found.collect()} == want and len(want) > 20


def test_a_document_that_is_an_item_less_a_word_is_found(spark):
    item = made_up(random.Random(3), 40)
    words = item.split()
    docs = spark.createDataFrame([(1, " ".join(words[:-1]), "x"), (2, " ".join(words[:25]), "x"), (3, " ".join(words[:3]), "x")], DOCS)
    items = spark.createDataFrame([(70, item)], "item_id long, text string")
    found = [tuple(r) for r in contaminated(docs, items).collect()]
    assert found == [(1, 70, pytest.approx(35 / 36), 0, 39)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [2, 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(docs).count() == exact_duplicates(docs).count() == contaminated(docs, items).count() == 0
