"""Documents that contain benchmark items: SimHash windows, Hamming blocks, exact check.

A window as long as an item slides over each document; for a longer item the whole document
is the window. Its 64-bit SimHash is looked up
among the items' fingerprints: cut into four blocks, two fingerprints within 19 bits of
each other are within 4 bits in some block, so looking up all values that near to each of
its blocks finds them all. What it finds is confirmed on the full weighted word shingles, where a
shingle weighs as often as it occurs.

A window can only reach the similarity if enough of its shingles occur in items of its
length at all, so fingerprints are made for those windows alone. This loses nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.llm.tables import keep, table
from crowdscore.llm.words import hashed_words, shingles

WORDS = 5
SIMILARITY = 0.8
RADIUS = 19
# Bytes of items compared in one pass over the documents (about), some 100,000 questions; a
# larger benchmark takes several passes.
ITEM_BYTES = 1 << 25

_BITS = np.arange(64, dtype=np.uint64)
_NEAR = np.array([x for x in range(1 << 16) if x.bit_count() <= RADIUS // 4], dtype=np.int64)


def fingerprint(sums: np.ndarray) -> np.ndarray:
    """SimHash from the sum over shingles of +1 or -1 per bit."""
    return ((sums > 0).astype(np.uint64) << _BITS).sum(axis=-1, dtype=np.uint64)


def _signs(hashes: np.ndarray) -> np.ndarray:
    return ((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def _ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from first[i] up to end[i], each with its i: (i, position)."""
    sizes = end - first
    i = np.repeat(np.arange(len(sizes)), sizes)
    return i, np.arange(len(i)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared weight over joint weight."""
    return (a & b).total() / max(1, (a | b).total())


class Benchmark:
    """Fingerprints of the items, found by Hamming distance."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = [i for i, _ in items]
        self.sizes = np.array([len(w) for _, w in items])
        self.short = sorted({len(w) for _, w in items if len(w) < WORDS})
        self.shingles = [shingles(w, WORDS) for _, w in items]
        self.prints = np.array([fingerprint(_signs(s).sum(axis=0)) for s in self.shingles], dtype=np.uint64)
        # Every shingle with the length of each item that has it, in the order of the shingles.
        known, lengths = np.concatenate(self.shingles), np.repeat(self.sizes, [len(s) for s in self.shingles])
        order = np.lexsort((lengths, known))
        known, lengths = known[order], lengths[order]
        new = np.concatenate([[True], (known[1:] != known[:-1]) | (lengths[1:] != lengths[:-1])])
        self.known, self.lengths = known[new], lengths[new]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.known >> np.uint64(44)] = True
        # For each block the items in the order of its value, and where each value starts.
        self.blocks = []
        for b in range(4):
            value = self._block(self.prints, b)
            order = np.argsort(value, kind="stable")
            self.blocks.append((np.searchsorted(value[order], np.arange((1 << 16) + 1)), order))

    @staticmethod
    def _block(prints: np.ndarray, b: int) -> np.ndarray:
        return ((prints >> np.uint64(16 * b)) & np.uint64(0xFFFF)).astype(np.int64)

    def within_radius(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """(window, item) for all pairs of fingerprints at most RADIUS bits apart."""
        for w, value in enumerate(prints):
            near = []
            for b, (at, items) in enumerate(self.blocks):
                values = (int(value >> np.uint64(16 * b)) & 0xFFFF) ^ _NEAR
                near.append(items[_ranges(at[values], at[values + 1])[1]])
            near = np.unique(np.concatenate(near))
            for i in near[np.bitwise_count(self.prints[near] ^ value) <= RADIUS]:
                yield w, int(i)

    def _in_benchmark(self, hashes: np.ndarray) -> np.ndarray:
        """Which shingles occur in any item; a small table rules out most of them."""
        hit = self.maybe[hashes >> np.uint64(44)]
        left = hashes[hit]
        hit[hit] = self.known[np.searchsorted(self.known[:-1], left)] == left
        return hit

    def search(self, words: np.ndarray) -> dict[int, tuple[float, int]]:
        """For each item found in a document: the best window's similarity and first word."""
        best: dict[int, tuple[float, int]] = {}
        # Items shorter than a shingle are one shingle of their own length, see shingles().
        for k in [*self.short, WORDS]:
            if k > len(words) and k != WORDS:
                continue
            hashes = shingles(words, k)
            places = np.flatnonzero(self._in_benchmark(hashes))
            seen = hashes[places]
            i, at = _ranges(np.searchsorted(self.known, seen), np.searchsorted(self.known, seen, side="right"))
            places, lengths = places[i], self.lengths[at]
            for size in np.unique(lengths[np.minimum(lengths, WORDS) == min(k, len(words))]).tolist():
                whole = max(1, size - WORDS + 1)
                n = min(whole, len(hashes))
                hits = np.zeros(len(hashes) + 1, np.int64)
                hits[places[lengths == size] + 1] = 1
                hits = np.cumsum(hits)
                starts = np.flatnonzero(hits[n:] - hits[:-n] >= SIMILARITY * whole)
                prints = np.array([fingerprint(_signs(hashes[s : s + n]).sum(axis=0)) for s in starts], np.uint64)
                for w, i in self.within_radius(prints):
                    if self.sizes[i] == size:
                        start = int(starts[w])
                        found = similarity(Counter(hashes[start : start + n].tolist()), Counter(self.shingles[i].tolist()))
                        if found >= SIMILARITY and found > best.get(i, (0.0, 0))[0]:
                            best[i] = found, start
        return best


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in every document: doc_id, item_id, similarity, first_word, n_words.

    One row per document and item, for the window most like the item; of equal windows the
    first. Null and blank texts contain nothing, null and blank items are in nothing.
    Repeated rows are reported each. Words are compared with A-Z lower-cased.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES)
    kind = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    found = docs.sparkSession.createDataFrame([], kind)
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        part = [(r.item_id, w) for r, (_, w) in zip(rows, hashed_words(pa.array([r.text for r in rows], pa.string())), strict=True) if len(w)]
        if part:
            here = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_searcher(part), kind)
            found = here if k == 0 else found.union(here)
    return found


def _searcher(items: list[tuple[int, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Benchmark(items)
        for batch in batches:
            out = [
                (at, index.ids[i], score, start, min(int(index.sizes[i]), len(words)))
                for at, words in hashed_words(batch.column(1))
                if len(words)
                for i, (score, start) in sorted(index.search(words).items())
            ]
            rows, ids, scores, starts, sizes = zip(*out) if out else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(ids, pa.int64()),
                    pa.array(scores, pa.float64()),
                    pa.array(starts, pa.int64()),
                    pa.array(sizes, pa.int64()),
                ],
                ["doc_id", "item_id", "similarity", "first_word", "n_words"],
            )

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their columns. Rows without a doc_id stay."""
    found = keep(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the folder's documents."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
