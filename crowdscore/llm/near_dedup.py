"""Near-duplicate documents: MinHash with tensored banding, then exact set comparison.

Plain banding needs its own minhashes for every table. Here two small collections of
half-keys are made, and each pair of one half-key from either side is the key of a table:
with 8 + 8 half-keys of 3 minhashes, 48 minhashes serve 64 tables instead of 384.

Within a table's bucket every set is first compared with two leaders: the set that meets
most others over all tables, which in a group of edited copies is the original or close to
it, and the one with the largest set_id. Both are mostly the same in all tables of a group,
so few pairs are compared. That joins most groups with comparisons that grow with the rows and
not with the square of a group. Then all sets that share a bucket but are still in different
components are compared, so every pair with a common bucket is joined or ruled out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.llm.components import connected_components
from crowdscore.llm.tables import keep, table
from crowdscore.llm.words import distinct, hashed_words, mix, shingles

ROWS = 3
# Share of pairs at the threshold that either half may miss.
MISSED = 0.001
# 64-bit words of a set's parities.
PARITY_WORDS = 8
_BLOCK = 4096


def half_keys(percent: int) -> int:
    """Half-keys per side so that a pair exactly at the threshold is missed by a side with chance MISSED."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


def _least_hashes(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each multiplier the smallest hash over the set, in blocks that bound memory."""
    best = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(values), _BLOCK):
        np.minimum(best, (values[i : i + _BLOCK] * multipliers[:, None]).min(axis=1), out=best)
    return best


def _parities(values: np.ndarray) -> np.ndarray:
    """Whether an odd number of values falls into each of 512 places, as bits.

    Two sets differ in at least as many values as their parities differ in bits.
    """
    odd = np.bincount((values >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def sketch(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, set_id, check, the half-keys `left` and `right` and the parities of every document.

    set_id and check are two independent 64-bit fingerprints of the whole shingle set.
    Texts without words have no set: their set_id is null.
    """
    side = half_keys(percent)
    rng = np.random.default_rng(20_240_501)
    multipliers = rng.integers(1 << 63, size=2 * side * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, prints = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            keys, odd = np.zeros((n, 2 * side), np.uint64), np.zeros((n, PARITY_WORDS), np.uint64)
            for i, w in hashed_words(batch.column(1)):
                found = distinct(shingles(w, words))
                sizes[i] = len(found)
                if len(found):
                    prints[:, i] = mix(found, 101).sum(), mix(found, 102).sum()
                    odd[i] = _parities(found)
                    parts = _least_hashes(found, multipliers).reshape(2 * side, ROWS)
                    key = np.arange(2 * side, dtype=np.uint64)
                    for r in range(ROWS):
                        key = mix(key + parts[:, r])
                    keys[i] = key
            none = sizes == 0
            lists = [
                pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * part.shape[1], np.ascontiguousarray(part).view(np.int64).ravel())
                for part in (keys[:, :side], keys[:, side:], odd)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(p.view(np.int64), mask=none) for p in prints), *lists],
                ["doc_id", "n_shingles", "set_id", "check", "left", "right", "parity"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id long, check long, left array<long>, right array<long>, parity array<long>"
    )


def shingle_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """set_id and the distinct shingle hashes of each text that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets = [], []
            for _, w in hashed_words(batch.column(0)):
                found = distinct(shingles(w, words))
                if len(found):
                    ids.append(mix(found, 101).sum().view(np.int64))
                    sets.append(pa.array(found.view(np.int64)))
                if sum(map(len, sets)) > 1 << 20:
                    yield _set_batch(ids, sets)
                    ids, sets = [], []
            yield _set_batch(ids, sets)

    return docs.select("text").mapInArrow(run, "set_id long, shingles array<long>")


def _set_batch(ids: list, sets: list[pa.Array]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    flat = pa.concat_arrays(sets) if sets else pa.array([], pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(ends, flat)], ["set_id", "shingles"])


def bucket_members(sets: DataFrame) -> DataFrame:
    """(key, set_id, members): the sets in each bucket that holds several, with their number."""
    lefts = sets.select("set_id", F.explode("left").alias("l"))
    # A half-key that only one set has is in no shared bucket, and most are such: only the
    # others are combined to keys.
    shared = keep(
        lefts.groupBy("l").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last").select("l"),
        "half-keys",
    )
    likely = keep(lefts.join(shared, "l").groupBy("set_id").agg(F.collect_list("l").alias("left")), "likely")
    halves = sets.select("set_id", "right").join(likely, "set_id").select("set_id", "right", F.explode("left").alias("l"))
    keys = halves.select("set_id", "l", F.explode("right").alias("r")).select(F.xxhash64("l", "r").alias("key"), "set_id")
    several = keep(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    return keep(keys.join(several, "key"), "members")


def _similar_sizes(percent: int) -> Column:
    return 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")


def leader_pairs(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """(a, b): each set with the leaders of its buckets, where the set sizes allow the similarity."""
    met = keep(members.groupBy("set_id").agg(F.sum("members").alias("met")), "met")
    # Sets that meet equally many are ranked by a hash in the lowest bits, the same in every table.
    rank = F.shiftleft("met", 20) + F.pmod(F.xxhash64("set_id"), F.lit(1 << 20))
    leaders = (
        members.join(met, "set_id")
        .groupBy("key")
        .agg(F.max_by("set_id", rank).alias("first"), F.max("set_id").alias("second"))
        .select("key", F.explode(F.array("first", "second")).alias("leader"))
    )
    pairs = (
        members.join(keep(leaders, "leaders"), "key")
        .where("set_id <> leader")
        .select(F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b"))
        .distinct()
    )
    sizes = sets.select("set_id", "n_shingles")
    return (
        keep(pairs, "pairs")
        .join(sizes.toDF("a", "n_a"), "a")
        .join(sizes.toDF("b", "n_b"), "b")
        .where(_similar_sizes(percent))
        .select("a", "b")
    )


def open_pairs(sets: DataFrame, members: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """(a, b): all sets that share a bucket but no component, where sizes and parities allow the similarity."""
    # In a bucket of two, each is compared with the other as its leader.
    placed = (
        members.where("members > 2")
        .select("key", "set_id")
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    placed = keep(placed, "placed")
    # The smallest root is most likely that of the largest component. Of two sets in different
    # components one at least is outside it, so the others need not look for partners.
    mixed = keep(
        placed.groupBy("key").agg(F.min("root").alias("main"), F.max("root").alias("last")).where("main < last").select("key", "main"),
        "mixed",
    )
    rows = keep(placed.join(mixed, "key").join(sets.select("set_id", "n_shingles", "parity"), "set_id"), "open")
    one = rows.where("root <> main").select("key", *(F.col(c).alias(f"{c}_a") for c in ("set_id", "root", "parity")), F.col("n_shingles").alias("n_a"))
    other = rows.select("key", *(F.col(c).alias(f"{c}_b") for c in ("set_id", "root", "parity")), F.col("n_shingles").alias("n_b"))
    apart = sum(F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_WORDS))
    return (
        one.join(other, "key")
        .where(F.col("root_a") != F.col("root_b"))
        .where(_similar_sizes(percent))
        .where((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
        .select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b"))
        .distinct()
    )


def confirmed(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    readers = keep(wanted.join(sets, "set_id").select("doc_id").distinct(), "wanted")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(readers, "doc_id", "left_semi")
    full = keep(shingle_sets(texts, words).dropDuplicates(["set_id"]), "shingles")
    return (
        pairs.join(full.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa")), "a")
        .join(full.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb")), "b")
        .withColumn("shared", F.size(F.array_intersect("sa", "sb")))
        .where(100 * F.col("shared") >= percent * (F.size("sa") + F.size("sb") - F.col("shared")))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups: doc_id, n_shingles, component_id and kept, one row per input row.

    Two documents are linked when their sets of word shingles share at least `percent` of
    their union; component_id is the smallest doc_id that links lead to. Equal sets are one
    node, however many copies there are. Null and blank texts stay alone. Rows without a
    doc_id take part through equal sets only; alone they have no component_id and are kept.
    Repeated rows get equal results. Other columns are ignored.
    """
    rows = keep(sketch(docs, words, percent), "sketches")
    sets = keep(
        rows.where("set_id is not null")
        .groupBy("set_id", "check", "n_shingles", "left", "right", "parity")
        .agg(F.min("doc_id").alias("doc_id")),
        "sets",
    )
    members = bucket_members(sets)
    pairs = keep(leader_pairs(sets, members, percent), "pairs")
    roots = keep(connected_components(confirmed(docs, sets, pairs, words, percent)), "roots")
    more = keep(open_pairs(sets, members, roots, percent).join(pairs, ["a", "b"], "left_anti"), "more")
    if not more.isEmpty():
        links = roots.toDF("a", "b").union(confirmed(docs, sets, more, words, percent))
        roots = keep(connected_components(links), "roots")
    named = sets.select("set_id", "check", "doc_id").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).withColumn("root", F.coalesce("root", "set_id"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = keep(named.join(least, "root").select("set_id", "check", "component_id"), "groups")
    return (
        rows.select("doc_id", "n_shingles", "set_id", "check")
        .join(groups, ["set_id", "check"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each near-duplicate group, with their columns.

    The smallest doc_id stays, once if its row is repeated. Rows without a doc_id stay too.
    """
    found = near_duplicates(docs, words, percent).where("doc_id is not null")
    ids = keep(found.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows")), "ids")
    # A table of its own, so that the planner knows how small it is before it moves any text.
    dropped = keep(ids.where("not kept").select("doc_id"), "dropped")
    rest = docs.join(dropped, "doc_id", "left_anti")
    if not ids.where("rows > 1").isEmpty():
        rest = rest.where("doc_id is null").union(rest.where("doc_id is not null").dropDuplicates(["doc_id", "text"]))
    return rest.select(*(F.col(f"`{c}`") for c in docs.columns))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the folder's documents: three-word shingles, 85% shared."""
    return near_duplicates(table(spark, folder, "documents"), words=3, percent=85)
