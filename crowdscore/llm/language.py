"""Language of a document by string kernels.

Two texts are as similar as the n-grams of one to three bytes that both contain, whatever
their counts (the blended-spectrum presence kernel), normalised by each text's own value.
Nyström landmarks stand for the training set, and one kernel ridge regression per language
learns to tell it from the rest. A long text is scored in segments, as a text that has
nearly every n-gram says little, and the segments' scores are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crowdscore.llm.learn import LONGEST_TEXT, TRAINING_BYTES, held_out, within_bytes
from crowdscore.llm.tables import table
from crowdscore.llm.words import text_bytes

# Documents to learn from (about), and landmarks among their segments. Languages share the
# documents evenly, as far as they have so many, and each gives LEAST_ROWS whatever their number.
TRAINING_ROWS = 2000
LEAST_ROWS = 10
LANDMARKS = 300
RIDGE = 0.1

SEGMENT = 2048
# N-grams fall into this many places by a hash; two in one place count as one.
PLACES = 1 << 14
_SHIFT = np.uint32(32 - 14)
_ROWS = 64

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _present(text: np.ndarray, rows: np.ndarray) -> None:
    """Set rows[i, place] to 1 for every n-gram that begins in segment i of the text."""
    b = _LOWER[text]
    flat = rows.reshape(-1)
    start = (np.arange(len(b), dtype=np.int64) // SEGMENT) * PLACES
    code = b + np.uint32(1)
    for n in range(1, 4):
        if n > 1:
            code = code[:-1] * np.uint32(257) + b[n - 1 :] + np.uint32(1)
        flat[start[: len(code)] + (code * np.uint32(2654435761) >> _SHIFT)] = 1


def _blocks(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, list[tuple[int, int]]]]:
    """Presence rows of up to 64 segments, with (document, bytes) of each row."""
    rows, owners = np.zeros((_ROWS, PLACES), np.float32), []
    for i in range(len(at) - 1):
        for start in range(int(at[i]), int(at[i + 1]), SEGMENT * _ROWS):
            text = data[start : min(start + SEGMENT * _ROWS, at[i + 1])]
            n = -(-len(text) // SEGMENT)
            if len(owners) + n > _ROWS:
                yield rows[: len(owners)], owners
                rows[: len(owners)] = 0
                owners = []
            _present(text, rows[len(owners) : len(owners) + n])
            owners += [(i, min(SEGMENT, len(text) - k * SEGMENT)) for k in range(n)]
    if owners:
        yield rows[: len(owners)], owners


def _normal(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def train(texts: list[str], langs: list[str], seed: int = 5) -> tuple[list[str], np.ndarray]:
    """The languages, and one column of n-gram weights for each.

    The kernel is linear in the presence rows, so landmarks and regression fold into one
    matrix: rows @ (landmarks.T @ coefficients).
    """
    names = sorted(set(langs))
    rng = np.random.default_rng(seed)
    # Short pieces too, as some documents are only a few words long.
    short = [t[i : i + 40] for t, i in ((t, int(rng.integers(max(1, len(t) - 40)))) for t in texts)]
    data, at = text_bytes(pa.array([*texts, *short], pa.string()))
    segments = -(-np.diff(at) // SEGMENT)
    own = np.repeat([names.index(x) for x in [*langs, *langs]], segments)
    # All segments of a text weigh as much as a short text's only one, and all languages the same.
    weight = np.repeat(1 / np.maximum(segments, 1), segments)
    chosen = []
    for c in range(len(names)):
        mine = np.flatnonzero(own == c)
        several = min(len(mine), -(-LANDMARKS // len(names)))
        chosen.append(rng.choice(mine, several, replace=False, p=weight[mine] / weight[mine].sum()))
    chosen = np.sort(np.concatenate(chosen))
    # Presence rows are made twice, for the landmarks and for all, as keeping them would take much memory.
    marks, first = [], 0
    for rows, _ in _blocks(data, at):
        marks.append(_normal(rows[chosen[(chosen >= first) & (chosen < first + len(rows))] - first]))
        first += len(rows)
    marks = np.concatenate(marks)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    z = np.concatenate([(_normal(rows) @ marks.T) @ root for rows, _ in _blocks(data, at)])
    ridge = RIDGE / weight.sum() * np.eye(z.shape[1])
    weight /= np.bincount(own, weight, len(names))[own]
    goal = np.where(own[:, None] == np.arange(len(names)), 1.0, -1.0)
    solved = np.linalg.solve((z * weight[:, None]).T @ z + ridge, (z * weight[:, None]).T @ goal)
    return names, (marks.T @ (root @ solved)).astype(np.float32)


def margins(weights: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each document's mean margin per language, segments weighing by their length."""
    total = np.zeros((len(at) - 1, weights.shape[1]))
    for rows, owners in _blocks(data, at):
        doc, size = np.array(owners).T
        norm = np.sqrt(np.maximum(rows.sum(axis=1), 1))
        np.add.at(total, doc, (rows @ weights) * (size / norm)[:, None])
    return total / np.maximum(np.diff(at), 1)[:, None]


def rows_per_language(counts: list[int], rows: int) -> int:
    """The most documents that one language may give so that all together give about `rows`."""
    left = rows
    for k, count in enumerate(sorted(counts)):
        share = left // (len(counts) - k)
        if count > share:
            return max(LEAST_ROWS, share)
        left -= count
    return max(LEAST_ROWS, *counts, 0)


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Learn from about `rows` documents that are not held out, with some of every language.

    They have about TRAINING_BYTES at most, which languages share evenly too.
    """
    usable = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").agg(F.count("*").alias("n"))
    sizes = [r.n for r in counts.collect()]
    most = rows_per_language(sizes, rows)
    # A hash picks at least twice as many of each language as wanted, so that few rows are ranked.
    chance = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 30))
    likely = usable.select("doc_id", "lang", chance.alias("chance")).join(F.broadcast(counts), "lang")
    likely = likely.where(F.col("chance") * F.col("n") < (2 * most + 50) * (1 << 30))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("chance", "doc_id"))
    ids = likely.withColumn("rank", rank).where(F.col("rank") <= most).select("doc_id", "lang")
    found = usable.select("doc_id", "lang", "text").join(F.broadcast(ids), ["doc_id", "lang"], "left_semi")
    found = within_bytes(found, max(LONGEST_TEXT, TRAINING_BYTES // max(1, len(sizes))), "lang")
    pairs = [(r.text, r.lang) for r in found.orderBy("doc_id", "text").collect()]
    return train([t for t, _ in pairs], [x for _, x in pairs]) if pairs else ([], np.zeros((PLACES, 0), np.float32))


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row's whole text.

    Null texts and texts without a letter are `und` with score 0, as is every text when
    there was nothing to learn from. Equal margins go to the first language by name.
    """
    names, weights = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.asarray(batch.column(2).to_pylist(), dtype=bool) if names else np.zeros(batch.num_rows, bool)
            found = margins(weights, *text_bytes(batch.column(1))) if names else np.zeros((batch.num_rows, 1))
            best = found.argmax(axis=1)
            score = np.where(known, np.clip((found.max(axis=1) + 1) / 2, 0, 1), 0.0)
            lang = [names[b] if k else "und" for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each of the folder's documents: doc_id, held_out, lang_pred, score."""
    docs = table(spark, folder, "documents")
    return identify(docs, fit_languages(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
