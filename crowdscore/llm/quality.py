"""Document quality from raw bytes, by a small convolutional network in numpy.

The network slides learned filters over the bytes of the whole document in overlapping
chunks, keeps each filter's strongest response and combines these into one probability.
A byte enters as a learned vector. One more channel says whether the same four bytes
stand a short distance back, which a linear filter could not see and which marks
mechanically repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.llm.learn import held_out, within_bytes
from crowdscore.llm.tables import sample_rows, table
from crowdscore.llm.words import text_bytes

# Labelled documents to learn from, at most (about).
TRAINING_ROWS = 3000
THRESHOLD = 0.3

WIDTH, STEP = 16, 8
EMBEDDED = 4
FILTERS = 24
LOOK_BACK = 32
# Zero bytes between documents, so that neither chunks nor repeats reach across.
_GAP = 48
_PIECE = 1 << 16


def _packed(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents laid out with gaps, some 64 kB at once.

    Yields the bytes, and per part of a document its number, first chunk and end chunk.
    Long documents come in parts that overlap, so that no chunk and no repeat is lost.
    """
    parts: list[tuple[int, int, int, int]] = []
    used = 0
    for i in range(len(at) - 1):
        start = int(at[i])
        while start < at[i + 1]:
            stop = min(start + _PIECE, int(at[i + 1]))
            back = min(_GAP, start - int(at[i]))
            parts.append((i, start - back, min(stop + STEP, int(at[i + 1])), back))
            used += stop - start + back + _GAP
            if used >= _PIECE:
                yield _lay_out(data, parts)
                parts, used = [], 0
            start = stop
    if parts:
        yield _lay_out(data, parts)


def _lay_out(data: np.ndarray, parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([(stop - start + STEP - 1) // STEP * STEP + _GAP for _, start, stop, _ in parts])
    first = np.cumsum(sizes) - sizes + _GAP
    out = np.zeros(int(sizes.sum()) + _GAP + WIDTH, dtype=np.uint8)
    for x, (_, start, stop, _) in zip(first, parts, strict=True):
        out[x : x + stop - start] = data[start:stop]
    doc, lengths, back = (np.array([p[0] for p in parts]), np.array([p[2] - p[1] for p in parts]), np.array([p[3] for p in parts]))
    return out, doc, (first + back) // STEP, (first + lengths + STEP - 1) // STEP


def _repeats(text: np.ndarray) -> np.ndarray:
    """1 where the four bytes from here on also start 2 to 32 bytes earlier."""
    x = text.astype(np.uint32)
    code = x[:-3] | x[1:-2] << 8 | x[2:-1] << 16 | x[3:] << 24
    seen = np.zeros(len(text), dtype=bool)
    for lag in range(2, LOOK_BACK + 1):
        seen[lag:-3] |= code[lag:] == code[:-lag]
    seen[:-3] &= code != 0
    return seen


def new_model(rng: np.random.Generator, share: float = 0.5) -> dict[str, np.ndarray]:
    """Untrained weights whose first guess is the given share of good documents."""
    f32 = lambda x: x.astype(np.float32)
    return {
        "bytes": f32(rng.normal(0, 0.5, (256, EMBEDDED))),
        "filters": f32(rng.normal(0, 0.15, (WIDTH * (EMBEDDED + 1), FILTERS))),
        "offsets": np.zeros(FILTERS, np.float32),
        "out": f32(rng.normal(0, 0.1, FILTERS)),
        "bias": np.array([np.log(share / (1 - share))], np.float32),
    }


def _chunks(model: dict, text: np.ndarray) -> np.ndarray:
    """One row per overlapping chunk: the channels of its bytes."""
    channels = np.empty((len(text), EMBEDDED + 1), np.float32)
    channels[:, :EMBEDDED] = model["bytes"][text]
    channels[:, EMBEDDED] = _repeats(text)
    flat = channels.reshape(-1)
    n = (len(text) - WIDTH) // STEP + 1
    step = flat.strides[0]
    return np.lib.stride_tricks.as_strided(
        flat, (n, WIDTH * (EMBEDDED + 1)), (STEP * (EMBEDDED + 1) * step, step), writeable=False
    )


def pooled(model: dict, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each document's strongest response per filter; zeros for an empty text."""
    best = np.zeros((len(at) - 1, FILTERS), np.float32)
    for text, doc, first, end in _packed(data, at):
        found = _chunks(model, text) @ model["filters"] + model["offsets"]
        found = np.maximum.reduceat(found, np.column_stack([first, end]).ravel(), axis=0)[::2]
        np.maximum.at(best, doc, found)
    return best


def probabilities(model: dict, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Probability of good quality per document."""
    z = pooled(model, data, at) @ model["out"] + model["bias"]
    return 1 / (1 + np.exp(-z.astype(np.float64)))


def train(data: np.ndarray, at: np.ndarray, good: np.ndarray, passes: int = 24, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network to labelled documents by gradient descent (Adam) on the log loss."""
    rng = np.random.default_rng(seed)
    model = new_model(rng, (good.sum() + 1) / (len(good) + 2))
    if not 0 < good.sum() < len(good):
        return model
    batches = [
        (text, doc, first, end)
        for text, doc, first, end in _packed(data, at)
    ]
    mean = {k: np.zeros_like(v) for k, v in model.items()}
    square = {k: np.zeros_like(v) for k, v in model.items()}
    step = 0
    for turn in range(passes):
        for b in rng.permutation(len(batches)):
            text, doc, first, end = batches[b]
            rows = _chunks(model, text)
            found = rows @ model["filters"] + model["offsets"]
            docs, where = np.unique(doc, return_inverse=True)
            top = np.zeros((len(docs), FILTERS), np.int64)
            best = np.zeros((len(docs), FILTERS), np.float32)
            for part, d in enumerate(where):
                own = found[first[part] : end[part]]
                if len(own):
                    i = own.argmax(axis=0)
                    value = own[i, np.arange(FILTERS)]
                    new = value > best[d]
                    best[d][new], top[d][new] = value[new], i[new] + first[part]
            z = best @ model["out"] + model["bias"]
            error = ((1 / (1 + np.exp(-z)) - good[docs]) / len(docs)).astype(np.float32)
            back = error[:, None] * model["out"] * (best > 0)
            grad = {"out": error @ best, "bias": error.sum(keepdims=True), "offsets": back.sum(axis=0)}
            picked = rows[top.ravel()].reshape(len(docs), FILTERS, -1)
            grad["filters"] = np.einsum("df,dfc->cf", back, picked)
            spread = (back[:, :, None] * model["filters"].T[None]).reshape(-1, WIDTH, EMBEDDED + 1)[:, :, :EMBEDDED]
            grad["bytes"] = np.zeros_like(model["bytes"])
            np.add.at(grad["bytes"], text[(top.ravel() * STEP)[:, None] + np.arange(WIDTH)], spread)
            step += 1
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                rate = 0.01 * (1 - turn / passes) + 0.0005
                model[k] = model[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-7)
                model[k] = model[k].astype(np.float32)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Learn from about `rows` labelled documents that are not held out, of TRAINING_BYTES at most.

    Documents labelled both ways count as bad; null labels are ignored.
    """
    usable = (
        labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"))
    )
    chosen = sample_rows(usable, rows, "doc_id")
    texts = within_bytes(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id"))
    found = texts.orderBy("doc_id", "text").collect()
    data, at = text_bytes(pa.array([r.text for r in found], pa.string()))
    return train(data, at, np.array([r.good for r in found], np.float32))


def score_quality(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """The rows of docs with one more column, `score`: the probability of good quality of the whole text.

    A column of that name is replaced. Null reads as empty; empty texts get a score too.
    """
    names = [c for c in docs.columns if c != "score"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), "text")
    kind = f"row {rows.schema['row'].dataType.simpleString()}, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = probabilities(model, *text_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["row", "score"])

    return rows.mapInArrow(run, kind).select("row.*", "score")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose quality score reaches the threshold, with their columns."""
    scored = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "text")
    return score_quality(scored, fit_quality(docs, labels)).where(F.col("score") >= threshold).select("doc.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each of the folder's documents: doc_id, held_out, score, predicted."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, table(spark, folder, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
