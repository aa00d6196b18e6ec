"""Embedding whitening from exact variances.

The covariance of two numbers follows from three variances: that of their sum, less those
of each. So only squares of centred values are ever added up, one total for every dimension
and one for every pair of dimensions. Entries are read as whole multiples of 1/256, which
makes all totals exact integers: they do not depend on how the vectors are spread over the
cluster, and nothing is lost before the eigenvectors are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.llm.tables import keep, table

# Steps per unit to which entries are rounded down.
SCALE = 256

# Vector entries that are worked on at once.
BLOCK = 1 << 20

# Exact totals travel as this many digits of LIMB bits, as they may exceed 64 bits.
LIMB, LIMBS = 40, 5


@dataclass(frozen=True)
class Whitening:
    """What turns whole-number vectors x into uncorrelated components of variance 1.

    n vectors were learned from, with per-dimension sums `total`. Column k of `directions`
    belongs to the k-th largest eigenvalue `variances[k]`, which explains the share
    `explained[k]` of all variance.
    """

    n: int
    total: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def components(self, x: np.ndarray, count: int) -> np.ndarray:
        """The first `count` whitened components of each row of x; 0 along directions without variance."""
        mean = np.array([t / max(self.n, 1) for t in self.total])
        spread = self.variances[:count]
        scale = np.divide(1.0, np.sqrt(spread), out=np.zeros(len(spread)), where=spread > 0)
        return (x - mean) @ self.directions[:, :count] * scale


def fixed_point(embedding: Column, scale: int = SCALE) -> Column:
    """The entries as whole multiples of 1/scale, rounded down."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * scale).cast("long"))


def usable(embedding: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    whole = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(embedding) > 0) & whole, F.lit(False))


def vectors_of(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and whole-number vector x of every usable row of embeddings (vec_id, embedding), written down."""
    rows = embeddings.where(usable(F.col("embedding")))
    return keep(rows.select("vec_id", fixed_point(F.col("embedding"), scale).alias("x")), "vectors")


def _matrix(column: pa.Array, dims: int) -> Iterator[np.ndarray]:
    """The vectors of a list column as blocks of rows."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    rows = max(1, BLOCK // dims)
    for i in range(0, len(values), rows):
        yield values[i : i + rows]


def _wide(values: np.ndarray, limit: int) -> np.ndarray:
    """values as they are if none reaches the limit, else as integers of any size."""
    return values if -limit < values.min() and values.max() < limit else values.astype(object)


def _squares(centre: tuple[int, ...]):
    """Per partition: the sum of squares of every dimension (i, i) and of every pair's sum (i, j)."""
    dims = len(centre)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((dims, dims), dtype=object)
        for batch in batches:
            for x in _matrix(batch.column("x"), dims):
                x = _wide(x, 1 << 61)
                # The squares of two values' sums must fit into 63 bits when added up.
                z = _wide(x - np.array(centre, dtype=x.dtype), math.isqrt((1 << 61) // len(x)))
                for i in range(dims):
                    sums = z[:, i:] + z[:, i : i + 1]
                    sums[:, 0] = z[:, i]
                    found[i, i:] += (sums * sums).sum(axis=0).astype(object)
        i, j = np.triu_indices(dims)
        digits = {f"digit{k}": [int(v) >> (LIMB * k) & ((1 << LIMB) - 1) for v in found[i, j]] for k in range(LIMBS)}
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), **digits})

    return add_up


def learn_whitening(vectors: DataFrame) -> Whitening:
    """Learn from vectors (a column x of long arrays of one length), each row counting once.

    Two numbers per dimension and one per pair of dimensions reach the driver, whatever the
    number of vectors. Without any vector the result has no dimensions.
    """
    sums = vectors.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(
        F.sum(F.col("v").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n")
    )
    known = sorted((r.i, int(r.total), r.n) for r in sums.collect())
    if not known:
        return Whitening(0, (), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, total = known[0][2], tuple(t for _, t, _ in known)
    if any(count != n for _, _, count in known):
        raise ValueError("vectors must have one length")
    # Values are centred at the whole number nearest to the mean; the rest is taken off exactly.
    centre = tuple((2 * t + n) // (2 * n) for t in total)
    left = [t - n * c for t, c in zip(total, centre)]
    digits = [f"digit{k}" for k in range(LIMBS)]
    parts = vectors.select("x").mapInArrow(_squares(centre), "i int, j int, " + ", ".join(f"{d} long" for d in digits))
    summed = parts.groupBy("i", "j").agg(*(F.sum(d).alias(d) for d in digits)).collect()
    squares = {(r.i, r.j): sum(r[d] << (LIMB * k) for k, d in enumerate(digits)) for r in summed}
    dims = len(total)
    # n * n times the variance of each dimension, and of each pair's sum.
    var = [n * squares[i, i] - left[i] ** 2 for i in range(dims)]
    cov = np.zeros((dims, dims))
    for (i, j), s in squares.items():
        both = var[i] if i == j else (n * s - (left[i] + left[j]) ** 2 - var[i] - var[j]) // 2
        cov[i, j] = cov[j, i] = both / (n * n)
    values, vectors_ = np.linalg.eigh(cov)
    values, vectors_ = values[::-1], vectors_[:, ::-1]
    trace = float(np.trace(cov))
    values = np.where(values > trace * dims * np.finfo(float).eps, values, 0.0)
    return Whitening(n, total, vectors_, values, values / trace if trace else np.zeros(dims))


def _apply(model: Whitening, count: int):
    dims = len(model.total)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x in _matrix(batch.column("x"), dims):
                # n * x less the sums, squared and added up, must fit into 63 bits.
                wide = _wide(x, math.isqrt((1 << 61) // dims) // (2 * model.n))
                away = wide * model.n - np.array(model.total, dtype=wide.dtype)
                deviation = [int(d) if d < 1 << 63 else None for d in (away * away).sum(axis=1)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch.column("vec_id").slice(at, len(x)),
                        "deviation": pa.array(deviation, pa.int64()),
                        "whitened": pa.array(list(model.components(x, count)), pa.list_(pa.float64())),
                    }
                )
                at += len(x)

    return apply


def whiten(vectors: DataFrame, model: Whitening, count: int | None = None) -> DataFrame:
    """(vec_id, deviation, whitened) of every row of vectors (vec_id, x).

    whitened holds the first `count` components, all by default. deviation is the squared
    distance of n * x from the sums of all vectors; it is null where it needs more than 63 bits.
    """
    kind = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>"
    if not model.total:
        return vectors.sparkSession.createDataFrame([], kind)
    return vectors.mapInArrow(_apply(model, len(model.total) if count is None else count), kind)


def identity_error(whitened: DataFrame, model: Whitening, count: int) -> float:
    """How far any entry of the covariance of whitened vectors is from the identity, at most.

    whitened holds each vector that the model was learned from once. Directions without variance do not count.
    """
    real = [k for k in range(min(count, len(model.variances))) if model.variances[k] > 0]
    pairs = [(i, j) for i in real for j in real if i <= j]
    if not pairs:
        return 0.0
    entries = [F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]
    found = whitened.agg(*(e.alias(f"c{k}") for k, e in enumerate(entries))).first()
    return float(max(abs(found[k] - (i == j)) for k, (i, j) in enumerate(pairs)))


def whitening_report(spark: SparkSession, folder: str, count: int = 4) -> DataFrame:
    """The first whitened components of the folder's embeddings, one row per vector and component.

    Columns: vec_id, component (from 1), n, deviation, whitened, explained (the component's
    share of all variance) and identity_error. Rows whose vector is null, empty or holds null
    or non-finite entries are left out. Equal vectors count once in the model, and each gets
    its rows. Along a direction without variance, whitened is 0. Vectors of more than one
    length are an error. Other columns are ignored.
    """
    vectors = vectors_of(table(spark, folder, "embeddings"))
    distinct = keep(vectors.select("x").distinct(), "distinct-vectors")
    model = learn_whitening(distinct)
    error = identity_error(whiten(distinct.select(F.lit(0).alias("vec_id"), "x"), model, count), model, count)
    share = F.array(*(F.lit(float(e)) for e in model.explained[:count])).cast("array<double>")
    rows = whiten(vectors, model, count)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "value")).select(
        "vec_id",
        (F.col("k") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(share, F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
