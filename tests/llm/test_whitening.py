"""Whitening against exact fractions and numpy. All vectors are made up."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from crowdscore.llm.whitening import learn_whitening, vectors_of, whitening_report

KIND = "vec_id long, embedding array<float>, x string, n int"


def written(spark, tmp_path, rows):
    """A folder whose embeddings table also has columns named like inner ones."""
    data = [(i, v, "other", 1) for i, v in rows]
    spark.createDataFrame(data, KIND).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(2)
    found = []
    for _ in range(120):
        a, b = rng.gauss(0, 2), rng.gauss(0, 1)
        found.append([a + rng.gauss(0, 0.2), b - a, 3 + b, rng.gauss(1, 0.5), a + b + rng.gauss(0, 0.1)])
    return found + found[:1] * 60 + [[1e3, 0.0, 0.0, 0.0, 0.0]]


def test_report_equals_exact_covariance(spark, tmp_path, vectors):
    broken = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0]]
    got = whitening_report(spark, written(spark, tmp_path, list(enumerate(vectors + broken)))).collect()
    whole = [[math.floor(float(np.float32(c)) * 256) for c in v] for v in vectors]
    fit = sorted(set(map(tuple, whole)))
    n, dims = len(fit), 5
    total = [sum(x[d] for x in fit) for d in range(dims)]
    away = [[Fraction(n * x[d] - total[d], n) for d in range(dims)] for x in fit]
    cov = np.array([[float(sum(a[i] * a[j] for a in away) / n) for j in range(dims)] for i in range(dims)])
    values, directions = np.linalg.eigh(cov)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(got) == 4 * len(vectors)
    sign = {}
    for r in got:
        x, k = whole[r.vec_id], r.component - 1
        assert r.n == n
        assert r.deviation == sum((n * x[d] - total[d]) ** 2 for d in range(dims))
        want = sum((x[d] - total[d] / n) * directions[d, k] for d in range(dims)) / math.sqrt(values[k])
        if abs(want) > 1e-3:
            sign.setdefault(k, math.copysign(1, want * r.whitened))
        assert r.whitened == pytest.approx(sign.get(k, 1) * want, rel=1e-6, abs=1e-4)
        assert r.explained == pytest.approx(values[k] / np.trace(cov), rel=1e-6)
        assert r.identity_error < 1e-4


def test_huge_entries_stay_exact(spark):
    rows = [(0, [2.0**50, 0.0]), (1, [-(2.0**50), 1.0]), (2, [0.0, 5.0])]
    model = learn_whitening(vectors_of(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    assert model.total == (0, 6 * 256)
    assert sum(model.variances) == pytest.approx(2 * 2.0**116 / 3)


@pytest.mark.parametrize("rows,shown", [([], 0), ([(1, None)], 0), ([(1, [0.5, 0.25])], 2), ([(1, [0.5]), (2, [0.5]), (None, [0.5])], 3)])
def test_without_variance_components_are_zero(spark, tmp_path, rows, shown):
    got = whitening_report(spark, written(spark, tmp_path, rows)).collect()
    assert len(got) == shown
    assert all((r.whitened, r.explained, r.deviation, r.identity_error) == (0, 0, 0, 0) for r in got)
