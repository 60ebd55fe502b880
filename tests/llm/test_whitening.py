from __future__ import annotations

import math

import numpy as np
import pytest

from tidepool.llm.whitening import fit_whitening, grid_vectors, whiten, whitening_job
from tidepool.tables import load


def check(rows, vectors):
    """Compare with an eigen-decomposition of the distinct vectors in one place."""
    ids = [i for i, v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(256 * c) for c in v] for _, v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(got) == len(rows) and {i for i, _ in got} == set(ids)
    for k in range(1, 5):
        expected = (x - sums / n) @ axes[:, -k] / math.sqrt(values[-k])
        mine = np.array([got[i, k].whitened for i in ids])
        assert np.allclose(mine, expected if mine @ expected > 0 else -expected, atol=1e-9)
        assert got[ids[0], k].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
    for i, v in zip(ids, x.tolist(), strict=True):
        assert got[i, 1].deviation == sum((n * c - int(s)) ** 2 for c, s in zip(v, sums, strict=True))
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_job_equals_an_eigen_decomposition(spark, data_dir, size):
    tables = f"{data_dir}/{size}"
    vectors = [tuple(r) for r in load(spark, tables, "embeddings").select("vec_id", "embedding").collect()]
    check(whitening_job(spark, tables).collect(), vectors)


def test_dependent_dimensions_and_wide_ranges(spark):
    """Spreads from 1 to a million, one dimension constant and one the sum of two others."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 6)) * [1e4, 1e3, 1e2, 1e1, 1, 0.01]
    rows = [(i, [*map(float, v), 3.0, float(math.floor(256 * v[0]) + math.floor(256 * v[1])) / 256]) for i, v in enumerate(base)]
    model = fit_whitening(grid_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), 8)
    fit = np.unique([[math.floor(256 * c) for c in v] for _, v in rows], axis=0)
    spread = np.linalg.svd(fit - fit.mean(axis=0), compute_uv=False)
    assert len(model.variances) == 6
    assert np.allclose(model.variances, spread[:6] ** 2 / len(fit), rtol=1e-8)
    assert model.identity_error < 1e-6


def test_rows_without_use_and_tables_without_spread(spark):
    schema = "vec_id long, embedding array<float>, x string"
    rows = [(1, [1.0, 2.0], "a"), (None, [1.0, 2.0], "b"), (2, None, "c"), (3, [], "d"), (4, [1.0, None], "e"), (5, [math.nan, 1.0], "f"),
            (6, [math.inf, 1.0], "g"), (7, [1.0, 2.0, 3.0], "h"), (8, [2.0, 0.0], "i")]
    got = whiten(spark.createDataFrame(rows, schema), 4).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in got) == [(0, 1, 2), (1, 1, 2), (8, 1, 2)]
    assert sorted(round(abs(r.whitened), 9) for r in got) == [1, 1, 1]
    assert whiten(spark.createDataFrame(rows[:2], schema), 4).collect() == []
    assert whiten(spark.createDataFrame([], schema), 4).collect() == []
