"""Whitening of embeddings by shifted Cholesky QR.

The distinct vectors, centred, form a tall matrix A. Each pass sums the Gram
matrix of the rows as they stand, factorises it by Cholesky and orthogonalises
the rows by solving against the triangular factor. The first pass shifts the
diagonal, so that nearly dependent dimensions do not break it; the next ones
remove what the shift and rounding left. The product R of the factors has the
singular values and right singular vectors of A, so one small SVD gives the
components to double precision, which an eigen-decomposition of the squared
matrix would not.

Rows never leave their tasks. Every task returns one Gram matrix, and the
driver holds only matrices of dimension by dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.storage import written
from tidepool.tables import load

GRAM_PASSES = 3
#: Components whose spread is below this share of the largest are rounding noise.
LEAST_SPREAD = 1e-10


@dataclass
class Whitening:
    """A fitted projection.

    n, sums: the distinct vectors and their exact sums per dimension;
    components: unit columns by falling variance; explained: each one's share
    of the whole variance; identity_error: the largest entry by which the
    covariance of the whitened fit vectors departs from the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over dimensions of (n * x - sums) squared; None where it
        passes 64 bits. Integers wrap, so a sum that fits is right whatever
        its terms did on the way."""
        about = ((self.n * x.astype(float) - self.sums) ** 2).sum(axis=1)
        exact = ((self.n * x - self.sums) ** 2).sum(axis=1)
        return [e if a < 2.0**63 * (1 - 1e-9) else None for e, a in zip(exact.tolist(), about.tolist(), strict=True)]


def grid_vectors(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """``vec_id, x``: every usable vector on a grid of 1/``steps``, as whole numbers.

    Rows whose vector is null or empty, or holds null or non-finite entries,
    are dropped, and so are vectors of another length than most have (the
    longer one on a tie).
    """
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(entries, lambda c: F.floor(c * steps).cast("long"))
    vectors = embeddings.where(entries.isNotNull() & (F.size(entries) > 0) & usable).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))
    common = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.size("x") == common["size"]) if common else vectors


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: pa.DataType) -> np.ndarray:
    """Sum of ``part`` (a matrix) over all blocks of rows. Each task adds its
    own blocks up; matrix rows of the tasks are then added in parallel."""
    schema = pa.schema([("i", pa.int32()), ("entries", pa.list_(kind))])
    ddl = f"i int, entries array<{'long' if kind == pa.int64() else 'double'}>"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                block = part(matrix(batch["x"]))
                total = block if total is None else total + block
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(kind))], schema=schema)

    def add_up(rows: pa.Table) -> pa.Table:
        total = matrix(rows["entries"].combine_chunks()).sum(axis=0)
        return pa.table([rows["i"][:1], pa.array([total], pa.list_(kind))], schema=schema)

    rows = vectors.select("x").mapInArrow(add, ddl).groupBy("i").applyInArrow(add_up, ddl).collect()
    return np.array([r.entries for r in sorted(rows)])


def solve_right(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, by substitution."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def triangular_factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor of ``gram``, its diagonal raised by the bound on
    the rounding error of a Gram matrix of n rows if asked for or needed."""
    d = len(gram)
    shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(d)).T


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on each distinct ``x`` once. Directions without spread give no
    component; None if there are no vectors or none that differ."""
    fit = written(vectors.select("x").distinct(), "distinct_vectors")
    n = fit.count()
    if n < 2:
        return None
    sums = summed(fit, lambda x: x.sum(axis=0, keepdims=True), pa.int64())[0]
    mean, factors = sums / n, []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        rows = x - mean
        for upper in factors:
            rows = solve_right(rows, upper)
        return rows

    def gram(x: np.ndarray) -> np.ndarray:
        rows = orthogonalised(x)
        return rows.T @ rows

    r = np.eye(len(sums))
    for i in range(GRAM_PASSES):
        upper = triangular_factor(summed(fit, gram, pa.float64()), n, shifted=i == 0)
        factors.append(upper)
        r = upper @ r
    _, spread, rows = np.linalg.svd(r)
    kept = np.flatnonzero(spread > LEAST_SPREAD * spread[0])[:components]
    variances = spread**2 / n
    model = Whitening(n, sums, rows[kept].T, variances[kept], variances[kept] / variances.sum())

    def whitened_gram(x: np.ndarray) -> np.ndarray:
        rows = model.apply(x)
        return rows.T @ rows

    model.identity_error = float(np.abs(summed(fit, whitened_gram, pa.float64()) / n - np.eye(len(kept))).max())
    return model


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, components: int) -> DataFrame:
    """Every usable row of ``embeddings`` in each of the first ``components``
    whitened dimensions, one row per dimension.

    ``grid_vectors`` says which rows are usable. Rows with equal vectors or
    equal or null ids each give their own rows, but count once in the fit.
    Without two different vectors there is no spread and the result is empty.
    Other columns are not read.
    """
    vectors = grid_vectors(embeddings)
    model = fit_whitening(vectors, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], WHITENED)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, k = batch.num_rows, len(model.variances)
            if rows:
                x = matrix(batch["x"])
                yield pa.record_batch([
                    batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, model.n)), pa.array([d for d in model.deviations(x) for _ in range(k)], pa.int64()),
                    pa.array(model.apply(x).ravel()), pa.array(np.tile(model.explained, rows)), pa.array(np.full(rows * k, model.identity_error))],
                    names=[c.split()[0] for c in WHITENED.split(", ")])

    return vectors.mapInArrow(project, WHITENED)


def whitening_job(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings in their four strongest whitened dimensions."""
    return whiten(load(spark, tables, "embeddings"), 4)
