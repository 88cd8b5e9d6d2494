"""Whitening of embeddings by their leading principal components.

Workers sum the centred covariance of their share and a tree of sums leaves one
small matrix. The driver reduces it to tridiagonal form by Householder
reflections, finds the greatest eigenvalues by bisection on Sturm counts and
their vectors by inverse iteration; the projection travels back to the workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import map_rows, stored

EPSILON = np.finfo(np.float64).eps
LARGEST_LONG = (1 << 63) - 1


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections that lead to it."""
    a = np.array(matrix, np.float64)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= length
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            w = 2 * (p - (v @ p) * v)
            rest -= np.outer(v, w) + np.outer(w, v)
            a[k + 1, k] = length
        reflections.append(v)
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Eigenvalues below each point: the negative pivots of the shifted matrix."""
    tiny = EPSILON * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(np.float64).tiny
    pivot = diagonal[0] - points
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivot = d - points - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> np.ndarray:
    """The greatest eigenvalues in falling order, by bisection to the last bit."""
    radius = np.abs(np.concatenate([off, [0]])) + np.abs(np.concatenate([[0], off]))
    low = np.full(wanted, (diagonal - radius).min())
    high = np.full(wanted, (diagonal + radius).max()) * (1 + EPSILON) + np.finfo(np.float64).tiny
    rank = len(diagonal) - 1 - np.arange(wanted)                # how many eigenvalues are smaller
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) > rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) z = right`` by elimination with row exchanges; a vanished pivot is replaced by a tiny one."""
    n = len(diagonal)
    main, first, second, z = diagonal - shift, np.append(off, 0.0), np.zeros(n), right.copy()
    tiny = EPSILON * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(np.float64).tiny / EPSILON)
    for i in range(n - 1):
        below = off[i]
        if abs(main[i]) >= abs(below):
            main[i] = main[i] if abs(main[i]) > tiny else tiny
            factor = below / main[i]
            main[i + 1] -= factor * first[i]
            z[i + 1] -= factor * z[i]
        else:
            factor = main[i] / below
            main[i], first[i], main[i + 1] = below, main[i + 1], first[i] - factor * main[i + 1]
            if i < n - 2:
                second[i], first[i + 1] = first[i + 1], -factor * first[i + 1]
            z[i], z[i + 1] = z[i + 1], z[i] - factor * z[i + 1]
    main[-1] = main[-1] if abs(main[-1]) > tiny else tiny
    for i in range(n - 1, -1, -1):
        z[i] -= first[i] * z[i + 1] if i < n - 1 else 0
        z[i] -= second[i] * z[i + 2] if i < n - 2 else 0
        z[i] /= main[i]
        if abs(z[i]) > 1e150:                                   # keep the later sums finite
            z /= abs(z[i])
    return z


def leading_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix and, as rows, their unit eigenvectors.

    Vectors of close eigenvalues are made orthogonal to each other after every
    step of the inverse iteration. Eigenvalues that are zero within rounding
    are left out.
    """
    size = np.abs(covariance).max(initial=0)
    if size == 0:
        return np.zeros(0), np.zeros((0, len(covariance)))
    diagonal, off, reflections = tridiagonal(covariance / size)
    values = leading_eigenvalues(diagonal, off, min(wanted, len(diagonal)))
    values = values[values > len(diagonal) * EPSILON * values.max()]
    start = np.random.default_rng(0)
    vectors: list[np.ndarray] = []
    for k, value in enumerate(values):
        cluster = [v for v, other in zip(vectors, values) if other - value <= 1e-3 * values[0]]
        z = start.uniform(0.5, 1, len(diagonal))
        for _ in range(5):
            z = solve_shifted(diagonal, off, value - k * EPSILON * values[0], z / np.linalg.norm(z))
            z /= np.linalg.norm(z)
            for _ in range(2):
                for v in cluster:
                    z -= (v @ z) * v
            z /= np.linalg.norm(z)
        vectors.append(z)
    out = np.array(vectors).reshape(len(values), len(diagonal))
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        out[:, k + 1:] -= 2 * np.outer(out[:, k + 1:] @ v, v)
    return values * size, out


def summed(df: DataFrame, column: str, make, kind: str, fan: int = 64) -> np.ndarray:
    """Sum the matrices that ``make`` finds for the vectors of each batch.

    Every task sends one matrix, row by row. Rows are added in two steps, so
    that no task reads those of all others.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.column(0).slice(start, 1000)
                found = make(part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["at", "vector"])

    def add(rows: pa.Table) -> pa.Table:
        vectors = rows.column("vector").combine_chunks()
        total = vectors.flatten().to_numpy().reshape(len(vectors), -1).sum(axis=0)
        return pa.table({"at": rows.column("at")[:1], "vector": pa.array([total])})

    schema = f"at int, vector array<{kind}>"
    parts = df.select(column).mapInArrow(partial, schema).withColumn("slot", F.pmod(F.spark_partition_id(), F.lit(fan)))
    rows = parts.groupBy("at", "slot").applyInArrow(add, schema).groupBy("at").applyInArrow(add, schema)
    return np.array([row.vector for row in rows.orderBy("at").collect()])       # as many rows as dimensions


def centred_covariance(df: DataFrame, column: str, count: int, mean: np.ndarray) -> np.ndarray:
    """Covariance, with divisor ``count``, of vectors whose mean is known."""
    def make(vectors: np.ndarray) -> np.ndarray:
        centred = vectors - mean
        return centred.T @ centred

    return summed(df, column, make, "double") / count


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: vectors fitted on, their sums by dimension, eigenvalues, components and total variance."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    variance: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates: uncorrelated and of unit variance over the vectors fitted on."""
        return (vectors - self.sums / self.count) @ (self.components / np.sqrt(self.values)[:, None]).T

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact sum of ``(count * x - sum)^2`` for each vector; none where it exceeds 64 bits."""
        rough = ((self.count * vectors.astype(np.float64) - self.sums) ** 2).sum(axis=1)
        if rough.max(initial=0) < LARGEST_LONG / 2:
            return ((self.count * vectors - self.sums) ** 2).sum(axis=1).tolist()
        exact = ((self.count * vectors.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1)
        return [int(total) if total <= LARGEST_LONG else None for total in exact]


def fit_whitening(distinct: DataFrame, wanted: int) -> Whitening | None:
    """Fit on the integer vectors in column ``x``, each of which counts once; none if there are no vectors."""
    count = distinct.count()
    if not count:
        return None
    sums = summed(distinct, "x", lambda vectors: vectors.sum(axis=0, keepdims=True), "long")[0]
    covariance = centred_covariance(distinct, "x", count, sums / count)
    values, components = leading_components(covariance, wanted)
    return Whitening(count, sums, values, components, float(np.trace(covariance)))


def whiten(table: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Whitened coordinates of every usable row of ``vec_id, embedding``.

    Entries are rounded down to multiples of ``1 / steps``, and each distinct
    rounded vector counts once in the fit. Returns one row per input row:
    ``vec_id, n`` (vectors fitted on), ``deviation`` (exact squared distance from
    the mean times ``n``, summed over dimensions; null beyond 64 bits),
    ``whitened`` (one coordinate per component, greatest variance first),
    ``explained`` (each component's share of the variance) and
    ``identity_error`` (greatest entry of the whitened vectors' covariance minus
    the identity). Rows are left out whose vector is null or empty, holds null
    or non-finite entries, or has another length than most. Where the vectors
    vary in fewer directions, there are fewer components, none for a single
    vector. Ids may repeat or be null. The fit holds a square matrix of the
    vector's length in memory and does not grow with the rows.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = table.where(usable).select(F.col("vec_id").cast("long"), F.transform(vector, lambda c: F.floor(c * steps)).alias("x"))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    usual = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = ("vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    if usual is None:
        return table.sparkSession.createDataFrame([], schema)
    rows, distinct = (df.where(F.size("x") == usual["size"]) for df in (rows, distinct))
    fit = fit_whitening(distinct, components)
    explained = [float(value / fit.variance) for value in fit.values]

    def project(columns):
        n = len(columns["x"])
        x = columns["x"].flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
        return {"vec_id": columns.get("vec_id", [None] * n), "n": [fit.count] * n, "deviation": fit.deviations(x),
                "whitened": fit.project(x).tolist(), "explained": [explained] * n, "identity_error": [error] * n}

    error = 0.0
    if explained:
        fitted = map_rows(distinct.select("x"), project, schema)
        mean = summed(fitted, "whitened", lambda vectors: vectors.sum(axis=0, keepdims=True), "double")[0] / fit.count
        error = float(np.abs(centred_covariance(fitted, "whitened", fit.count, mean) - np.eye(len(explained))).max())
    return map_rows(rows, project, schema)
