"""Whitening against a direct computation, on vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from trendwise.llm.whitening import leading_components, whiten


@pytest.mark.parametrize("size", [1, 2, 3, 9, 40])
def test_components_of_symmetric_matrices(size):
    rng = np.random.default_rng(size)
    full, thin = rng.normal(size=(size, size)), rng.normal(size=(size, max(1, size // 3)))
    turned = np.linalg.qr(full)[0]
    levels = np.array([5.0] * min(size, 3) + [1.0] * (size - min(size, 3)))
    for matrix in (full @ full.T, thin @ thin.T, (turned * levels) @ turned.T, np.eye(size) * 1e-30, np.diag(levels), full * 0):
        values, vectors = leading_components(matrix, 4)
        scale = np.abs(matrix).max() or 1
        assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:len(values)] / scale, rtol=0, atol=1e-12)
        assert np.allclose(matrix @ vectors.T / scale, vectors.T * values / scale, rtol=0, atol=1e-12)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), rtol=0, atol=1e-12)


def test_rows_equal_a_direct_computation(spark):
    rng = np.random.default_rng(1)
    vectors = np.float32(rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 0.2)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), "clash") for i in range(50)] + [(None, vectors[1].tolist(), None)] * 2
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(2000 + i, v, "odd") for i, v in enumerate(odd)], "vec_id long, embedding array<float>, n string")
    found = whiten(table).collect()
    assert len(found) == 352 and all(r.vec_id is None or r.vec_id < 2000 for r in found)
    x = np.floor(vectors.astype(float) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - distinct.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = {r.vec_id: r for r in found}
    whitened = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    assert [got[i].deviation for i in range(300)] == ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum()) and got[0].n == len(distinct)
    assert got[0].identity_error < 1e-9 and got[1000].whitened == got[0].whitened


def test_few_or_large_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.n, r.whitened, r.deviation) for r in whiten(table).collect()] == [(1, [], 0)] * 2
    assert whiten(table.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1e12 * i]) for i in range(3)], "vec_id long, embedding array<double>")
    rows = whiten(line).orderBy("vec_id").collect()
    assert [len(r.whitened) for r in rows] == [1] * 3 and rows[0].deviation is None and rows[1].deviation == 0
