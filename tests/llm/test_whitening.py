"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from tillage.llm.whitening import leading_eigenpairs, whiten


@pytest.mark.parametrize("dimensions, fall", [(64, 0.0), (150, 0.3), (400, 1.0), (9, 0.5)])
def test_eigenpairs_equal_dense_solution(dimensions, fall):
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(4 * dimensions, dimensions)) * np.arange(1.0, dimensions + 1) ** -fall
    matrix = rows.T @ rows / len(rows)
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, dimensions, 32)
    expected, dense = (x[..., ::-1][..., :32] for x in np.linalg.eigh(matrix))
    assert np.allclose(values, expected, rtol=1e-12, atol=0)
    assert np.allclose(np.abs((vectors * dense).sum(axis=0)), 1, atol=1e-10)


def test_whitened_rows_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(500, 40)) * np.arange(1, 41) + 1e6).tolist()
    odd = [None, [], [1.0] * 39 + [None], [float("nan")] * 40, [float("inf")] * 40, [1.0, 2.0]]
    vectors = spark.createDataFrame(
        [(i, v, 0) for i, v in enumerate(rows + rows[:3] + odd)], "vec_id long, embedding array<double>, whitened int")
    got, fitted = whiten(vectors, components=10)
    got = {r["vec_id"]: r["whitened"] for r in got.collect()}
    assert sorted(got) == list(range(503))
    data = np.array(rows + rows[:3])
    centred = data - data.mean(axis=0)
    values, dense = (x[..., ::-1][..., :10] for x in np.linalg.eigh(centred.T @ centred / len(data)))
    expected = centred @ dense / np.sqrt(values)
    assert np.allclose(np.abs([got[i] for i in range(503)]), np.abs(expected), atol=1e-8)
    assert np.allclose(fitted.explained, values / np.square(centred).sum() * len(data), rtol=1e-9)
    assert fitted.count == 503 and fitted.error < 1e-10


def test_directions_without_variance_have_no_component(spark):
    flat = spark.createDataFrame([(1, [1.0, 2.0, 5.0]), (2, [3.0, 2.0, 5.0]), (2, [3.0, 2.0, 5.0])], "vec_id long, embedding array<double>")
    rows, fitted = whiten(flat)
    assert len(fitted.values) == 1 and [len(r["whitened"]) for r in rows.collect()] == [1, 1, 1]
    rows, fitted = whiten(flat.where("vec_id = 2"))
    assert len(fitted.values) == 0 and [r["whitened"] for r in rows.collect()] == [[], []]
    rows, fitted = whiten(flat.limit(0))
    assert fitted.count == 0 and rows.count() == 0
