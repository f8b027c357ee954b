"""Whitening against numpy's eigenvectors, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from rosterflow.llm.eigen import leading_eigenvectors
from rosterflow.llm.whitening import whiten


@pytest.mark.parametrize("size", [1, 2, 3, 40])
@pytest.mark.parametrize("kind", ["any", "equal", "three equal", "diagonal", "one direction"])
def test_eigenvectors(size, kind):
    a = np.random.default_rng(size).standard_normal((size, size))
    turn = np.linalg.qr(a)[0]
    matrix = {
        "any": a @ a.T,
        "equal": 3 * np.eye(size),
        "three equal": turn @ np.diag(([5.0] * 3 + [1.0] * size)[:size]) @ turn.T,
        "diagonal": np.diag(np.arange(size) + 1.0),
        "one direction": np.outer(a[0], a[0]),
    }[kind]
    values, vectors = leading_eigenvectors(matrix, 4)
    want = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.allclose(values, want, atol=1e-12 * want[0])
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * want[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_coordinates(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 5).round(4).tolist()
    nan, inf = float("nan"), float("inf")
    # copies of one vector, repeated and null keys, and vectors that can't be used
    rows = [*enumerate(vectors), *[(7, vectors[0])] * 200, (None, vectors[1]), (8, None), (8, [1.0, None] * 3),
            (8, [nan] * 6), (8, [inf] * 6), (8, [1.0]), (8, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, key int")
    found = whiten(table.repartition(5)).collect()

    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = (part[..., ::-1][..., :4] for part in np.linalg.eigh(covariance))
    want = np.abs((x - sums / n) @ directions / np.sqrt(values))
    assert len(found) == 4 * (len(vectors) + 201)
    by_row = {(r.vec_id, r.component, round(abs(r.whitened), 7)) for r in found}
    for i, row in enumerate(want):
        for c in range(4):
            assert (i, c + 1, round(row[c], 7)) in by_row
    deviations = {i: int(((n * v - sums) ** 2).sum()) for i, v in enumerate(x) if i != 7}
    assert all(r.deviation == deviations[r.vec_id] for r in found if r.vec_id in deviations)
    assert {r.n for r in found} == {n}
    for r in found:
        assert abs(r.explained - values[r.component - 1] / np.trace(covariance)) < 1e-12
        assert r.identity_error < 1e-9


def test_fewer_directions_than_components(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1e15]) for i in range(9)], "vec_id long, embedding array<double>")
    found = whiten(line).collect()
    assert len(found) == 9 and {r.component for r in found} == {1}
    assert abs(found[0].explained - 1) < 1e-9
    assert whiten(line.limit(1)).collect() == [] == whiten(line.limit(0)).collect()
