"""Whitened vectors against a full eigendecomposition of all distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm.whitening import eigenvalues_above, largest_components, whiten


def covariance(rng: np.random.Generator, values: list[float]) -> np.ndarray:
    axes = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    return axes * values @ axes.T


@pytest.mark.parametrize("values", [
    list(range(40, 0, -1)), [5.0] * 30, [1e6, 1e3, 1.0, 1e-3] + [0.0] * 20, [3.0, 3.0, 3.0, 1.0],
    [2.0], [1 + 1e-12 * i for i in range(30)], [2.0 ** -i for i in range(40)]])
def test_components_equal_a_full_decomposition(values):
    matrix = covariance(np.random.default_rng(1), values)
    found, vectors = largest_components(matrix, 16)
    want = np.linalg.eigvalsh(matrix)[::-1][:16]
    want = want[want > 1e-12 * want[0]]
    assert np.allclose(found, want, rtol=0, atol=1e-13 * want[0] * len(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * want[0]
    middle = (max(values) + min(values)) / 2 + 1e-3
    assert eigenvalues_above(matrix, middle) == sum(v > middle for v in values)


def test_whitening_matches_all_distinct_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 24)) * np.linspace(0.3, 3, 24)).astype(np.float32)
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), 1.0) for i in range(300)]
    rows += [(1, None, 1.0), (2, [1.0] * 23 + [None], 1.0), (3, [float("nan")] * 24, 1.0),
             (4, [float("inf")] * 24, None), (5, [1.0, 2.0], 1.0), (6, [], 1.0)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double"))
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    n, total = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(0)
    centred = np.unique(x, axis=0) - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    got = {(r.vec_id, r.component): r for r in found.collect()}
    assert len(got) == 700 * 16
    for component in range(1, 17):
        want = (x - total / n) @ axes[:, -component] / np.sqrt(values[-component])
        mine = np.array([got[i, component].whitened for i in range(400)])
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-8
        assert got[7, component].explained == pytest.approx(values[-component] / values.sum())
    assert {r.deviation for k, r in got.items() if k[0] == 9} == {int(((n * x[9] - total) ** 2).sum())}
    assert {r.n for r in got.values()} == {n}
    assert max(r.identity_error for r in got.values()) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])], [(1, [])]])
def test_without_variance_there_are_no_components(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect() == []
