"""Whitening against a direct eigendecomposition, and the eigenvector solver on hard matrices."""

import numpy as np
import pytest

from aeris.llm.eigen import leading_eigen
from aeris.llm.whitening import whiten


def turned(values):
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize(
    "matrix",
    [
        turned([5, 5, 5, 5 - 1e-9, 5 - 1e-12, 4, 4] + [1.0] * 30),
        turned(np.logspace(0, -12, 50)),
        np.diag(np.arange(10.0)),
        np.eye(40),
        np.zeros((5, 5)),
        np.array([[3.0]]),
        np.array([[2.0, 1], [1, 2]]),
        np.ones((20, 20)) * 1e200,
    ],
)
def test_leading_eigen_matches_lapack(matrix):
    count = min(32, len(matrix))
    values, vectors = leading_eigen(matrix, count)
    scale = np.abs(matrix).max() or 1
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix / scale)[::-1][:count], atol=1e-13)
    assert np.allclose(matrix / scale @ vectors, vectors * (values / scale), atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-13)


def make(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "id long, vector array<float>, component string")


def expected(vectors, components):
    grid = np.floor(64 * np.array(vectors, np.float32).astype(float)) + 1_000_000
    n, centred = len(grid), grid - grid.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    deviation = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, grid.sum(axis=0), strict=True)) for row in grid]
    return centred @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / n), deviation


def test_whitened_rows_match_numpy_up_to_sign(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(3, 1, 12) + 5).tolist()
    bad = [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [1e30] * 12]
    rows = [*enumerate(vectors), *enumerate(bad, 1000), (5, vectors[5])]
    found = whiten(make(spark, rows).repartition(5), 8).collect()
    assert len(found) == 301 * 8 and {r["n"] for r in found} == {301}
    white, explained, deviation = (x[:300] for x in expected([*vectors, vectors[5]], 8))
    first = {(r["id"], r["component"]): r for r in found}
    got = np.array([[first[i, k]["whitened"] for k in range(1, 9)] for i in range(300)])
    assert np.allclose(got * np.sign(got[0]), white * np.sign(white[0]), atol=1e-9)
    assert np.allclose([first[0, k]["explained"] for k in range(1, 9)], explained, rtol=1e-9)
    assert [first[i, 1]["deviation"] for i in range(300)] == deviation
    every = np.array([[r["component"], r["whitened"]] for r in found])
    assert all(abs((every[every[:, 0] == k, 1] ** 2).mean() - 1) < 1e-9 for k in range(1, 9)) and found[0]["identity_error"] < 1e-9


def test_lengths_are_whitened_apart_and_flat_components_are_null(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 5.0, 2.0]), (3, [7.0]), (None, [3.0, 0.0])]
    found = {(r["id"], r["component"]): r for r in whiten(make(spark, rows)).collect()}
    assert len(found) == 3 * 2 + 3 + 1
    assert abs(found[None, 1]["whitened"]) == pytest.approx(1.5**0.5) and found[0, 1]["n"] == 3 and found[0, 1]["explained"] == pytest.approx(1)
    assert found[0, 2]["whitened"] is None and found[2, 1]["whitened"] is None and found[3, 1]["explained"] is None


def test_no_usable_row_gives_no_rows(spark):
    assert whiten(make(spark, [(1, None)])).count() == 0 == whiten(make(spark, [(1, [1.0])]).limit(0)).count()
