"""Whitening against plain linear algebra, and spectrum slicing on awkward matrices."""

import math

import numpy as np
import pytest

from cellpulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def symmetric(values, seed=1):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("matrix", [
    symmetric(np.linspace(9, 1, 40)), symmetric([*[5.0] * 4, 3, 3, 1, *[0.0] * 9]), np.zeros((4, 4)), np.array([[2.0]]),
    symmetric([10 + 1e-12, 10, 10 - 1e-11, 9.999999, *np.linspace(1, 0, 30)]), symmetric([-3.0, -1, 2, 7]),
    symmetric([100, *np.linspace(1.01, 1, 30)]),
], ids=["spread", "repeated", "zero", "single", "close", "negative", "crowded"])
def test_leading_eigenpairs(matrix):
    values, axes = whitening.leading_eigenpairs(matrix, 12)
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values, np.sort(np.linalg.eigvalsh(matrix))[::-1][:12], atol=1e-13 * size, rtol=0)
    assert np.allclose(axes @ axes.T, np.eye(len(axes)), atol=1e-12)
    assert np.abs(axes @ matrix - values[:, None] * axes).max() <= 1e-12 * size


def test_counts_of_eigenvalues():
    matrix = symmetric([4.0, 3, 3, -1, -2])
    assert [whitening.eigenvalues_above(matrix, s) for s in (5, 3.5, 2, 0, -1.5, -9)] == [0, 1, 3, 3, 4, 5]


def test_whitened_rows(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((200, 6)) * [3, 2, 1, 0.5, 0.2, 0]).astype("float32").tolist()
    bad = [None, *([odd, 1.0, 0.0, 0.0, 0.0, 0.0] for odd in (None, math.nan, math.inf))]
    rows = [(i, v, "clash") for i, v in enumerate(good + bad)] + [(0, good[0], None)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).toPandas()
    x = np.floor(64 * np.array([*good, good[0]], float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert len(found) == n * 5 and set(found.n) == {n} and found.identity_error.max() < 1e-10
    exact = {i: int(((n * row - sums) ** 2).sum()) for i, row in enumerate(x[:-1])}
    assert all(exact[i] == d for i, d in zip(found.vec_id, found.deviation))
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for part in range(1, 6):
        mine = found[found.component == part].drop_duplicates("vec_id").sort_values("vec_id")
        want = (centred @ axes[:, -part] / values[-part] ** 0.5)[:-1]
        assert min(np.abs(mine.whitened - want).max(), np.abs(mine.whitened + want).max()) < 1e-9
        assert np.allclose(mine.explained, values[-part] / values.sum())


def test_tables_without_variance_and_huge_entries(spark):
    for rows in ([], [(1, None, None)], [(1, [1.0, 2.0], None)], [(i, [0.5, 0.5], None) for i in range(3)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    rows = [(1, [1e30, 0.0], None), (2, [0.0, 1.0], None), (3, [1.0, 5.0], None)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id for r in found} == {1, 2, 3} and all(math.isfinite(r.whitened) for r in found)
    assert all(r.deviation is None for r in found)
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [1.0], None), (2, [1.0, 2.0], None)], SCHEMA))


def test_deviations_are_exact_beyond_longs():
    apart, over, n = np.array([[1 << 40, -3], [5, 7]]), np.array([2, 9]), 10 ** 7
    assert whitening.deviations(apart, over, n) == [
        sum((n * int(a) - int(o)) ** 2 for a, o in zip(row, over)) for row in apart]
