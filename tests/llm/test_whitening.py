"""Eigenvectors and whitened vectors against numpy's own solver, on made-up matrices and vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import eigen, whitening


def matrices():
    rng = np.random.default_rng(1)
    yield "random", np.cov(rng.normal(size=(300, 40)) * np.linspace(1, 9, 40), rowvar=False)
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    yield "clusters", turn @ np.diag([9.0] * 5 + [9 - 1e-9] * 5 + [4.0] * 10 + [1e-9] * 10) @ turn.T
    yield "diagonal", np.diag([3.0, 1.0, 3.0, 2.0, 0.0])
    yield "two", np.array([[2.0, 1.0], [1.0, 2.0]])
    yield "one", np.array([[5.0]])
    yield "zero", np.zeros((4, 4))
    yield "low rank", np.outer(np.arange(12.0), np.arange(12.0))
    yield "large and small", turn @ np.diag(np.geomspace(1e12, 1e-3, 30)) @ turn.T


@pytest.mark.parametrize("name, matrix", list(matrices()))
def test_leading_components_solve_the_matrix(name, matrix):
    most = min(20, len(matrix))
    values, axes = eigen.leading_components(matrix, most)
    size = np.abs(matrix).max() + 1e-300
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:most]).max() <= 1e-13 * size * len(matrix)
    assert np.abs(axes @ axes.T - np.eye(most)).max() <= 1e-11
    assert np.abs(matrix @ axes.T - axes.T * values).max() <= 1e-12 * size * len(matrix)


def whitened(spark, rows, **options):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string").repartition(3)
    frame = frame.select("vec_id", "vector", whitening.on_grid(F.col("embedding"), 64, 1_000_000).alias("grid"))
    return whitening.whiten(frame, vector_col="grid", **options)


def test_whitened_vectors_equal_the_textbook(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    nan, inf = float("nan"), float("inf")
    odd = [None, [nan] * 6, [0.0, None, 0.0, 0.0, 0.0, 0.0], [inf] * 6, [1e30] * 6, [1.0, 2.0], []]
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)] + [(None, vectors[0].tolist(), "")] + [(1000 + i, v, "") for i, v in enumerate(odd)]
    found = whitened(spark, rows, components=4).toPandas().set_index("vec_id")
    x = np.floor(64 * np.concatenate([vectors, vectors[:1]]).astype(float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x, rowvar=False, bias=True))
    values, axes = values[::-1][:4], axes.T[::-1][:4]
    expected = (x - x.mean(0)) @ axes.T / np.sqrt(values)
    assert len(found) == n and set(found.rows) == {n}
    for place, row in [(0, found.loc[0]), (399, found.loc[399]), (0, found[found.index.isna()].iloc[0])]:
        assert np.abs(np.abs(row.whitened) - np.abs(expected[place])).max() < 1e-9
        assert int(row.deviation) == ((n * x[place] - total) ** 2).sum()
        assert np.abs(row.explained - values / np.cov(x, rowvar=False, bias=True).trace()).max() < 1e-12
        assert 0 <= row.identity_error < 1e-9


def test_equal_and_missing_vectors_have_no_components(spark):
    assert whitened(spark, []).count() == 0
    assert [r.whitened for r in whitened(spark, [(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "a")]).collect()] == [[], []]
    assert [len(r.whitened) for r in whitened(spark, [(1, [1.0, 2.0], "a"), (2, [3.0, 2.0], "a")]).collect()] == [1, 1]


def test_deviations_stay_exact_beyond_64_bits():
    model = whitening.Whitening(10**10, np.array([0, 5]), *[np.zeros(0)] * 3)
    assert model.deviations(np.array([[7, 1]])) == [(7 * 10**10) ** 2 + (10**10 - 5) ** 2]
