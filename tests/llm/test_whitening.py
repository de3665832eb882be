"""Whitened embeddings, against a covariance that is formed and solved at once."""

import numpy as np
import pytest

from shopstream.llm.whitening import leading_eigenpairs, whiten


def whole(vectors):
    return np.floor(64 * np.asarray(vectors, dtype=float)).astype(np.int64) + 1_000_000


@pytest.mark.parametrize("dimensions, wanted, decay", [(300, 12, 0.97), (64, 32, 0.999), (5, 32, 0.5), (40, 8, 0.0)])
def test_eigenpairs_to_double_precision(dimensions, wanted, decay):
    draw = np.random.default_rng(2)
    axes = np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0]
    values = 50 * decay ** np.arange(dimensions) if decay else np.r_[np.ones(10), np.zeros(dimensions - 10)]
    matrix = axes * values @ axes.T
    products = []

    def product(block):
        products.append(block.shape[1])
        return matrix @ block

    found, vectors = leading_eigenpairs(product, dimensions, wanted)
    wanted = min(wanted, dimensions)
    assert np.abs(found - values[:wanted]).max() < 1e-11
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11
    assert np.abs(vectors.T @ vectors - np.eye(wanted)).max() < 1e-13


def test_whitened_values(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((300, 12)) * np.linspace(0.2, 3, 12)
    vectors[7] = 0
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    # made up for the test: vectors that can't take part
    odd = [(900, None, "x"), (901, [], "x"), (902, [None] * 12, "x"), (903, [float("nan")] * 12, "x"), (904, [float("inf")] * 12, "x"), (905, [1.0], "x")]
    table = spark.createDataFrame(rows + odd + [rows[5]], "vec_id long, embedding array<double>, component string")
    found = whiten(table, components=5).toPandas().sort_values("vec_id", kind="stable")
    x = whole(np.vstack([vectors[:6], vectors[5], vectors[6:]]))
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    expected = centred @ axes / np.sqrt(values)
    got = found.whitened.to_numpy().reshape(n, 5)
    assert np.abs(got - expected * np.sign((got * expected).sum(axis=0))).max() < 1e-10
    assert found.deviation.to_numpy().reshape(n, 5)[:, 0].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.explained.to_numpy()[:5], values / np.trace(covariance), rtol=1e-9)
    assert set(found.n) == {n} and found.identity_error.max() < 1e-10


def test_large_entries(spark):
    rows = [(1, [2.0**40, 0.0]), (2, [-(2.0**40), 1.0]), (3, [0.0, 1.0])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {row["deviation"] for row in found.where("vec_id < 3").collect()} == {None}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_varies(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0
