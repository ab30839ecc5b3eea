import random

import numpy as np
import pytest

from spreadlens.llm import whitening


def matrices():
    rng = np.random.default_rng(4)
    yield "random", rng.normal(size=(30, 30))
    yield "graded", rng.normal(size=(20, 20)) * 10.0 ** -np.arange(20)
    yield "one column", rng.normal(size=(1, 1))
    yield "zero", np.zeros((5, 5))
    yield "low rank", rng.normal(size=(12, 3)) @ rng.normal(size=(3, 12))
    yield "equal values", np.linalg.qr(rng.normal(size=(9, 9)))[0] * 3.0
    yield "pairs of equal values", np.kron(np.eye(2), rng.normal(size=(6, 6)))
    yield "identity", np.eye(7)


@pytest.mark.parametrize("matrix", [pytest.param(m, id=name) for name, m in matrices()])
def test_singular_values_and_vectors(matrix):
    values, vectors = whitening.right_singular(matrix, 8)
    want = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(values, want, rtol=1e-12, atol=1e-14 * max(want[0], 1e-300) * len(want))
    k = min(8, len(want))
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values[:k] ** 2, atol=1e-11 * max(want[0] ** 2, 1e-300))


def test_small_values_keep_their_digits():
    """The bidiagonal matrix fixes even its smallest value to nearly all digits."""
    n = 12
    values = sorted(np.sqrt(whitening.qd_values(np.full(n, 1.0), np.full(n - 1, 1e8))))
    # The determinant is 1, and the product of all values equals it.
    assert np.prod(np.array(values, dtype=np.longdouble)) == pytest.approx(1.0, rel=1e-12)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) + 1e5
    rows = [(i, [float(x) for x in v], "clash") for i, v in enumerate(data)]
    good = rows + rows[:50]
    odd = [(900, None, "x"), (901, [1.0] * 11 + [None], "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] * 12, "x"), (904, [], "x"), (905, [1.0], "x")]
    random.Random(1).shuffle(good)
    table = spark.createDataFrame(good + odd, "vec_id int, embedding array<double>, v string").repartition(70)
    model = whitening.fit_whitening(table, components=5)
    data = np.array([r[1] for r in good])
    centred = data - data.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(data))
    want = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert model.rows == 750 and np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-8)
    found = whitening.whiten(table, model)
    got = {r["vec_id"]: np.array(r["whitened"]) for r in found.collect()}
    assert set(got) == set(range(700)) and found.count() == 750
    for (i, *_), row in zip(good, want):
        assert np.allclose(np.abs(got[i]), np.abs(row), atol=1e-6)
    assert whitening.identity_error(found, 5).first()[0] < 1e-9


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0]], 1)])
def test_tables_without_variance(spark, vectors, components):
    table = spark.createDataFrame([(v,) for v in vectors], "embedding array<double>")
    model = whitening.fit_whitening(table)
    assert model.directions.shape[1] == components
    assert whitening.whiten(table, model).count() == (len(vectors) if components else 0)
