"""Whitening against numpy's eigenvectors of the covariance. All vectors are made up for the tests."""

import numpy as np
import pytest

from loomstar.llm import whitening
from loomstar.llm.bidiagonal import bidiagonalise, leading_vectors, singular_values

SCHEMA = "vec_id long, embedding array<float>, whitened string, n int"
RNG = np.random.default_rng(4)


@pytest.mark.parametrize(
    "values", [[9.0, 4, 3, 2, 1, 0.5], [5.0, 5, 5, 5, 1, 1], [3.0, 2, 0, 0, 0, 0], [1 + 1e-10, 1.0, 1.0, 1.0, 1 - 1e-10, 1e-9]]
)
def test_singular_values_and_vectors_with_ties_and_gaps(values):
    turns = [np.linalg.qr(RNG.normal(size=(6, 6)))[0] for _ in range(2)]
    matrix = turns[0] @ np.diag(values) @ turns[1]
    diagonal, above, right = bidiagonalise(matrix)
    found = singular_values(diagonal, above)
    assert np.allclose(found, values, atol=1e-14 * 9, rtol=1e-13)
    vectors = right @ leading_vectors(diagonal, above, found[:2])
    assert np.allclose(vectors.T @ vectors, np.eye(2), atol=1e-13)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * found[:2] ** 2, atol=1e-12)


def test_small_singular_values_keep_their_digits():
    diagonal, above = 10.0 ** -np.arange(14), 10.0 ** -np.arange(1, 14)
    want = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1), compute_uv=False)
    assert np.allclose(singular_values(diagonal, above)[:9], want[:9], rtol=1e-9)
    assert singular_values(diagonal, above).prod() == pytest.approx(diagonal.prod(), rel=1e-12)  # the determinant


def test_whitened_vectors_equal_those_of_the_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS", 2)
    vectors = (RNG.normal(size=(700, 5)) @ RNG.normal(size=(5, 5)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist(), "clash", 1)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [3e38] * 5, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    got = whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(7), most=3).toPandas()

    x = np.floor(np.vstack([vectors, vectors[3:4]]).astype(float) * 1024) + 100_000
    centred = x - x.mean(axis=0)
    e, v = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(got) == 3 * 701 and set(got["n"]) == {701} and got["identity_error"].max() < 1e-9
    got = got.drop_duplicates(["vec_id", "component"]).sort_values(["component", "vec_id"])
    for k, part in got.groupby("component"):
        want = (centred @ v[:, -k] / np.sqrt(e[-k]))[:700]
        sign = np.sign(want[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * want, atol=1e-8)
        assert np.allclose(part["explained"], e[-k] / e.sum())
    exact = [sum((701 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x[:700]]
    assert [int(d) for d in got[got["component"] == 1]["deviation"]] == exact


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_have_no_components(spark, vectors):
    rows = [(i, v, None, None) for i, v in enumerate(vectors)]
    assert whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_deviations_stay_exact_beyond_64_bits():
    centre = whitening.Centre(3, [1 << 50, 5])
    x = np.array([[1 << 49, 100_000], [7, 8]])
    assert centre.deviations(x) == [sum((3 * int(a) - s) ** 2 for a, s in zip(row, (1 << 50, 5))) for row in x]
