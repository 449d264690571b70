"""Whitening against NumPy's own eigenvectors."""

import numpy as np
import pytest

from tessera.llm.whitening import largest_eigenpairs, whitened, whitened_embeddings


@pytest.mark.parametrize("seed", range(12))
def test_eigenpairs_equal_a_dense_solver(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 70))
    factors = rng.standard_normal((size, int(rng.integers(1, size + 1)))) * rng.choice([10, 1, 1e-3])
    matrix = np.eye(size) * 3 if seed % 4 == 0 else factors @ factors.T
    values, vectors = largest_eigenpairs(matrix, 32)
    want = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == min(32, (want > 1e-12 * want[0]).sum())
    assert np.allclose(values, want[:len(values)], rtol=0, atol=1e-13 * want[0])
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-12 * want[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def expected(vectors, components):
    """The same columns from whole numbers and a dense solver."""
    x = np.array([[int(np.floor(64 * float(c))) + 1000000 for c in v] for v in vectors], object)
    n, total = len(x), x.sum(axis=0)
    centred = ((n * x - total) / n).astype(float)
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return ((n * x - total) ** 2).sum(axis=1), centred @ axes / np.sqrt(values), values / np.trace(covariance)


def test_registered_query_equals_a_dense_solver(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").where("embedding is not null").select("vec_id", "embedding").collect()
    deviation, white, explained = expected([r["embedding"] for r in rows], 32)
    place = {r["vec_id"]: i for i, r in enumerate(rows)}
    got = whitened_embeddings(spark, sf001).toPandas()
    assert len(got) == 32 * len(rows) and got["n"].eq(len(rows)).all()
    at, component = got["vec_id"].map(place).to_numpy(), got["component"].to_numpy() - 1
    assert got["deviation"].tolist() == [int(deviation[i]) for i in at]
    found = np.zeros_like(white)
    found[at, component] = got["whitened"]
    signs = np.sign((found * white).sum(axis=0))
    assert np.allclose(found, white * signs, atol=1e-8)
    assert np.allclose(got["explained"], explained[component], rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0], "a"), (1, [1.0, 0.0], "b"), (2, [0.0, 3.0], "c"), (3, None, "d"), (4, [nan, 1.0], "e"), (5, [inf, 1.0], "f"),
            (6, [None, 1.0], "g"), (7, [1.0], "h"), (8, [], "i"), (None, [1.0, 3.0], "j")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")
    got = whitened(vectors).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2)]
    assert {r.deviation for r in got if r.vec_id == 2} == {(4 * 0 - 2 * 64) ** 2 + (4 * 192 - 2 * 192) ** 2}


def test_vectors_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitened(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    line = whitened(spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], schema)).collect()
    assert {r.component for r in line} == {1}


def test_enormous_deviations_are_null(spark):
    got = whitened(spark.createDataFrame([(i, [i * 1e9]) for i in range(4)], "vec_id long, embedding array<double>")).collect()
    assert all(r.deviation is None for r in got) and len(got) == 4
