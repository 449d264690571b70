"""k-means and average linkage against brute-force NumPy on small built points."""

import hashlib
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import kmeans as KM

FOUR = [(0, [1.0, 1.0]), (1, [3.0, 2.0]), (2, [6.0, 3.0]), (3, [8.0, 4.0])]


def _pts(spark, rows, model=0):
    return spark.createDataFrame([(model, i, v) for i, v in rows], "model INT, pid BIGINT, vec ARRAY<DOUBLE>")


def _state(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_lloyd_on_four_points(spark, tmp_path):
    pts = _pts(spark, FOUR)
    seeds = spark.createDataFrame([(0, 0, [1.0, 1.0]), (0, 1, [8.0, 4.0])],
                                  "model INT, cluster INT, centroid ARRAY<DOUBLE>")
    one = KM.lloyd(pts, seeds, ["model"], _state(tmp_path), max_iter=1).orderBy("cluster").collect()
    assert [list(r.centroid) for r in one] == [[1.0, 1.0], [8.0, 4.0]]
    assert abs(one[0].cost - 10.0) < 1e-9
    full = KM.lloyd(pts, seeds, ["model"], _state(tmp_path), max_iter=20).orderBy("cluster").collect()
    assert [list(r.centroid) for r in full] == [[2.0, 1.5], [7.0, 3.5]]
    assert [r.size for r in full] == [2, 2] and abs(full[0].cost - 5.0) < 1e-9


def _numpy_kmeans(X, ids, k, max_iter=20):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.md5(f"1:{ids[i]}".encode()).hexdigest(), ids[i]))
    seen, C = set(), []
    for i in order:
        if tuple(X[i]) not in seen:
            seen.add(tuple(X[i]))
            C.append(X[i])
        if len(C) == k:
            break
    C = np.array(C)
    for p in range(1, max_iter + 1):
        D = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
        lab = D.argmin(1)
        cost = D[np.arange(len(X)), lab].sum()
        new = np.array([X[lab == c].mean(0) if (lab == c).any() else C[c] for c in range(k)])
        if ((new - C) ** 2).sum() <= 1e-12 or p == max_iter:
            return C, np.bincount(lab, minlength=k), cost, p
        C = new


def test_many_models_match_numpy(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows, ref = [], {}
    for m, k in [(1, 2), (2, 3), (3, 4)]:
        X = np.concatenate([rng.normal(c, 0.1, size=(20, 3)) for c in rng.uniform(-1, 1, size=(k, 3))])
        X[5] = X[4]  # a repeated vector
        ids = list(range(100, 100 + len(X)))
        rows += [(m, i, [float(x) for x in v], k) for i, v in zip(ids, X)]
        ref[m] = _numpy_kmeans(X, ids, k)
    pts = spark.createDataFrame(rows, "model INT, pid BIGINT, vec ARRAY<DOUBLE>, k INT")
    seeds = KM.sample_seeds(pts, ["model"], F.col("k"), 1)
    res = KM.lloyd(pts, seeds, ["model"], _state(tmp_path))
    for m, (C, sizes, cost, passes) in ref.items():
        got = res.where(F.col("model") == m).orderBy("cluster").collect()
        assert np.allclose([list(r.centroid) for r in got], C)
        assert [r.size for r in got] == list(sizes)
        assert abs(got[0].cost - cost) < 1e-9 and got[0].passes == passes


def test_too_few_distinct_vectors_give_no_seeds(spark):
    pts = spark.createDataFrame([(0, 1, [0.0]), (0, 2, [0.0]), (0, 3, [1.0])], "model INT, pid BIGINT, vec ARRAY<DOUBLE>")
    assert KM.sample_seeds(pts, ["model"], F.lit(3), 1, k_max=3).count() == 0
    assert KM.sample_seeds(pts, ["model"], F.lit(2), 1, k_max=2).count() == 2


def _numpy_linkage(X):
    n = len(X)
    S = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    C = np.ones((n, n))
    alive, node, size, out = np.ones(n, bool), list(range(n)), [1] * n, []
    for s in range(n - 1):
        idx = np.where(alive)[0]
        M = S[np.ix_(idx, idx)] / C[np.ix_(idx, idx)]
        np.fill_diagonal(M, np.inf)
        h = M.min()
        a, b = min(((min(node[idx[i]], node[idx[j]]), max(node[idx[i]], node[idx[j]]), idx[i], idx[j])
                    for i, j in zip(*np.where(M == h)) if i < j))[2:]
        out.append((s, min(node[a], node[b]), max(node[a], node[b]), h, size[a] + size[b]))
        S[a] += S[b]; S[:, a] += S[:, b]; C[a] += C[b]; C[:, a] += C[:, b]
        alive[b] = False; size[a] += size[b]; node[a] = n + s
    return out
