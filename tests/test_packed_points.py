"""Sums over packed points equal those over points assigned one by one, for files and models of several widths."""

import numpy as np

from tessera.operators import kmeans as KM


def test_sums_of_packed_points(spark, monkeypatch):
    monkeypatch.setattr(KM, "BLOCK_POINTS", 50)
    draw = np.random.default_rng(2)
    rows = [(f, i, draw.integers(0, 6, 2 + f).astype(float).tolist()) for f in (0, 1) for i in range(200)]
    points = spark.createDataFrame(rows, "file LONG, pid LONG, vec ARRAY<DOUBLE>")
    # Clusters 1 and 2 share a vector, so cluster 2 stays empty.
    seeds = [(k, f, c, rows[200 * f + max(c - (c == 2), 0)][2]) for f in (0, 1) for k in (2, 5) for c in range(k)]
    centroids = spark.createDataFrame(seeds, "k INT, file LONG, cluster INT, centroid ARRAY<DOUBLE>")
    blocks = KM.packed(points, ["file"])
    assert blocks.count() > 4
    keys = ["k", "file"]
    got, want = ({(r.k, r.file, r.cluster): r for r in sums.collect()} for sums in (
        KM.nearest_sums(blocks, centroids, keys, 3), KM.cluster_sums(KM.assign(points, centroids, keys), keys, 3)))
    assert got.keys() == want.keys() and (5, 0, 2) not in got
    for key, r in want.items():
        assert got[key]["size"] == r["size"] and np.allclose([got[key].cost, *got[key]["mean"]], [r.cost, *r["mean"]])
