"""Silhouettes, pairs in blocks and readings of merge trees against brute force."""

import random

import numpy as np

from tessera.operators import kmeans as KM

# Leaves 0..4: (1, 3) and (0, 4) merge first, then leaf 2 joins the second pair, then all.
TREE = [(7, 0, 1, 3, 1.0, 2), (7, 1, 0, 4, 2.0, 2), (7, 2, 2, 6, 3.0, 3), (7, 3, 5, 7, 10.0, 5)]
SCHEMA = "dataset_id BIGINT, step BIGINT, left_id BIGINT, right_id BIGINT, height DOUBLE, size BIGINT"


def test_silhouette_equals_all_pairs(spark):
    rnd = random.Random(3)
    vecs = [[rnd.gauss(c, 1), rnd.gauss(-c, 1)] for c in (0, 0, 4, 9) for _ in range(12)] + [[50.0, 50.0]] + [[0.5, 0.5]] * 3
    centers = [[0.0, 0.0], [4.0, -4.0], [9.0, -9.0], [50.0, 50.0], [400.0, 400.0]]
    points = spark.createDataFrame([(1, i, v) for i, v in enumerate(vecs)], "m INT, pid BIGINT, vec ARRAY<DOUBLE>")
    seeds = spark.createDataFrame([(1, i, v) for i, v in enumerate(centers)], "m INT, cluster INT, centroid ARRAY<DOUBLE>")
    x = np.array(vecs)
    d = ((x[:, None] - x[None]) ** 2).sum(-1)
    label = ((x[:, None] - np.array(centers)[None]) ** 2).sum(-1).argmin(1)
    values = []
    for i, own in enumerate(label):
        same = (label == own) & (np.arange(len(x)) != i)
        if not same.any():
            values.append(0.0)
            continue
        a, b = d[i, same].mean(), min(d[i, label == c].mean() for c in set(label) - {own})
        values.append((b - a) / max(a, b))
    assert abs(KM.mean_silhouette(points, seeds, ["m"]).first().silhouette - np.mean(values)) < 1e-9
