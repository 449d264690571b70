"""The sweep over k gives, for each file's own k, what the k-means job gives."""

import pytest

from tessera.plans import point_jobs


def test_costs_for_every_k(spark, sf001):
    points = point_jobs.points(spark, sf001)
    distinct = {r[0]: r[1] for r in points.select("dataset_id", "vec").distinct().groupBy("dataset_id").count().collect()}
    costs = {(r.dataset_id, r.k): r.cost for r in point_jobs.kmeans_cost_by_k(spark, sf001).collect()}
    assert costs.keys() == {(d, k) for d, n in distinct.items() for k in range(1, min(n, 10) + 1)}
    hints = {r.dataset_id: r.k_hint for r in point_jobs.datasets(spark, sf001).collect()}
    final = {r.dataset_id: r.cost for r in point_jobs.kmeans_point_datasets(spark, sf001).collect()}
    assert final and {d: costs[d, hints[d]] for d in final} == pytest.approx(final)


def test_silhouettes_for_every_k(spark, sf001):
    rows = point_jobs.point_silhouette(spark, sf001, k_max=3, max_iter=3).collect()
    assert {r.k for r in rows} == {2, 3} and len({(r.dataset_id, r.k) for r in rows}) == len(rows)
    assert all(-1 <= r.silhouette <= 1 for r in rows)
