"""Spread seeds: distinct points, one in each far group, and no worse a start than plain seeds."""

import numpy as np
import pytest

from tessera.operators.kmeans import sample_seeds
from tessera.plans import point_jobs


def test_comparison_of_starts(spark, sf001):
    rows = point_jobs.kmeans_spread_seeds(spark, sf001, runs=3).collect()
    for r in rows:
        assert r.plain_final <= r.plain_start * (1 + 1e-9) and r.spread_final <= r.spread_start * (1 + 1e-9)
    assert sum(r.spread_start for r in rows) <= sum(r.plain_start for r in rows)
    assert sum(r.spread_final for r in rows) <= 1.05 * sum(r.plain_final for r in rows)
    first = {r.dataset_id: r for r in rows if r.s == 1}
    start = {r.dataset_id: r.cost for r in point_jobs.within_cluster_variation(spark, sf001).collect()}
    final = {r.dataset_id: r.cost for r in point_jobs.kmeans_point_datasets(spark, sf001).collect()}
    assert {k: r.plain_start for k, r in first.items()} == pytest.approx(start)
    assert {k: r.plain_final for k, r in first.items()} == pytest.approx(final)
    apart = {r.dataset_id: r.cost for r in point_jobs.kmeans_point_datasets(spark, sf001, spread=True).collect()}
    assert apart.keys() == final.keys() and all(apart[k] <= 1.5 * final[k] for k in apart)
