"""Grid searches: every candidate scored, finite, and the winner is the minimum."""

from __future__ import annotations

import math

import pytest
from recsmith.plans import demand


def test_demand_grid_search(spark, sf0001):
    candidates = demand.cross_validate_demand(spark, sf0001)
    rows = candidates.collect()
    assert len(rows) == 63
    per_family = {}
    for r in rows:
        assert math.isfinite(r.mean_rmse) and r.mean_rmse > 0
        per_family.setdefault(r.family, []).append(r)
    assert {f: len(v) for f, v in per_family.items()} == {"linear": 36, "gbt": 9, "forest": 9, "tree": 9}
    assert per_family["linear"][0].params.startswith("regParam=") and ";elasticNetParam=" in per_family["linear"][0].params
    best = {r.family: r for r in demand.best_of(candidates).collect()}
    for family, group in per_family.items():
        assert best[family].mean_rmse == min(r.mean_rmse for r in group)
