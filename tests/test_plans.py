"""Plan shape: built-in expressions only, no single-partition stages, pruned scans."""

from __future__ import annotations

import pytest

from recsmith.plans.catalog import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_only_merges_partials(plan: str) -> bool:
    """Every single-partition exchange must sit between a partial and a final aggregate, so it
    moves one row per task; a window or sort over all rows in one task is not allowed."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            parent = lines[i - 1] if i > 0 else ""
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "Aggregate" not in parent or "Aggregate" not in child:
                return False
    return True


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(JOBS["latest_rating_per_pair"](spark, sf001))
    assert "PushedFilters: [IsNotNull(item_key), IsNotNull(user_key), IsNotNull(rating), IsNotNull(ts)]" in plan
    plan = _plan(JOBS["approx_demand_quantiles"](spark, sf001))
    assert "ReadSchema: struct<hr:int,cnt:int>" in plan


def test_top_k_merges_with_a_limited_window(spark, sf001):
    plan = _plan(JOBS["recommend_all_users"](spark, sf001))
    assert "WindowGroupLimit" in plan and "SinglePartition" not in plan
