"""Every job with a reference SQL gives the same rows as DuckDB, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from recsmith.plans.catalog import JOBS
from recsmith.plans.sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_at_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)


def _check(spark, folder, name):
    columns, expected = duckdb_rows(folder, SQL[name])
    result = JOBS[name](spark, folder)
    assert result.columns == columns, f"{name}: columns {result.columns} != {columns}"
    assert_same_rows([tuple(r) for r in result.collect()], expected, name)
