"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("product_ratings", "rating_lines", "reviews", "movies", "movie_ratings",
          "movie_user_factors", "movie_factors", "hourly_demand")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, float(f"{v:.5g}"))
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int,)):
        return (1, float(v))
    return (4, str(v))


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Multiset equality with a tolerance for floating values."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=lambda r: tuple(_key(x) for x in r))
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=lambda r: tuple(_key(x) for x in r))
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert _close(ra, re_), f"{label}: row {i} differs:\n  got      {ra}\n  expected {re_}"
