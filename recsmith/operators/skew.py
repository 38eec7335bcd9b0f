"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. When a key holds a third of a
huge table, that task gets a third of the table. Here the fact rows of a hot key are
spread over ``ceil(rows / rows_per_task)`` salt values, chosen from a hash of the row so
that a retried task recomputes the same salts, and the matching dimension row is copied
once per salt value. Cold keys keep salt 0 and join as before.

Which keys are hot comes from per-key row counts, which the callers already have (they
build the dictionaries from them) or get with one partial aggregate. A key is hot only
if it holds at least ``rows_per_task`` rows and at least 1/10,000 of all rows, so the hot
table has at most 10,000 rows and is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 2_000_000
HOT_SHARE = 1e-4


def hot_keys(counts: DataFrame, key: str, count_col: str, total: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``(key, _salts)`` for keys whose rows would overload one task; at most 1/HOT_SHARE rows."""
    floor = max(rows_per_task, int(total * HOT_SHARE))
    return counts.where(F.col(count_col) >= floor).select(
        key, F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int").alias("_salts"))


def hot_salts(counts: DataFrame, key: str, count_col: str, rows_per_task: int = ROWS_PER_TASK) -> dict:
    """``{hot key: salt count}``, read once; at most 1/HOT_SHARE entries by construction."""
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    return {r[key]: r["_salts"] for r in hot_keys(counts, key, count_col, total, rows_per_task).collect()}


def salted_join(fact: DataFrame, dim: DataFrame, key: str, hot: DataFrame | dict, how: str = "inner") -> DataFrame:
    """``fact`` joined with ``dim`` on ``key``; rows of hot keys are spread over several tasks.

    ``hot`` is the bounded ``(key, _salts)`` table from ``hot_keys`` or the same as a dict from
    ``hot_salts`` (applied as a literal lookup; an empty dict gives a plain join). ``how`` is
    "inner", "left" (the fact side is preserved), "left_semi" or "left_anti" (fact rows with
    or without a match).
    """
    if isinstance(hot, dict):
        if not hot:
            return fact.join(dim, key, how)
        lookup = F.create_map(*[x for k, n in hot.items() for x in (F.lit(k), F.lit(int(n)))])
        fact_salts = F.element_at(lookup, F.col(key))
        salted_fact = fact.withColumn("_salts", fact_salts)
        spread_dim = dim.withColumn("_salts", F.element_at(lookup, F.col(key)))
    else:
        salts = F.broadcast(hot)
        salted_fact = fact.join(salts, key, "left")
        spread_dim = dim.join(salts, key, "left")
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = salted_fact.withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_salts")).cast("int"))
    ).drop("_salts")
    spread_dim = spread_dim.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return salted_fact.join(spread_dim, [key, "_salt"], how).drop("_salt")
