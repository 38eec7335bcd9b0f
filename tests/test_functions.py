"""Column expressions: epoch text, string hash, half-even percentages, vector helpers."""

from __future__ import annotations

import math


from recsmith.functions.columns import cosine, dot, epoch_text, java_string_hash, pct_half_even


def brute_force_string_hash(text: str) -> int:
    """Sum of UTF-16 code units times powers of 31, modulo 2^32, read as signed."""
    units = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[i:i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def test_epoch_text_twelve_hour_clock(spark):
    epochs = [0, 43200, 3600, 13 * 3600 + 5 * 60, -60, 1552186497, None]
    df = spark.createDataFrame([(e,) for e in epochs], "ts bigint")
    got = [r[0] for r in df.select(epoch_text("ts")).collect()]
    assert got == ["01-01-1970 12:00", "01-01-1970 12:00", "01-01-1970 01:00", "01-01-1970 01:05",
                   "31-12-1969 11:59", "10-03-2019 02:54", None]


def test_epoch_text_other_tokens(spark):
    df = spark.createDataFrame([(1577836800 + 13 * 3600 + 7,)], "ts bigint")
    assert df.select(epoch_text("ts", "yyyy/MM/dd HH:mm:ss")).first()[0] == "2020/01/01 13:00:07"


def test_string_hash_known_values(spark):
    keys = ["Aa", "BB", "polygenelubricants", "", "é😀", " A1 ", "a,b"]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "key string")
    got = {r["key"]: r["h"] for r in df.select("key", java_string_hash("key").alias("h")).collect()}
    assert got["Aa"] == got["BB"] == 2112
    assert got["polygenelubricants"] == -2147483648
    assert got[""] == 0
    assert got[None] is None
    for k in keys:
        assert got[k] == brute_force_string_hash(k), k


def test_half_even_percentages(spark):
    df = spark.createDataFrame([(1, 32), (2, 3), (1, 3), (1, 8), (1, 4000), (0, 0)], "part long, whole long")
    got = [r[0] for r in df.select(pct_half_even("part", "whole")).collect()]
    assert got == [3.12, 66.67, 33.33, 12.5, 0.02, None]


def test_cosine_and_dot(spark):
    rows = [([1.0, 0.0], [2.0, 0.0]), ([1.0, 0.0], [0.0, 1.0]), ([1.0, 0.0], [-1.0, 0.0]), ([1.0, 0.0], [0.0, 0.0])]
    df = spark.createDataFrame(rows, "a array<double>, b array<double>")
    got = df.select(cosine("a", "b").alias("c"), dot("a", "b").alias("d")).collect()
    assert [r["c"] for r in got] == [1.0, 0.0, -1.0, None]
    assert [r["d"] for r in got] == [2.0, 0.0, -1.0, 0.0]
    assert not any(isinstance(r["c"], float) and math.isnan(r["c"]) for r in got)


def test_float_arrays_are_widened_before_multiplying(spark):
    df = spark.createDataFrame([([0.1, 0.2],)], "a array<float>")
    value = df.select(dot("a", "a")).first()[0]
    f1, f2 = 0.10000000149011612, 0.20000000298023224
    assert value == f1 * f1 + f2 * f2
