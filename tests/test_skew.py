"""A hot key is spread over several tasks by the salted join."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from recsmith.operators import skew


@contextmanager
def shuffle_join_settings(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_hot_key_rows_land_in_several_partitions(spark):
    rows = [("hot", i) for i in range(4000)] + [(f"k{i % 50}", i) for i in range(500)]
    fact = spark.createDataFrame(rows, "key string, v long")
    dim = spark.createDataFrame([("hot", 0)] + [(f"k{i}", i + 1) for i in range(50)], "key string, id int")
    hot = skew.hot_keys(fact.groupBy("key").count(), "key", "count", len(rows), rows_per_task=500)
    with shuffle_join_settings(spark):
        plain = fact.join(dim, "key").where(F.col("key") == "hot")
        salted = skew.salted_join(fact, dim, "key", hot).where(F.col("key") == "hot")
        plain_parts = plain.select(F.spark_partition_id()).distinct().count()
        salted_parts = salted.select(F.spark_partition_id()).distinct().count()
        assert salted.count() == plain.count() == 4000
    assert plain_parts == 1
    assert salted_parts >= 4


def test_salted_anti_join(spark):
    fact = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), ("gone", 2)], "key string, v long")
    drop = spark.createDataFrame([("hot",), ("gone",)], "key string")
    hot = skew.hot_keys(fact.groupBy("key").count(), "key", "count", 302, rows_per_task=50)
    kept = skew.salted_join(fact, drop, "key", hot, how="left_anti").collect()
    assert [(r.key, r.v) for r in kept] == [("cold", 1)]


def test_literal_salts_match_table_salts(spark):
    fact = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1)], "key string, v long")
    dim = spark.createDataFrame([("hot", 7), ("cold", 8)], "key string, id int")
    counts = fact.groupBy("key").count()
    salts = skew.hot_salts(counts, "key", "count", rows_per_task=50)
    assert salts == {"hot": 6}
    via_map = skew.salted_join(fact, dim, "key", salts).select("key", "v", "id")
    plain = fact.join(dim, "key").select("key", "v", "id")
    assert sorted(map(tuple, via_map.collect())) == sorted(map(tuple, plain.collect()))
    assert skew.salted_join(fact, dim, "key", {}).count() == 301
