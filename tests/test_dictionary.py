"""Dense ids: order, gaps, repartitioning and stored dictionaries."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from recsmith.operators import dictionary
from recsmith.sources import sinks


def test_most_frequent_key_first_then_key_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "k string")
    assert dict(map(tuple, dictionary.frequency_ids(df, "k").collect())) == {"c": 0, "a": 1, "b": 2}


def test_ids_follow_a_global_order_across_many_partitions(spark):
    rng = random.Random(3)
    keys = [f"k{rng.randrange(3000)}" for _ in range(20000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(13)
    got = dict(map(tuple, dictionary.number_in_order(
        df.groupBy("k").count(), [F.col("count").desc(), F.col("k").asc()], "id", partitions=7).select("k", "id").collect()))
    counts = {}
    for k in keys:
        counts[k] = counts.get(k, 0) + 1
    expected = {k: i for i, k in enumerate(sorted(counts, key=lambda k: (-counts[k], k)))}
    assert got == expected


def test_descending_alphabetical_ids(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), ("b",)], "k string")
    assert dict(map(tuple, dictionary.alphabetical_ids(df, "k").collect())) == {"b": 0, "a": 1, "B": 2}


def test_stored_dictionary_round_trip_keeps_empty_and_odd_keys(spark, tmp_path):
    rows = [("", 0), ("a,b", 1), ('q"uote', 2), (" pad ", 3), ("plain", 4)]
    d = spark.createDataFrame(rows, "key string, id int")
    path = sinks.store_dictionary(d, str(tmp_path / "dict"))
    back = sorted(map(tuple, sinks.read_dictionary(spark, path).collect()), key=lambda r: r[1])
    assert back == rows


def test_lookup_ids_collapses_repeats_and_drops_unknown(spark):
    d = spark.createDataFrame([("x", 0), ("y", 1), ("z", 2)], "key string, id int")
    got = sorted(map(tuple, dictionary.lookup_ids(d, [0, 0, 2, 9]).collect()))
    assert got == [("x", 0), ("z", 2)]


def test_salted_join_matches_plain_join(spark):
    from recsmith.operators import skew

    rows = [("hot", i) for i in range(500)] + [(f"k{i % 7}", i) for i in range(70)] + [("missing", 1)]
    fact = spark.createDataFrame(rows, "key string, v long")
    dim = spark.createDataFrame([("hot", 0), *[(f"k{i}", i + 1) for i in range(7)]], "key string, id int")
    counts = fact.groupBy("key").count()
    hot = skew.hot_keys(counts, "key", "count", fact.count(), rows_per_task=64)
    assert [r.key for r in hot.collect()] == ["hot"] and hot.first()["_salts"] == 8
    salted = skew.salted_join(fact, dim, "key", hot).select("key", "v", "id")
    plain = fact.join(dim, "key").select("key", "v", "id")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    left = skew.salted_join(fact, dim, "key", hot, how="left").select("key", "v", "id")
    assert left.count() == fact.count()


def test_encode_by_frequency(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "k string")
    ids, encoded = dictionary.encode_by_frequency(df, "k", "k_id")
    assert dict(map(tuple, ids.collect())) == {"c": 0, "a": 1, "b": 2}
    assert sorted(r.k_id for r in encoded.collect()) == [0, 0, 1, 2]


def test_decoding_inverts_encoding(spark):
    rows = [(k,) for k in ["b", "a", "c", "c", "", " a", "A"]]
    df = spark.createDataFrame(rows, "key string")
    ids, encoded = dictionary.encode_by_frequency(df, "key", "key_id")
    decoded = dictionary.decode(encoded.select("key_id"), ids.withColumnRenamed("key", "decoded"), "key_id", "decoded")
    assert sorted(r.decoded for r in decoded.collect()) == sorted(k for (k,) in rows)
    got = sorted(r.key_id for r in ids.collect())
    assert got == list(range(len(set(k for (k,) in rows))))
