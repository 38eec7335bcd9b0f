"""Jobs whose output is not fixed row by row: checked against exact results or stated laws."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from recsmith.plans import approx, demand, movies, product, reviews
from tests.test_functions import brute_force_string_hash


def _keys(folder):
    con = duckdb.connect()
    users = [r[0] for r in con.sql(f"SELECT DISTINCT user_key FROM '{folder}/product_ratings.parquet' WHERE user_key IS NOT NULL").fetchall()]
    items = [r[0] for r in con.sql(f"SELECT DISTINCT item_key FROM '{folder}/product_ratings.parquet'").fetchall()]
    return users, items


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hash_ids_match_the_string_hash(spark, request, which):
    folder = request.getfixturevalue(which)
    users, items = _keys(folder)
    got = {(r.kind, r.key): r.hash_id for r in product.hash_encode_keys(spark, folder).collect()}
    expected = {("user", k): brute_force_string_hash(k) for k in users}
    expected.update({("item", k): brute_force_string_hash(k) for k in items})
    assert got == expected
    collisions = {(r.kind, r.hash_id): r.keys for r in product.hash_id_collisions(spark, folder).collect()}
    by_hash = {}
    for (kind, key), h in expected.items():
        by_hash.setdefault((kind, h), []).append(key)
    assert collisions == {k: sorted(v, key=lambda s: s.encode()) for k, v in by_hash.items() if len(v) > 1}


def test_approximate_counts_within_allowance(spark, sf001):
    exact = product.distinct_users_items(spark, sf001).first()
    est = approx.approx_distinct_users_items(spark, sf001).first()
    assert abs(est.n_users_approx - exact.n_users) <= 0.05 * exact.n_users
    assert abs(est.n_items_approx - exact.n_items) <= 0.05 * exact.n_items


def test_activity_quantiles_rank_error(spark, sf001):
    counts = sorted(r.n_ratings for r in product.user_time_dispersion(spark, sf001).collect())
    n = len(counts)
    for r in approx.approx_user_activity_quantiles(spark, sf001).collect():
        lo = sum(1 for c in counts if c < r.n_ratings)
        hi = sum(1 for c in counts if c <= r.n_ratings)
        assert lo <= (r.p + 0.01) * n and hi >= (r.p - 0.01) * n, r


def test_demand_quantiles_rank_error(spark, sf001):
    by_hour = {}
    for r in demand.demand(spark, sf001).select("hr", "cnt").collect():
        by_hour.setdefault(r.hr, []).append(r.cnt)
    rows = approx.approx_demand_quantiles(spark, sf001).collect()
    assert len(rows) == 3 * len(by_hour)
    for r in rows:
        values = by_hour[r.hr]
        n = len(values)
        lo = sum(1 for v in values if v < r.cnt_q)
        hi = sum(1 for v in values if v <= r.cnt_q)
        assert lo <= (r.p + 0.01) * n and hi >= (r.p - 0.01) * n, r


def test_top_products_cover_every_heavy_hitter(spark, sf001):
    con = duckdb.connect()
    exact = dict(con.sql(f"SELECT item_key, count(*) FROM '{sf001}/product_ratings.parquet' GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r.item_key: r.n_ratings_approx for r in approx.approx_top_products(spark, sf001).collect()}
    assert len(got) <= 100
    assert {k for k, v in exact.items() if v >= 0.01 * total} <= set(got)
    assert all(abs(v - exact[k]) <= 0.001 * total for k, v in got.items())


def test_approximate_similar_movies_recall(spark, sf001):
    exact = movies.similar_movies  # the exact job covers movies 1..50; compare on those
    got = {(r.movie_id, r.similar_id): r.cosine for r in movies.approx_similar_movies(spark, sf001).collect()}
    for r in exact(spark, sf001).collect():
        assert (r.movie_id, r.similar_id) in got
        assert abs(got[(r.movie_id, r.similar_id)] - r.cosine) < 1e-6
    assert all(m != s for m, s in got)


def test_split_demand_observations_laws(spark, sf001):
    out = demand.split_demand_observations(spark, sf001)
    n = demand.demand(spark, sf001).count()
    sides = Counter(r.side for r in out.select("side").collect())
    assert sides["train"] + sides["test"] == n
    assert abs(sides["train"] - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1
    assert out.columns == ["side"] + demand.SPLIT_COLUMNS


def test_split_product_ratings_laws(spark, sf001):
    out = product.split_product_ratings(spark, sf001)
    train = out.where("side = 'train'").drop("side")
    test = out.where("side = 'test'").drop("side")
    assert test.join(train, list(train.columns), "left_semi").count() == 0
    complete = product.complete_product_ratings(spark, sf001)
    assert complete.subtract(train.unionByName(test)).count() == 0
    per_level = {r.rating: r["count"] for r in complete.groupBy("rating").count().collect()}
    kept = {r.rating: r["count"] for r in train.groupBy("rating").count().collect()}
    for level, n in per_level.items():
        if level in (1.0, 2.0, 3.0, 4.0, 5.0):
            assert abs(kept.get(level, 0) - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1
        else:
            assert kept.get(level, 0) == 0


def test_subsample_laws(spark, sf001):
    sample = product.subsample_ratings(spark, sf001)
    complete = product.complete_product_ratings(spark, sf001)
    assert sample.subtract(complete).count() == 0
    per_level = {r.rating: r["count"] for r in complete.groupBy("rating").count().collect()}
    kept = {r.rating: r["count"] for r in sample.groupBy("rating").count().collect()}
    for level, n in per_level.items():
        bound = 4 * math.sqrt(0.0025 * n) + 1 if level in (1.0, 2.0, 3.0, 4.0, 5.0) else 0
        target = 0.0025 * n if level in (1.0, 2.0, 3.0, 4.0, 5.0) else 0
        assert abs(kept.get(level, 0) - target) <= bound


def test_review_holdout_is_a_subset(spark, sf001):
    indexed = reviews.reviews_to_indexed_ratings(spark, sf001)
    assert indexed.count() == spark.read.parquet(f"{sf001}/reviews.parquet").count()
    ids = indexed.agg(F.min("reviewer_index"), F.max("reviewer_index"), F.count_distinct("reviewer_index")).first()
    assert ids[0] == 0 and ids[1] == ids[2] - 1
