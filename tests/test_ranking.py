"""Ranking metrics and regression metrics on hand-computed cases."""

from __future__ import annotations

import pytest

from recsmith.operators import ranking

RECS = "user long, rank int, item long"
TRUTH = "user long, item long"


def _recs(spark, lists):
    return spark.createDataFrame([(u, i + 1, item) for u, items in lists.items() for i, item in enumerate(items)], RECS)


def _truth(spark, lists):
    return spark.createDataFrame([(u, item) for u, items in lists.items() for item in items], TRUTH)


def test_average_precision_cut_offs(spark):
    recs = _recs(spark, {1: [1, 9, 2]})
    truth = _truth(spark, {1: [1, 2, 3, 4, 5]})
    ap3 = ranking.average_precision_at_k(recs, truth, "user", "item", 3).first()["ap"]
    ap2000 = ranking.average_precision_at_k(recs, truth, "user", "item", 2000).first()["ap"]
    assert ap3 == pytest.approx(5 / 9) and ap2000 == pytest.approx(1 / 3)


def test_repeated_truth_counts_in_the_denominator(spark):
    recs = _recs(spark, {1: [1]})
    truth = _truth(spark, {1: [1, 1]})
    assert ranking.average_precision_at_k(recs, truth, "user", "item", 3).first()["ap"] == pytest.approx(0.5)
    lib = ranking.mean_average_precision(recs, truth, "user", "item").first()
    assert (lib["n_users"], lib["map"]) == (1, pytest.approx(1.0))


def test_library_map_divides_by_distinct_truth(spark):
    recs = _recs(spark, {1: [1, 9, 2]})
    truth = _truth(spark, {1: [1, 2, 3, 4, 5]})
    assert ranking.mean_average_precision(recs, truth, "user", "item").first()["map"] == pytest.approx(1 / 3)


def test_map_divides_by_every_user_with_recommendations(spark):
    recs = _recs(spark, {1: [1, 9, 2], 2: [7]})
    truth = _truth(spark, {1: [1, 2, 3, 4, 5]})
    got = {r.k: r.map for r in ranking.map_at_k(recs, truth, "user", "item", (3, 2000)).collect()}
    assert got[3] == pytest.approx(5 / 9 / 2) and got[2000] == pytest.approx(1 / 3 / 2)


def test_ranked_lists_follow_rank(spark):
    recs = spark.createDataFrame([(1, 2, 30), (1, 1, 40), (1, 3, 10)], RECS)
    assert ranking.ranked_lists(recs, "user", "item").first()["items"] == [40, 30, 10]
