"""Backtests, deliveries and forecasts against plain computations of their results."""

import datetime
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from recsmith.operators import dictionary, ranking, sampling
from recsmith.plans import backtests, demand, movies, reviews
from recsmith.plans.common import complete_product_ratings
from recsmith.sources.tables import read_table


def newest(rows):
    best = {}
    for r in rows:
        key = (r["user_key"], r["item_key"])
        best[key] = max(best.get(key, (-math.inf, 0.0)), (r["ts"], r["rating"]))
    return best


def popular_lists(counts, seen, k=10):
    order = sorted(counts, key=lambda m: (-counts[m], m))
    return {u: [m for m in order if m not in own][:k] for u, own in seen.items()}


def mean_quality(lists, new, k=10):
    precision, ndcg = [], []
    for user, wanted in new.items():
        hits = [p for p, m in enumerate(lists.get(user, []), 1) if m in wanted]
        precision.append(len(hits) / k)
        ndcg.append(sum(1 / math.log2(p + 1) for p in hits) / sum(1 / math.log2(p + 1) for p in range(1, min(k, len(wanted)) + 1)))
    return len(new), sum(precision) / len(new), sum(ndcg) / len(new)


def test_popular_lists_skip_seen_items(spark):
    random = np.random.default_rng(2)
    counts = {m: int(random.integers(1, 9)) for m in range(40)}
    seen = {u: set(random.choice(40, n, replace=False).tolist()) for u, n in enumerate([1, 5, 12, 25, 35, 40])}
    lists = ranking.popular_unseen(
        spark.createDataFrame(list(counts.items()), "item long, score long"),
        spark.createDataFrame([(u, m) for u, own in seen.items() for m in own], "user long, item long"), "user", "item", 10)
    found = defaultdict(list)
    for r in sorted(lists.collect()):
        found[r["user"]].append(r["item"])
        assert r["rank"] == len(found[r["user"]])
    assert found == {u: v for u, v in popular_lists(counts, seen).items() if v}


def test_movie_backtest(spark, sf0001):
    rows = read_table(spark, sf0001, "movie_ratings").collect()
    past, future = ([r for r in rows if (r["ts"] < backtests.MOVIE_CUT_EPOCH) == side] for side in (True, False))
    seen, new = defaultdict(set), defaultdict(set)
    for r in past:
        seen[r["user_id"]].add(r["movie_id"])
    for r in future:
        if r["user_id"] in seen and r["movie_id"] not in seen[r["user_id"]]:
            new[r["user_id"]].add(r["movie_id"])
    counts = Counter(r["movie_id"] for r in past)
    known = [r["rating"] for r in future if r["user_id"] in seen and r["movie_id"] in counts]
    mean = sum(r["rating"] for r in past) / len(past)
    found = backtests.backtest_movie_recommender(spark, sf0001).first()
    expected = mean_quality(popular_lists(counts, seen), new)
    assert tuple(found)[:3] == pytest.approx(expected)
    assert found["n_scored"] == len(known)
    assert found["mean_rmse"] == pytest.approx(math.sqrt(sum((x - mean) ** 2 for x in known) / len(known)))
    assert found["model_rmse"] < found["mean_rmse"]
    assert 0 <= found["model_precision"] <= 1 and 0 <= found["model_ndcg"] <= 1


def test_demand_backtest(spark, sf0001):
    usable = demand.feat.has_all(demand.feat.DEMAND_FEATURES)
    rows = read_table(spark, sf0001, "hourly_demand").where(usable).select("dteday", "hr", "cnt").collect()
    found = backtests.backtest_demand_forecast(spark, sf0001, maxDepth=4, maxIter=4).collect()
    months = sorted({r["dteday"].replace(day=1) for r in rows if r["dteday"] >= datetime.date(2022, 1, 1)})
    assert [r["month"] for r in found] == months
    for row in found:
        earlier = [r for r in rows if r["dteday"] < row["month"]]
        own = [r for r in rows if r["dteday"].replace(day=1) == row["month"]]
        by_hour = defaultdict(list)
        for r in earlier:
            by_hour[r["hr"]].append(r["cnt"])
        overall = np.mean([r["cnt"] for r in earlier])
        errors = [r["cnt"] - (np.mean(by_hour[r["hr"]]) if r["hr"] in by_hour else overall) for r in own]
        assert (row["n_train"], row["n_test"]) == (len(earlier), len(own))
        assert row["baseline_rmse"] == pytest.approx(math.sqrt(np.mean(np.square(errors))))
    assert sum(r["n_test"] * r["model_rmse"] ** 2 for r in found) < sum(r["n_test"] * r["baseline_rmse"] ** 2 for r in found)


def test_next_week_follows_the_calendar(spark, sf0001):
    table = read_table(spark, sf0001, "hourly_demand").where("holiday = 0")
    own = table.select(*[F.col(c).alias(f"own_{c}") for c in ("season", "yr", "mnth", "weekday", "workingday")], "dteday")
    derived = own.withColumns(demand.calendar_features())
    assert derived.where(" or ".join(f"own_{c} != {c}" for c in ("season", "yr", "mnth", "weekday", "workingday"))).count() == 0
    rows = demand.forecast_next_week_demand(spark, sf0001).collect()
    last = max(r["dteday"] for r in rows if r["phase"] == "check")
    day = datetime.timedelta(days=1)
    assert {(r["phase"], r["dteday"], r["hr"]) for r in rows} == {
        (phase, first + d * day, h) for phase, first in (("check", last - 6 * day), ("next", last + day)) for d in range(7) for h in range(24)}
    usable = read_table(spark, sf0001, "hourly_demand").where(demand.feat.has_all(demand.feat.DEMAND_FEATURES)).collect()
    assert last == max(r["dteday"] for r in usable)
    for phase, known in (("check", [r for r in usable if r["dteday"] < last - 6 * day]), ("next", usable)):
        row = next(r for r in rows if r["phase"] == phase)
        month = [r for r in known if r["mnth"] == row["dteday"].month] or known
        assert row["temp"] == pytest.approx(np.mean([r["temp"] for r in month]))
        assert row["weathersit"] == pytest.approx(np.mean([r["weathersit"] for r in month]))
    actual = defaultdict(list)
    for r in usable:
        actual[r["dteday"], r["hr"]].append(r["cnt"])
    for r in rows:
        own = actual.get((r["dteday"], r["hr"]))
        assert r["actual"] == (pytest.approx(np.mean(own)) if own else None)


def test_new_users_get_the_best_fitting_vector(spark, sf0001, tmp_path):
    for name in ("movies", "movie_factors", "movie_user_factors"):
        read_table(spark, sf0001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    ratings = read_table(spark, sf0001, "movie_ratings")
    joined = ratings.where("user_id % 4 = 1").withColumn("user_id", F.col("user_id") + 10**9)  # made-up users whom the model lacks
    ratings.unionByName(joined).write.parquet(f"{tmp_path}/movie_ratings.parquet")
    sf0001 = str(tmp_path)
    saved = {r["user_id"] for r in read_table(spark, sf0001, "movie_user_factors").collect()}
    vectors = {r["movie_id"]: np.array(r["features"], float) for r in read_table(spark, sf0001, "movie_factors").collect()}
    rows = read_table(spark, sf0001, "movie_ratings").select("user_id", "movie_id", "rating").collect()
    own = defaultdict(list)
    for r in rows:
        if r["user_id"] not in saved:
            own[r["user_id"]].append((r["movie_id"], r["rating"]))
    expected = {}
    for user, given in own.items():
        known = [(vectors[m], x) for m, x in given if m in vectors]
        if known:
            v, x = np.array([k[0] for k in known]), np.array([k[1] for k in known], float)
            u = np.linalg.solve(v.T @ v + 0.1 * len(known) * np.eye(v.shape[1]), v.T @ x)
            left = {m: float(u @ w) for m, w in vectors.items() if m not in {g[0] for g in given}}
            expected[user] = sorted(left.values(), reverse=True)[:10]
    found = defaultdict(list)
    for r in sorted(movies.recommend_to_new_users(spark, sf0001).collect()):
        found[r["user_id"]].append(r["score"])
        assert r["movie_id"] not in {m for m, _ in own[r["user_id"]]}
    assert expected and set(found) == set(expected)
    for user, scores in expected.items():
        assert found[user] == pytest.approx(scores)


def test_splits_follow_from_the_rows(spark):
    rows = spark.createDataFrame([(i % 50, "x", None) for i in range(5000)], "a int, `b.c` string, d double")
    drawn = sampling.with_draw(rows, 3)
    assert sorted(drawn.collect()) == sorted(sampling.with_draw(rows.repartition(7).orderBy("a"), 3).collect())
    values = [r["_draw"] for r in drawn.collect()]
    assert len(set(values)) == 5000 and 0 <= min(values) and max(values) < 1
    assert abs(sum(v < 0.8 for v in values) - 4000) < 4 * math.sqrt(800)
    assert drawn.columns == ["a", "b.c", "d", "_draw"]


def test_review_files_train_a_recommender(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "reviews")
    table.write.json(f"{tmp_path}/reviews")
    row = reviews.train_review_recommender(spark, f"{tmp_path}/reviews", {"rank": [2, 3], "regParam": [0.2], "maxIter": [5]}).first()
    n = table.where("overall is not null and not isnan(overall)")
    assert (row["n_ratings"], row["n_users"], row["n_items"]) == (n.count(), n.select("reviewerID").distinct().count(), n.select("asin").distinct().count())
    assert row["n_train"] + row["n_test"] == row["n_ratings"] and 0 < row["n_scored"] <= row["n_test"]
    assert 0 < row["cv_rmse"] < 5 and 0 < row["test_rmse"] < 5 and row["rank"] in (2, 3)


def test_csv_with_header_is_read_by_name(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "hourly_demand")
    table.select(*reversed(table.columns)).write.csv(f"{tmp_path}/hours", header=True)
    grids = {"linear": ({"regParam": [0.1], "elasticNetParam": [0.5]}, 2), "gbt": ({"maxDepth": [4], "maxIter": [5, 8]}, 2),
             "forest": ({"maxDepth": [6], "numTrees": [5]}, 2), "tree": ({"maxDepth": [6], "maxBins": [32]}, 2)}
    rows = {r["family"]: r for r in demand.trial_demand_regressors(spark, f"{tmp_path}/hours", grids).collect()}
    usable = table.where(demand.feat.has_all(demand.feat.DEMAND_FEATURES)).count()
    assert set(rows) == set(grids) and {r["n_train"] + r["n_test"] for r in rows.values()} == {usable}
    assert rows["tree"]["params"] == "maxDepth=6;maxBins=32"
    assert all(rows[f]["r2"] > 0 for f in ("gbt", "forest", "tree"))
