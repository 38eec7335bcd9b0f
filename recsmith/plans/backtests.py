"""Backtests: what a model would have said at the time, against what happened afterwards."""

from __future__ import annotations

import logging
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.operators import als, ranking, regression, topk
from recsmith.operators import features as feat
from recsmith.plans.recommender import rating_offsets, with_residual
from recsmith.session import checkpointed
from recsmith.sources.tables import read_table

log = logging.getLogger(__name__)

#: Ratings before 2022-01-01 00:00 UTC are the past that the movie model learns from.
MOVIE_CUT_EPOCH = 1640995200
TOP_K = 10
#: The first month that is forecast.
FIRST_MONTH = "2022-01-01"
#: Months whose models are fitted at the same time.
PARALLEL_MONTHS = 4


def backtest_movie_recommender(spark: SparkSession, folder: str, cut: int = MOVIE_CUT_EPOCH) -> DataFrame:
    """Would the recommender have served users well?

    Ratings before ``cut`` train the model and rank the movies by popularity. Every user with earlier ratings
    who later rated new movies gets a list of ten unseen movies from each; hits are movies that the user then
    rated. The errors of the model and of the mean rating are taken on later ratings of known users and movies.
    """
    ratings = read_table(spark, folder, "movie_ratings").select(
        F.col("user_id").alias("user_key"), F.col("movie_id").alias("item_key"), "rating", "ts")
    past = checkpointed(ratings.where(F.col("ts") < cut).drop("ts"))
    future = ratings.where(F.col("ts") >= cut).drop("ts")
    seen = checkpointed(past.select("user_key", "item_key").distinct())
    new = checkpointed(future.select("user_key", "item_key").distinct().join(seen, ["user_key", "item_key"], "left_anti")
                       .join(seen.select("user_key").distinct(), "user_key", "left_semi"))
    users = new.select("user_key").distinct()
    own = seen.join(users, "user_key", "left_semi")

    counted = past.groupBy("item_key").agg(F.count(F.lit(1)).alias("score"))
    popular = ranking.popular_unseen(counted, own, "user_key", "item_key", TOP_K)

    # The model explains what the mean and the offsets of movies and users leave over.
    mean, item_offsets, user_offsets = rating_offsets(past)
    residuals = with_residual(past, mean, item_offsets, user_offsets).withColumn("rating", F.col("residual"))
    bundle = als.build_bundle(residuals, "user_key", "item_key")
    factors = checkpointed(als.decoded_factors(bundle.model, bundle.users, bundle.items))
    user_vectors = factors.where("side = 'user'").select(F.col("id").alias("user_key"), "features")
    item_vectors = factors.where("side = 'item'").select(F.col("id").alias("item_key"), "features").join(item_offsets, "item_key")
    # One more factor adds the movie's offset to the product of the vectors.
    queries = user_vectors.join(users, "user_key", "left_semi").select("user_key", F.concat("features", F.array(F.lit(1.0))).alias("features"))
    candidates = item_vectors.select("item_key", F.concat("features", F.array("item_offset")).alias("features"))
    model = topk.top_k(queries, candidates, TOP_K, query_id="user_key", candidate_id="item_key", exclude=own)

    quality = {name: ranking.precision_and_ndcg(lists, new, "user_key", "item_key", TOP_K).first()
               for name, lists in (("popular", popular), ("model", model))}
    dot = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b.cast("double")), F.lit(0.0), lambda a, b: a + b)
    scored = with_residual(future, mean, item_offsets, user_offsets).join(
        user_vectors.withColumnRenamed("features", "u"), "user_key").join(
        item_vectors.select("item_key", F.col("features").alias("v")), "item_key")
    plain = past.agg(F.avg(F.col("rating").cast("double"))).first()[0] or 0.0
    errors = scored.select((F.col("rating").cast("double") - plain).alias("m"), (F.col("residual") - dot).alias("e")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(F.col("m") ** 2)).alias("mean_rmse"), F.sqrt(F.avg(F.col("e") ** 2)).alias("model_rmse")).first()
    row = (quality["model"]["n_users"], quality["popular"]["precision"], quality["popular"]["ndcg"],
           quality["model"]["precision"], quality["model"]["ndcg"], errors["n_scored"], errors["mean_rmse"], errors["model_rmse"])
    return spark.createDataFrame([row], "n_users bigint, popular_precision double, popular_ndcg double, model_precision double, "
                                        "model_ndcg double, n_scored bigint, mean_rmse double, model_rmse double")


def hour_mean_errors(rows: DataFrame, first: str = FIRST_MONTH) -> DataFrame:
    """For each month from ``first`` on: rows before it (``n_train``), rows in it (``n_test``) and the error of
    forecasting ``cnt`` by the earlier mean of the same hour, or of all hours if it has none.

    One pass sums the counts and their squares by month and hour. Everything else follows from that table,
    which has at most 24 rows a month.
    """
    y = F.col("cnt").cast("double")
    sums = checkpointed(rows.groupBy("month", "hr").agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("q")))
    earlier = sums.select(F.col("month").alias("before"), F.col("hr").alias("h"), F.col("n").alias("m"), F.col("s").alias("t"))
    same_hour = F.col("h") == F.col("hr")
    known = sums.where(F.col("month") >= F.lit(first).cast("date")).join(earlier, F.col("before") < F.col("month")).groupBy(
        "month", "hr", "n", "s", "q").agg(
        F.sum("m").alias("n_train"), (F.sum("t") / F.sum("m")).alias("overall"),
        F.try_divide(F.sum(F.when(same_hour, F.col("t"))), F.sum(F.when(same_hour, F.col("m")))).alias("hourly"))
    p = F.coalesce("hourly", "overall")
    squares = F.col("q") - 2 * p * F.col("s") + F.col("n") * p * p
    return known.groupBy("month").agg(F.max("n_train").alias("n_train"), F.sum("n").alias("n_test"),
                                      F.sqrt(F.greatest(F.sum(squares), F.lit(0.0)) / F.sum("n")).alias("baseline_rmse"))


def backtest_demand_forecast(spark: SparkSession, folder: str, first: str = FIRST_MONTH, **params) -> DataFrame:
    """How well would the demand model have forecast each month, trained on earlier records only?

    Boosted trees are fitted anew for every month from ``first`` on and compared with the running mean of the
    same hour of day. ``params`` replace those of the trees.
    """
    rows = read_table(spark, folder, "hourly_demand").where(feat.has_all(feat.DEMAND_FEATURES)).select(
        F.trunc("dteday", "month").alias("month"), *feat.DEMAND_FEATURES, feat.DEMAND_LABEL)
    rows = checkpointed(rows)
    months = sorted(hour_mean_errors(rows, first).collect(), key=lambda r: r["month"])

    def forecast(month) -> float:
        model = regression.fit(rows.where(F.col("month") < F.lit(month)), "gbt", **(params or regression.BEST_PARAMS["gbt"]))
        e = F.col("cnt") - F.col("prediction")
        return model.transform(rows.where(F.col("month") == F.lit(month))).agg(F.sqrt(F.avg(e * e))).first()[0]

    own = [inheritable_thread_target(spark)(lambda m=r["month"]: forecast(m)) for r in months]
    errors = []
    if own:
        with ThreadPool(min(PARALLEL_MONTHS, len(own))) as pool:
            errors = pool.map(lambda run: run(), own)
    return spark.createDataFrame([(r["month"], r["n_train"], r["n_test"], r["baseline_rmse"], e) for r, e in zip(months, errors)],
                                 "month date, n_train bigint, n_test bigint, baseline_rmse double, model_rmse double")
