"""Approximate statistics: sketches that answer in one pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.plans.common import complete_product_ratings, product_ratings
from recsmith.sources.tables import read_table

#: HyperLogLog++ relative standard deviation (estimates land well within 5 %).
DISTINCT_RSD = 0.01
#: Percentile sketch accuracy: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000
ACTIVITY_PROBABILITIES = [0.5, 0.9, 0.99, 0.999]
DEMAND_PROBABILITIES = [0.5, 0.9, 0.99]
#: Heavy-hitter report size: no more than 100 products can each hold 1 % of the rows.
TOP_PRODUCTS = 100


def approx_distinct_users_items(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of distinct reviewers and products among complete rows."""
    return complete_product_ratings(spark, folder).agg(
        F.approx_count_distinct("user_key", DISTINCT_RSD).cast("bigint").alias("n_users_approx"),
        F.approx_count_distinct("item_key", DISTINCT_RSD).cast("bigint").alias("n_items_approx"))


def approx_user_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of ratings per reviewer."""
    per_user = complete_product_ratings(spark, folder).groupBy("user_key").agg(F.count(F.lit(1)).alias("n"))
    qs = per_user.agg(F.percentile_approx("n", ACTIVITY_PROBABILITIES, QUANTILE_ACCURACY).alias("q"))
    return qs.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(p) for p in ACTIVITY_PROBABILITIES]).alias("p"),
        F.col("q").cast("array<bigint>").alias("n_ratings"))))


def approx_demand_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly rentals per hour of day."""
    df = read_table(spark, folder, "hourly_demand")
    qs = df.groupBy("hr").agg(F.percentile_approx("cnt", DEMAND_PROBABILITIES, QUANTILE_ACCURACY).alias("q"))
    return qs.select("hr", F.inline(F.arrays_zip(
        F.array(*[F.lit(p) for p in DEMAND_PROBABILITIES]).alias("p"), F.col("q").cast("array<int>").alias("cnt_q"))))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The most rated products (at most 100), which include every product holding 1 % of rows.

    Counts are pre-aggregated in every task before the shuffle, and only the top of the
    counted products is kept (a bounded top-k, not a full sort).
    """
    counts = product_ratings(spark, folder).groupBy("item_key").agg(F.count(F.lit(1)).alias("n_ratings_approx"))
    return counts.orderBy(F.col("n_ratings_approx").desc(), F.col("item_key").asc()).limit(TOP_PRODUCTS)
