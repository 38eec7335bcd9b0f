"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recsmith.operators.cleaning import complete_ratings
from recsmith.sources.tables import read_table


def product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_ratings")


def complete_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Usable product ratings: no null key, rating or time, rating not NaN; repeats kept."""
    return complete_ratings(product_ratings(spark, folder).select("item_key", "user_key", "rating", "ts"))
