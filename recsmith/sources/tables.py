"""Parquet input tables, one file per table inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "product_ratings",
    "rating_lines",
    "reviews",
    "movies",
    "movie_ratings",
    "movie_user_factors",
    "movie_factors",
    "hourly_demand",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; projections and filters push down to the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read the same table as a file stream, in arrival order.

    The table is ``<name>.parquet``, a file or a folder of part files, with any later deliveries
    ``<name>-*.parquet`` beside it. Each micro-batch takes up to ``max_files_per_trigger`` files.
    """
    path = f"{folder.rstrip('/')}/{name}{{,-*}}.parquet"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
