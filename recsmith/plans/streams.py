"""Streaming jobs run over a table folder: each input table is read as a file stream, processed
to the end of the available files, and the resulting table is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recsmith.session import new_run_folder
from recsmith.sources.tables import stream_table
from recsmith.streaming import jobs


def _run(spark: SparkSession, folder: str, table: str, job: str, start) -> str:
    out = new_run_folder(spark, job)
    query = start(stream_table(spark, folder, table), out, f"{out}/_checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"{job} failed: {query.exception()}")
    return out


def stream_ingest_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of the delivered files, each (file, line) ingested once."""
    out = _run(spark, folder, "rating_lines", "stream_ingest_rating_lines", jobs.ingest_rating_lines)
    return jobs.ingested_ratings(spark, out)


def stream_latest_rating_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Newest rating per (user, item) after the whole rating stream."""
    out = _run(spark, folder, "product_ratings", "stream_latest_rating_upsert", jobs.upsert_latest_ratings)
    return jobs.latest_ratings(spark, out).select("user_key", "item_key", "rating", "ts")


def stream_burst_user_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """(reviewer, UTC day) windows with more than 50 ratings after the whole stream."""
    out = _run(spark, folder, "product_ratings", "stream_burst_user_alerts", jobs.burst_alerts)
    return jobs.burst_windows(spark, out).select("user_key", "day", "n_ratings")


def stream_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per rating value after the whole stream."""
    out = _run(spark, folder, "product_ratings", "stream_rating_histogram", jobs.rating_histogram)
    return jobs.histogram(spark, out)


def stream_hourly_demand_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Citywide hourly totals over distinct records after the whole zone feed."""
    out = _run(spark, folder, "hourly_demand", "stream_hourly_demand_totals", jobs.hourly_demand_totals)
    return jobs.demand_totals(spark, out).select("dteday", "hr", "n_zones", "total_cnt", "total_casual",
                                                "total_registered")
