"""Jobs over the product ratings table: cleaning, reviewer behaviour, profiles, ids, splits.

Every job takes ``(spark, folder)``, where ``folder`` holds ``product_ratings.parquet``,
and returns a DataFrame. Jobs that also export files write them into a fresh run
folder (see ``recsmith.session.new_run_folder``) and log what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.functions.columns import epoch_text, java_string_hash
from recsmith.operators import cleaning, dictionary, profile, sampling
from recsmith.plans.common import complete_product_ratings, product_ratings
from recsmith.session import checkpointed, new_run_folder
from recsmith.sources import sinks

log = logging.getLogger(__name__)

#: Training rows of the time-based holdout are those rated before 2020-01-01 00:00 UTC.
HOLDOUT_CUT_EPOCH = 1577836800
#: Stratified training sample: 80 % of each rating level 1.0 to 5.0, seed 10.
TRAIN_FRACTIONS = {1.0: 0.8, 2.0: 0.8, 3.0: 0.8, 4.0: 0.8, 5.0: 0.8}
TRAIN_SEED = 10
#: Trial subset for quick tuning runs: 0.25 % of each rating level, seed 10.
TRIAL_FRACTIONS = {1.0: 0.0025, 2.0: 0.0025, 3.0: 0.0025, 4.0: 0.0025, 5.0: 0.0025}


def holdout_except(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct complete rows equal to no training row; training = rows rated before 2020."""
    complete = complete_product_ratings(spark, folder)
    train = complete.where(F.col("ts") < HOLDOUT_CUT_EPOCH)
    return sampling.holdout_except(complete, train)


def latest_rating_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Newest rating per (user, item); ties on time go to the larger rating."""
    return cleaning.latest_rating(complete_product_ratings(spark, folder)).select("user_key", "item_key", "rating", "ts")


def flag_burst_users(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewers with more than 50 ratings whose rating times spread less than 366 days."""
    return cleaning.flag_burst_users(complete_product_ratings(spark, folder)).select("user_key", "n_ratings", "ts_stddev")


def flag_monotone_users(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewers with more than 50 ratings whose commonest rating holds more than 90 %."""
    return cleaning.flag_monotone_users(complete_product_ratings(spark, folder)).select("user_key", "n_ratings", "top_share_pct")


def remove_flagged_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete rating of reviewers caught by neither rule; repeats kept."""
    return cleaning.remove_suspicious_users(complete_product_ratings(spark, folder)).select(
        "item_key", "user_key", "rating", "ts")


def clean_training_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows, suspicious reviewers removed, newest rating per pair; logs row counts."""
    complete = complete_product_ratings(spark, folder)
    cleaned = checkpointed(cleaning.latest_rating(cleaning.remove_suspicious_users(complete))
                           .select("user_key", "item_key", "rating", "ts"))
    counts = rating_stage_counts(product_ratings(spark, folder), cleaned)
    path = sinks.write_report(counts, f"{new_run_folder(spark, 'clean_training_ratings')}/row_counts")
    log.info("cleaning row counts written to %s: %s", path, counts.collect())
    return cleaned


def rating_stage_counts(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows loaded, complete, and after cleaning, as ``(stage, n_rows)``."""
    loaded = raw.agg(F.count(F.lit(1)).alias("loaded"), F.count_if(cleaning.complete_rating()).alias("complete"))
    loaded = loaded.select(F.inline(F.array(
        F.struct(F.lit("loaded").alias("stage"), F.col("loaded").alias("n_rows")),
        F.struct(F.lit("complete").alias("stage"), F.col("complete").alias("n_rows")),
    )))
    after = cleaned.agg(F.lit("cleaned").alias("stage"), F.count(F.lit(1)).alias("n_rows"))
    return loaded.unionByName(after)


def user_time_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: rating count and sample standard deviation of rating times (0 for one)."""
    return cleaning.user_time_dispersion(complete_product_ratings(spark, folder))


def user_rating_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: rating count and percentage at each level 0 to 5."""
    return cleaning.user_rating_shares(complete_product_ratings(spark, folder))


def user_dominant_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: percentage of ratings held by the commonest value."""
    return cleaning.user_dominant_share(complete_product_ratings(spark, folder))


def reviewer_behaviour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: count, time spread and level percentages; exported as CSV with a header."""
    report = checkpointed(cleaning.reviewer_behaviour(complete_product_ratings(spark, folder)))
    path = sinks.write_report(report, f"{new_run_folder(spark, 'reviewer_behaviour_report')}/report")
    log.info("reviewer report written to %s", path)
    return report


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per rating value, rank 1 for the most frequent (ties by value)."""
    return profile.value_histogram(complete_product_ratings(spark, folder), "rating").select("rating", "n_rows", "rank")


def format_rating_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating row with its time as ``dd-MM-yyyy hh:mm`` text in UTC (12-hour clock)."""
    return product_ratings(spark, folder).select("item_key", "user_key", "ts", epoch_text("ts").alias("ts_text"))


def rating_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each column of the raw ratings with its type and null count."""
    return profile.null_counts(product_ratings(spark, folder))


def rating_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded, complete, and distinct (user, item) pairs among complete rows."""
    raw = product_ratings(spark, folder)
    loaded = raw.agg(F.count(F.lit(1)).alias("loaded"), F.count_if(cleaning.complete_rating()).alias("complete"))
    loaded = loaded.select(F.inline(F.array(
        F.struct(F.lit("loaded").alias("stage"), F.col("loaded").alias("n_rows")),
        F.struct(F.lit("complete").alias("stage"), F.col("complete").alias("n_rows")),
    )))
    pairs = cleaning.complete_ratings(raw).select("user_key", "item_key").distinct().agg(
        F.lit("latest").alias("stage"), F.count(F.lit(1)).alias("n_rows"))
    return loaded.unionByName(pairs)


def _distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw = product_ratings(spark, folder)
    users = raw.where(F.col("user_key").isNotNull()).select(F.lit("user").alias("kind"), F.col("user_key").alias("key"))
    items = raw.where(F.col("item_key").isNotNull()).select(F.lit("item").alias("kind"), F.col("item_key").alias("key"))
    return users.unionByName(items).distinct()


def hash_encode_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary-free 32-bit ids of every distinct user and item key (classic string hash)."""
    return _distinct_keys(spark, folder).withColumn("hash_id", java_string_hash("key"))


def hash_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hash ids shared by two or more distinct keys of the same kind, with the keys sorted."""
    hashed = hash_encode_keys(spark, folder)
    grouped = hashed.groupBy("kind", "hash_id").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sort_array(F.collect_list("key")).alias("keys"))
    return grouped.where(F.col("n_keys") >= 2)


def user_rating_history(spark: SparkSession, folder: str, user_key: str | None = None) -> DataFrame:
    """All rows of one reviewer, incomplete rows and repeats kept.

    Without ``user_key`` the reviewer with the most complete rows is taken (ties by key).
    """
    raw = product_ratings(spark, folder)
    if user_key is None:
        top = (cleaning.complete_ratings(raw).groupBy("user_key").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("user_key").asc()).limit(1).collect())
        if not top:
            return raw.where(F.lit(False)).select("item_key", "rating", "ts")
        user_key = top[0]["user_key"]
    return raw.where(F.col("user_key") == F.lit(user_key)).select("item_key", "rating", "ts")


def item_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: ratings, distinct raters, mean rating and last rating time."""
    return complete_product_ratings(spark, folder).groupBy("item_key").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_key").alias("n_users"),
        F.avg(F.col("rating").cast("double")).alias("rating_mean"),
        F.max("ts").alias("last_ts"),
    )


def distinct_users_items(spark: SparkSession, folder: str) -> DataFrame:
    """Exact numbers of distinct reviewers and products among complete rows (one scan)."""
    return complete_product_ratings(spark, folder).agg(
        F.count_distinct("user_key").alias("n_users"), F.count_distinct("item_key").alias("n_items"))


def product_ratings_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the complete ratings: size, rating summary, time range, distinct keys."""
    complete = complete_product_ratings(spark, folder)
    stats = complete.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("rating").cast("double")).alias("rating_mean"),
        F.stddev_samp(F.col("rating").cast("double")).alias("rating_stddev"),
        F.min("rating").alias("rating_min"), F.max("rating").alias("rating_max"),
        F.min("ts").alias("ts_min"), F.max("ts").alias("ts_max"),
        F.count_distinct("user_key").alias("n_users"), F.count_distinct("item_key").alias("n_items"),
    )
    return stats.select(
        "n_rows", "rating_mean", "rating_stddev", "rating_min", "rating_max", "ts_min", "ts_max",
        epoch_text("ts_min").alias("ts_min_text"), epoch_text("ts_max").alias("ts_max_text"),
        "n_users", "n_items",
    )


def id_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """``(kind, key, id)`` for users and items: id 0 for the most rated key, ties by key."""
    return dictionary.build_dictionaries(complete_product_ratings(spark, folder),
                                         {"user": "user_key", "item": "item_key"})


def build_id_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and re-read the user and item dictionaries (two fields checked per line)."""
    run = new_run_folder(spark, "build_id_dictionaries")
    dicts = id_dictionaries(spark, folder)
    out = []
    for kind in ("user", "item"):
        path = sinks.store_dictionary(dicts.where(F.col("kind") == kind), f"{run}/{kind}_dictionary")
        back = sinks.read_dictionary(spark, path)
        out.append(back.select(F.lit(kind).alias("kind"), "key", "id"))
    result = sampling.union_all(out)
    n = result.count()
    log.info("dictionaries stored in %s (%d keys, re-read and checked)", run, n)
    return result


def encode_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows with dense ``item_id`` and ``user_id`` attached (six columns).

    Keys holding a large share of the rows (one product takes a tenth of them) are salted
    over several tasks in the encoding joins.
    """
    complete = complete_product_ratings(spark, folder)
    _, with_items = dictionary.encode_by_frequency(complete, "item_key", "item_id")
    _, encoded = dictionary.encode_by_frequency(with_items, "user_key", "user_id")
    return encoded.select("item_id", "item_key", "user_id", "user_key", "rating", "ts")


def lookup_item_keys(spark: SparkSession, folder: str, ids: list[int] | None = None) -> DataFrame:
    """Product keys of a list of dense item ids; unknown ids give nothing.

    Without ``ids`` the list is 0, 1, 2, 5 and the first id past the end of the dictionary.
    """
    items = dictionary.frequency_ids(complete_product_ratings(spark, folder), "item_key", "item_id")
    items = checkpointed(items)
    if ids is None:
        ids = [0, 1, 2, 5, items.count()]
    return dictionary.lookup_ids(items, ids, "item_id").select("item_id", "item_key")


def training_sides(complete: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stratified training sample, and every distinct row that equals none of it."""
    marked = checkpointed(sampling.with_draw(complete, TRAIN_SEED))
    train = marked.where(F.col("_draw") < sampling.stratum_fraction("rating", TRAIN_FRACTIONS)).drop("_draw")
    return train, sampling.holdout_except(marked.drop("_draw"), train)


def split_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stratified 80 % training sample per rating level and its set-difference holdout.

    The holdout is written as headerless CSV; train and test sizes are logged.
    """
    complete = complete_product_ratings(spark, folder)
    train, test = training_sides(complete)
    path = sinks.write_headerless_csv(test, f"{new_run_folder(spark, 'split_product_ratings')}/holdout")
    result = train.withColumn("side", F.lit("train")).unionByName(test.withColumn("side", F.lit("test")))
    result = checkpointed(result.select("side", "item_key", "user_key", "rating", "ts"))
    log.info("holdout written to %s; rows per side: %s", path, result.groupBy("side").count().collect())
    return result


def subsample_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Trial subset: a Bernoulli sample of 0.25 % of each rating level."""
    return sampling.stratified_sample(complete_product_ratings(spark, folder), "rating", TRIAL_FRACTIONS, TRAIN_SEED)
