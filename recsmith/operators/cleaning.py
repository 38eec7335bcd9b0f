"""Cleaning of rating tables: completeness, newest rating per pair, reviewer flags.

Every per-key reduction here is an aggregate with a map-side partial step, so a
hot key (one product with a tenth of all rows, or a reviewer with a third of
them) is pre-combined inside each task before the shuffle and never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith.functions.columns import complete_rating, pct_half_even
from recsmith.operators import skew
from recsmith.session import checkpointed

RATING_COLUMNS = ("item_key", "user_key", "rating", "ts")

#: Thresholds of the suspicious-reviewer rules: more than 50 ratings, and a sample
#: standard deviation of rating times below 366 days (in seconds) or a single most
#: frequent rating above 90 % of the reviewer's rows.
MIN_COUNT = 50
MAX_STDDEV_SECONDS = 31622400
MAX_TOP_SHARE_PCT = 90.0


def complete_ratings(df: DataFrame, item: str = "item_key", user: str = "user_key", rating: str = "rating", ts: str = "ts") -> DataFrame:
    """Rows with no null key, rating or time and a rating that is not NaN; repeats kept."""
    return df.where(complete_rating(item, user, rating, ts))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Remove rows with a null or NaN in any column."""
    return df.na.drop(how="any")


def latest_rating(df: DataFrame, keys=("user_key", "item_key"), ts: str = "ts", rating: str = "rating") -> DataFrame:
    """One row per key: the largest ``ts``, ties broken by the largest rating.

    Two hash aggregates, each with a map-side partial step: the largest rating per
    (key, ts), then per key the rating at the largest ts (now unique). Repeated and hot
    pairs are combined before every shuffle. Applying it twice changes nothing.
    """
    per_time = df.groupBy(*keys, ts).agg(F.max(rating).alias(rating))
    return per_time.groupBy(*keys).agg(F.max_by(rating, ts).alias(rating), F.max(ts).alias(ts))


def merge_latest(stored: DataFrame, delivered: DataFrame, keys=("user_key", "item_key"), ts: str = "ts",
                 rating: str = "rating") -> DataFrame:
    """Newest rating per key of two tables, and what the delivered one changed.

    ``change`` is 'new' for a key that isn't stored, 'updated' if the newest row differs from the newest
    stored one, else 'kept'. Rows that are delivered again change nothing. Both tables meet in the two
    hash aggregates of ``latest_rating``, so their order and repeats don't matter and no join is needed.
    """
    both = stored.select(*keys, ts, rating, F.col(rating).alias("_stored")).unionByName(
        delivered.select(*keys, ts, rating, F.lit(None).cast("float").alias("_stored")))
    per_time = both.groupBy(*keys, ts).agg(F.max(rating).alias(rating), F.max("_stored").alias("_stored"))
    stored_ts = F.when(F.col("_stored").isNotNull(), F.col(ts))
    newest = per_time.groupBy(*keys).agg(F.max_by(rating, ts).alias(rating), F.max_by("_stored", stored_ts).alias("_stored"),
                                         F.max(stored_ts).alias("_stored_ts"), F.max(ts).alias(ts))
    same = (F.col("_stored_ts") == F.col(ts)) & (F.col("_stored") == F.col(rating))
    change = F.when(F.col("_stored_ts").isNull(), F.lit("new")).when(same, F.lit("kept")).otherwise(F.lit("updated"))
    return newest.select(*keys, rating, ts, change.alias("change"))


def user_time_dispersion(df: DataFrame, user: str = "user_key", ts: str = "ts") -> DataFrame:
    """Per user: ``n_ratings`` and ``ts_stddev`` (sample standard deviation, 0.0 for one row)."""
    return df.groupBy(user).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.coalesce(F.stddev_samp(F.col(ts).cast("double")), F.lit(0.0)).alias("ts_stddev"),
    )


def user_rating_shares(df: DataFrame, user: str = "user_key", rating: str = "rating", levels=range(6)) -> DataFrame:
    """Per user: ``n_ratings`` and ``pct_<v>`` for each level, half-even to 2 decimals.

    Ratings equal to none of the levels count only in ``n_ratings``.
    """
    counts = [F.count_if(F.col(rating) == F.lit(float(v))).alias(f"_c{v}") for v in levels]
    agg = df.groupBy(user).agg(F.count(F.lit(1)).alias("n_ratings"), *counts)
    return agg.select(
        user, "n_ratings", *[pct_half_even(f"_c{v}", "n_ratings").alias(f"pct_{v}") for v in levels]
    )


def user_dominant_share(df: DataFrame, user: str = "user_key", rating: str = "rating") -> DataFrame:
    """Per user: ``n_ratings`` and ``top_share_pct``, the share of the commonest rating value."""
    per_value = df.groupBy(user, rating).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(user).agg(
        F.sum("_n").alias("n_ratings"), F.max("_n").alias("_top")
    ).select(user, "n_ratings", pct_half_even("_top", "n_ratings").alias("top_share_pct"))


def reviewer_behaviour(df: DataFrame, user: str = "user_key", rating: str = "rating", ts: str = "ts", levels=range(6)) -> DataFrame:
    """Count, timestamp spread and rating-level percentages per user in one aggregate."""
    counts = [F.count_if(F.col(rating) == F.lit(float(v))).alias(f"_c{v}") for v in levels]
    agg = df.groupBy(user).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.coalesce(F.stddev_samp(F.col(ts).cast("double")), F.lit(0.0)).alias("ts_stddev"),
        *counts,
    )
    return agg.select(
        user, "n_ratings", "ts_stddev", *[pct_half_even(f"_c{v}", "n_ratings").alias(f"pct_{v}") for v in levels]
    )


def flag_burst_users(df: DataFrame, max_stddev: float = MAX_STDDEV_SECONDS, min_count: int = MIN_COUNT, user: str = "user_key", ts: str = "ts") -> DataFrame:
    """Users with more than ``min_count`` rows whose rating times spread less than ``max_stddev``."""
    return user_time_dispersion(df, user, ts).where(
        (F.col("n_ratings") > min_count) & (F.col("ts_stddev") < F.lit(float(max_stddev)))
    )


def flag_monotone_users(df: DataFrame, max_pct: float = MAX_TOP_SHARE_PCT, min_count: int = MIN_COUNT, user: str = "user_key", rating: str = "rating") -> DataFrame:
    """Users with more than ``min_count`` rows whose commonest rating exceeds ``max_pct`` percent."""
    return user_dominant_share(df, user, rating).where(
        (F.col("n_ratings") > min_count) & (F.col("top_share_pct") > F.lit(float(max_pct)))
    )


def user_rule_stats(df: DataFrame, user: str = "user_key", rating: str = "rating", ts: str = "ts") -> DataFrame:
    """Per user, from one scan: ``n_ratings``, ``ts_stddev`` (sample) and ``top_share_pct``.

    Rows are first reduced per (user, rating value) to a count, mean and population
    variance of ``ts`` (partial aggregates, so hot users are combined in every task). The
    few rows per user are then pooled with the parallel-variance rule
    M2 = sum(n_g * var_g) + sum(n_g * (mean_g - mean)^2), where the deviations are taken
    before squaring so that epoch-sized times lose no precision.
    """
    t = F.col(ts).cast("double")
    per_value = df.groupBy(user, rating).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(t).alias("_m"), F.var_pop(t).alias("_v"))
    w = Window.partitionBy(user)
    per_value = per_value.withColumn("_mean", F.sum(F.col("_n") * F.col("_m")).over(w) / F.sum("_n").over(w))
    pooled = per_value.groupBy(user).agg(
        F.sum("_n").alias("n_ratings"), F.max("_n").alias("_top"),
        (F.sum(F.col("_n") * F.col("_v"))
         + F.sum(F.col("_n") * (F.col("_m") - F.col("_mean")) * (F.col("_m") - F.col("_mean")))).alias("_m2"))
    return pooled.select(
        user, "n_ratings",
        F.when(F.col("n_ratings") > 1, F.sqrt(F.col("_m2") / (F.col("n_ratings") - 1))).otherwise(F.lit(0.0))
        .alias("ts_stddev"),
        pct_half_even("_top", "n_ratings").alias("top_share_pct"))


def flagged_users(df: DataFrame, max_stddev: float = MAX_STDDEV_SECONDS, max_pct: float = MAX_TOP_SHARE_PCT, min_count: int = MIN_COUNT, user: str = "user_key", rating: str = "rating", ts: str = "ts") -> DataFrame:
    """Users caught by the burst rule or the monotone rule (one row each), from one scan."""
    stats = user_rule_stats(df, user, rating, ts)
    caught = (F.col("n_ratings") > min_count) & (
        (F.col("ts_stddev") < F.lit(float(max_stddev))) | (F.col("top_share_pct") > F.lit(float(max_pct))))
    return stats.where(caught).select(user)


def remove_flagged_users(df: DataFrame, flagged: DataFrame, user: str = "user_key") -> DataFrame:
    """Every row whose user is not in ``flagged``; a left anti join on the user key.

    The flagged side holds at most one row per user with more than ``min_count`` ratings.
    With adaptive execution on, a skewed user partition on the rating side is split.
    """
    return df.join(flagged.select(user).distinct(), on=user, how="left_anti")


def remove_suspicious_users(df: DataFrame, max_stddev: float = MAX_STDDEV_SECONDS, max_pct: float = MAX_TOP_SHARE_PCT, min_count: int = MIN_COUNT, user: str = "user_key", rating: str = "rating", ts: str = "ts") -> DataFrame:
    """Drop every row of users caught by the burst or the monotone rule.

    The per-user statistics (one scan) give both the flagged users and the users whose rows
    would overload one task; the anti join salts those hot users over several tasks.
    """
    stats = checkpointed(user_rule_stats(df, user, rating, ts))
    caught = (F.col("n_ratings") > min_count) & (
        (F.col("ts_stddev") < F.lit(float(max_stddev))) | (F.col("top_share_pct") > F.lit(float(max_pct))))
    flagged = stats.where(caught).select(user)
    return skew.salted_join(df, flagged, user, skew.hot_salts(stats, user, "n_ratings"), how="left_anti")


def clean_training_ratings(df: DataFrame, max_stddev: float = MAX_STDDEV_SECONDS, max_pct: float = MAX_TOP_SHARE_PCT, min_count: int = MIN_COUNT) -> DataFrame:
    """Complete rows, suspicious reviewers removed, newest rating per (user, item)."""
    complete = complete_ratings(df)
    kept = remove_suspicious_users(complete, max_stddev, max_pct, min_count)
    return latest_rating(kept)
