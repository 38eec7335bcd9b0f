"""Splits, stratified samples and set-difference holdouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stratum_fraction(col: str, fractions: dict[float, float]) -> Column:
    """Sampling fraction of each row's stratum; strata not listed get 0."""
    expr = None
    for value, fraction in fractions.items():
        cond = F.col(col) == F.lit(value)
        expr = F.when(cond, F.lit(float(fraction))) if expr is None else expr.when(cond, F.lit(float(fraction)))
    return expr.otherwise(F.lit(0.0)) if expr is not None else F.lit(0.0)


def with_draw(df: DataFrame, seed: int, name: str = "_draw") -> DataFrame:
    """Add a random number from 0 to 1 that follows from the row's values, the seed and which of its repeats it is.

    So a split is the same for any partitioning and on every retry, and repeats of a row still fall
    independently. Repeats are counted with a partial aggregate and then made again.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    numbered = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).select(*columns, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_nth"))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns, F.col("_nth")), 11) / F.lit(float(1 << 53))
    return numbered.select(*columns, drawn.alias(name))


def stratified_sample(df: DataFrame, col: str, fractions: dict[float, float], seed: int) -> DataFrame:
    """Bernoulli sample per stratum: each row is kept independently with its stratum's fraction.

    The stratum value is compared as a number, so float rating columns match double keys.
    """
    return with_draw(df, seed).where(F.col("_draw") < stratum_fraction(col, fractions)).drop("_draw")


def with_bernoulli_side(df: DataFrame, fraction: float, seed: int, side: str = "side", first: str = "train", second: str = "test") -> DataFrame:
    """Label each row ``first`` with probability ``fraction``, else ``second`` (see ``with_draw``)."""
    chosen = F.when(F.col("_draw") < F.lit(float(fraction)), F.lit(first)).otherwise(F.lit(second))
    return with_draw(df, seed).withColumn(side, chosen).drop("_draw")


def holdout_except(df: DataFrame, train: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` equal to no row of ``train`` (``EXCEPT DISTINCT``).

    Planned as an anti join on all columns plus a distinct aggregate.
    """
    return df.subtract(train)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def hash_bucket(keys: list[str], seed: int, buckets: int = 10000) -> Column:
    """Seeded bucket 0..buckets-1 from the first 32 bits of md5('seed|key1|key2...').

    It depends only on the key values, never on partitioning or row order, so a keyed split
    is reproducible on any cluster layout (and in any SQL engine with md5).
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def keyed_split(df: DataFrame, keys: list[str], fraction: float, seed: int, side: str = "side",
                first: str = "train", second: str = "test") -> DataFrame:
    """Label rows ``first`` when their key's bucket falls below ``fraction``; all rows of a key
    land on the same side."""
    cut = int(round(fraction * 10000))
    return df.withColumn(side, F.when(hash_bucket(keys, seed) < cut, F.lit(first)).otherwise(F.lit(second)))


def first_entities(df: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct non-null values of ``col``: a fixed, reproducible set of users
    or items to show recommendations for. Planned as a distinct aggregate and a bounded top-n."""
    return df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).limit(n)
