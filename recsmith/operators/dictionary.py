"""Dense integer ids for string or 64-bit keys, built without the driver.

``StringIndexer`` collects every distinct label to the driver, and a global
``row_number()`` runs in a single partition. Here keys are counted with a
partial aggregate, range-partitioned by the id order, and numbered inside each
partition; per-partition sizes (one row per partition) give the offsets. The
numbered keys are checkpointed first, because range boundaries come from a
sample and must not change between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recsmith.operators import skew
from recsmith.session import checkpointed

_POS_BITS = 33  # monotonically_increasing_id keeps the row number within a partition in its low 33 bits


def number_in_order(df: DataFrame, order: list[Column], id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Attach ``id`` = 0, 1, 2, ... following ``order`` (which must be a total order).

    Rows are range-partitioned in id order, sorted and numbered within each partition, and
    checkpointed. The offset of each partition is the number of rows before it: one small
    number per partition, read once and applied as a literal lookup, so the result is a
    plain projection over the checkpoint that callers can reuse freely.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _POS_BITS)
    )
    ranged = checkpointed(ranged)
    sizes = {r["_pid"]: r["_size"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size")).collect()}
    offsets, running = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(pid, 0)
    if running > 2**31 - 1:
        raise ValueError("more keys than 32-bit ids can number")
    lookup = F.array(*[F.lit(o).cast("bigint") for o in offsets]) if offsets else F.array(F.lit(0).cast("bigint"))
    return ranged.withColumn(id_col, (F.element_at(lookup, F.col("_pid") + 1) + F.col("_pos")).cast("int")).drop(
        "_pid", "_pos")


def frequency_ids(df: DataFrame, key: str, id_col: str = "id", keep_count: bool = False) -> DataFrame:
    """``(key, id)``: id 0 for the most frequent key, ties by key ascending (binary order).

    With ``keep_count`` the row count of each key is kept as ``n_rows``.
    """
    counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    numbered = number_in_order(counted, [F.col("_n").desc(), F.col(key).asc()], id_col)
    if keep_count:
        return numbered.select(key, id_col, F.col("_n").alias("n_rows"))
    return numbered.select(key, id_col)


def alphabetical_ids(df: DataFrame, key: str, id_col: str = "id", descending: bool = True,
                     keep_count: bool = False) -> DataFrame:
    """``(key, id)`` numbering distinct keys by binary string order (descending by default).

    With ``keep_count`` the row count of each key is kept as ``n_rows``.
    """
    counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    order = F.col(key).desc() if descending else F.col(key).asc()
    numbered = number_in_order(counted, [order], id_col)
    return numbered.select(key, id_col, "n_rows") if keep_count else numbered.select(key, id_col)


def build_dictionaries(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Long dictionary ``(kind, key, id)`` for several key columns, e.g. ``{"user": "user_key"}``."""
    parts = [
        frequency_ids(df, column, "id").select(F.lit(kind).alias("kind"), F.col(column).alias("key"), "id")
        for kind, column in kinds.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def extended_ids(known: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """``(key, id)`` of a dictionary and of the keys in ``df`` that it lacks.

    Known keys keep their ids, so a model trained with them stays usable. New keys get the
    next ids in ascending binary order; without new keys the dictionary stays as it is.
    """
    new = df.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct().join(known, "key", "left_anti")
    last = known.agg(F.max("id")).first()[0]
    following = 0 if last is None else last + 1
    numbered = number_in_order(new, [F.col("key").asc()])
    return known.select("key", "id").unionByName(numbered.select("key", (F.col("id") + F.lit(following)).cast("int").alias("id")))


def encode(df: DataFrame, dictionary: DataFrame, key: str, id_col: str, hot: DataFrame | dict | None = None) -> DataFrame:
    """Attach the dense id of ``key``; an inner join, so keys missing from the dictionary drop.

    With ``hot`` (from ``recsmith.operators.skew.hot_keys``) the rows of hot keys are salted
    over several tasks; the dictionary side is broadcast by the planner when its measured
    size is under the broadcast threshold.
    """
    dim = dictionary.select(F.col(key), F.col(id_col))
    if hot is not None:
        return skew.salted_join(df, dim, key, hot)
    return df.join(dim, on=key, how="inner")


def encode_by_frequency(df: DataFrame, key: str, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Dictionary of ``key`` by frequency and ``df`` with the ids attached, hot keys salted.

    The dictionary keeps its row counts, which also give the hot keys.
    """
    ids = frequency_ids(df, key, id_col, keep_count=True)
    return ids.select(key, id_col), encode_counted(df, ids, key, id_col)


def encode_counted(df: DataFrame, ids: DataFrame, key: str, id_col: str) -> DataFrame:
    """``encode`` with a dictionary that carries ``n_rows``: its hot keys are salted."""
    return encode(df, ids, key, id_col, skew.hot_salts(ids, key, "n_rows"))


def decode(df: DataFrame, dictionary: DataFrame, id_col: str, key: str, how: str = "left") -> DataFrame:
    """Attach the original key of a dense id."""
    return df.join(dictionary.select(F.col(id_col), F.col(key)), on=id_col, how=how)


def lookup_ids(dictionary: DataFrame, ids: list[int], id_col: str = "id") -> DataFrame:
    """Dictionary rows for a list of ids; repeats collapse, unknown ids give nothing."""
    return dictionary.where(F.col(id_col).isin(sorted(set(int(i) for i in ids)))).distinct()
