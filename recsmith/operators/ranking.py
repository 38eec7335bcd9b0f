"""Ranking quality of top-k recommendation lists against observed items.

Recommendation lists are rows ``(user, rank, item)``; truth is the table of observed
``(user, item)`` rows. Hits are found with a join on ``(user, item)`` rather than by
collecting each user's items into an array, so a user with a huge history is never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith.operators.dictionary import number_in_order
from recsmith.session import checkpointed


def truth_lists(truth: DataFrame, user: str, item: str, items_col: str = "items") -> DataFrame:
    """Per user, every observed item sorted ascending, repeats kept, and its length ``n``."""
    return truth.groupBy(user).agg(F.sort_array(F.collect_list(item)).alias(items_col)).withColumn(
        "n", F.size(items_col).cast("int"))


def ranked_lists(recs: DataFrame, user: str, item: str, items_col: str = "items") -> DataFrame:
    """Reduce ``(user, rank, item)`` rows to one ordered array of item ids per user."""
    ordered = F.sort_array(F.collect_list(F.struct("rank", item)))
    return recs.groupBy(user).agg(ordered.alias("_r")).select(user, F.col(f"_r.{item}").alias(items_col))


def _hits(recs: DataFrame, truth: DataFrame, user: str, item: str, k: int) -> DataFrame:
    """Recommendation rows within the first ``k`` with ``hit`` (item observed) and ``prec`` = hits so far / rank."""
    seen = truth.select(user, item).distinct().withColumn("_hit", F.lit(1))
    cut = recs.where(F.col("rank") <= k).select(user, "rank", item)
    marked = cut.join(seen, on=[user, item], how="left").withColumn("hit", F.coalesce("_hit", F.lit(0)))
    w = Window.partitionBy(user).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn("prec", F.sum("hit").over(w) / F.col("rank"))


def average_precision_at_k(recs: DataFrame, truth: DataFrame, user: str, item: str, k: int) -> DataFrame:
    """Per user with recommendations and truth: sum of precision at each hit in the first ``k``
    divided by ``min(truth size with repeats, k)``."""
    sizes = truth.groupBy(user).agg(F.count(F.lit(1)).alias("_n"))
    summed = _hits(recs, truth, user, item, k).groupBy(user).agg(
        F.sum(F.when(F.col("hit") == 1, F.col("prec")).otherwise(F.lit(0.0))).alias("_s"))
    return summed.join(sizes, on=user, how="inner").select(
        user, (F.col("_s") / F.least(F.col("_n"), F.lit(k)).cast("double")).alias("ap"))


def map_at_k(recs: DataFrame, truth: DataFrame, user: str, item: str, ks=(10, 500, 2000)) -> DataFrame:
    """``(k, map)``: sum of per-user AP@k over users with truth, divided by all users with recommendations."""
    sizes = truth.groupBy(user).agg(F.count(F.lit(1)).alias("_n"))
    # Precision at a rank doesn't depend on later ranks, so one ranking serves all cut-offs.
    gained = [F.sum(F.when((F.col("hit") == 1) & (F.col("rank") <= k), F.col("prec")).otherwise(F.lit(0.0))).alias(f"_s{i}")
              for i, k in enumerate(ks)]
    per_user = _hits(recs, truth, user, item, max(ks)).groupBy(user).agg(*gained).join(sizes, on=user, how="left")
    means = [F.coalesce(F.sum(F.col(f"_s{i}") / F.least("_n", F.lit(k))) / F.count(F.lit(1)), F.lit(0.0)).alias("map")
             for i, k in enumerate(ks)]
    rows = F.array(*(F.struct(F.lit(k).cast("int").alias("k"), m) for k, m in zip(ks, means)))
    return per_user.agg(rows.alias("_rows")).select(F.inline("_rows"))


def mean_average_precision(recs: DataFrame, truth: DataFrame, user: str, item: str) -> DataFrame:
    """Library-style MAP: per user, the sum of precision at each hit over the whole list divided by
    the number of distinct truth items; averaged over users with recommendations and truth."""
    distinct = truth.select(user, item).distinct()
    sizes = distinct.groupBy(user).agg(F.count(F.lit(1)).alias("_n"))
    summed = _hits(recs, distinct, user, item, k=2**31 - 1).groupBy(user).agg(
        F.sum(F.when(F.col("hit") == 1, F.col("prec")).otherwise(F.lit(0.0))).alias("_s"))
    per_user = summed.join(sizes, on=user, how="inner").select(
        (F.col("_s") / F.col("_n").cast("double")).alias("ap"))
    return per_user.agg(F.count(F.lit(1)).alias("n_users"), F.coalesce(F.avg("ap"), F.lit(0.0)).alias("map"))


def popular_unseen(scores: DataFrame, seen: DataFrame, user: str, item: str, k: int) -> DataFrame:
    """The ``k`` items with the highest ``score`` that each user of ``seen`` hasn't seen, as ``(user, rank, item)``.

    ``scores`` has one row per item; ties go to the smaller item. ``seen`` has distinct pairs. Users aren't paired
    with all items: a user's list ends at most one place further down for each seen item above its end.
    """
    placed = number_in_order(scores.select(item, "score"), [F.col("score").desc(), F.col(item).asc()], "_place").select(item, "_place")
    in_order = Window.partitionBy(user).orderBy("_place")
    known = seen.join(placed, item).select(user, "_place").withColumn("_nth", F.row_number().over(in_order))
    # Before the n-th seen item (places start at 0) lie place - n + 1 unseen ones.
    above = checkpointed(known.where(F.col("_place") - F.col("_nth") + 1 < k).select(user, "_place"))
    ends = seen.select(user).distinct().join(above.groupBy(user).agg(F.count(F.lit(1)).alias("_n")), user, "left")
    places = ends.select(user, F.explode(F.sequence(F.lit(0), F.coalesce("_n", F.lit(0)).cast("int") + F.lit(k - 1))).alias("_place"))
    lists = places.join(above, [user, "_place"], "left_anti").join(placed, "_place")
    return lists.withColumn("rank", F.row_number().over(in_order)).select(user, "rank", item)


def precision_and_ndcg(recs: DataFrame, truth: DataFrame, user: str, item: str, k: int) -> DataFrame:
    """``(n_users, precision, ndcg)`` of the first ``k`` recommendations, averaged over the users with truth.

    Precision is hits / k. The gain of a hit at a position is 1 / log2(position + 1), and its sum is divided by that
    of a list whose first places are all hits, as many as the user has distinct relevant items, ``k`` at most.
    """
    truth = truth.select(user, item).distinct()
    hits = recs.where(F.col("rank") <= k).join(truth, [user, item], "left_semi").groupBy(user).agg(
        F.count(F.lit(1)).alias("_hits"), F.sum(1 / F.log2(F.col("rank") + 1.0)).alias("_gain"))
    best = F.aggregate(F.sequence(F.lit(1), F.least("_n", F.lit(k)).cast("int")), F.lit(0.0), lambda a, p: a + 1 / F.log2(p + 1.0))
    users = truth.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).join(hits, user, "left")
    none = F.lit(0.0)
    return users.agg(F.count(F.lit(1)).alias("n_users"), F.avg(F.coalesce(F.col("_hits") / k, none)).alias("precision"),
                     F.avg(F.coalesce(F.col("_gain") / best, none)).alias("ndcg"))
