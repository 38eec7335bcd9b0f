"""Scoring with saved latent-factor tables: predictions, recommendations, similar items.

A factor table has one row per id with a ``features`` array; a score is the dot
product of a user and an item vector in double precision, never clipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.functions.columns import dot, is_zero_vector
from recsmith.operators import topk


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame, user: str, item: str,
                prediction: str = "prediction", cold_start: str = "drop") -> DataFrame:
    """Attach ``prediction`` = dot(user vector, item vector) to each pair.

    ``cold_start="drop"`` removes pairs whose user or item has no factors (inner joins);
    ``"nan"`` keeps them with a NaN prediction (left joins). The factor tables are joined on
    their key; the planner broadcasts them when small and splits hot keys otherwise.
    """
    how = "inner" if cold_start == "drop" else "left"
    uf = user_factors.select(F.col(user), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col(item), F.col("features").alias("_if"))
    joined = pairs.join(uf, on=user, how=how).join(itf, on=item, how=how)
    score = dot("_uf", "_if")
    if cold_start != "drop":
        score = F.when(F.col("_uf").isNull() | F.col("_if").isNull(), F.lit(float("nan"))).otherwise(score)
    return joined.withColumn(prediction, score).drop("_uf", "_if")


def factor_summary(factors: DataFrame, side: str) -> DataFrame:
    """``side, n_rows, min_rank, max_rank, n_zero`` of one factor table."""
    return factors.agg(
        F.lit(side).alias("side"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.size("features")).cast("int").alias("min_rank"),
        F.max(F.size("features")).cast("int").alias("max_rank"),
        F.count_if(is_zero_vector("features")).alias("n_zero"),
    )


def recommend(queries: DataFrame, candidates: DataFrame, k: int, query_id: str, candidate_id: str,
              exclude: DataFrame | None = None) -> DataFrame:
    """Top ``k`` candidates per query by dot product: ``(query_id, rank, candidate_id, score)``."""
    return topk.top_k(queries, candidates, k, query_id=query_id, candidate_id=candidate_id, exclude=exclude)


def non_zero(factors: DataFrame) -> DataFrame:
    return factors.where(~is_zero_vector("features"))


def similar_items(queries: DataFrame, items: DataFrame, k: int, item_id: str,
                  similar_id: str = "similar_id") -> DataFrame:
    """For each query item, the ``k`` most similar other items by cosine of their factors.

    Items with an all-zero vector have no cosine and are skipped on both sides; the query
    item itself is excluded by id.
    """
    q = non_zero(queries)
    c = non_zero(items)
    self_pairs = q.select(F.col(item_id), F.col(item_id).alias("_self"))
    ranked = topk.top_k(q, c.withColumnRenamed(item_id, "_cand"), k, query_id=item_id, candidate_id="_cand",
                        exclude=self_pairs.withColumnRenamed("_self", "_cand"), metric="cosine",
                        out_candidate=similar_id, out_score="cosine")
    return ranked
