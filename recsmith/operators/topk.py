"""Exact top-k by dot product or cosine between two factor tables, in blocks.

Ranking every candidate for every query is a dense matrix product. Writing each
(query, candidate) pair as a row would grow as |queries| x |candidates|, so the
work is blocked instead, the way Spark's own ALS recommends for all users:

* queries are hashed into ``q_blocks`` and candidates into ``c_blocks``;
* every query row is sent to each candidate block and every candidate row to each
  query block, so each (query block, candidate block) cell meets exactly once in a
  ``cogroup``;
* inside a cell, small tiles of the matrix product are compared with each query's
  ``k``-th best score so far, and only pairs that may reach it are scored exactly.
  Candidates come longest vector first, so a query is done once no later vector is
  long enough to reach its list;
* a final ``row_number() <= k`` per query (a window Spark limits on both sides of
  the shuffle) merges the cells.

A cell holds about ``block_rows`` queries and candidates at most, whatever the scale,
and a tile is much smaller than a cell. Large blocks mean few copies of the tables and
few lists to merge. Pairs to leave out (for example movies a user has already rated)
are routed to their single cell and masked there, so exclusion is exact without
over-fetching.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, LongType, StructField, StructType

from recsmith.session import default_parallelism

_CELL_OUT = StructType([
    StructField("q", LongType(), False),
    StructField("c", LongType(), False),
    StructField("score", DoubleType(), False),
])
#: Queries and candidates of one tile, which should fit into the cache of one core: tasks that run side by side
#: share the memory bus. The first tile only sets the marks to beat, so it is narrow.
_TILE_QUERIES, _FIRST_TILE, _TILE_CANDIDATES = 256, 512, 2048


def _block(col: str, n: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _scores(queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Dot product of each (row, column) pair, summed factor by factor.

    A matrix product may round equal vectors differently, which would break ties.
    """
    total = np.zeros(len(rows))
    for f in range(queries.shape[1]):
        total += queries[rows, f] * candidates[cols, f]
    return total


def _best(rows: np.ndarray, cols: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` best pairs of each row, in order of row and rank; ties go to the smaller id."""
    order = np.lexsort((ids[cols], -scores, rows))
    rows = rows[order]
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return order


def _tiled_top_k(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int, cosine: bool,
                 masked: tuple[np.ndarray, np.ndarray]):
    """``(rows, columns, scores)`` of the ``k`` best candidates of each query, without the ``masked`` pairs.

    Tiles are single-precision products of scaled vectors. ``slack`` is more than their rounding can amount to,
    so no pair of the result is missed.
    """
    q_norm, c_norm = (np.sqrt((m * m).sum(axis=1)) for m in (queries, candidates))
    lengths = np.ones(len(candidates)) if cosine else c_norm / (c_norm.max() or 1.0)
    scale = q_norm if cosine else q_norm * (c_norm.max() or 1.0)
    by_length = np.lexsort((ids, -lengths))
    place = np.empty(len(ids), np.int64)
    place[by_length] = np.arange(len(ids))
    candidates, ids, c_norm, lengths = candidates[by_length], ids[by_length], c_norm[by_length], lengths[by_length]
    small_c = (candidates * (lengths / np.where(c_norm > 0, c_norm, 1.0))[:, None]).astype(np.float32).T.copy()
    small_q = (queries / np.where(q_norm > 0, q_norm, 1.0)[:, None]).astype(np.float32)
    slack = (queries.shape[1] + 8) * 2.0**-22
    mask_rows, mask_cols = masked[0], place[masked[1]]
    order = np.lexsort((mask_cols, mask_rows))
    mask_rows, mask_cols = mask_rows[order], mask_cols[order]
    starts = [0, *range(_FIRST_TILE, len(ids), _TILE_CANDIDATES)]
    room = np.empty(_TILE_QUERIES * _TILE_CANDIDATES, np.float32)  # memory of all tiles
    found = []
    for top in range(0, len(queries), _TILE_QUERIES):
        active = np.arange(top, min(top + _TILE_QUERIES, len(queries)))
        bar = np.full(len(active), -np.inf)  # scaled k-th best score so far, by row of this tile
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        own = slice(*np.searchsorted(mask_rows, [top, top + _TILE_QUERIES]))
        own_rows, own_cols = mask_rows[own], mask_cols[own]
        by_col = np.argsort(own_cols, kind="stable")
        own_rows, own_cols = own_rows[by_col] - top, own_cols[by_col]
        for start, stop in zip(starts, [*starts[1:], len(ids)]):
            active = active[lengths[start] * (1 + slack) + slack >= bar[active - top]]
            if not len(active):
                break
            tile = np.matmul(small_q[active], small_c[:, start:stop], out=room[:len(active) * (stop - start)].reshape(len(active), -1))
            hidden = slice(*np.searchsorted(own_cols, [start, stop]))
            if hidden.start < hidden.stop:
                at = np.full(_TILE_QUERIES, -1)
                at[active - top] = np.arange(len(active))
                rows = at[own_rows[hidden]]
                tile[rows[rows >= 0], own_cols[hidden][rows >= 0] - start] = -np.inf
            marks = bar[active - top]
            if stop - start > k and np.isneginf(marks).any():
                marks = np.maximum(marks, np.partition(tile, -k, axis=1)[:, -k])
            marks = np.maximum(marks - slack, -2.0).astype(np.float32)
            reached = np.flatnonzero(tile.max(axis=1) >= marks)
            if not len(reached):
                continue
            near = np.flatnonzero(tile[reached] >= marks[reached, None])
            rows, cols = active[reached[near // (stop - start)]], near % (stop - start) + start
            scores = _scores(queries, candidates, rows, cols)
            if cosine:
                scores = np.clip(scores / (q_norm[rows] * c_norm[cols]), -1.0, 1.0)
            new = (rows, cols, scores + 0.0)  # turn -0.0 into 0.0
            merged = [np.concatenate(pair) for pair in zip(best, new)]
            kept = _best(*merged, ids, k)
            best = tuple(part[kept] for part in merged)
            last = np.flatnonzero(np.arange(len(kept)) - np.searchsorted(best[0], best[0]) == k - 1)
            full = best[0][last]
            bar[full - top] = best[2][last] / (1.0 if cosine else np.where(scale[full] > 0, scale[full], 1.0))
        found.append(best)
    rows, cols, scores = (np.concatenate(parts) for parts in zip(*found))
    return rows, by_length[cols], scores


def _cell_top_k(k: int, cosine: bool):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        queries = left[left["kind"] == 0]
        if queries.empty or right.empty:
            return pd.DataFrame({"q": pd.Series([], dtype="int64"), "c": pd.Series([], dtype="int64"),
                                 "score": pd.Series([], dtype="float64")})
        right = right.sort_values("id", kind="stable")
        c_ids, q_ids = (side["id"].to_numpy(dtype=np.int64) for side in (right, queries))
        cand, qmat = _matrix(right["vec"]), _matrix(queries["vec"])
        excluded = left[left["kind"] == 1]
        rows = pd.Index(q_ids).get_indexer(excluded["id"].to_numpy(dtype=np.int64))
        cols = pd.Index(c_ids).get_indexer(excluded["other"].to_numpy(dtype=np.int64))
        known = (rows >= 0) & (cols >= 0)
        rows, cols = rows[known].astype(np.int64), cols[known].astype(np.int64)
        outs = []
        zero = ~qmat.any(axis=1)
        for chosen in (zero, ~zero):
            if not chosen.any():
                continue
            own, new = chosen[rows], np.cumsum(chosen) - 1
            own_rows, own_cols, n = new[rows[own]], cols[own], len(c_ids)
            if chosen is zero:  # all scores are equal, so the list is among the first ids
                n = min(n, k + int(np.bincount(own_rows, minlength=1).max()))
                own_rows, own_cols = own_rows[own_cols < n], own_cols[own_cols < n]
            r, c, s = _tiled_top_k(qmat[chosen], cand[:n], c_ids[:n], k, cosine, (own_rows, own_cols))
            outs.append(pd.DataFrame({"q": q_ids[chosen][r], "c": c_ids[c], "score": s}))
        found = pd.concat(outs)
        return found[np.isfinite(found["score"])]

    return run


def _vectors(df: DataFrame, key: str, vec: str) -> DataFrame:
    """``(id, vec)``; single-precision vectors stay so until they are scored, which halves what is shuffled."""
    single = df.schema[vec].dataType == ArrayType(FloatType(), True)
    return df.select(F.col(key).cast("long").alias("id"), F.col(vec).cast(ArrayType(FloatType() if single else DoubleType())).alias("vec"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int, *, query_id: str, candidate_id: str,
          query_vec: str = "features", candidate_vec: str = "features", exclude: DataFrame | None = None,
          metric: str = "dot", block_rows: int = 131_072, out_query: str | None = None,
          out_candidate: str | None = None, out_score: str = "score") -> DataFrame:
    """For each query row, its ``k`` best candidates: ``(query id, rank, candidate id, score)``.

    ``metric`` is ``"dot"`` or ``"cosine"`` (dot / (|a| |b|); rows with a zero vector must be
    filtered out beforehand). Scores are double precision; ties go to the smaller candidate id.
    ``exclude`` holds ``(query_id, candidate_id)`` pairs that must not be returned.
    Ids must be integers.
    """
    spark = queries.sparkSession
    out_query = out_query or query_id
    out_candidate = out_candidate or candidate_id
    q, c = _vectors(queries, query_id, query_vec), _vectors(candidates, candidate_id, candidate_vec)
    n_q, n_c = q.count(), c.count()
    if n_q == 0 or n_c == 0:
        empty = spark.createDataFrame([], f"{out_query} bigint, rank int, {out_candidate} bigint, {out_score} double")
        return empty
    parallel = default_parallelism(spark)
    q_blocks = max(math.ceil(n_q / block_rows), min(2 * parallel, math.ceil(n_q / 1024)))
    c_blocks = max(1, math.ceil(n_c / block_rows))
    tasks = min(3 * q_blocks * c_blocks, 10_000)  # more than cells, so that few cells share a task

    left = (q.withColumn("qb", _block("id", q_blocks))
            .withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))))
            .select("qb", "cb", F.lit(0).alias("kind"), "id", "vec", F.lit(None).cast("long").alias("other")))
    if exclude is not None:
        pairs = exclude.select(F.col(query_id).cast("long").alias("id"), F.col(candidate_id).cast("long").alias("other"))
        left = left.unionByName(pairs.select(
            _block("id", q_blocks).alias("qb"), _block("other", c_blocks).alias("cb"), F.lit(1).alias("kind"),
            "id", F.lit(None).cast(q.schema["vec"].dataType).alias("vec"), "other"))
    right = (c.withColumn("cb", _block("id", c_blocks))
             .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
             .select("qb", "cb", "id", "vec"))

    left, right = (side.repartition(tasks, "qb", "cb") for side in (left, right))
    cells = left.groupBy("qb", "cb").cogroup(right.groupBy("qb", "cb")).applyInPandas(
        _cell_top_k(k, metric == "cosine"), schema=_CELL_OUT)
    w = Window.partitionBy("q").orderBy(F.col("score").desc(), F.col("c").asc())
    ranked = cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("q").alias(out_query), F.col("rank").cast("int").alias("rank"),
                         F.col("c").alias(out_candidate), F.col("score").alias(out_score))
