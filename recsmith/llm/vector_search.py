"""Exact nearest vectors by inner product with a Voronoi join.

Vectors get one more component that gives all of them the same length; then the largest
inner products are the smallest distances. Pivots divide the space into cells. From a short
summary of each cell (its size, its reach, its members nearest to the pivot) follows how far
a query's answers can be, and with that which cells can hold any: the query goes to those
cells only. Each cell is searched on its own and the best results are merged.

Cells with many vectors are searched in blocks of bounded size, and so are cells with many
queries, so equal vectors in any number don't gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recsmith.session import checkpointed

NEIGHBOURS = 5
#: Vectors for each pivot, and the most pivots: their summaries go to every task.
CELL_ROWS, MOST_PIVOTS = 4000, 2048
BLOCK_ROWS = 20_000
_STEP = 256
_OWN = -(1 << 62)  # below every score


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest scores of each row, ties to the smaller id; ids ascend. A row skips its own id."""
    n = scores.shape[1]
    key = scores.astype(np.int64) * n + (n - 1 - np.arange(n))
    key[own[:, None] == ids[None, :]] = _OWN
    top = np.argpartition(-key, min(k, n) - 1, axis=1)[:, :k] if n > k else np.tile(np.arange(n), (len(scores), 1))
    rows = np.repeat(np.arange(len(scores)), top.shape[1])
    top = top.ravel()
    valid = key[rows, top] != _OWN
    return rows[valid], top[valid]


def query_blocks(queries: np.ndarray) -> np.ndarray:
    """In how many blocks the queries of each cell are answered; none for a cell without queries."""
    return -(-queries // BLOCK_ROWS)


def nearest(queries: DataFrame, data: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k rows of ``data`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector``, an array of integers. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. A query doesn't find its own id.
    Repeated rows count once, rows with a null id or vector not at all, and a shorter vector is
    filled up with zeros. Products are exact for squared lengths below 2 to the power of 45.
    """
    spark = data.sparkSession
    whole = "vec_id is not null and vector is not null"
    data = data.where(whole).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).distinct()
    queries = queries.where(whole).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).distinct()
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
    n, width, longest = data.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    out = "query_id long, rank int, vec_id long, score long"
    if not n:
        return spark.createDataFrame([], out)
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 0)

    n_pivots = min(MOST_PIVOTS, 1 + n // CELL_ROWS)
    chosen = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).select("vector").toArrow()["vector"].combine_chunks()
    pivots = _matrix(chosen, width)
    lift = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))

    def distances(vectors: np.ndarray, lifted: bool) -> np.ndarray:
        """From each vector to each pivot; queries aren't lifted to the common length."""
        own = (vectors**2).sum(1)
        up = np.sqrt(np.maximum(longest - own, 0)) if lifted else np.zeros(len(vectors))
        square = (longest if lifted else own[:, None]) + longest - 2 * (vectors @ pivots.T + up[:, None] * lift)
        return np.sqrt(np.maximum(square, 0))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            far = distances(_matrix(part.column("vector"), width), True)
            cell = far.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(cell), pa.array(far[np.arange(len(cell)), cell])], ["vec_id", "vector", "cell", "far"])

    placed = checkpointed(data.mapInArrow(assign, "vec_id long, vector array<long>, cell long, far double"))
    # Of each cell: rows, reach, and the members nearest to the pivot (one more than asked for: a query may be among them).
    sizes = {r["cell"]: (r["n"], r["near"], r["reach"]) for r in placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.min("far").alias("near"), F.max("far").alias("reach")).collect()}
    order = Window.partitionBy("cell").orderBy("far", "vec_id")
    closest = placed.select("cell", "far", "vec_id").withColumn("r", F.row_number().over(order)).where(F.col("r") <= k + 1)
    inner = np.array([(r["cell"], r["far"]) for r in closest.select("cell", "far").collect()]).reshape(-1, 2)
    cells = np.array(sorted(sizes))
    n_rows, near, reach = (np.array([sizes[c][i] for c in cells]) for i in range(3))
    blocks = -(-n_rows // BLOCK_ROWS)
    slack = 1e-6 * (1 + float(np.sqrt(longest)))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _STEP):
                part = batch.slice(start, _STEP)
                far = distances(_matrix(part.column("vector"), width), False)
                bound = np.full(len(part), np.inf)
                if len(inner) > k:  # so many vectors are within these distances at least
                    bound = np.partition(far[:, inner[:, 0].astype(int)] + inner[:, 1], k, axis=1)[:, k]
                least = np.maximum(far[:, cells] - reach, near - far[:, cells])
                row, at = np.nonzero(least <= bound[:, None] + slack)
                again = blocks[at]
                row, cell = np.repeat(row, again), np.repeat(cells[at], again)
                block = np.arange(len(row)) - np.repeat(np.cumsum(again) - again, again)
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(row)).columns, pa.array(cell), pa.array(block)], ["vec_id", "vector", "cell", "block"])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(left) and len(right):
            right = right.sort_by("vec_id")
            ids, vectors = right["vec_id"].to_numpy(), _matrix(right["vector"].combine_chunks(), width)
            own, asked = left["vec_id"].to_numpy(), _matrix(left["vector"].combine_chunks(), width)
            for start in range(0, len(own), _STEP):
                scores = asked[start : start + _STEP] @ vectors.T
                rows, columns = _best(scores, ids, own[start : start + _STEP], k)
                for out, values in zip(found, (own[start + rows], ids[columns], scores[rows, columns].astype(np.int64))):
                    out.append(values)
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *x]) for name, x in zip(("query_id", "vec_id", "score"), found)})

    asked = checkpointed(queries.mapInArrow(send, "vec_id long, vector array<long>, cell long, block long"))
    # Vectors are copied only for the queries that come to their cell, and not at all where none comes.
    sent = {r["cell"]: r["n"] for r in asked.where("block = 0").groupBy("cell").agg(F.count("*").alias("n")).collect()}
    turns = query_blocks(np.array([sent.get(c, 0) for c in cells.tolist()]))

    def of_cell(values: np.ndarray) -> Column:
        return F.element_at(F.array(*map(F.lit, np.bincount(cells, values).astype(int).tolist())), (F.col("cell") + 1).cast("int"))

    asked = asked.withColumn("turn", F.pmod(F.xxhash64("vec_id"), of_cell(turns)))
    held = (placed.drop("far").withColumns({"block": F.pmod(F.xxhash64("vec_id"), of_cell(blocks)), "turns": of_cell(turns).cast("long")})
            .where("turns > 0").withColumn("turn", F.explode(F.expr("sequence(0L, turns - 1)"))).drop("turns"))
    keys = ["cell", "block", "turn"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """Vectors in steps of 1/256, as integers, without those that lack a component or aren't finite.

    ``columns`` are kept beside ``vec_id``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", *columns, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector, among all."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)
