"""Hard negatives from a tree of split points that keeps distance ranges.

Vectors get one more component that gives all of them the same length; then an inner product
within a window is a distance within a ring around the query. A node of the tree has several split
points, and each vector below it belongs to the nearest. For every two split points the node keeps
the range of distances from the one to all vectors of the other. A query's ring has to meet these
ranges from every split point, or else the whole subtree is left out. What remains are leaves,
which are searched exactly.

The split points come from a bounded sample, the ranges from all vectors. Leaves are searched in
blocks of bounded size, for so many queries at a time as reach them, so that equal vectors or
queries in any number don't gather in one task. A leaf that no query reaches is not sent at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith.llm.tables import stored

POSITIVES, NEGATIVES = 5, 5
#: Split points of a node, vectors for each leaf, and the most leaves: the tree goes to every task.
SPLITS, LEAF_ROWS, MOST_LEAVES = 8, 4000, 4096
#: Sampled vectors for each leaf.
SAMPLE_ROWS = 16
#: Vectors in a block, and queries that meet it at a time.
BLOCK_ROWS, QUERY_ROWS = 20_000, 50_000
_STEP = 128
_FAR = 1 << 62


@dataclass
class Node:
    """Split points as rows; ``children`` are places of nodes, or leaves as -1, -2, ..."""

    points: np.ndarray
    children: list[int]
    low: np.ndarray = field(init=False)
    high: np.ndarray = field(init=False)

    def __post_init__(self):
        n = len(self.points)
        self.low, self.high = np.full((n, n), np.inf), np.full((n, n), -np.inf)


def spread_points(rows: np.ndarray, n: int) -> np.ndarray:
    """Up to n different rows that lie far apart: the first, then always the one farthest from those chosen."""
    chosen = [0]
    far = ((rows - rows[0]) ** 2).sum(1)
    while len(chosen) < n and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((rows - rows[chosen[-1]]) ** 2).sum(1))
    return rows[chosen]


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    square = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * (rows @ points.T)
    return np.sqrt(np.maximum(square, 0))


class Tree:
    """Nodes of split points for vectors of up to ``width`` components with squared lengths up to ``longest``."""

    def __init__(self, sample: pa.Array, width: int, longest: float):
        self.width, self.longest = width, longest
        self.nodes: list[Node] = []
        self.leaves = 0
        if len(sample):
            self._grow(self.lifted(sample), SAMPLE_ROWS)
        self.leaves = max(self.leaves, 1)

    def lifted(self, vectors: pa.Array) -> np.ndarray:
        """Vectors with the component that makes them all equally long."""
        rows = _matrix(vectors, self.width)
        return np.column_stack([rows, np.sqrt(np.maximum(self.longest - (rows**2).sum(1), 0))])

    def _grow(self, rows: np.ndarray, leaf_sample: int) -> int:
        points = spread_points(rows[: 3 * SPLITS], SPLITS) if len(rows) > leaf_sample else rows[:1]
        if len(points) == 1:
            self.leaves += 1
            return -self.leaves
        place = len(self.nodes)
        self.nodes.append(Node(points, []))
        nearest = distances(rows, points).argmin(1)
        self.nodes[place].children = [self._grow(rows[nearest == i], leaf_sample) for i in range(len(points))]
        return place

    def descend(self, rows: np.ndarray, seen: Callable | None = None) -> np.ndarray:
        """Leaf of each row. ``seen`` gets each node's place with the distances to its split points and the nearest."""
        leaf = np.zeros(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))] if self.nodes else []
        while waiting:
            place, at = waiting.pop()
            node = self.nodes[place]
            far = distances(rows[at], node.points)
            nearest = far.argmin(1)
            if seen:
                seen(place, far, nearest)
            for i, child in enumerate(node.children):
                if len(own := at[nearest == i]):
                    if child < 0:
                        leaf[own] = -child - 1
                    else:
                        waiting.append((child, own))
        return leaf

    def reached(self, queries: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``queries`` and leaves that can hold vectors at a distance from ``inner`` to ``outer``."""
        if not self.nodes:
            return np.arange(len(queries)), np.zeros(len(queries), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            place, at = waiting.pop()
            node = self.nodes[place]
            far = distances(queries[at], node.points)
            least = np.maximum(far - outer[at, None], inner[at, None] - far)
            most = far + outer[at, None]
            for i, child in enumerate(node.children):
                own = at[((node.low[:, i] <= most) & (node.high[:, i] >= least)).all(1)]
                if not len(own):
                    continue
                if child < 0:
                    found.append((own, np.full(len(own), -child - 1)))
                else:
                    waiting.append((child, own))
        rows, leaves = zip(*found) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
        return np.concatenate(rows), np.concatenate(leaves)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros, and longer ones are cut."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), sizes)
    place = np.arange(len(values)) - (np.cumsum(sizes) - sizes)[row]
    out, fits = np.zeros((len(vectors), width)), place < width
    out[row[fits], place[fits]] = values[fits]
    return out


class VectorIndex:
    """Labelled integer vectors (``vec_id``, ``label``, ``vector``) below a tree of split points.

    All rows are indexed; the split points are chosen from a sample of ``SAMPLE_ROWS`` for each leaf.
    """

    def __init__(self, data: DataFrame, leaf_rows: int = LEAF_ROWS, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS):
        square = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
        n, width, longest = data.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
        self.block_rows, self.query_rows = block_rows, query_rows
        rows = SAMPLE_ROWS * min(MOST_LEAVES, 1 + n // leaf_rows)
        chosen = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("vector").toArrow()["vector"].combine_chunks()
        self.tree = tree = Tree(chosen, width or 0, float(longest or 0))

        def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in batches:
                yield part.append_column("leaf", pa.array(tree.descend(tree.lifted(part.column("vector")))))

        self.placed = stored(data.select("vec_id", "label", "vector").mapInArrow(
            place, "vec_id long, label long, vector array<long>, leaf long"))
        self._measure()
        self.sizes = np.zeros(tree.leaves, np.int64)
        for row in self.placed.groupBy("leaf").count().collect():
            self.sizes[row["leaf"]] = row["count"]

    def _measure(self) -> None:
        """Fill in the distance ranges of all nodes."""
        tree, size = self.tree, SPLITS * SPLITS

        def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            low, high = np.full(len(tree.nodes) * size, np.inf), np.full(len(tree.nodes) * size, -np.inf)

            def seen(place: int, far: np.ndarray, nearest: np.ndarray) -> None:
                for i in np.unique(nearest):
                    cell = place * size + np.arange(far.shape[1]) * SPLITS + i
                    own = far[nearest == i]
                    low[cell], high[cell] = np.minimum(low[cell], own.min(0)), np.maximum(high[cell], own.max(0))

            for part in batches:
                tree.descend(tree.lifted(part.column("vector")), seen)
            at = np.flatnonzero(high >= 0)
            yield pa.RecordBatch.from_pydict({"cell": at, "low": low[at], "high": high[at]})

        ranges = self.placed.select("vector").mapInArrow(measure, "cell long, low double, high double")
        for row in ranges.groupBy("cell").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
            node, cell = tree.nodes[row["cell"] // size], row["cell"] % size
            node.low[cell // SPLITS, cell % SPLITS], node.high[cell // SPLITS, cell % SPLITS] = row["low"], row["high"]

    def best(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The k rows with the highest inner product in each window of each query, of the same or of other labels.

        ``queries`` has ``vec_id`` (distinct), ``label``, ``vector``, and ``low`` and ``high``: arrays with the
        bounds of its windows, both included. Returns ``query_id``, ``window`` (from 0), ``vec_id`` and ``score``;
        ties go to the smaller ``vec_id``, and a query doesn't find itself.
        """
        own = self._search(self._sent(queries, nearest_only=True), k, same_label)
        # Each window now starts at its k-th best score of the nearest leaf, which leaves out most other leaves.
        full = stored(own).groupBy("query_id", "window").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
        full = full.groupBy("query_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "least"))).alias("least"))
        raised = F.transform("low", lambda x, i: F.coalesce(F.element_at("least", i.cast("long")), x))
        queries = queries.join(full.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn("low", raised).drop("least")
        found = self._search(self._sent(queries, nearest_only=False), k, same_label)
        order = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")

    def _sent(self, queries: DataFrame, nearest_only: bool) -> DataFrame:
        """Queries with the leaves to search: the nearest one, or all that can hold a row in a window."""
        tree, slack = self.tree, 1e-6 * (1 + self.tree.longest)

        def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _STEP * 8):
                    part = batch.slice(start, _STEP * 8)
                    asked = np.column_stack([_matrix(part.column("vector"), tree.width), np.zeros(len(part))])
                    if nearest_only:
                        row, leaf = np.arange(len(part)), tree.descend(asked)
                    else:
                        windows = np.diff(part.column("low").offsets.to_numpy())
                        row = np.repeat(np.arange(len(part)), windows)
                        square = ((asked**2).sum(1) + tree.longest)[row]
                        low, high = (part.column(c).flatten().to_numpy().astype(float) for c in ("low", "high"))
                        inner = np.sqrt(np.maximum(square - 2 * high - slack, 0))
                        outer = np.sqrt(np.maximum(square - 2 * low + slack, 0))
                        some = low <= high
                        at, leaf = tree.reached(asked[row[some]], inner[some], outer[some])
                        row, leaf = np.unique(np.column_stack([row[some][at], leaf]), axis=0).T
                    yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(leaf)], [*names, "leaf"])

        names = ["vec_id", "label", "vector", "low", "high"]
        kind = "vec_id long, label long, vector array<long>, low array<long>, high array<long>, leaf long"
        return stored(queries.select(*names).mapInArrow(send, kind))

    def _search(self, sent: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Search each leaf for the queries sent to it. Every block of the leaf meets every group of these queries."""
        width = self.tree.width
        asked = np.zeros(self.tree.leaves, np.int64)
        for row in sent.groupBy("leaf").count().collect():
            asked[row["leaf"]] = row["count"]
        blocks, turns = -(-self.sizes // self.block_rows), -(-asked // self.query_rows)

        def at_leaf(numbers: np.ndarray):
            listed = F.split(F.lit(",".join(map(str, numbers.tolist()))), ",").cast("array<long>")
            return F.element_at(listed, (F.col("leaf") + 1).cast("int"))

        def dealt(rows: DataFrame, own: str, n_own: np.ndarray, other: str, n_other: np.ndarray) -> DataFrame:
            """Each row in one of its own groups, copied for each group of the other side."""
            rows = rows.withColumn("met", at_leaf(n_other)).where("met > 0").withColumn(own, F.pmod(F.xxhash64("vec_id"), at_leaf(n_own)))
            return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col("met") - 1))).drop("met")

        def search(left: pa.Table, right: pa.Table) -> pa.Table:
            found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
            if len(left) and len(right):
                right = right.sort_by("vec_id")
                ids, labels = (right[c].to_numpy() for c in ("vec_id", "label"))
                vectors = _matrix(right["vector"].combine_chunks(), width)
                for start in range(0, len(left), _STEP):
                    part = left.slice(start, _STEP).combine_chunks()
                    query, label = part["vec_id"].to_numpy(), part["label"].to_numpy()
                    scores = (_matrix(part["vector"].combine_chunks(), width) @ vectors.T).astype(np.int64)
                    allowed = ((label[:, None] == labels) == same_label) & (query[:, None] != ids)
                    low, high = part["low"].combine_chunks(), part["high"].combine_chunks()
                    windows = np.diff(low.offsets.to_numpy())
                    first = np.cumsum(windows) - windows
                    low, high = low.flatten().to_numpy(), high.flatten().to_numpy()
                    for w in range(windows.max(initial=0)):
                        rows = np.flatnonzero(windows > w)
                        some = scores[rows]
                        fits = allowed[rows] & (some >= low[first[rows] + w, None]) & (some <= high[first[rows] + w, None])
                        # One number for score and id: ids ascend, so the earlier of equal scores is larger.
                        key = np.where(fits, some * len(ids) + (len(ids) - 1 - np.arange(len(ids))), -_FAR)
                        top = np.argpartition(key, -k, axis=1)[:, -k:] if len(ids) > k else np.tile(np.arange(len(ids)), (len(rows), 1))
                        row = np.repeat(np.arange(len(rows)), top.shape[1])
                        top = top.ravel()
                        hit = key[row, top] > -_FAR
                        row, top = row[hit], top[hit]
                        for out, values in zip(found, (query[rows[row]], np.full(len(row), w), ids[top], some[row, top])):
                            out.append(values)
            return pa.table({n: np.concatenate(x) for n, x in zip(("query_id", "window", "vec_id", "score"), found)})

        keys = ["leaf", "block", "turn"]
        queries, data = dealt(sent, "turn", turns, "block", blocks), dealt(self.placed, "block", blocks, "turn", turns)
        return queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(
            search, "query_id long, window long, vec_id long, score long")


def hard_negatives(data: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = 80, most_percent: int = 100, **sizes: int) -> DataFrame:
    """Rows of another label that are nearly as close to an anchor as its positives are.

    Both tables have ``vec_id``, ``label`` and ``vector``, an array of integers. An anchor's positives are the other
    rows of its label with the highest inner products. For each of them, negatives are the rows of other labels whose
    product is between ``least_percent`` and ``most_percent`` of the positive's, the highest first. Ties go to the
    smaller ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null in any of the three columns take no part, and an empty table gives no rows. Of rows with the same
    id one counts, that with the smallest label and vector; a shorter vector is filled up with zeros. ``sizes`` are those of ``VectorIndex``. Products are exact for
    squared lengths below 2 to the power of 45.
    """
    def whole(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
        return rows.dropna().groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    index = VectorIndex(whole(data), **sizes)
    anchors = stored(whole(anchors))
    every = anchors.withColumns({"low": F.array(F.lit(-_FAR)), "high": F.array(F.lit(_FAR))})
    found = stored(index.best(every, positives, True).select("query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # The windows of an anchor in a fixed order, and the positive that each belongs to.
    windows = found.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("positive_score", "positive_id"))).alias("windows"))
    positive = windows.select("query_id", F.posexplode("windows").alias("window", "positive")).select("query_id", "window", "positive.*")
    asked = anchors.join(windows.withColumnRenamed("query_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "vector",
        F.transform("windows", lambda w: F.ceil(w["positive_score"] * least_percent / 100)).alias("low"),
        F.transform("windows", lambda w: F.floor(w["positive_score"] * most_percent / 100)).alias("high"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return index.best(asked, negatives, False).join(positive, ["query_id", "window"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    ).withColumn("rank", F.row_number().over(order)).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
