"""Hard negatives against a comparison of all vectors."""

import numpy as np
import pytest

from recsmith.llm.hard_negatives import VectorIndex, hard_negatives

SCHEMA = "vec_id long, label long, vector array<long>"


def made_up_vectors(n: int, seed: int = 3) -> list[tuple]:
    """Clusters of vectors, a third of them equal, with some labels wrong and ties in the scores."""
    random = np.random.default_rng(seed)
    centres = random.integers(-60, 60, (6, 8))
    label = random.integers(0, 6, n)
    vectors = centres[label] + random.integers(-9, 9, (n, 8))
    vectors[random.random(n) < 0.33] = centres[0]
    label = np.where(random.random(n) < 0.2, (label + 1) % 6, label)
    return [(i, int(x), v.tolist()) for i, (x, v) in enumerate(zip(label, vectors))]


def expected(rows: list[tuple], anchors: list[tuple], k: int = 5) -> set[tuple]:
    found = set()
    for a, label, vector in anchors:
        scored = sorted((-int(np.dot(vector, v)), i, x) for i, x, v in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:k]:
            fitting = [(i, -t) for t, i, x in scored if x != label and 80 * -s <= 100 * -t <= 100 * -s][:k]
            found |= {(a, p, rank, i, -s, t) for rank, (i, t) in enumerate(fitting, 1)}
    return found


@pytest.mark.parametrize("sizes", [{}, {"leaf_rows": 20, "block_rows": 60, "query_rows": 7}])
def test_negatives_equal_a_comparison_of_all_vectors(spark, sizes):
    rows = made_up_vectors(900)
    data = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(data, data.where("vec_id % 10 = 0"), **sizes).collect()
    assert len(found) == len(set(found)) > 100
    assert {tuple(r) for r in found} == expected(rows, rows[::10])


def test_subtrees_are_left_out(spark):
    """Narrow windows reach few of the leaves, and each vector lies in the ranges of its leaf."""
    rows = made_up_vectors(3000)
    index = VectorIndex(spark.createDataFrame(rows, SCHEMA), leaf_rows=20)
    assert index.tree.leaves > 50 and index.sizes.sum() == len(rows)
    vectors = np.array([v for _, _, v in rows], float)
    queries = np.column_stack([vectors[:100], np.zeros(100)])
    best = (vectors[:100] @ vectors.T).max(1)
    square = (queries**2).sum(1) + index.tree.longest
    row, leaf = index.tree.reached(queries, np.sqrt(np.maximum(square - 2 * best - 1, 0)), np.sqrt(square - 2 * best + 1))
    assert len(row) < 0.5 * 100 * index.tree.leaves
    leaf_of = {r["vec_id"]: r["leaf"] for r in index.placed.collect()}
    nearest = (vectors[:100] @ vectors.T).argmax(1)
    assert {(q, leaf_of[int(i)]) for q, i in enumerate(nearest)} <= set(zip(row.tolist(), leaf.tolist()))


def test_odd_rows(spark):
    rows = [(1, 0, [3, 4]), (1, 0, [3, 4]), (2, 0, [3]), (3, 1, [3, 3]), (4, None, [9, 9]), (5, 1, None), (None, 1, [1, 1]), (6, 1, [-3, -4])]
    data = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", score string")
    found = {tuple(r) for r in hard_negatives(data, data).collect()}
    assert found == expected([(1, 0, [3, 4]), (2, 0, [3, 0]), (3, 1, [3, 3]), (6, 1, [-3, -4])],
                             [(1, 0, [3, 4]), (2, 0, [3, 0]), (3, 1, [3, 3]), (6, 1, [-3, -4])])
    assert hard_negatives(data.limit(0), data).count() == hard_negatives(data, data.limit(0)).count() == 0
