"""Blocked top-k against a brute-force ranking, with ties, zero vectors and exclusions."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd

from recsmith.operators import factors, topk


def brute_top_k(queries, candidates, k, exclude=frozenset(), cosine=False):
    out = {}
    for q, qv in queries.items():
        scored = []
        for c, cv in candidates.items():
            if (q, c) in exclude:
                continue
            s = sum(a * b for a, b in zip(qv, cv))
            if cosine:
                s = s / ((sum(a * a for a in qv) ** 0.5) * (sum(b * b for b in cv) ** 0.5))
            scored.append((-s, c))
        scored.sort()
        out[q] = [(c, -s) for s, c in scored[:k]]
    return out


def _frame(spark, vectors, name):
    return spark.createDataFrame([(i, v) for i, v in vectors.items()], f"{name} bigint, features array<float>")


def _collect(df, q, c):
    got = {}
    for r in df.orderBy(q, "rank").collect():
        got.setdefault(r[q], []).append((r[c], r["score"] if "score" in df.columns else r["cosine"]))
    return got


def _close(got, expected):
    assert got.keys() == expected.keys()
    for q in expected:
        assert [c for c, _ in got[q]] == [c for c, _ in expected[q]], q
        assert all(abs(a - b) < 1e-9 for (_, a), (_, b) in zip(got[q], expected[q]))


def test_matches_brute_force_with_ties_and_small_blocks(spark):
    rng = random.Random(7)
    users = {u: [float(rng.choice([-1, 0, 1, 2])) for _ in range(4)] for u in range(60)}
    users[999] = [0.0, 0.0, 0.0, 0.0]
    items = {i: [float(rng.choice([-1, 0, 1])) for _ in range(4)] for i in range(1, 80)}
    exclude = {(u, i) for u in users for i in items if (u * 7 + i) % 5 == 0}
    excl_df = spark.createDataFrame(sorted(exclude), "user_id bigint, movie_id bigint")
    got = topk.top_k(_frame(spark, users, "user_id"), _frame(spark, items, "movie_id"), 5,
                     query_id="user_id", candidate_id="movie_id", exclude=excl_df, block_rows=16)
    _close(_collect(got, "user_id", "movie_id"), brute_top_k(users, items, 5, exclude))


def test_fewer_candidates_than_k(spark):
    users = {1: [1.0, 2.0]}
    items = {5: [1.0, 0.0], 3: [1.0, 0.0]}
    got = topk.top_k(_frame(spark, users, "u"), _frame(spark, items, "i"), 10, query_id="u", candidate_id="i")
    assert [(r.rank, r.i) for r in got.orderBy("rank").collect()] == [(1, 3), (2, 5)]


def test_similar_items_excludes_self_and_zero_vectors(spark):
    items = {1: [1.0, 0.0], 2: [2.0, 0.0], 3: [0.0, 1.0], 4: [-1.0, 0.0], 5: [0.0, 0.0]}
    df = _frame(spark, items, "movie_id")
    sims = factors.similar_items(df.where("movie_id = 1"), df, 10, "movie_id").orderBy("rank").collect()
    assert [(r.similar_id, r.cosine) for r in sims] == [(2, 1.0), (3, 0.0), (4, -1.0)]
    zero = factors.similar_items(df.where("movie_id = 5"), df, 10, "movie_id").collect()
    assert zero == []


def test_cosine_top_k_matches_brute_force(spark):
    rng = random.Random(11)
    items = {i: [rng.uniform(-1, 1) for _ in range(6)] for i in range(1, 120)}
    df = spark.createDataFrame([(i, v) for i, v in items.items()], "movie_id bigint, features array<double>")
    got = factors.similar_items(df, df, 4, "movie_id")
    exclude = {(i, i) for i in items}
    expected = brute_top_k(items, items, 4, exclude, cosine=True)
    _close(_collect(got, "movie_id", "similar_id"), expected)


def test_a_cell_needs_little_memory_and_equals_a_full_ranking():
    rng = np.random.default_rng(3)
    users, items = rng.integers(-3, 4, (1024, 6)).astype(float), rng.normal(size=(20_000, 6))
    users[5], items[100:200] = 0.0, items[7]
    left = pd.DataFrame({"kind": 0, "id": np.arange(1024), "vec": list(users), "other": None})
    hidden = pd.DataFrame({"kind": 1, "id": 5, "vec": None, "other": np.arange(0, 40, 2)})
    right = pd.DataFrame({"id": np.arange(20_000), "vec": list(items)})
    tracemalloc.start()
    found = topk._cell_top_k(10, False)(pd.concat([left, hidden]), right)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6  # all scores of the cell would take 160 MB
    lists = {q: rows["c"].tolist() for q, rows in found.groupby("q")}
    assert lists[5] == list(range(1, 21, 2)) and len(lists) == 1024
    for q in range(0, 1024, 50):
        scores = np.zeros(20_000)
        for f in range(6):
            scores += users[q, f] * items[:, f]
        assert lists[q] == np.argsort(-scores, kind="stable")[:10].tolist()


def test_a_tile_fits_into_the_cache_of_one_core():
    assert topk._TILE_QUERIES * topk._TILE_CANDIDATES * np.dtype(np.float32).itemsize <= 2 * 2**20
