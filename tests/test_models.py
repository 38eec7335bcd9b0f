"""Model jobs: stated laws on the fitted models, and warm-start sweeps against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from recsmith.plans import demand


def _rmse(rows, key="prediction"):
    return math.sqrt(sum((r.cnt - r[key]) ** 2 for r in rows) / len(rows))


@pytest.fixture(scope="module")
def demand_split(spark, sf001):
    marked = demand._model_rows(spark, sf001)
    train = marked.where("side = 'train'")
    test = marked.where("side = 'test'")
    return train, test


def test_linear_terms(spark, sf001):
    terms = demand.fit_demand_linear(spark, sf001).collect()
    assert [t.term for t in terms] == demand.feat.DEMAND_FEATURES + ["intercept"]
    assert all(math.isfinite(t.coefficient) for t in terms)


def _numpy_sweeps(ratings, users, movies, sweeps, reg, rank):
    users = {k: np.array(v, dtype=float) for k, v in users.items()}
    movies = {k: np.array(v, dtype=float) for k, v in movies.items()}
    for r in ratings:
        users.setdefault(r[0], np.zeros(rank))
        movies.setdefault(r[1], np.zeros(rank))

    def solve(by, other, key, other_key):
        out = {}
        groups = {}
        for r in ratings:
            groups.setdefault(r[key], []).append(r)
        for k, rows in groups.items():
            v = np.array([other[r[other_key]] for r in rows])
            y = np.array([r[2] for r in rows])
            a = v.T @ v + reg * len(rows) * np.eye(rank)
            out[k] = np.linalg.solve(a, v.T @ y)
        return {**by, **out}

    for _ in range(sweeps):
        users = solve(users, movies, 0, 1)
        movies = solve(movies, users, 1, 0)
    return users, movies
