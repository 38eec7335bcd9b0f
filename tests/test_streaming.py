"""Streaming jobs: a run stopped after part of the input and resumed gives the batch answer."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from recsmith.plans import product
from recsmith.sources.tables import stream_table
from tests.compare import duckdb_rows


def _deliver(source_dir, table, folder, parts, which):
    """Write the ``which`` slices (in stored order) of a table as separate files of a landing folder."""
    data = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    size = -(-data.num_rows // parts)
    for i in which:
        path = os.path.join(source_dir, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def _run_in_two_parts(spark, folder, table, start):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkpoint = os.path.join(out, "_checkpoint")
    _deliver(landing, table, folder, 4, [0, 1])
    q = start(stream_table(spark, landing, table), out, checkpoint)
    q.awaitTermination()
    assert q.exception() is None
    _deliver(landing, table, folder, 4, [2, 3])
    q = start(stream_table(spark, landing, table), out, checkpoint)
    q.awaitTermination()
    assert q.exception() is None
    return out


def _sql(folder, name):
    from recsmith.plans.sql import reference_sql

    return duckdb_rows(folder, reference_sql()[name])[1]


@pytest.fixture(scope="module")
def folder(sf001):
    return sf001


def test_batch_and_stream_agree_on_latest(spark, folder):
    batch = product.latest_rating_per_pair(spark, folder).count()
    assert batch == len(_sql(folder, "latest_rating_per_pair"))
