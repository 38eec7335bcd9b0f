"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from recsmith.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write to a new folder below the shared checkpoint folder and read it again.

    The result survives lost executors, and the planner knows its size.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
