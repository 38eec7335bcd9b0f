"""Session-level helpers: checkpoint folder, output folders and run ids.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``. Job outputs (reports, holdouts, dictionaries, models,
stream tables) go below ``spark.recsmith.outputDir`` when it is set, otherwise
below the SQL warehouse folder, in a fresh folder per run so that a run never
replaces files it did not write itself.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.recsmith.outputDir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs."""
    root = _conf(spark, OUTPUT_DIR_CONF)
    if root is None:
        root = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = root.rstrip("/") + "/recsmith"
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: ``<root>/<job>/run-<utc time>-<random>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the checkpoint folder.

    Uses the SparkContext's folder if one is set, else ``spark.checkpoint.dir``,
    else a ``_checkpoints`` folder next to the job outputs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = _conf(spark, "spark.checkpoint.dir") or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint: the result survives executor loss and has a short lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def default_parallelism(spark: SparkSession) -> int:
    try:
        return max(1, int(spark.sparkContext.defaultParallelism))
    except Exception:
        return 8


def spread(df: DataFrame, rows_per_partition: int = 50_000) -> DataFrame:
    """Size the partitions of an input to iterative work (model fits, repeated sweeps).

    Each pass of an iterative job runs one task per partition: a large table stored as a
    single row group would run on one core, while a small table cut into many partitions
    pays per-task overhead on every pass. The target is one partition per
    ``rows_per_partition`` rows, at most one per core: inputs with fewer partitions are
    spread round-robin, inputs with many nearly empty partitions are coalesced, and
    anything in between is returned unchanged.
    """
    cores = default_parallelism(df.sparkSession)
    rows = df.count()
    target = max(1, min(cores, -(-rows // rows_per_partition)))
    current = df.rdd.getNumPartitions()
    if current < target:
        return df.repartition(target)
    if current > target and rows < current * (rows_per_partition // 4):
        return df.coalesce(target)
    return df
