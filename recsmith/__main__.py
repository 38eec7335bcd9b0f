"""Command line: ``python -m recsmith <job> <table folder> [--show N] [--out DIR]``.

Runs one named job on the Parquet tables of a folder and prints its first rows.
``--out`` sets the folder for reports, models and stream tables (``spark.recsmith.outputDir``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from recsmith.plans.catalog import JOBS
from recsmith.session import OUTPUT_DIR_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recsmith", description="Run a recsmith job on a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="folder for job outputs")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"recsmith-{args.job}").config("spark.sql.adaptive.enabled", "true")
    if args.out:
        builder = builder.config(OUTPUT_DIR_CONF, args.out)
    spark = builder.getOrCreate()
    JOBS[args.job](spark, args.folder).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
