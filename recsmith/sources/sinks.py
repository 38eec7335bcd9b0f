"""Writers: reports, headerless hand-off files, dictionaries and models.

Paths come from the caller. The ``mode`` argument is passed to Spark as is; the
jobs in ``recsmith.plans`` always write into a fresh run folder, so their
``overwrite`` only ever replaces what the same run wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def write_report(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite") -> str:
    """Persist an analysis result; CSV reports carry a header row."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def write_headerless_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Headerless CSV in the frame's column order (the hand-off format between jobs).

    Blanks around values are kept and empty strings are written quoted, so keys survive.
    """
    (df.write.mode(mode).option("header", False).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def dictionary_schema(key_type: str = "string") -> StructType:
    key = StringType() if key_type == "string" else key_type
    return StructType([StructField("key", key, True), StructField("id", IntegerType(), True)])


def store_dictionary(dictionary: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a ``(key, id)`` dictionary as headerless CSV, as stored beside a model.

    Empty keys are written as quoted empty strings so they read back as '' and not null, and
    blanks around keys are kept.
    """
    (dictionary.select("key", "id").write.mode(mode)
     .option("header", False).option("emptyValue", '""').option("nullValue", None)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored dictionary back and check that every line has exactly two fields.

    The check is a filter that raises on the first bad line, so it runs even for ``count()``.
    """
    raw = spark.read.text(path)
    fields = F.from_csv(F.col("value"), "key STRING, id STRING, _extra STRING",
                        {"emptyValue": "", "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
                         "ignoreTrailingWhiteSpace": "false"})
    parsed = raw.select(F.col("value"), fields.alias("f"))
    bad = F.col("f.id").isNull() | F.col("f._extra").isNotNull() | F.col("f.id").try_cast("int").isNull()
    checked = parsed.where(F.assert_true(~bad, F.concat(F.lit("malformed dictionary line: "), F.col("value"))).isNull())
    return checked.select(F.coalesce(F.col("f.key"), F.lit("")).alias("key"), F.col("f.id").cast("int").alias("id"))
