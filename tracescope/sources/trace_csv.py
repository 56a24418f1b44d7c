"""Quick typed scans of trace shards with Spark's CSV reader.

For exploration rather than loading: every line of every shard becomes a
row, typed by the catalog, with values that do not fit their format read as
NULL instead of being rejected (see :mod:`tracescope.ingest.trace` for the
validating load).  All fields are read as strings first, because the CSV
reader turns ``0``/``1`` into NULL under a boolean schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.catalog import TRACE_TABLES
from tracescope.functions.validate import typed_value
from tracescope.ingest.trace import shard_glob
from tracescope.sources.files import position_columns


def scan_trace_table(spark: SparkSession, shard_root: str, table: str, with_position: bool = False) -> DataFrame:
    spec = TRACE_TABLES[table]
    raw = (
        spark.read.schema(spec.string_schema)
        .option("pathGlobFilter", shard_glob(table))
        .option("nullValue", "\u0000")
        .option("quote", "")  # trace lines have no quoting
        .csv(f"{shard_root.rstrip('/')}/{table}")
    )
    typed = [
        typed_value(f.fmt, F.coalesce(F.col(f.name), F.lit(""))).cast(f.spark_type).alias(f.name)
        for f in spec.fields
    ]
    if with_position:
        return raw.select(*position_columns(), *typed)
    return raw.select(*typed)


def head_in_file_order(scan: DataFrame, n: int) -> DataFrame:
    """First n rows in file order, from a scan carrying position columns.

    ``limit`` alone returns whichever split finishes first; ordering by file,
    split and sequence number restores the order of the files (top-k, no
    full sort).
    """
    return scan.orderBy("_uri", "_block", "_seq").limit(n).drop("_uri", "_block", "_seq")


def scan_job_events(spark: SparkSession, shard_root: str) -> DataFrame:
    return scan_trace_table(spark, shard_root, "job_events")


def scan_task_events(spark: SparkSession, shard_root: str) -> DataFrame:
    return scan_trace_table(spark, shard_root, "task_events")


def scan_machine_events(spark: SparkSession, shard_root: str) -> DataFrame:
    return scan_trace_table(spark, shard_root, "machine_events")


def scan_machine_attributes(spark: SparkSession, shard_root: str) -> DataFrame:
    return scan_trace_table(spark, shard_root, "machine_attributes")


def scan_task_constraints(spark: SparkSession, shard_root: str) -> DataFrame:
    return scan_trace_table(spark, shard_root, "task_constraints")


def scan_task_usage(spark: SparkSession, shard_root: str) -> DataFrame:
    return scan_trace_table(spark, shard_root, "task_usage")
