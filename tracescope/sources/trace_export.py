"""Typed trace tables written back as the gzip CSV shards that trace tools read.

Shards have neither header nor quoting, so a row fits on a line only if its
mandatory values are there, its texts are neither empty nor hold a comma or
line break, and its numbers are finite.  Other rows are quarantined with a
reason.  Loading the shards again gives every other row back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.catalog import BOOLEAN, FLOAT, TEXT, TRACE_TABLES, Field, TraceTable
from tracescope.ingest.trace import GZ_SHARDS
from tracescope.session import scratch_path
from tracescope.sources.files import read_numbered_lines, read_table


def _misfit(field: Field) -> Column:
    """Why the field's value can't stand on a line; NULL if it can."""
    value, name = F.col(field.name), field.name
    reason = F.when(value.isNull(), F.lit(f"{name}: missing mandatory value")) if field.mandatory else F.when(F.lit(False), "")
    if field.fmt == TEXT:
        reason = reason.when(value == "", F.lit(f"{name}: empty text"))
        reason = reason.when(value.rlike("[,\r\n]"), F.lit(f"{name}: comma or line break in text"))
    if field.fmt == FLOAT:
        reason = reason.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(f"{name}: number not finite"))
    return reason


def _text(field: Field) -> Column:
    value = F.col(field.name)
    return F.coalesce((value.cast("int") if field.fmt == BOOLEAN else value).cast("string"), F.lit(""))


def _name_shards(spark: SparkSession, folder: str) -> None:
    """Give the files that Spark wrote to ``folder`` their numbers and the names of shards.

    Only names pass through here.  Readers see no shard before its table is complete.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = sorted(s.getPath().getName() for s in fs.listStatus(path(folder)) if s.getPath().getName().endswith(".gz"))
    for i, name in enumerate(written):
        shard = f"part-{i:05d}-of-{len(written):05d}.csv.gz"
        if not fs.rename(path(folder, name), path(folder, shard)):
            raise OSError(f"could not name {folder}/{name} {shard}")


def export_table(rows: DataFrame, table: TraceTable, out_root: str) -> None:
    """Write ``rows`` to ``{out_root}/{table}/part-NNNNN-of-NNNNN.csv.gz`` and the misfits to ``{out_root}/_quarantine/{table}``.

    Each task writes its own shard; the machine tables, which the layout delivers as one file, are written by one task.
    """
    root = out_root.rstrip("/")
    judged = rows.withColumn("reason", F.coalesce(*[_misfit(f) for f in table.fields]))
    lines = judged.filter("reason IS NULL").select(F.concat_ws(",", *[_text(f) for f in table.fields]).alias("value"))
    if not table.sharded:
        lines = lines.repartition(1)
    lines.write.mode("errorifexists").option("compression", "gzip").text(f"{root}/{table.name}")
    _name_shards(rows.sparkSession, f"{root}/{table.name}")
    judged.filter("reason IS NOT NULL").select("reason", *table.column_names).write.mode("errorifexists").parquet(
        f"{root}/_quarantine/{table.name}"
    )


def export_trace(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Export all six trace tables stored under ``root``; returns the lines of the written shards as read back."""
    for name, table in TRACE_TABLES.items():
        export_table(read_table(spark, root, name), table, out_root)
    return read_numbered_lines(spark, out_root, GZ_SHARDS)


def export_trace_shards_query(spark: SparkSession, root: str) -> DataFrame:
    return export_trace(spark, root, scratch_path(spark, "trace-shards"))
