"""Validated load of trace shards into typed tables.

Shards are headerless comma-separated files named
``<table>/part-NNNNN-of-NNNNN.csv.gz`` (plain ``.csv`` is accepted where the
catalog allows).  Every line is checked against the catalog: width,
mandatory fields, and the format of each non-empty field.  Valid lines
become typed rows, repeats kept; invalid lines go to a quarantine table
with file, line number and reason.

Shards are read, unpacked and checked once.  The checked lines are written to
the session's shared folder; the typed table and the quarantine, whose line
numbers need the size of every file split, are both made from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.catalog import TRACE_TABLES, TraceTable
from tracescope.functions.validate import LineChecks, clean_line, fields_of
from tracescope.operators.staging import staged
from tracescope.sources.files import number_lines, relative_path, scan_lines_with_position

GZ_SHARDS = "part-[0-9][0-9][0-9][0-9][0-9]-of-[0-9][0-9][0-9][0-9][0-9].csv.gz"
ANY_SHARDS = "part-[0-9][0-9][0-9][0-9][0-9]-of-[0-9][0-9][0-9][0-9][0-9].{csv,csv.gz}"
# Tables delivered as one file may also come uncompressed.
PLAIN_ALLOWED = {"machine_events"}


def shard_glob(table: str) -> str:
    return ANY_SHARDS if table in PLAIN_ALLOWED else GZ_SHARDS


def checked_lines(raw: DataFrame, table: TraceTable) -> DataFrame:
    """Every line of a positioned scan with its typed values and whether it is valid.

    Rejected lines also have their text and a reason; blank lines are neither valid nor rejected.
    """
    split = raw.select("_uri", "_block", "_seq", "line", clean_line("line").alias("_text"), fields_of("line").alias("_fields"))
    checks = LineChecks(table, F.col("_text"), F.col("_fields"))
    judged = split.withColumn("_valid", checks.valid)
    rejected = ~F.col("_valid") & (F.col("_text") != "")
    return judged.select(
        "_uri",
        "_block",
        "_seq",
        "_valid",
        F.when(rejected, checks.reason).alias("reason"),
        F.when(rejected, F.col("line")).alias("line"),
        *checks.typed_columns(),
    )


def typed_rows(checked: DataFrame, table: TraceTable) -> DataFrame:
    return checked.filter("_valid").select(*table.column_names)


def rejected_rows(checked: DataFrame, table: TraceTable) -> DataFrame:
    """Rejected lines with file, line number and reason; only these are joined to the split offsets."""
    numbered = number_lines(checked.select("_uri", "_block", "_seq", "line", "reason"), keep=F.col("reason").isNotNull())
    return numbered.select(F.lit(table.name).alias("table_name"), "file_path", "line_no", "reason", "line")


def read_shards(spark: SparkSession, shard_root: str, table: str) -> DataFrame:
    """Lines of one table's shard files under ``{shard_root}/{table}``."""
    return scan_lines_with_position(spark, f"{shard_root.rstrip('/')}/{table}", shard_glob(table))


def ingest_table(spark: SparkSession, shard_root: str, table: str, out_root: str) -> DataFrame:
    """Load ``{shard_root}/{table}`` shards into ``{out_root}/{table}`` (Parquet)
    and write rejects to ``{out_root}/_quarantine/{table}``; returns the typed table."""
    spec = TRACE_TABLES[table]
    out = f"{out_root.rstrip('/')}/{table}"
    checked = staged(checked_lines(read_shards(spark, shard_root, table), spec), f"{table}-lines")
    # Sorting each task's rows by time (no shuffle) makes the Parquet row-group
    # statistics selective, so later time-range filters skip most of the data.
    typed_rows(checked, spec).sortWithinPartitions(spec.column_names[0]).write.mode("errorifexists").parquet(out)
    rejected_rows(checked, spec).write.mode("errorifexists").parquet(f"{out_root.rstrip('/')}/_quarantine/{table}")
    return spark.read.parquet(out)


def load_counts(checked: DataFrame, table: TraceTable) -> DataFrame:
    """Valid lines per shard file, 0 for one of blank lines only: (table_name, file_path, n_loaded)."""
    loaded = F.count_if("_valid").alias("n_loaded")
    return checked.groupBy(relative_path(F.col("_uri")).alias("file_path")).agg(loaded).select(
        F.lit(table.name).alias("table_name"), "file_path", "n_loaded"
    )
