"""Readers for raw text and CSV files and for stored Parquet tables.

All readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the scan.  Nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


# File streams skip files older than a week unless told otherwise; a shard that arrives late keeps its old date.
MAX_FILE_AGE = "36500d"


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``, blank lines included."""
    return spark.read.text(path).toDF("line")


def scan_csv_named(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Headerless CSV read as strings under caller-supplied names."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return spark.read.schema(schema).option("escape", '"').csv(path)


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV read as strings, columns named from each file's header line.

    Files whose headers differ are read on their own and joined by column name; a column that a file lacks is NULL.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    starts = text.filter("block = 0").withColumn("place", F.monotonically_increasing_id())
    headers = starts.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()
    reader = spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
    if len(groups) < 2:
        return reader.csv(path)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [reader.csv(g["files"]) for g in groups])


def relative_path(uri: F.Column, depth: int = 2) -> F.Column:
    """The last ``depth`` segments of a file URI, e.g. ``table/part-00000-of-00001.csv.gz``."""
    return F.regexp_extract(uri, r"((?:[^/]+/){%d}[^/]+)$" % (depth - 1), 1)


def scan_lines_with_position(
    spark: SparkSession,
    root: str,
    path_glob: str | None = None,
) -> DataFrame:
    """Every line of the text files under ``root`` with its file URI, split start
    and a partition-local sequence number (inputs of :func:`number_lines`)."""
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.text(root).select(*position_columns(), F.col("value").alias("line"))


def position_columns() -> list:
    """File URI, split start and sequence number; select them right at the scan."""
    return [
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    ]


def number_lines(raw: DataFrame, depth: int = 2, keep: F.Column | None = None) -> DataFrame:
    """(file_path, line_no, line) from a scan carrying :func:`position_columns`.

    Line numbers come without a shuffle of the lines: within a split the
    sequence number counts lines, a small aggregate over splits gives every
    split's first sequence number and line offset in its file, and a join
    on the split attaches them.  The split table has one row per input
    split, so it is tiny next to the lines; adaptive execution broadcasts it
    once its size is known.  With ``keep``, only the matching lines (for
    example rejects) are numbered and joined; the split aggregate still
    counts every line.
    """
    splits = raw.groupBy("_uri", "_block").agg(
        F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("_uri").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    extra = [c for c in raw.columns if c not in ("_uri", "_block", "_seq", "line")]
    wanted = raw if keep is None else raw.filter(keep)
    return wanted.join(splits.drop("_n"), ["_uri", "_block"]).select(
        relative_path(F.col("_uri"), depth).alias("file_path"),
        (F.col("_offset") + F.col("_seq") - F.col("_first_seq") + 1).alias("line_no"),
        "line",
        *extra,
    )


def read_numbered_lines(
    spark: SparkSession,
    root: str,
    path_glob: str | None = None,
    depth: int = 2,
) -> DataFrame:
    """Every line of the text files under ``root`` as (file_path, line_no, line).

    ``file_path`` keeps the last ``depth`` path segments; ``line_no`` is
    1-based within its file.  gzip files are decompressed on the fly.
    """
    return number_lines(scan_lines_with_position(spark, root, path_glob), depth)


@contextmanager
def cache_reuse(df: DataFrame) -> Iterator[DataFrame]:
    """Parse once, serve several actions from the cached table, then release it.

    Actions must run inside the block: a lazy result used after the block
    reads the source again.
    """
    cached = df.cache()
    try:
        yield cached
    finally:
        cached.unpersist()
