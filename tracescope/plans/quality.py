"""Data-quality reports over raw trace shard lines.

Input is a DataFrame of ``(file_path, line_no, line)`` rows where
``file_path`` is ``<table>/<file name>``: the text of the trace shards as
they were delivered, strays and damage included.  Every report is one
scan and one small aggregate; the per-table checks are generated from the
catalog and evaluated side by side in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.catalog import SHARD_NAME_REGEX, TRACE_TABLES
from tracescope.functions.text import field_at, split_fields
from tracescope.functions.validate import LineChecks, clean_line, fields_of
from tracescope.operators.ordering import smallest_k
from tracescope.operators.rows import count_where
from tracescope.sources.files import read_table

SHARD_PATH = r"^([^/]+)/" + SHARD_NAME_REGEX + "$"
SHARD_PARTS = r"^[^/]+/part-([0-9]{5})-of-([0-9]{5})\.csv\.gz$"


def trace_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trace_lines")


def table_of(path: Column | str = "file_path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", 1)


def is_shard(path: Column | str = "file_path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.rlike(SHARD_PATH)


def shard_lines(lines: DataFrame) -> DataFrame:
    """Lines of shard files of the six trace tables, with table name and fields."""
    return lines.filter(is_shard() & table_of().isin(*TRACE_TABLES)).select(
        table_of().alias("table_name"),
        "file_path",
        "line_no",
        clean_line("line").alias("text"),
        fields_of("line").alias("fields"),
    )


def _per_table(expr_for) -> Column:
    """CASE over the table name, one branch per catalog table."""
    out = None
    for name, table in TRACE_TABLES.items():
        cond = F.col("table_name") == name
        e = expr_for(LineChecks(table, F.col("text"), F.col("fields")))
        out = F.when(cond, e) if out is None else out.when(cond, e)
    return out


def format_violations(lines: DataFrame) -> DataFrame:
    s = shard_lines(lines)
    blank = F.col("text") == ""
    checked = s.select(
        "table_name",
        blank.alias("_blank"),
        _per_table(lambda c: c.width_ok).alias("_width_ok"),
        _per_table(lambda c: c.formats_ok).alias("_formats_ok"),
    )
    return checked.groupBy("table_name").agg(
        count_where(~F.col("_blank")).alias("n_lines"),
        count_where(F.col("_blank")).alias("n_blank"),
        count_where(~F.col("_blank") & ~F.col("_width_ok")).alias("n_bad_width"),
        count_where(~F.col("_blank") & F.col("_width_ok") & ~F.col("_formats_ok")).alias("n_bad_format"),
    )


def mandatory_field_gaps(lines: DataFrame) -> DataFrame:
    """Empty mandatory fields per table, over lines of the right width (zeros kept)."""
    s = shard_lines(lines).filter(F.col("text") != "")
    aggs, labels = [], []
    for name, table in TRACE_TABLES.items():
        checks = LineChecks(table, F.col("text"), F.col("fields"))
        right = (F.col("table_name") == name) & checks.width_ok
        for field in table.mandatory:
            aggs.append(count_where(right & checks.empty(field)).alias(f"{name}.{field}"))
            labels.append((name, field))
    one_row = s.agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(f).alias("field"), F.col(f"`{t}.{f}`").alias("n_missing"))
            for t, f in labels
        ])
    )
    return one_row.select(stacked.alias("r")).select("r.*")


def shard_inventory(lines: DataFrame) -> DataFrame:
    """Per table folder: declared, present, missing and stray shard files, line counts."""
    per_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    parts = per_file.select(
        table_of().alias("table_name"),
        "file_path",
        "n",
        F.col("file_path").rlike(SHARD_PARTS).alias("_shard"),
        F.regexp_extract("file_path", SHARD_PARTS, 1).alias("_num"),
        F.regexp_extract("file_path", SHARD_PARTS, 2).alias("_of"),
    ).withColumn("_num", F.when(F.col("_shard"), F.col("_num").cast("bigint"))).withColumn(
        "_of", F.when(F.col("_shard"), F.col("_of").cast("bigint"))
    )
    agg = parts.groupBy("table_name").agg(
        F.max("_of").alias("n_declared"),
        count_where(F.col("_shard")).alias("n_present"),
        count_where(~F.col("_shard")).alias("n_stray"),
        F.coalesce(F.sum(F.when(F.col("_shard"), F.col("n"))), F.lit(0)).alias("n_lines"),
        F.min(F.when(F.col("_shard"), F.struct("_num", "file_path", "n"))).alias("_first"),
        F.max(F.when(F.col("_shard"), F.col("n"))).alias("largest_shard_lines"),
        F.collect_set(F.when(F.col("_shard"), F.col("_num"))).alias("_nums"),
    )
    # _nums holds at most one entry per shard file of the table (the file listing).
    present_in_range = F.size(F.filter("_nums", lambda x: (x >= 0) & (x < F.col("n_declared"))))
    return agg.select(
        "table_name",
        "n_declared",
        "n_present",
        (F.col("n_declared") - present_in_range).cast("bigint").alias("n_missing"),
        "n_stray",
        "n_lines",
        F.col("_first.n").alias("first_shard_lines"),
        "largest_shard_lines",
    )


def line_field_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_path", F.size(split_fields("line")).alias("n_fields")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def machine_id_preview(lines: DataFrame, n: int = 10) -> DataFrame:
    """Second field of the first n lines of the machine-events shards in file order."""
    shards = lines.filter(F.col("file_path").rlike(r"^machine_events/" + SHARD_NAME_REGEX + "$"))
    first = smallest_k(shards, [F.col("file_path"), F.col("line_no")], n, "position")
    return first.select("position", field_at(split_fields("line"), 1).alias("machine_id"))


def format_violations_query(spark: SparkSession, root: str) -> DataFrame:
    return format_violations(trace_lines(spark, root))


def mandatory_field_gaps_query(spark: SparkSession, root: str) -> DataFrame:
    return mandatory_field_gaps(trace_lines(spark, root))


def shard_inventory_query(spark: SparkSession, root: str) -> DataFrame:
    return shard_inventory(trace_lines(spark, root))


def line_field_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return line_field_counts(trace_lines(spark, root))


def machine_id_preview_query(spark: SparkSession, root: str) -> DataFrame:
    return machine_id_preview(trace_lines(spark, root))


# DuckDB statements that state the same results over the stored tables.
LINE_FIELD_COUNTS_SQL = """
SELECT file_path, CAST(len(string_split(line, ',')) AS INT) AS n_fields, count(*) AS n_lines
FROM trace_lines GROUP BY ALL
"""

MACHINE_ID_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_path, line_no) AS INT) AS position,
  string_split(line, ',')[2] AS machine_id
FROM trace_lines WHERE regexp_full_match(file_path, 'machine_events/part-[0-9]{5}-of-[0-9]{5}\\.csv\\.gz')
ORDER BY file_path, line_no LIMIT 10
"""

SHARD_INVENTORY_SQL = """
WITH f AS (
  SELECT file_path, split_part(file_path, '/', 1) AS table_name, count(*) AS n,
    regexp_full_match(file_path, '[^/]+/part-[0-9]{5}-of-[0-9]{5}\\.csv\\.gz') AS shard
  FROM trace_lines GROUP BY file_path),
g AS (
  SELECT *, CASE WHEN shard THEN CAST(regexp_extract(file_path, 'part-([0-9]{5})', 1) AS BIGINT) END AS num,
    CASE WHEN shard THEN CAST(regexp_extract(file_path, '-of-([0-9]{5})', 1) AS BIGINT) END AS of_n FROM f)
SELECT table_name, max(of_n) AS n_declared, count(*) FILTER (WHERE shard) AS n_present,
  max(of_n) - count(DISTINCT num) FILTER (WHERE shard AND num < (SELECT max(of_n) FROM g g2 WHERE g2.table_name = g.table_name)) AS n_missing,
  count(*) FILTER (WHERE NOT shard) AS n_stray,
  coalesce(sum(n) FILTER (WHERE shard), 0) AS n_lines,
  arg_min(n, (num, file_path)) FILTER (WHERE shard) AS first_shard_lines,
  max(n) FILTER (WHERE shard) AS largest_shard_lines
FROM g GROUP BY table_name
"""


def _fits_sql(fmt: str, v: str) -> str:
    if fmt == "INTEGER":
        return f"({v} = '' OR (regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL))"
    if fmt == "FLOAT":
        return (
            f"({v} = '' OR (regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({v} AS DOUBLE))))"
        )
    if fmt == "BOOLEAN":
        return f"({v} IN ('', '0', '1'))"
    return "true"


def _shard_lines_sql(table: str) -> str:
    return f"""(SELECT t, string_split(t, ',') AS f FROM (
      SELECT CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
      FROM trace_lines WHERE regexp_full_match(file_path, '{table}/part-[0-9]{{5}}-of-[0-9]{{5}}\\.csv\\.gz')))"""


def _format_violations_sql() -> str:
    parts = []
    for name, spec in TRACE_TABLES.items():
        fits = " AND ".join(_fits_sql(f.fmt, f"f[{i}]") for i, f in enumerate(spec.fields, start=1))
        parts.append(f"""SELECT '{name}' AS table_name, count(*) FILTER (WHERE t <> '') AS n_lines,
  count(*) FILTER (WHERE t = '') AS n_blank,
  count(*) FILTER (WHERE t <> '' AND len(f) <> {spec.width}) AS n_bad_width,
  count(*) FILTER (WHERE t <> '' AND len(f) = {spec.width} AND NOT ({fits})) AS n_bad_format
FROM {_shard_lines_sql(name)} HAVING count(*) > 0""")
    return "\nUNION ALL\n".join(parts)


def _mandatory_field_gaps_sql() -> str:
    parts = []
    for name, spec in TRACE_TABLES.items():
        for i, f in enumerate(spec.fields, start=1):
            if f.mandatory:
                parts.append(f"""SELECT '{name}' AS table_name, '{f.name}' AS field,
  count(*) FILTER (WHERE t <> '' AND len(f) = {spec.width} AND f[{i}] = '') AS n_missing
FROM {_shard_lines_sql(name)}""")
    return "\nUNION ALL\n".join(parts)


FORMAT_VIOLATIONS_SQL = _format_violations_sql()
MANDATORY_FIELD_GAPS_SQL = _mandatory_field_gaps_sql()
