"""Typed load of ship-logbook CSV files.

Each file starts with a quoted header; a concatenated file may repeat it.
Fields follow CSV rules (commas inside double quotes do not split, a
doubled quote is a quote).  Blank lines and header lines (first field
``RecID``) are skipped; a data line with exactly the header's 11 fields
becomes one observation, any other width is quarantined.

Parsing is ``from_csv`` per line, a JVM expression, so a file is read as
plain text and keeps its line numbers for the quarantine.  The same parse
serves the logbook reports below, which run on already-loaded lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.catalog import LOGBOOK_COLUMNS, LOGBOOK_MARKER
from tracescope.functions.text import (
    DIGITS_TEXT, INTEGER_TEXT, csv_field_count, empty_as_null, is_float_text, remove_whitespace, trim_whitespace,
    year_value,
)
from tracescope.operators.staging import staged
from tracescope.sources.files import number_lines, read_table, scan_lines_with_position

LOGBOOK_FILES = "*.csv"
TYPED_NAMES = [name for _, name, _ in LOGBOOK_COLUMNS]
_MISFIT = "_corrupt_record"  # from_csv puts a line of another width here
_RAW_SCHEMA = ", ".join(f"`{name}` string" for name in [*TYPED_NAMES, _MISFIT])
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": _MISFIT}


def _typed(kind: str, raw: F.Column) -> F.Column:
    t = trim_whitespace(raw)
    if kind == "bigint":
        return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
    if kind == "int":
        return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))
    if kind == "double":
        return F.when(is_float_text(t), t.try_cast("double"))
    if kind == "year":
        return year_value(raw)
    return empty_as_null(raw)


def _is_header(fields: F.Column) -> F.Column:
    return F.coalesce(fields["rec_id"] == LOGBOOK_MARKER, F.lit(False))


def parse_logbook_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines with CSV field count, raw fields and status.

    Columns: file_path, line_no, line, n_fields, ok (exactly 11 fields) and
    one raw string column per logbook field (``raw_<name>``).
    """
    parsed = lines.filter(F.col("line") != "").select(
        "file_path",
        "line_no",
        "line",
        csv_field_count("line").alias("n_fields"),
        F.from_csv("line", _RAW_SCHEMA, _CSV_OPTIONS).alias("_r"),
    )
    data = parsed.filter(~_is_header(F.col("_r")))
    return data.select(
        "file_path",
        "line_no",
        "line",
        "n_fields",
        F.col("_r")[_MISFIT].isNull().alias("ok"),
        *[F.coalesce(F.col(f"_r.{name}"), F.lit("")).alias(f"raw_{name}") for name in TYPED_NAMES],
    )


def observations(parsed: DataFrame) -> DataFrame:
    """Typed observations of the well-formed lines, in header order."""
    return parsed.filter("ok").select(
        *[_typed(kind, F.col(f"raw_{name}")).alias(name) for _, name, kind in LOGBOOK_COLUMNS]
    )


def checked_lines(raw: DataFrame) -> DataFrame:
    """Every line of a positioned scan with its typed values and whether it is an observation.

    Only malformed lines keep their text; blank and header lines are neither.
    """
    parsed = raw.withColumn("_r", F.from_csv("line", _RAW_SCHEMA, _CSV_OPTIONS))
    data, misfit = (F.col("line") != "") & ~_is_header(F.col("_r")), F.col("_r")[_MISFIT].isNotNull()
    return parsed.select(
        "_uri", "_block", "_seq", (data & ~misfit).alias("_valid"), F.when(data & misfit, F.col("line")).alias("line"),
        *[_typed(kind, F.coalesce(F.col(f"_r.{name}"), F.lit(""))).alias(name) for _, name, kind in LOGBOOK_COLUMNS],
    )


def ingest_logbook(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Load every logbook CSV file under ``folder`` into ``{out_root}/observations``
    and its malformed lines into ``{out_root}/_quarantine``; returns the table.

    Files are read and parsed once; both tables are made from the checked lines in the session's shared folder.
    """
    out = f"{out_root.rstrip('/')}/observations"
    checked = staged(checked_lines(scan_lines_with_position(spark, folder, LOGBOOK_FILES)), "logbook-lines")
    checked.filter("_valid").select(*TYPED_NAMES).write.mode("errorifexists").parquet(out)
    malformed = number_lines(checked.select("_uri", "_block", "_seq", "line"), keep=F.col("line").isNotNull())
    rejects = malformed.select("file_path", "line_no", csv_field_count("line").alias("n_fields"), "line")
    rejects.write.mode("errorifexists").parquet(f"{out_root.rstrip('/')}/_quarantine")
    return spark.read.parquet(out)


def logbook_bad_years(parsed: DataFrame) -> DataFrame:
    """Well-formed lines whose Year is not one or more digits after trimming."""
    is_year = F.coalesce(trim_whitespace("raw_year").rlike(DIGITS_TEXT), F.lit(False))
    return parsed.filter(F.col("ok") & ~is_year).select(
        "file_path", "line_no", F.col("raw_year").alias("raw_year")
    )


def year_nationality_counts(parsed: DataFrame) -> DataFrame:
    obs = parsed.filter("ok").select(
        year_value("raw_year").alias("yr"),
        empty_as_null(remove_whitespace("raw_nationality")).alias("nationality"),
    )
    return obs.groupBy("yr", "nationality").agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_records(parsed: DataFrame) -> DataFrame:
    """Record ids carried by two or more well-formed lines, with distinct line texts."""
    rows = parsed.filter("ok").select(_typed("bigint", F.col("raw_rec_id")).alias("rec_id"), "line")
    return (
        rows.filter(F.col("rec_id").isNotNull())
        .groupBy("rec_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("line").alias("n_versions"))
        .filter(F.col("n_lines") >= 2)
    )


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse_logbook_lines(read_table(spark, root, "logbook_lines"))


def logbook_bad_years_query(spark: SparkSession, root: str) -> DataFrame:
    return logbook_bad_years(_parsed(spark, root))


def logbook_year_nationality_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return year_nationality_counts(_parsed(spark, root))


def logbook_duplicate_records_query(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_records(_parsed(spark, root))


# DuckDB statements that state the same results over the stored tables.  A
# field is a quoted run (doubled quotes inside) or a run without commas.
_PARSED_SQL = r"""
WITH raw AS (
  SELECT file_path, line_no, line, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS rf
  FROM logbook_lines WHERE line <> ''),
p AS (
  SELECT file_path, line_no, line,
    list_transform(rf, lambda x: CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                                      THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM raw),
ok AS (SELECT * FROM p WHERE f[1] <> 'RecID' AND len(f) = 11)
"""


def _typed_sql(kind: str, v: str) -> str:
    t = f"regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"
    if kind in ("bigint", "int"):
        return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS {kind.upper()}) END"
    if kind == "double":
        return (
            f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
        )
    if kind == "year":
        return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS INT) END"
    return f"NULLIF({v}, '')"


OBSERVATIONS_SQL = _PARSED_SQL + "SELECT " + ", ".join(
    f"{_typed_sql(kind, f'f[{i}]')} AS {name}" for i, (_, name, kind) in enumerate(LOGBOOK_COLUMNS, start=1)
) + " FROM ok"

LOGBOOK_BAD_YEARS_SQL = _PARSED_SQL + (
    f"SELECT file_path, line_no, f[4] AS raw_year FROM ok WHERE {_typed_sql('year', 'f[4]')} IS NULL"
)

LOGBOOK_YEAR_NATIONALITY_COUNTS_SQL = _PARSED_SQL + (
    f"SELECT {_typed_sql('year', 'f[4]')} AS yr, "
    "NULLIF(regexp_replace(f[3], '[\\s\\x0B\\x{85}\\p{Z}]', '', 'g'), '') AS nationality, count(*) AS n_rows "
    "FROM ok GROUP BY ALL"
)

LOGBOOK_DUPLICATE_RECORDS_SQL = _PARSED_SQL + (
    f"SELECT rec_id, count(*) AS n_lines, count(DISTINCT line) AS n_versions FROM "
    f"(SELECT {_typed_sql('bigint', 'f[1]')} AS rec_id, line FROM ok) "
    "WHERE rec_id IS NOT NULL GROUP BY rec_id HAVING count(*) >= 2"
)
