"""Profiling of the ship-logbook observation files, line by line.

The logbook arrives as CSV text whose header names the columns.  These
jobs treat the text the way a quick exploration does: the header is the
first line carrying the marker ``RecID``, every other line is a record,
and records are split on every comma (quotes are not special).  The
typed, quote-aware load is :mod:`tracescope.ingest.logbook`.

Every function takes a DataFrame of ``(file_path, line_no, line)`` rows and
returns a lazy DataFrame.  The header position is resolved with a scalar
subquery, so it is computed once and shipped to tasks as a literal; no
join, no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.catalog import LOGBOOK_MARKER
from tracescope.functions.text import field_at, remove_spaces, split_fields, strip_quotes, year_value
from tracescope.operators.ordering import global_sequence, smallest_k
from tracescope.sources.files import read_table


def logbook_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "logbook_lines")


def marker_lines(lines: DataFrame, marker: str = LOGBOOK_MARKER) -> DataFrame:
    """Lines containing the marker (case-sensitive substring), unchanged."""
    return lines.filter(F.col("line").contains(marker)).select("file_path", "line_no", "line")


def data_lines(lines: DataFrame, marker: str = LOGBOOK_MARKER) -> DataFrame:
    """Lines without the marker, blank and repeated lines included."""
    return lines.filter(~F.col("line").contains(marker))


def header_names(lines: DataFrame, marker: str = LOGBOOK_MARKER) -> DataFrame:
    """One-row DataFrame: the names of the first marker line in file order."""
    first = marker_lines(lines, marker).orderBy("file_path", "line_no").limit(1)
    return first.select(split_fields(strip_quotes("line")).alias("names"))


def logbook_header(lines: DataFrame, marker: str = LOGBOOK_MARKER) -> DataFrame:
    """(pos, name) of every field of the first header line; no rows without one."""
    return header_names(lines, marker).select(F.posexplode("names").alias("pos", "name")).select(
        F.col("pos").cast("int").alias("pos"), "name"
    )


def column_position(lines: DataFrame, name: str, marker: str = LOGBOOK_MARKER) -> Column:
    """Scalar column: 0-based position of ``name`` in the header, -1 if absent."""
    hdr = header_names(lines, marker).select(
        (F.array_position("names", F.lit(name)) - 1).cast("int").alias("pos")
    )
    return F.coalesce(hdr.scalar(), F.lit(-1))


def field_by_name(lines: DataFrame, name: str, marker: str = LOGBOOK_MARKER) -> Column:
    """The named field of each data line; NULL when the line is too short."""
    return field_at(split_fields("line"), column_position(lines, name, marker))


def nationalities(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Raw nationality of every data line (repeats kept)."""
    pos = ["file_path", "line_no"] if keep_position else []
    return data_lines(lines).select(*pos, field_by_name(lines, "Nationality").alias("nationality"))


def years(lines: DataFrame) -> DataFrame:
    """Raw year text and parsed year of every data line."""
    raw = field_by_name(lines, "Year")
    return data_lines(lines).select(raw.alias("raw_year"), year_value(raw).alias("yr"))


def category_sample(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k smallest distinct space-free nationalities, NULL first, by code point."""
    cleaned = nationalities(lines).select(remove_spaces("nationality").alias("nationality"))
    distinct = cleaned.distinct()
    return smallest_k(distinct, F.col("nationality").asc_nulls_first(), k).select(
        "rank", "nationality"
    )


def observation_summary(lines: DataFrame) -> DataFrame:
    """One row: data lines, year entries, distinct valid years, oldest, newest."""
    return years(lines).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("yr").alias("n_years"),
        F.min("yr").alias("oldest"),
        F.max("yr").alias("newest"),
    )


def observations_per_year(lines: DataFrame) -> DataFrame:
    """Data lines per parsed year; unparseable years form the NULL group."""
    return years(lines).groupBy("yr").agg(F.count(F.lit(1)).alias("n_rows"))


def nationality_spellings(lines: DataFrame) -> DataFrame:
    """Every distinct raw nationality with its count and space-free form."""
    return (
        nationalities(lines)
        .groupBy("nationality")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("nationality", remove_spaces("nationality").alias("cleaned"), "n_rows")
    )


def sorted_nationalities(lines: DataFrame) -> DataFrame:
    """All raw nationalities in ascending order (NULL first), numbered 1..n.

    Equal values are interchangeable, so a hash of the line's position breaks
    ties: the range partitioner can then split a value held by a large share
    of the lines over several tasks instead of sorting it in one.
    """
    tiebreak = F.xxhash64("file_path", "line_no")
    return global_sequence(
        nationalities(lines, keep_position=True), [F.col("nationality").asc_nulls_first(), tiebreak], "seq"
    ).select("seq", "nationality")


def header_positions(
    lines: DataFrame,
    names: tuple[str, ...] = ("RecID", "Nationality", "Year", "year", "Missing"),
    marker: str = LOGBOOK_MARKER,
) -> DataFrame:
    """Per file with a header and per wanted name: its 0-based position, or -1."""
    headers = (
        marker_lines(lines, marker)
        .groupBy("file_path")
        .agg(F.min_by("line", "line_no").alias("line"))
        .select("file_path", split_fields(strip_quotes("line")).alias("fields"))
    )
    wanted = F.array(*[F.lit(n) for n in names])
    return headers.select("file_path", "fields", F.explode(wanted).alias("name")).select(
        "file_path",
        "name",
        (F.array_position("fields", F.col("name")) - 1).cast("int").alias("pos"),
    )


# Query entry points: (spark, root) -> DataFrame over the stored logbook_lines table.

def category_sample_query(spark: SparkSession, root: str) -> DataFrame:
    return category_sample(logbook_lines(spark, root))


def observation_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return observation_summary(logbook_lines(spark, root))


def logbook_header_query(spark: SparkSession, root: str) -> DataFrame:
    return logbook_header(logbook_lines(spark, root))


def header_positions_query(spark: SparkSession, root: str) -> DataFrame:
    return header_positions(logbook_lines(spark, root))


def marker_lines_query(spark: SparkSession, root: str) -> DataFrame:
    return marker_lines(logbook_lines(spark, root))


def observations_per_year_query(spark: SparkSession, root: str) -> DataFrame:
    return observations_per_year(logbook_lines(spark, root))


def nationality_spellings_query(spark: SparkSession, root: str) -> DataFrame:
    return nationality_spellings(logbook_lines(spark, root))


def sorted_nationalities_query(spark: SparkSession, root: str) -> DataFrame:
    return sorted_nationalities(logbook_lines(spark, root))


# DuckDB statements that state the same results over the stored tables.
_HEADER_AND_DATA = """
WITH hdr AS (
  SELECT string_split(replace(line, '"', ''), ',') AS names
  FROM logbook_lines WHERE contains(line, 'RecID')
  ORDER BY file_path, line_no LIMIT 1),
data AS (
  SELECT string_split(line, ',') AS f FROM logbook_lines WHERE NOT contains(line, 'RecID')),
fields AS (
  SELECT f[(SELECT list_position(names, 'Nationality') FROM hdr)] AS nationality,
         f[(SELECT list_position(names, 'Year') FROM hdr)] AS raw_year
  FROM data),
parsed AS (
  SELECT nationality, raw_year,
         CASE WHEN regexp_full_match(regexp_replace(raw_year, '^\\s+|\\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(raw_year, '^\\s+|\\s+$', '', 'g') AS INT) END AS yr
  FROM fields)
"""

CATEGORY_SAMPLE_SQL = _HEADER_AND_DATA + """
SELECT CAST(row_number() OVER (ORDER BY n NULLS FIRST) AS INT) AS rank, n AS nationality
FROM (SELECT DISTINCT replace(nationality, ' ', '') AS n FROM parsed)
ORDER BY n NULLS FIRST LIMIT 5
"""

OBSERVATION_SUMMARY_SQL = _HEADER_AND_DATA + """
SELECT count(*) AS n_rows, count(*) AS n_entries, count(DISTINCT yr) AS n_years,
       min(yr) AS oldest, max(yr) AS newest FROM parsed
"""

OBSERVATIONS_PER_YEAR_SQL = _HEADER_AND_DATA + """
SELECT yr, count(*) AS n_rows FROM parsed GROUP BY yr
"""

NATIONALITY_SPELLINGS_SQL = _HEADER_AND_DATA + """
SELECT nationality, replace(nationality, ' ', '') AS cleaned, count(*) AS n_rows
FROM parsed GROUP BY nationality
"""

SORTED_NATIONALITIES_SQL = _HEADER_AND_DATA + """
SELECT row_number() OVER (ORDER BY nationality NULLS FIRST) AS seq, nationality FROM parsed
"""

LOGBOOK_HEADER_SQL = """
WITH first AS (
  SELECT string_split(replace(line, '"', ''), ',') AS names
  FROM logbook_lines WHERE contains(line, 'RecID') ORDER BY file_path, line_no LIMIT 1)
SELECT CAST(i - 1 AS INT) AS pos, names[i] AS name
FROM first, range(1, len(names) + 1) r(i)
"""

HEADER_POSITIONS_SQL = """
WITH hdr AS (
  SELECT file_path, string_split(replace(arg_min(line, line_no), '"', ''), ',') AS fields
  FROM logbook_lines WHERE contains(line, 'RecID') GROUP BY file_path),
names AS (SELECT unnest(['RecID', 'Nationality', 'Year', 'year', 'Missing']) AS name)
SELECT file_path, name, CAST(coalesce(list_position(fields, name), 0) - 1 AS INT) AS pos
FROM hdr, names
"""

MARKER_LINES_SQL = """
SELECT file_path, line_no, line FROM logbook_lines WHERE contains(line, 'RecID')
"""
