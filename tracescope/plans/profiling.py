"""Single-step profiling operators over the logbook text, one job each.

These are the building blocks a user chains when exploring an unfamiliar
CSV file: project a column by header name, filter on a marker, count,
de-duplicate, sort, take the smallest values, and clean or split text.
Each runs over every line of the stored ``logbook_lines`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.catalog import LOGBOOK_MARKER
from tracescope.functions.text import field_at, remove_spaces, split_fields, strip_quotes
from tracescope.operators.ordering import smallest_k as take_smallest
from tracescope.plans.logbook import column_position, data_lines, field_by_name, logbook_lines, nationalities, years
from tracescope.sources.files import cache_reuse


def project_column(lines: DataFrame, name: str = "Nationality") -> DataFrame:
    """The named column of every data line, duplicates kept; reading it fails when the header lacks the name."""
    unknown = F.raise_error(F.lit(f"the header has no column {name}"))
    field = F.when(column_position(lines, name) >= 0, field_by_name(lines, name)).otherwise(unknown)
    return data_lines(lines).select(field.alias(name.lower()))


def filter_contains(lines: DataFrame, text: str = LOGBOOK_MARKER) -> DataFrame:
    return lines.filter(F.col("line").contains(text)).select("line")


def filter_not_contains(lines: DataFrame, text: str = LOGBOOK_MARKER) -> DataFrame:
    return lines.filter(~F.col("line").contains(text)).select("line")


def distinct_values(lines: DataFrame) -> DataFrame:
    return nationalities(lines).distinct()


def count_rows(lines: DataFrame) -> DataFrame:
    return data_lines(lines).agg(F.count(F.lit(1)).alias("n_rows"))


def count_column_entries(lines: DataFrame) -> DataFrame:
    """Entries of the Year column, blanks and repeats included (equals count_rows)."""
    return years(lines).agg(F.count(F.lit(1)).alias("n_entries"))


def count_distinct_years(lines: DataFrame) -> DataFrame:
    return years(lines).agg(F.count_distinct("yr").alias("n_years"))


def year_range(lines: DataFrame) -> DataFrame:
    return years(lines).agg(F.min("yr").alias("oldest"), F.max("yr").alias("newest"))


def smallest_values(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k smallest raw nationality values (repeats kept), NULL first."""
    return take_smallest(nationalities(lines), F.col("nationality").asc_nulls_first(), k).select(
        "rank", "nationality"
    )


def split_lines(lines: DataFrame) -> DataFrame:
    f = split_fields("line")
    return lines.select(
        "line", F.size(f).cast("int").alias("n_fields"), f.alias("fields")
    )


def fields_at(lines: DataFrame, first: int = 1, second: int = 9) -> DataFrame:
    f = split_fields("line")
    return lines.select(field_at(f, first).alias(f"field_{first}"), field_at(f, second).alias(f"field_{second}"))


def unquoted_lines(lines: DataFrame) -> DataFrame:
    return lines.select(strip_quotes("line").alias("line"))


def space_free_nationalities(lines: DataFrame) -> DataFrame:
    return nationalities(lines).select("nationality", remove_spaces("nationality").alias("cleaned"))


def cached_profile(lines: DataFrame) -> DataFrame:
    """Two counts from one parse: data lines and distinct raw spellings.

    The parsed column is cached for both actions and released afterwards;
    the result is built from the two numbers, so it does not depend on the
    cache after the block.
    """
    spark = lines.sparkSession
    with cache_reuse(nationalities(lines)) as nat:
        n_rows = nat.count()
        n_spellings = nat.distinct().count()
    return spark.createDataFrame([("rows", n_rows), ("spellings", n_spellings)], "metric string, n bigint")


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(logbook_lines(spark, root))

    run.__name__ = f"{fn.__name__}_query"
    return run


project_column_query = _q(project_column)
filter_contains_query = _q(filter_contains)
filter_not_contains_query = _q(filter_not_contains)
distinct_values_query = _q(distinct_values)
count_rows_query = _q(count_rows)
count_column_entries_query = _q(count_column_entries)
count_distinct_years_query = _q(count_distinct_years)
year_range_query = _q(year_range)
smallest_k_query = _q(smallest_values)
split_fields_query = _q(split_lines)
field_at_query = _q(fields_at)
strip_quotes_query = _q(unquoted_lines)
remove_spaces_query = _q(space_free_nationalities)
cache_reuse_query = _q(cached_profile)


# DuckDB statements that state the same results over the stored tables.
_NAT = """
WITH hdr AS (SELECT string_split(replace(line, '"', ''), ',') AS names FROM logbook_lines
             WHERE contains(line, 'RecID') ORDER BY file_path, line_no LIMIT 1),
d AS (SELECT string_split(line, ',') AS f FROM logbook_lines WHERE NOT contains(line, 'RecID')),
p AS (SELECT f[(SELECT list_position(names, 'Nationality') FROM hdr)] AS nationality,
             f[(SELECT list_position(names, 'Year') FROM hdr)] AS raw_year FROM d),
y AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(raw_year, '^\\s+|\\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(raw_year, '^\\s+|\\s+$', '', 'g') AS INT) END AS yr FROM p)
"""

PROJECT_COLUMN_SQL = _NAT + "SELECT nationality FROM y"
FILTER_CONTAINS_SQL = "SELECT line FROM logbook_lines WHERE contains(line, 'RecID')"
FILTER_NOT_CONTAINS_SQL = "SELECT line FROM logbook_lines WHERE NOT contains(line, 'RecID')"
DISTINCT_VALUES_SQL = _NAT + "SELECT DISTINCT nationality FROM y"
COUNT_ROWS_SQL = _NAT + "SELECT count(*) AS n_rows FROM y"
COUNT_COLUMN_ENTRIES_SQL = _NAT + "SELECT count(*) AS n_entries FROM y"
COUNT_DISTINCT_YEARS_SQL = _NAT + "SELECT count(DISTINCT yr) AS n_years FROM y"
YEAR_RANGE_SQL = _NAT + "SELECT min(yr) AS oldest, max(yr) AS newest FROM y"
SMALLEST_K_SQL = _NAT + """
SELECT CAST(row_number() OVER (ORDER BY nationality NULLS FIRST) AS INT) AS rank, nationality FROM y
ORDER BY nationality NULLS FIRST LIMIT 5
"""
SPLIT_FIELDS_SQL = """
SELECT line, CAST(len(string_split(line, ',')) AS INT) AS n_fields,
  string_split(line, ',') AS fields FROM logbook_lines
"""
FIELD_AT_SQL = "SELECT string_split(line, ',')[2] AS field_1, string_split(line, ',')[10] AS field_9 FROM logbook_lines"
STRIP_QUOTES_SQL = "SELECT replace(line, '\"', '') AS line FROM logbook_lines"
REMOVE_SPACES_SQL = _NAT + "SELECT nationality, replace(nationality, ' ', '') AS cleaned FROM y"
CACHE_REUSE_SQL = _NAT + """
SELECT 'rows' AS metric, count(*) AS n FROM y
UNION ALL SELECT 'spellings', count(*) FROM (SELECT DISTINCT nationality FROM y)
"""
