"""Hand-made inputs for the text operators and the logbook reports.

The logbook lines below are made up for these tests; they hold the damage
the operators must survive: quoted commas, a data row mentioning the
header marker, stray spaces, a blank line and a short row.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tracescope.functions.text import (
    csv_field_count, field_at, is_float_text, is_integer_text, remove_spaces, split_fields, year_value,
)
from tracescope.ingest.logbook import observations, parse_logbook_lines
from tracescope.plans import logbook as L
from tracescope.plans import profiling as P

LINES = [
    '"RecID","Note","Nationality","Year"',
    "1,ok,British ,1790",
    "2,ok, British,1790",
    "3,ok,Du tch,1801",
    '4,"a, b","Spanish",1755',
    "5,see RecID 1,French,NA",
    "",
    "6,ok,,",
    "7,short",
]


@pytest.fixture()
def lines(spark):
    rows = [("log/a.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_header_discovery(lines):
    got = [tuple(r) for r in L.logbook_header(lines).orderBy("pos").collect()]
    assert got == [(0, "RecID"), (1, "Note"), (2, "Nationality"), (3, "Year")]


def test_no_marker_gives_no_header(lines):
    assert L.logbook_header(lines, marker="Missing").count() == 0


def test_header_positions(lines):
    got = {r.name: r.pos for r in L.header_positions(lines).collect()}
    assert got == {"RecID": 0, "Nationality": 2, "Year": 3, "year": -1, "Missing": -1}


def test_marker_filters(lines):
    assert P.filter_contains(lines).count() == 2
    kept = [r.line for r in P.filter_not_contains(lines).collect()]
    assert len(kept) == 7 and "" in kept and not any("RecID" in x for x in kept)


def test_split_and_field_at(spark):
    df = spark.createDataFrame([('4,"a, b","Spanish",1755',), ("6,ok,,",), ("7,short",)], "line string")
    rows = df.select(split_fields("line").alias("f"), field_at(split_fields("line"), 2).alias("x")).collect()
    assert len(rows[0].f) == 5 and rows[0].f[2] == ' b"'
    assert rows[1].f == ["6", "ok", "", ""]
    assert rows[2].x is None


def test_project_unknown_column_raises(spark):
    df = spark.createDataFrame([("a",)], "Nationality string")
    with pytest.raises(AnalysisException):
        df.select("Missing").collect()


def test_category_sample_nulls_first(lines):
    got = [r.nationality for r in L.category_sample(lines).orderBy("rank").collect()]
    # The short row has no nationality (NULL) and the empty field stays ''.
    # Naive splitting shifts the quoted record's fields; the marker row is dropped.
    assert got == [None, "", "British", "Dutch", 'b"']


def test_observation_summary(lines):
    r = L.observation_summary(lines).collect()[0]
    assert (r.n_rows, r.n_entries, r.n_years, r.oldest, r.newest) == (7, 7, 2, 1790, 1801)


def test_sorted_nationalities_is_a_full_order(lines):
    rows = L.sorted_nationalities(lines).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, 8))
    values = [r.nationality for r in rows]
    nulls = values.count(None)
    assert nulls == 2 and all(v is None for v in values[:nulls])
    assert values[nulls:] == sorted(values[nulls:])


def test_remove_spaces_is_idempotent(spark):
    df = spark.createDataFrame([(" a b\tc ",), (" x",), (None,)], "s string")
    once = df.select(remove_spaces("s").alias("s"))
    twice = once.select(remove_spaces("s").alias("s"))
    assert once.collect() == twice.collect()
    assert once.collect()[0].s == "ab\tc"


def test_number_formats(spark):
    df = spark.createDataFrame(
        [("12",), ("-7",), ("9223372036854775807",), ("9223372036854775808",), ("1.5",), ("1e3",), (".5",),
         ("abc",), ("inf",), ("NaN",), ("1e999",), ("",)],
        "s string",
    )
    got = {r.s: (r.i, r.f) for r in df.select("s", is_integer_text("s").alias("i"), is_float_text("s").alias("f")).collect()}
    assert got["12"] == (True, True) and got["-7"] == (True, True)
    assert got["9223372036854775807"][0] and not got["9223372036854775808"][0]
    assert got["1.5"] == (False, True) and got["1e3"][1] and got[".5"][1]
    assert not any(got[x][1] for x in ("abc", "inf", "NaN", "1e999", ""))


def test_year_values(spark):
    df = spark.createDataFrame(
        [(" 1790",), ("\t1791 ",), ("1790.0",), ("17O5",), ("c.1790",), ("NA",), ("",), (None,), ("17 90",)], "y string"
    )
    got = [r.v for r in df.select(year_value("y").alias("v")).collect()]
    assert got == [1790, 1791, None, None, None, None, None, None, None]


def test_csv_field_count_honours_quotes(spark):
    df = spark.createDataFrame([('1,"a, b",c',), ('1,"say ""hi"", ok",c',), ("a,b,",), ("",)], "line string")
    assert [r.n for r in df.select(csv_field_count("line").alias("n")).collect()] == [3, 3, 3, 1]


def test_csv_field_count_on_a_very_long_quoted_field(spark):
    line = '1,"' + "calm, clear " * 100_000 + '""x""",3'
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(csv_field_count("line").alias("n")).first().n == 3


def test_logbook_parse_quotes_and_headers(spark):
    header = '"RecID","ShipName","Nationality","Year","Month","Day","Latitude","Longitude","WindDirection","WindForce","Remarks"'
    rows = [
        header,
        '1,Ship,British,1790,5,6,1.5,-2.5,N,3,"calm, clear"',
        '2,Ship,Dutch, 1791 ,x,6,abc,-2.5,N,3,"see RecID ""1"""',
        "3,Ship,French",
        header,
        "",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(rows)], "file_path string, line_no bigint, line string")
    parsed = parse_logbook_lines(df)
    obs = observations(parsed).orderBy("rec_id").collect()
    assert [o.rec_id for o in obs] == [1, 2]
    assert obs[0].remarks == "calm, clear" and obs[0].latitude == 1.5
    assert obs[1].year == 1791 and obs[1].month is None and obs[1].latitude is None
    assert obs[1].remarks == 'see RecID "1"'
    bad = parsed.filter(~F.col("ok")).collect()
    assert [(b.line_no, b.n_fields) for b in bad] == [(4, 3)]
