"""Property tests of the text expressions against Python on generated lines."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tracescope.functions.text import csv_field_count, remove_spaces, split_fields, year_value

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\t1')), max_size=8)
ROW = st.lists(FIELD, min_size=1, max_size=6)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _csv_line(fields):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return buf.getvalue()


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_csv_field_count_matches_python_csv(spark, rows):
    lines = [_csv_line(r) for r in rows]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.n for r in df.select(csv_field_count("line").alias("n")).collect()]
    assert got == [len(next(csv.reader([x]))) for x in lines]


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab, \t")), max_size=12), min_size=1, max_size=40))
def test_split_and_spaces_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(
        split_fields("s").alias("f"), remove_spaces("s").alias("c"), remove_spaces(remove_spaces("s")).alias("cc")
    ).collect()
    assert [r.f for r in rows] == [t.split(",") for t in texts]
    assert [r.c for r in rows] == [t.replace(" ", "") for t in texts]
    assert all(r.c == r.cc for r in rows)


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789 \t.-x")), max_size=8), min_size=1, max_size=40))
def test_year_value_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.y for r in df.select(year_value("s").alias("y")).collect()]

    def want(t):
        s = t.strip()
        return int(s) if s.isdigit() and s.isascii() and int(s) < 2**31 else None

    assert got == [want(t) for t in texts]
