"""Logbook reports built on the quote-aware parse, against Python's csv module."""

import csv
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from tracescope.ingest import logbook as LB

DIGITS = re.compile(r"[0-9]+")
INT = re.compile(r"-?[0-9]+")


def _records(root):
    rows = duckdb.sql(f"SELECT file_path, line_no, line FROM '{root}/logbook_lines.parquet'").fetchall()
    for path, no, line in rows:
        if line == "":
            continue
        fields = next(csv.reader([line]))
        if fields and fields[0] == "RecID":
            continue
        if len(fields) == 11:
            yield path, no, line, fields


def _year(text):
    t = text.strip()
    return int(t) if DIGITS.fullmatch(t) and int(t) < 2**31 else None


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_bad_years(spark, root):
    want = {(p, n): f[3] for p, n, _, f in _records(root) if _year(f[3]) is None}
    got = {(r.file_path, r.line_no): r.raw_year for r in LB.logbook_bad_years_query(spark, root).collect()}
    assert got == want


def test_year_nationality_counts(spark, root):
    want = Counter()
    for _, _, _, f in _records(root):
        nat = re.sub(r"\s", "", f[2]) or None
        want[(_year(f[3]), nat)] += 1
    got = {(r.yr, r.nationality): r.n_rows for r in LB.logbook_year_nationality_counts_query(spark, root).collect()}
    assert got == dict(want)


def test_duplicate_records(spark, root):
    lines = defaultdict(list)
    for _, _, line, f in _records(root):
        t = f[0].strip()
        if INT.fullmatch(t):
            lines[int(t)].append(line)
    want = {k: (len(v), len(set(v))) for k, v in lines.items() if len(v) >= 2}
    got = {r.rec_id: (r.n_lines, r.n_versions) for r in LB.logbook_duplicate_records_query(spark, root).collect()}
    assert got == want
