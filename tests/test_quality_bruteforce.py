"""Raw-line quality reports against a plain-Python reading of the same lines."""

import math
import os
import re
from collections import Counter

import duckdb
import pytest

from tracescope.catalog import TRACE_TABLES
from tracescope.plans import quality

SHARD = re.compile(r"([^/]+)/part-\d{5}-of-\d{5}\.csv\.gz")
INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _fits(fmt, v):
    if v == "" or fmt == "TEXT":
        return True
    if fmt == "INTEGER":
        return bool(INT.fullmatch(v)) and -(2**63) <= int(v) < 2**63
    if fmt == "FLOAT":
        return bool(DEC.fullmatch(v)) and math.isfinite(float(v))
    return v in ("0", "1")


def _shard_lines(root):
    for path, line in duckdb.sql(f"SELECT file_path, line FROM '{root}/trace_lines.parquet'").fetchall():
        m = SHARD.fullmatch(path)
        if m and m.group(1) in TRACE_TABLES:
            yield m.group(1), line[:-1] if line.endswith("\r") else line


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_format_violations(spark, root):
    want = {}
    for table, line in _shard_lines(root):
        spec = TRACE_TABLES[table]
        c = want.setdefault(table, Counter())
        if line == "":
            c["blank"] += 1
            continue
        c["lines"] += 1
        parts = line.split(",")
        if len(parts) != spec.width:
            c["width"] += 1
        elif not all(_fits(f.fmt, v) for f, v in zip(spec.fields, parts)):
            c["format"] += 1
    got = {r.table_name: r for r in quality.format_violations_query(spark, root).collect()}
    assert set(got) == set(want)
    for t, c in want.items():
        r = got[t]
        assert (r.n_lines, r.n_blank, r.n_bad_width, r.n_bad_format) == (c["lines"], c["blank"], c["width"], c["format"])


def test_mandatory_field_gaps(spark, root):
    want = Counter()
    for table, line in _shard_lines(root):
        spec = TRACE_TABLES[table]
        parts = line.split(",")
        if line == "" or len(parts) != spec.width:
            continue
        for f, v in zip(spec.fields, parts):
            if f.mandatory and v == "":
                want[(table, f.name)] += 1
    rows = quality.mandatory_field_gaps_query(spark, root).collect()
    assert len(rows) == 25
    assert {(r.table_name, r.field): r.n_missing for r in rows} == {
        (t, f): want[(t, f)] for t, spec in TRACE_TABLES.items() for f in spec.mandatory
    }
