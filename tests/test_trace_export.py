"""Exported shards: names, round trip through the loader, and rows that no line can carry."""

import collections
import math
import re

from tracescope.catalog import JOB_EVENTS, MACHINE_EVENTS, TRACE_TABLES
from tracescope.ingest.trace import ingest_table
from tracescope.sources.files import read_table
from tracescope.sources.trace_export import export_table, export_trace


def counted(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_loading_exported_shards_gives_the_tables_back(spark, data_dir, tmp_path):
    out = str(tmp_path / "shards")
    lines = export_trace(spark, f"{data_dir}/odd", out).collect()
    files = collections.defaultdict(list)
    for r in lines:
        files[r.file_path].append(r.line_no)
    assert all(sorted(numbers) == list(range(1, len(numbers) + 1)) for numbers in files.values())
    assert {t for t in TRACE_TABLES} == {f.split("/")[0] for f in files}
    assert all(re.fullmatch(r"\w+/part-[0-9]{5}-of-[0-9]{5}\.csv\.gz", f) for f in files)
    assert [f for f in files if f.startswith("machine_events")] == ["machine_events/part-00000-of-00001.csv.gz"]
    for name, table in TRACE_TABLES.items():
        left_out = spark.read.parquet(f"{out}/_quarantine/{name}").select(*table.column_names)
        loaded = ingest_table(spark, out, name, str(tmp_path / "loaded"))
        assert counted(loaded) + counted(left_out) == counted(read_table(spark, f"{data_dir}/odd", name).select(*table.column_names))


def test_rows_that_fit_no_line_are_quarantined(spark, tmp_path):
    good = (-5, None, 1, 0, "user", None, "a \"b\" é", None)
    rows = [good, good, (None, 0, 1, 0, "u", 0, "n", "l"), (1, 0, 1, 0, "", 0, "n", "l"), (1, 0, 1, 0, "u", 0, "a,b", "l"), (1, 0, 1, 0, "u", 0, "n", "l\r")]
    out = str(tmp_path / "out")
    export_table(spark.createDataFrame(rows, JOB_EVENTS.schema).repartition(3), JOB_EVENTS, out)
    assert counted(ingest_table(spark, out, "job_events", str(tmp_path / "loaded"))) == {good: 2}
    reasons = {r.reason for r in spark.read.parquet(f"{out}/_quarantine/job_events").collect()}
    assert reasons == {
        "time: missing mandatory value", "user_name: empty text", "job_name: comma or line break in text", "logical_job_name: comma or line break in text",
    }


def test_numbers_keep_their_exact_values(spark, tmp_path):
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, 1e-5, 123456789.125]
    rows = [(0, i, 0, None, v, None) for i, v in enumerate(values)] + [(0, 99, 0, None, math.inf, None), (0, 98, 0, None, None, math.nan)]
    out = str(tmp_path / "out")
    export_table(spark.createDataFrame(rows, MACHINE_EVENTS.schema), MACHINE_EVENTS, out)
    loaded = ingest_table(spark, out, "machine_events", str(tmp_path / "loaded"))
    assert [repr(r.cpus) for r in loaded.orderBy("machine_id").collect()] == [repr(v) for v in values]
    assert spark.read.parquet(f"{out}/_quarantine/machine_events").count() == 2


def test_an_empty_table_gives_shards_without_lines(spark, tmp_path):
    out = str(tmp_path / "out")
    export_table(spark.createDataFrame([], JOB_EVENTS.schema), JOB_EVENTS, out)
    assert ingest_table(spark, out, "job_events", str(tmp_path / "loaded")).count() == 0
