"""Small cases at the edges: late files, table versions, equal times, long integers, differing headers."""

import gzip
import os
import time

import pytest
from pyspark.sql import functions as F

from tracescope.catalog import MACHINE_EVENTS, TASK_EVENTS
from tracescope.functions.text import INTEGER_TEXT, integer_less
from tracescope.ingest.incremental import IncrementalTraceLoader
from tracescope.ingest.logbook import observations, parse_logbook_lines
from tracescope.plans import approx, profiling, tasks, usage
from tracescope.sources.files import scan_csv_header
from tracescope.sources.tables import VersionedTable
from tracescope.streaming import trace_streams


def test_shard_dated_long_ago_is_loaded_once(spark, tmp_path):
    folder = tmp_path / "in" / "machine_events"
    folder.mkdir(parents=True)

    def shard(number, line, age_days=0):
        path = folder / f"part-{number:05d}-of-00003.csv.gz"
        path.write_bytes(gzip.compress(line.encode()))
        then = time.time() - age_days * 86400
        os.utime(path, (then, then))

    loader = IncrementalTraceLoader(spark, str(tmp_path / "in"), str(tmp_path / "out"), tables=["machine_events"])
    assert loader.load_report().count() == 0
    shard(0, "0,5,0,p,0.5,0.5\n")
    loader.run_available()
    shard(1, "7,6,0,p,0.5,0.5\n", age_days=30)
    shard(2, "\n\n")
    loader.run_available()
    loader.run_available()
    assert sorted(r.machine_id for r in loader.table("machine_events").collect()) == [5, 6]
    assert sorted(r.n_loaded for r in loader.load_report().collect()) == [0, 1, 1]


def test_versions_beyond_six_digits_and_missing_ones(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write_version(spark.range(3), 999_999)
    table.write_version(spark.range(4), 1_000_000)
    assert table.current_version() == 1_000_000 and table.read().count() == 4
    assert table.before_batch(0, "id long").count() == 0
    with pytest.raises(FileNotFoundError):
        table.before_batch(5, "id long")


def test_stream_reads_a_table_in_parts(spark, data_dir, tmp_path):
    one = trace_streams.stream_job_state_query(spark, f"{data_dir}/sf0.001")
    spark.read.parquet(f"{data_dir}/sf0.001/job_events.parquet").repartition(3).write.parquet(str(tmp_path / "job_events.parquet"))
    parts = trace_streams.stream_job_state_query(spark, str(tmp_path))
    assert sorted(one.collect()) == sorted(parts.collect()) and one.count() > 0


def _task_events(spark, rows):
    columns = {"time": 0, "event_type": 1, "machine_id": 2}
    data = [tuple(r[columns[f.name]] if f.name in columns else 1 if f.name in ("job_id", "task_index") else None for f in TASK_EVENTS.schema) for r in rows]
    return spark.createDataFrame(data, TASK_EVENTS.schema)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(10, 1, 7), (20, 2, 7), (20, 1, 8), (50, 4, 8)], [(10, 20, 2), (20, 50, 4)]),
        ([(10, 1, 7), (10, 3, 7)], [(10, 10, 3)]),
        ([(10, 1, 7), (30, 1, 8)], [(10, None, None), (30, None, None)]),
    ],
)
def test_an_end_belongs_to_one_placement(spark, rows, expected):
    spans = tasks.task_attempt_spans(_task_events(spark, rows)).orderBy("attempt").collect()
    assert [(s.start_time, s.end_time, s.end_event_type) for s in spans] == expected


def test_capacity_ignores_changes_after_the_trace(spark):
    rows = [(0, 1, 0, "p", 0.5, 0.5), (9223372036854775807, 1, 2, "p", 1.0, 0.5)]
    assert [r.hour for r in usage.machine_hourly_capacity(spark.createDataFrame(rows, MACHINE_EVENTS.schema)).collect()] == [0]


def test_integers_of_any_length(spark):
    values = ["-100000000000000000000", "-5", "-0", "0", "005", "99999999999999999999", "100000000000000000000"]
    pairs = spark.createDataFrame([(a, b) for a in values for b in values], "a string, b string")
    for r in pairs.select("a", "b", integer_less("a", "b").alias("less")).collect():
        assert r.less == (int(r.a) < int(r.b)), r
    assert not spark.range(1).select(F.lit("123\r").rlike(INTEGER_TEXT).alias("x")).first().x


def test_headers_in_another_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("RecID,Year\n1,1790\n")
    (tmp_path / "b.csv").write_text("Year,RecID,Ship\n1800,2,x\n")
    rows = scan_csv_header(spark, str(tmp_path)).select("RecID", "Year", "Ship").collect()
    assert sorted(map(tuple, rows)) == [("1", "1790", None), ("2", "1800", "x")]


def test_unknown_column_name_is_an_error(spark):
    lines = spark.createDataFrame([("f", 1, '"RecID","Year"'), ("f", 2, "1,1790")], "file_path string, line_no long, line string")
    assert profiling.project_column(lines, "Year").first().year == "1790"
    with pytest.raises(Exception, match="no column Missing"):
        profiling.project_column(lines, "Missing").collect()


def test_sample_does_not_depend_on_the_split(spark, data_dir):
    def sample(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        return sorted(map(str, approx.sampled_task_usage_query(spark, f"{data_dir}/sf0.01").collect()))

    try:
        assert sample("128m") == sample("64k")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_quotes_inside_a_logbook_field_never_shift_columns(spark):
    # Lines made up for this test.
    rest = "British,1790,1,2,3.5,4.5,N,6,calm"
    lines = [f'1,Ship "A, B" x,{rest}', f'2,"Ship A, B",{rest}', f'3,Ship "A" x,{rest}', f'4,"Ship ""A"", B",{rest}', f"5,Ship,{rest},more", "6,Ship"]
    parsed = parse_logbook_lines(spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_path string, line_no long, line string"))
    loaded = {r.rec_id: r for r in observations(parsed).collect()}
    assert sorted(loaded) == [2, 3, 4]
    assert all((r.nationality, r.year, r.remarks) == ("British", 1790, "calm") for r in loaded.values())
    assert loaded[4].ship_name == 'Ship "A", B'


def test_repeated_windows_leave_one_gap(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/task_usage.parquet").limit(1)
    windows = [(0, 10), (0, 10), (20, 30), (20, 30), (30, 40)]
    made = rows.crossJoin(spark.createDataFrame(windows, "s long, e long")).withColumns({"start_time": F.col("s"), "end_time": F.col("e")}).drop("s", "e")
    assert [(r.gap_start, r.gap_end) for r in usage.usage_window_gaps(made).collect()] == [(10, 20)]


def test_usage_stream_drops_repeats_of_earlier_batches(spark, data_dir, tmp_path):
    rows = spark.read.parquet(f"{data_dir}/odd/task_usage.parquet")
    folder, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for delivery in (rows.filter("pmod(hash(job_id, start_time), 3) > 0"), rows, rows.limit(5)):
        delivery.write.mode("append").parquet(folder)
        report = trace_streams.usage_windows(spark, folder, out, checkpoint)
    once = trace_streams.stream_usage_windows_query(spark, f"{data_dir}/odd")
    columns = ["window_start", "n_rows", "n_machines"]
    assert sorted(report.select(columns).collect(), key=str) == sorted(once.select(columns).collect(), key=str)
    assert report.agg(F.sum("n_rows")).first()[0] == rows.filter("start_time IS NOT NULL").distinct().count()
