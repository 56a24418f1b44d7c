"""Shard and logbook loading, incremental loading and streams, on files the tests write.

All trace rows and logbook lines here are made up for the tests.
"""

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tracescope.ingest.incremental import IncrementalTraceLoader
from tracescope.ingest.logbook import ingest_logbook
from tracescope.ingest.trace import ingest_table
from tracescope.plans.attributes import MERGE_FROM, MERGE_TO, attributes_as_of, merge_attributes_job
from tracescope.sources.files import read_numbered_lines
from tracescope.sources.trace_csv import head_in_file_order, scan_trace_table
from tracescope.streaming import trace_streams

BIG = 2**63 - 1


def _write(path, lines, gz=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opener = gzip.open if gz else open
    with opener(path, "wt", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def shards():
    root = tempfile.mkdtemp(prefix="run-")
    first = ["600000000,,6000000001,0,u1,1,j,l"]
    second = [f"{700000000 + i},,{6000000002 + i},1,u2,2,j,l" for i in range(2000)]
    second += [
        "",
        f"{BIG},,5987654321,4,u3,0,j,l\r",
        "x,,6000000009,0,u,0,j,l",
        "800000000,,6000000009,0,u,0",
        ",,6000000010,0,u,0,j,l",
    ]
    _write(f"{root}/job_events/part-00000-of-00002.csv.gz", first)
    _write(f"{root}/job_events/part-00001-of-00002.csv.gz", second)
    _write(f"{root}/job_events/part-00001-of-00002.csv.gz.tmp", ["1,,1,0,u,0,j,l"], gz=False)
    _write(f"{root}/job_events/_SUCCESS", [], gz=False)
    _write(f"{root}/machine_events/part-00000-of-00001.csv", ["0,4294967297,0,p,0.5,0.25", "5,1,1,,,"], gz=False)
    _write(f"{root}/machine_attributes/part-00000-of-00001.csv.gz", ["0,1,a,v,0", "10,1,a,,1", "5,2,b,3,"])
    return root


def test_ingest_job_events(spark, shards):
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    rows = ingest_table(spark, shards, "job_events", out).collect()
    assert len(rows) == 2002
    assert any(r.time == BIG and r.job_id == 5987654321 for r in rows)
    assert not any(r.job_id == 1 for r in rows)  # the stray .tmp copy is not read
    bad = spark.read.parquet(f"{out}/_quarantine/job_events").orderBy("line_no").collect()
    assert [(b.file_path, b.line_no) for b in bad] == [
        ("job_events/part-00001-of-00002.csv.gz", 2003),
        ("job_events/part-00001-of-00002.csv.gz", 2004),
        ("job_events/part-00001-of-00002.csv.gz", 2005),
    ]
    assert all(b.reason for b in bad)


def test_plain_machine_file_and_big_ids(spark, shards):
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    rows = ingest_table(spark, shards, "machine_events", out).orderBy("time").collect()
    assert [(r.machine_id, r.cpus, r.platform_id) for r in rows] == [(4294967297, 0.5, "p"), (1, None, None)]


def test_booleans_zero_one(spark, shards):
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    rows = ingest_table(spark, shards, "machine_attributes", out).orderBy("time").collect()
    assert [(r.time, r.attribute_deleted) for r in rows] == [(0, False), (10, True)]
    scanned = scan_trace_table(spark, shards, "machine_attributes").orderBy("time").collect()
    assert [r.attribute_deleted for r in scanned] == [False, None, True]


def test_file_order_across_uneven_shards(spark, shards):
    scan = scan_trace_table(spark, shards, "job_events", with_position=True)
    first = [r.job_id for r in head_in_file_order(scan, 3).collect()]
    assert first == [6000000001, 6000000002, 6000000003]


def test_line_numbers_of_split_plain_file(spark):
    root = tempfile.mkdtemp(prefix="run-")
    _write(f"{root}/t/big.txt", [f"line {i:07d}" for i in range(200_000)], gz=False)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        lines = read_numbered_lines(spark, f"{root}/t")
        bad = lines.filter(F.col("line") != F.format_string("line %07d", F.col("line_no") - 1)).count()
        assert lines.count() == 200_000 and bad == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_logbook_load(spark):
    root = tempfile.mkdtemp(prefix="run-")
    header = '"RecID","ShipName","Nationality","Year","Month","Day","Latitude","Longitude","WindDirection","WindForce","Remarks"'
    _write(f"{root}/logbook/a.csv", [header, '1,S,British,1790,1,2,3.5,4.5,N,5,"a, b"', "", "2,S"], gz=False)
    _write(f"{root}/logbook/b.csv", [header, "3,S,Dutch,NA,1,2,3.5,4.5,N,5,x", header], gz=False)
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    rows = ingest_logbook(spark, root, out).orderBy("rec_id").collect()
    assert [(r.rec_id, r.year, r.remarks) for r in rows] == [(1, 1790, "a, b"), (3, None, "x")]
    q = spark.read.parquet(f"{out}/_quarantine").collect()
    assert [(r.file_path, r.line_no) for r in q] == [("logbook/a.csv", 4)]


def test_incremental_load_resumes_exactly(spark, shards):
    watch = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    names = sorted(os.listdir(f"{shards}/job_events"))
    os.makedirs(f"{watch}/job_events")
    for name in names:
        with open(f"{shards}/job_events/{name}", "rb") as src, open(f"{watch}/job_events/{name}", "wb") as dst:
            dst.write(src.read())
        IncrementalTraceLoader(spark, watch, out, tables=["job_events"]).run_available()
    # A further run with nothing new changes nothing.
    loader = IncrementalTraceLoader(spark, watch, out, tables=["job_events"])
    loader.run_available()
    report = {r.file_path: r.n_loaded for r in loader.load_report().collect()}
    assert report == {"job_events/part-00000-of-00002.csv.gz": 1, "job_events/part-00001-of-00002.csv.gz": 2001}
    batch = ingest_table(spark, shards, "job_events", tempfile.mkdtemp(prefix="run-") + "/b")
    assert sorted(map(tuple, loader.table("job_events").collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_streams_restart_without_loss_or_repeat(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    staged = tempfile.mkdtemp(prefix="run-")
    events = spark.read.parquet(f"{src}/task_events.parquet")
    parts = events.randomSplit([0.3, 0.3, 0.4], seed=3)
    out = tempfile.mkdtemp(prefix="run-")
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(f"{staged}/task_events")
        result = trace_streams.task_event_counts(
            spark, f"{staged}/task_events", f"{out}/counts", f"{out}/ckpt", file_glob="*.parquet"
        )
    want = events.groupBy(F.floor(F.col("time") / 60_000_000).cast("bigint").alias("minute"), "event_type").count()
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, want.collect()))


def test_merge_is_idempotent(spark, data_dir):
    changes = spark.read.parquet(os.path.join(data_dir, "sf0.001", "machine_attributes.parquet"))
    path = tempfile.mkdtemp(prefix="run-") + "/attrs"
    first = sorted(map(tuple, merge_attributes_job(spark, changes, path).collect()), key=str)
    again = sorted(map(tuple, merge_attributes_job(spark, changes, path).collect()), key=str)
    want = sorted(map(tuple, attributes_as_of(changes, MERGE_TO).collect()), key=str)
    assert first == again == want and MERGE_FROM < MERGE_TO


def test_write_once_skips_committed_and_completes_unfinished(spark):
    from tracescope.sources.tables import VersionedTable, is_committed, write_once

    root = tempfile.mkdtemp(prefix="run-")
    df = spark.range(5).toDF("x")
    write_once(df, f"{root}/batch=1")
    write_once(df, f"{root}/batch=1")  # a replay of the same batch
    assert spark.read.parquet(f"{root}/batch=1").count() == 5
    # A failed attempt leaves a folder without its commit marker; the retry completes it.
    os.makedirs(f"{root}/batch=2/_temporary")
    assert not is_committed(spark, f"{root}/batch=2")
    write_once(df, f"{root}/batch=2")
    assert is_committed(spark, f"{root}/batch=2") and spark.read.parquet(f"{root}/batch=2").count() == 5
    table = VersionedTable(spark, f"{root}/table")
    assert table.current_version() is None
    table.commit(df)
    table.commit(df.filter("x < 2"))
    assert table.versions() == [1, 2] and table.read().count() == 2 and table.read(1).count() == 5
