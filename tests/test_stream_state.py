"""Tables of latest values that streams keep: any number of batches gives what one pass over all rows gives."""

from __future__ import annotations

import pytest
from tracescope.session import scratch_path
from tracescope.sources.tables import VersionedTable
from tracescope.streaming.trace_streams import latest_values, upsert_latest

SCHEMA = "k bigint, v struct<time:bigint,x:string>"


def changes(spark, *rows):
    return spark.createDataFrame([(k, v) for k, v in rows], SCHEMA)


def values(spark, root):
    return {r.k: r.v and tuple(r.v) for r in latest_values(spark, root, SCHEMA).collect()}


def test_snapshots_and_changes_give_the_latest_values(spark):
    root = scratch_path(spark, "latest")
    assert values(spark, root) == {}
    batches = [[(1, (5, "a")), (2, None)], [(1, (4, "late")), (3, (1, None))], [(2, (7, "b")), (1, (5, "b"))], [], [(None, (1, "n"))]]
    expected = [{1: (5, "a"), 2: None}, {1: (5, "a"), 2: None, 3: (1, None)}]
    expected += [{1: (5, "b"), 2: (7, "b"), 3: (1, None)}] * 2 + [{1: (5, "b"), 2: (7, "b"), 3: (1, None), None: (1, "n")}]
    for i, (rows, state) in enumerate(zip(batches, expected)):
        for _ in range(2):  # the second time as a replay after a stop
            upsert_latest(changes(spark, *rows), root, SCHEMA, i, snapshot_every=2)
        assert values(spark, root) == state, i
    assert VersionedTable(spark, f"{root}/snapshots").versions() == [2, 4]


def test_a_missing_snapshot_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        upsert_latest(changes(spark, (1, (1, "a"))), scratch_path(spark, "latest"), SCHEMA, 3, snapshot_every=2)


def test_a_batch_writes_only_its_own_keys(spark):
    root = scratch_path(spark, "latest")
    upsert_latest(changes(spark, *[(i, (1, "a")) for i in range(100)]), root, SCHEMA, 0)
    upsert_latest(changes(spark, (7, (2, "b"))), root, SCHEMA, 1)
    assert spark.read.parquet(f"{root}/changes/000000001").count() == 1 and len(values(spark, root)) == 100
