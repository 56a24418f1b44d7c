"""Live reports over trace tables read as streams.

Each job reads a table as a Structured Streaming file source, keeps its
progress in a checkpoint folder, and writes its result from
``foreachBatch`` into batch-numbered table versions.  A replayed batch
finds its version already committed and writes nothing, so a restart
after a stop neither loses nor repeats rows.  Late rows are accepted at any time, so no
watermark bounds the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracescope.catalog import (
    JOB_EVENTS, LOST, MACHINE_ADD, MACHINE_EVENTS, MACHINE_UPDATE, SCHEDULE, SUBMIT, TASK_EVENTS, TASK_USAGE, TRACE_END,
)
from tracescope.operators.rows import in_trace, latest
from tracescope.plans.machines import MACHINE_LATEST_STATE_SQL
from tracescope.session import scratch_path
from tracescope.sources.files import MAX_FILE_AGE
from tracescope.sources.tables import VersionedTable, exists, is_committed, write_once

MINUTE_US = 60_000_000
WINDOW_US = 300_000_000
DAY_US = 86_400_000_000
STUCK_AFTER_US = 600_000_000
SNAPSHOT_EVERY = 16  # batches


def table_stream(spark: SparkSession, folder: str, schema, file_glob: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of all Parquet files under ``folder``, however old; a batch takes all new files unless a limit is given."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def task_event_counts(
    spark: SparkSession, folder: str, out_path: str, checkpoint: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Per (minute, event_type): number of task events, repeats included.

    A streaming aggregation in complete mode: its state is one counter per
    minute and type (bounded by the trace length), and every batch writes
    the whole, small, result as the next table version.
    """
    events = table_stream(spark, folder, TASK_EVENTS.schema, file_glob)
    counts = events.groupBy(
        F.floor(F.col("time") / F.lit(MINUTE_US)).cast("bigint").alias("minute"), "event_type"
    ).agg(F.count(F.lit(1)).alias("n_events"))
    table = VersionedTable(spark, out_path)
    _run(
        counts.writeStream.outputMode("complete").foreachBatch(
            lambda df, batch_id: table.write_version(df, batch_id + 1)
        ),
        checkpoint,
    )
    return table.read()


def usage_windows(
    spark: SparkSession, folder: str, out_path: str, checkpoint: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Five-minute cluster load from task usage, repeated rows dropped across batches.

    Late rows never expire, so the distinct rows seen are stored by day beside
    the result instead of in the executors' state, and a batch is compared with
    the days that it touches.  Each batch of new rows adds its per-window partial
    sums and its distinct (window, machine) pairs; the report sums partials and
    counts machine pairs per window.
    """
    usage = table_stream(spark, folder, TASK_USAGE.schema, file_glob)
    root = out_path.rstrip("/")
    by_day = T.StructType([*TASK_USAGE.schema.fields, T.StructField("day", T.LongType())])
    stored = T.StructType([*by_day.fields, T.StructField("batch", T.LongType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session, part = batch.sparkSession, f"batch={batch_id:09d}"
        day = F.coalesce(F.floor(F.col("start_time") / F.lit(DAY_US)), F.lit(-1))
        rows = batch.withColumn("day", day.cast("bigint")).distinct()
        if exists(session, f"{root}/rows"):
            seen = session.read.schema(stored).parquet(f"{root}/rows").filter(F.col("batch") < batch_id)
            rows = rows.subtract(seen.join(rows.select("day").distinct(), "day", "left_semi").select(rows.columns))
        write_once(rows, f"{root}/rows/{part}", "day")
        new = session.read.schema(by_day).parquet(f"{root}/rows/{part}")
        w = new.withColumn("window_start", F.floor(F.col("start_time") / F.lit(WINDOW_US)) * F.lit(WINDOW_US))
        sums = w.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("cpu_rate").alias("total_cpu"))
        write_once(sums, f"{root}/partials/{part}")
        write_once(w.select("window_start", "machine_id").distinct(), f"{root}/machines/{part}")

    _run(usage.writeStream.foreachBatch(write_batch), checkpoint)
    return usage_windows_report(spark, out_path)


def usage_windows_report(spark: SparkSession, out_path: str) -> DataFrame:
    root = out_path.rstrip("/")
    partials = spark.read.schema("window_start bigint, n_rows bigint, total_cpu double").parquet(f"{root}/partials")
    machines = spark.read.schema("window_start bigint, machine_id bigint").parquet(f"{root}/machines")
    sums = partials.groupBy("window_start").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total_cpu").alias("total_cpu")
    )
    n_m = machines.groupBy("window_start").agg(F.count_distinct("machine_id").alias("n_machines"))
    return sums.join(n_m, "window_start").select(
        F.col("window_start").cast("bigint").alias("window_start"), "n_rows", "total_cpu", "n_machines"
    )


def _changes_path(root: str, batch_id: int) -> str:
    return f"{root}/changes/{batch_id:09d}"


def _state_after(spark: SparkSession, root: str, schema: str, start: int, stop: int) -> DataFrame:
    """The state after ``stop`` batches: the snapshot taken after ``start`` of them, and the changes since."""
    rows = VersionedTable(spark, f"{root}/snapshots").before_batch(start, schema)
    if stop > start:
        rows = rows.union(spark.read.schema(schema).parquet(*[_changes_path(root, i) for i in range(start, stop)]))
    key, *values = rows.columns
    return rows.groupBy(key).agg(*[F.max(c).alias(c) for c in values])


def upsert_latest(changes: DataFrame, root: str, schema: str, batch_id: int, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Add a batch to a table of each key's latest values.

    ``changes`` has the key first, then structs that start with a time, of which the largest
    counts.  A batch writes its own keys alone, whatever the size of the table; every
    ``snapshot_every`` batches the whole table is written, so reading it merges few files.
    """
    write_once(changes, _changes_path(root, batch_id))
    done = batch_id + 1
    if done % snapshot_every == 0:
        state = _state_after(changes.sparkSession, root, schema, done - snapshot_every, done)
        VersionedTable(changes.sparkSession, f"{root}/snapshots").write_version(state, done)


def latest_values(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table that :func:`upsert_latest` keeps, after all batches written so far."""
    start = VersionedTable(spark, f"{root}/snapshots").current_version() or 0
    stop = start
    while is_committed(spark, _changes_path(root, stop)):
        stop += 1
    return _state_after(spark, root, schema, start, stop)


_JOB_STATE = "job_id bigint, _last struct<time:bigint,event_type:bigint>"


def job_state(
    spark: SparkSession, folder: str, out_path: str, checkpoint: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Latest event per job; of events at one time, the larger type counts.

    Each batch is reduced to one row per job and added to the stored state (see :func:`upsert_latest`).
    """
    events = table_stream(spark, folder, JOB_EVENTS.schema, file_glob, files_per_batch)
    root = out_path.rstrip("/")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.groupBy("job_id").agg(latest("time", "event_type").alias("_last")), root, _JOB_STATE, batch_id)

    _run(events.writeStream.foreachBatch(upsert), checkpoint)
    return latest_values(spark, root, _JOB_STATE).select(
        "job_id", F.col("_last.time").alias("last_time"), F.col("_last.event_type").alias("last_event_type")
    )


_MACHINE_STATE = (
    "machine_id bigint, _last struct<time:bigint,event_type:bigint>, "
    "_p struct<time:bigint,platform_id:string>, _c struct<time:bigint,cpus:double>, "
    "_m struct<time:bigint,memory:double>"
)


def machine_state(
    spark: SparkSession, folder: str, out_path: str, checkpoint: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Live machine table kept current from streamed machine events by upserts.

    The state keeps, per machine, the latest (time, event type) and the latest
    non-null platform, CPUs and memory of add/update rows, each with its time,
    so a late row can still win.  Each batch is reduced per machine and added to
    the stored state (see :func:`upsert_latest`); the reported table is the state
    flattened, the same as the batch machine_latest_state report.
    """
    events = table_stream(spark, folder, MACHINE_EVENTS.schema, file_glob, files_per_batch)
    root = out_path.rstrip("/")
    add_or_update = F.col("event_type").isin(MACHINE_ADD, MACHINE_UPDATE)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        reduced = batch.groupBy("machine_id").agg(
            latest("time", "event_type").alias("_last"),
            latest("time", "platform_id", where=add_or_update & F.col("platform_id").isNotNull()).alias("_p"),
            latest("time", "cpus", where=add_or_update & F.col("cpus").isNotNull()).alias("_c"),
            latest("time", "memory", where=add_or_update & F.col("memory").isNotNull()).alias("_m"),
        )
        upsert_latest(reduced, root, _MACHINE_STATE, batch_id)

    _run(events.writeStream.foreachBatch(upsert), checkpoint)
    return latest_values(spark, root, _MACHINE_STATE).select(
        "machine_id",
        F.col("_last.time").alias("last_time"),
        F.col("_last.event_type").alias("last_event_type"),
        F.col("_last.event_type").isin(MACHINE_ADD, MACHINE_UPDATE).alias("is_live"),
        F.col("_p.platform_id").alias("platform_id"),
        F.col("_c.cpus").alias("cpus"),
        F.col("_m.memory").alias("memory"),
    )


_MOMENT = "job_id bigint, task_index bigint, time bigint, place int, batch bigint"
_WAIT = "job_id bigint, task_index bigint, submit_time bigint, resolved_time bigint, stuck boolean, clock bigint, batch bigint"
_SUBMISSION = ["job_id", "task_index", "submit_time"]


def _overlong(clock: F.Column, limit_us: int) -> F.Column:
    return F.coalesce("resolved_time", clock) - F.col("submit_time") > limit_us


def _newest_waits(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame:
    """Every submission as the last batch that had news of it left it."""
    waits = spark.read.schema(_WAIT).parquet(f"{root}/waits")
    if before_batch is not None:
        waits = waits.filter(F.col("batch") < before_batch)
    return waits.groupBy(*_SUBMISSION).agg(latest("batch", "resolved_time", "stuck").alias("_w")).select(
        *_SUBMISSION, "_w.resolved_time", "_w.stuck"
    )


def stuck_tasks(
    spark: SparkSession,
    folder: str,
    out_path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    limit_us: int = STUCK_AFTER_US,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Submissions of tasks that waited longer than ``limit_us`` for a machine, judged at the end of the trace.

    A wait is over when the task is placed at or after its submission, or ends later
    than it.  Each batch adds its moments to a log, works out the waits of its own
    tasks anew from that log, and writes them with a flag: an alert is raised,
    corrected or withdrawn by the newest row of its submission.  It also raises those
    that became overdue as the trace's clock, the latest time seen, moved on.
    :func:`stuck_alerts` gives the alerts that stand at any time while the stream runs.
    """
    events = table_stream(spark, folder, TASK_EVENTS.schema, file_glob, files_per_batch)
    root = out_path.rstrip("/")
    kind = F.col("event_type")
    # Of one moment, a placement ends the wait of a submission, but an end doesn't.
    place = F.when(kind == SUBMIT, 1).when(kind == SCHEDULE, 0).otherwise(2)
    moments = events.filter(in_trace("time") & kind.between(SUBMIT, LOST)).select("job_id", "task_index", "time", place.alias("place"))
    back = Window.partitionBy("job_id", "task_index").orderBy(F.desc("time"), "place").rowsBetween(Window.unboundedPreceding, 0)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session, part = batch.sparkSession, f"batch={batch_id:09d}"
        write_once(batch.distinct(), f"{root}/moments/{part}")
        log = session.read.schema(_MOMENT).parquet(f"{root}/moments").filter(F.col("batch") <= batch_id)
        new_tasks = log.filter(F.col("batch") == batch_id).select("job_id", "task_index").distinct()
        clock_before, clock = (
            log.agg(F.max(F.when(F.col("batch") < batch_id, F.col("time"))), F.max("time")).first()
        )
        known = log.join(new_tasks, ["job_id", "task_index"], "left_semi").drop("batch").distinct()
        resolved = F.last(F.when(F.col("place") != 1, F.col("time")), ignorenulls=True).over(back)
        waits = known.withColumn("resolved_time", resolved).filter("place = 1").select(
            "job_id", "task_index", F.col("time").alias("submit_time"), "resolved_time"
        )
        if clock_before is not None:
            overdue = F.col("submit_time").between(clock_before - limit_us, clock - limit_us - 1) & F.col("resolved_time").isNull()
            others = _newest_waits(session, root, batch_id).filter(overdue).join(new_tasks, ["job_id", "task_index"], "left_anti")
            waits = waits.union(others.drop("stuck"))
        now = F.lit(clock).cast("bigint")
        write_once(waits.withColumn("stuck", _overlong(now, limit_us)).withColumn("clock", now), f"{root}/waits/{part}")

    _run(moments.writeStream.foreachBatch(write_batch), checkpoint)
    # Nothing more is to come: who still waits has waited until the end of the trace.
    return _newest_waits(spark, root).filter(_overlong(F.lit(TRACE_END), limit_us)).drop("stuck")


def stuck_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """The alerts of :func:`stuck_tasks` that stand after the batches written so far."""
    return _newest_waits(spark, out_path.rstrip("/")).filter("stuck").drop("stuck")


def _stream_entry(job, table: str, name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        base = scratch_path(spark, name)
        # A pattern, since a stream's path may otherwise only be a folder: the table can be one file or a folder of parts.
        return job(spark, f"{root}/{table}.parque[t]", f"{base}/out", f"{base}/_checkpoint")

    run.__name__ = f"{name}_query"
    return run


stream_task_event_counts_query = _stream_entry(task_event_counts, "task_events", "stream_task_event_counts")
stream_usage_windows_query = _stream_entry(usage_windows, "task_usage", "stream_usage_windows")
stream_job_state_query = _stream_entry(job_state, "job_events", "stream_job_state")
stream_machine_state_query = _stream_entry(machine_state, "machine_events", "stream_machine_state")
stream_stuck_tasks_query = _stream_entry(stuck_tasks, "task_events", "stream_stuck_tasks")

STREAM_TASK_EVENT_COUNTS_SQL = """
SELECT CAST(floor(time / 60000000) AS BIGINT) AS minute, event_type, count(*) AS n_events FROM task_events GROUP BY ALL
"""

STREAM_USAGE_WINDOWS_SQL = """
SELECT CAST(floor(start_time / 300000000) * 300000000 AS BIGINT) AS window_start, count(*) AS n_rows,
  sum(cpu_rate) AS total_cpu, count(DISTINCT machine_id) AS n_machines
FROM (SELECT DISTINCT * FROM task_usage) GROUP BY ALL
"""

STREAM_JOB_STATE_SQL = """
SELECT job_id, max(time) AS last_time,
  max(event_type) FILTER (WHERE (job_id, time) IN (SELECT (job_id, max(time)) FROM job_events GROUP BY job_id))
    AS last_event_type
FROM job_events GROUP BY job_id
"""

STREAM_MACHINE_STATE_SQL = MACHINE_LATEST_STATE_SQL

STREAM_STUCK_TASKS_SQL = """
WITH s AS (SELECT DISTINCT job_id, task_index, time FROM task_events WHERE event_type = 0 AND time BETWEEN 600000000 AND 2506200000000),
w AS (
  SELECT s.job_id, s.task_index, s.time AS submit_time, min(e.time) AS resolved_time
  FROM s LEFT JOIN task_events e ON e.job_id = s.job_id AND e.task_index = s.task_index AND e.time <= 2506200000000
    AND (e.event_type = 1 AND e.time >= s.time OR e.event_type BETWEEN 2 AND 6 AND e.time > s.time)
  GROUP BY ALL)
SELECT * FROM w WHERE coalesce(resolved_time, 2506200000000) - submit_time > 600000000
"""
