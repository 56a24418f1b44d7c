"""Resource-usage reports from the task-usage measurements.

task_usage is the largest trace table: one row per task per measurement
window (at most 300 s) on a machine.  One long-running service job holds a
large share of the rows, so every per-job aggregate relies on Spark's
map-side partial aggregation, and joins keyed by job rely on adaptive
skew-join splitting rather than on one task per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracescope.catalog import MACHINE_ADD, MACHINE_UPDATE, TRACE_END, TRACE_START, US_PER_HOUR
from tracescope.operators.ordering import smallest_k
from tracescope.operators.rows import cpu_seconds, distinct_rows, latest
from tracescope.plans.jobs import task_events
from tracescope.plans.machines import machine_events
from tracescope.plans.tasks import TASK_ATTEMPT_SPANS_SQL, task_attempt_spans
from tracescope.session import scratch_path
from tracescope.sources.files import read_table

TASK = ["job_id", "task_index"]
TRACE_HOURS = 696


def task_usage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_usage")


def usage_rows(usage: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Usage rows with exact repeats removed.

    De-duplication shuffles the whole table, so a pipeline that runs several
    reports should write the de-duplicated table once
    (:func:`write_deduplicated`) and pass it with ``deduplicated=True``.
    """
    return usage if deduplicated else distinct_rows(usage)


def write_deduplicated(usage: DataFrame, path: str) -> DataFrame:
    """Write task_usage without exact repeated rows to ``path`` and return it."""
    distinct_rows(usage).write.mode("errorifexists").parquet(path)
    return usage.sparkSession.read.parquet(path)


def task_usage_summary(usage: DataFrame, deduplicated: bool = False) -> DataFrame:
    u = usage_rows(usage, deduplicated)
    return u.groupBy(*TASK).agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.sum(cpu_seconds()).alias("cpu_seconds"),
        F.avg("cpu_rate").alias("mean_cpu_rate"),
        F.max("maximum_memory_usage").alias("peak_memory"),
        F.count_distinct("machine_id").alias("n_machines"),
    )


def job_cpu_usage(usage: DataFrame, deduplicated: bool = False) -> DataFrame:
    u = usage_rows(usage, deduplicated)
    return u.groupBy("job_id").agg(
        F.sum(cpu_seconds()).alias("cpu_seconds"),
        F.count_distinct("task_index").alias("n_tasks"),
        F.count(F.lit(1)).alias("n_windows"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )


def top_jobs_by_cpu(usage: DataFrame, k: int = 20, deduplicated: bool = False) -> DataFrame:
    per_job = (
        usage_rows(usage, deduplicated)
        .groupBy("job_id")
        .agg(F.sum(cpu_seconds()).alias("cpu_seconds"))
        .filter(F.col("cpu_seconds").isNotNull())
    )
    return smallest_k(per_job, [F.col("cpu_seconds").desc(), F.col("job_id").asc()], k).select(
        "rank", "job_id", "cpu_seconds"
    )


def latest_requests(events: DataFrame) -> DataFrame:
    """Per task: the non-null CPU and memory request of its latest row having one."""
    ev = distinct_rows(events)
    return ev.groupBy(*TASK).agg(
        latest("time", "cpu_request", where=F.col("cpu_request").isNotNull()).alias("_c"),
        latest("time", "memory_request", where=F.col("memory_request").isNotNull()).alias("_m"),
    ).select(*TASK, F.col("_c.cpu_request").alias("cpu_request"), F.col("_m.memory_request").alias("memory_request"))


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def requested_vs_used(events: DataFrame, usage: DataFrame, deduplicated: bool = False) -> DataFrame:
    used = usage_rows(usage, deduplicated).groupBy(*TASK).agg(
        F.avg("cpu_rate").alias("mean_cpu_rate"), F.avg("canonical_memory_usage").alias("mean_memory")
    )
    req = latest_requests(events).filter(F.col("cpu_request").isNotNull())
    return used.join(req, TASK).select(
        *TASK,
        "cpu_request",
        "mean_cpu_rate",
        _ratio("mean_cpu_rate", "cpu_request").alias("cpu_ratio"),
        "memory_request",
        "mean_memory",
        _ratio("mean_memory", "memory_request").alias("memory_ratio"),
    )


def memory_over_request(events: DataFrame, usage: DataFrame, deduplicated: bool = False) -> DataFrame:
    req = distinct_rows(events).groupBy(*TASK).agg(F.max("memory_request").alias("max_request")).filter(
        F.col("max_request").isNotNull()
    )
    u = usage_rows(usage, deduplicated).select(*TASK, "maximum_memory_usage")
    over = F.col("maximum_memory_usage") > F.col("max_request")
    return (
        u.join(req, TASK)
        .groupBy(*TASK)
        .agg(
            F.first("max_request").alias("max_request"),
            F.max("maximum_memory_usage").alias("peak_memory"),
            F.count(F.when(over, F.lit(1))).alias("n_over"),
        )
        .filter(F.col("n_over") > 0)
    )


def hourly_shares(usage: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Each usage window split over the trace hours it overlaps, with the
    overlap length.  Windows are at most 300 s, so a row yields one or two
    rows; a malformed long window is clipped to the trace hours."""
    u = usage_rows(usage, deduplicated).filter(F.col("end_time") > F.col("start_time"))
    first = F.floor((F.col("start_time") - F.lit(TRACE_START)) / F.lit(US_PER_HOUR))
    last = F.floor((F.col("end_time") - F.lit(1) - F.lit(TRACE_START)) / F.lit(US_PER_HOUR))
    lo = F.greatest(first, F.lit(0)).cast("int")
    hi = F.least(last, F.lit(TRACE_HOURS - 1)).cast("int")
    spread = u.withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_lo") <= F.col("_hi"))
    exploded = spread.withColumn("hour", F.explode(F.sequence("_lo", "_hi")))
    h_start = F.lit(TRACE_START) + F.col("hour").cast("long") * F.lit(US_PER_HOUR)
    overlap = F.least(F.col("end_time"), h_start + F.lit(US_PER_HOUR)) - F.greatest(F.col("start_time"), h_start)
    return exploded.withColumn("overlap_us", overlap)


def cluster_hourly_usage(usage: DataFrame, deduplicated: bool = False) -> DataFrame:
    s = hourly_shares(usage, deduplicated)
    return s.groupBy("hour").agg(
        F.sum(F.col("cpu_rate") * F.col("overlap_us") / F.lit(float(US_PER_HOUR))).alias("avg_cpu"),
        F.sum(F.col("canonical_memory_usage") * F.col("overlap_us") / F.lit(float(US_PER_HOUR))).alias("avg_memory"),
    )


def machine_hourly_utilization(usage: DataFrame, machines: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per machine and hour: CPU used by its tasks against the machine's capacity.

    Capacity is an as-of lookup: each capacity change applies from the first
    hour starting at or after it.  Change points and usage hours of a machine
    are unioned and a per-machine window carries the latest change forward;
    a machine has at most one row per hour, so its window stays small.
    """
    used = (
        hourly_shares(usage, deduplicated)
        .groupBy("machine_id", "hour")
        .agg(F.sum(F.col("cpu_rate") * F.col("overlap_us") / F.lit(float(US_PER_HOUR))).alias("avg_cpu"))
    )
    return with_capacity(used, machine_hourly_capacity(machines)).select(
        "machine_id",
        "hour",
        "avg_cpu",
        "capacity",
        F.when(F.col("capacity") != 0, F.col("avg_cpu") / F.col("capacity")).alias("utilization"),
    )


def machine_hourly_capacity(machines: DataFrame) -> DataFrame:
    """Capacity change points: (machine, first hour it applies, latest (time, cpus))."""
    return (
        distinct_rows(machines)
        .filter(F.col("event_type").isin(MACHINE_ADD, MACHINE_UPDATE) & F.col("cpus").isNotNull())
        .withColumn(
            "hour",
            F.greatest(
                F.lit(0),
                F.ceil((F.col("time") - F.lit(TRACE_START)) / F.lit(float(US_PER_HOUR))),
            ),
        )
        # Changes after the trace have hours beyond an int.
        .filter(F.col("hour") < TRACE_HOURS)
        .withColumn("hour", F.col("hour").try_cast("int"))
        .groupBy("machine_id", "hour")
        .agg(latest("time", "cpus").alias("_cap"))
    )


def with_capacity(per_hour: DataFrame, changes: DataFrame) -> DataFrame:
    """Attach to (machine, hour) rows the capacity of the latest change at or before
    the hour's start, by carrying change points forward in a per-machine window;
    a machine has at most one row per hour, so its window stays small."""
    cols = [c for c in per_hour.columns if c not in ("machine_id", "hour")]
    events = per_hour.select(
        "machine_id", "hour", *cols,
        F.lit(None).cast("struct<time:bigint,cpus:double>").alias("_cap"), F.lit(1).alias("_kind"),
    ).unionByName(
        changes.select(
            "machine_id", "hour", *[F.lit(None).cast(per_hour.schema[c].dataType).alias(c) for c in cols],
            "_cap", F.lit(0).alias("_kind"),
        )
    )
    w = Window.partitionBy("machine_id").orderBy("hour", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = events.withColumn("capacity", F.last("_cap", ignorenulls=True).over(w)["cpus"])
    return carried.filter(F.col("_kind") == 1).drop("_cap", "_kind")


def placement_requests(events: DataFrame) -> DataFrame:
    """Task placements with the CPU requested when each started.

    A placement runs from its start to its end, or, when its end is unknown,
    to the task's next placement or the end of the trace.  The request is the
    task's latest non-null ``cpu_request`` at or before the start (ties: the
    larger); it is carried forward with a per-task window over request rows
    and placements, so no placement is paired with every request row.
    """
    spans = task_attempt_spans(events)
    nxt = Window.partitionBy(*TASK).orderBy("attempt")
    spans = spans.withColumn(
        "stop", F.coalesce("end_time", F.lead("start_time").over(nxt), F.lit(TRACE_END))
    ).filter(F.col("machine_id").isNotNull())
    requests = (
        distinct_rows(events)
        .filter(F.col("cpu_request").isNotNull())
        .groupBy(*TASK, "time")
        .agg(F.max("cpu_request").alias("_req"))
    )
    rows = spans.select(*TASK, F.col("start_time").alias("time"), "machine_id", "stop", F.lit(1).alias("_kind"),
                        F.lit(None).cast("double").alias("_req")).unionByName(
        requests.select(*TASK, "time", F.lit(None).cast("bigint").alias("machine_id"),
                        F.lit(None).cast("bigint").alias("stop"), F.lit(0).alias("_kind"), "_req")
    )
    w = Window.partitionBy(*TASK).orderBy("time", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = rows.withColumn("cpu_request", F.last("_req", ignorenulls=True).over(w))
    return carried.filter(F.col("_kind") == 1).select(
        *TASK, "machine_id", F.col("time").alias("start_time"), F.col("stop").alias("end_time"), "cpu_request"
    )


def machine_overcommit(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Per machine and trace hour: CPU requested by the placements running on it,
    weighted by the share of the hour they ran, against the machine's capacity.

    A placement adds its request where it starts and takes it away where it ends,
    so it is four rows at most, however long it runs.  Running sums per machine
    give every hour's level; a machine has at most one row an hour.
    """
    p = placement_requests(events).withColumns(
        {"_from": F.greatest("start_time", F.lit(TRACE_START)) - TRACE_START, "_to": F.least("end_time", F.lit(TRACE_END)) - TRACE_START}
    )
    hours = {"_lo": F.expr(f"int(_from div {US_PER_HOUR})"), "_hi": F.expr(f"int((_to - 1) div {US_PER_HOUR})")}
    p = p.filter("_from < _to").withColumns(hours)
    one, request = F.lit(1), F.coalesce("cpu_request", F.lit(0.0))
    known = F.col("cpu_request").isNotNull().cast("int")

    def change(hour: F.Column, n: F.Column, full: F.Column, share_us: F.Column) -> F.Column:
        """``full`` counts from ``hour`` on, the share of an hour in this one only."""
        return F.struct(
            hour.alias("hour"), n.alias("n"), (n * known).alias("known"), (full * request).alias("full"),
            (share_us / F.lit(float(US_PER_HOUR)) * request).alias("part"),
        )

    none = F.lit(0)
    first_us = F.least(F.col("_to"), (F.col("_lo") + 1) * F.lit(US_PER_HOUR)) - F.col("_from")
    last_us = F.when(F.col("_lo") < F.col("_hi"), F.col("_to") - F.col("_hi") * F.lit(US_PER_HOUR)).otherwise(none)
    inner = (F.col("_lo") < F.col("_hi")).cast("int")
    changes = F.array(
        change(F.col("_lo"), one, none, first_us),
        change(F.col("_lo") + 1, none, inner, none),
        change(F.col("_hi"), none, -inner, last_us),
        change(F.col("_hi") + 1, -one, none, none),
    )
    totals = ["n", "known", "full"]
    by_hour = p.select("machine_id", F.inline(changes)).groupBy("machine_id", "hour").agg(*[F.sum(c).alias(c) for c in [*totals, "part"]])
    w = Window.partitionBy("machine_id").orderBy("hour")
    levels = by_hour.select("machine_id", "hour", "part", F.lead("hour").over(w).alias("_next"), *[F.sum(c).over(w).alias(c) for c in totals])
    each = levels.filter("n > 0").withColumn("_hour", F.explode(F.expr("sequence(hour, _next - 1)")))
    total = F.col("full") + F.when(F.col("_hour") == F.col("hour"), F.col("part")).otherwise(0.0)
    requested = each.select(
        "machine_id", F.col("_hour").alias("hour"), F.when(F.col("known") > 0, total).alias("requested_cpu"), F.col("n").alias("n_placements")
    )
    capacity = machine_hourly_capacity(machines)
    return with_capacity(requested, capacity).select(
        "machine_id", "hour", "n_placements", "requested_cpu", "capacity",
        F.when(F.col("capacity") != 0, F.col("requested_cpu") / F.col("capacity")).alias("overcommit"),
    )


def usage_window_gaps(usage: DataFrame, bucket_us: int = US_PER_HOUR, deduplicated: bool = False) -> DataFrame:
    """Periods in which a task's measurements stop and later resume.

    A gap lies before a row whose start exceeds the largest end seen so far
    for the task (rows by start, then end).  The running maximum is carried
    across time buckets: one small window over a task's bucket maxima gives
    each bucket the largest end before it, and the window over rows runs
    per (task, bucket).  A task with a huge number of rows is therefore
    never ordered whole in one task slot.
    """
    u = usage_rows(usage, deduplicated).select(*TASK, "start_time", "end_time").withColumn(
        "_b", F.floor(F.col("start_time") / F.lit(bucket_us))
    )
    # Repeated rows don't change a maximum, so this side needs no de-duplication.
    bucket = F.floor(F.col("start_time") / F.lit(bucket_us)).alias("_b")
    per_bucket = usage.groupBy(*TASK, bucket).agg(F.max("end_time").alias("_bmax"))
    earlier = Window.partitionBy(*TASK).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*TASK, "_b", F.max("_bmax").over(earlier).alias("_carry"))
    w = Window.partitionBy(*TASK, "_b").orderBy("start_time", "end_time").rowsBetween(Window.unboundedPreceding, -1)
    seen = u.join(carry, [*TASK, "_b"]).withColumn(
        "_max_end", F.greatest(F.col("_carry"), F.max("end_time").over(w))
    )
    return seen.filter(F.col("start_time") > F.col("_max_end")).select(
        *TASK,
        F.col("_max_end").alias("gap_start"),
        F.col("start_time").alias("gap_end"),
        (F.col("start_time") - F.col("_max_end")).alias("gap_us"),
    )


def job_task_skew(usage: DataFrame, deduplicated: bool = False) -> DataFrame:
    per_task = (
        usage_rows(usage, deduplicated)
        .groupBy(*TASK)
        .agg(F.sum(cpu_seconds()).alias("cpu"))
        .filter(F.col("cpu").isNotNull())
    )
    return (
        per_task.groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            F.max("cpu").alias("max_task_cpu"),
            F.avg("cpu").alias("mean_task_cpu"),
        )
        .filter(F.col("n_tasks") >= 2)
        .withColumn(
            "skew", F.when(F.col("mean_task_cpu") != 0, F.col("max_task_cpu") / F.col("mean_task_cpu"))
        )
    )


def machine_platforms(machines: DataFrame) -> DataFrame:
    """Per machine: platform of its latest row naming one (ties: smallest value)."""
    return (
        machines.filter(F.col("platform_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.min_by("platform_id", F.struct((-F.col("time")).alias("t"), F.col("platform_id"))).alias("platform_id"))
    )


def cpi_by_platform(usage: DataFrame, machines: DataFrame, deduplicated: bool = False) -> DataFrame:
    u = usage_rows(usage, deduplicated).filter(F.col("cycles_per_instruction").isNotNull())
    return (
        u.join(machine_platforms(machines), "machine_id", "left")
        .groupBy("platform_id")
        .agg(
            F.count(F.lit(1)).alias("n_windows"),
            F.avg("cycles_per_instruction").alias("mean_cpi"),
            F.avg("memory_accesses_per_instruction").alias("mean_mai"),
        )
    )


def cpu_usage_outliers(usage: DataFrame, threshold: float = 3.0, deduplicated: bool = False) -> DataFrame:
    u = usage_rows(usage, deduplicated).filter(F.col("cpu_rate").isNotNull())
    stats = u.groupBy("job_id").agg(F.avg("cpu_rate").alias("_mean"), F.stddev_pop("cpu_rate").alias("_sd"))
    return (
        u.join(stats, "job_id")
        .filter((F.col("_sd") > 0) & (F.col("cpu_rate") > F.col("_mean") + F.lit(threshold) * F.col("_sd")))
        .select(
            "job_id", "task_index", "machine_id", "start_time", "end_time", "cpu_rate",
            ((F.col("cpu_rate") - F.col("_mean")) / F.col("_sd")).alias("z"),
        )
    )


def dedup_task_usage_query(spark: SparkSession, root: str) -> DataFrame:
    return write_deduplicated(task_usage(spark, root), scratch_path(spark, "task_usage_dedup"))


def task_usage_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return task_usage_summary(task_usage(spark, root))


def job_cpu_usage_query(spark: SparkSession, root: str) -> DataFrame:
    return job_cpu_usage(task_usage(spark, root))


def top_jobs_by_cpu_query(spark: SparkSession, root: str) -> DataFrame:
    return top_jobs_by_cpu(task_usage(spark, root))


def requested_vs_used_query(spark: SparkSession, root: str) -> DataFrame:
    return requested_vs_used(task_events(spark, root), task_usage(spark, root))


def memory_over_request_query(spark: SparkSession, root: str) -> DataFrame:
    return memory_over_request(task_events(spark, root), task_usage(spark, root))


def cluster_hourly_usage_query(spark: SparkSession, root: str) -> DataFrame:
    return cluster_hourly_usage(task_usage(spark, root))


def machine_hourly_utilization_query(spark: SparkSession, root: str) -> DataFrame:
    return machine_hourly_utilization(task_usage(spark, root), machine_events(spark, root))


def usage_window_gaps_query(spark: SparkSession, root: str) -> DataFrame:
    return usage_window_gaps(task_usage(spark, root))


def job_task_skew_query(spark: SparkSession, root: str) -> DataFrame:
    return job_task_skew(task_usage(spark, root))


def cpi_by_platform_query(spark: SparkSession, root: str) -> DataFrame:
    return cpi_by_platform(task_usage(spark, root), machine_events(spark, root))


def machine_overcommit_query(spark: SparkSession, root: str) -> DataFrame:
    return machine_overcommit(task_events(spark, root), machine_events(spark, root))


def cpu_usage_outliers_query(spark: SparkSession, root: str) -> DataFrame:
    return cpu_usage_outliers(task_usage(spark, root))


# DuckDB statements that state the same results over the stored tables.
_U = "(SELECT DISTINCT * FROM task_usage)"
_CPU_S = "cpu_rate * (end_time - start_time) / 1000000.0"

DEDUP_TASK_USAGE_SQL = "SELECT DISTINCT * FROM task_usage"

TASK_USAGE_SUMMARY_SQL = f"""
SELECT job_id, task_index, count(*) AS n_windows, sum({_CPU_S}) AS cpu_seconds, avg(cpu_rate) AS mean_cpu_rate,
  max(maximum_memory_usage) AS peak_memory, count(DISTINCT machine_id) AS n_machines FROM {_U} GROUP BY ALL
"""

JOB_CPU_USAGE_SQL = f"""
SELECT job_id, sum({_CPU_S}) AS cpu_seconds, count(DISTINCT task_index) AS n_tasks, count(*) AS n_windows,
  min(start_time) AS first_start, max(end_time) AS last_end FROM {_U} GROUP BY job_id
"""

TOP_JOBS_BY_CPU_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cpu_seconds DESC, job_id) AS INT) AS rank, job_id, cpu_seconds
FROM (SELECT job_id, sum({_CPU_S}) AS cpu_seconds FROM {_U} GROUP BY job_id)
WHERE cpu_seconds IS NOT NULL ORDER BY cpu_seconds DESC, job_id LIMIT 20
"""

REQUESTED_VS_USED_SQL = f"""
WITH ev AS (SELECT DISTINCT * FROM task_events),
c AS (SELECT job_id, task_index, arg_max(cpu_request, (time, cpu_request)) AS cpu_request FROM ev
      WHERE cpu_request IS NOT NULL GROUP BY ALL),
m AS (SELECT job_id, task_index, arg_max(memory_request, (time, memory_request)) AS memory_request FROM ev
      WHERE memory_request IS NOT NULL GROUP BY ALL),
u AS (SELECT job_id, task_index, avg(cpu_rate) AS mean_cpu_rate, avg(canonical_memory_usage) AS mean_memory
      FROM {_U} GROUP BY ALL)
SELECT u.job_id, u.task_index, c.cpu_request, u.mean_cpu_rate,
  CASE WHEN c.cpu_request <> 0 THEN u.mean_cpu_rate / c.cpu_request END AS cpu_ratio,
  m.memory_request, u.mean_memory,
  CASE WHEN m.memory_request <> 0 THEN u.mean_memory / m.memory_request END AS memory_ratio
FROM u JOIN c USING (job_id, task_index) LEFT JOIN m USING (job_id, task_index)
"""

MEMORY_OVER_REQUEST_SQL = f"""
WITH r AS (SELECT job_id, task_index, max(memory_request) AS max_request FROM task_events GROUP BY ALL
           HAVING max(memory_request) IS NOT NULL)
SELECT u.job_id, u.task_index, any_value(r.max_request) AS max_request, max(u.maximum_memory_usage) AS peak_memory,
  count(*) FILTER (WHERE u.maximum_memory_usage > r.max_request) AS n_over
FROM {_U} u JOIN r USING (job_id, task_index) GROUP BY ALL
HAVING count(*) FILTER (WHERE u.maximum_memory_usage > r.max_request) > 0
"""

_HOURS = f"""
hours AS (
  SELECT u.*, h.hour,
    least(u.end_time, 600000000 + (h.hour + 1) * 3600000000) - greatest(u.start_time, 600000000 + h.hour * 3600000000)
      AS overlap_us
  FROM {_U} u, (SELECT CAST(range AS INT) AS hour FROM range(696)) h
  WHERE u.end_time > u.start_time
    AND u.start_time < 600000000 + (h.hour + 1) * 3600000000 AND u.end_time > 600000000 + h.hour * 3600000000)
"""

CLUSTER_HOURLY_USAGE_SQL = f"""
WITH {_HOURS}
SELECT hour, sum(cpu_rate * overlap_us / 3600000000.0) AS avg_cpu,
  sum(canonical_memory_usage * overlap_us / 3600000000.0) AS avg_memory FROM hours GROUP BY hour
"""

MACHINE_HOURLY_UTILIZATION_SQL = f"""
WITH {_HOURS},
used AS (SELECT machine_id, hour, sum(cpu_rate * overlap_us / 3600000000.0) AS avg_cpu FROM hours GROUP BY ALL),
me AS (SELECT DISTINCT * FROM machine_events WHERE event_type IN (0, 2) AND cpus IS NOT NULL),
cap AS (
  SELECT u.machine_id, u.hour, u.avg_cpu,
    (SELECT cpus FROM me WHERE me.machine_id = u.machine_id AND me.time <= 600000000 + u.hour * 3600000000
       ORDER BY time DESC, cpus DESC LIMIT 1) AS capacity
  FROM used u)
SELECT machine_id, hour, avg_cpu, capacity,
  CASE WHEN capacity <> 0 THEN avg_cpu / capacity END AS utilization FROM cap
"""

USAGE_WINDOW_GAPS_SQL = f"""
WITH s AS (
  SELECT job_id, task_index, start_time,
    max(end_time) OVER (PARTITION BY job_id, task_index ORDER BY start_time, end_time
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM {_U})
SELECT job_id, task_index, m AS gap_start, start_time AS gap_end, start_time - m AS gap_us FROM s
WHERE start_time > m
"""

JOB_TASK_SKEW_SQL = f"""
WITH t AS (SELECT job_id, task_index, sum({_CPU_S}) AS cpu FROM {_U} GROUP BY ALL HAVING sum({_CPU_S}) IS NOT NULL)
SELECT job_id, count(*) AS n_tasks, max(cpu) AS max_task_cpu, avg(cpu) AS mean_task_cpu,
  CASE WHEN avg(cpu) <> 0 THEN max(cpu) / avg(cpu) END AS skew FROM t GROUP BY job_id HAVING count(*) >= 2
"""

CPI_BY_PLATFORM_SQL = f"""
WITH p AS (
  SELECT machine_id, arg_min(platform_id, (-time, platform_id)) AS platform_id FROM machine_events
  WHERE platform_id IS NOT NULL GROUP BY machine_id)
SELECT p.platform_id, count(*) AS n_windows, avg(cycles_per_instruction) AS mean_cpi,
  avg(memory_accesses_per_instruction) AS mean_mai
FROM {_U} u LEFT JOIN p USING (machine_id) WHERE cycles_per_instruction IS NOT NULL GROUP BY p.platform_id
"""

CPU_USAGE_OUTLIERS_SQL = f"""
WITH u AS (SELECT * FROM {_U} WHERE cpu_rate IS NOT NULL),
s AS (SELECT job_id, avg(cpu_rate) AS mu, stddev_pop(cpu_rate) AS sd FROM u GROUP BY job_id)
SELECT u.job_id, u.task_index, u.machine_id, u.start_time, u.end_time, u.cpu_rate, (u.cpu_rate - s.mu) / s.sd AS z
FROM u JOIN s USING (job_id) WHERE s.sd > 0 AND u.cpu_rate > s.mu + 3 * s.sd
"""

MACHINE_OVERCOMMIT_SQL = f"""
WITH ev AS (SELECT DISTINCT * FROM task_events),
spans AS (SELECT * FROM ({TASK_ATTEMPT_SPANS_SQL})),
sp AS (
  SELECT *, coalesce(end_time, lead(start_time) OVER (PARTITION BY job_id, task_index ORDER BY attempt),
                     2506200000000) AS stop
  FROM spans),
req AS (
  SELECT sp.machine_id, sp.start_time, sp.stop,
    (SELECT arg_max(cpu_request, (time, cpu_request)) FROM ev e
      WHERE e.job_id = sp.job_id AND e.task_index = sp.task_index AND e.cpu_request IS NOT NULL
        AND e.time <= sp.start_time) AS cpu_request
  FROM sp WHERE machine_id IS NOT NULL AND stop > start_time),
hrs AS (
  SELECT r.*, h.hour,
    least(r.stop, 600000000 + (h.hour + 1) * 3600000000) - greatest(r.start_time, 600000000 + h.hour * 3600000000) AS ov
  FROM req r, (SELECT CAST(range AS INT) AS hour FROM range(696)) h
  WHERE r.start_time < 600000000 + (h.hour + 1) * 3600000000 AND r.stop > 600000000 + h.hour * 3600000000),
agg AS (
  SELECT machine_id, hour, count(*) AS n_placements, sum(cpu_request * ov / 3600000000.0) AS requested_cpu
  FROM hrs GROUP BY ALL),
me AS (SELECT DISTINCT * FROM machine_events WHERE event_type IN (0, 2) AND cpus IS NOT NULL),
capped AS (
  SELECT a.*, (SELECT cpus FROM me WHERE me.machine_id = a.machine_id AND me.time <= 600000000 + a.hour * 3600000000
               ORDER BY time DESC, cpus DESC LIMIT 1) AS capacity
  FROM agg a)
SELECT machine_id, hour, n_placements, requested_cpu, capacity,
  CASE WHEN capacity <> 0 THEN requested_cpu / capacity END AS overcommit
FROM capped
"""
