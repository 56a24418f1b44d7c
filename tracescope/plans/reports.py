"""Cross-table reports: the combined per-job view and referential checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.catalog import AFTER_TRACE, BEFORE_TRACE, TRACE_START, US_PER_DAY
from tracescope.operators.rows import count_where, cpu_seconds, distinct_rows, in_trace
from tracescope.plans.jobs import job_events, job_outcomes, task_events
from tracescope.plans.machines import machine_events
from tracescope.plans.usage import task_usage
from tracescope.session import scratch_path
from tracescope.sources.files import read_table


def job_usage_report(jobs: DataFrame, tasks: DataFrame, usage: DataFrame) -> DataFrame:
    """One row per job seen in any of the three tables.

    Each side is aggregated per job first, so the two full outer joins run
    on one row per job and reuse the aggregates' hash partitioning.
    """
    j = job_outcomes(jobs)
    t = distinct_rows(tasks).groupBy("job_id").agg(F.count_distinct("task_index").alias("n_tasks"))
    u = distinct_rows(usage).groupBy("job_id").agg(
        F.sum(cpu_seconds()).alias("cpu_seconds"), F.count_distinct("machine_id").alias("n_machines")
    )
    return (
        j.join(t, "job_id", "full_outer")
        .join(u, "job_id", "full_outer")
        .select(
            "job_id",
            "user_name",
            "end_event_type",
            F.coalesce(F.col("n_tasks"), F.lit(0)).alias("n_tasks"),
            "cpu_seconds",
            F.coalesce(F.col("n_machines"), F.lit(0)).alias("n_machines"),
        )
    )


def user_daily_cpu_share(jobs: DataFrame, usage: DataFrame) -> DataFrame:
    """Per user and trace day: CPU-seconds of the user's jobs and their share of the day's total.

    A job's user is the smallest non-null user name of its job events (NULL
    when unknown); a window counts on the day its start falls in.  Usage is
    summed per (job, day) before it meets the per-job users, so a job holding
    a large share of the rows reaches the join as a few rows.
    """
    per_job_day = (
        distinct_rows(usage)
        .filter(in_trace("start_time") & F.col("cpu_rate").isNotNull())
        .groupBy(
            "job_id",
            F.floor((F.col("start_time") - F.lit(TRACE_START)) / F.lit(US_PER_DAY)).cast("int").alias("day"),
        )
        .agg(F.sum(cpu_seconds()).alias("cpu_seconds"))
    )
    users = distinct_rows(jobs).groupBy("job_id").agg(F.min("user_name").alias("user_name"))
    per_user = (
        per_job_day.join(users, "job_id", "left")
        .groupBy("user_name", "day")
        .agg(F.sum("cpu_seconds").alias("cpu_seconds"))
    )
    # Totals come from partial sums, so the users of a day never meet in one task.
    totals = per_user.groupBy("day").agg(F.sum("cpu_seconds").alias("total"))
    return per_user.join(F.broadcast(totals), "day").select(
        "user_name", "day", "cpu_seconds", F.when(F.col("total") != 0, F.col("cpu_seconds") / F.col("total")).alias("share")
    )


def write_job_usage_report(jobs: DataFrame, tasks: DataFrame, usage: DataFrame, path: str) -> DataFrame:
    job_usage_report(jobs, tasks, usage).write.mode("errorifexists").parquet(path)
    return jobs.sparkSession.read.parquet(path)


def orphan_references(jobs: DataFrame, tasks: DataFrame, usage: DataFrame, machines: DataFrame) -> DataFrame:
    """Rows (repeats included) naming a job, task or machine no other table knows.

    Rows are counted per combination of keys first, so only these counts meet
    the distinct keys of the other table in a left-anti join.
    """
    job_ids = jobs.select("job_id").distinct()
    task_keys = tasks.select("job_id", "task_index").distinct()
    machine_ids = machines.select("machine_id").distinct()

    task_counts = tasks.groupBy("job_id", "machine_id").agg(F.count(F.lit(1)).alias("n"))
    usage_counts = usage.groupBy("job_id", "task_index", "machine_id").agg(F.count(F.lit(1)).alias("n"))

    def n(counts: DataFrame, known: DataFrame, label: str) -> DataFrame:
        unknown = counts.join(known, known.columns, "left_anti")
        return unknown.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows")).select(F.lit(label).alias("check"), "n_rows")

    placed = task_counts.filter(F.col("machine_id").isNotNull())
    return (
        n(task_counts, job_ids, "task_event_unknown_job")
        .unionByName(n(usage_counts, task_keys, "usage_unknown_task"))
        .unionByName(n(usage_counts, machine_ids, "usage_unknown_machine"))
        .unionByName(n(placed, machine_ids, "task_event_unknown_machine"))
    )


TIME_COLUMNS = (
    ("job_events", "time"),
    ("task_events", "time"),
    ("task_usage", "start_time"),
    ("task_usage", "end_time"),
    ("task_constraints", "time"),
    ("machine_events", "time"),
    ("machine_attributes", "time"),
)


def out_of_range_times(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and time column: before-trace, after-trace, outside-window and NULL values.

    One aggregate per table covers all of its time columns.
    """
    out = None
    for name in dict.fromkeys(t for t, _ in TIME_COLUMNS):
        cols = [c for t, c in TIME_COLUMNS if t == name]
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in cols:
            v = F.col(c)
            aggs += [
                count_where(v == BEFORE_TRACE).alias(f"{c}__before"),
                count_where(v == AFTER_TRACE).alias(f"{c}__after"),
                count_where((v != BEFORE_TRACE) & (v != AFTER_TRACE) & ~in_trace(v)).alias(f"{c}__outside"),
                count_where(v.isNull()).alias(f"{c}__null"),
            ]
        per_column = F.array(*[
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                "n_rows",
                F.col(f"{c}__before").alias("n_before"),
                F.col(f"{c}__after").alias("n_after"),
                F.col(f"{c}__outside").alias("n_outside"),
                F.col(f"{c}__null").alias("n_null"),
            )
            for c in cols
        ])
        rows = tables[name].agg(*aggs).select(F.inline(per_column))
        out = rows if out is None else out.unionByName(rows)
    return out


def out_of_range_times_query(spark: SparkSession, root: str) -> DataFrame:
    names = dict.fromkeys(t for t, _ in TIME_COLUMNS)
    return out_of_range_times({n: read_table(spark, root, n) for n in names})


def user_daily_cpu_share_query(spark: SparkSession, root: str) -> DataFrame:
    return user_daily_cpu_share(job_events(spark, root), task_usage(spark, root))


def job_usage_report_query(spark: SparkSession, root: str) -> DataFrame:
    return write_job_usage_report(
        job_events(spark, root), task_events(spark, root), task_usage(spark, root),
        scratch_path(spark, "job_usage_report"),
    )


def orphan_references_query(spark: SparkSession, root: str) -> DataFrame:
    return orphan_references(
        job_events(spark, root), task_events(spark, root), task_usage(spark, root), machine_events(spark, root)
    )


# DuckDB statements that state the same results over the stored tables.
JOB_USAGE_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT * FROM job_events),
endt AS (
  SELECT e.job_id, max(v.event_type) AS end_event_type
  FROM (SELECT job_id, max(time) AS t FROM ev WHERE event_type IN (3, 4, 5, 6) GROUP BY job_id) e
  JOIN ev v ON v.job_id = e.job_id AND v.time = e.t AND v.event_type IN (3, 4, 5, 6) GROUP BY e.job_id),
j AS (SELECT job_id, min(user_name) AS user_name FROM ev GROUP BY job_id),
t AS (SELECT job_id, count(DISTINCT task_index) AS n_tasks FROM task_events GROUP BY job_id),
u AS (SELECT job_id, sum(cpu_rate * (end_time - start_time) / 1000000.0) AS cpu_seconds,
        count(DISTINCT machine_id) AS n_machines FROM (SELECT DISTINCT * FROM task_usage) GROUP BY job_id),
ids AS (SELECT job_id FROM j UNION SELECT job_id FROM t UNION SELECT job_id FROM u)
SELECT ids.job_id, j.user_name, endt.end_event_type, coalesce(t.n_tasks, 0) AS n_tasks, u.cpu_seconds,
  coalesce(u.n_machines, 0) AS n_machines
FROM ids LEFT JOIN j USING (job_id) LEFT JOIN endt USING (job_id) LEFT JOIN t USING (job_id) LEFT JOIN u USING (job_id)
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'task_event_unknown_job' AS "check", count(*) AS n_rows FROM task_events
  WHERE job_id NOT IN (SELECT job_id FROM job_events)
UNION ALL SELECT 'usage_unknown_task', count(*) FROM task_usage u
  WHERE NOT EXISTS (SELECT 1 FROM task_events t WHERE t.job_id = u.job_id AND t.task_index = u.task_index)
UNION ALL SELECT 'usage_unknown_machine', count(*) FROM task_usage
  WHERE machine_id NOT IN (SELECT machine_id FROM machine_events)
UNION ALL SELECT 'task_event_unknown_machine', count(*) FROM task_events
  WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machine_events)
"""

OUT_OF_RANGE_TIMES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE {c} = 0) AS n_before, count(*) FILTER (WHERE {c} = 9223372036854775807) AS n_after,
  count(*) FILTER (WHERE {c} <> 0 AND {c} <> 9223372036854775807 AND {c} NOT BETWEEN 600000000 AND 2506200000000)
    AS n_outside,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {t}"""
    for t, c in TIME_COLUMNS
)

USER_DAILY_CPU_SHARE_SQL = """
WITH u AS (
  SELECT job_id, CAST(floor((start_time - 600000000) / 86400000000) AS INT) AS day,
    cpu_rate * (end_time - start_time) / 1000000.0 AS cs
  FROM (SELECT DISTINCT * FROM task_usage)
  WHERE start_time BETWEEN 600000000 AND 2506200000000 AND cpu_rate IS NOT NULL),
j AS (SELECT job_id, min(user_name) AS user_name FROM job_events GROUP BY job_id),
p AS (SELECT j.user_name, u.day, sum(u.cs) AS cpu_seconds FROM u LEFT JOIN j USING (job_id) GROUP BY ALL)
SELECT user_name, day, cpu_seconds,
  CASE WHEN sum(cpu_seconds) OVER (PARTITION BY day) <> 0 THEN cpu_seconds / sum(cpu_seconds) OVER (PARTITION BY day) END
    AS share
FROM p
"""
