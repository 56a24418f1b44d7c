"""Job-level reports from the job-events log (and task events where noted).

A job is submitted (0), scheduled (1) and ends at most once by fail (3),
finish (4), kill (5) or loss (6).  Exact repeated rows count once.  A job's
outcome is its latest end row, ties broken by the larger code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracescope.catalog import (
    END_EVENTS, FAIL, FINISH, KILL, LOST, SCHEDULE, SUBMIT, TRACE_START, US_PER_DAY, US_PER_HOUR,
)
from tracescope.operators.rows import count_where, distinct_rows, in_trace, latest
from tracescope.sources.files import read_table

SESSION_GAP = US_PER_HOUR


def job_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_events")


def task_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_events")


def _end_struct() -> F.Column:
    return latest("time", "event_type", where=F.col("event_type").isin(*END_EVENTS))


def job_final_state(events: DataFrame) -> DataFrame:
    ev = distinct_rows(events)
    return ev.groupBy("job_id").agg(
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time"))).alias("submit_time"),
        _end_struct().alias("_end"),
        F.count(F.lit(1)).alias("n_events"),
    ).select(
        "job_id",
        "submit_time",
        F.col("_end.event_type").alias("end_event_type"),
        F.col("_end.time").alias("end_time"),
        "n_events",
    )


def job_outcomes(events: DataFrame) -> DataFrame:
    """Per job: smallest non-null user name and outcome code (NULL while open)."""
    return (
        distinct_rows(events)
        .groupBy("job_id")
        .agg(F.min("user_name").alias("user_name"), _end_struct().alias("_end"))
        .select("job_id", "user_name", F.col("_end.event_type").alias("end_event_type"))
    )


def first_schedule_after_submit(events: DataFrame, key: list[str]) -> DataFrame:
    """Per key: first in-trace submit ``s`` and first in-trace schedule ``k`` at or
    after it (the first schedule at all when there is no submit).

    Two aggregates and one join on the key: a key with many rows is split by
    the partial aggregation, never sorted whole in one task.
    """
    ev = events.filter(in_trace("time"))
    s = ev.filter(F.col("event_type") == SUBMIT).groupBy(*key).agg(F.min("time").alias("s"))
    sched = ev.filter(F.col("event_type") == SCHEDULE).select(*key, "time")
    return (
        sched.join(s, key, "left")
        .filter(F.col("s").isNull() | (F.col("time") >= F.col("s")))
        .groupBy(*key)
        .agg(F.min("s").alias("s"), F.min("time").alias("k"))
    )


def job_durations(events: DataFrame) -> DataFrame:
    ev = distinct_rows(events)
    sk = first_schedule_after_submit(ev, ["job_id"])
    ends = ev.groupBy("job_id").agg(_end_struct().alias("_end"))
    e = F.when(in_trace("_end.time"), F.col("_end.time"))
    return sk.join(ends, "job_id", "left").select(
        "job_id",
        (F.col("k") - F.col("s")).alias("queue_us"),
        F.when(e >= F.col("k"), e - F.col("k")).alias("run_us"),
        F.col("_end.event_type").alias("end_event_type"),
    )


def user_job_outcomes(events: DataFrame) -> DataFrame:
    o = job_outcomes(events)
    code = F.col("end_event_type")
    return o.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        count_where(code == FAIL).alias("n_fail"),
        count_where(code == FINISH).alias("n_finish"),
        count_where(code == KILL).alias("n_kill"),
        count_where(code == LOST).alias("n_lost"),
        count_where(code.isNull()).alias("n_open"),
    )


def logical_job_recurrence(events: DataFrame) -> DataFrame:
    ev = distinct_rows(events)
    outcome = job_outcomes(ev).select("job_id", "end_event_type")
    named = ev.filter(F.col("logical_job_name").isNotNull()).select("logical_job_name", "job_id", "user_name")
    return (
        named.join(outcome, "job_id", "left")
        .groupBy("logical_job_name")
        .agg(
            F.count_distinct("job_id").alias("n_jobs"),
            F.count_distinct("user_name").alias("n_users"),
            F.count_distinct(F.when(F.col("end_event_type") == FINISH, F.col("job_id"))).alias("n_finish"),
        )
    )


def user_submission_sessions(events: DataFrame, gap_us: int = SESSION_GAP) -> DataFrame:
    """Bursts of submissions per user, split at pauses longer than ``gap_us``.

    Submissions are first folded into buckets of ``gap_us`` per user: two
    submissions in one bucket are less than a gap apart, so a session can
    only start at a bucket's first submission.  The per-user window then
    runs over buckets, at most one per gap-length of the trace, so a user
    with a huge share of the submissions stays cheap.
    """
    subs = (
        events.filter((F.col("event_type") == SUBMIT) & in_trace("time") & F.col("user_name").isNotNull())
        .select("job_id", "time", "user_name")
        .distinct()
    )
    buckets = subs.groupBy("user_name", F.floor(F.col("time") / F.lit(gap_us)).alias("_b")).agg(
        F.min("time").alias("_first"), F.max("time").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("user_name").orderBy("_b")
    starts = buckets.withColumn(
        "_new",
        F.when(
            F.lag("_last").over(w).isNull() | ((F.col("_first") - F.lag("_last").over(w)) > gap_us), 1
        ).otherwise(0),
    ).withColumn("session_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return starts.groupBy("user_name", "session_no").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("n_submits"),
    )


def _day(time_col: str = "time") -> F.Column:
    return F.floor((F.col(time_col) - F.lit(TRACE_START)) / F.lit(US_PER_DAY)).cast("int")


def daily_event_counts(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    def per_day(df: DataFrame, source: str) -> DataFrame:
        return (
            distinct_rows(df)
            .filter(in_trace("time"))
            .groupBy(_day().alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("n_events"))
            .select(F.lit(source).alias("source"), "day", "event_type", "n_events")
        )

    return per_day(jobs, "job").unionByName(per_day(tasks, "task"))


def missing_info_summary(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    def per_code(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy("missing_info").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(source).alias("source"), "missing_info", "n_rows"
        )

    counts = per_code(jobs, "job").unionByName(per_code(tasks, "task"))
    # One row per code: the window runs over a handful of rows per source.
    total = F.sum("n_rows").over(Window.partitionBy("source"))
    return counts.select("source", "missing_info", "n_rows", (F.col("n_rows") / total).alias("share"))


def job_final_state_query(spark: SparkSession, root: str) -> DataFrame:
    return job_final_state(job_events(spark, root))


def job_durations_query(spark: SparkSession, root: str) -> DataFrame:
    return job_durations(job_events(spark, root))


def user_job_outcomes_query(spark: SparkSession, root: str) -> DataFrame:
    return user_job_outcomes(job_events(spark, root))


def logical_job_recurrence_query(spark: SparkSession, root: str) -> DataFrame:
    return logical_job_recurrence(job_events(spark, root))


def user_submission_sessions_query(spark: SparkSession, root: str) -> DataFrame:
    return user_submission_sessions(job_events(spark, root))


def daily_event_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_event_counts(job_events(spark, root), task_events(spark, root))


def missing_info_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return missing_info_summary(job_events(spark, root), task_events(spark, root))


# DuckDB statements that state the same results over the stored tables.
JOB_FINAL_STATE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM job_events),
ends2 AS (
  SELECT job_id, max(time) AS end_time FROM ev WHERE event_type IN (3, 4, 5, 6) GROUP BY job_id),
endt AS (
  SELECT e.job_id, e.end_time, max(v.event_type) AS end_event_type
  FROM ends2 e JOIN ev v ON v.job_id = e.job_id AND v.time = e.end_time AND v.event_type IN (3, 4, 5, 6)
  GROUP BY e.job_id, e.end_time)
SELECT j.job_id, min(time) FILTER (WHERE event_type = 0) AS submit_time,
  any_value(t.end_event_type) AS end_event_type, any_value(t.end_time) AS end_time, count(*) AS n_events
FROM ev j LEFT JOIN endt t USING (job_id) GROUP BY j.job_id
"""

USER_JOB_OUTCOMES_SQL = """
WITH ev AS (SELECT DISTINCT * FROM job_events),
endt AS (
  SELECT e.job_id, max(v.event_type) AS end_event_type
  FROM (SELECT job_id, max(time) AS t FROM ev WHERE event_type IN (3, 4, 5, 6) GROUP BY job_id) e
  JOIN ev v ON v.job_id = e.job_id AND v.time = e.t AND v.event_type IN (3, 4, 5, 6) GROUP BY e.job_id),
jobs AS (SELECT job_id, min(user_name) AS user_name FROM ev GROUP BY job_id),
o AS (SELECT j.user_name, t.end_event_type FROM jobs j LEFT JOIN endt t USING (job_id))
SELECT user_name, count(*) AS n_jobs,
  count(*) FILTER (WHERE end_event_type = 3) AS n_fail, count(*) FILTER (WHERE end_event_type = 4) AS n_finish,
  count(*) FILTER (WHERE end_event_type = 5) AS n_kill, count(*) FILTER (WHERE end_event_type = 6) AS n_lost,
  count(*) FILTER (WHERE end_event_type IS NULL) AS n_open
FROM o GROUP BY user_name
"""

JOB_DURATIONS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM job_events),
it AS (SELECT * FROM ev WHERE time BETWEEN 600000000 AND 2506200000000),
s AS (SELECT job_id, min(time) AS s FROM it WHERE event_type = 0 GROUP BY job_id),
k AS (
  SELECT c.job_id, min(c.time) AS k, any_value(s.s) AS s FROM it c LEFT JOIN s USING (job_id)
  WHERE c.event_type = 1 AND (s.s IS NULL OR c.time >= s.s) GROUP BY c.job_id),
endt AS (
  SELECT e.job_id, e.t AS end_time, max(v.event_type) AS end_event_type
  FROM (SELECT job_id, max(time) AS t FROM ev WHERE event_type IN (3, 4, 5, 6) GROUP BY job_id) e
  JOIN ev v ON v.job_id = e.job_id AND v.time = e.t AND v.event_type IN (3, 4, 5, 6) GROUP BY e.job_id, e.t)
SELECT k.job_id, k.k - k.s AS queue_us,
  CASE WHEN t.end_time BETWEEN 600000000 AND 2506200000000 AND t.end_time >= k.k THEN t.end_time - k.k END AS run_us,
  t.end_event_type
FROM k LEFT JOIN endt t USING (job_id)
"""

DAILY_EVENT_COUNTS_SQL = """
SELECT 'job' AS source, CAST(floor((time - 600000000) / 86400000000) AS INT) AS day, event_type, count(*) AS n_events
FROM (SELECT DISTINCT * FROM job_events) WHERE time BETWEEN 600000000 AND 2506200000000 GROUP BY ALL
UNION ALL
SELECT 'task', CAST(floor((time - 600000000) / 86400000000) AS INT), event_type, count(*)
FROM (SELECT DISTINCT * FROM task_events) WHERE time BETWEEN 600000000 AND 2506200000000 GROUP BY ALL
"""

MISSING_INFO_SUMMARY_SQL = """
WITH c AS (
  SELECT 'job' AS source, missing_info, count(*) AS n_rows FROM job_events GROUP BY missing_info
  UNION ALL SELECT 'task', missing_info, count(*) FROM task_events GROUP BY missing_info)
SELECT source, missing_info, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY source) AS share FROM c
"""

USER_SUBMISSION_SESSIONS_SQL = """
WITH s AS (
  SELECT DISTINCT job_id, time, user_name FROM job_events
  WHERE event_type = 0 AND time BETWEEN 600000000 AND 2506200000000 AND user_name IS NOT NULL),
g AS (SELECT *, time - lag(time) OVER (PARTITION BY user_name ORDER BY time) AS gap FROM s),
n AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 3600000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY time ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT user_name, CAST(session_no AS INT) AS session_no, min(time) AS session_start, max(time) AS session_end,
  count(*) AS n_submits FROM n GROUP BY user_name, session_no
"""

LOGICAL_JOB_RECURRENCE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM job_events),
endt AS (
  SELECT e.job_id, max(v.event_type) AS end_event_type
  FROM (SELECT job_id, max(time) AS t FROM ev WHERE event_type IN (3, 4, 5, 6) GROUP BY job_id) e
  JOIN ev v ON v.job_id = e.job_id AND v.time = e.t AND v.event_type IN (3, 4, 5, 6) GROUP BY e.job_id)
SELECT logical_job_name, count(DISTINCT job_id) AS n_jobs, count(DISTINCT user_name) AS n_users,
  count(DISTINCT job_id) FILTER (WHERE end_event_type = 4) AS n_finish
FROM ev LEFT JOIN endt USING (job_id) WHERE logical_job_name IS NOT NULL GROUP BY logical_job_name
"""
