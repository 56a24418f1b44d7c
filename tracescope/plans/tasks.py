"""Task-level reports from the task-events log.

A task is a (job_id, task_index) pair.  It is submitted (0), scheduled on a
machine (1), and each attempt ends by evict (2), fail (3), finish (4), kill
(5) or loss (6); 7 and 8 are updates while pending and while running.
Exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracescope.catalog import (
    EVICT, FAIL, FINISH, KILL, LOST, SCHEDULE, SUBMIT, UPDATE_PENDING, UPDATE_RUNNING,
)
from tracescope.operators.rows import count_where, distinct_rows, earliest, in_trace, latest
from tracescope.plans.jobs import first_schedule_after_submit, task_events
from tracescope.sources.files import read_table

TASK = ["job_id", "task_index"]


def task_constraints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_constraints")


def tasks_per_job(events: DataFrame) -> DataFrame:
    ev = distinct_rows(events)
    return ev.groupBy("job_id").agg(
        F.count_distinct("task_index").alias("n_tasks"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("machine_id").alias("n_machines"),
    )


def task_final_state(events: DataFrame) -> DataFrame:
    ev = distinct_rows(events)
    placed = (F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull()
    return ev.groupBy(*TASK).agg(
        latest("time", "event_type").alias("_last"),
        count_where(F.col("event_type") == SCHEDULE).alias("n_schedules"),
        latest("time", "machine_id", where=placed).alias("_m"),
    ).select(
        *TASK,
        F.col("_last.time").alias("last_time"),
        F.col("_last.event_type").alias("last_event_type"),
        "n_schedules",
        F.col("_m.machine_id").alias("last_machine_id"),
    )


def task_attempts(events: DataFrame) -> DataFrame:
    ev = distinct_rows(events)
    et = F.col("event_type")
    return ev.groupBy(*TASK).agg(
        count_where(et == SUBMIT).alias("n_submit"),
        count_where(et == SCHEDULE).alias("n_schedule"),
        count_where(et == EVICT).alias("n_evict"),
        count_where(et == FAIL).alias("n_fail"),
        count_where(et == FINISH).alias("n_finish"),
        count_where(et == KILL).alias("n_kill"),
        count_where(et == LOST).alias("n_lost"),
    )


def task_scheduling_delay(events: DataFrame) -> DataFrame:
    """First in-trace submit, first in-trace placement at or after it, and the wait."""
    ev = distinct_rows(events)
    sk = first_schedule_after_submit(ev, TASK).filter(F.col("s").isNotNull())
    # Class and priority of the submit rows at s: the smallest non-null value.
    sub = ev.filter((F.col("event_type") == SUBMIT) & in_trace("time")).groupBy(*TASK).agg(
        earliest("time", F.col("scheduling_class").isNull().alias("n"), "scheduling_class").alias("_c"),
        earliest("time", F.col("priority").isNull().alias("n"), "priority").alias("_p"),
    )
    return sk.join(sub, TASK, "left").select(
        *TASK,
        F.col("s").alias("submit_time"),
        F.col("k").alias("schedule_time"),
        (F.col("k") - F.col("s")).alias("delay_us"),
        F.col("_c.scheduling_class").alias("scheduling_class"),
        F.col("_p.priority").alias("priority"),
    )


def eviction_rate_by_priority(events: DataFrame) -> DataFrame:
    ev = distinct_rows(events).filter(F.col("priority").isNotNull())
    agg = ev.groupBy("priority").agg(
        count_where(F.col("event_type") == SCHEDULE).alias("n_schedule"),
        count_where(F.col("event_type") == EVICT).alias("n_evict"),
    )
    return agg.withColumn(
        "evict_rate", F.when(F.col("n_schedule") > 0, F.col("n_evict") / F.col("n_schedule"))
    )


def priority_class_mix(events: DataFrame) -> DataFrame:
    """Tasks per (class, priority) of their earliest submit row, with mean requests."""
    ev = distinct_rows(events).filter(F.col("event_type") == SUBMIT)

    def nulls_last(c: str) -> list:
        return [F.col(c).isNull().alias(f"_{c}_null"), F.col(c)]

    first = ev.groupBy(*TASK).agg(
        earliest(
            "time",
            *nulls_last("priority"),
            *nulls_last("scheduling_class"),
            *nulls_last("cpu_request"),
            *nulls_last("memory_request"),
        ).alias("_f")
    )
    return (
        first.select(
            F.col("_f.scheduling_class").alias("scheduling_class"),
            F.col("_f.priority").alias("priority"),
            F.col("_f.cpu_request").alias("cpu_request"),
            F.col("_f.memory_request").alias("memory_request"),
        )
        .groupBy("scheduling_class", "priority")
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            F.avg("cpu_request").alias("mean_cpu_request"),
            F.avg("memory_request").alias("mean_memory_request"),
        )
    )


def restriction_conflicts(events: DataFrame) -> DataFrame:
    placed = events.filter(
        (F.col("event_type") == SCHEDULE)
        & F.col("machine_id").isNotNull()
        & (F.col("different_machines_restriction") == F.lit(True))
    )
    return (
        placed.groupBy("job_id", "machine_id")
        .agg(F.count_distinct("task_index").alias("n_tasks"))
        .filter(F.col("n_tasks") >= 2)
    )


def machine_task_load(events: DataFrame) -> DataFrame:
    ev = distinct_rows(events).filter(F.col("machine_id").isNotNull())
    sched = F.col("event_type") == SCHEDULE
    return ev.groupBy("machine_id").agg(
        count_where(sched).alias("n_schedule"),
        F.count_distinct(F.when(sched, F.struct(*TASK))).alias("n_tasks"),
        F.count_distinct(F.when(sched, F.col("job_id"))).alias("n_jobs"),
        count_where(F.col("event_type") == EVICT).alias("n_evict"),
    )


# Task state machine: which event types may follow which state.
_PENDING_OK = (SCHEDULE, UPDATE_PENDING, FAIL, KILL, LOST)
_RUNNING_OK = (EVICT, FAIL, FINISH, KILL, LOST, UPDATE_RUNNING)


def lifecycle_violations(events: DataFrame) -> DataFrame:
    """Tasks whose event sequence breaks the task state machine.

    The state after a row depends only on that row's type (pending after 0
    and 7, running after 1 and 8, dead after 2-6), so each row is checked
    against its predecessor's type with one ``lag`` over the task's rows.
    """
    ev = distinct_rows(events)
    w = Window.partitionBy(*TASK).orderBy("time", "event_type")
    prev = F.lag("event_type").over(w)
    et = F.col("event_type")
    state = (
        F.when(prev.isNull(), F.lit("start"))
        .when(prev.isin(SUBMIT, UPDATE_PENDING), F.lit("pending"))
        .when(prev.isin(SCHEDULE, UPDATE_RUNNING), F.lit("running"))
        .when(prev.isin(EVICT, FAIL, FINISH, KILL, LOST), F.lit("dead"))
        .otherwise(F.lit("unknown"))
    )
    checked = ev.select(*TASK, "time", "event_type", "missing_info", state.alias("_state"))
    allowed = (
        ((et == SUBMIT) & F.col("_state").isin("start", "dead"))
        | (et.isin(*_PENDING_OK) & (F.col("_state") == "pending"))
        | (et.isin(*_RUNNING_OK) & (F.col("_state") == "running"))
    )
    bad = ~allowed & F.col("missing_info").isNull()
    return (
        checked.groupBy(*TASK)
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            count_where(bad).alias("n_violations"),
            F.min(F.when(bad, F.col("time"))).alias("first_violation_time"),
        )
        .filter(F.col("n_violations") > 0)
    )


def task_attempt_spans(events: DataFrame) -> DataFrame:
    """One row per placement of a task: machine, start, and how and when it ended.

    Rows of a task are taken by time.  An end at the time of a new placement
    closes the one that ran before, if any, else the new one.  A placement ends
    at the next row when that is an end row (evict, fail, finish, kill, lost);
    when another placement comes first its end is unknown (NULL), as it is for
    a task still running at the end of the trace.  The window is per task,
    whose rows are few.
    """
    ev = distinct_rows(events).filter(F.col("event_type").between(SCHEDULE, LOST))
    placed = F.col("event_type") == SCHEDULE
    earlier = Window.partitionBy(*TASK).orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    last_placed = F.max(F.when(placed, F.col("time"))).over(earlier)
    last_end = F.max(F.when(~placed, F.col("time"))).over(earlier)
    running = last_placed.isNotNull() & (last_end.isNull() | (last_end <= last_placed))
    ordered = Window.partitionBy(*TASK).orderBy("time", "_turn", "event_type", "machine_id")
    following = F.lead(F.struct("time", "event_type")).over(ordered)
    spans = ev.select(*TASK, "time", "event_type", "machine_id", F.when(placed, 1).when(running, 0).otherwise(2).alias("_turn")).select(
        "*", following.alias("_next"), F.sum(placed.cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_n")
    )
    ended = F.col("_next.event_type") != SCHEDULE
    return spans.filter(placed).select(
        *TASK,
        F.col("_n").cast("int").alias("attempt"),
        "machine_id",
        F.col("time").alias("start_time"),
        F.when(ended, F.col("_next.time")).alias("end_time"),
        F.when(ended, F.col("_next.event_type")).alias("end_event_type"),
    )


def eviction_recovery(events: DataFrame) -> DataFrame:
    """Per evicted placement: when and where the task was placed next.

    Built on the placement spans; the next placement is the task's next
    attempt (NULL when the task was never placed again).
    """
    spans = task_attempt_spans(events)
    nxt = Window.partitionBy(*TASK).orderBy("attempt")
    return (
        spans.select(
            *TASK,
            "attempt",
            F.col("machine_id").alias("evicted_from"),
            F.col("end_time").alias("evict_time"),
            "end_event_type",
            F.lead("start_time").over(nxt).alias("next_start"),
            F.lead("machine_id").over(nxt).alias("next_machine_id"),
        )
        .filter(F.col("end_event_type") == EVICT)
        .select(
            *TASK,
            "attempt",
            "evicted_from",
            "evict_time",
            "next_start",
            "next_machine_id",
            (F.col("next_start") - F.col("evict_time")).alias("recovery_us"),
        )
    )


def constraint_operator_mix(constraints: DataFrame) -> DataFrame:
    c = distinct_rows(constraints)
    return c.groupBy("attribute_name", "comparison_operator").agg(
        F.count(F.lit(1)).alias("n_constraints"),
        F.count_distinct(F.struct(*TASK)).alias("n_tasks"),
        F.count_distinct("job_id").alias("n_jobs"),
        count_where(F.col("attribute_value").isNull()).alias("n_null_value"),
    )


def constrained_task_delay(events: DataFrame, constraints: DataFrame) -> DataFrame:
    delays = task_scheduling_delay(events)
    constrained = constraints.select(*TASK).distinct().withColumn("_c", F.lit(True))
    return (
        delays.join(constrained, TASK, "left")
        .select("scheduling_class", F.coalesce(F.col("_c"), F.lit(False)).alias("constrained"), "delay_us")
        .groupBy("scheduling_class", "constrained")
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            (F.avg("delay_us") / 1_000_000).alias("mean_delay_s"),
            (F.max("delay_us") / 1_000_000).alias("max_delay_s"),
        )
    )


def task_attempt_spans_query(spark: SparkSession, root: str) -> DataFrame:
    return task_attempt_spans(task_events(spark, root))


def eviction_recovery_query(spark: SparkSession, root: str) -> DataFrame:
    return eviction_recovery(task_events(spark, root))


def tasks_per_job_query(spark: SparkSession, root: str) -> DataFrame:
    return tasks_per_job(task_events(spark, root))


def task_final_state_query(spark: SparkSession, root: str) -> DataFrame:
    return task_final_state(task_events(spark, root))


def task_attempts_query(spark: SparkSession, root: str) -> DataFrame:
    return task_attempts(task_events(spark, root))


def task_scheduling_delay_query(spark: SparkSession, root: str) -> DataFrame:
    return task_scheduling_delay(task_events(spark, root))


def eviction_rate_by_priority_query(spark: SparkSession, root: str) -> DataFrame:
    return eviction_rate_by_priority(task_events(spark, root))


def priority_class_mix_query(spark: SparkSession, root: str) -> DataFrame:
    return priority_class_mix(task_events(spark, root))


def restriction_conflicts_query(spark: SparkSession, root: str) -> DataFrame:
    return restriction_conflicts(task_events(spark, root))


def machine_task_load_query(spark: SparkSession, root: str) -> DataFrame:
    return machine_task_load(task_events(spark, root))


def lifecycle_violations_query(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle_violations(task_events(spark, root))


def constraint_operator_mix_query(spark: SparkSession, root: str) -> DataFrame:
    return constraint_operator_mix(task_constraints(spark, root))


def constrained_task_delay_query(spark: SparkSession, root: str) -> DataFrame:
    return constrained_task_delay(task_events(spark, root), task_constraints(spark, root))


# DuckDB statements that state the same results over the stored tables.
TASKS_PER_JOB_SQL = """
SELECT job_id, count(DISTINCT task_index) AS n_tasks, count(*) AS n_events,
  count(DISTINCT machine_id) AS n_machines FROM (SELECT DISTINCT * FROM task_events) GROUP BY job_id
"""

TASK_ATTEMPTS_SQL = """
SELECT job_id, task_index,
  count(*) FILTER (WHERE event_type = 0) AS n_submit, count(*) FILTER (WHERE event_type = 1) AS n_schedule,
  count(*) FILTER (WHERE event_type = 2) AS n_evict, count(*) FILTER (WHERE event_type = 3) AS n_fail,
  count(*) FILTER (WHERE event_type = 4) AS n_finish, count(*) FILTER (WHERE event_type = 5) AS n_kill,
  count(*) FILTER (WHERE event_type = 6) AS n_lost
FROM (SELECT DISTINCT * FROM task_events) GROUP BY job_id, task_index
"""

TASK_FINAL_STATE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM task_events),
r AS (SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY time DESC, event_type DESC) AS rn FROM ev),
m AS (SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY time DESC, machine_id DESC) AS rn
      FROM ev WHERE event_type = 1 AND machine_id IS NOT NULL)
SELECT r.job_id, r.task_index, r.time AS last_time, r.event_type AS last_event_type,
  (SELECT count(*) FROM ev e WHERE e.job_id = r.job_id AND e.task_index = r.task_index AND e.event_type = 1)
    AS n_schedules,
  m.machine_id AS last_machine_id
FROM r LEFT JOIN m ON m.job_id = r.job_id AND m.task_index = r.task_index AND m.rn = 1 WHERE r.rn = 1
"""

TASK_SCHEDULING_DELAY_SQL = """
WITH ev AS (SELECT DISTINCT * FROM task_events WHERE time BETWEEN 600000000 AND 2506200000000),
s AS (SELECT job_id, task_index, min(time) AS s FROM ev WHERE event_type = 0 GROUP BY ALL),
k AS (SELECT s.job_id, s.task_index, s.s, min(e.time) AS k FROM s JOIN ev e USING (job_id, task_index)
      WHERE e.event_type = 1 AND e.time >= s.s GROUP BY ALL)
SELECT k.job_id, k.task_index, k.s AS submit_time, k.k AS schedule_time, k.k - k.s AS delay_us,
  (SELECT min(scheduling_class) FROM ev e WHERE e.job_id = k.job_id AND e.task_index = k.task_index
     AND e.event_type = 0 AND e.time = k.s) AS scheduling_class,
  (SELECT min(priority) FROM ev e WHERE e.job_id = k.job_id AND e.task_index = k.task_index
     AND e.event_type = 0 AND e.time = k.s) AS priority
FROM k
"""

EVICTION_RATE_BY_PRIORITY_SQL = """
SELECT priority, count(*) FILTER (WHERE event_type = 1) AS n_schedule, count(*) FILTER (WHERE event_type = 2) AS n_evict,
  CASE WHEN count(*) FILTER (WHERE event_type = 1) > 0
       THEN (count(*) FILTER (WHERE event_type = 2)) / (count(*) FILTER (WHERE event_type = 1)) END AS evict_rate
FROM (SELECT DISTINCT * FROM task_events) WHERE priority IS NOT NULL GROUP BY priority
"""

PRIORITY_CLASS_MIX_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY time, priority NULLS LAST,
     scheduling_class NULLS LAST, cpu_request NULLS LAST, memory_request NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM task_events) WHERE event_type = 0)
SELECT scheduling_class, priority, count(*) AS n_tasks, avg(cpu_request) AS mean_cpu_request,
  avg(memory_request) AS mean_memory_request FROM f WHERE rn = 1 GROUP BY ALL
"""

RESTRICTION_CONFLICTS_SQL = """
SELECT job_id, machine_id, count(DISTINCT task_index) AS n_tasks FROM task_events
WHERE event_type = 1 AND machine_id IS NOT NULL AND different_machines_restriction
GROUP BY ALL HAVING count(DISTINCT task_index) >= 2
"""

MACHINE_TASK_LOAD_SQL = """
SELECT machine_id, count(*) FILTER (WHERE event_type = 1) AS n_schedule,
  count(DISTINCT (job_id, task_index)) FILTER (WHERE event_type = 1) AS n_tasks,
  count(DISTINCT job_id) FILTER (WHERE event_type = 1) AS n_jobs,
  count(*) FILTER (WHERE event_type = 2) AS n_evict
FROM (SELECT DISTINCT * FROM task_events) WHERE machine_id IS NOT NULL GROUP BY machine_id
"""

LIFECYCLE_VIOLATIONS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM task_events),
p AS (SELECT *, lag(event_type) OVER (PARTITION BY job_id, task_index ORDER BY time, event_type) AS prev FROM ev),
s AS (SELECT *, CASE WHEN prev IS NULL THEN 'start' WHEN prev IN (0, 7) THEN 'pending'
                     WHEN prev IN (1, 8) THEN 'running' WHEN prev IN (2, 3, 4, 5, 6) THEN 'dead' ELSE 'unknown' END AS st
      FROM p),
v AS (SELECT *, NOT ((event_type = 0 AND st IN ('start', 'dead'))
                  OR (event_type IN (1, 7, 3, 5, 6) AND st = 'pending')
                  OR (event_type IN (2, 3, 4, 5, 6, 8) AND st = 'running')) AND missing_info IS NULL AS bad FROM s)
SELECT job_id, task_index, count(*) AS n_events, count(*) FILTER (WHERE bad) AS n_violations,
  min(time) FILTER (WHERE bad) AS first_violation_time
FROM v GROUP BY ALL HAVING count(*) FILTER (WHERE bad) > 0
"""

CONSTRAINT_OPERATOR_MIX_SQL = """
SELECT attribute_name, comparison_operator, count(*) AS n_constraints,
  count(DISTINCT (job_id, task_index)) AS n_tasks, count(DISTINCT job_id) AS n_jobs,
  count(*) FILTER (WHERE attribute_value IS NULL) AS n_null_value
FROM (SELECT DISTINCT * FROM task_constraints) GROUP BY ALL
"""

CONSTRAINED_TASK_DELAY_SQL = (
    "WITH d AS (" + TASK_SCHEDULING_DELAY_SQL + """),
c AS (SELECT DISTINCT job_id, task_index FROM task_constraints)
SELECT d.scheduling_class, c.job_id IS NOT NULL AS constrained, count(*) AS n_tasks,
  avg(delay_us) / 1000000 AS mean_delay_s, max(delay_us) / 1000000 AS max_delay_s
FROM d LEFT JOIN c USING (job_id, task_index) GROUP BY ALL
"""
)

TASK_ATTEMPT_SPANS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM task_events WHERE event_type BETWEEN 1 AND 6),
r AS (
  SELECT *,
    (SELECT max(p.time) FROM ev p WHERE p.job_id = e.job_id AND p.task_index = e.task_index AND p.event_type = 1 AND p.time < e.time) AS placed,
    (SELECT max(p.time) FROM ev p WHERE p.job_id = e.job_id AND p.task_index = e.task_index AND p.event_type > 1 AND p.time < e.time) AS ended
  FROM ev e),
t AS (
  SELECT *, CASE WHEN event_type = 1 THEN 1 WHEN placed IS NOT NULL AND (ended IS NULL OR ended <= placed) THEN 0 ELSE 2 END AS turn FROM r),
n AS (
  SELECT *, lead(time) OVER w AS next_time, lead(event_type) OVER w AS next_type,
    row_number() OVER (PARTITION BY job_id, task_index, event_type = 1 ORDER BY time, machine_id NULLS FIRST) AS attempt
  FROM t WINDOW w AS (PARTITION BY job_id, task_index ORDER BY time, turn, event_type, machine_id NULLS FIRST))
SELECT job_id, task_index, CAST(attempt AS INT) AS attempt, machine_id, time AS start_time,
  CASE WHEN next_type > 1 THEN next_time END AS end_time, CASE WHEN next_type > 1 THEN next_type END AS end_event_type
FROM n WHERE event_type = 1
"""

EVICTION_RECOVERY_SQL = f"""
WITH spans AS (SELECT * FROM ({TASK_ATTEMPT_SPANS_SQL})),
n AS (
  SELECT *, lead(start_time) OVER (PARTITION BY job_id, task_index ORDER BY attempt) AS next_start,
    lead(machine_id) OVER (PARTITION BY job_id, task_index ORDER BY attempt) AS next_machine_id
  FROM spans)
SELECT job_id, task_index, attempt, machine_id AS evicted_from, end_time AS evict_time, next_start,
  next_machine_id, next_start - end_time AS recovery_us
FROM n WHERE end_event_type = 2
"""
