"""Tasks over time: how many wait and run, when ended ones return, and how long they last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracescope.catalog import TRACE_END, TRACE_START, US_PER_HOUR
from tracescope.operators.rows import in_trace
from tracescope.plans.jobs import task_events
from tracescope.plans.usage import TASK, TRACE_HOURS

US_PER_MINUTE = 60_000_000


def task_states(events: DataFrame) -> DataFrame:
    """Per task and moment with rows: whether it is then running or waiting, and its latest known CPU request.

    Of rows at one moment, a placement outweighs a submission, and that an end.
    """
    at = events.groupBy(*TASK, "time").agg(
        F.max(F.col("event_type").isin(1, 8)).alias("running"),
        F.max(F.col("event_type").isin(0, 7)).alias("_queued"),
        F.max("cpu_request").alias("_request"),
    )
    so_far = Window.partitionBy(*TASK).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    return at.select(
        *TASK, "time", "running", (~F.col("running") & F.col("_queued")).alias("waiting"),
        F.last("_request", ignorenulls=True).over(so_far).alias("cpu_request"),
    )


def task_backlog_timeline(events: DataFrame) -> DataFrame:
    """Waiting and running tasks at every full hour of the trace, and the CPU that the running ones requested.

    Only changes are counted: each one adds its task's new state, and takes away
    the old one, at the first full hour from then on.  Running sums over the hours
    then give all levels, however long a task stays in one state.
    """
    w = Window.partitionBy(*TASK).orderBy("time")
    running, waiting = F.col("running").cast("int"), F.col("waiting").cast("int")
    request = F.when(F.col("running"), F.coalesce("cpu_request", F.lit(0.0))).otherwise(0.0)

    def change(level: F.Column) -> F.Column:
        return level - F.coalesce(F.lag(level).over(w), F.lit(0))

    changes = task_states(events.filter(F.col("time") <= TRACE_END)).select(
        F.expr(f"int(greatest(0, (time - {TRACE_START} + {US_PER_HOUR - 1}) div {US_PER_HOUR}))").alias("hour"),
        change(waiting).alias("n_waiting"), change(running).alias("n_running"), change(request).alias("cpu"),
    )
    hours = events.sparkSession.range(TRACE_HOURS + 1).select(
        F.col("id").cast("int").alias("hour"), F.lit(0).alias("n_waiting"), F.lit(0).alias("n_running"), F.lit(0.0).alias("cpu")
    )
    by_hour = changes.union(hours).groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("n_waiting", "n_running", "cpu")])
    # One row an hour.
    until = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    levels = by_hour.select("hour", *[F.sum(c).over(until).alias(c) for c in ("n_waiting", "n_running", "cpu")])
    return levels.select("hour", "n_waiting", "n_running", F.when(F.col("n_running") > 0, F.col("cpu")).otherwise(0.0).alias("running_cpu_request"))


def task_resubmission_delay(events: DataFrame) -> DataFrame:
    """Per eviction, failure or loss of a task, its next submission at or after that moment.

    The next submission is carried backwards along the task's events, so several ends share it.
    """
    moments = events.filter(in_trace("time") & F.col("event_type").isin(0, 2, 3, 6)).select(*TASK, "time", "event_type").distinct()
    # Going back in time, a submission comes before ends of the same moment.
    back = Window.partitionBy(*TASK).orderBy(F.desc("time"), "event_type").rowsBetween(Window.unboundedPreceding, 0)
    submitted = F.last(F.when(F.col("event_type") == 0, F.col("time")), ignorenulls=True).over(back)
    return moments.withColumn("resubmit_time", submitted).filter("event_type <> 0").select(
        *TASK, F.col("time").alias("end_time"), F.col("event_type").alias("end_event_type"), "resubmit_time",
        (F.col("resubmit_time") - F.col("time")).alias("delay_us"),
    )


def task_survival(events: DataFrame) -> DataFrame:
    """Share of placed tasks still running after so many minutes, per priority (Kaplan-Meier estimate).

    A run whose end isn't known, because the task was placed anew or the trace ended,
    counts among those at risk for as long as it was seen and never as ended.
    """
    moments = events.filter(in_trace("time") & F.col("event_type").between(1, 6)).groupBy(*TASK, "time").agg(
        F.max(F.col("event_type") == 1).alias("placed"),
        F.max(F.col("event_type") != 1).alias("ended"),
        F.max(F.when(F.col("event_type") == 1, F.col("priority"))).alias("priority"),
    )
    w = Window.partitionBy(*TASK).orderBy("time")
    runs = moments.select(
        "placed", "priority", (F.coalesce(F.lead("time").over(w), F.lit(TRACE_END)) - F.col("time")).alias("_us"),
        F.coalesce(F.lead("ended").over(w), F.lit(False)).alias("ended"),
    ).filter("placed")
    lengths = runs.groupBy("priority", F.expr(f"_us div {US_PER_MINUTE}").alias("run_minutes")).agg(
        F.count(F.lit(1)).alias("_runs"), F.count_if("ended").alias("n_ended")
    )
    # At most one row for each minute of the trace and priority.
    longer = Window.partitionBy("priority").orderBy(F.desc("run_minutes")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lengths.withColumn("n_at_risk", F.sum("_runs").over(longer)).filter("n_ended > 0")
    shorter = Window.partitionBy("priority").orderBy("run_minutes").rowsBetween(Window.unboundedPreceding, 0)
    stay = F.log1p(-F.col("n_ended") / F.col("n_at_risk"))
    # Where all that are left end, none survives and no longer run follows.
    survival = F.when(F.col("n_ended") == F.col("n_at_risk"), F.lit(0.0)).otherwise(F.exp(F.sum(stay).over(shorter)))
    return at_risk.select("priority", "run_minutes", "n_at_risk", "n_ended", survival.alias("survival"))


def task_backlog_timeline_query(spark: SparkSession, root: str) -> DataFrame:
    return task_backlog_timeline(task_events(spark, root))


def task_resubmission_delay_query(spark: SparkSession, root: str) -> DataFrame:
    return task_resubmission_delay(task_events(spark, root))


def task_survival_query(spark: SparkSession, root: str) -> DataFrame:
    return task_survival(task_events(spark, root))


# DuckDB statements of the same results, looking up each task at each hour and each end on its own.
TASK_BACKLOG_TIMELINE_SQL = """
WITH h AS (SELECT CAST(i AS INT) AS hour, 600000000 + i * 3600000000 AS t FROM range(697) r(i)),
last AS (
  SELECT h.hour, h.t, e.job_id, e.task_index, max(e.time) AS time, arg_max(e.cpu_request, (e.time, e.cpu_request))
    FILTER (WHERE e.cpu_request IS NOT NULL) AS request
  FROM h JOIN task_events e ON e.time <= h.t GROUP BY ALL),
st AS (
  SELECT l.hour, l.job_id, l.task_index, any_value(l.request) AS request,
    bool_or(e.event_type IN (1, 8)) AS running, bool_or(e.event_type IN (0, 7)) AS queued
  FROM last l JOIN task_events e USING (job_id, task_index, time) GROUP BY ALL)
SELECT h.hour, count(*) FILTER (WHERE queued AND NOT running) AS n_waiting, count(*) FILTER (WHERE running) AS n_running,
  coalesce(sum(request) FILTER (WHERE running), 0) AS running_cpu_request
FROM h LEFT JOIN st USING (hour) GROUP BY h.hour
"""

TASK_RESUBMISSION_DELAY_SQL = """
WITH e AS (SELECT * FROM task_events WHERE time BETWEEN 600000000 AND 2506200000000),
ends AS (SELECT DISTINCT job_id, task_index, time, event_type FROM e WHERE event_type IN (2, 3, 6))
SELECT a.job_id, a.task_index, a.time AS end_time, a.event_type AS end_event_type, min(s.time) AS resubmit_time,
  min(s.time - a.time) AS delay_us
FROM ends a LEFT JOIN e s ON s.event_type = 0 AND s.job_id = a.job_id AND s.task_index = a.task_index AND s.time >= a.time
GROUP BY a.job_id, a.task_index, a.time, a.event_type
"""

TASK_SURVIVAL_SQL = """
WITH e AS (SELECT * FROM task_events WHERE time BETWEEN 600000000 AND 2506200000000),
starts AS (SELECT job_id, task_index, time, max(priority) AS priority FROM e WHERE event_type = 1 GROUP BY ALL),
nxt AS (
  SELECT s.*, (SELECT min(time) FROM e WHERE e.job_id = s.job_id AND e.task_index = s.task_index
                 AND e.time > s.time AND e.event_type BETWEEN 1 AND 6) AS stop FROM starts s),
runs AS (
  SELECT n.priority, (coalesce(stop, 2506200000000) - time) // 60000000 AS m,
    EXISTS (SELECT 1 FROM e WHERE e.job_id = n.job_id AND e.task_index = n.task_index AND e.time = n.stop
              AND e.event_type BETWEEN 2 AND 6) AS ended FROM nxt n),
g AS (SELECT DISTINCT priority, m FROM runs WHERE ended),
c AS (
  SELECT g.priority, g.m, count(*) AS n_at_risk, count(*) FILTER (WHERE r.ended AND r.m = g.m) AS n_ended
  FROM g JOIN runs r ON r.priority IS NOT DISTINCT FROM g.priority AND r.m >= g.m GROUP BY ALL)
SELECT priority, m AS run_minutes, n_at_risk, n_ended,
  product(1 - n_ended / n_at_risk) OVER (PARTITION BY priority ORDER BY m) AS survival
FROM c
"""
