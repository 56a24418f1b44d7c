"""How far the usage measurements cover the time that tasks ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracescope.catalog import SCHEDULE, TRACE_END, TRACE_START, UPDATE_RUNNING
from tracescope.plans.jobs import task_events
from tracescope.plans.usage import TASK, task_usage


def measurement_coverage(events: DataFrame, usage: DataFrame) -> DataFrame:
    """Per job, its tasks' running time, how much of it was measured, and time measured while they weren't running.

    Events and the ends of measurement windows become moments of their task; between
    two moments neither state changes, so one pass over a task's moments times all of
    it, and windows that overlap count once.  Rows of one moment are first added up,
    so repeated rows don't reach the pass.
    """
    changes = events.select(
        *TASK, "time", F.col("event_type").isin(SCHEDULE, UPDATE_RUNNING).alias("running"), F.lit(0).alias("windows")
    )
    step = (F.col("start_time") < F.col("end_time")).cast("int")
    ends = F.array(
        F.struct(F.col("start_time").alias("time"), step.alias("windows")),
        F.struct(F.col("end_time").alias("time"), (-step).alias("windows")),
    )
    windows = usage.select(*TASK, F.inline(ends)).select(*TASK, "time", F.lit(None).cast("boolean").alias("running"), "windows")
    moments = changes.union(windows).groupBy(*TASK, "time").agg(F.max("running").alias("running"), F.sum("windows").alias("windows"))
    in_time = Window.partitionBy(*TASK).orderBy("time")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    until = F.least(F.coalesce(F.lead("time").over(in_time), F.lit(TRACE_END)), F.lit(TRACE_END))
    spans = moments.select(
        "job_id",
        F.greatest(until - F.greatest("time", F.lit(TRACE_START)), F.lit(0)).alias("us"),
        F.coalesce(F.last("running", ignorenulls=True).over(so_far), F.lit(False)).alias("running"),
        (F.sum("windows").over(so_far) > 0).alias("measured"),
    )

    def total(when: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.expr(when), F.col("us"))), F.lit(0))

    return spans.groupBy("job_id").agg(
        total("running").alias("running_us"),
        total("running AND measured").alias("measured_us"),
        total("measured AND NOT running").alias("stray_us"),
    ).withColumn("coverage", F.when(F.col("running_us") > 0, F.col("measured_us") / F.col("running_us")))


def measurement_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    return measurement_coverage(task_events(spark, root), task_usage(spark, root))


# DuckDB statement of the same result from intervals: runs, merged measurement windows, and the overlaps of the two.
MEASUREMENT_COVERAGE_SQL = """
WITH e AS (SELECT job_id, task_index, time, bool_or(event_type IN (1, 8)) AS running FROM task_events GROUP BY ALL),
n AS (SELECT *, lead(time, 1, 2506200000000) OVER (PARTITION BY job_id, task_index ORDER BY time) AS next FROM e),
run AS (
  SELECT job_id, task_index, greatest(time, 600000000) AS a, least(next, 2506200000000) AS b FROM n
  WHERE running AND greatest(time, 600000000) < least(next, 2506200000000)),
u AS (
  SELECT DISTINCT job_id, task_index, greatest(start_time, 600000000) AS a, least(end_time, 2506200000000) AS b FROM task_usage
  WHERE greatest(start_time, 600000000) < least(end_time, 2506200000000)),
m AS (
  SELECT *, max(b) OVER (PARTITION BY job_id, task_index ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM u),
g AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR a > before)
    OVER (PARTITION BY job_id, task_index ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS island FROM m),
i AS (SELECT job_id, task_index, island, min(a) AS a, max(b) AS b FROM g GROUP BY ALL),
r AS (SELECT job_id, sum(b - a) AS us FROM run GROUP BY ALL),
s AS (SELECT job_id, sum(b - a) AS us FROM i GROUP BY ALL),
o AS (
  SELECT run.job_id, sum(least(run.b, i.b) - greatest(run.a, i.a)) AS us FROM run JOIN i
  ON run.job_id = i.job_id AND run.task_index = i.task_index AND run.a < i.b AND i.a < run.b GROUP BY ALL)
SELECT j.job_id, CAST(coalesce(r.us, 0) AS BIGINT) AS running_us, CAST(coalesce(o.us, 0) AS BIGINT) AS measured_us,
  CAST(coalesce(s.us, 0) - coalesce(o.us, 0) AS BIGINT) AS stray_us, coalesce(o.us, 0) / r.us AS coverage
FROM (SELECT job_id FROM task_events UNION SELECT job_id FROM task_usage) j
LEFT JOIN r USING (job_id) LEFT JOIN s USING (job_id) LEFT JOIN o USING (job_id)
"""
