"""How tasks on one machine disturb each other: slower neighbours and evictions.

Both reports relate each task to the others on its machine at that moment
without pairing them.  Neighbour load is the difference of two running
integrals, and the placement nearest to an eviction is carried along the
machine's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracescope.catalog import US_PER_HOUR
from tracescope.operators.rows import in_trace
from tracescope.plans.jobs import task_events
from tracescope.plans.usage import TASK, task_usage, usage_rows

SCHEDULE, EVICT = 1, 2


def neighbour_load(usage: DataFrame, deduplicated: bool = False, bucket_us: int = US_PER_HOUR) -> DataFrame:
    """Usage windows with a CPI, and the CPU that other tasks used on the machine meanwhile.

    The CPU used on a machine up to a moment is a running sum over the starts and
    ends of its windows.  A window's load is what was used between its ends, less
    the same for its own task.  Windows are cut at fixed times first, so a sum runs
    over one machine's hour, and its rounding errors stay as small.  ``n`` equal
    windows, which differ in columns not read here, are one row.
    """
    window = [*TASK, "machine_id", "start_time", "end_time", "cycles_per_instruction", "cpu_rate"]
    u = usage_rows(usage, deduplicated).filter("end_time > start_time").groupBy(*window).agg(F.count(F.lit(1)).alias("n"))
    pieces = u.withColumn("_bucket", F.explode(F.expr(f"sequence(start_time div {bucket_us}, (end_time - 1) div {bucket_us})")))
    begin = F.col("_bucket") * bucket_us
    # Time within the bucket; a start adds the window's rate and an end takes it away.
    ends = F.array(
        F.struct(F.greatest("start_time", begin).alias("at"), F.lit(1).alias("sign")),
        F.struct(F.least("end_time", begin + bucket_us).alias("at"), F.lit(-1).alias("sign")),
    )
    points = pieces.withColumn("_end", F.explode(ends)).select(*window, "n", "_bucket", "_end.sign", (F.col("_end.at") - begin).alias("_t"))
    rate = F.coalesce("cpu_rate", F.lit(0.0)) * F.col("n") * F.col("sign")
    busy = F.when(F.col("cpu_rate") != 0, F.col("sign")).otherwise(0) * F.col("n")

    def until_now(w: Window, amount: F.Column) -> F.Column:
        """Integral of ``amount`` per microsecond, over all that has begun."""
        return F.col("_t") * F.sum(amount).over(w) - F.sum(amount * F.col("_t")).over(w)

    machine, own = (
        Window.partitionBy("machine_id", "_bucket", *key).orderBy("_t").rowsBetween(Window.unboundedPreceding, 0) for key in ([], TASK)
    )
    summed = points.select(
        *window, "n", "sign",
        (until_now(machine, rate) - until_now(own, rate)).alias("_used"),
        (until_now(machine, busy) - until_now(own, busy)).alias("_busy"),
    )
    load = F.sum(-F.col("sign") * F.col("_used")) / (F.col("end_time") - F.col("start_time"))
    # Whole microseconds tell exactly whether there was any neighbour.
    alone = F.sum(-F.col("sign") * F.col("_busy")) == 0
    return (
        summed.filter("cycles_per_instruction IS NOT NULL")
        .groupBy(*window, "n")
        .agg(F.when(alone, F.lit(0.0)).otherwise(load).alias("neighbour_cpu"))
    )


def cpi_interference(usage: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per job: its windows with a CPI, their mean neighbour load, and how CPI and load go together.

    The correlation is NULL where either hardly changes.
    """
    each = neighbour_load(usage, deduplicated).withColumn("_copy", F.explode(F.expr("sequence(1L, n)")))
    cpi, load = F.col("cycles_per_instruction"), F.col("neighbour_cpu")
    steady = (F.max(cpi) - F.min(cpi) < 1e-9) | (F.max(load) - F.min(load) < 1e-9)
    return each.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.avg(load).alias("mean_neighbour_cpu"),
        F.when(~steady, F.covar_pop(cpi, load) / (F.stddev_pop(cpi) * F.stddev_pop(load))).alias("cpi_correlation"),
    )


def eviction_preemptors(events: DataFrame) -> DataFrame:
    """Per eviction, the placement of another, higher-priority task on the machine that lies closest in time.

    Evictions are asked once for each higher priority that the machine has seen,
    and placements of that priority are carried to them forwards and backwards in
    time.  With each placement goes the last one of a different task, for the case
    that the nearest placement is the evicted task's own.
    """
    ev = events.filter(in_trace("time"))
    key = [*TASK, "time", "machine_id"]
    evicted = ev.filter(F.col("event_type") == EVICT).groupBy(*key).agg(F.max("priority").alias("priority"))
    placed = (
        ev.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull() & F.col("priority").isNotNull())
        .select("machine_id", F.col("priority").alias("level"), "time", *TASK)
        .distinct()
    )
    levels = placed.select("machine_id", "level").distinct()
    asked = evicted.join(levels, "machine_id").filter("level > priority").select("machine_id", "level", "time", *TASK, "priority")
    rows = placed.withColumn("priority", F.lit(None).cast("bigint")).withColumn("_asks", F.lit(False)).unionByName(asked.withColumn("_asks", F.lit(True)))
    both_ways = rows.withColumn("_way", F.explode(F.array(F.lit(1), F.lit(-1)))).withColumn("_t", F.col("time") * F.col("_way"))

    # At one moment, the smaller task comes last and so is the one carried on.
    order = ["_t", "_asks", F.desc("job_id"), F.desc("task_index")]
    w = Window.partitionBy("machine_id", "level", "_way").orderBy(*order)
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    here = F.when(~F.col("_asks"), F.struct("time", *TASK))
    carried = both_ways.withColumn("_last", F.last(here, ignorenulls=True).over(so_far)).withColumn("_before", F.lag("_last").over(w))
    changed = ~F.col("_asks") & ((F.col("_before.job_id") != F.col("job_id")) | (F.col("_before.task_index") != F.col("task_index")))
    carried = carried.withColumn("_other", F.last(F.when(changed, F.col("_before")), ignorenulls=True).over(so_far))
    own = (F.col("_last.job_id") == F.col("job_id")) & (F.col("_last.task_index") == F.col("task_index"))
    found = carried.filter("_asks").withColumn("_p", F.when(own, F.col("_other")).otherwise(F.col("_last"))).filter("_p IS NOT NULL")
    candidate = F.struct(
        F.abs(F.col("_p.time") - F.col("time")).alias("distance"), F.col("_p.time").alias("at"), F.col("_p.job_id").alias("job"),
        F.col("_p.task_index").alias("task"), (-F.col("level")).alias("minus_priority"),
    )
    found = found.select(*key, "priority", candidate.alias("c"))
    none = evicted.select(*key, "priority", F.lit(None).cast(found.schema["c"].dataType).alias("c"))
    return (
        none.unionByName(found)
        .groupBy(*key)
        .agg(F.max("priority").alias("priority"), F.min("c").alias("c"))
        .select(
            *TASK,
            F.col("time").alias("evict_time"),
            "machine_id",
            "priority",
            F.col("c.job").alias("preemptor_job_id"),
            F.col("c.task").alias("preemptor_task_index"),
            (-F.col("c.minus_priority")).alias("preemptor_priority"),
            (F.col("c.at") - F.col("time")).alias("gap_us"),
        )
    )


def cpi_interference_query(spark: SparkSession, root: str) -> DataFrame:
    return cpi_interference(task_usage(spark, root))


def eviction_preemptors_query(spark: SparkSession, root: str) -> DataFrame:
    return eviction_preemptors(task_events(spark, root))


# DuckDB statements of the same results that pair each row with all others on its machine.
CPI_INTERFERENCE_SQL = """
WITH u AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM task_usage) WHERE end_time > start_time),
w AS (
  SELECT a.id, a.job_id, a.cycles_per_instruction AS cpi,
    coalesce(sum(b.cpu_rate * (least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time))
                 / (a.end_time - a.start_time)), 0) AS load
  FROM u a LEFT JOIN u b ON a.machine_id = b.machine_id AND a.start_time < b.end_time AND b.start_time < a.end_time
    AND (a.job_id <> b.job_id OR a.task_index <> b.task_index)
  WHERE a.cycles_per_instruction IS NOT NULL GROUP BY ALL)
SELECT job_id, count(*) AS n_windows, avg(load) AS mean_neighbour_cpu,
  CASE WHEN max(cpi) - min(cpi) >= 1e-9 AND max(load) - min(load) >= 1e-9 THEN corr(cpi, load) END AS cpi_correlation
FROM w GROUP BY job_id
"""

EVICTION_PREEMPTORS_SQL = """
WITH e AS (SELECT * FROM task_events WHERE time BETWEEN 600000000 AND 2506200000000),
ev AS (SELECT job_id, task_index, time, machine_id, max(priority) AS priority FROM e WHERE event_type = 2 GROUP BY ALL),
c AS (
  SELECT ev.*, p.job_id AS pj, p.task_index AS pt, p.priority AS pp, p.time AS placed,
    row_number() OVER (PARTITION BY ev.job_id, ev.task_index, ev.time, ev.machine_id
      ORDER BY p.time IS NULL, abs(p.time - ev.time), p.time, p.job_id, p.task_index, p.priority DESC) AS place
  FROM ev LEFT JOIN e p ON p.event_type = 1 AND p.machine_id = ev.machine_id AND p.priority > ev.priority
    AND (p.job_id <> ev.job_id OR p.task_index <> ev.task_index))
SELECT job_id, task_index, time AS evict_time, machine_id, priority, pj AS preemptor_job_id, pt AS preemptor_task_index,
  pp AS preemptor_priority, placed - time AS gap_us
FROM c WHERE place = 1
"""
