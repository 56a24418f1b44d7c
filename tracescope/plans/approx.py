"""Approximate and sampled views of the usage measurements.

These trade exactness for bounded memory per group or per task:

* quantiles per job with Spark's ``percentile_approx`` (rank error at most
  n / accuracy, values taken from the data);
* distinct machines per job with theta sketches, exact while a job's
  machines fit the sketch's nominal entries;
* heavy-hitter jobs with a Misra-Gries summary per partition (k counters
  in Arrow batches), merged by summing: estimates are low by at most
  N / (k + 1);
* scheduling-delay percentiles per scheduling class and priority;
* a Bernoulli row sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.operators.ordering import global_sequence
from tracescope.operators.staging import staged
from tracescope.plans.jobs import task_events
from tracescope.plans.tasks import task_scheduling_delay
from tracescope.plans.usage import task_usage

QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
THETA_LG_NOMINAL = 14
HEAVY_SHARE = 0.01
HEAVY_COUNTERS = 1_000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_cpu_quantiles(usage: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = usage.filter(F.col("cpu_rate").isNotNull())
    q = F.percentile_approx("cpu_rate", list(QUANTILES), accuracy)
    return rows.groupBy("job_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "job_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def exact_cpu_quantiles(usage: DataFrame) -> DataFrame:
    """Exact per-job CPU-rate percentiles: the value at rank ceil(q * n).

    One distributed sort by (job, cpu_rate) numbers every row; a job's rows
    are contiguous, so its first number and row count (a small aggregate)
    turn global numbers into ranks within the job.  Range partitioning splits
    a job holding a large share of the rows over many tasks, and no job's
    values are ever gathered in one place.  A check for the approximate
    report above.
    """
    # The row id breaks ties, so equal rates of one job also spread over tasks.
    rows = usage.filter(F.col("cpu_rate").isNotNull()).select(
        "job_id", "cpu_rate", F.monotonically_increasing_id().alias("_row")
    )
    numbered = global_sequence(rows, [F.col("job_id"), F.col("cpu_rate"), F.col("_row")], "seq")
    per_job = numbered.groupBy("job_id").agg(F.min("seq").alias("_first"), F.count(F.lit(1)).alias("n"))
    ranked = numbered.join(per_job, "job_id").withColumn("_rank", F.col("seq") - F.col("_first") + 1)
    targets = [F.ceil(F.lit(q) * F.col("n")).cast("bigint") for q in QUANTILES]
    picked = ranked.filter(
        (F.col("_rank") == targets[0]) | (F.col("_rank") == targets[1]) | (F.col("_rank") == targets[2])
    )
    return picked.groupBy("job_id", "n").agg(
        *[F.max(F.when(F.col("_rank") == t, F.col("cpu_rate"))).alias(name)
          for t, name in zip(targets, ("p50", "p90", "p99"))]
    )


def approx_distinct_machines_per_job(usage: DataFrame, lg_nominal: int = THETA_LG_NOMINAL) -> DataFrame:
    return usage.groupBy("job_id").agg(
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg("machine_id", lg_nominal))).cast("bigint").alias(
            "n_machines_est"
        )
    )


def _misra_gries(counts: dict, k: int) -> dict:
    """Keep at most k counters: subtract the (k+1)-th largest count from all."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _summaries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        n = 0
        for b in batches:
            n += len(b)
            for key, c in b["job_id"].value_counts().items():
                counts[key] = counts.get(key, 0) + int(c)
            counts = _misra_gries(counts, k)
        keys = list(counts)
        yield pd.DataFrame(
            {
                "job_id": pd.array(keys + [None], dtype="Int64"),
                "n": pd.array([counts[x] for x in keys] + [n], dtype="Int64"),
            }
        )

    return summarize


def heavy_hitter_jobs(usage: DataFrame, share: float = HEAVY_SHARE, k: int = HEAVY_COUNTERS) -> DataFrame:
    """Jobs holding at least ``share`` of the rows, in one pass with k counters per task.

    Every partition keeps a Misra-Gries summary of at most k job counters
    plus its row count (the NULL-keyed row).  Summed summaries underestimate
    each job by at most N / (k + 1); reporting estimates of at least
    0.75 * share * N therefore keeps every job at ``share`` and drops every
    job under half of it while k >= 4 / share.  The merged summary is written
    out, since both the counts and their total read it.
    """
    parts = usage.select("job_id").mapInPandas(_summaries(k), "job_id bigint, n bigint")
    merged = staged(parts.groupBy("job_id").agg(F.sum("n").alias("n")), "job-counters")
    total = merged.filter(F.col("job_id").isNull()).select(F.col("n").alias("total"))
    return merged.filter(F.col("job_id").isNotNull()).filter(
        F.col("n") >= F.lit(0.75 * share) * total.scalar()
    ).select("job_id", F.col("n").alias("n_rows_est"))


def queue_delay_by_class(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Scheduling-delay percentiles per scheduling class and priority.

    Delays are those of the task scheduling-delay report (first in-trace
    submit to the first placement after it).  Percentiles are approximate
    (rank error at most n / accuracy) and take values from the data; each
    group keeps a bounded summary, however many tasks it holds.
    """
    d = task_scheduling_delay(events)
    q = F.percentile_approx("delay_us", list(QUANTILES), accuracy)
    return d.groupBy("scheduling_class", "priority").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.avg("delay_us").alias("mean_delay_us"),
        q.alias("_q"),
    ).select(
        "scheduling_class", "priority", "n_tasks", "mean_delay_us",
        F.col("_q")[0].alias("p50_delay_us"), F.col("_q")[1].alias("p90_delay_us"), F.col("_q")[2].alias("p99_delay_us"),
    )


def sampled_task_usage(usage: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Rows of a table read from files, each kept with probability ``fraction``.

    The draw is a hash of the seed and the row's place in its file, so the same files and seed give the same sample
    however the scan is split.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 30))
    return usage.filter(draw < int(fraction * (1 << 30)))


def approx_cpu_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_cpu_quantiles(task_usage(spark, root))


def exact_cpu_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return exact_cpu_quantiles(task_usage(spark, root))


def approx_distinct_machines_per_job_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_machines_per_job(task_usage(spark, root))


def heavy_hitter_jobs_query(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_jobs(task_usage(spark, root))


def queue_delay_by_class_query(spark: SparkSession, root: str) -> DataFrame:
    return queue_delay_by_class(task_events(spark, root))


def sampled_task_usage_query(spark: SparkSession, root: str) -> DataFrame:
    return sampled_task_usage(task_usage(spark, root))


EXACT_CPU_QUANTILES_SQL = """
WITH r AS (
  SELECT job_id, cpu_rate, row_number() OVER (PARTITION BY job_id ORDER BY cpu_rate) AS rk,
    count(*) OVER (PARTITION BY job_id) AS n
  FROM task_usage WHERE cpu_rate IS NOT NULL)
SELECT job_id, n,
  max(cpu_rate) FILTER (WHERE rk = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
  max(cpu_rate) FILTER (WHERE rk = CAST(ceil(0.9 * n) AS BIGINT)) AS p90,
  max(cpu_rate) FILTER (WHERE rk = CAST(ceil(0.99 * n) AS BIGINT)) AS p99
FROM r GROUP BY job_id, n
"""
