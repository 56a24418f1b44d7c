"""Approximate queries against their stated guarantees; models' outputs and saving."""

import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from tracescope.plans import approx, models
from tracescope.plans.jobs import task_events
from tracescope.plans.tasks import task_constraints
from tracescope.plans.usage import task_usage
from tracescope.session import scratch_path


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _usage(root, cols):
    return duckdb.sql(f"SELECT {cols} FROM '{root}/task_usage.parquet'").fetchall()


def test_quantiles_within_rank_tolerance(spark, root):
    per_job = defaultdict(list)
    for job, rate in _usage(root, "job_id, cpu_rate"):
        if rate is not None:
            per_job[job].append(rate)
    got = {r.job_id: r for r in approx.approx_cpu_quantiles_query(spark, root).collect()}
    assert set(got) == set(per_job)
    for job, values in per_job.items():
        values.sort()
        n = len(values)
        r = got[job]
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        tol = max(1, math.ceil(0.01 * n))
        for q, v in zip((0.5, 0.9, 0.99), (r.p50, r.p90, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_distinct_machines_estimate(spark, root):
    exact = defaultdict(set)
    for job, machine in _usage(root, "job_id, machine_id"):
        exact[job].add(machine)
    got = {r.job_id: r.n_machines_est for r in approx.approx_distinct_machines_per_job_query(spark, root).collect()}
    assert set(got) == set(exact)
    for job, machines in exact.items():
        n = len(machines)
        assert got[job] == n if n <= 100 else abs(got[job] - n) <= 0.05 * n


def test_heavy_hitters_guarantees(spark, root):
    counts = Counter(job for (job,) in _usage(root, "job_id"))
    total = sum(counts.values())
    got = {r.job_id: r.n_rows_est for r in approx.heavy_hitter_jobs_query(spark, root).collect()}
    for job, c in counts.items():
        if c >= 0.01 * total:
            assert job in got
        if c < 0.005 * total:
            assert job not in got
    for job, est in got.items():
        assert abs(est - counts[job]) <= 0.005 * total


def test_heavy_hitters_on_skewed_partitions(spark):
    # Made-up usage ids: one job holds a third of the rows, spread over many partitions.
    rows = [(1 if i % 3 == 0 else 100 + i % 997,) for i in range(60_000)]
    df = spark.createDataFrame(rows, "job_id bigint").repartition(16)
    got = {r.job_id: r.n_rows_est for r in approx.heavy_hitter_jobs(df, k=50).collect()}
    assert set(got) == {1} and abs(got[1] - 20_000) <= 60_000 / 51


def test_sample_size_and_seed(spark, root):
    n = len(_usage(root, "job_id"))
    a = approx.sampled_task_usage_query(spark, root)
    rows = a.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, approx.sampled_task_usage_query(spark, root).collect()), key=str)
    assert a.columns == task_usage(spark, root).columns


def test_failure_model_scores_every_ended_task(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    path = scratch_path(spark, "failure_model_test")
    scored = models.task_failure_model(task_events(spark, root), task_constraints(spark, root), model_path=path)
    rows = scored.collect()
    assert rows and all(0.0 <= r.p_fail <= 1.0 for r in rows)
    assert len({(r.job_id, r.task_index) for r in rows}) == len(rows)
    assert models.load_model(path) is not None


def test_cpu_model_predictions_non_negative(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = models.task_cpu_model(task_events(spark, root), task_usage(spark, root)).collect()
    assert rows and all(r.predicted is not None and r.predicted >= 0 for r in rows)


def test_machine_clusters(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = models.machine_usage_clusters_query(spark, root).collect()
    assert rows and {r.cluster for r in rows} <= set(range(models.N_CLUSTERS))
    assert len({r.machine_id for r in rows}) == len(rows)


def test_reports_on_a_written_deduplicated_table(spark, data_dir):
    from tracescope.plans import usage as U

    root = os.path.join(data_dir, "sf0.01")
    raw = task_usage(spark, root)
    dedup = U.write_deduplicated(raw, scratch_path(spark, "dedup_test"))
    for report in (U.task_usage_summary, U.job_cpu_usage, U.cluster_hourly_usage, U.usage_window_gaps):
        a = sorted(map(tuple, report(raw).collect()), key=str)
        b = sorted(map(tuple, report(dedup, deduplicated=True).collect()), key=str)
        assert a == b


def test_cpu_model_beats_the_mean_on_held_out_tasks(spark, data_dir):
    from pyspark.sql import functions as F

    root = os.path.join(data_dir, "sf0.1")
    held_out = models.task_cpu_model_query(spark, root).filter(F.col("job_id") % 2 == 1)
    mean = held_out.agg(F.avg("mean_cpu_rate")).first()[0]
    errs = held_out.agg(
        F.avg((F.col("predicted") - F.col("mean_cpu_rate")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("mean_cpu_rate")) ** 2).alias("mean"),
    ).first()
    assert errs.model < errs.mean


def test_open_attribute_intervals_are_the_current_attributes(spark, root):
    from tracescope.plans import attributes as A

    changes = A.machine_attributes(spark, root)
    open_ = A.attribute_value_intervals(changes).filter("valid_to IS NULL").select(
        "machine_id", "attribute_name", "attribute_value"
    )
    current = A.attributes_as_of(changes).select("machine_id", "attribute_name", "attribute_value")
    assert sorted(map(tuple, open_.collect()), key=str) == sorted(map(tuple, current.collect()), key=str)


def test_queue_delay_percentiles_within_rank_tolerance(spark, root):
    from tracescope.plans.tasks import task_scheduling_delay

    per_group = defaultdict(list)
    for r in task_scheduling_delay(task_events(spark, root)).collect():
        per_group[(r.scheduling_class, r.priority)].append(r.delay_us)
    got = {(r.scheduling_class, r.priority): r for r in approx.queue_delay_by_class_query(spark, root).collect()}
    assert set(got) == set(per_group)
    for key, values in per_group.items():
        values.sort()
        n, r = len(values), got[key]
        assert r.n_tasks == n and r.p50_delay_us <= r.p90_delay_us <= r.p99_delay_us
        tol = max(1, math.ceil(0.01 * n))
        for q, v in zip((0.5, 0.9, 0.99), (r.p50_delay_us, r.p90_delay_us, r.p99_delay_us)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= tol
