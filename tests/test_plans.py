"""Physical-plan properties: top-k instead of full sorts, pruned and filtered
scans, no Python in the relational jobs, and results independent of the
number of shuffle partitions."""

import os

import pytest

from compare import assert_same_rows
from tracescope.plans import jobs, logbook, reports, tasks, usage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_sample_is_top_k(spark, data_dir):
    df = logbook.category_sample_query(spark, os.path.join(data_dir, "sf0.01"))
    assert "TakeOrderedAndProject" in _plan(df)


@pytest.mark.parametrize(
    "query",
    [
        logbook.observation_summary_query,
        jobs.job_durations_query,
        tasks.lifecycle_violations_query,
        usage.machine_hourly_utilization_query,
        usage.cluster_hourly_usage_query,
    ],
)
def test_no_python_evaluation(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.01")))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize(
    "query",
    [jobs.user_submission_sessions_query, usage.usage_window_gaps_query,
     logbook.sorted_nationalities_query],
)
def test_partition_count_does_not_change_results(spark, data_dir, query):
    root = os.path.join(data_dir, "sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, query(spark, root).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, query(spark, root).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_command_line_lists_and_runs_jobs(spark, data_dir, capsys, tmp_path):
    from tracescope.__main__ import jobs, main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "category_sample" in listed and "task_usage_summary" in listed and len(listed) == len(jobs())
    out = str(tmp_path / "sample")
    assert main(["category_sample", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_daily_shares_need_no_window_over_all_users_of_a_day(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = reports.user_daily_cpu_share_query(spark, root)
    assert "Window" not in _plan(df)
    assert_same_rows(df, reports.USER_DAILY_CPU_SHARE_SQL, root)
