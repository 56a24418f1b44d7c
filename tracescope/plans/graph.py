"""Jobs linked by shared machines: connected components of the job-machine graph.

A machine links all its jobs to the smallest of them, so there are no more
links than (job, machine) pairs, however many jobs share a machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.operators.components import connected_components
from tracescope.operators.staging import staged
from tracescope.plans.usage import task_usage


def job_machine_edges(usage: DataFrame) -> DataFrame:
    return usage.select("job_id", "machine_id").distinct()


def connected_job_components(edges: DataFrame) -> DataFrame:
    """Every job with the smallest job of its component and the component's number of jobs."""
    edges = staged(edges, "job-machines")
    first = edges.groupBy("machine_id").agg(F.min("job_id").alias("first_job"))
    linked = connected_components(edges.join(first, "machine_id"), "job_id", "first_job")
    labels = edges.select("job_id").distinct().join(linked, F.col("job_id") == F.col("node"), "left").select(
        "job_id", F.coalesce("component", "job_id").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_jobs"))
    return labels.join(sizes, "component").select("job_id", "component", "component_jobs")


def job_colocation_components_query(spark: SparkSession, root: str) -> DataFrame:
    return connected_job_components(job_machine_edges(task_usage(spark, root)))


# DuckDB statement of the same result by recursive closure over job pairs.
JOB_COLOCATION_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT job_id, machine_id FROM task_usage),
jj AS (SELECT DISTINCT a.job_id AS j1, b.job_id AS j2 FROM e a JOIN e b USING (machine_id)),
reach(j1, j2) AS (
  SELECT j1, j2 FROM jj
  UNION
  SELECT r.j1, jj.j2 FROM reach r JOIN jj ON jj.j1 = r.j2),
comp AS (SELECT j1 AS job_id, min(j2) AS component FROM reach GROUP BY j1)
SELECT job_id, component, count(*) OVER (PARTITION BY component) AS component_jobs FROM comp
"""
