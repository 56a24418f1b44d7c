"""Learned views of the trace with Spark MLlib (distributed training and scoring).

* machine behaviour clusters: k-means over per-machine usage profiles;
* task failure: logistic regression on what is known at submission;
* task CPU: gradient-boosted trees from requests, priority and class.

The features, one row per machine or task, are written out once and every
fitting step reads them.  Models are fitted on tasks of even job_id and saved to the given folder, so
new tasks can be scored later with ``PipelineModel.load``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.catalog import END_EVENTS, FAIL, SUBMIT
from tracescope.operators.rows import distinct_rows, earliest, latest
from tracescope.operators.staging import staged
from tracescope.plans.jobs import task_events
from tracescope.plans.machines import machine_events
from tracescope.plans.tasks import TASK, task_constraints
from tracescope.plans.usage import machine_platforms, task_usage
from tracescope.session import scratch_path

N_CLUSTERS = 4
SEED = 7


def machine_profiles(usage: DataFrame, machines: DataFrame) -> DataFrame:
    """Per machine: mean CPU rate, mean memory use and mean CPI of its windows."""
    prof = distinct_rows(usage).groupBy("machine_id").agg(
        F.avg("cpu_rate").alias("mean_cpu_rate"),
        F.avg("canonical_memory_usage").alias("mean_memory"),
        F.avg("cycles_per_instruction").alias("mean_cpi"),
        F.count(F.lit(1)).alias("n_windows"),
    )
    return prof.join(machine_platforms(machines), "machine_id", "left")


def machine_usage_clusters(
    usage: DataFrame, machines: DataFrame, k: int = N_CLUSTERS, model_path: str | None = None
) -> DataFrame:
    prof = staged(machine_profiles(usage, machines), "machine-profiles")
    feats = ["mean_cpu_rate", "mean_memory", "mean_cpi"]
    imputed = [f"_{c}" for c in feats]
    pipe = Pipeline(stages=[
        Imputer(inputCols=feats, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="_features", predictionCol="cluster"),
    ])
    model = pipe.fit(prof)
    if model_path:
        model.save(model_path)
    return model.transform(prof).select(
        "machine_id", "platform_id", F.col("cluster").cast("int").alias("cluster"), *feats, "n_windows"
    )


def submission_features(events: DataFrame, constraints: DataFrame) -> DataFrame:
    """Per task: fields of its earliest submit row and its number of constraints."""
    ev = distinct_rows(events)
    first = ev.filter(F.col("event_type") == SUBMIT).groupBy(*TASK).agg(
        earliest(
            "time", "priority", "scheduling_class", "cpu_request", "memory_request",
            "disk_space_request", "different_machines_restriction",
        ).alias("_s")
    ).select(*TASK, "_s.*").drop("time")
    n_cons = constraints.select(*TASK, "attribute_name", "comparison_operator", "attribute_value").distinct() \
        .groupBy(*TASK).agg(F.count(F.lit(1)).alias("n_constraints"))
    return first.join(n_cons, TASK, "left").withColumn(
        "n_constraints", F.coalesce(F.col("n_constraints"), F.lit(0))
    ).withColumn("different_machines_restriction", F.col("different_machines_restriction").cast("double"))


def failure_labels(events: DataFrame) -> DataFrame:
    ev = distinct_rows(events)
    return ev.groupBy(*TASK).agg(
        latest("time", "event_type", where=F.col("event_type").isin(*END_EVENTS)).alias("_end")
    ).filter(F.col("_end").isNotNull()).select(*TASK, (F.col("_end.event_type") == FAIL).alias("failed"))


_FAILURE_FEATURES = [
    "priority", "scheduling_class", "cpu_request", "memory_request",
    "disk_space_request", "different_machines_restriction", "n_constraints",
]


def task_failure_model(events: DataFrame, constraints: DataFrame, model_path: str | None = None) -> DataFrame:
    """Score every ended task with P(fail), trained on tasks of even job_id."""
    data = failure_labels(events).join(submission_features(events, constraints), TASK, "left").select(
        *TASK, "failed", *[F.col(c).cast("double").alias(c) for c in _FAILURE_FEATURES]
    ).withColumn("_label", F.col("failed").cast("double"))
    imputed = [f"_{c}" for c in _FAILURE_FEATURES]
    pipe = Pipeline(stages=[
        Imputer(inputCols=_FAILURE_FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.01),
    ])
    data = staged(data, "failure-features")
    train = data.filter(F.col("job_id") % 2 == 0)
    model = pipe.fit(train)
    if model_path:
        model.save(model_path)
    scored = model.transform(data)
    return scored.select(
        *TASK, "failed", F.coalesce(vector_to_array("probability")[1], F.lit(0.0)).alias("p_fail")
    )


_CPU_FEATURES = ["cpu_request", "memory_request", "priority", "scheduling_class"]


def task_cpu_model(events: DataFrame, usage: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predict a task's mean CPU rate; trained on tasks of even job_id."""
    target = distinct_rows(usage).groupBy(*TASK).agg(F.avg("cpu_rate").alias("mean_cpu_rate")).filter(
        F.col("mean_cpu_rate").isNotNull()
    )
    ev = distinct_rows(events)
    feats = ev.filter(F.col("cpu_request").isNotNull()).groupBy(*TASK).agg(
        earliest("time", "cpu_request", "memory_request", "priority", "scheduling_class").alias("_f")
    ).select(*TASK, *[F.col(f"_f.{c}").cast("double").alias(c) for c in _CPU_FEATURES])
    data = staged(target.join(feats, TASK), "cpu-features")
    imputed = [f"_{c}" for c in _CPU_FEATURES]
    pipe = Pipeline(stages=[
        Imputer(inputCols=_CPU_FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="_features", handleInvalid="keep"),
        GBTRegressor(featuresCol="_features", labelCol="mean_cpu_rate", maxIter=30, maxDepth=4, seed=SEED),
    ])
    model = pipe.fit(data.filter(F.col("job_id") % 2 == 0))
    if model_path:
        model.save(model_path)
    return model.transform(data).select(
        *TASK, "mean_cpu_rate", F.greatest(F.coalesce(F.col("prediction"), F.lit(0.0)), F.lit(0.0)).alias("predicted")
    )


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def machine_usage_clusters_query(spark: SparkSession, root: str) -> DataFrame:
    return machine_usage_clusters(
        task_usage(spark, root), machine_events(spark, root), model_path=scratch_path(spark, "machine_kmeans")
    )


def task_failure_model_query(spark: SparkSession, root: str) -> DataFrame:
    return task_failure_model(
        task_events(spark, root), task_constraints(spark, root), model_path=scratch_path(spark, "failure_model")
    )


def task_cpu_model_query(spark: SparkSession, root: str) -> DataFrame:
    return task_cpu_model(task_events(spark, root), task_usage(spark, root), model_path=scratch_path(spark, "cpu_model"))
