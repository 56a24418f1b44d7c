"""Forecast of the cluster's load from its daily and weekly rhythm."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tracescope.plans.usage import TRACE_HOURS, cluster_hourly_usage, task_usage

FORECAST_HOURS = 24
DAILY_WAVES, WEEKLY_WAVES = 4, 2
HALF_LIFE = 168.0  # hours after which a measurement counts half


def seasonal_forecast(history: np.ndarray, ahead: int) -> np.ndarray:
    """The next ``ahead`` hourly values of a series: a level with daily and weekly waves, fitted by weighted least squares.

    Recent hours count more.  A small penalty keeps waves flat that the series doesn't show.  Values are never negative.
    """
    hours = np.arange(len(history) + ahead)
    turns = [k / 24 for k in range(1, DAILY_WAVES + 1)] + [k / 168 for k in range(1, WEEKLY_WAVES + 1)]
    waves = [f(2 * np.pi * turn * hours) for turn in turns for f in (np.sin, np.cos)]
    design = np.stack([np.ones(len(hours)), *waves], axis=1)
    known = design[: len(history)]
    weight = 0.5 ** ((len(history) - 1 - hours[: len(history)]) / HALF_LIFE)
    penalty = np.diag([0.0] + [0.02 * weight.sum()] * len(waves))
    fitted = np.linalg.solve(known.T @ (known * weight[:, None]) + penalty, known.T @ (history * weight))
    return np.maximum(0.0, design[len(history) :] @ fitted)


def cluster_load_forecast(usage: DataFrame, ahead: int = FORECAST_HOURS, deduplicated: bool = False) -> DataFrame:
    """The trace's last ``ahead`` hours: the CPU measured in each, and forecast from the hours before them alone."""
    load = np.zeros(TRACE_HOURS)
    # One row an hour.
    for r in cluster_hourly_usage(usage, deduplicated).select("hour", "avg_cpu").collect():
        load[r["hour"]] = r["avg_cpu"] or 0.0
    start = TRACE_HOURS - ahead
    rows = zip(range(start, TRACE_HOURS), load[start:].tolist(), seasonal_forecast(load[:start], ahead).tolist())
    return usage.sparkSession.createDataFrame(list(rows), "hour int, avg_cpu double, forecast double")


def cluster_load_forecast_query(spark: SparkSession, root: str) -> DataFrame:
    return cluster_load_forecast(task_usage(spark, root))
