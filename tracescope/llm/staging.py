"""Where the corpus operators read documents from and keep tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracescope.operators.staging import staged

__all__ = ["documents", "staged"]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")
