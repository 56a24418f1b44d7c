"""Tables that several steps of one job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracescope.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps then read narrow columns instead of repeating the scan of all
    inputs, values that depend on the row order (row numbers) stay fixed, and a
    lost executor loses nothing that was already written.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
