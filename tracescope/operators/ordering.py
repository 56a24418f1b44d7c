"""Sorts, top-k and global numbering that stay distributed.

* ``smallest_k`` plans as ``TakeOrderedAndProject``: every task keeps its own
  k best rows and only k rows per task reach the final merge.
* ``global_sequence`` numbers a full sort 1..n without funnelling the data
  through one task (a window with no partition key would): the range-
  partitioned sort is written once to the checkpoint folder, per-partition
  counts give each partition its offset, and the offsets (one row per
  partition) are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracescope.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def smallest_k(df: DataFrame, order: Column | list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with an int rank 1..k (top-k, not a full sort)."""
    orders = order if isinstance(order, list) else [order]
    top = df.orderBy(*orders).limit(k)
    # The window runs over at most k rows.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*orders)).cast("int"))


def global_sequence(df: DataFrame, order: Column | list[Column], seq_col: str = "seq") -> DataFrame:
    """All rows in ``order`` numbered 1..n (bigint) by a distributed sort."""
    orders = order if isinstance(order, list) else [order]
    ensure_checkpoint_dir(df.sparkSession)
    ranked = (
        df.orderBy(*orders)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .checkpoint()
    )
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(seq_col, F.col("_offset") + F.col("_local") + 1)
        .drop("_part", "_local", "_offset")
    )
