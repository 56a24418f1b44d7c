"""Session helpers: the shared folder for checkpoints and written tables.

Jobs that cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``.  It must be on storage every
executor can reach, so losing an executor never loses a checkpoint.  The
library only reads the setting; whoever starts the session sets it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The configured shared folder; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: start the session with a shared folder "
            "for checkpoints and intermediate tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cluster_settings(input_bytes: int, partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Session settings for running these jobs on a large cluster.

    Shuffle partitions start at roughly one per ``partition_bytes`` of input
    so no task spills heavily; adaptive execution then coalesces small
    partitions, splits skewed join partitions (a job or user can hold a large
    share of rows) and turns joins with a small measured side into broadcast
    joins.  Streaming state lives in RocksDB, so de-duplication state can
    exceed executor memory.  Pass the result to ``SparkSession.builder.config``.
    """
    shuffle_partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }
