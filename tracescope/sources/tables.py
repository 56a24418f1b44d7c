"""A minimal versioned Parquet table for upsert jobs.

A table is a folder of numbered versions ``v000001``, ``v000002``, ... .
Writers add a new version; readers take the newest complete one (Spark's
``_SUCCESS`` marker).  A job that rewrites a table therefore never
overwrites the files it is reading, and a failed write leaves the previous
version current.  Old versions are left for the table's owner to expire.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6,})$")


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_once(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df`` to ``path`` unless an earlier attempt already committed it.

    Spark's commit protocol moves files into place only when the whole job
    commits, so a failed attempt leaves nothing visible but its hidden
    ``_temporary`` folder; a retry appends into the same folder.  Replaying a
    batch therefore neither repeats its rows nor deletes anything.
    """
    if not is_committed(df.sparkSession, path):
        df.write.mode("append").partitionBy(*partitions).parquet(path)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), p, jvm

    def versions(self) -> list[int]:
        fs, p, jvm = self._fs()
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(self.version_path(v))

    def before_batch(self, batch_id: int, schema: str) -> DataFrame:
        """The state that micro-batch ``batch_id`` builds on: empty for the first, else the version of the batch before.

        Raises when that version is missing, since going on without it would lose the table.
        """
        if batch_id == 0:
            return self.spark.createDataFrame([], schema)
        if not is_committed(self.spark, self.version_path(batch_id)):
            raise FileNotFoundError(f"version {batch_id} of {self.path}, which batch {batch_id} builds on, is missing")
        return self.read(batch_id)

    def write_version(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the given version once (see :func:`write_once`).

        Streaming jobs number versions by micro-batch, so a replayed batch
        finds the version it committed before and leaves it as it is."""
        write_once(df, self.version_path(version))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        fs, p, jvm = self._fs()
        taken = []
        if fs.exists(p):
            taken = [
                int(m.group(1))
                for st in fs.listStatus(p)
                if (m := _VERSION.match(st.getPath().getName()))
            ]
        v = (max(taken) if taken else 0) + 1
        df.write.mode("errorifexists").parquet(self.version_path(v))
        return v
