"""Incremental load of trace shards as they arrive, with exact resume.

One Structured Streaming query per table watches ``{watch_root}/{table}``
for new shard files.  Each micro-batch is validated exactly like the batch
load (:mod:`tracescope.ingest.trace`) and written, from ``foreachBatch``,
into batch-numbered folders of the typed table, the quarantine and a
per-file load log.  A replayed batch id finds its folders already
committed and writes nothing, and the stream's checkpoint records which
files were taken, so a restart after a stop at any point neither loses
nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tracescope.catalog import TRACE_TABLES
from tracescope.ingest.trace import checked_lines, load_counts, rejected_rows, shard_glob, typed_rows
from tracescope.sources.files import MAX_FILE_AGE
from tracescope.sources.tables import exists, write_once

_TEXT = T.StructType([T.StructField("value", T.StringType())])


class IncrementalTraceLoader:
    def __init__(self, spark: SparkSession, watch_root: str, out_root: str, tables=tuple(TRACE_TABLES)):
        self.spark = spark
        self.watch_root = watch_root.rstrip("/")
        self.out_root = out_root.rstrip("/")
        self.tables = list(tables)

    def _path(self, kind: str, table: str) -> str:
        return f"{self.out_root}/{kind}/{table}"

    def _writer(self, table: str):
        spec = TRACE_TABLES[table]

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            lines = checked_lines(batch.withColumn("_seq", F.monotonically_increasing_id()), spec).persist()
            try:
                part = f"batch={batch_id:09d}"
                write_once(typed_rows(lines, spec), f"{self._path('tables', table)}/{part}")
                write_once(rejected_rows(lines, spec), f"{self._path('quarantine', table)}/{part}")
                write_once(load_counts(lines, spec), f"{self._path('loads', table)}/{part}")
            finally:
                lines.unpersist()

        return write_batch

    def run_available(self, files_per_batch: int | None = None) -> None:
        """Load every shard present now, however old, then stop; a limit splits a large delivery into batches.

        The tables load side by side.  If one fails, the others stop too, and the next run goes on where they were.
        """
        started = []
        try:
            for table in self.tables:
                started.append(self._start(table, files_per_batch))
            for query in started:
                query.awaitTermination()
        finally:
            for query in started:
                query.stop()

    def _start(self, table: str, files_per_batch: int | None) -> StreamingQuery:
        limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        stream = (
            self.spark.readStream.schema(_TEXT)
            .option("pathGlobFilter", shard_glob(table))
            .options(lineSep="\n", maxFileAge=MAX_FILE_AGE, **limit)
            .text(f"{self.watch_root}/{table}")
            .select(
                F.col("_metadata.file_path").alias("_uri"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.col("value").alias("line"),
            )
        )
        return (
            stream.writeStream.foreachBatch(self._writer(table))
            .option("checkpointLocation", self._path("_checkpoints", table))
            .trigger(availableNow=True)
            .start()
        )

    def table(self, table: str) -> DataFrame:
        spec = TRACE_TABLES[table]
        return self.spark.read.parquet(self._path("tables", table)).select(*spec.column_names)

    def load_report(self) -> DataFrame:
        """One row per loaded shard file: table_name, file_path, n_loaded."""
        schema = "table_name string, file_path string, n_loaded bigint"
        out = None
        for table in self.tables:
            if exists(self.spark, self._path("loads", table)):
                df = self.spark.read.schema(schema).parquet(self._path("loads", table)).select("table_name", "file_path", "n_loaded")
                out = df if out is None else out.unionByName(df)
        return self.spark.createDataFrame([], schema) if out is None else out
