"""Plumbing shared by the streaming jobs: sources, update logs, runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_source(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of ``base_dir`` as a file stream.

    A table stored as one file is watched through its folder with a file
    name filter (file streams watch folders); a table stored as a folder is
    watched directly.  New files are new rows.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def update_log_sink(path: str):
    """foreachBatch sink appending each micro-batch's updated rows under
    ``batch=<id>``.  A replayed batch overwrites its own folder, so restarts
    never duplicate rows."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return sink


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest logged row per key of an update log."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in (*keys, "batch")]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
    return best.select(*keys, *[F.col("_r." + c).alias(c) for c in cols])


def run_available(df: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Process everything that has landed, then stop; progress is kept in
    ``checkpoint`` so the next run resumes after it."""
    q = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
