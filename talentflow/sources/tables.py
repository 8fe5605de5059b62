"""Reading the crawl tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRAWL_TABLES = (
    "directory",
    "captures",
    "job_exports",
    "crawl_outcomes",
    "crawl_logs",
    "load_batches",
    "landed_files",
)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table, stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
