"""The merge of saved jobs with the directory, and table reports."""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import merge as m
from talentflow.operators.directory import latest_download
from talentflow.operators.exports import latest_export
from talentflow.session import output_root
from talentflow.sources.tables import CRAWL_TABLES, table


def merged_latest(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(jobs of the latest export day, their merge with the latest download)."""
    jobs = latest_export(table(spark, base_dir, "job_exports"))
    companies = latest_download(table(spark, base_dir, "directory"))
    return jobs, m.merge_jobs_with_companies(jobs, companies)


def merge_jobs_with_companies(spark: SparkSession, base_dir: str, stamp: str | None = None) -> DataFrame:
    """Run the merge step: back up the jobs input, join, write the result as
    a new snapshot named by time, and write its match report and the names
    of the added fields beside it.  Returns the stored result."""
    stamp = stamp or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    root = output_root(spark)
    jobs, merged = merged_latest(spark, base_dir)
    jobs.write.mode("errorifexists").parquet(f"{root}/jobs_backup/stamp={stamp}")
    path = f"{root}/jobs_enriched/stamp={stamp}"
    merged.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    report = m.match_report(stored).withColumn("added", F.lit(m.added_fields(stored, jobs)))
    report.write.mode("errorifexists").parquet(f"{root}/jobs_enriched_report/stamp={stamp}")
    return stored.drop(m.MATCHED)


def match_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _, merged = merged_latest(spark, base_dir)
    return m.match_report(merged)


def profile_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    def readable(name):
        try:
            df = table(spark, base_dir, name)
            # A damaged file may have a good footer, so every column is read.
            df.agg(F.bit_xor(F.xxhash64(*df.columns))).first()
            return df
        except (PySparkException, Py4JJavaError):
            return None

    directory, exports = readable("directory"), readable("job_exports")
    enriched = None
    added = {}
    if directory is not None and exports is not None:
        jobs, enriched = merged_latest(spark, base_dir)
        added["jobs_enriched"] = m.added_fields(enriched, jobs)
    return m.profile_tables(spark, {"directory": directory, "job_exports": exports, "jobs_enriched": enriched}, added)


def count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.count_rows({name: table(spark, base_dir, name) for name in CRAWL_TABLES})
