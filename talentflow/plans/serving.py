"""Refreshing the serving tables and reading them back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators.catalog import download_for_days
from talentflow.operators.directory import latest_download
from talentflow.operators.exports import latest_export
from talentflow.operators.merge import MATCHED, merge_jobs_with_companies
from talentflow.session import output_root, source_key
from talentflow.sinks import serving, sync
from talentflow.sources.tables import table

TARGETS = ("companies", "jobs", "jobs_enriched")


def serving_sources(spark: SparkSession, base_dir: str, targets=TARGETS) -> dict[str, DataFrame]:
    companies = latest_download(table(spark, base_dir, "directory")).orderBy("ordinal")
    jobs = latest_export(table(spark, base_dir, "job_exports"))
    out = {"companies": companies, "jobs": jobs}
    if "jobs_enriched" in targets:
        out["jobs_enriched"] = merge_jobs_with_companies(jobs, companies).drop(MATCHED)
    return {t: out[t] for t in targets}


def serving_root(spark: SparkSession, base_dir: str) -> str:
    """Where the serving tables made from the tables in ``base_dir`` lie."""
    return f"{output_root(spark)}/serving/source={source_key(base_dir)}"


def _load(spark: SparkSession, base_dir: str, load_id: str | None, targets) -> tuple[DataFrame, str, str]:
    load_id = load_id or "load-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    root = serving_root(spark, base_dir)
    return serving.replace_tables(spark, serving_sources(spark, base_dir, targets), root, load_id), root, load_id


def refresh_serving_tables(spark: SparkSession, base_dir: str, load_id: str | None = None, targets=TARGETS) -> DataFrame:
    """Replace the serving tables from the latest snapshots, in batches of
    100 rows; returns (target, n_rows, n_columns), where n_rows counts the
    rows of the batches that were stored."""
    return _load(spark, base_dir, load_id, targets)[0].drop("status")


def load_in_batches(spark: SparkSession, base_dir: str, load_id: str | None = None, targets=TARGETS) -> DataFrame:
    """Replace the serving tables in batches of 100 rows and return how each
    batch ended: (target, batch_no, n_rows, ok, error)."""
    _, root, load_id = _load(spark, base_dir, load_id, targets)
    return serving.load_ledger(spark, root, load_id)


def read_serving_table(spark: SparkSession, base_dir: str, limit: int | None = None, load_id: str | None = None) -> DataFrame:
    """The jobs serving table as its newest load left it, or as ``load_id`` did;
    whole or with a row limit.  Only a table that was never loaded is loaded first."""
    root = serving_root(spark, base_dir)
    jobs = serving.stored_table(spark, root, "jobs", load_id)
    if jobs is None and not load_id:
        refresh_serving_tables(spark, base_dir, targets=("jobs",))
        jobs = serving.stored_table(spark, root, "jobs")
    if jobs is None:
        raise LookupError(f"no load {load_id or 'of any rows'} of the jobs table")
    return jobs.limit(limit) if limit is not None else jobs


#: Columns that say where a row comes from; they change daily though the row doesn't.
ORIGIN_COLUMNS = ("snapshot", "source_file", "dir_snapshot", "ordinal")


def sync_sources(jobs: DataFrame, directory: DataFrame) -> dict[str, DataFrame]:
    """The serving tables of every export day, each with its ``day``.

    The companies of a day are those of the latest download on or before it.
    """
    jobs = jobs.withColumn("day", F.col("snapshot"))
    download = F.broadcast(download_for_days(jobs.select("day").distinct(), directory).filter("snapshot is not null"))
    companies = directory.join(download, "snapshot")
    # Names match within their day only.
    key = "_day_and_name"
    keyed_jobs = jobs.withColumn(key, F.concat(F.col("day").cast("string"), F.lit(" "), "company"))
    keyed = companies.withColumn(key, F.concat(F.col("day").cast("string"), F.lit(" "), "name"))
    enriched = merge_jobs_with_companies(keyed_jobs, keyed, key, key).drop(MATCHED, key)
    return {"companies": companies, "jobs": jobs, "jobs_enriched": enriched}


def sync_serving_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the serving tables up to date with every export day not yet synced, writing only changed rows.

    Returns (day, target, n_rows, kept, inserted, deleted) for all days so far;
    see :mod:`talentflow.sinks.sync` for reading a day's state or putting it back.
    """
    root = f"{output_root(spark)}/synced/source={source_key(base_dir)}"
    jobs = table(spark, base_dir, "job_exports")
    done = {r.day for r in sync.reports(spark, root).select("day").distinct().collect()}
    days = sorted({r.snapshot for r in jobs.select("snapshot").distinct().collect()} - done)  # one per calendar day
    days = [day for day in days if not done or day > max(done)]
    if days:
        rows = None
        for target, df in sync_sources(jobs.filter(F.col("snapshot").isin(days)), table(spark, base_dir, "directory")).items():
            own = df.select("day", F.lit(target).alias("target"), F.to_json(F.struct(*serving.blank_columns(df.drop(*ORIGIN_COLUMNS, "day")))).alias("row"))
            rows = own if rows is None else rows.unionByName(own)
        sync.sync_days(spark, root, rows, days, TARGETS)
    return sync.reports(spark, root)
