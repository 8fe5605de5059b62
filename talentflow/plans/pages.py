"""Jobs over captured pages: fetch resolution, links, details and the catalog.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that publish tables write them below the session's output
root (see :mod:`talentflow.session`) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import catalog as cat
from talentflow.operators import fetch, links
from talentflow.operators.directory import snapshot_on_or_before
from talentflow.session import output_root
from talentflow.sources.tables import table


def latest_capture_day(captures: DataFrame) -> str:
    """Newest capture day (YYYY-MM-DD), read from the run ids."""
    d = captures.agg(F.max(F.substring("run_id", 1, 8))).first()[0]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}"


def resolve_fetch_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.resolve_fetch_attempts(table(spark, base_dir, "captures"))


def fetch_retry_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.fetch_retry_stats(fetch.resolve_fetch_attempts(table(spark, base_dir, "captures")).drop("html"))


def recrawl_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.recrawl_list(fetch.resolve_fetch_attempts(table(spark, base_dir, "captures")).drop("html"))


def late_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.late_captures(table(spark, base_dir, "captures"))


def capture_quality_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.capture_quality_by_run(table(spark, base_dir, "captures"))


def extract_job_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting links of every resolved listing page (fields are extracted
    before retries are resolved, so no page body is shuffled)."""
    return cat.links_of(cat.resolved_payloads(table(spark, base_dir, "captures")))


def duplicate_job_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.duplicate_job_links(extract_job_links(spark, base_dir))


def extract_job_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_job_details_of(table(spark, base_dir, "captures"))


def extract_job_details_of(captures: DataFrame) -> DataFrame:
    """Posting fields of every resolved posting page, extracted before
    retries are resolved."""
    return cat.details_of(cat.resolved_payloads(captures))


def build_catalog(
    spark: SparkSession, base_dir: str, day: str | None = None, extract_first: bool = True
) -> tuple[DataFrame, str]:
    captures = table(spark, base_dir, "captures")
    day = day or latest_capture_day(captures)
    companies = snapshot_on_or_before(table(spark, base_dir, "directory"), day)
    return cat.build_job_catalog(captures, companies, day, extract_first), day


def publish(rows: DataFrame, path: str, day: str, run: str) -> DataFrame:
    """Write ``rows`` as a new snapshot ``day=.../run=...`` and read it back.
    Snapshots of earlier runs stay, so tables handed out before still read."""
    snapshot = f"{path}/day={day}/run={run}"
    rows.write.mode("errorifexists").parquet(snapshot)
    return rows.sparkSession.read.schema(rows.schema).parquet(snapshot)


def build_job_catalog(spark: SparkSession, base_dir: str, day: str | None = None, extract_first: bool = True) -> DataFrame:
    """The enriched catalog of one capture day (default: the newest).

    Each run writes its own snapshot, then reads it back so that later work
    starts from the stored table rather than from the page scan; the match
    counts are written beside it.  A day without captures gives no rows.
    """
    catalog, day = build_catalog(spark, base_dir, day, extract_first)
    root, run = output_root(spark), dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    saved = publish(catalog, f"{root}/job_catalog", day, run)
    publish(cat.catalog_match_report(saved), f"{root}/job_catalog_match_report", day, run)
    return saved


def jobs_per_company(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    captures = table(spark, base_dir, "captures")
    day = day or latest_capture_day(captures)
    jobs = cat.catalog_jobs(cat.day_captures(captures, day))
    companies = snapshot_on_or_before(table(spark, base_dir, "directory"), day)
    return cat.jobs_per_company(jobs, companies)


def catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    from talentflow.functions.changes import consecutive_changes, set_fingerprints

    jobs = cat.catalog_jobs(table(spark, base_dir, "captures")).withColumn("day", cat.run_day(F.col("run_id")))
    fp = set_fingerprints(jobs, "day", ["link_url"], ["job_name", "job_id", "salaryRange", "location", "jobType", "status"])
    return consecutive_changes(fp, "day", ["link_url"], "new", "gone", "changed")


def extraction_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.extraction_health(cat.resolved_payloads(table(spark, base_dir, "captures")))


def company_match_rate_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches need only the links of listing pages (one per catalog row)."""
    days = table(spark, base_dir, "captures").select(cat.run_day(F.col("run_id")).alias("day")).distinct()
    return cat.company_match_rate_by_day(extract_job_links(spark, base_dir), days, table(spark, base_dir, "directory"))
