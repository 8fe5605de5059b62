"""Jobs over crawl outcomes, crawl logs and the load ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import crawl, loads
from talentflow.operators.directory import latest_download, snapshot_on_or_before
from talentflow.sources.tables import table


def _out(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "crawl_outcomes")


def crawl_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.crawl_summary(_out(spark, base_dir))


def running_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.running_progress(_out(spark, base_dir))


def crawl_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.crawl_durations(_out(spark, base_dir))


def plan_crawl_workers(spark: SparkSession, base_dir: str, workers: int = 8) -> DataFrame:
    return crawl.plan_crawl_workers(latest_download(table(spark, base_dir, "directory")), _out(spark, base_dir), workers)


def run_outcome_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.run_outcome_changes(_out(spark, base_dir))


def digest_run_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.digest_run_logs(_out(spark, base_dir), table(spark, base_dir, "crawl_logs"))


def top_error_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl.top_error_messages(table(spark, base_dir, "crawl_logs"))


def pending_companies(spark: SparkSession, base_dir: str, run_id: str | None = None, day: str | None = None) -> DataFrame:
    """Companies of run ``run_id`` still to crawl (default: the newest run,
    against the directory download current on its day)."""
    outcomes = _out(spark, base_dir)
    run_id = run_id or outcomes.agg(F.max("run_id")).first()[0]
    day = day or f"{run_id[:4]}-{run_id[4:6]}-{run_id[6:8]}"
    companies = snapshot_on_or_before(table(spark, base_dir, "directory"), day)
    return crawl.pending_companies(companies, outcomes, run_id)


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.load_report(table(spark, base_dir, "load_batches"))


def failed_batches_to_retry(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.failed_batches_to_retry(table(spark, base_dir, "load_batches"))
