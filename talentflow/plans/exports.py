"""Jobs over the saved daily job exports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import exports as e
from talentflow.operators import places, search, similar
from talentflow.operators.directory import latest_download
from talentflow.session import output_root, source_key, stored
from talentflow.sources.tables import table


def _ex(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "job_exports")


def _latest_dir(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_download(table(spark, base_dir, "directory"))


def normalize_exported_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.normalize_exported_jobs(_ex(spark, base_dir))


def dedupe_job_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.dedupe_job_exports(_ex(spark, base_dir))


def validate_job_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reasons per export row; bad rows go whole to a quarantine table and
    valid rows to the clean table."""
    checked = stored(e.validate_job_exports(_ex(spark, base_dir)))
    root = output_root(spark)
    checked.filter(F.col("reason") != "valid").write.mode("overwrite").parquet(f"{root}/job_exports_quarantine")
    checked.filter(F.col("reason") == "valid").write.mode("overwrite").parquet(f"{root}/job_exports_clean")
    return checked.select("snapshot", "source_file", "link_url", "job_id", "reason")


def posting_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.posting_changes(_ex(spark, base_dir))


def posting_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.posting_lifetimes(_ex(spark, base_dir))


def company_hiring_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.company_hiring_activity(_ex(spark, base_dir))


def shared_job_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.shared_job_ids(_ex(spark, base_dir))


def top_hiring_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.top_hiring_companies(_ex(spark, base_dir))


def experience_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.experience_distribution(_ex(spark, base_dir))


def remote_share_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.remote_share_by_batch(_ex(spark, base_dir), _latest_dir(spark, base_dir))


def visa_share_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.visa_share_by_batch(_ex(spark, base_dir), _latest_dir(spark, base_dir))


def salary_stats_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.salary_stats_by_stage(_ex(spark, base_dir), _latest_dir(spark, base_dir))


def salary_quantiles_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.salary_quantiles_by_stage(_ex(spark, base_dir), _latest_dir(spark, base_dir))


def rate_posting_pay(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.rate_posting_pay(_ex(spark, base_dir))


def approx_distinct_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.approx_distinct_postings(_ex(spark, base_dir))


def sample_postings_per_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.sample_postings_per_company(_ex(spark, base_dir))


def hiring_without_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.hiring_without_postings(_ex(spark, base_dir), _latest_dir(spark, base_dir))


def postings_without_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.postings_without_company(_ex(spark, base_dir), _latest_dir(spark, base_dir))


def name_mismatch_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return e.name_mismatch_candidates(_ex(spark, base_dir), table(spark, base_dir, "directory"))


def similar_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each current posting, the five most similar ones of other companies."""
    return similar.similar_postings(table(spark, base_dir, "job_exports"))


def place_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """City, region and country of each place that a current posting names."""
    return places.place_postings(table(spark, base_dir, "job_exports"), table(spark, base_dir, "directory"))


#: Searches answered when none are given.
SEARCHES = ("remote data engineer", "Product Designer Berlin", "东京 robotics")


def search_postings(spark: SparkSession, base_dir: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """Index the current postings and give the ten that match each search best."""
    path = f"{output_root(spark)}/posting_index/source={source_key(base_dir)}/run={uuid.uuid4().hex}"
    search.write_index(table(spark, base_dir, "job_exports"), path)
    return search.search_index(spark, path, searches)
