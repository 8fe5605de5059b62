"""Jobs for the learned and approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import learning as ml
from talentflow.operators.directory import latest_download
from talentflow.plans.pages import extract_job_links
from talentflow.sources.tables import table


def near_duplicate_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.near_duplicate_postings(table(spark, base_dir, "job_exports"))


def predict_job_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.predict_job_type(table(spark, base_dir, "job_exports"))


def predict_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.predict_salary(table(spark, base_dir, "job_exports"), latest_download(table(spark, base_dir, "directory")))


def title_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Families of the titles in saved exports and in the captured catalog."""
    saved = table(spark, base_dir, "job_exports").select(F.col("job_name").alias("title"))
    crawled = extract_job_links(spark, base_dir).select(F.col("job_name").alias("title"))
    return ml.title_clusters(saved.unionByName(crawled))
