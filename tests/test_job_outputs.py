"""Jobs that publish: what they write beside the rows they return."""

import pytest
from pyspark.sql import functions as F

from talentflow.operators.merge import MissingJoinKey, merge_jobs_with_companies as merge_op
from talentflow.plans import merge, scrape, serving
from talentflow.sinks.files import CSV_OPTIONS
from talentflow.sources.tables import table

from conftest import data_root

EXPORT_HEADER = [
    "company", "job_name", "link_url", "apply_url", "job_id", "salaryRange", "equityRange", "minExperience",
    "minSchoolYear", "visa", "jobType", "location", "is_remote", "hiring_description", "job_description",
    "salary_min", "salary_max",
]


def fresh_output(spark, out_dir):
    spark.conf.set("spark.talentflow.outputDir", out_dir)


def test_scrape_writes_the_day_files(spark, out_dir):
    fresh_output(spark, out_dir)
    base = str(data_root() / "sf0.01")
    rows = scrape.scrape_company_jobs(spark, base, day="2026-09-14", slug="zephyrine")
    n = rows.count()
    assert n > 0
    csv = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(f"{out_dir}/exports/jobs_csv")
    assert csv.columns == EXPORT_HEADER + ["day"]
    assert csv.count() == n
    scrape.scrape_company_jobs(spark, base, day="2026-09-14", slug="zephyrine", append=True)
    csv = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(f"{out_dir}/exports/jobs_csv")
    assert csv.count() == 2 * n
    company = spark.read.json(f"{out_dir}/exports/company_json")
    assert company.filter(F.col("slug") == "zephyrine").count() == n
    scrape.scrape_company_jobs(spark, base, day="2026-09-14", slug="zephyrine")
    csv = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(f"{out_dir}/exports/jobs_csv")
    assert csv.count() == n


def test_merge_backs_up_and_keeps_history(spark, out_dir):
    fresh_output(spark, out_dir)
    base = str(data_root() / "sf0.01")
    a = merge.merge_jobs_with_companies(spark, base, stamp="20260901000000")
    merge.merge_jobs_with_companies(spark, base, stamp="20260901000001")
    assert spark.read.parquet(f"{out_dir}/jobs_enriched").select("stamp").distinct().count() == 2
    assert spark.read.parquet(f"{out_dir}/jobs_backup").count() == 2 * table(spark, base, "job_exports").filter(
        F.col("snapshot") == F.lit("2026-08-31")
    ).count()
    report = spark.read.parquet(f"{out_dir}/jobs_enriched_report").first()
    assert report.matched + report.unmatched == report.total == a.count()
    assert "company_id" in report.added and "company" not in report.added


def test_merge_stops_without_a_key(spark):
    jobs = spark.createDataFrame([("x",)], "job_name string")
    companies = spark.createDataFrame([("A",)], "name string")
    with pytest.raises(MissingJoinKey):
        merge_op(jobs, companies)
    with pytest.raises(MissingJoinKey):
        merge_op(spark.createDataFrame([("A",)], "company string"), spark.createDataFrame([("a",)], "slug string"))


def test_refresh_twice_equals_once(spark, out_dir):
    fresh_output(spark, out_dir)
    base = str(data_root() / "sf0.01")
    first = sorted(map(tuple, serving.refresh_serving_tables(spark, base, load_id="load-a").collect()))
    from talentflow.sinks.serving import stored_table

    root = serving.serving_root(spark, base)

    jobs_a = sorted(map(tuple, stored_table(spark, root, "jobs").collect()))
    second = sorted(map(tuple, serving.refresh_serving_tables(spark, base, load_id="load-b").collect()))
    jobs_b = sorted(map(tuple, stored_table(spark, root, "jobs").collect()))
    assert first == second and jobs_a == jobs_b
    ledger = spark.read.parquet(f"{root}/ledger").filter(F.col("load") == "load-b")
    sizes = {r.target: r.n for r in ledger.groupBy("target").agg(F.sum("n_rows").alias("n")).collect()}
    assert sizes == {t: n for t, n, _ in second}
    assert ledger.filter(F.col("n_rows") > 100).count() == 0
    blank = stored_table(spark, root, "jobs_enriched")
    assert all(dict(blank.dtypes)[c] == "string" for c in blank.columns)
    assert blank.filter(F.col("company_id").isNull()).count() == 0


def test_pending_plus_done_is_the_work_list(spark):
    from talentflow.operators.crawl import pending_companies
    from talentflow.operators.directory import snapshot_on_or_before

    base = str(data_root() / "odd")
    outcomes = table(spark, base, "crawl_outcomes")
    run = outcomes.agg(F.max("run_id")).first()[0]
    companies = snapshot_on_or_before(table(spark, base, "directory"), f"{run[:4]}-{run[4:6]}-{run[6:8]}")
    pending = {r.slug for r in pending_companies(companies, outcomes, run).collect()}
    done = {r.slug for r in outcomes.filter((F.col("run_id") == run) & (F.col("outcome") == "success")).collect()}
    listed = {r.slug for r in companies.filter(F.col("slug").isNotNull()).collect()}
    assert pending.isdisjoint(done)
    assert pending | (done & listed) == listed
