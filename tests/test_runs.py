"""Resumed runs, daily updates, the kept company history and page health.
All rows added to the generated tables are made up for the tests."""

import datetime as dt
import time

from pyspark.sql import functions as F

from conftest import data_root
from talentflow.operators import catalog as cat
from talentflow.operators.directory import company_history_scd2, directory_changes
from talentflow.operators.fetch import resolve_fetch_attempts
from talentflow.plans import daily, pages, scrape
from talentflow.session import output_root
from talentflow.sinks.files import CSV_OPTIONS
from talentflow.sources.tables import table

DAY = "2026-09-14"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def saved_jobs(spark):
    saved = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(f"{output_root(spark)}/exports/batches/jobs_csv")
    return saved.filter(F.col("day") == DAY)


def test_slices_parse_the_pages_of_their_companies_only(spark):
    captures = cat.day_captures(table(spark, str(data_root() / "sf0.01"), "captures"), DAY)
    jobs = cat.catalog_jobs(captures)
    some = jobs.select("slug").distinct().orderBy("slug").limit(3)
    assert rows(cat.jobs_of_companies(captures, some)) == rows(jobs.join(some, "slug", "left_semi").select(*jobs.columns)) != []


def test_batches_and_resumed_runs_add_nothing_twice(spark):
    base = str(data_root() / "sf0.01")
    whole = scrape.batch_scrape_companies(spark, base, DAY)
    first = rows(saved_jobs(spark))
    assert len(first) == whole.dropDuplicates(["slug"]).agg(F.sum("n_jobs")).first()[0] > 0
    parts = scrape.batch_scrape_companies(spark, base, DAY, 0, 5).unionByName(scrape.batch_scrape_companies(spark, base, DAY, 5))
    assert rows(parts) == rows(whole)
    captures = table(spark, base, "captures")
    run = captures.agg(F.max("run_id")).first()[0]
    resumed = scrape.resume_crawl_run(spark, base, run)
    assert rows(saved_jobs(spark)) == first
    outcomes = table(spark, base, "crawl_outcomes").filter((F.col("run_id") == run) & (F.col("outcome") == "success"))
    assert resumed.join(outcomes, "slug").count() == 0
    counts = cat.catalog_jobs(captures.filter(F.col("run_id") == run)).groupBy("slug").count()
    assert {r.slug: r.n_jobs for r in resumed.collect() if r.n_jobs}.items() <= {tuple(r) for r in counts.collect()}


def test_many_pending_companies_are_saved_soon(spark, out_dir):
    """A run that broke off at once: three files for each of its companies, none of them slow."""
    ids = spark.range(2000).withColumn("slug", F.concat(F.lit("c"), "id"))
    ids.select("slug", F.col("id").alias("ordinal"), F.lit(dt.date(2026, 9, 14)).alias("snapshot")).write.parquet(f"{out_dir}/directory.parquet")
    ids.limit(0).select("slug", F.lit("r").alias("run_id"), F.lit("success").alias("outcome")).write.parquet(f"{out_dir}/crawl_outcomes.parquet")
    url = F.concat(F.lit("https://board.example/companies/"), "slug", F.lit("/jobs"))
    page = F.concat(F.lit('<a href="'), url, F.lit('/1-a">a</a>'))
    fetched = {"run_id": F.lit("20260914-c00"), "url": url, "attempt": F.lit(1), "fetched_at": F.lit(dt.datetime(2026, 9, 14)), "outcome": F.lit("ok"), "status": F.lit(200), "html": page}
    ids.withColumnRenamed("id", "capture_id").withColumns(fetched).write.parquet(f"{out_dir}/captures.parquet")
    began = time.monotonic()
    found = scrape.resume_crawl_run(spark, out_dir)
    assert found.filter("listing = 'page' and n_jobs = 1").count() == 2000
    assert time.monotonic() - began < 50


def test_the_daily_update_passes_only_as_a_whole(spark):
    base = str(data_root() / "sf0.001")
    found = daily.run_daily_update(spark, base)
    assert [r.step for r in found.collect()] == ["directory", "jobs", "merge", "all"]
    assert all(r.passed and r.n_rows for r in found.collect())
    without = daily.run_daily_update(spark, base, "2026-09-30").collect()
    assert [(r.n_rows > 0, r.passed) for r in without] == [(True, True), (False, False), (False, False), (False, False)]


def test_directory_changes_name_the_columns(spark):
    schema = "snapshot date, slug string, ordinal long, name string, isHiring boolean, team_size long, one_liner string, latest_funding_stage string"
    one, two = dt.date(2026, 9, 1), dt.date(2026, 9, 8)
    found = directory_changes(
        spark.createDataFrame(
            [
                (one, "gone", 1, None, None, None, None, None),
                (one, "same", 2, None, True, 3, "x", None),
                (one, "other", 3, None, True, 3, "x", None),
                (two, "same", 1, None, True, 3, "x", None),
                (two, "other", 2, "Other", True, None, "x", None),
                (two, "new", 3, None, None, None, None, None),
                (two, None, 4, None, None, None, None, None),
            ],
            schema,
        )
    )
    assert rows(found) == [(two, "gone", "removed", []), (two, "new", "added", []), (two, "other", "changed", ["name", "team_size"])]


def test_a_page_without_a_first_attempt_has_failed(spark):
    schema = "capture_id long, run_id string, slug string, url string, attempt int, fetched_at timestamp, outcome string, status int, html string"
    late = [(1, "r", "a", "u", 4, dt.datetime(2026, 9, 1), "ok", 200, "x")]
    assert rows(resolve_fetch_attempts(spark.createDataFrame(late, schema))) == [("r", "u", None, "failed", 0, None, None, None)]


def test_page_health_counts_found_values(spark):
    base = str(data_root() / "sf0.01")
    health = {(r.day, r.field): r for r in pages.extraction_health(spark, base).collect()}
    details = pages.extract_job_details(spark, base).withColumn("day", cat.run_day(F.col("run_id")))
    for r in details.groupBy("day").agg(F.count("*").alias("n"), F.count_if(F.col("location") != "").alias("found")).collect():
        got = health[r.day, "location"]
        assert (got.pages, got.filled, got.share) == (r.n, r.found, r.found / r.n)
    links = pages.extract_job_links(spark, base).select("run_id", "slug").distinct().groupBy(cat.run_day(F.col("run_id")).alias("day")).count()
    assert {r.day: r["count"] for r in links.collect()} == {d: r.filled for (d, f), r in health.items() if f == "job_links" and r.filled}
    assert not any(r.alert for r in health.values() if r.prev_share is None)
