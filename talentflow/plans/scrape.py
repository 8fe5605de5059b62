"""Per-company and batch extraction runs that save daily export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.functions.text import BOARD_BASE
from talentflow.operators import catalog as cat
from talentflow.operators import fetch
from talentflow.operators.crawl import crawl_summary
from talentflow.operators.directory import slice_companies, snapshot_on_or_before, work_list
from talentflow.operators.exports import EXPORT_FIELDS
from talentflow.plans.pages import latest_capture_day
from talentflow.plans.runs import pending_companies
from talentflow.session import output_root, stored
from talentflow.sinks.files import write_company_files, write_jobs_csv, write_jobs_json
from talentflow.sources.tables import table


def scrape_company_jobs(
    spark: SparkSession, base_dir: str, day: str | None = None, slug: str | None = None, append: bool = False
) -> DataFrame:
    """One company's postings of one day as export rows, saved to the day's
    files.  Defaults: the newest capture day and the first company of that
    day's work list."""
    captures = table(spark, base_dir, "captures")
    day = day or latest_capture_day(captures)
    if slug is None:
        first = work_list(snapshot_on_or_before(table(spark, base_dir, "directory"), day)).orderBy("position").first()
        slug = first["slug"] if first else ""
    company = spark.createDataFrame([(slug,)], "slug string")
    # Computed once and stored; every export file is written from the store.
    rows = stored(cat.to_export_rows(cat.jobs_of_companies(cat.day_captures(captures, day), company)))
    root, export = output_root(spark) + "/exports", rows.select(*EXPORT_FIELDS)
    write_jobs_csv(export, root, day, append=append)
    write_jobs_json(export, root, day, append=append)
    own = {"day": F.lit(day), "slug": F.lit(slug)}
    write_company_files(rows.withColumns(own), company.withColumns(own), f"{root}/company_json", order=("run_id", "link_pos"))
    return rows


def company_results(companies: DataFrame, captures: DataFrame, jobs: DataFrame) -> DataFrame:
    """``companies`` (slug, ...) with ``listing``, how the newest fetch of
    their listing page ended ('missing' without one), and ``n_jobs``."""
    attempts = captures.filter(F.col("url").endswith("/jobs")).withColumn("has_body", fetch.has_body(F.col("html")))
    newest = F.max_by("result", F.struct("fetched_at", "run_id")).alias("_listing")
    listings = fetch.resolve_attempts(attempts).groupBy(F.col("url").alias("_url")).agg(newest)
    counts = jobs.groupBy("slug").agg(F.count(F.lit(1)).alias("_n"))
    url = F.concat(F.lit(f"{BOARD_BASE}/companies/"), "slug", F.lit("/jobs"))
    found = companies.withColumn("_url", url).join(listings, "_url", "left").join(counts, "slug", "left")
    return found.select(
        *companies.columns,
        F.coalesce("_listing", F.lit("missing")).alias("listing"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_jobs"),
    )


def save_companies(results: DataFrame, jobs: DataFrame, fetched: DataFrame, day: str, batch: str, ordinal: str) -> None:
    """Save the jobs of processed companies, from the runs whose pages are
    ``fetched``, to the day's exports, an outcome per company and a summary.

    Each company replaces its own part of every run of the day, so batches add
    up to the whole day, a rerun adds nothing twice, a company without jobs
    keeps none of its old rows, and other companies stay untouched.
    """
    out = output_root(results.sparkSession)
    root, keys = f"{out}/exports/batches", ("day", "run_id", "slug")
    export = stored(cat.to_export_rows(jobs, keep=("link_pos", "run_id", "slug")).withColumn("day", F.lit(day)))
    companies = results.select(F.lit(day).alias("day"), "slug").distinct()
    run_ids = [r.run_id for r in fetched.select("run_id").distinct().collect()]  # the few runs of a day
    each = companies.withColumn("run_id", F.explode(F.lit(run_ids).cast("array<string>")))
    write_company_files(export, each, f"{root}/jobs_csv", keys, ("link_pos",), csv=True)
    write_company_files(export, each, f"{root}/jobs_json", keys, ("link_pos",))
    write_company_files(export, companies, f"{root}/company_json", order=("run_id", "link_pos"))
    outcome = F.when(F.col("listing").isin("failed", "missing"), "failed").otherwise("success")
    outcomes = results.select(F.lit(batch).alias("run_id"), F.col(ordinal).alias("ordinal"), "slug", outcome.alias("outcome"))
    outcomes.write.mode("overwrite").parquet(f"{out}/batch_outcomes/run={batch}")
    crawl_summary(outcomes).write.mode("overwrite").parquet(f"{out}/batch_summaries/run={batch}")


def batch_scrape_companies(
    spark: SparkSession, base_dir: str, day: str | None = None, start: int = 0, max_companies: int | None = None
) -> DataFrame:
    """Process a slice of the day's work list: save the jobs of every company
    in it to the day's exports, record an outcome row per company and a run
    summary, and report (position, slug, name, listing, n_jobs)."""
    captures = table(spark, base_dir, "captures")
    day = day or latest_capture_day(captures)
    batch = slice_companies(snapshot_on_or_before(table(spark, base_dir, "directory"), day), start, max_companies)
    batch = stored(batch.select("position", "slug", "name"))
    fetched = cat.day_captures(captures, day)
    # The whole list needs nearly every page; a part of it only its own.
    jobs = cat.jobs_of_companies(fetched, batch) if start or max_companies else cat.catalog_jobs(fetched)
    jobs = stored(jobs.join(batch.select("slug"), "slug", "left_semi"))
    results = stored(company_results(batch, fetched, jobs))
    save_companies(results, jobs, fetched, day, f"{day.replace('-', '')}-batch{start}-{max_companies or 'all'}", "position")
    return results


def resume_crawl_run(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Finish a stopped crawl run (default: the newest) by processing only the
    companies without a successful outcome in it.

    Their jobs replace whatever a broken-off attempt saved for them; finished
    companies keep their rows, so a run resumed at any point, or twice, leaves
    the exports of an uninterrupted one.  Returns (slug, min_ordinal, listing,
    n_jobs), a row per processed company.
    """
    captures = table(spark, base_dir, "captures")
    run_id = run_id or captures.agg(F.max("run_id")).first()[0]
    day = f"{run_id[:4]}-{run_id[4:6]}-{run_id[6:8]}"
    pending = stored(pending_companies(spark, base_dir, run_id, day).select("slug", "min_ordinal"))
    fetched = captures.filter(F.col("run_id") == F.lit(run_id))
    jobs = stored(cat.jobs_of_companies(fetched, pending))
    results = stored(company_results(pending, fetched, jobs))
    save_companies(results, jobs, fetched, day, f"{run_id}-resumed", "min_ordinal")
    return results
