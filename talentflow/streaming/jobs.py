"""Streaming jobs: each processes what has landed and stops, keeping its
progress in a checkpoint so that a stopped job resumes where it left off
and a replayed micro-batch leaves no duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentflow.functions.text import absolutize, slug_from_link
from talentflow.operators import catalog as cat
from talentflow.operators import crawl
from talentflow.operators.details import is_posting
from talentflow.operators.fetch import has_body, resolve_attempts
from talentflow.operators.links import LISTING_URL, finish_links, is_listing, page_links
from talentflow.operators.loads import report_from_sums
from talentflow.session import output_root, source_key, stored
from talentflow.sinks.files import write_company_files
from talentflow.sources.tables import table
from talentflow.streaming.common import latest_rows, run_available, stream_source, update_log_sink

def default_out(spark: SparkSession, name: str, base_dir: str) -> str:
    """Output folder of a stream over ``base_dir``: a checkpoint belongs to
    one source, so each source folder gets its own."""
    return f"{output_root(spark)}/streams/{name}/source={source_key(base_dir)}"


def _paths(spark: SparkSession, name: str, out: str | None, base_dir: str) -> tuple[str, str]:
    out = out or default_out(spark, name, base_dir)
    return f"{out}/table", f"{out}/_checkpoint"


def stream_crawl_progress(spark: SparkSession, base_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-run crawl counts kept current as outcome rows arrive."""
    table_path, ck = _paths(spark, "crawl_progress", out, base_dir)
    o = F.col("outcome")
    counts = (
        stream_source(spark, base_dir, "crawl_outcomes", max_files)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("processed"),
            F.count_if(o == "success").alias("succeeded"),
            F.count_if(o.isin(*crawl.FAILED_OUTCOMES)).alias("failed"),
        )
    )
    run_available(counts, update_log_sink(table_path), ck)
    latest = latest_rows(spark, table_path, ["run_id"])
    return latest.withColumn("success_rate", crawl.half_even_rate(F.col("succeeded"), F.col("processed")))


def stream_hourly_fetches(spark: SparkSession, base_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Fetch attempts per UTC hour and outcome, late rows included (no
    watermark, so nothing is dropped; the state is one row per hour and
    outcome)."""
    table_path, ck = _paths(spark, "hourly_fetches", out, base_dir)
    caps = stream_source(spark, base_dir, "captures", max_files).select("fetched_at", "outcome")
    counts = caps.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "outcome").agg(
        F.count(F.lit(1)).alias("attempts")
    )
    run_available(counts, update_log_sink(table_path), ck)
    return latest_rows(spark, table_path, ["window_start", "outcome"])


def stream_load_report(spark: SparkSession, base_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Load verdicts kept current as ledger rows arrive; exact repeats are
    dropped by the stream's de-duplication state even when they arrive in
    different micro-batches."""
    table_path, ck = _paths(spark, "load_report", out, base_dir)
    rows = stream_source(spark, base_dir, "load_batches", max_files).dropDuplicates()
    sums = rows.groupBy("load_id", "target").agg(
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("n_rows"))), F.lit(0)).cast("long").alias("loaded"),
        F.coalesce(F.sum(F.when(~F.col("ok"), F.col("n_rows"))), F.lit(0)).cast("long").alias("failed"),
    )
    run_available(sums, update_log_sink(table_path), ck)
    return report_from_sums(latest_rows(spark, table_path, ["load_id", "target"]))


def walk_attempt_list(attempts: F.Column) -> F.Column:
    """The retry rule over one (run, url)'s attempt list, as built-in
    higher-order functions: struct(result, attempts, final_status,
    fetched_us).  Without any attempt numbered 1..3 it has failed after 0."""
    arr = F.array_sort(attempts)
    n = F.size(arr)
    start = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        F.lit(1),
        lambda acc, i: F.when(F.element_at(arr, i)["attempt"] == 1, i).otherwise(acc),
    )
    seq = F.filter(F.slice(arr, start, F.greatest(n, F.lit(1))), lambda x: x["attempt"].between(1, 3))

    def final(x):
        retry = (x["outcome"] == "timeout") | ((x["outcome"] == "http_error") & (x["status"] == 504))
        return ~F.coalesce(retry, F.lit(False))

    stop = F.array_position(F.transform(seq, final), True)
    walked = F.when(stop > 0, stop).otherwise(F.size(seq))
    last = F.get(seq, (walked - 1).cast("int"))
    result = F.when(last["outcome"] == "ok", F.when(last["has_body"], "page").otherwise("empty")).otherwise("failed")
    return F.struct(
        result.alias("result"),
        walked.cast("int").alias("attempts"),
        last["status"].alias("final_status"),
        last["fetched_us"].alias("fetched_us"),
    )


def stream_fetch_resolution(spark: SparkSession, base_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """The retry rule applied continuously.  Each (run, url) keeps its
    attempts (a handful: retries and restarts) in the aggregation state; a
    new or late attempt re-emits the pair's result, computed by built-in
    higher-order functions.  Bodies are reduced to an empty/non-empty flag
    before the state."""
    table_path, ck = _paths(spark, "fetch_resolution", out, base_dir)
    caps = stream_source(spark, base_dir, "captures", max_files)
    attempt = F.struct(
        F.unix_micros("fetched_at").alias("fetched_us"),
        F.col("capture_id"),
        F.col("attempt"),
        F.col("outcome"),
        F.col("status"),
        F.coalesce(F.length("html") > 0, F.lit(False)).alias("has_body"),
    )
    per_url = caps.groupBy("run_id", "url").agg(F.collect_list(attempt).alias("_a"))
    resolved = per_url.select("run_id", "url", walk_attempt_list(F.col("_a")).alias("r"))
    run_available(resolved.select("run_id", "url", "r.*"), update_log_sink(table_path), ck)
    latest = latest_rows(spark, table_path, ["run_id", "url"])
    return latest.select(
        "run_id", "url", "result", "attempts", "final_status", F.timestamp_micros("fetched_us").alias("fetched_at")
    )


def stream_run_log_digest(spark: SparkSession, base_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-company log digests built while log lines and outcomes stream in.

    A digest needs two lines per company and the deciding outcome, and the
    first (or last) two of all lines are among those of each micro-batch.  So
    every batch is cut down to these, and the digests are taken from what the
    batches have left: no line is kept as state, and late ones still count.
    """
    table_path, ck = _paths(spark, "run_log_digest", out, base_dir)
    logs = stream_source(spark, base_dir, "crawl_logs", max_files).select("run_id", "slug", "stream", "line_no", "line")
    outcomes = stream_source(spark, base_dir, "crawl_outcomes", max_files).select("run_id", "slug", "started_at", "outcome")

    def keep(name: str, cut_down):
        write = update_log_sink(f"{table_path}/{name}")
        return lambda batch, batch_id: write(cut_down(batch), batch_id)

    run_available(logs, keep("lines", crawl.digest_lines), f"{ck}/lines", mode="append")
    run_available(outcomes, keep("outcomes", crawl.deciding_outcomes), f"{ck}/outcomes", mode="append")
    lines, decided = (spark.read.parquet(f"{table_path}/{name}").drop("batch") for name in ("lines", "outcomes"))
    return crawl.digest_run_logs(decided, lines)


def stream_stalled_runs(
    spark: SparkSession, base_dir: str, out: str | None = None, max_files: int | None = None, silence_s: int = 600
) -> DataFrame:
    """Where crawl runs fell silent for more than ``silence_s`` seconds, and when they went on.

    Each micro-batch logs the starts that arrived and works out the stretches
    of their runs anew, so a silence is on record while the run is still silent
    and late rows that fill a gap withdraw it.  See :func:`crawl.run_stretches`.
    """
    table_path, ck = _paths(spark, "stalled_runs", out, base_dir)
    starts = stream_source(spark, base_dir, "crawl_outcomes", max_files).select("run_id", "slug", "started_at")

    def update(batch: DataFrame, batch_id: int) -> None:
        update_log_sink(f"{table_path}/starts")(batch.distinct(), batch_id)
        log = spark.read.parquet(f"{table_path}/starts").filter(F.col("batch") <= batch_id)
        touched = log.filter(F.col("batch") == batch_id).select("run_id").distinct()
        known = log.join(touched, "run_id", "left_semi").drop("batch")
        update_log_sink(f"{table_path}/stretches")(crawl.run_stretches(known, silence_s), batch_id)

    run_available(starts, update, ck, mode="append")
    stretches = spark.read.parquet(f"{table_path}/stretches")
    newest = stretches.groupBy("run_id").agg(F.max("batch").alias("batch"))
    return stretches.join(newest, ["run_id", "batch"], "left_semi").drop("batch")


INGEST_COLUMNS = ("run_id", "slug", "link_pos", "link_url", "job_name", "job_id", "status", "salary_min", "salary_max", "is_remote")


def _with(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, kind)])


def jobs_of_log(log: DataFrame, companies: DataFrame) -> DataFrame:
    """The catalog jobs of some ``companies`` (day, slug) from logged attempts, whose fields are already extracted."""
    listings = log.filter(is_listing(F.col("url"))).join(companies, ["day", "slug"], "left_semi")
    links = stored(cat.links_of(resolve_attempts(listings, keep=cat.PAYLOADS)))
    linked = links.select("run_id", F.col("link_url").alias("url")).distinct()
    postings = log.filter(is_posting(F.col("url"))).join(linked, ["run_id", "url"], "left_semi")
    return cat.assemble_jobs(links, cat.details_of(resolve_attempts(postings, keep=cat.PAYLOADS)))


def touched_companies(log: DataFrame, new: DataFrame) -> DataFrame:
    """(day, slug) of the companies whose jobs the ``new`` attempts may change:
    those whose listing page was fetched, and those that link to a fetched posting."""
    listed = new.filter(is_listing(F.col("url"))).select("day", "slug")
    links = log.filter("links is not null").select("day", "slug", "run_id", F.explode("links.href").alias("href"))
    fetched = new.filter(is_posting(F.col("url"))).select("run_id", "url").distinct()
    linking = links.withColumn("url", absolutize(F.col("href"))).join(fetched, ["run_id", "url"], "left_semi")
    return listed.unionByName(linking.select("day", "slug")).distinct()


def ingest_incrementally(spark: SparkSession, base_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream newly landed captures into the daily job exports.

    Each micro-batch parses only its own pages and logs the fields found, a
    folder per batch.  The companies that it touches are then rebuilt from the
    log, a late row touching its own, older day.  Their own files are replaced,
    also by nothing when they have no job left, and their jobs are logged with
    the batch: those of a company's newest batch count.  A replayed batch does
    the same again, so a restart adds nothing twice.
    """
    out = out or default_out(spark, "ingested", base_dir)

    def update(batch: DataFrame, batch_id: int) -> None:
        own = is_listing(F.col("url")) | is_posting(F.col("url"))
        day = F.date_format(cat.run_day(F.col("run_id")), "yyyy-MM-dd")
        # A page belongs to the company in its URL, whoever fetched it.
        slug = F.regexp_extract("url", r"/companies/([^/]+)/jobs", 1)
        attempts = cat.attempt_payloads(batch.filter(own)).withColumns({"slug": slug, "day": day})
        attempts.write.mode("overwrite").partitionBy("day").parquet(f"{out}/attempts/batch={batch_id}")
        logged = spark.read.schema(_with(attempts.schema, "batch", T.LongType())).parquet(f"{out}/attempts")
        new = logged.filter(F.col("batch") == batch_id)
        days = [r.day for r in new.select("day").distinct().collect()]  # usually one, and those of late rows
        if not days:
            return
        log = logged.filter(F.col("day").isin(days)).drop("batch")
        companies = stored(touched_companies(log, new))
        jobs = stored(jobs_of_log(log, companies).withColumn("day", F.date_format(cat.run_day(F.col("run_id")), "yyyy-MM-dd")))
        update_log_sink(f"{out}/jobs")(jobs, batch_id)
        update_log_sink(f"{out}/companies")(companies, batch_id)
        export = stored(cat.to_export_rows(jobs, keep=("link_pos", "run_id", "day", "slug")))
        order = ("run_id", "link_pos")
        write_company_files(export, companies, f"{out}/exports/jobs_csv", order=order, csv=True)
        write_company_files(export, companies, f"{out}/exports/company_json", order=order)

    run_available(stream_source(spark, base_dir, "captures", max_files), update, f"{out}/_checkpoint", mode="append")
    newest = spark.read.parquet(f"{out}/companies").groupBy("day", "slug").agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{out}/jobs").join(newest, ["day", "slug", "batch"], "left_semi").select(*INGEST_COLUMNS)


def stream_new_postings(spark: SparkSession, base_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Announce each posting that no saved export lists, as soon as a listing page shows it.

    Returns (link_url, slug, job_name, capture_id).  Pages are searched as they
    arrive, without waiting for retries.  The stream remembers every link that
    it has announced, for good, and the sink commits each micro-batch once, so
    neither later listings, late rows nor restarts announce a link again or
    change what was said.
    """
    table_path, ck = _paths(spark, "new_postings", out, base_dir)
    url, html = F.col("url"), F.col("html")
    pages = stream_source(spark, base_dir, "captures", max_files).filter((F.col("outcome") == "ok") & is_listing(url) & has_body(html))
    slug = F.regexp_extract(url, LISTING_URL, 1)
    found = pages.select("run_id", "capture_id", slug.alias("slug"), F.inline(page_links(slug, html)))
    links = finish_links(found, keep=("capture_id",))
    known = table(spark, base_dir, "job_exports").select("link_url").distinct()
    new = links.join(known, "link_url", "left_anti").dropDuplicates(["link_url"])
    rows = new.select("link_url", slug_from_link(F.col("link_url")).alias("slug"), "job_name", "capture_id")
    stream = rows.writeStream.format("parquet").outputMode("append").option("path", table_path).option("checkpointLocation", ck)
    stream.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(rows.schema).parquet(table_path)
