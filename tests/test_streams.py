"""Streaming jobs: a run stopped halfway and resumed from its checkpoint
ends with the same rows as the batch operators over the whole tables."""

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from talentflow.operators import crawl, fetch, loads
from talentflow.operators import catalog as cat
from talentflow.sources.tables import table
from talentflow.streaming import jobs as sj

from compare import diff
from conftest import data_root

STREAMED = ("captures", "crawl_outcomes", "crawl_logs", "load_batches", "directory")


def landing(folder: str, parts: int = 3):
    """A landing folder holding each table cut into ``parts`` files, of
    which only the first has landed; calling the returned function lands
    the rest."""
    root = tempfile.mkdtemp(prefix="run-landing-")
    later = []
    for name in STREAMED:
        t = pq.read_table(f"{folder}/{name}.parquet")
        n = t.num_rows
        os.makedirs(f"{root}/{name}.parquet")
        for i in range(parts):
            chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
            path = f"{root}/{name}.parquet/part-{i}.parquet"
            if i == 0:
                pq.write_table(chunk, path)
            else:
                later.append((chunk, path))

    pq.write_table(pq.read_table(f"{folder}/job_exports.parquet"), f"{root}/job_exports.parquet")

    def land_rest():
        for chunk, path in later:
            pq.write_table(chunk, path)

    return root, land_rest


def resumed(spark, job, out_dir):
    root, land_rest = landing(str(data_root() / "sf0.01"))
    out = f"{out_dir}/{job.__name__}"
    job(spark, root, out=out, max_files=1).collect()
    land_rest()
    # Same checkpoint and output: the job resumes after what it processed.
    return job(spark, root, out=out, max_files=1), root


def same(a_df, b_df):
    cols = a_df.columns
    a, b = diff([tuple(r) for r in a_df.collect()], [tuple(r) for r in b_df.select(*cols).collect()])
    assert not a and not b, (a, b)


def test_stream_fetch_resolution(spark, out_dir):
    got, root = resumed(spark, sj.stream_fetch_resolution, out_dir)
    want = fetch.resolve_fetch_attempts(table(spark, root, "captures")).drop("slug", "html")
    same(got, want)


def test_stream_crawl_progress(spark, out_dir):
    got, root = resumed(spark, sj.stream_crawl_progress, out_dir)
    same(got, crawl.crawl_summary(table(spark, root, "crawl_outcomes")))


def test_stream_load_report(spark, out_dir):
    got, root = resumed(spark, sj.stream_load_report, out_dir)
    same(got, loads.load_report(table(spark, root, "load_batches")))


def test_stream_run_log_digest(spark, out_dir):
    got, root = resumed(spark, sj.stream_run_log_digest, out_dir)
    want = crawl.digest_run_logs(table(spark, root, "crawl_outcomes"), table(spark, root, "crawl_logs"))
    same(got, want)


def test_stream_hourly_fetches(spark, out_dir):
    got, root = resumed(spark, sj.stream_hourly_fetches, out_dir)
    caps = table(spark, root, "captures")
    want = caps.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start"), "outcome").agg(F.count(F.lit(1)).alias("attempts"))
    same(got, want)


def test_ingest_incrementally(spark, out_dir):
    got, root = resumed(spark, sj.ingest_incrementally, out_dir)
    want = cat.catalog_jobs(table(spark, root, "captures")).select(*sj.INGEST_COLUMNS)
    same(got, want)
    assert got.count() == got.dropDuplicates(["run_id", "slug", "link_pos"]).count()


CAPTURE = "capture_id long, run_id string, slug string, url string, attempt int, fetched_at timestamp, outcome string, status int, html string"
BOARD = "https://board.example/companies"


def listing(company, *postings):
    """A made-up listing page."""
    return "".join(f'<a href="{BOARD}/{company}/jobs/{p}">{p}</a>' for p in postings) or "<p>none</p>"


def captured(n, url, html, run="20260901-c01", outcome="ok"):
    """A made-up page fetch."""
    return (n, run, "x", f"{BOARD}/{url}", 1, dt.datetime(2026, 9, 1, 0, 0, n), outcome, 200, html)


def landed(spark, root, rows):
    spark.createDataFrame(rows, CAPTURE).coalesce(1).write.mode("append").parquet(f"{root}/captures.parquet")


def test_ingest_replaces_only_what_a_batch_touches(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-landing-")

    def ingested():
        rows = sj.ingest_incrementally(spark, root, out=out_dir).collect()
        files = spark.read.json(f"{out_dir}/exports/company_json").select("slug", "link_url").collect()
        assert sorted((r.slug, r.link_url) for r in rows) == sorted(map(tuple, files))
        return sorted((r.slug, r.link_url.rsplit("/", 1)[1], r.status) for r in rows)

    first = [captured(1, "acme/jobs", listing("acme", "1-a", "2-b")), captured(2, "Acme/jobs", listing("Acme", "3-c"))]
    landed(spark, root, [*first, captured(3, "beta/jobs", listing("beta", "4-d"))])
    assert ingested() == [("Acme", "3-c", "no_page"), ("acme", "1-a", "no_page"), ("acme", "2-b", "no_page"), ("beta", "4-d", "no_page")]
    untouched = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{out_dir}/exports/company_json/*/slug=beta/*")}
    # acme's page is fetched again and lists nothing; a posting of Acme arrives late.
    landed(spark, root, [captured(4, "acme/jobs", listing("acme")), captured(5, "Acme/jobs/3-c", "signup_job_id=7")])
    assert ingested() == [("Acme", "3-c", "ok"), ("beta", "4-d", "no_page")]
    assert untouched == {p: os.stat(p).st_mtime_ns for p in untouched} and untouched
    assert ingested() == [("Acme", "3-c", "ok"), ("beta", "4-d", "no_page")]  # nothing new has landed


def test_ingested_jobs_lie_in_few_files(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-landing-")
    landed(spark, root, [captured(i % 60, f"c{i}/jobs", listing(f"c{i}", "1-a")) for i in range(300)])
    assert sj.ingest_incrementally(spark, root, out=out_dir).count() == 300
    assert len(glob.glob(f"{out_dir}/**/*.parquet", recursive=True)) < 100


def test_new_postings_are_announced_once_for_good(spark, out_dir):
    root = tempfile.mkdtemp(prefix="run-landing-")
    spark.createDataFrame([(f"{BOARD}/acme/jobs/0-known",)], "link_url string").write.parquet(f"{root}/job_exports.parquet")

    def announced():
        return sorted(map(tuple, sj.stream_new_postings(spark, root, out=out_dir).collect()))

    landed(spark, root, [captured(1, "acme/jobs", listing("acme", "0-known", "1-a", "1-a")), captured(2, "acme/jobs", listing("acme", "9-x"), outcome="error")])
    first = [(f"{BOARD}/acme/jobs/1-a", "acme", "1-a", 1)]
    assert announced() == announced() == first
    landed(spark, root, [captured(0, "acme/jobs", listing("acme", "1-a", "2-b")), captured(5, "beta/jobs", "")])
    assert announced() == [*first, (f"{BOARD}/acme/jobs/2-b", "acme", "2-b", 0)]


def test_new_postings_of_the_generated_tables(spark, out_dir):
    from talentflow.operators.links import extract_job_links

    got, root = resumed(spark, sj.stream_new_postings, out_dir)
    captures = table(spark, root, "captures").filter("outcome = 'ok' and length(html) > 0")
    # Every page counts as resolved here: announcements don't wait for the retry rule.
    pages = captures.withColumn("result", F.lit("page")).withColumn("run_id", F.col("capture_id").cast("string"))
    links = {(r.link_url, r.job_name, int(r.run_id)) for r in extract_job_links(pages).collect()}
    known = {r.link_url for r in table(spark, root, "job_exports").select("link_url").collect()}
    rows = got.collect()
    assert len(rows) == len({r.link_url for r in rows})
    assert {r.link_url for r in rows} == {u for u, _, _ in links} - known != set()
    assert {(r.link_url, r.job_name, r.capture_id) for r in rows} <= links
