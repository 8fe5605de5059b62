"""Posting history, spells and imported exports against plain Python.
All rows and file contents written here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from talentflow.functions.text import experience_years, is_remote, salary_parse, slug_from_link
from talentflow.operators import history
from talentflow.operators.catalog import catalog_jobs, run_day
from talentflow.operators.fetch import resolve_fetch_attempts
from talentflow.plans import history as jobs
from talentflow.session import output_root
from talentflow.sources.tables import table


def history_by_hand(spark, base):
    """The best row of every day and link, and the company's entry of that day, picked in Python."""
    exports = table(spark, base, "job_exports")
    texts = ["job_name", "job_id", "salaryRange", "minExperience", "location", "jobType"]
    pay = salary_parse(F.col("salaryRange"))
    typed = [slug_from_link(F.col("link_url")), pay["min"], pay["max"], experience_years(F.col("minExperience")), is_remote(F.col("location"))]
    typed = [c.alias(f"t{i}") for i, c in enumerate(typed)]
    found = catalog_jobs(table(spark, base, "captures")).withColumn("day", run_day(F.col("run_id")))
    saved = [("export", r) for r in exports.select(F.col("snapshot").alias("day"), "link_url", F.lit("").alias("status"), *texts, *typed).collect()]
    covered = {r.day for _, r in saved}
    rows = saved + [("capture", r) for r in found.select("day", "link_url", "status", *texts, *typed).collect() if r.day not in covered]
    best = {}
    for source, r in rows:
        status = r.status or {"错误": "error", "未知": "no_id"}.get(r.job_id, "ok")
        status = "no_id" if status == "no_page" else status
        job_id = r.job_id if status == "ok" else None
        name = r.job_name.strip()
        rank = (["ok", "no_id", "error"].index(status), *[x or "" for x in (name, job_id, r.salaryRange, r.minExperience, r.location, r.jobType)])
        row = (source, r.t0, status, name, job_id, r.t1, r.t2, r.t3, r.location, r.t4, r.jobType)
        best[r.day, r.link_url] = min(best.get((r.day, r.link_url), (rank, row)), (rank, row), key=lambda x: x[0])
    directory = sorted(table(spark, base, "directory").filter("slug is not null").collect(), key=lambda r: (r.snapshot, -r.ordinal))
    out = []
    for (day, link), (_, row) in best.items():
        entries = [r for r in directory if r.snapshot <= day]
        own = {r.slug: r for r in entries if r.snapshot == entries[-1].snapshot}.get(row[1])
        company = (own.id, own.name, own.team_size, own.latest_funding_stage, own.batch) if own else (None,) * 5
        out.append((day, link, *row, *company))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_and_spells_match_plain_python(spark, folder):
    base = str(data_root() / folder)
    built = jobs.build_posting_history(spark, base)
    rows = sorted(map(tuple, built.collect()), key=str)
    assert rows == history_by_hand(spark, base)
    assert {r[2] for r in rows} == {"export", "capture"}

    looked = {(r[3], r[0]) for r in rows if r[2] == "export"}
    covered = {r[0] for r in rows if r[2] == "export"}
    for r in resolve_fetch_attempts(table(spark, base, "captures")).filter("result = 'page'").select("run_id", "url").collect():
        day, parts = dt.datetime.strptime(r.run_id[:8], "%Y%m%d").date(), r.url.split("/")
        if r.url.startswith("https://board.example/companies/") and len(parts) == 6 and parts[-1] == "jobs" and day not in covered:
            looked.add((parts[4], day))
    seen = {}
    for r in rows:
        seen.setdefault((r[1], r[3]), set()).add(r[0])
    days = sorted({d for _, d in looked} | {r[0] for r in rows})
    spells = []
    for (link, slug), own in seen.items():
        number, opened, last = 0, None, None
        for day in days:
            if day in own:
                number, opened, last = (number, opened, day) if opened else (number + 1, day, day)
            elif opened and slug and (slug, day) in looked:
                spells.append((link, number, slug, opened, last, day, (last - opened).days + 1))
                opened = None
        if opened:
            spells.append((link, number, slug, opened, last, None, (last - opened).days + 1))
    assert sorted(map(tuple, jobs.posting_spells(spark, base).collect()), key=str) == sorted(spells, key=str)


def test_days_without_a_crawl_never_close_a_posting(spark):
    day = lambda n: dt.date(2026, 9, n)
    seen = spark.createDataFrame([("a", "x", day(n)) for n in (1, 2, 5, 8)] + [("b", None, day(n)) for n in (1, 9)], "link_url string, slug string, day date")
    looked = spark.createDataFrame([("x", day(n)) for n in (1, 2, 5, 6, 8)], "slug string, day date")
    found = sorted(map(tuple, history.posting_spells(seen, looked).collect()))
    assert found == [("a", 1, "x", day(1), day(5), day(6), 5), ("a", 2, "x", day(8), day(8), None, 1), ("b", 1, None, day(1), day(9), None, 9)]


def test_one_day_is_rebuilt_alone(spark, out_dir):
    spark.conf.set("spark.talentflow.outputDir", out_dir)
    base = str(data_root() / "sf0.001")
    whole = sorted(map(tuple, jobs.build_posting_history(spark, base).collect()), key=str)
    files_of = {p for p in spark.read.parquet(f"{output_root(spark)}/posting_history").inputFiles()}
    for day in (dt.date(2026, 8, 31), dt.date(2026, 9, 14)):  # of saved exports, and of captures
        assert sorted(map(tuple, jobs.build_posting_history(spark, base, day).collect()), key=str) == whole
    after = set(spark.read.parquet(f"{output_root(spark)}/posting_history").inputFiles())
    assert {p.split("day=")[1][:10] for p in files_of ^ after} == {"2026-08-31", "2026-09-14"}


EARLY, LATE = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 2)


def record(link, name, **more):
    return {"link_url": link, "job_name": name} | more
