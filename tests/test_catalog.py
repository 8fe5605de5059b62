"""The job catalog: extraction-first planning equals resolve-then-extract,
and the flagship keeps every link with its directory fan-out."""

from pyspark.sql import functions as F

from talentflow.operators import catalog as cat
from talentflow.operators.details import extract_job_details
from talentflow.operators.fetch import resolve_fetch_attempts
from talentflow.operators.links import extract_job_links
from talentflow.plans import pages
from talentflow.sources.tables import table

from compare import diff
from conftest import data_root


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_extract_first_equals_resolve_first(spark):
    for folder in ("sf0.01", "odd"):
        caps = table(spark, str(data_root() / folder), "captures")
        resolved = resolve_fetch_attempts(caps)
        slow = cat.assemble_jobs(extract_job_links(resolved), extract_job_details(resolved))
        assert sorted(map(tuple, cat.catalog_jobs(caps, extract_first=False).collect()), key=str) == sorted(_rows(slow), key=str)
        fast = cat.catalog_jobs(caps)
        assert fast.columns == slow.columns
        a, b = diff(_rows(fast), _rows(slow))
        assert not a and not b, (a, b)


def test_catalog_keeps_every_link_and_fans_out(spark):
    base = str(data_root() / "sf0.01")
    catalog = pages.build_job_catalog(spark, base, "2026-09-14")
    caps = table(spark, base, "captures")
    links = extract_job_links(resolve_fetch_attempts(cat.day_captures(caps, "2026-09-14")))
    directory = table(spark, base, "directory")
    snap = directory.filter(F.col("snapshot") <= F.lit("2026-09-14")).agg(F.max("snapshot")).first()[0]
    per_slug = directory.filter(F.col("snapshot") == F.lit(snap)).groupBy("slug").count()
    expected = links.join(per_slug, "slug", "left").select(F.sum(F.coalesce("count", F.lit(1)))).first()[0] or 0
    assert catalog.count() == expected
    statuses = {r[0] for r in catalog.select("status").distinct().collect()}
    assert statuses <= {"ok", "no_id", "no_page", "error"}


def test_error_rows_lose_details(spark):
    base = str(data_root() / "sf0.1")
    jobs = cat.catalog_jobs(table(spark, base, "captures"))
    bad = jobs.filter(F.col("status") == "error")
    assert bad.filter(
        F.col("job_id").isNotNull() | F.col("is_remote").isNotNull() | F.col("salary_min").isNotNull() | (F.col("salaryRange") != "")
    ).count() == 0
    nopage = jobs.filter(F.col("status") == "no_page")
    assert nopage.filter(F.col("job_id").isNotNull() | (F.col("is_remote") != F.lit(False))).count() == 0


def test_link_job_equals_resolve_first(spark):
    base = str(data_root() / "odd")
    fast = pages.extract_job_links(spark, base)
    slow = extract_job_links(resolve_fetch_attempts(table(spark, base, "captures")))
    assert fast.columns == slow.columns
    a, b = diff(_rows(fast), _rows(slow))
    assert not a and not b, (a, b)


def test_download_for_days_matches_brute_force(spark):
    import datetime as dt

    directory = table(spark, str(data_root() / "sf0.01"), "directory")
    snaps = sorted({r[0] for r in directory.select("snapshot").distinct().collect()})
    days = [dt.date(2026, 8, 10) + dt.timedelta(days=i) for i in range(40)]
    got = {r.day: r.snapshot for r in cat.download_for_days(spark.createDataFrame([(d,) for d in days], "day date"), directory).collect()}
    for d in days:
        before = [s for s in snaps if s <= d]
        assert got[d] == (before[-1] if before else None)
