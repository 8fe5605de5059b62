"""Synced tables, closing times, the publishing gate, stalled runs and reports of postings.
All rows written here are made up for the tests."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from talentflow.operators import crawl, history
from talentflow.operators.catalog import jobs_per_company
from talentflow.operators.directory import company_history_scd2, snapshot_on_or_before
from talentflow.operators.links import duplicate_job_links
from talentflow.operators.merge import MATCHED, merge_jobs_with_companies
from talentflow.plans import pages, serving
from talentflow.plans import history as history_jobs
from talentflow.session import output_root, source_key
from talentflow.sinks import sync
from talentflow.sinks.serving import blank_fill
from talentflow.sources.tables import table
from talentflow.streaming import jobs as streams


def day(n):
    return dt.date(2026, 9, n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_synced_tables_hold_each_days_rows(spark, out_dir, folder):
    spark.conf.set("spark.talentflow.outputDir", out_dir)
    base = str(data_root() / folder)
    report = {(r.day, r.target): tuple(r)[2:] for r in serving.sync_serving_tables(spark, base).collect()}
    exports, companies = table(spark, base, "job_exports"), table(spark, base, "directory")
    root = f"{output_root(spark)}/synced/source={source_key(base)}"
    before = {t: Counter() for t in serving.TARGETS}
    days = sorted(r.snapshot for r in exports.select("snapshot").distinct().collect())
    assert set(report) == {(d, t) for d in days for t in serving.TARGETS}
    for d in days:
        own, entries = exports.filter(F.col("snapshot") == F.lit(d)), snapshot_on_or_before(companies, d)
        tables = {"companies": entries, "jobs": own, "jobs_enriched": merge_jobs_with_companies(own, entries).drop(MATCHED)}
        for target, df in tables.items():
            wanted = blank_fill(df.drop(*serving.ORIGIN_COLUMNS))
            now = Counter(map(tuple, wanted.collect()))
            kept = (now & before[target]).total()
            assert report[d, target] == (now.total(), kept, now.total() - kept, before[target].total() - kept), (d, target)
            if d in (days[0], days[-1]):
                assert Counter(map(tuple, sync.synced_table(spark, root, target, wanted.columns, d).collect())) == now
            before[target] = now
    again = {(r.day, r.target): tuple(r)[2:] for r in serving.sync_serving_tables(spark, base).collect()}
    assert again == report
    sync.put_back(spark, root, days[0])
    assert sorted(sync.state(spark, root).collect()) == sorted(sync.state(spark, root, days[0]).collect())


def test_open_postings_count_up_to_their_age(spark):
    spells = [("a", 1, "x", 2, 3, 4), ("b", 1, "x", 2, 6, None), ("c", 1, "x", 3, 4, 5), ("d", 1, "x", 1, 9, 10), ("e", 1, None, 2, 3, None)]
    rows = [(u, s, slug, day(o), day(e), day(c) if c else None, e - o + 1) for u, s, slug, o, e, c in spells]
    frame = spark.createDataFrame(rows, "link_url string, spell int, slug string, opened date, last_seen date, closed date, days_open int")
    kinds = spark.createDataFrame([("a", ""), ("a", "Full"), ("b", "Full"), ("c", "Full"), ("d", "Full")], "link_url string, jobType string")
    looked = spark.createDataFrame([("x", day(n)) for n in range(1, 11)], "slug string, day date")
    assert [tuple(r) for r in history.time_to_close(frame, kinds, looked).collect()] == [("Full", 2, 3, 2, pytest.approx(1 / 3))]


def test_time_to_close_never_rises(spark):
    rows = history_jobs.time_to_close(spark, str(data_root() / "sf0.1")).orderBy("jobType", "age").collect()
    for a, b in zip(rows, rows[1:]):
        if a.jobType == b.jobType:
            assert a.share_open >= b.share_open and a.at_risk >= b.at_risk + a.closings
    assert rows and all(0 <= r.share_open < 1 for r in rows)


def test_broken_days_are_held_back(spark, out_dir):
    counts = [(day(1), 10, 4), (day(2), 4, 4), (day(3), 5, 2), (day(4), 2, 2), (day(5), 3, 1)]
    assert [(d.day, ok, s.day) for d, _, _, ok, s in history.accepted_days(counts)] == [(1, True, 1), (2, False, 1), (3, True, 3), (4, False, 3), (5, True, 5)]
    assert [ok for *_, ok, _ in history.accepted_days(counts, [day(2)])] == [True, True, True, False, True]
    spark.conf.set("spark.talentflow.outputDir", out_dir)
    base = str(data_root() / "sf0.01")
    last = max(history_jobs.gate_daily_update(spark, base).collect())
    published = spark.read.parquet(f"{out_dir}/published_postings/source={source_key(base)}")
    assert {r.listed_on for r in published.select("listed_on").distinct().collect()} == {last.served}


def test_runs_fall_silent_and_go_on(spark, out_dir):
    start = dt.datetime(2026, 9, 1)
    seconds = {"a": 0, "b": 600, "c": 1201, "d": 5000}  # 600 s apart is not silence yet, 601 s is
    rows = [("r", s, start + dt.timedelta(seconds=n)) for s, n in seconds.items()]
    found = crawl.run_stretches(spark.createDataFrame([*rows, rows[0]], "run_id string, slug string, started_at timestamp")).orderBy("began")
    assert [((r.began - start).seconds, (r.last_start - start).seconds, r.companies, r.silent_s) for r in found.collect()] == [
        (0, 600, 2, 601.0), (1201, 1201, 1, 3799.0), (5000, 5000, 1, None)]

    root = tempfile.mkdtemp(prefix="run-landing-")
    schema = "run_id string, ordinal long, slug string, outcome string, started_at timestamp"

    def stretches(*landed):
        frame = spark.createDataFrame([("r", 1, s, "success", start + dt.timedelta(seconds=seconds[s])) for s in landed], schema)
        frame.coalesce(1).write.mode("append").parquet(f"{root}/crawl_outcomes.parquet")
        return sorted(r.companies for r in streams.stream_stalled_runs(spark, root, out=out_dir, silence_s=700).collect())

    assert stretches("a", "c") == [1, 1]  # silent for 1201 s
    assert stretches("b") == [3]  # a late row fills the gap
    assert stretches("d", "d") == [1, 3]


def test_a_download_without_slugs_closes_every_company(spark):
    schema = "snapshot date, slug string, ordinal long, id long, name string, isHiring boolean, team_size long, one_liner string, latest_funding_stage string"
    rows = [(day(1), "a", 1, 1, "A", True, 3, None, None), (day(8), None, 1, 2, "B", True, 3, None, None)]
    assert [(r.slug, r.valid_to, r.current) for r in company_history_scd2(spark.createDataFrame(rows, schema)).collect()] == [("a", day(8), False)]


def test_reports_of_a_days_postings(spark):
    jobs = spark.createDataFrame([("a", "ok"), ("a", "error"), ("x", "ok"), (None, "ok")], "slug string, status string")
    companies = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "slug string")
    assert sorted(map(tuple, jobs_per_company(jobs, companies).collect())) == [("a", 2, 1), ("b", 0, 0), ("x", 1, 1)]
    links = spark.createDataFrame([("r", "a", 3, "u"), ("r", "a", 1, "u"), ("r", "a", 2, "v"), ("s", "a", 1, "u")], "run_id string, slug string, link_pos int, link_url string")
    assert [tuple(r) for r in duplicate_job_links(links).collect()] == [("r", "a", "u", 2, 1)]


def test_catalog_reports_match_plain_python(spark):
    base = str(data_root() / "sf0.01")
    from talentflow.operators.catalog import catalog_jobs, run_day

    jobs = catalog_jobs(table(spark, base, "captures")).withColumn("day", run_day(F.col("run_id"))).collect()
    values = {}
    for r in jobs:
        values.setdefault(r.day, {}).setdefault(r.link_url, set()).add((r.job_name, r.job_id, r.salaryRange, r.location, r.jobType, r.status))
    expected, days = set(), sorted(values)
    for before, now in zip(days, days[1:]):
        for link in values[before].keys() | values[now].keys():
            a, b = values[before].get(link), values[now].get(link)
            if a != b:
                expected.add((now, link, "new" if a is None else "gone" if b is None else "changed"))
    assert set(map(tuple, pages.catalog_changes(spark, base).collect())) == expected != set()

    entries = table(spark, base, "directory").select("snapshot", "slug").collect()
    for r in pages.company_match_rate_by_day(spark, base).collect():
        last = max((e.snapshot for e in entries if e.snapshot <= r.day), default=None)
        listed = {e.slug for e in entries if e.snapshot == last}
        own = [j.slug in listed for j in jobs if j.day == r.day]
        assert (r.rows, r.matched, r.match_rate) == (len(own), sum(own), pytest.approx(sum(own) / len(own)))
