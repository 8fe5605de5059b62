"""Sink round trips in a fresh folder per run: text with quotes, newlines,
tabs and non-ASCII survives, partitions replace only what they hold."""

import tempfile
import time

from pyspark.sql import functions as F

from talentflow.operators.exports import append_jobs
from talentflow.sinks.files import CSV_OPTIONS, flatten_records, write_company_files, write_directory_snapshot, write_jobs_csv, write_jobs_json

ROWS = [
    ("Acme", 'Lead "Data"\nEngineer\t', "東京, JP", "True"),
    ("Acme", "  spaced  ", "", "False"),
    ("Beta", "Ünïcode", "Berlin / Remote", ""),
]
SCHEMA = "company string, job_name string, location string, is_remote string"


def test_csv_and_json_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-sink-")
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = write_jobs_csv(df, root, "2026-09-01")
    back = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(SCHEMA + ", day string").csv(path)
    # An empty field reads back as null; exports hold no nulls, only ''.
    back = back.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("company", "job_name", "location", "is_remote")])
    assert sorted(map(tuple, back.collect())) == sorted(ROWS)
    jpath = write_jobs_json(df, root, "2026-09-01")
    assert sorted(map(tuple, spark.read.schema(SCHEMA).json(jpath).drop("day").collect())) == sorted(ROWS)


def test_day_and_company_partitions(spark):
    root = tempfile.mkdtemp(prefix="run-sink-")
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_jobs_csv(df, root, "2026-09-01")
    write_jobs_csv(df.limit(1), root, "2026-09-02")
    write_jobs_csv(df.filter("company = 'Beta'"), root, "2026-09-02", append=True)
    back = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(f"{root}/jobs_csv")
    assert {str(r.day): r.n for r in back.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()} == {
        "2026-09-01": 3, "2026-09-02": 2}
    write_jobs_csv(df.limit(1), root, "2026-09-02")
    back = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(f"{root}/jobs_csv")
    assert back.filter("day = '2026-09-02'").count() == 1 and back.filter("day = '2026-09-01'").count() == 3


def test_company_files_leave_nothing_old(spark):
    root = tempfile.mkdtemp(prefix="run-sink-")
    keys = {"day": F.lit("2026-09-01"), "slug": F.col("company")}
    rows = spark.createDataFrame([*ROWS, ("acme", "other case", "", "")], SCHEMA).withColumns(keys)
    companies = rows.select("day", "slug")

    def saved():
        csv = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(SCHEMA + ", day string, slug string").csv(f"{root}/csv")
        json = spark.read.schema(SCHEMA + ", day string, slug string").json(f"{root}/json")
        found = [sorted((r.slug, r.company, r.job_name, r.location or "", r.is_remote or "") for r in df.collect()) for df in (csv, json)]
        assert found[0] == found[1]
        return found[0]

    def write(own, listed):
        write_company_files(own, listed, f"{root}/csv", csv=True)
        write_company_files(own, listed, f"{root}/json")

    write(rows, companies)
    everything = sorted((r[0], *r) for r in [*ROWS, ("acme", "other case", "", "")])
    assert saved() == everything
    write(rows.limit(0), companies.filter("slug = 'Acme'"))  # it has lost all its jobs
    assert saved() == [r for r in everything if r[0] != "Acme"]
    write(rows.filter("slug = 'Acme'"), companies.filter("slug = 'Acme'"))
    assert saved() == everything


def test_many_companies_have_their_files_soon(spark):
    """Made-up companies; a file each must cost far less than the 15 ms of a file of Spark's writer."""
    root = tempfile.mkdtemp(prefix="run-sink-")
    slug = F.concat(F.lit("a/b=%é "), "id")
    rows = spark.range(6000).select(F.lit("2026-09-01").alias("day"), slug.alias("slug"), F.col("id").alias("n"))
    began = time.monotonic()
    write_company_files(rows, rows, root)
    assert time.monotonic() - began < 20
    back = spark.read.schema("n long, day string, slug string").json(root)
    assert back.count() == 6000 and back.join(rows, ["day", "slug", "n"], "left_anti").count() == 0


def test_company_files_are_shared_out_among_tasks(spark):
    """Small files of made-up companies: no task may be left to write them all."""
    root = tempfile.mkdtemp(prefix="run-sink-")
    rows = spark.range(500).select(F.lit("2026-09-01").alias("day"), F.concat(F.lit("c"), "id").alias("slug"), F.col("id").alias("n"))
    spark.sparkContext.setJobGroup(root, "company files")
    try:
        write_company_files(rows, rows, root)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup(root)))
    assert tracker.getStageInfo(max(last.stageIds)).numTasks == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_directory_snapshot_flat_and_nested(spark):
    root = tempfile.mkdtemp(prefix="run-sink-")
    df = spark.createDataFrame(
        [(1, "a", ("$1M", "Seed"), ["x", " Y"], "2026-09-01"), (2, "b", None, None, "2026-09-01")],
        "id bigint, slug string, funding struct<total:string,stage:string>, tags array<string>, snapshot string",
    )
    flat = flatten_records(df)
    assert flat.columns == ["id", "slug", "funding.total", "funding.stage", "tags", "snapshot"]
    jpath, cpath = write_directory_snapshot(df, root)
    back = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(cpath).orderBy("id").collect()
    assert back[0]["funding.stage"] == "Seed" and back[0]["tags"] == '["x"," Y"]'
    nested = spark.read.json(jpath).orderBy("id").collect()
    assert nested[0]["funding"]["total"] == "$1M" and nested[1]["funding"] is None


def test_append_jobs_with_ragged_columns(spark):
    old = spark.createDataFrame([("A", "x", True)], "company string, job_name string, is_remote boolean")
    err = spark.createDataFrame([("B", "y")], "company string, job_name string")
    both = append_jobs(old, err)
    assert both.columns == ["company", "job_name", "is_remote"]
    assert sorted(map(tuple, both.collect())) == [("A", "x", True), ("B", "y", None)]
    assert append_jobs(both, err).count() == 3
