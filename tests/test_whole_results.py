"""Nothing is lost: row numbers, batch loads, damaged files, repeated runs.
All rows and file contents here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import data_root
from talentflow.functions.text import py_float_text
from talentflow.operators.exports import hiring_without_postings
from talentflow.plans import learning, pages
from talentflow.plans import serving as serving_jobs
from talentflow.sinks import serving
from talentflow.sources.tables import table

T = dt.datetime(2026, 9, 1)


def test_row_numbers_survive_a_shuffle(spark):
    wide = spark.range(40_000).withColumn("text", F.repeat(F.sha2(F.col("id").cast("string"), 512), 5)).repartition("id")
    found = serving.with_row_index(wide).agg(F.count("*"), F.countDistinct("id"), F.countDistinct("_idx"), F.min("_idx"), F.max("_idx"))
    assert tuple(found.first()) == (40_000, 40_000, 40_000, 0, 39_999)


def test_a_refused_batch_makes_the_load_partial(spark, out_dir):
    rows = spark.range(250).select("id", F.lit(None).cast("string").alias("name"))
    refusal = F.when(F.col("id") == 120, "value out of range")
    found = serving.replace_tables(spark, {"jobs": rows, "all": rows}, out_dir + "/s", "one", refusals={"jobs": refusal})
    assert sorted(map(tuple, found.collect())) == [("all", 250, 2, "full"), ("jobs", 150, 2, "partial")]
    ledger = serving.load_ledger(spark, out_dir + "/s", "one").filter("target = 'jobs'").orderBy("batch_no")
    assert [tuple(r)[1:] for r in ledger.collect()] == [(0, 100, True, None), (1, 100, False, "value out of range"), (2, 50, True, None)]
    ids = {int(r.id) for r in serving.stored_table(spark, out_dir + "/s", "jobs").collect()}
    assert ids == {*range(100), *range(200, 250)}
    serving.replace_tables(spark, {"jobs": rows}, out_dir + "/s", "two", refusals={"jobs": F.lit("closed")})
    assert serving.stored_table(spark, out_dir + "/s", "jobs").count() == 150


def test_a_failed_write_costs_its_own_batch(spark, out_dir):
    """The made-up target breaks off at one row, as a full disk or a dropped connection would."""
    rows = spark.range(1000).select("id", F.lit(None).cast("string").alias("name"))

    def write(part, path):
        broken = F.when(F.col("id") == "120", F.raise_error(F.lit("connection lost"))).otherwise(F.col("id"))
        serving.write_parquet(part.withColumn("id", broken), path)

    found = serving.replace_tables(spark, {"jobs": rows}, out_dir + "/s", "one", write=write)
    assert [tuple(r) for r in found.collect()] == [("jobs", 900, 2, "partial")]
    ledger = serving.load_ledger(spark, out_dir + "/s", "one").orderBy("batch_no").collect()
    assert [(r.batch_no, r.n_rows, r.ok) for r in ledger] == [(n, 100, n != 1) for n in range(10)]
    assert "connection lost" in ledger[1].error and {r.error for r in ledger if r.ok} == {None}
    assert {int(r.id) for r in serving.stored_table(spark, out_dir + "/s", "jobs").collect()} == {*range(100), *range(200, 1000)}

    def down(part, path):
        raise PySparkException("target is down")

    failed = serving.commit_batches(serving.with_batch_numbers(rows), out_dir + "/down", 10, down, patience=3)
    assert sorted(n for first, last, _ in failed for n in range(first, last + 1)) == list(range(10))


def test_reading_a_serving_table_loads_nothing(spark, out_dir):
    spark.conf.set("spark.talentflow.outputDir", out_dir)
    base = str(data_root() / "sf0.001")
    with pytest.raises(LookupError):
        serving_jobs.read_serving_table(spark, base, load_id="none")
    serving_jobs.refresh_serving_tables(spark, base, "load-1", ("jobs",))
    root = serving_jobs.serving_root(spark, base)
    serving.replace_tables(spark, {"jobs": table(spark, base, "job_exports").limit(1)}, root, "load-2")
    assert serving_jobs.read_serving_table(spark, base).count() == 1 < serving_jobs.read_serving_table(spark, base, load_id="load-1").count()
    assert serving_jobs.read_serving_table(spark, base, limit=0).count() == 0
    assert spark.read.parquet(f"{root}/manifests").select("load_id").distinct().count() == 2


def test_each_catalog_run_keeps_its_snapshot(spark):
    base = str(data_root() / "sf0.001")
    first = pages.build_job_catalog(spark, base)
    n = first.count()
    assert pages.build_job_catalog(spark, base).count() == first.count() == n > 0
    assert pages.build_job_catalog(spark, base, "2020-01-01").count() == 0


@pytest.mark.parametrize(("value", "text"), [(12345678.5, "12345678.5"), (0.0005, "0.0005"), (90.0, "90.0"), (None, "")])
def test_salary_text_has_no_exponent(spark, value, text):
    assert spark.createDataFrame([(value,)], "v double").select(py_float_text(F.col("v"))).first()[0] == text


def test_a_company_hires_if_any_of_its_rows_does(spark):
    base = str(data_root() / "sf0.001")
    rows = table(spark, base, "directory").limit(1)
    rows = rows.withColumns({"slug": F.lit("acme"), "isHiring": F.lit(False), "ordinal": F.lit(1).cast("long")})
    rows = rows.unionByName(rows.withColumns({"isHiring": F.lit(True), "ordinal": F.lit(2).cast("long")}))
    assert [r.slug for r in hiring_without_postings(table(spark, base, "job_exports"), rows).collect()] == ["acme"]


def test_salary_estimates_are_no_worse_than_the_mean(spark):
    found = learning.predict_salary(spark, str(data_root() / "sf0.1")).first()
    assert found.rmse <= found.baseline_rmse * 1.02
