"""Jobs over the whole history of postings."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import crawl, history
from talentflow.operators.catalog import day_captures
from talentflow.operators.directory import latest_download
from talentflow.plans.pages import publish
from talentflow.session import output_root, source_key, stored
from talentflow.sinks.files import replace_days
from talentflow.sources.tables import table

log = logging.getLogger(__name__)


def build_posting_history(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """Build the table of every posting on every day, or rebuild a single ``day`` of it.

    The table is kept by day, and rebuilding one leaves the others as they are.
    A day that has lost all its rows in the sources keeps its old ones.
    """
    exports, captures, directory = (table(spark, base_dir, name) for name in ("job_exports", "captures", "directory"))
    if day:
        exports, captures = exports.filter(F.col("snapshot") == F.lit(day)), day_captures(captures, day.isoformat())
    rows = history.posting_history(exports, captures, directory)
    path = replace_days(rows, f"{output_root(spark)}/posting_history/source={source_key(base_dir)}")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _spells(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    days = build_posting_history(spark, base_dir)
    observed = stored(history.observed_days(days, table(spark, base_dir, "job_exports"), table(spark, base_dir, "captures")))
    return history.posting_spells(days, observed), days, observed


def posting_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each posting really opened and closed, from the posting history."""
    return _spells(spark, base_dir)[0]


def time_to_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long postings stay open, by job type, those still open included."""
    return history.time_to_close(*_spells(spark, base_dir))


def choose_companies_to_crawl(spark: SparkSession, base_dir: str, budget_s: float | None = None) -> DataFrame:
    """Which companies to crawl when time is short, so that most new postings are found."""
    companies, outcomes = latest_download(table(spark, base_dir, "directory")), table(spark, base_dir, "crawl_outcomes")
    new_per_day = history.new_postings_per_day(build_posting_history(spark, base_dir))
    return crawl.choose_companies_to_crawl(companies, outcomes, new_per_day, budget_s)


def gate_daily_update(spark: SparkSession, base_dir: str, by_hand: Collection[dt.date] = ()) -> DataFrame:
    """Decide for each day whether its postings may be published, and publish the newest accepted day's.

    A day that looks like a broken crawl is held back and logged, and the
    postings published before stay as they are; see :func:`history.accepted_days`.
    """
    days = build_posting_history(spark, base_dir)
    good = F.col("status") == "ok"
    counts = days.groupBy("day").agg(F.count_if(good).alias("postings"), F.count_distinct(F.when(good, F.col("slug"))).alias("companies"))
    decided = history.accepted_days(list(map(tuple, counts.collect())), by_hand)  # a row per calendar day
    held = [str(day) for day, *_, accepted, _ in decided if not accepted]
    if held:
        log.warning("held back: %s", ", ".join(held))
    if decided:
        served = decided[-1][-1]
        root = f"{output_root(spark)}/published_postings/source={source_key(base_dir)}"
        run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        publish(days.filter(F.col("day") == F.lit(served)).withColumnRenamed("day", "listed_on"), root, str(served), run)
    return spark.createDataFrame(decided, "day date, postings bigint, companies bigint, accepted boolean, served date")
