"""Postings over time: one table of every day, and when each posting was open."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.text import BOARD_BASE, experience_years, is_remote, pystrip, salary_parse, slug_from_link
from talentflow.operators.catalog import catalog_jobs, download_for_days, run_day
from talentflow.operators.directory import first_per_slug
from talentflow.operators.exports import export_status
from talentflow.operators.fetch import has_body, resolve_attempts

#: Text fields that both sources have, in the order that decides between equal statuses.
TIE_FIELDS = ("job_name", "job_id", "salaryRange", "minExperience", "location", "jobType")
COMPANY_FIELDS = ("company_id", "company_name", "team_size", "latest_funding_stage", "batch")


def export_days(exports: DataFrame) -> list:
    """The days that saved exports cover: one value per calendar day."""
    return [r.snapshot for r in exports.select("snapshot").distinct().collect()]


def uncovered_captures(captures: DataFrame, days: list) -> DataFrame:
    """Captures of the days without exports; the filter on run_id reaches the scan."""
    for day in days:
        captures = captures.filter(~F.col("run_id").startswith(f"{day:%Y%m%d}"))
    return captures


def posting_history(exports: DataFrame, captures: DataFrame, directory: DataFrame) -> DataFrame:
    """One typed row per day and posting link, with the company as known that day.

    A day with saved exports uses those, any other day the postings extracted
    from its captures.  Of several rows, the best status wins ('ok', 'no_id',
    'error'), then the smallest texts; repeated input rows change nothing.
    Only the pages of uncovered days are parsed.
    """
    days = export_days(exports)
    saved = exports.select(F.col("snapshot").alias("day"), F.lit("export").alias("source"), "link_url", export_status(F.col("job_id")).alias("status"), *TIE_FIELDS)
    jobs = catalog_jobs(uncovered_captures(captures, days))
    status = F.when(F.col("status") == "no_page", "no_id").otherwise(F.col("status"))
    found = jobs.select(run_day(F.col("run_id")).alias("day"), F.lit("capture").alias("source"), "link_url", status.alias("status"), *TIE_FIELDS)
    rows = saved.unionByName(found).filter("link_url is not null").withColumn("job_name", pystrip(F.col("job_name")))
    rows = rows.withColumn("job_id", F.when(F.col("status") == "ok", F.col("job_id")))
    worse = F.array_position(F.array(*map(F.lit, ("ok", "no_id", "error"))), F.col("status"))
    best = rows.groupBy("day", "link_url").agg(F.min(F.struct(worse.alias("worse"), *TIE_FIELDS, "status", "source")).alias("r"))
    pay = salary_parse(F.col("r.salaryRange"))
    typed = best.select(
        "day",
        "link_url",
        "r.source",
        slug_from_link(F.col("link_url")).alias("slug"),
        "r.status",
        "r.job_name",
        "r.job_id",
        pay["min"].alias("salary_min"),
        pay["max"].alias("salary_max"),
        experience_years(F.col("r.minExperience")).alias("experience_years"),
        "r.location",
        is_remote(F.col("r.location")).alias("remote"),
        "r.jobType",
    )
    return with_company_of_day(typed, directory)


def with_company_of_day(postings: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the company's directory entry as of each row's ``day``; nulls where the latest download has none.

    Each day's download is found first, so the join is on (download, slug)
    and not over a range of days.
    """
    companies = first_per_slug(directory).select(
        "snapshot", "slug", F.col("id").alias("company_id"), F.col("name").alias("company_name"), "team_size", "latest_funding_stage", "batch"
    )
    download = F.broadcast(download_for_days(postings.select("day").distinct(), directory))  # a row per day
    dated = postings.join(download, "day", "left").join(companies, ["snapshot", "slug"], "left")
    return dated.select(*postings.columns, *COMPANY_FIELDS)


def observed_days(history: DataFrame, exports: DataFrame, captures: DataFrame) -> DataFrame:
    """(slug, day) on which a company's postings could be seen, present or not.

    On a day with exports these are the companies with any posting; on other
    days those whose listing page gave a page in some run.
    """
    saved = history.filter("source = 'export' and slug is not null").select("slug", "day")
    pattern = f"^{BOARD_BASE}/companies/([^/]+)/jobs$".replace(".", r"\.")
    pages = uncovered_captures(captures, export_days(exports)).filter(F.col("url").rlike(pattern))
    fetched = resolve_attempts(pages.withColumn("has_body", has_body(F.col("html")))).filter("result = 'page'")
    return saved.unionByName(fetched.select(F.regexp_extract("url", pattern, 1).alias("slug"), run_day(F.col("run_id")).alias("day"))).distinct()


def posting_spells(history: DataFrame, observed: DataFrame) -> DataFrame:
    """When each posting opened and closed, a row per spell.

    A posting is closed by the first later day on which its company was
    observed without it; days when nobody looked neither end nor begin a spell.
    So all days of a spell have the same closing day, which groups them.  Days
    are gathered per company and per posting: at most one value a calendar day.
    """
    seen = history.groupBy("link_url", "slug").agg(F.array_sort(F.collect_set("day")).alias("seen"))
    looked = observed.groupBy("slug").agg(F.collect_set("day").alias("looked"))
    both = seen.join(looked, "slug", "left").withColumn("missed", F.array_sort(F.array_except(F.coalesce("looked", F.array().cast("array<date>")), "seen")))
    days = both.select("link_url", "slug", "missed", F.explode("seen").alias("day"))
    closed = F.get(F.filter("missed", lambda d: d > F.col("day")), F.lit(0))
    spells = days.withColumn("closed", closed).groupBy("link_url", "slug", "closed").agg(F.min("day").alias("opened"), F.max("day").alias("last_seen"))
    order = Window.partitionBy("link_url").orderBy("opened")
    return spells.select(
        "link_url",
        F.row_number().over(order).alias("spell"),
        "slug",
        "opened",
        "last_seen",
        "closed",
        (F.datediff("last_seen", "opened") + 1).alias("days_open"),
    )


def new_postings_per_day(history: DataFrame) -> DataFrame:
    """(slug, expected_new): postings that each company opened after the first day, per later day; 0 with one day only."""
    since, days = history.agg(F.min("day"), F.count_distinct("day")).first()
    links = history.filter("slug is not null").groupBy("slug", "link_url").agg(F.min("day").alias("opened"))
    return links.groupBy("slug").agg((F.count_if(F.col("opened") > F.lit(since)) / F.lit(max(1, days - 1))).alias("expected_new"))


def time_to_close(spells: DataFrame, history: DataFrame, observed: DataFrame) -> DataFrame:
    """How likely postings are still open at each age, per job type (Kaplan-Meier).

    Postings that are still open count up to their present age instead of
    being left out, which would make all look short-lived.  Those that may be
    older than they look, because nobody had looked before, are left out.
    Returns (jobType, age, at_risk, closings, share_open) for every age in days
    at which a spell closed.
    """
    since = observed.groupBy("slug").agg(F.min("day").alias("since"))
    kinds = history.groupBy("link_url").agg(F.coalesce(F.max("jobType"), F.lit("")).alias("jobType"))
    rows = spells.join(since, "slug").filter("since < opened").join(kinds, "link_url")
    # At most one row per job type and day of age from here on.
    ages = rows.groupBy("jobType", F.col("days_open").alias("age")).agg(F.count(F.lit(1)).alias("n"), F.count("closed").alias("closings"))
    older = Window.partitionBy("jobType").orderBy(F.desc("age"))
    ages = ages.withColumn("at_risk", F.sum("n").over(older)).filter("closings > 0")
    lower = Window.partitionBy("jobType").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    share = F.product(1 - F.col("closings") / F.col("at_risk")).over(lower)
    return ages.select("jobType", "age", "at_risk", "closings", share.alias("share_open"))


def accepted_days(counts: list[tuple], by_hand: Collection = ()) -> list[tuple]:
    """(day, postings, companies, accepted, served) for each (day, postings, companies), in order.

    A day with less than half the postings or companies of the last accepted
    one is held back as a broken crawl, unless accepted ``by_hand``; ``served``
    is the day whose postings are then published.
    """
    out, last = [], None
    for day, postings, companies in sorted(counts):
        accepted = last is None or day in by_hand or (2 * postings >= last[1] and 2 * companies >= last[2])
        last = (day, postings, companies) if accepted else last
        out.append((day, postings, companies, accepted, last[0]))
    return out
