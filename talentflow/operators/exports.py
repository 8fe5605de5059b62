"""Saved daily job exports: typing, cleaning, change tracking and reports."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.changes import consecutive_changes, previous_days, set_fingerprints
from talentflow.functions.text import (
    ERROR_ID,
    UNKNOWN_ID,
    experience_years,
    fold_key,
    is_remote,
    salary_parse,
    slug_from_link,
)
from talentflow.operators.directory import first_per_slug, latest_value

EXPORT_FIELDS = (
    "company",
    "job_name",
    "link_url",
    "apply_url",
    "job_id",
    "salaryRange",
    "equityRange",
    "minExperience",
    "minSchoolYear",
    "visa",
    "jobType",
    "location",
    "is_remote",
    "hiring_description",
    "job_description",
    "salary_min",
    "salary_max",
)
EXPORT_COLUMNS = ("snapshot", "source_file", *EXPORT_FIELDS)
VISA_SPONSOR = "Will sponsor"


def latest_export(exports: DataFrame) -> DataFrame:
    """Rows of the greatest export snapshot (a literal filter, so a table
    partitioned by snapshot reads one partition)."""
    snap = latest_value(exports, "snapshot")
    return exports.filter(F.col("snapshot") == F.lit(snap)) if snap is not None else exports.limit(0)


def export_status(job_id: F.Column) -> F.Column:
    return F.when(job_id == ERROR_ID, "error").when(job_id == UNKNOWN_ID, "no_id").otherwise("ok")


def normalize_exported_jobs(exports: DataFrame) -> DataFrame:
    """Typed view of every export row: slug, status, salary bounds, years of
    experience and remote flag, parsed from the text fields."""
    sal = salary_parse(F.col("salaryRange"))
    return exports.select(
        "snapshot",
        "source_file",
        "link_url",
        slug_from_link(F.col("link_url")).alias("slug"),
        "job_id",
        export_status(F.col("job_id")).alias("status"),
        sal["min"].alias("salary_min"),
        sal["max"].alias("salary_max"),
        sal["bad"].alias("bad_salary"),
        experience_years(F.col("minExperience")).alias("experience_years"),
        is_remote(F.col("location")).alias("remote"),
    )


def dedupe_job_exports(exports: DataFrame) -> DataFrame:
    """One row per distinct export row (all columns, nulls equal), with the
    number of copies.  Partial aggregation collapses reruns map-side."""
    return exports.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


BOARD_POSTING = r"^https://board\.example/companies/[^/]+/jobs/[^/]+$"


def validate_job_exports(exports: DataFrame, posting_pattern: str = BOARD_POSTING) -> DataFrame:
    """First failing check per row: error_row, bad_link, bad_salary, no_id,
    else valid.  Every row keeps all its columns beside ``reason``."""
    sal_bad = (F.col("salaryRange") != "") & salary_parse(F.col("salaryRange"))["bad"]
    reason = (
        F.when(F.col("job_id") == ERROR_ID, "error_row")
        .when(~F.coalesce(F.col("link_url").rlike(posting_pattern), F.lit(False)), "bad_link")
        .when(F.coalesce(sal_bad, F.lit(False)), "bad_salary")
        .when(F.col("job_id") == UNKNOWN_ID, "no_id")
        .otherwise("valid")
    )
    return exports.withColumn("reason", reason)


def posting_changes(exports: DataFrame) -> DataFrame:
    """Postings new, closed or changed between consecutive export days."""
    fp = set_fingerprints(exports, "snapshot", ["link_url"], ["job_name", "salaryRange", "location", "jobType"])
    return consecutive_changes(fp, "snapshot", ["link_url"], "new", "closed", "changed")


def posting_lifetimes(exports: DataFrame) -> DataFrame:
    """First and last export day and days listed, per posting link."""
    return exports.filter(F.col("link_url").isNotNull()).groupBy("link_url").agg(
        F.min("company").alias("company"),
        F.min("snapshot").alias("first_seen"),
        F.max("snapshot").alias("last_seen"),
        F.count_distinct("snapshot").alias("days_seen"),
    )


def company_hiring_activity(exports: DataFrame) -> DataFrame:
    """Per company slug and export day: open links, newly opened, closed."""
    links = exports.select(slug_from_link(F.col("link_url")).alias("slug"), "snapshot", "link_url").filter(
        F.col("slug").isNotNull()
    ).distinct()
    days = previous_days(exports, "snapshot")
    now = links.join(days, "snapshot").select("slug", "snapshot", "link_url", "_prev", F.lit(True).alias("_now"))
    nxt = days.filter(F.col("_prev").isNotNull()).select(F.col("_prev").alias("_pday"), F.col("snapshot").alias("_next"))
    before = links.join(nxt, links.snapshot == nxt._pday).select(
        "slug", F.col("_next").alias("snapshot"), "link_url", F.lit(True).alias("_was")
    )
    j = now.join(before, ["slug", "snapshot", "link_url"], "full")
    present = F.coalesce(F.col("_now"), F.lit(False))
    was = F.coalesce(F.col("_was"), F.lit(False))
    return j.groupBy("slug", "snapshot").agg(
        F.count_if(present).alias("open"),
        F.count_if(present & ~was).alias("opened"),
        F.count_if(was & ~present).alias("closed"),
    )


def shared_job_ids(exports: DataFrame) -> DataFrame:
    """Numeric job ids claimed by two or more distinct posting links."""
    rows = exports.filter(F.col("job_id").rlike("^[0-9]+$") & F.col("link_url").isNotNull()).select("job_id", "link_url").distinct()
    return (
        rows.groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("links"), F.sort_array(F.collect_list("link_url")).alias("link_urls"))
        .filter(F.col("links") >= 2)
    )


def _current_postings(exports: DataFrame) -> DataFrame:
    rows = latest_export(exports)
    return rows.withColumn("slug", slug_from_link(F.col("link_url")))


def top_hiring_companies(exports: DataFrame, k: int = 10) -> DataFrame:
    """The k slugs with most distinct links on the latest export day.

    The final ordering is a top-k (each partition keeps k rows)."""
    rows = _current_postings(exports).filter(F.col("slug").isNotNull())
    counts = rows.groupBy("slug").agg(F.count_distinct("link_url").alias("postings"))
    top = counts.orderBy(F.col("postings").desc(), F.col("slug").asc()).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("postings").desc(), F.col("slug").asc())).cast("int")
    ).select("rank", "slug", "postings")


def experience_distribution(exports: DataFrame) -> DataFrame:
    """Current postings by job type and required years of experience."""
    rows = latest_export(exports).filter(F.col("job_id") != ERROR_ID)
    one = rows.groupBy("link_url").agg(F.min(F.struct("minExperience", "jobType")).alias("r"))
    return (
        one.select(F.col("r.jobType").alias("jobType"), experience_years(F.col("r.minExperience")).alias("experience_years"))
        .groupBy("jobType", "experience_years")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def _postings_with_company(exports: DataFrame, directory_latest: DataFrame, flag: F.Column, name: str) -> DataFrame:
    posts = _current_postings(exports).groupBy("link_url").agg(
        F.first("slug").alias("slug"), F.coalesce(F.bool_or(flag), F.lit(False)).alias(name)
    )
    companies = first_per_slug(directory_latest).select("slug", "batch", "latest_funding_stage")
    return posts.join(companies, "slug", "left")


def share_by_batch(exports: DataFrame, directory_latest: DataFrame, flag: F.Column, name: str) -> DataFrame:
    posts = _postings_with_company(exports, directory_latest, flag, name)
    return posts.groupBy("batch").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(F.col(name)).alias(name)
    ).withColumn("share", F.col(name) / F.col("postings"))


def remote_share_by_batch(exports: DataFrame, directory_latest: DataFrame) -> DataFrame:
    """Share of current postings with a remote location, per company batch."""
    return share_by_batch(exports, directory_latest, F.col("location").contains("Remote"), "remote")


def visa_share_by_batch(exports: DataFrame, directory_latest: DataFrame) -> DataFrame:
    """Share of current postings offering visa sponsorship, per batch."""
    return share_by_batch(exports, directory_latest, F.col("visa") == VISA_SPONSOR, "sponsoring")


def current_salaries(exports: DataFrame, directory_latest: DataFrame) -> DataFrame:
    """Current postings with salary bounds (from the row with the smallest
    salary text) and the company's funding stage."""
    rows = _current_postings(exports)
    one = rows.groupBy("link_url").agg(
        F.min_by(F.struct("slug", "salaryRange"), F.col("salaryRange")).alias("r")
    )
    sal = salary_parse(F.col("r.salaryRange"))
    posts = one.select("link_url", F.col("r.slug").alias("slug"), sal["min"].alias("salary_min"), sal["max"].alias("salary_max"))
    companies = first_per_slug(directory_latest).select("slug", "latest_funding_stage")
    return posts.join(companies, "slug", "left")


def salary_stats_by_stage(exports: DataFrame, directory_latest: DataFrame) -> DataFrame:
    """Salary bound statistics of current postings per funding stage."""
    return current_salaries(exports, directory_latest).groupBy("latest_funding_stage").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("salary_min").alias("with_salary"),
        F.min("salary_min").alias("min_low"),
        F.max("salary_max").alias("max_high"),
        F.avg("salary_min").alias("avg_low"),
    )


def salary_quantiles_by_stage(exports: DataFrame, directory_latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of salary lower bounds per funding stage.

    ``percentile_approx`` returns values of the data with a rank error of
    at most n / accuracy and merges sketches map-side."""
    posts = current_salaries(exports, directory_latest)
    q = F.percentile_approx("salary_min", [0.25, 0.5, 0.75], accuracy)
    return posts.groupBy("latest_funding_stage").agg(F.count("salary_min").alias("n"), q.alias("q")).select(
        "latest_funding_stage", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def yearly_pay(salary: Column) -> Column:
    """[lowest, highest] yearly pay of a salary text, or null.

    Amounts are runs of digits, commas and points, with K or M for thousands
    and millions; a text that mentions months is multiplied by 12.  A text
    without amounts, or with a malformed one such as '1.2.3', gives null.
    """
    found = F.regexp_extract_all(salary, F.lit(r"[0-9](?:[0-9,.]*[0-9])?[KkMm]?"), 0)

    def amount(text: Column) -> Column:
        unit = F.when(text.rlike("[Kk]$"), 1e3).when(text.rlike("[Mm]$"), 1e6).otherwise(1.0)
        return F.regexp_replace(text, "[,KkMm]", "").try_cast("double") * unit

    amounts = F.transform(found, amount)
    months = F.when(F.lower(salary).contains("month"), 12.0).otherwise(1.0)
    bounds = F.array(F.get(amounts, 0) * months, F.coalesce(F.get(amounts, 1), F.get(amounts, 0)) * months)
    return F.when((F.size(amounts) > 0) & ~F.exists(amounts, F.isnull), bounds)


def rate_posting_pay(exports: DataFrame) -> DataFrame:
    """Yearly pay of each current posting, and the share of the other postings
    asking the same experience that pay less (``better_than``).

    Postings are counted per pay level first, so the ordered window runs over
    levels, not over postings.
    """
    one = latest_export(exports).groupBy("link_url").agg(F.min(F.struct("salaryRange", "minExperience")).alias("r"))
    posts = one.select("link_url", yearly_pay(F.col("r.salaryRange")).alias("_pay"), experience_years(F.col("r.minExperience")).alias("experience_years"))
    posts = posts.select("link_url", F.get("_pay", 0).alias("pay_min"), F.get("_pay", 1).alias("pay_max"), "experience_years")
    levels = posts.filter("pay_min IS NOT NULL").groupBy(F.col("experience_years").alias("_years"), F.col("pay_min").alias("_level")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    peers = Window.partitionBy("_years")
    lower = F.coalesce(F.sum("_n").over(peers.orderBy("_level").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.nullif(F.sum("_n").over(peers) - 1, F.lit(0))
    levels = levels.select("_years", "_level", (lower / others).alias("better_than"))
    same = F.col("experience_years").eqNullSafe(F.col("_years")) & (F.col("pay_min") == F.col("_level"))
    return posts.join(levels, same, "left").select("link_url", "pay_min", "pay_max", "experience_years", "better_than")


def approx_distinct_postings(exports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct links and companies per day."""
    return exports.groupBy("snapshot").agg(
        F.approx_count_distinct("link_url", rsd).cast("double").alias("postings"),
        F.approx_count_distinct("company", rsd).cast("double").alias("companies"),
    )


def sample_postings_per_company(exports: DataFrame, k: int = 3, seed: int | None = None, salt_buckets: int = 64) -> DataFrame:
    """Up to k uniformly drawn current links per company slug.

    Each link gets a random key, a hash of the link seeded once per run (so
    a recomputed task after a lost executor draws the same keys); the k
    smallest keys per slug are the sample.  They are found in two rounds, first per (slug, salt) and then
    per slug over at most k * salt_buckets survivors, so a company holding
    most postings never sorts all of them in one task.
    """
    links = _current_postings(exports).filter(F.col("slug").isNotNull()).select("slug", "link_url").distinct()
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 62)
    keyed = links.withColumn("_r", F.xxhash64(F.col("link_url"), F.lit(seed))).withColumn("_salt", F.pmod(F.xxhash64("link_url"), F.lit(salt_buckets)))
    first = keyed.withColumn("_n", F.row_number().over(Window.partitionBy("slug", "_salt").orderBy("_r"))).filter(
        F.col("_n") <= k
    )
    second = first.withColumn("_m", F.row_number().over(Window.partitionBy("slug").orderBy("_r"))).filter(F.col("_m") <= k)
    return second.select("slug", "link_url")


def hiring_without_postings(exports: DataFrame, directory_latest: DataFrame) -> DataFrame:
    """Hiring companies of the latest download with no current posting."""
    companies = first_per_slug(directory_latest.filter(F.col("isHiring"))).select("slug", "id", "name")
    posted = _current_postings(exports).filter(F.col("slug").isNotNull()).select("slug").distinct()
    return companies.join(posted, "slug", "left_anti")


def postings_without_company(exports: DataFrame, directory_latest: DataFrame) -> DataFrame:
    """Current (link, company) pairs whose company the latest download lacks,
    by slug or by display name."""
    pairs = latest_export(exports).select("link_url", "company").distinct().withColumn("slug", slug_from_link(F.col("link_url")))
    slugs = directory_latest.filter(F.col("slug").isNotNull()).select(F.col("slug").alias("_s"), F.lit(True).alias("_has_slug")).distinct()
    names = directory_latest.filter(F.col("name").isNotNull()).select(F.col("name").alias("_n"), F.lit(True).alias("_has_name")).distinct()
    j = pairs.join(slugs, pairs.slug == slugs._s, "left").join(names, pairs.company == names._n, "left")
    out = j.select(
        "link_url",
        "company",
        "slug",
        F.col("_has_slug").isNull().alias("by_slug"),
        F.col("_has_name").isNull().alias("by_name"),
    )
    return out.filter(F.col("by_slug") | F.col("by_name"))


def name_mismatch_candidates(exports: DataFrame, directory: DataFrame) -> DataFrame:
    """Export company names that miss every directory name exactly but equal
    one after folding case, spacing and punctuation."""
    names = directory.filter(F.col("name").isNotNull()).select("name").distinct()
    companies = exports.groupBy("company").agg(F.count(F.lit(1)).alias("n_rows"))
    unmatched = companies.join(names, companies.company == names.name, "left_anti")
    keyed_names = names.withColumn("_k", fold_key(F.col("name")))
    keyed = unmatched.withColumn("_k", fold_key(F.col("company")))
    return keyed.join(keyed_names, "_k").select("company", "name", "n_rows")


def append_jobs(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of a day's saved jobs followed by newly extracted ones, matched
    by column name; a column only one side has is null on the other (error
    rows lack is_remote and salary bounds).  Nothing is de-duplicated: a
    rerun appended twice shows twice, which the daily writers avoid by
    replacing per company."""
    return existing.unionByName(new, allowMissingColumns=True)
