"""The job catalog: links joined to their posting pages, typed, and matched
to the company directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.text import BOARD_BASE, absolutize, experience_years, is_remote, normalized_experience, salary_parse
from talentflow.operators.details import DETAIL_FIELDS, detail_fields, is_posting
from talentflow.operators.fetch import has_body, resolve_attempts
from talentflow.operators.links import LISTING_URL, finish_links, is_listing, page_links
from talentflow.session import stored

DETAIL_TEXTS = (
    "salaryRange",
    "equityRange",
    "minExperience",
    "minSchoolYear",
    "visa",
    "jobType",
    "location",
    "hiring_description",
    "job_description",
)

JOB_COLUMNS = (
    "run_id",
    "slug",
    "link_pos",
    "company",
    "job_name",
    "link_url",
    "job_id",
    "apply_url",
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
    "experience_years",
    "status",
)

# Directory columns the merge never carries over.
DROPPED_COMPANY_COLUMNS = ("name", "isHiring", "url", "api")


def run_day(run_id: F.Column) -> F.Column:
    """Capture day of a run id 'YYYYMMDD-cNN'."""
    return F.to_date(F.substring(run_id, 1, 8), "yyyyMMdd")


def assemble_jobs(links: DataFrame, details: DataFrame) -> DataFrame:
    """Every link with its posting page's fields (left join on run and
    URL), typed, and with a status; see :func:`assemble`."""
    d = details.withColumnRenamed("run_id", "_d_run").withColumnRenamed("url", "_d_url")
    j = links.join(d, (links.run_id == d._d_run) & (links.link_url == d._d_url), "left")
    return assemble(j.withColumn("_has_page", F.col("_d_url").isNotNull()))


def assemble(j: DataFrame) -> DataFrame:
    """Links joined to their detail fields (``_has_page`` says whether a
    page was found) to typed job rows.

    A link without a resolved page is 'no_page'; a salary text with a bad
    token is 'error' and loses its details, as the crawler's failed rows do.
    """
    has_page = F.col("_has_page")
    texts = {c: F.when(has_page, F.col(c)).otherwise(F.lit("")) for c in DETAIL_TEXTS}
    texts["minExperience"] = normalized_experience(texts["minExperience"])
    sal = salary_parse(texts["salaryRange"])
    j = j.withColumn("_sal", sal)
    err = F.col("_sal.bad")
    status = F.when(err, "error").when(has_page, F.col("status")).otherwise("no_page")

    def unless_error(c, null=True):
        return F.when(err, F.lit(None) if null else F.lit("")).otherwise(c)

    out = [
        "run_id",
        "slug",
        "link_pos",
        "company",
        "job_name",
        "link_url",
        unless_error(F.when(has_page, F.col("job_id"))).alias("job_id"),
        unless_error(F.when(has_page, F.col("apply_url"))).alias("apply_url"),
    ]
    for c in DETAIL_TEXTS[:7]:
        out.append(unless_error(texts[c], null=False).alias(c))
    out += [
        unless_error(is_remote(texts["location"])).alias("is_remote"),
        unless_error(texts["hiring_description"], null=False).alias("hiring_description"),
        unless_error(texts["job_description"], null=False).alias("job_description"),
        F.col("_sal.min").alias("salary_min"),
        F.col("_sal.max").alias("salary_max"),
        unless_error(experience_years(texts["minExperience"])).alias("experience_years"),
        status.alias("status"),
    ]
    return j.select(*out)


PAYLOADS = ("_page_slug", "links", "details")


def attempt_payloads(captures: DataFrame) -> DataFrame:
    """Fetch attempts carrying extracted fields instead of bodies: ``links``
    for listing pages, ``details`` for posting pages.

    Fields are extracted from every usable body in the same projection that
    scans it: an Arrow-batched walk of listing markup, and Spark expressions
    for posting fields.
    """
    rows = captures.select(
        "capture_id", "run_id", "url", "slug", "attempt", "fetched_at", "outcome", "status", "html"
    ).withColumn("has_body", has_body(F.col("html")))
    usable = (F.col("outcome") == "ok") & F.col("has_body")
    posting = is_posting(F.col("url")) & usable
    listing = is_listing(F.col("url")) & usable
    page_slug = F.when(listing, F.regexp_extract("url", LISTING_URL, 1))
    return rows.select(
        *[c for c in rows.columns if c != "html"],
        page_slug.alias("_page_slug"),
        page_links(page_slug, F.when(listing, F.col("html"))).alias("links"),
        # Computed on a conditional body rather than under a condition, so
        # the shared patterns of the struct are evaluated once per row.
        detail_fields(F.when(posting, F.col("html"))).withField("_page", posting).alias("details"),
    )


def resolved_payloads(captures: DataFrame) -> DataFrame:
    """Fetch results per (run_id, url) with the fields of :func:`attempt_payloads`.

    The retry rule runs over attempts carrying only those small payloads, so
    page bodies never cross a shuffle.  Extraction depends on the body alone,
    so this equals resolving first and extracting from the deciding bodies.
    """
    return resolve_attempts(attempt_payloads(captures), keep=PAYLOADS)


def links_of(resolved: DataFrame) -> DataFrame:
    """Catalog links of resolved listing pages (see :func:`resolved_payloads`)."""
    pages = resolved.filter((F.col("result") == "page") & F.col("links").isNotNull())
    return finish_links(pages.select("run_id", F.col("_page_slug").alias("slug"), F.inline("links")))


def details_of(resolved: DataFrame) -> DataFrame:
    """Posting fields of resolved posting pages (see :func:`resolved_payloads`)."""
    pages = resolved.filter((F.col("result") == "page") & F.col("details._page"))
    return pages.select("run_id", "url", *[F.col("details." + c).alias(c) for c in DETAIL_FIELDS])


def catalog_jobs(captures: DataFrame, extract_first: bool = True) -> DataFrame:
    """Jobs of every run in ``captures``, before the directory join: each
    link of a resolved listing page with the fields of its resolved posting
    page.

    By default fields are extracted where bodies are scanned and the retry
    rule picks which attempt's fields count (a single keyed window then
    attaches them; no body is shuffled).  ``extract_first=False`` resolves
    retries on the attempts themselves, then extracts from the deciding
    bodies and joins links to postings; it gives the same rows and moves
    each deciding body through the resolution shuffle.
    """
    if not extract_first:
        from talentflow.operators.details import extract_job_details
        from talentflow.operators.fetch import resolve_fetch_attempts
        from talentflow.operators.links import extract_job_links

        resolved_pages = resolve_fetch_attempts(captures)
        return assemble_jobs(extract_job_links(resolved_pages), extract_job_details(resolved_pages))
    resolved = resolved_payloads(captures)
    link_t = resolved.schema["links"].dataType.elementType
    detail_t = resolved.schema["details"].dataType
    page = F.col("result") == "page"
    # One row per chosen link and one per posting page, keyed by URL, so a
    # single window attaches each posting's fields to the links naming it.
    items = F.when(
        F.col("links").isNotNull(),
        F.transform(
            "links",
            lambda l: F.struct(
                absolutize(l["href"]).alias("key"), l.alias("link"), F.lit(None).cast(detail_t).alias("details")
            ),
        ),
    ).otherwise(
        F.array(F.struct(F.col("url").alias("key"), F.lit(None).cast(link_t).alias("link"), F.col("details").alias("details")))
    )
    exploded = resolved.filter(page & (F.col("links").isNotNull() | F.col("details._page"))).select(
        "run_id", "_page_slug", F.explode(items).alias("it")
    )
    w = Window.partitionBy("run_id", F.col("it.key"))
    attached = exploded.withColumn("_d", F.first("it.details", ignorenulls=True).over(w)).filter(F.col("it.link").isNotNull())
    cands = attached.select(
        "run_id",
        F.col("_page_slug").alias("slug"),
        *[F.col("it.link." + f) for f in ("link_pos", "kind", "href", "text", "near")],
        "_d",
    )
    links = finish_links(cands, keep=("_d",))
    joined = links.select(
        *[c for c in links.columns if c != "_d"],
        *[F.col("_d." + c).alias(c) for c in DETAIL_FIELDS],
        F.col("_d").isNotNull().alias("_has_page"),
    )
    return assemble(joined)


def day_captures(captures: DataFrame, day: str) -> DataFrame:
    """Captures of the runs of one day; the prefix filter reaches the scan."""
    return captures.filter(F.col("run_id").startswith(day.replace("-", "")))


def enrich_with_directory(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Left-join jobs to directory rows on exact slug; several matching rows
    each give a row.  The company id becomes ``company_id``; name, isHiring,
    url and api are dropped.  Spark sizes the join (a directory download is
    one row per company and is broadcast when its statistics allow)."""
    keep = [c for c in companies.columns if c not in DROPPED_COMPANY_COLUMNS and c not in ("id", "slug")]
    right = companies.select(F.col("slug").alias("_c_slug"), F.col("id").alias("company_id"), *keep)
    j = jobs.join(right, jobs.slug == right._c_slug, "left")
    return j.select(*jobs.columns, "company_id", *keep)


def build_job_catalog(captures: DataFrame, companies: DataFrame, day: str, extract_first: bool = True) -> DataFrame:
    """The enriched catalog of day ``day`` (YYYY-MM-DD or YYYYMMDD).

    ``companies`` is the directory download to match against (the latest on
    or before the day; see :func:`talentflow.operators.directory.snapshot_on_or_before`).
    """
    jobs = catalog_jobs(day_captures(captures, day), extract_first)
    return enrich_with_directory(jobs, companies)


def catalog_match_report(catalog: DataFrame) -> DataFrame:
    """Total, matched and unmatched catalog rows (a directory row always has
    a snapshot, so a non-null snapshot marks a match)."""
    return catalog.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("snapshot").alias("matched"),
    ).withColumn("unmatched", F.col("total") - F.col("matched"))


def jobs_per_company(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Catalog rows per slug, companies without postings included."""
    counts = jobs.groupBy("slug").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.count_if(F.col("status") == "ok").alias("n_ok")
    )
    slugs = companies.filter(F.col("slug").isNotNull()).select("slug").distinct()
    return (
        slugs.join(counts, "slug", "full")
        .filter(F.col("slug").isNotNull())
        .select("slug", F.coalesce("n_jobs", F.lit(0)).alias("n_jobs"), F.coalesce("n_ok", F.lit(0)).alias("n_ok"))
    )


def to_export_rows(jobs: DataFrame, keep=("link_pos", "run_id")) -> DataFrame:
    """The 17 text fields of a saved export, in export order, plus link_pos
    and the ``keep`` columns: sentinels for missing ids and failed rows, 'True'/'False'
    for the remote flag, salary bounds as Python writes floats ('90.0'),
    '' for every other null."""
    from talentflow.functions.text import ERROR_APPLY, ERROR_ID, NO_APPLY_LINK, UNKNOWN_ID, capitalize, py_float_text

    st = F.col("status")
    job_id = F.when(st == "error", F.lit(ERROR_ID)).when(st.isin("no_id", "no_page"), F.lit(UNKNOWN_ID)).otherwise(F.col("job_id"))
    apply_url = (
        F.when(st == "error", F.lit(ERROR_APPLY)).when(st.isin("no_id", "no_page"), F.lit(NO_APPLY_LINK)).otherwise(F.col("apply_url"))
    )
    remote = F.when(F.col("is_remote").isNull(), F.lit("")).when(F.col("is_remote"), F.lit("True")).otherwise(F.lit("False"))

    def text(c):
        return F.coalesce(F.col(c), F.lit(""))

    return jobs.select(
        capitalize(F.col("slug")).alias("company"),
        text("job_name").alias("job_name"),
        text("link_url").alias("link_url"),
        F.coalesce(apply_url, F.lit("")).alias("apply_url"),
        F.coalesce(job_id, F.lit("")).alias("job_id"),
        *[text(c).alias(c) for c in ("salaryRange", "equityRange", "minExperience", "minSchoolYear", "visa", "jobType", "location")],
        remote.alias("is_remote"),
        text("hiring_description").alias("hiring_description"),
        text("job_description").alias("job_description"),
        py_float_text(F.col("salary_min")).alias("salary_min"),
        py_float_text(F.col("salary_max")).alias("salary_max"),
        *keep,
    )


def download_for_days(days: DataFrame, directory: DataFrame) -> DataFrame:
    """(day, snapshot): the latest directory download on or before each day.

    Days and download dates are merged into one ordered list and the last
    download seen is carried forward; both lists are one row per date, so
    this small window replaces a range join.
    """
    marks = days.select(F.col("day").alias("_t"), F.lit(None).cast("date").alias("_s"), F.lit(1).alias("_k")).unionByName(
        directory.select(F.col("snapshot").alias("_t"), F.col("snapshot").alias("_s"), F.lit(0).alias("_k")).distinct()
    )
    w = Window.orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding, 0)
    carried = marks.withColumn("snapshot", F.last("_s", ignorenulls=True).over(w))
    return carried.filter(F.col("_k") == 1).select(F.col("_t").alias("day"), "snapshot").distinct()


def company_match_rate_by_day(jobs: DataFrame, days: DataFrame, directory: DataFrame) -> DataFrame:
    """Per capture day: catalog rows, rows whose slug the day's directory
    download lists, and the share that matched (before fan-out).  ``days``
    lists at least the days of ``jobs``, which need only run_id and slug."""
    rows = jobs.groupBy(run_day(F.col("run_id")).alias("day"), "slug").agg(F.count(F.lit(1)).alias("_n"))
    mapping = download_for_days(days, directory)
    listed = directory.filter(F.col("slug").isNotNull()).select("snapshot", "slug", F.lit(True).alias("_listed")).distinct()
    j = rows.join(mapping, "day", "left").join(listed, ["snapshot", "slug"], "left")
    matched = F.coalesce(F.sum(F.when(F.col("_listed"), F.col("_n"))), F.lit(0))
    agg = j.groupBy("day").agg(F.sum("_n").alias("rows"), matched.alias("matched"))
    return agg.withColumn("match_rate", F.col("matched") / F.col("rows"))


HEALTH_FIELDS = ("job_id", *DETAIL_TEXTS)


def extraction_health(resolved: DataFrame) -> DataFrame:
    """Per capture day and field, the share of pages where extraction finds a value.

    ``resolved`` is the result of :func:`resolved_payloads`.  Field 'job_links'
    counts listing pages with at least one link, the others posting pages
    with a non-empty value.  A share below half of the field's previous one
    raises an alert: the site's markup has probably changed.
    """
    posting, listing = F.col("details._page"), F.col("links").isNotNull()
    found = [F.count_if(posting & (F.col(f"details.{c}") != "")).alias(c) for c in HEALTH_FIELDS]
    daily = resolved.filter("result = 'page'").groupBy(run_day(F.col("run_id")).alias("day")).agg(
        F.count_if(posting).alias("_postings"), F.count_if(listing).alias("_listings"), F.count_if(listing & (F.size("links") > 0)).alias("job_links"), *found
    )
    counts = [
        F.struct(F.lit(c).alias("field"), F.col("_listings" if c == "job_links" else "_postings").alias("pages"), F.col(c).alias("filled"))
        for c in ("job_links", *HEALTH_FIELDS)
    ]
    rows = daily.select("day", F.inline(F.array(*counts))).filter("pages > 0").withColumn("share", F.col("filled") / F.col("pages"))
    rows = rows.withColumn("prev_share", F.lag("share").over(Window.partitionBy("field").orderBy("day")))
    return rows.withColumn("alert", F.coalesce(F.col("share") < F.col("prev_share") / 2, F.lit(False)))


def jobs_of_companies(captures: DataFrame, companies: DataFrame) -> DataFrame:
    """The :func:`catalog_jobs` rows of some companies (column ``slug``).

    Only their listing pages, and the posting pages that these link to, are
    parsed.  The links are stored in between, so Spark knows their size when
    it picks the join.
    """
    listings = companies.select(F.concat(F.lit(f"{BOARD_BASE}/companies/"), "slug", F.lit("/jobs")).alias("url")).distinct()
    links = stored(links_of(resolved_payloads(captures.join(listings, "url", "left_semi"))))
    linked = links.select("run_id", F.col("link_url").alias("url")).distinct()
    return assemble_jobs(links, details_of(resolved_payloads(captures.join(linked, ["run_id", "url"], "left_semi"))))
