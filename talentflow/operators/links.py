"""Posting links on listing pages.

A listing page either shows job cards (``div.job`` with an ``h4.job-title``
heading and a link) or plain anchors.  Cards win whenever a page has at least
one usable card; otherwise every anchor pointing at one of this company's
postings counts, with its title taken from the anchor text, a nearby heading
or the URL itself.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions import html_links
from talentflow.functions.html_links import LINK_STRUCT, page_links_series
from talentflow.functions.text import BOARD_BASE, UNNAMED_TITLE, absolutize, capitalize, pystrip, title_words

# The page walker travels to the executors by value, so they need not have
# this package installed.
cloudpickle.register_pickle_by_value(html_links)

LISTING_URL = r"^https://board\.example/companies/([^/]+)/jobs$"


def listing_pages(resolved: DataFrame, listing_pattern: str = LISTING_URL) -> DataFrame:
    """Resolved listing pages with a body: (run_id, url, slug, html)."""
    return resolved.filter((F.col("result") == "page") & F.col("url").rlike(listing_pattern)).select(
        "run_id", "url", F.regexp_extract("url", listing_pattern, 1).alias("slug"), "html"
    )


def finish_links(cands: DataFrame, base: str = BOARD_BASE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Chosen link rows (run_id, slug, link_pos, kind, href, text, near) to
    catalog links: titles resolved, and stripped unless built from the URL;
    URLs absolute; company named from the slug."""
    from_url = F.regexp_extract("href", r"(?d)/jobs/[^-]+-(.+)$", 1)
    url_title = F.when(from_url != "", title_words(F.regexp_replace(from_url, "-", " ")))
    card_title = pystrip(F.col("text"))
    anchor_title = F.coalesce(
        F.nullif(pystrip(F.col("text")), F.lit("")),
        F.nullif(pystrip(F.col("near")), F.lit("")),
        url_title,
        F.lit(UNNAMED_TITLE),
    )
    return cands.select(
        "run_id",
        "slug",
        "link_pos",
        capitalize(F.col("slug")).alias("company"),
        F.when(F.col("kind") == "card", card_title).otherwise(anchor_title).alias("job_name"),
        absolutize(F.col("href"), base).alias("link_url"),
        *keep,
    )


def page_links(slug: F.Column, html: F.Column) -> F.Column:
    """The chosen links of a listing page as array<struct<link_pos, kind,
    href, text, near>>; null where ``html`` is null.  Arrow-batched: only
    non-null bodies carry any bytes to Python."""
    return F.pandas_udf(page_links_series, LINK_STRUCT)(slug, html)


def extract_job_links(resolved: DataFrame, base: str = BOARD_BASE, listing_pattern: str = LISTING_URL) -> DataFrame:
    """Posting links of every resolved listing page.

    Each page's markup is walked on the executors where it is read; titles,
    absolute URLs and company names are then Spark expressions.  Nothing is
    shuffled: pages are independent.
    """
    pages = listing_pages(resolved, listing_pattern)
    cands = pages.select("run_id", "slug", F.inline(page_links(F.col("slug"), F.col("html"))))
    return finish_links(cands, base)


def is_listing(url: F.Column, listing_pattern: str = LISTING_URL) -> F.Column:
    return F.coalesce(url.rlike(listing_pattern), F.lit(False))


def duplicate_job_links(links: DataFrame) -> DataFrame:
    """Links listed more than once on the same listing page."""
    return (
        links.groupBy("run_id", "slug", "link_url")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("link_pos").alias("first_pos"))
        .filter(F.col("copies") >= 2)
    )
