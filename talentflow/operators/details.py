"""Fields of posting pages: id, attributes, location, job type, descriptions.

Every field is a regular expression over the page body, evaluated by Spark
next to the scan; the first match wins, as on the crawler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.text import APPLY_BASE, pystrip

POSTING_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/companies/[^/]+/jobs/[^/]+$"

_Q = "&quot;"
# The five posting attributes, in page order, inside an entity-escaped JSON attribute.
ATTRIBUTES = ("salaryRange", "equityRange", "minExperience", "minSchoolYear", "visa")
_ATTR_BLOCK = "(?d)" + ",".join(f"{_Q}{name}{_Q}:{_Q}(.*?){_Q}" for name in ATTRIBUTES)

# Job id markers, tried in this order: plain, URL-encoded once, encoded twice.
ID_PATTERNS = (r"signup_job_id=(\d+)", r"signup_job_id%3D(\d+)", r"signup_job_id%253D(\d+)")


def _first_group(html, pattern: str, group: int = 1):
    return F.nullif(F.regexp_extract(html, pattern, group), F.lit(""))


def _labelled(html, label: str):
    raw = F.regexp_extract(html, rf"(?d)<div><strong>{label}</strong></div><span>(.*?)</span>", 1)
    return pystrip(raw)


DETAIL_FIELDS = (
    "job_id",
    "apply_url",
    *ATTRIBUTES,
    "location",
    "jobType",
    "hiring_description",
    "job_description",
    "status",
)


def detail_fields(html: F.Column, apply_base: str = APPLY_BASE) -> F.Column:
    """struct of every posting field of one page body.

    The attribute block is cut out once (guarded by a cheap ``contains``)
    and the five values are read from that short match, so the lazy pattern
    scans each page at most once.
    """
    job_id = F.coalesce(*[_first_group(html, "(?U)" + p) for p in ID_PATTERNS])
    block = F.when(html.contains(f"{_Q}salaryRange{_Q}:{_Q}"), F.regexp_extract(html, _ATTR_BLOCK, 0)).otherwise(F.lit(""))
    meta = F.regexp_extract(html, r'<meta[^>]*content="([^"]*)"[^>]*name="description"[^>]*>', 1)
    prefix = "Job Description"
    description = F.when(meta.startswith(prefix), pystrip(F.substring(meta, len(prefix) + 1, 1 << 30))).otherwise(F.lit(""))
    return F.struct(
        job_id.alias("job_id"),
        F.when(job_id.isNotNull(), F.concat(F.lit(apply_base), job_id)).alias("apply_url"),
        *[F.regexp_extract(block, _ATTR_BLOCK, i + 1).alias(name) for i, name in enumerate(ATTRIBUTES)],
        _labelled(html, "Location").alias("location"),
        _labelled(html, "Job Type").alias("jobType"),
        F.regexp_extract(html, rf"(?d)hiring_description{_Q}:{_Q}(.*?){_Q}", 1).alias("hiring_description"),
        description.alias("job_description"),
        F.when(job_id.isNotNull(), "ok").otherwise("no_id").alias("status"),
    )


def is_posting(url: F.Column, posting_path: str = POSTING_PATH) -> F.Column:
    return F.coalesce(url.rlike(posting_path), F.lit(False))


def extract_job_details(resolved: DataFrame, apply_base: str = APPLY_BASE, posting_path: str = POSTING_PATH) -> DataFrame:
    """One row per resolved posting page with a body."""
    pages = resolved.filter((F.col("result") == "page") & is_posting(F.col("url"), posting_path))
    d = pages.select("run_id", "url", detail_fields(F.col("html"), apply_base).alias("d"))
    return d.select("run_id", "url", *[F.col("d." + c).alias(c) for c in DETAIL_FIELDS])
