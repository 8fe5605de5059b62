"""Fetch attempts: the crawler's retry rule, retry statistics and lateness.

A crawler fetches a page up to three times: a timeout or an HTTP 504 lets the
next attempt count, anything else is final.  ``captures`` keeps every attempt,
so these operators replay that rule over the table instead of over the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_ATTEMPTS = 3
LATE_AFTER_S = 3600


def _retryable() -> F.Column:
    retry = (F.col("outcome") == "timeout") | ((F.col("outcome") == "http_error") & (F.col("status") == 504))
    return F.coalesce(retry, F.lit(False))


def resolve_attempts(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The retry rule over attempt rows, carrying the ``keep`` columns of the
    attempt that decided each (run_id, url).

    ``rows`` need capture_id, run_id, url, slug, attempt, fetched_at,
    outcome, status and ``has_body``.  Attempts are ordered by (fetched_at,
    capture_id); every attempt numbered 1 starts a new sequence (a restarted
    crawl) and only the last one counts.  Walking attempts 1..3 in order,
    ``ok`` ends the walk, a timeout or 504 moves on, anything else ends it.
    ``result`` is 'page' (ok, non-empty body), 'empty' (ok, empty body) or
    'failed'.  A last sequence without any attempt 1..3 has failed after 0
    attempts, with null slug, status and time.

    The only shuffle is on (run_id, url) and every window shares it; the
    attempts of one URL are a handful, so no group grows with the data.
    """
    key = ["run_id", "url"]
    order = Window.partitionBy(*key).orderBy("fetched_at", "capture_id")
    whole = Window.partitionBy(*key)
    cols = ["capture_id", "run_id", "url", "slug", "attempt", "fetched_at", "outcome", "status", "has_body", *keep]
    seq = rows.select(*cols).withColumn(
        "_seq", F.sum(F.when(F.col("attempt") == 1, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    last = seq.withColumn("_last", F.max("_seq").over(whole)).filter(F.col("_seq") == F.col("_last"))
    # Counted attempts come first, so position 1 exists for every page.
    counted = F.coalesce(F.col("attempt").between(1, MAX_ATTEMPTS), F.lit(False))
    walking = Window.partitionBy(*key).orderBy(F.col("_counted").desc(), "fetched_at", "capture_id")
    walk = (
        last.withColumn("_counted", counted)
        .withColumn("_pos", F.row_number().over(walking))
        .withColumn("_stop", F.min(F.when(F.col("_counted") & ~_retryable(), F.col("_pos"))).over(whole))
        .withColumn("_n", F.count_if("_counted").over(whole))
        .withColumn("_walked", F.coalesce("_stop", "_n"))
        .filter(F.col("_pos") == F.greatest("_walked", F.lit(1)))
    )
    ok = F.col("_counted") & (F.col("outcome") == "ok")
    result = F.when(ok & F.col("has_body"), "page").when(ok, "empty").otherwise("failed")
    return walk.select(
        "run_id",
        "url",
        F.when(F.col("_counted"), F.col("slug")).alias("slug"),
        result.alias("result"),
        F.col("_walked").cast("int").alias("attempts"),
        F.when(F.col("_counted"), F.col("status")).alias("final_status"),
        F.when(F.col("_counted"), F.col("fetched_at")).alias("fetched_at"),
        *keep,
    )


def has_body(html: F.Column) -> F.Column:
    return F.coalesce(F.length(html) > 0, F.lit(False))


def resolve_fetch_attempts(captures: DataFrame) -> DataFrame:
    """One result per (run_id, url), with the deciding body for 'page'.
    Error pages lose their bodies before the shuffle."""
    rows = captures.withColumn("html", F.when(F.col("outcome") == "ok", F.col("html"))).withColumn("has_body", has_body(F.col("html")))
    resolved = resolve_attempts(rows, keep=("html",))
    return resolved.withColumn("html", F.when(F.col("result") == "page", F.col("html")))


def page_kind(url: F.Column) -> F.Column:
    """'listing' for a company's jobs page, else 'posting'."""
    return F.when(url.endswith("/jobs"), "listing").otherwise("posting")


def fetch_retry_stats(resolved: DataFrame) -> DataFrame:
    """Per run and page kind: how fetches ended and how many needed retries."""
    r = F.col("result")
    retried = F.col("attempts") > 1
    return (
        resolved.withColumn("kind", page_kind(F.col("url")))
        .groupBy("run_id", "kind")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if(r == "page").alias("pages"),
            F.count_if(r == "empty").alias("empties"),
            F.count_if(r == "failed").alias("failures"),
            F.count_if(retried).alias("retried"),
            F.count_if(retried & (r == "page")).alias("recovered"),
        )
    )


def recrawl_list(resolved: DataFrame) -> DataFrame:
    """URLs whose latest resolved fetch gave no usable page.

    The latest row per url is taken with ``max_by`` on (fetched_at, run_id),
    an aggregate that combines map-side, so a hot url costs no single task.
    """
    latest = resolved.groupBy("url").agg(
        F.max_by(
            F.struct("slug", "run_id", "result", "final_status", "fetched_at"),
            F.struct("fetched_at", "run_id"),
        ).alias("r")
    )
    return latest.select("url", "r.slug", "r.run_id", "r.result", "r.final_status", "r.fetched_at").filter(
        F.col("result") != "page"
    )


def capture_quality_by_run(captures: DataFrame) -> DataFrame:
    """Per run: attempts by outcome, empty ok bodies and body sizes."""
    o = F.col("outcome")
    return captures.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(o == "ok").alias("ok"),
        F.count_if(o == "timeout").alias("timeouts"),
        F.count_if(o == "http_error").alias("http_errors"),
        F.count_if(o == "error").alias("errors"),
        F.count_if((o == "ok") & F.coalesce(F.length("html") == 0, F.lit(True))).alias("empty_ok"),
        F.coalesce(F.sum(F.octet_length("html")), F.lit(0)).cast("long").alias("html_bytes"),
        F.max(F.length("html")).cast("int").alias("max_html_chars"),
    )


def late_captures(captures: DataFrame, block_width: int = 1 << 16, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Captures stored well after later fetches.

    ``high`` is the greatest fetched_at among rows with a smaller capture_id,
    a running maximum in storage order.  It is computed without a global
    sort: capture ids are cut into fixed-width blocks, each block's maximum
    is taken by aggregation, a prefix maximum runs over the (small) block
    table, and a window inside each block (at most ``block_width`` rows, ids
    being unique) supplies the rest.
    """
    rows = captures.select("capture_id", "run_id", "url", "fetched_at").withColumn(
        "_block", F.floor(F.col("capture_id") / F.lit(block_width)).cast("long")
    )
    blocks = rows.groupBy("_block").agg(F.max("fetched_at").alias("_bmax"))
    before = blocks.withColumn(
        "_prev_max",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_block", "_prev_max")
    inside = rows.withColumn(
        "_in_max",
        F.max("fetched_at").over(
            Window.partitionBy("_block").orderBy("capture_id").rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    joined = inside.join(before, "_block", "left")
    high = F.greatest("_in_max", "_prev_max")
    gap_us = F.unix_micros(high) - F.unix_micros(F.col("fetched_at"))
    return (
        joined.withColumn("_gap", gap_us)
        .filter(F.col("_gap") > F.lit(late_after_s * 1_000_000))
        .select(
            "capture_id",
            "run_id",
            "url",
            "fetched_at",
            F.floor(F.col("_gap") / F.lit(1_000_000)).cast("long").alias("lateness_s"),
        )
    )
