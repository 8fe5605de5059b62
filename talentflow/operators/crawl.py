"""Crawl runs: outcomes, progress, durations, log digests and resumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.running import with_running
from talentflow.functions.text import pystrip
from talentflow.functions.topn import top_n_per_group
from talentflow.session import stored

FAILED_OUTCOMES = ("failed", "timeout", "error")
PROGRESS_MARKERS = r"找到|保存|完成"  # stdout words for "found", "saved", "done"
ERROR_MARKERS = r"(?i)error|exception|错误"  # "错误" is "error"
DIGEST_LIMIT = 150


def half_even_rate(part: F.Column, whole: F.Column) -> F.Column:
    """100 * part / whole rounded half to even to one decimal, computed on
    integers so that 6.25 gives 6.2 exactly; null when whole is 0."""
    num = part.cast("long") * 1000
    q = F.floor(num / whole).cast("long")
    r = num - q * whole
    up = (2 * r > whole) | ((2 * r == whole) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(whole > 0, ((q + F.when(up, 1).otherwise(0)) / F.lit(10.0)))


def crawl_summary(outcomes: DataFrame) -> DataFrame:
    """Per run: companies processed, succeeded, failed and success rate."""
    o = F.col("outcome")
    agg = outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(o == "success").alias("succeeded"),
        F.count_if(o.isin(*FAILED_OUTCOMES)).alias("failed"),
    )
    return agg.withColumn("success_rate", half_even_rate(F.col("succeeded"), F.col("processed")))


def running_progress(outcomes: DataFrame) -> DataFrame:
    """Position and cumulative successes and failures within each run,
    ordered by start time (rows stored late fall into place)."""
    rows = outcomes.select("run_id", "ordinal", "slug", "outcome", "started_at")
    ok = (F.col("outcome") == "success").cast("long")
    counts = {"position": F.lit(1).cast("long"), "done_ok": ok, "done_failed": 1 - ok}
    return with_running(rows, ["run_id"], ["started_at", "ordinal", "slug", "outcome"], counts)


def crawl_durations(outcomes: DataFrame) -> DataFrame:
    """Per company: runs, finished runs, timeouts, median and max duration."""
    dur = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    rows = outcomes.withColumn("_d", dur)
    return rows.groupBy("slug").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("_d").alias("finished"),
        F.count_if(F.col("outcome") == "timeout").alias("timeouts"),
        F.median("_d").alias("median_s"),
        F.max("_d").alias("max_s"),
    )


TIME_LIMIT_S = 300.0  # a company's crawl is stopped after this time
PLANNED_S = 15.0  # planning figure for companies never crawled
PLAN_BLOCKS = 1024


def expected_times(companies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(slug, expected_s): how long each company's crawl should take.

    That is its median; the time limit if none of its crawls finished, and the
    planning figure if it was never crawled.
    """
    slugs = companies.filter(F.col("slug").isNotNull()).select("slug").distinct()
    expected = F.when(F.col("runs").isNull(), PLANNED_S).otherwise(F.coalesce("median_s", F.lit(TIME_LIMIT_S)))
    return slugs.join(crawl_durations(outcomes), "slug", "left").select("slug", expected.alias("expected_s"))


def plan_crawl_workers(companies: DataFrame, outcomes: DataFrame, workers: int = 8) -> DataFrame:
    """Split companies among ``workers`` so that all take about equally long.

    The companies are laid end to end by expected time and cut into equal
    stretches; a company belongs to the stretch it starts in.  So no worker exceeds its
    equal share by more than one company.  Start times are sums within hashed
    blocks plus the blocks before: no task orders the whole list.
    """
    times = expected_times(companies, outcomes)
    times = stored(times.withColumn("_block", F.pmod(F.xxhash64("slug"), F.lit(PLAN_BLOCKS))))
    earlier = (Window.unboundedPreceding, -1)
    blocks = times.groupBy("_block").agg(F.sum("expected_s").alias("_s"))
    blocks = blocks.select(
        "_block",
        F.coalesce(F.sum("_s").over(Window.orderBy("_block").rowsBetween(*earlier)), F.lit(0.0)).alias("_before"),
        F.sum("_s").over(Window.partitionBy()).alias("_total"),
    )
    inside = F.coalesce(F.sum("expected_s").over(Window.partitionBy("_block").orderBy("slug").rowsBetween(*earlier)), F.lit(0.0))
    placed = times.withColumn("_inside", inside).join(blocks, "_block")
    stretch = F.floor((F.col("_before") + F.col("_inside")) * workers / F.nullif("_total", F.lit(0.0)))
    worker = F.least(F.coalesce(stretch, F.lit(0)), F.lit(workers - 1)).cast("int")
    return placed.select("slug", worker.alias("worker"), "expected_s")


def choose_companies_to_crawl(companies: DataFrame, outcomes: DataFrame, new_per_day: DataFrame, budget_s: float | None = None) -> DataFrame:
    """(slug, expected_s, expected_new, crawl): which companies to crawl in ``budget_s`` seconds, by default half of what all take.

    ``new_per_day`` is (slug, expected_new); a crawled company without a row
    shows no new postings, and one never crawled counts as the mean of the
    crawled ones.  Companies are taken by new postings per second until the
    next would exceed the budget, so no choice finds more than these and one
    further company would.
    """
    crawled = outcomes.select("slug").distinct().withColumn("_crawled", F.lit(True))
    rates = expected_times(companies, outcomes).join(crawled, "slug", "left").join(new_per_day, "slug", "left")
    own = F.when(F.col("_crawled"), F.coalesce("expected_new", F.lit(0.0)))
    rates = stored(rates.select("slug", F.col("expected_s").cast("double").alias("expected_s"), own.alias("_own")))
    mean, total = rates.agg(F.avg("_own"), F.sum("expected_s")).first()
    budget_s = (total or 0.0) / 2 if budget_s is None else budget_s
    rated = rates.select("slug", "expected_s", F.coalesce("_own", F.lit(mean or 0.0)).alias("expected_new"))
    price = F.when(F.col("expected_new") > 0, F.col("expected_s") / F.col("expected_new")).otherwise(F.lit(float("inf")))
    laid = with_running(rated.withColumn("_price", price), [], ["_price", "slug"], {"_spent": F.col("expected_s")})
    return laid.select("slug", "expected_s", "expected_new", (F.col("_spent") <= budget_s).alias("crawl"))


def outcome_per_run(outcomes: DataFrame) -> DataFrame:
    """(run_id, slug, outcome) decided by the latest start (ties: greatest
    outcome text)."""
    return outcomes.groupBy("run_id", "slug").agg(
        F.max_by("outcome", F.struct("started_at", "outcome")).alias("outcome")
    )


def run_outcome_changes(outcomes: DataFrame) -> DataFrame:
    """Companies whose outcome differs from their previous run's."""
    per = outcome_per_run(outcomes)
    w = Window.partitionBy("slug").orderBy("run_id")
    return (
        per.withColumn("prev_run_id", F.lag("run_id").over(w))
        .withColumn("prev_outcome", F.lag("outcome").over(w))
        .filter(F.col("prev_run_id").isNotNull() & ~F.col("outcome").eqNullSafe(F.col("prev_outcome")))
        .select("slug", "run_id", "prev_run_id", "prev_outcome", "outcome")
    )


def deciding_outcomes(outcomes: DataFrame) -> DataFrame:
    """(run_id, slug, started_at, outcome): the outcome row that decides, per run and company."""
    best = outcomes.groupBy("run_id", "slug").agg(F.max(F.struct("started_at", "outcome")).alias("r"))
    return best.select("run_id", "slug", "r.*")


def digest_lines(logs: DataFrame) -> DataFrame:
    """The log lines that digests can use: per run and company, the last two
    progress lines of stdout and the first two error lines of stderr.

    A two-round top-n finds them, so no task sorts all lines of a company."""
    lines = logs.select("run_id", "slug", "stream", "line_no", "line").distinct()
    progress = lines.filter((F.col("stream") == "stdout") & F.col("line").rlike(PROGRESS_MARKERS))
    errors = lines.filter((F.col("stream") == "stderr") & F.col("line").rlike(ERROR_MARKERS))
    spread = F.xxhash64("line_no", "line")
    last2 = top_n_per_group(progress, ["run_id", "slug"], [F.col("line_no").desc(), F.col("line").desc()], 2, spread)
    first2 = top_n_per_group(errors, ["run_id", "slug"], [F.col("line_no").asc(), F.col("line").asc()], 2, spread)
    return last2.unionByName(first2).drop("_k")


def digest_run_logs(outcomes: DataFrame, logs: DataFrame) -> DataFrame:
    """Short digest per (run, company): on success the last two progress
    lines of stdout, otherwise the first two error lines of stderr cut to
    150 characters, joined with '; '."""
    line = F.struct("line_no", "line")

    def joined(stream: str):
        own = F.sort_array(F.collect_list(F.when(F.col("stream") == stream, line)))
        return F.array_join(F.transform(own, lambda s: s["line"]), "; ").alias(f"_{stream}")

    texts = digest_lines(logs).groupBy("run_id", "slug").agg(joined("stdout"), joined("stderr"))
    j = outcome_per_run(outcomes).join(texts, ["run_id", "slug"], "left")
    digest = F.when(F.col("outcome") == "success", F.coalesce("_stdout", F.lit(""))).otherwise(
        F.substring(F.coalesce("_stderr", F.lit("")), 1, DIGEST_LIMIT)
    )
    return j.select("run_id", "slug", "outcome", digest.alias("digest"))


def top_error_messages(logs: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent error kinds (text before the first ':') of
    stderr lines that open a message (no leading space, no 'Traceback')."""
    rows = logs.filter(
        (F.col("stream") == "stderr") & ~F.col("line").rlike(r"(?U)^[\s\x1c-\x1f]") & ~F.col("line").startswith("Traceback")
    )
    kind = pystrip(F.regexp_extract(F.col("line"), r"(?s)^([^:]*)", 1))
    counts = rows.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("kind").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "kind", "n")


def pending_companies(companies: DataFrame, outcomes: DataFrame, run_id: str) -> DataFrame:
    """Work-list slugs without a successful outcome in run ``run_id``."""
    wl = companies.filter(F.col("slug").isNotNull()).groupBy("slug").agg(F.min("ordinal").alias("min_ordinal"))
    run = outcomes.filter(F.col("run_id") == F.lit(run_id))
    per = run.groupBy("slug").agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or(F.col("outcome") == "success").alias("_ok")
    )
    j = wl.join(per, "slug", "left")
    return j.filter(~F.coalesce("_ok", F.lit(False))).select("slug", "min_ordinal", F.coalesce("attempts", F.lit(0)).alias("attempts"))




def run_stretches(starts: DataFrame, silence_s: int = 600) -> DataFrame:
    """(run_id, began, last_start, companies, silent_s): the stretches in which each run was at work.

    ``starts`` (run_id, slug, started_at) are the companies it began; more than
    ``silence_s`` seconds without one end a stretch.  ``silent_s`` is the time
    to the run's next stretch, null for its last.
    """
    work = F.session_window("started_at", f"{silence_s} seconds")
    found = starts.distinct().groupBy("run_id", work).agg(
        F.min("started_at").alias("began"), F.max("started_at").alias("last_start"), F.count_distinct("slug").alias("companies")
    )
    later = F.lead("began").over(Window.partitionBy("run_id").orderBy("began"))
    silent = (F.unix_micros(later) - F.unix_micros("last_start")) / F.lit(1e6)
    return found.select("run_id", "began", "last_start", "companies", silent.alias("silent_s"))
