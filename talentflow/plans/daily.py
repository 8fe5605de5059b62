"""The whole daily update as one job with one verdict."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from talentflow.operators import catalog as cat
from talentflow.operators.directory import snapshot_on_or_before
from talentflow.plans.pages import latest_capture_day, publish
from talentflow.session import output_root
from talentflow.sources.tables import table

log = logging.getLogger(__name__)


def run_daily_update(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """Publish the directory, the jobs and the merged catalog of one day
    (default: the newest capture day) and report each step.

    Every step writes a new snapshot, so earlier ones still read.  A failed
    step is logged and the later ones are tried all the same.  Returns
    (position, step, n_rows, passed); a step passes if it wrote any rows, and
    'all' passes if every step did.
    """
    captures = table(spark, base_dir, "captures")
    day = day or latest_capture_day(captures)
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    root = f"{output_root(spark)}/daily"

    def companies() -> DataFrame:
        return snapshot_on_or_before(table(spark, base_dir, "directory"), day)

    def jobs() -> DataFrame:
        return cat.catalog_jobs(cat.day_captures(captures, day))

    saved: dict[str, DataFrame] = {}

    def merged() -> DataFrame:
        return cat.enrich_with_directory(saved["jobs"] if "jobs" in saved else jobs(), companies())

    steps: dict[str, Callable[[], DataFrame]] = {"directory": companies, "jobs": jobs, "merge": merged}
    counts = dict.fromkeys(steps, 0)
    for step, rows in steps.items():
        try:
            written = publish(rows(), f"{root}/{step}", day, run)
            counts[step] = written.count()
            saved[step] = written
        except (PySparkException, Py4JJavaError):
            log.exception("step %s of %s failed", step, day)
    report = [(i, step, n, n > 0) for i, (step, n) in enumerate(counts.items(), 1)]
    report.append((len(report) + 1, "all", counts["merge"], all(counts.values())))
    return spark.createDataFrame(report, "position int, step string, n_rows bigint, passed boolean")
