"""Tables kept up to date by writing only the rows that differ.

Each sync appends changes: a row's text and how many copies of it came (+) or
went (-).  A table's state on any day is the sum of the changes up to it, so
every earlier state stays readable.  A sync counts only once its manifest is
written, which is one small file: readers see all of it or nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHANGES = "sync string, day date, target string, row string, copies bigint"
REPORT = "day date, target string, n_rows bigint, kept bigint, inserted bigint, deleted bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes of all finished syncs."""
    done = [r.sync for r in _read(spark, f"{root}/synced", "sync string").select("sync").distinct().collect()]  # one per sync
    return _read(spark, f"{root}/changes", CHANGES).filter(F.col("sync").isin(done))


def state(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """(target, row, copies) held after ``day``, or now."""
    known = changes(spark, root)
    known = known.filter(F.col("day") <= F.lit(day)) if day else known
    return known.groupBy("target", "row").agg(F.sum("copies").alias("copies")).filter("copies > 0")


def synced_table(spark: SparkSession, root: str, target: str, columns: Sequence[str], day: dt.date | None = None) -> DataFrame:
    """The text ``columns`` of a target as held after ``day``, or now; repeated rows as often as they were given."""
    rows = state(spark, root, day).filter(F.col("target") == target)
    rows = rows.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row"))
    return rows.select(F.from_json("row", ", ".join(f"`{c}` string" for c in columns)).alias("r")).select("r.*")


def sync_days(spark: SparkSession, root: str, rows: DataFrame, days: Sequence[dt.date], targets: Sequence[str]) -> DataFrame:
    """Bring the targets to what ``rows`` (day, target, row) hold on each of ``days``, one after the other.

    All days are compared in one pass: a row's copies are set against those of
    the day before, the first day's against the present state.  Returns (day,
    target, n_rows, kept, inserted, deleted), repeats counted singly.  ``days``
    are later than all synced before.
    """
    order = {day: i for i, day in enumerate(sorted(days), 1)}
    calendar = spark.createDataFrame([(d, i) for d, i in order.items()], "day date, at int")
    counts = rows.groupBy("day", "target", "row").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(calendar), "day").drop("day")
    held = counts.unionByName(state(spark, root).select("target", "row", F.col("copies").alias("n"), F.lit(0).alias("at")))
    same = Window.partitionBy("target", "row").orderBy("at")
    before = F.when(F.lag("at").over(same) == F.col("at") - 1, F.lag("n").over(same)).otherwise(0)
    gone = F.coalesce(F.lead("at").over(same) != F.col("at") + 1, F.lit(True)) & (F.col("at") < len(order))
    seen = held.select("target", "row", "at", "n", before.alias("before"), gone.alias("gone"))
    moves = seen.filter("at > 0").drop("gone").unionByName(seen.filter("gone").select("target", "row", (F.col("at") + 1).alias("at"), F.lit(0).cast("bigint").alias("n"), F.col("n").alias("before")))
    moves = moves.join(F.broadcast(calendar), "at").drop("at")

    sync = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    changed = moves.filter("n != before").select("day", "target", "row", (F.col("n") - F.col("before")).alias("copies"))
    changed.write.parquet(f"{root}/changes/sync={sync}")
    totals = moves.groupBy("day", "target").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.least("n", "before")).alias("kept"),
        F.sum(F.greatest(F.col("n") - F.col("before"), F.lit(0))).alias("inserted"),
        F.sum(F.greatest(F.col("before") - F.col("n"), F.lit(0))).alias("deleted"),
    )
    every = spark.createDataFrame([(d, t) for d in order for t in targets], "day date, target string")
    every.join(totals, ["day", "target"], "left").fillna(0).write.parquet(f"{root}/reports/sync={sync}")
    _finish(spark, root, sync)
    return spark.read.schema(REPORT).parquet(f"{root}/reports/sync={sync}")


def _finish(spark: SparkSession, root: str, sync: str) -> None:
    spark.createDataFrame([(sync,)], "sync string").coalesce(1).write.mode("append").parquet(f"{root}/synced")


def put_back(spark: SparkSession, root: str, day: dt.date) -> None:
    """Make the state after an earlier ``day`` the present one, without its sources."""
    last = changes(spark, root).agg(F.max("day")).first()[0]
    wanted, now = state(spark, root, day), state(spark, root).withColumn("copies", -F.col("copies"))
    moves = wanted.unionByName(now).groupBy("target", "row").agg(F.sum("copies").alias("copies")).filter("copies != 0")
    sync = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    # Dated after the last day, whose own state stays readable too.
    moves.select(F.lit(last + dt.timedelta(days=1)).alias("day"), "target", "row", "copies").write.parquet(f"{root}/changes/sync={sync}")
    _finish(spark, root, sync)


def reports(spark: SparkSession, root: str) -> DataFrame:
    """The reports of all finished syncs."""
    done = [r.sync for r in _read(spark, f"{root}/synced", "sync string").distinct().collect()]
    return _read(spark, f"{root}/reports", f"{REPORT}, sync string").filter(F.col("sync").isin(done)).drop("sync")
