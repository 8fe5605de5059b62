"""The database load ledger: per-target verdicts and batches to retry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _verdicts(df: DataFrame) -> DataFrame:
    loaded, failed = F.col("loaded"), F.col("failed")
    status = F.when(failed == 0, "ok").when((loaded > 0) & (failed > 0), "partial").otherwise("failed")
    return df.withColumn("status", status).withColumn("passed", F.col("status") != "failed")


def target_sums(rows: DataFrame) -> DataFrame:
    """(load_id, target, loaded, failed) sums of ok and failed batches."""
    return rows.groupBy("load_id", "target").agg(
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("n_rows"))), F.lit(0)).cast("long").alias("loaded"),
        F.coalesce(F.sum(F.when(~F.col("ok"), F.col("n_rows"))), F.lit(0)).cast("long").alias("failed"),
    )


def load_report(ledger: DataFrame) -> DataFrame:
    """Rows loaded and failed per (load, target) with a status and verdict,
    plus one row per load (target null) that passes when any target did.
    Exact repeated ledger rows count once."""
    return report_from_sums(target_sums(ledger.distinct()))


def report_from_sums(sums: DataFrame) -> DataFrame:
    """Verdicts per (load, target) and per load from the target sums."""
    per_target = _verdicts(sums)
    per_load = per_target.groupBy("load_id").agg(
        F.lit(None).cast("string").alias("target"),
        F.sum("loaded").cast("long").alias("loaded"),
        F.sum("failed").cast("long").alias("failed"),
        F.lit(None).cast("string").alias("status"),
        F.bool_or("passed").alias("passed"),
    )
    return per_target.select("load_id", "target", "loaded", "failed", "status", "passed").unionByName(per_load)


def failed_batches_to_retry(ledger: DataFrame) -> DataFrame:
    """Batches with a failed row and no successful one in the same load."""
    rows = ledger.distinct()
    per = rows.groupBy("load_id", "target", "batch_no").agg(
        F.bool_or(~F.col("ok")).alias("_failed"),
        F.bool_or(F.col("ok")).alias("_ok"),
        F.max("n_rows").alias("n_rows"),
        F.max_by("error", F.struct("attempted_at", "error")).alias("last_error"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return per.filter(F.col("_failed") & ~F.col("_ok")).select("load_id", "target", "batch_no", "n_rows", "last_error", "attempts")
