"""Full refresh of serving tables with a batch ledger.

A refresh writes every target into a fresh version folder and then records
one manifest naming those folders; readers follow the newest manifest, so
they see either the old tables or the new ones, never a half-written mix.
Rows are counted in consecutive batches of a fixed size (the unit a
database insert would use); the ledger lists each batch and its outcome.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentflow.session import stored

BATCH_SIZE = 100

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def blank_fill(df: DataFrame) -> DataFrame:
    """Every column as text; see :func:`blank_columns`."""
    return df.select(*blank_columns(df))


def blank_columns(df: DataFrame) -> list[Column]:
    """The columns as text with nulls as '' (numbers and flags included);
    dates read YYYY-MM-DD, flags true/false, lists and maps JSON text."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            text = F.to_json(c)
        else:
            text = c.cast("string")
        out.append(F.coalesce(text, F.lit("")).alias(f.name))
    return out


def with_row_index(df: DataFrame) -> DataFrame:
    """Add ``_idx``, a 0-based consecutive row number in the order of ``df``.

    The rows are stored once and numbered by file and position in the file,
    which do not depend on how a later scan is split.  A prefix sum over the
    files' row counts gives each file's first number: no global sort and no
    single task for the rows.
    """
    rows = stored(df)
    rows = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    counts = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return rows.join(firsts, "_file").select(*df.columns, (F.col("_first") + F.col("_at")).alias("_idx"))


def with_batch_numbers(df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch_no``: consecutive batches of ``batch_size`` rows."""
    return with_row_index(df).withColumn("batch_no", F.floor(F.col("_idx") / F.lit(batch_size)).cast("long")).drop("_idx")


def load_in_batches(
    df: DataFrame, insert: Callable[[pd.DataFrame], bool], load_id: str, target: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Send each batch to ``insert`` (a callable run on the executors that
    returns True on success) and return the batch ledger.  A batch whose
    insert raises or returns False counts wholly as failed; the others
    still load."""
    batches = with_batch_numbers(df, batch_size)

    def run(key, pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.drop(columns=["batch_no"])
        try:
            ok, err = bool(insert(rows)), None
        except Exception as exc:
            ok, err = False, f"{type(exc).__name__}: {exc}"
        if not ok and err is None:
            err = "insert returned no rows"
        return pd.DataFrame([(load_id, target, int(key[0]), len(rows), ok, err)], columns=[f.name for f in LEDGER_SCHEMA.fields])

    return batches.groupBy("batch_no").applyInPandas(run, LEDGER_SCHEMA)


def write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.mode("errorifexists").parquet(path)


def _message(error: Exception) -> str:
    """What went wrong first, in a line."""
    cause = getattr(error, "java_exception", None)
    while cause is not None and cause.getCause() is not None:
        cause = cause.getCause()
    text = str(error) if cause is None else cause.getMessage() or cause.getClass().getName()
    return text.splitlines()[0]


def commit_batches(
    rows: DataFrame, path: str, batches: int, write: Callable[[DataFrame, str], None] = write_parquet, patience: int = 100
) -> list[tuple[int, int, str]]:
    """Write batches 0 to ``batches`` - 1 of ``rows`` below ``path``, each whole or not at all.

    Batches are written together, in a folder of their own.  If that fails, the
    group is halved and both halves are tried in new folders, until a batch
    that fails stands alone.  So one bad batch costs a few more writes and the
    others are stored; a broken-off write leaves nothing that counts.  Returns
    (first, last, message) of the batches that failed.  After ``patience``
    failures the target counts as down, and what is left fails untried.
    """
    failed: list[tuple[int, int, str]] = []
    waiting = [(0, batches - 1)] if batches else []
    while waiting:
        first, last = waiting.pop()
        if len(failed) >= patience:
            failed.append((first, last, f"not tried after {patience} failed batches"))
            continue
        try:
            write(rows.filter(F.col("batch_no").between(first, last)), f"{path}/batches={first}-{last}")
        except (PySparkException, Py4JJavaError) as error:
            if first == last:
                failed.append((first, last, _message(error)))
            else:
                middle = (first + last) // 2
                waiting += [(middle + 1, last), (first, middle)]
    return failed


def store_in_batches(
    df: DataFrame,
    path: str,
    load_id: str,
    target: str,
    refusal: Column | None = None,
    batch_size: int = BATCH_SIZE,
    write: Callable[[DataFrame, str], None] = write_parquet,
) -> DataFrame:
    """Write ``df`` to the new table at ``path`` in consecutive batches and return the ledger.

    ``refusal`` is the target's constraint: an error message for rows that it
    does not take, else null.  One such row refuses its whole batch, and so does
    a failed write (see :func:`commit_batches`); the others still load.
    Outcomes are recorded from the table as it was stored: a batch is ok if all
    of its rows can be read back.
    """
    rows = with_batch_numbers(df, batch_size)
    error = refusal if refusal is not None else F.lit(None).cast("string")
    sent = stored(rows.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n_rows"), F.min(error).alias("error")))
    refused = sent.filter("error is not null").select("batch_no")
    failed = commit_batches(rows.join(refused, "batch_no", "left_anti"), path, sent.count(), write)
    found = current_rows(df.sparkSession, path, rows.schema).groupBy("batch_no").agg(F.count(F.lit(1)).alias("_found"))
    found = sent.join(found, "batch_no", "left").withColumn("_found", F.coalesce("_found", F.lit(0)))
    ok = F.col("_found") == F.col("n_rows")
    message = F.col("error")
    for first, last, text in failed:
        message = F.when(F.col("batch_no").between(first, last), F.lit(text)).otherwise(message)
    lost = F.format_string("%d of %d rows stored", "_found", "n_rows")
    return found.select(
        F.lit(load_id).alias("load_id"),
        F.lit(target).alias("target"),
        "batch_no",
        "n_rows",
        ok.alias("ok"),
        F.when(~ok, F.coalesce(message, lost)).alias("error"),
    )


def current_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What is stored at ``path``; nothing if every write failed."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    load_id: str,
    batch_size: int = BATCH_SIZE,
    refusals: Mapping[str, Column] | None = None,
    write: Callable[[DataFrame, str], None] = write_parquet,
) -> DataFrame:
    """Replace every target with its blank-filled rows, loaded in batches.

    The batch ledger and a manifest are written too.  Returns (target,
    n_rows, n_columns, status): status is ``full``, ``partial`` if some
    batches failed, or ``failed`` if all did.  A target of which nothing
    could be loaded keeps its old table.
    """
    version = f"{root}/versions/{load_id}"
    ledger_path = f"{root}/ledger/load={load_id}"
    for target, df in tables.items():
        ledger = store_in_batches(blank_fill(df), f"{version}/{target}", load_id, target, (refusals or {}).get(target), batch_size, write)
        ledger.withColumn("attempted_at", F.current_timestamp()).write.mode("append").parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path)
    loaded = {
        r.target: r
        for r in ledger.groupBy("target")
        .agg(F.sum(F.when(F.col("ok"), F.col("n_rows")).otherwise(0)).alias("n"), F.count_if(~F.col("ok")).alias("failed"))
        .collect()  # one row per target
    }
    reports, current = [], []
    for target, df in tables.items():
        n, failed = (loaded[target].n, loaded[target].failed) if target in loaded else (0, 0)
        reports.append((target, n, len(df.columns), "full" if not failed else "partial" if n else "failed"))
        if n or not failed:
            current.append((load_id, target, f"{version}/{target}"))
    report = spark.createDataFrame(reports, "target string, n_rows bigint, n_columns int, status string")
    report.write.mode("errorifexists").parquet(f"{version}/_report")
    manifest = spark.createDataFrame(current, "load_id string, target string, path string")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root}/manifests/load={load_id}")
    return spark.read.parquet(f"{version}/_report")


def load_ledger(spark: SparkSession, root: str, load_id: str) -> DataFrame:
    """(target, batch_no, n_rows, ok, error) of one load."""
    return spark.read.parquet(f"{root}/ledger/load={load_id}").select("target", "batch_no", "n_rows", "ok", "error")


def stored_table(spark: SparkSession, root: str, target: str, load_id: str | None = None) -> DataFrame | None:
    """The target as a load left it, by default the newest; None if it was never loaded.

    Reading loads nothing, and earlier loads stay readable under their ids.
    """
    try:
        manifests = spark.read.parquet(f"{root}/manifests").filter(F.col("target") == target)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if load_id:
        manifests = manifests.filter(F.col("load_id") == load_id)
    row = manifests.orderBy(F.col("load_id").desc()).select("path").first()
    return spark.read.parquet(row.path).drop("batch_no", "batches") if row else None
