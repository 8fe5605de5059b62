"""Writers for dated snapshots and daily exports.

Every dataset is a folder partitioned by its day (and, for per-company
files, by company).  Spark's dynamic partition overwrite replaces exactly the
partitions a write touches, so rewriting one day or one company never
disturbs the others, and retried tasks never leave duplicates behind.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "encoding": "UTF-8",
}


def _day(day) -> F.Column:
    return F.lit(day) if isinstance(day, str) else day


def _writer(df: DataFrame, mode: str, partitions: list[str]):
    """Rows of a folder are brought together first, or every task would write
    a file to every folder; Spark splits folders that are too large."""
    w = df.hint("rebalance", *partitions).write.mode(mode).partitionBy(*partitions)
    if mode == "overwrite":
        w = w.option("partitionOverwriteMode", "dynamic")
    return w


def replace_days(rows: DataFrame, path: str) -> str:
    """Write a Parquet table kept by ``day``; only the days in ``rows`` are replaced."""
    _writer(rows, "overwrite", ["day"]).parquet(path)
    return path


def write_jobs_csv(rows: DataFrame, root: str, day, append: bool = False) -> str:
    """The day's jobs CSV (header, columns in the given order).  Append adds
    rows to the day; overwrite replaces the day.  ``day`` is a date text or
    a column, so one write can cover several days."""
    path = f"{root}/jobs_csv"
    _writer(rows.withColumn("day", _day(day)), "append" if append else "overwrite", ["day"]).options(**CSV_OPTIONS).csv(path)
    return path


def write_jobs_json(rows: DataFrame, root: str, day, append: bool = False) -> str:
    """The day's jobs as JSON lines; non-ASCII text is written as is and
    null fields are kept."""
    path = f"{root}/jobs_json"
    out = _writer(rows.withColumn("day", _day(day)), "append" if append else "overwrite", ["day"])
    out.option("ignoreNullFields", "false").json(path)
    return path


def write_company_files(
    rows: DataFrame, companies: DataFrame, path: str, keys: Sequence[str] = ("day", "slug"), order: Sequence[str] = (), csv: bool = False
) -> str:
    """Replace the JSON (or CSV) file of every company in ``companies`` by its ``rows``.

    Files lie in folders named by ``keys``, which both tables have; slugs are
    told apart exactly.  A company that has no rows any more gets a file without
    records (one blank line, or the CSV header alone), so nothing old remains;
    companies that are not listed keep theirs.  A file's lines follow
    ``order``, whose columns are not written.  They are put together in one
    row: a company's jobs of a day come from its few listing pages.

    The files are dealt out to a fixed number of tasks.  Making one costs far more
    than its few bytes, by which Spark would leave thousands to a single task.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [c for c in rows.columns if c not in (*keys, *order)]
    fields = F.struct(*names)
    text = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "encoding")}
    line = F.to_csv(fields, text) if csv else F.to_json(fields, {"ignoreNullFields": "false"})
    lines = F.transform(F.sort_array(F.collect_list(F.struct(*order, line.alias("line")))), lambda x: x["line"])
    files = companies.select(*keys).distinct().join(rows.groupBy(*keys).agg(lines.alias("lines")), [*keys], "left")
    head = F.array(F.lit(",".join(names))) if csv else F.array().cast("array<string>")
    whole = F.array_join(F.concat(head, F.coalesce("lines", F.array().cast("array<string>"))), "\n")
    texts = files.select(whole.alias("value"), *keys).repartition(tasks, *keys)
    folder = _mounted_folder(rows.sparkSession, path)
    if folder:
        _write_texts(texts, folder, keys)
    else:
        # Each folder has one row, so nothing need be brought together first.
        texts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).text(path)
    return path


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as an ordinary folder that every worker has mounted; None if it lies in another kind of store."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _write_texts(texts: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Put each row's ``value`` in the one file of its partition folder, from the task that holds the row.

    Spark's writer takes some 15 ms for a file in a mounted folder and moves
    every folder from the driver, which is too slow for a file per company and
    day.  A file is replaced in one step, so a reader sees the old or the new
    one, and a repeated task leaves the same file.
    """
    keys = list(keys)

    def write(rows: Iterator[Row]) -> None:
        for row in rows:
            # Named as Spark names partition folders, so that it reads the values back.
            parts = [re.sub(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda c: f"%{ord(c[0]):02X}", "" if row[k] is None else str(row[k])) for k in keys]
            own = os.path.join(folder, *[f"{k}={v or '__HIVE_DEFAULT_PARTITION__'}" for k, v in zip(keys, parts, strict=True)])
            os.makedirs(own, exist_ok=True)
            unfinished = f"{own}/_{uuid.uuid4().hex}"  # readers pass over names that begin so
            with open(unfinished, "w", encoding="utf-8", newline="") as file:
                file.write(row["value"] + "\n")
            os.replace(unfinished, f"{own}/part-0.txt")

    os.makedirs(folder, exist_ok=True)  # also when there is no company
    texts.foreachPartition(write)


def write_directory_snapshot(companies: DataFrame, root: str, snapshot_col: str = "snapshot") -> tuple[str, str]:
    """A directory download twice: nested JSON, and a flat CSV whose nested
    fields become dotted columns (lists as JSON text).  A rerun of the same
    day replaces that day."""
    json_path, csv_path = f"{root}/directory_json", f"{root}/directory_csv"
    _writer(companies, "overwrite", [snapshot_col]).option("ignoreNullFields", "false").json(json_path)
    _writer(flatten_records(companies), "overwrite", [snapshot_col]).options(**CSV_OPTIONS).csv(csv_path)
    return json_path, csv_path


def flatten_records(df: DataFrame) -> DataFrame:
    """Nested struct fields become ``a.b`` columns; arrays and maps become
    JSON text so that every column fits a CSV cell."""
    from pyspark.sql import types as T

    cols = []

    def walk(prefix, dtype, expr):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f"{prefix}.{f.name}" if prefix else f.name, f.dataType, expr[f.name])
        elif isinstance(dtype, (T.ArrayType, T.MapType)):
            cols.append(F.to_json(expr).alias(prefix))
        else:
            cols.append(expr.alias(prefix))

    for f in df.schema.fields:
        walk(f.name, f.dataType, F.col(f"`{f.name}`"))
    return df.select(*cols)
