"""Joining saved jobs to the directory by company name, and its reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentflow.operators.catalog import DROPPED_COMPANY_COLUMNS

MATCHED = "_matched"


class MissingJoinKey(ValueError):
    """A join key column is absent, so the merge must not run."""


def merge_jobs_with_companies(
    jobs: DataFrame, companies: DataFrame, left_key: str = "company", right_key: str = "name"
) -> DataFrame:
    """Left-join jobs to directory rows on ``jobs[left_key] == companies[right_key]``.

    The comparison is exact and case-sensitive; nulls never match; several
    matching companies each give a row.  The company ``id`` becomes
    ``company_id``, its ``snapshot`` ``dir_snapshot``; name, isHiring, url and
    api are dropped.  A column on both sides takes the company's value unless
    it is null.  ``_matched`` marks rows that found a company.  Column names
    are matched exactly (Spark itself resolves them without case).
    """
    if left_key not in jobs.columns:
        raise MissingJoinKey(f"jobs lack the join column {left_key!r}")
    if right_key not in companies.columns:
        raise MissingJoinKey(f"companies lack the join column {right_key!r}")
    renamed = {"id": "company_id", "snapshot": "dir_snapshot"}
    right_cols = [c for c in companies.columns if c not in DROPPED_COMPANY_COLUMNS or c == right_key]
    right = companies.select(
        F.col(right_key).alias("_rkey"),
        *[F.col(c).alias("_r_" + renamed.get(c, c)) for c in right_cols if c not in DROPPED_COMPANY_COLUMNS],
        F.lit(True).alias(MATCHED),
    )
    j = jobs.join(right, jobs[left_key] == right["_rkey"], "left")
    company_out = [renamed.get(c, c) for c in right_cols if c not in DROPPED_COMPANY_COLUMNS]
    shared = set(jobs.columns) & set(company_out)
    out = [F.coalesce(F.col("_r_" + c), F.col(c)).alias(c) if c in shared else F.col(c) for c in jobs.columns]
    out += [F.col("_r_" + c).alias(c) for c in company_out if c not in shared]
    out.append(F.coalesce(F.col(MATCHED), F.lit(False)).alias(MATCHED))
    return j.select(*out)


def match_report(merged: DataFrame) -> DataFrame:
    """Total, matched and unmatched rows of a merge, after fan-out."""
    return merged.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col(MATCHED)).alias("matched")
    ).select("total", "matched", (F.col("total") - F.col("matched")).alias("unmatched"))


def added_fields(merged: DataFrame, jobs: DataFrame) -> list[str]:
    """Columns the merge added to the jobs, in table order."""
    return [c for c in merged.columns if c not in jobs.columns and c != MATCHED]


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("added", T.ArrayType(T.StringType())),
    ]
)


def profile_tables(spark, tables: Mapping[str, DataFrame | None], added: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Per table: readable, row count, field count, field names and (where
    given) the fields a merge added.  A table given as None is unreadable.
    Counts run on the executors; only the schemas are known up front."""
    added = added or {}
    parts = []
    for name, df in tables.items():
        add = F.lit(list(added[name])) if name in added else F.lit(None).cast("array<string>")
        if df is None:
            parts.append(
                spark.createDataFrame([(name, False, None, None, None, None)], PROFILE_SCHEMA)
            )
            continue
        fields = [c for c in df.columns if c != MATCHED]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.lit(True).alias("readable"),
                "n_rows",
                F.lit(len(fields)).alias("n_fields"),
                F.array(*[F.lit(c) for c in fields]).alias("fields"),
                add.alias("added"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact row count per table, one aggregate per scan, unioned."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
