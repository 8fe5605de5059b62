"""Top-n rows per group without sorting a whole hot group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, spread: Column, buckets: int = 32
) -> DataFrame:
    """The first ``n`` rows of each ``keys`` group under ``order``.

    Rows are first cut by ``pmod(spread, buckets)``; the first n of every
    sub-group are kept, then the first n of the survivors per group.  The
    result is exact, and no task sorts more than n * buckets rows of a
    group in the second round.
    """
    sub = df.withColumn("_b", F.pmod(spread, F.lit(buckets)))
    w1 = Window.partitionBy(*keys, "_b").orderBy(*order)
    first = sub.withColumn("_k", F.row_number().over(w1)).filter(F.col("_k") <= n)
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return first.withColumn("_k", F.row_number().over(w2)).filter(F.col("_k") <= n).drop("_b")
