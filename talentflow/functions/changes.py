"""Comparing consecutive snapshots of a keyed set.

Each (day, key) carries a set of value tuples.  Sets are compared through an
order-independent fingerprint (count plus two independent 64-bit hashes of
the distinct tuples, combined with XOR, which cannot overflow), so no set is ever collected into one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.session import stored


def set_fingerprints(rows: DataFrame, day: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """(day, *keys, _n, _h1, _h2) over the distinct value tuples per key."""
    distinct = rows.select(day, *keys, *values).distinct()
    # Null flags go into the hash so that nulls in different places differ.
    parts = [x for v in values for x in (F.col(v).isNull(), F.col(v))]
    return distinct.groupBy(day, *keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_xor(F.xxhash64(*parts)).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), *parts)).alias("_h2"),
    )


def previous_days(days: DataFrame, day: str) -> DataFrame:
    """(day, _prev) for each distinct day: the previous day present.

    The day list is one row per snapshot, so the ordered window over it is
    small whatever the table size.
    """
    d = days.select(day).distinct()
    return d.withColumn("_prev", F.lag(day).over(Window.orderBy(day)))


def consecutive_changes(
    fingerprints: DataFrame, day: str, keys: Sequence[str], new: str, gone: str, changed: str
) -> DataFrame:
    """(day, *keys, change) comparing each day with the previous day present.

    A key present now and not before is ``new``; present before and not now
    is ``gone`` (dated now); present in both with a different set is
    ``changed``.  The first day gives no rows.
    """
    # The fingerprints feed three branches; storing them (one small row per
    # day and key) stops the source plan from running three times.
    fingerprints = stored(fingerprints)
    days = previous_days(fingerprints, day)
    now = fingerprints.join(days, day).filter(F.col("_prev").isNotNull())
    before = (
        fingerprints.join(days.select(F.col("_prev").alias(day + "_p"), F.col(day).alias("_next")), F.col(day) == F.col(day + "_p"))
        .select(F.col("_next").alias(day), *keys, F.col("_n").alias("_pn"), F.col("_h1").alias("_ph1"), F.col("_h2").alias("_ph2"))
    )
    j = now.select(day, *keys, "_n", "_h1", "_h2").join(before, [day, *keys], "full")
    change = (
        F.when(F.col("_pn").isNull(), F.lit(new))
        .when(F.col("_n").isNull(), F.lit(gone))
        .when(
            (F.col("_n") != F.col("_pn")) | (F.col("_h1") != F.col("_ph1")) | (F.col("_h2") != F.col("_ph2")),
            F.lit(changed),
        )
    )
    return j.select(day, *keys, change.alias("change")).filter(F.col("change").isNotNull())
