"""Running totals over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentflow.session import stored


def with_running(df: DataFrame, group: Sequence[str], order: Sequence[str], totals: Mapping[str, Column], xor: bool = False) -> DataFrame:
    """Add running sums (or, with ``xor``, running exclusive ors) of ``totals``.

    Each runs over the rows of a ``group`` (nulls are a group of their own) in
    the given order, this row included; rows equal in all of ``order`` follow
    each other in any order.  The rows are cut into blocks by ranges of
    (group, order), so a group that holds most rows is spread over many tasks.
    Totals run inside each block and start from those of the group's earlier
    blocks, of which there is at most one row per block to look up.
    """
    aggregate = F.bit_xor if xor else F.sum
    tied = df.withColumns(dict(totals)).withColumn("_tie", F.monotonically_increasing_id())
    rows = stored(tied.repartitionByRange(*group, *order, "_tie").withColumn("_block", F.spark_partition_id()))
    blocks = rows.groupBy(*group, "_block").agg(*[aggregate(c).alias(c) for c in totals])
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(
        F.col("_block").alias("_before_block"),
        *[F.col(g).alias(f"_group_{i}") for i, g in enumerate(group)],
        *[aggregate(c).over(earlier).alias(f"_before_{c}") for c in totals],
        F.count(F.lit(1)).over(earlier).alias("_blocks"),
    ).filter("_blocks > 0")
    inside = Window.partitionBy(*group, "_block").orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumns({c: aggregate(c).over(inside) for c in totals})
    same = F.col("_block") == F.col("_before_block")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_group_{i}"))
    joined = local.join(F.broadcast(before), same, "left")
    added = {}
    for c in totals:
        carried = F.coalesce(f"_before_{c}", F.lit(0))
        added[c] = F.col(c).bitwiseXOR(carried) if xor else F.col(c) + carried
    return joined.withColumns(added).select(*df.columns, *totals)
