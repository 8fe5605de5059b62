"""Connected components of a graph kept in DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.session import stored


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) for every row of ``nodes`` (node), given ``links`` (a, b).

    Links are rewritten until each points from a node straight to the
    smallest node of its component.  Every round first hangs a node's larger
    neighbours on its smallest one, then its smaller neighbours, so chains
    shrink by a constant factor per round and no round holds more links than
    the first.  Only whether anything changed reaches the driver.  A node
    without links is its own component; no nodes give no rows.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, F.col("b") > F.col("a"))
        small = stored(_hang(large, F.lit(True)))
        changed = edges.exceptAll(small).limit(1).count() or small.exceptAll(edges).limit(1).count()
        edges = small
        if not changed:
            break
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _hang(edges: DataFrame, moved: Column) -> DataFrame:
    """Hang the neighbours b of a that ``moved`` selects, and a itself, on the smallest of a and its neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    hung = edges.filter(moved).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = lowest.select("a", F.col("low").alias("b"))
    return hung.unionByName(own).filter("a > b").distinct()
