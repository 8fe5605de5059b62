"""Near-duplicate detection by SimHash fingerprints within a bit distance.

Fingerprints are cut into so few segments that two fingerprints within the
distance have at least one segment that differs by one bit at most.  Each
segment is indexed once per bit position with that bit left open (a
one-wildcard variant), so such segments share an index key; an equality join
on the keys finds every candidate, and the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentflow.llm.components import connected_components
from talentflow.session import stored


def fingerprint(text: Column, words: int = 4) -> Column:
    """64-bit SimHash over all runs of ``words`` words, repeats included.

    A-Z are lower-cased and words end at ASCII white space.  Each run's words,
    joined by single spaces, are hashed with XXH64 (seed 42); a bit is set if
    it is set in over half the hashes.  A text of fewer words is one run; null
    and wordless texts give zero.
    """

    @F.arrow_udf("bigint")
    def bits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_fingerprint(t.as_py() or b"", words) for t in batch], pa.uint64()).view(pa.int64())

    return bits(text.cast("binary"))


def text_fingerprint(text: bytes, words: int) -> int:
    from xxhash import xxh64_intdigest

    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(found))
    cuts = zip(starts[: len(found) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in cuts], dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)]
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def segments(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, mask) of each segment.

    ``distance // 2 + 1`` segments leave one with at most one changed bit,
    since two changes in every segment would exceed the distance.
    """
    edges = np.linspace(0, 64, distance // 2 + 2).astype(int).tolist()
    return [(low, (1 << high) - (1 << low)) for low, high in pairwise(edges)]


def _bits(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint")


def one_wildcard_keys(print_: Column, distance: int) -> Column:
    """Index keys (open bit, remaining bits of its segment) of a fingerprint."""
    opened = [(bit, mask & ~(1 << bit)) for _, mask in segments(distance) for bit in range(64) if mask >> bit & 1]
    keys = [F.struct(F.lit(bit).alias("bit"), print_.bitwiseAND(_bits(kept)).alias("rest")) for bit, kept in opened]
    return F.array(*keys)


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within ``distance`` bits of each other.

    ``prints`` holds each fingerprint once, in column ``print``.  A pair is
    compared under every key that it shares but belongs to one of them: the
    first segment with at most one changed bit names it.  Under a key, two
    fingerprints that are both near its smallest one are connected through
    that one already and need no link of their own, so a dense group of near
    copies gives about one link per member instead of all pairs.
    """
    keys = prints.select("print", F.explode(one_wildcard_keys(F.col("print"), distance)).alias("key"))
    same = Window.partitionBy("bit", "rest")
    keys = keys.select("print", "key.bit", "key.rest").select("*", F.min("print").over(same).alias("low"), F.max("print").over(same).alias("high"))
    keys = keys.filter("low != high").withColumn("near", F.bit_count(F.col("print").bitwiseXOR(F.col("low"))) <= distance)
    left = keys.select("bit", "rest", "low", F.col("print").alias("a"), F.col("near").alias("near_a"))
    right = keys.select(F.col("bit").alias("_bit"), F.col("rest").alias("_rest"), F.col("print").alias("b"), F.col("near").alias("near_b"))
    changed = F.col("a").bitwiseXOR(F.col("b"))
    owner = F.lit(None).cast("boolean")
    for low, mask in segments(distance)[::-1]:
        part = changed.bitwiseAND(_bits(mask))
        named = F.when(part == 0, F.col("bit") == low).otherwise(part == F.expr("shiftleft(1L, bit)"))
        owner = F.when(F.bit_count(part) <= 1, named).otherwise(owner)
    wanted = (F.col("a") < F.col("b")) & (F.bit_count(changed) <= distance) & owner
    through_low = F.col("near_a") & F.col("near_b") & (F.col("a") != F.col("low"))
    joined = left.join(right, (F.col("bit") == F.col("_bit")) & (F.col("rest") == F.col("_rest")) & wanted & ~through_low)
    return joined.select("a", "b")


def near_duplicate_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Documents link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that links lead to.  Copies of a
    fingerprint are compared once, so large groups of copies cost nothing.
    Null and wordless texts share the zero fingerprint.  Repeated rows are
    returned as often as they occur; a null doc_id never names a component
    unless all its members are null.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("print")))
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")))
    links = near_fingerprints(prints.select("print"), distance)
    groups = connected_components(prints.select(F.col("print").alias("node")), links)
    named = groups.join(prints, groups.node == prints["print"]).select("print", "first", "component")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def group_representatives(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, text_sha256) of one row of each near-duplicate group of ``docs`` (doc_id, text).

    It is the row with the smallest doc_id, null last, and then the smallest
    text hash.  Groups are told apart by fingerprints, so null and repeated
    doc_ids do not merge them.
    """
    sha = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    row = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", sha)
    marked = docs.select(row.alias("row"), fingerprint(F.col("text"), words).alias("print"))
    prints = stored(marked.groupBy("print").agg(F.min("row").alias("first")))
    groups = connected_components(prints.select(F.col("print").alias("node")), near_fingerprints(prints.select("print"), distance))
    named = groups.join(prints, groups.node == prints["print"])
    return named.groupBy("component").agg(F.min("first").alias("row")).select("row.doc_id", "row.text_sha256")
