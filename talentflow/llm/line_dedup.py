"""Removal of lines that many documents share, kept up to date as documents come and go.

The exact part of the index is a table that counts, for every distinct line,
the documents holding it.  Lines of enough documents also stand in cuckoo
filters, one per shard of the lines, which are small enough to be sent to all
workers.  Unlike a Bloom filter, a cuckoo filter can forget: taking documents
out again lowers the counts and removes the lines that have become rare, so
every addition can be undone.  The few rare lines that a filter takes for
frequent ones are known from the table and listed beside it, which makes its
answers exact without looking any line up elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm.exact_dedup import lower_ascii
from talentflow.llm.words import mix
from talentflow.session import stored

WHITE = " \t\n\x0b\x0c\r"
#: Buckets of a shard's filter, and entries that a bucket gains whenever one finds no room.
BUCKETS, SLOTS = 4096, 4
#: Frequent lines per shard when shards are laid out, and how many it may grow to.
SHARD_LINES, FULL_SHARD = 8192, 65_536
#: Bytes of filters sent to the workers at a time.
BLOCK_BYTES = 64 << 20
KICKS = 200


@dataclass(frozen=True)
class LineIndex:
    """An index stored at ``path``: tables ``counts`` (a, b, n, n_before) and ``filters``, a row per shard."""

    path: str
    shards: int
    min_docs: int = 10
    min_chars: int = 1

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{name}")


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(text: Column) -> Column:
    """What the lines of a text are compared by: A-Z lower-cased, white space cut off at both ends."""
    return F.transform(text_lines(lower_ascii(text)), lambda line: F.btrim(line, F.lit(WHITE)))


def key_hash(key: Column, min_chars: int, *salt: Column) -> Column:
    """64-bit hash of a line, 0 for one of fewer characters; two of different salt stand for a line."""
    return F.when(F.char_length(key) >= min_chars, F.xxhash64(*salt, key)).otherwise(F.lit(0).cast("bigint"))


def key_hashes(keys: Column, min_chars: int) -> list[Column]:
    """Both hashes of each of a text's lines, as two arrays."""
    return [F.transform(keys, lambda key: key_hash(key, min_chars)), F.transform(keys, lambda key: key_hash(key, min_chars, F.lit("second")))]


def documents_per_line(docs: DataFrame, min_chars: int) -> DataFrame:
    """(a, b, n) for every distinct line of at least ``min_chars`` characters: n documents hold it."""
    lines = docs.select(F.explode(F.array_distinct(line_keys(F.col("text")))).alias("key")).filter(F.char_length("key") >= min_chars)
    a, b = key_hash(F.col("key"), min_chars), key_hash(F.col("key"), min_chars, F.lit("second"))
    return lines.select(a.alias("a"), b.alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(print, first bucket, second bucket) of each line in its shard's filter.

    Either bucket follows from the other and the print alone, so an entry can
    be moved without knowing its line.
    """
    print_ = np.maximum(b.view(np.uint64) & np.uint64(0xFFFF), np.uint64(1))
    first = mix(a.view(np.uint64)) % np.uint64(BUCKETS)
    return print_.astype(np.uint16), first.astype(np.int64), (first ^ jump(print_)).astype(np.int64)


def jump(print_: np.ndarray) -> np.ndarray:
    return mix(print_.astype(np.uint64)) % np.uint64(BUCKETS)


def insert(cells: np.ndarray, print_: int, bucket: int, other: int) -> np.ndarray:
    """Enter a print, moving others on to their second buckets; a filter without room gets wider buckets."""
    for step in range(KICKS):
        for at in (bucket, other):
            free = np.flatnonzero(cells[at] == 0)
            if len(free):
                cells[at, free[0]] = print_
                return cells
        slot = step % cells.shape[1]
        print_, cells[other, slot] = int(cells[other, slot]), print_
        bucket = other
        other = int(bucket ^ int(jump(np.array([print_]))[0]))
    cells = np.pad(cells, ((0, 0), (0, SLOTS)))
    return insert(cells, print_, bucket, other)


def changed_filter(cells: np.ndarray, a: np.ndarray, b: np.ndarray, enters: np.ndarray) -> np.ndarray:
    """The filter after the lines that ``enters`` marks have come in and the others gone."""
    for print_, first, second, comes in zip(*(x.tolist() for x in (*places(a, b), enters)), strict=True):
        if comes:
            cells = insert(cells, print_, first, second)
            continue
        at = next(at for at in (first, second) if (cells[at] == print_).any())
        cells[at, np.flatnonzero(cells[at] == print_)[0]] = 0
    return cells


@dataclass
class FilterBlock:
    """Filters of consecutive shards, and the rare lines that they would take for frequent ones."""

    shards: int
    first: int
    cells: np.ndarray  # (shards of the block * BUCKETS, slots)
    rare: np.ndarray  # sorted (a, b) pairs

    def matches(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the filters hold each line or one that looks like it."""
        shard = (a % self.shards) - self.first
        own = (shard >= 0) & (shard < len(self.cells) // BUCKETS)
        found = np.zeros(len(a), dtype=bool)
        print_, one, two = places(a[own], b[own])
        start = shard[own] * BUCKETS
        found[own] = ((self.cells[start + one] == print_[:, None]) | (self.cells[start + two] == print_[:, None])).any(axis=1)
        return found

    def frequent(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each counted line is frequent."""
        found = self.matches(a, b) & ((a != 0) | (b != 0))
        at = np.flatnonzero(found)
        lines = np.empty(len(at), dtype=self.rare.dtype)
        lines["a"], lines["b"] = a[at], b[at]
        found[at[np.isin(lines, self.rare)]] = False
        return found


PAIR = np.dtype([("a", np.int64), ("b", np.int64)])


def filter_blocks(filters: DataFrame, shards: int) -> Iterator[FilterBlock]:
    """The filters in blocks of about BLOCK_BYTES; only one is in memory at a time."""
    size = F.octet_length("cells") + F.coalesce(F.octet_length("rare"), F.lit(0))
    sizes = sorted(map(tuple, filters.select("shard", size).collect()))  # a small row per SHARD_LINES frequent lines
    while sizes:
        total, taken = 0, 0
        while taken < len(sizes) and (not taken or total + sizes[taken][1] <= BLOCK_BYTES):
            total += sizes[taken][1]
            taken += 1
        first, last = sizes[0][0], sizes[taken - 1][0]
        rows = filters.filter(F.col("shard").between(first, last)).collect()
        wide = max(len(r.cells) for r in rows) // (2 * BUCKETS)
        cells = np.zeros((last - first + 1, BUCKETS, wide), dtype=np.uint16)
        for r in rows:
            own = np.frombuffer(r.cells, dtype=np.uint16).reshape(BUCKETS, -1)
            cells[r.shard - first, :, : own.shape[1]] = own
        rare = np.frombuffer(b"".join(r.rare or b"" for r in rows), dtype=PAIR)
        yield FilterBlock(shards, first, cells.reshape(-1, wide), rare)
        sizes = sizes[taken:]


def update_index(
    spark: SparkSession,
    path: str,
    index: LineIndex | None = None,
    added: DataFrame | None = None,
    removed: DataFrame | None = None,
    min_docs: int = 10,
    min_chars: int = 1,
) -> LineIndex:
    """Write a new version of ``index`` (or a first one) to the new folder ``path``.

    ``added`` and ``removed`` are documents (text); those removed must have
    been added before.  Every row is a document, equal rows included.  The old
    version stays readable, so an update that breaks off costs nothing.  Only
    filters of shards with changed lines are rebuilt, unless the frequent lines
    have outgrown the number of shards.  A line counts from ``min_docs``
    documents on; an existing index keeps its own limits.
    """
    if index:
        min_docs, min_chars = index.min_docs, index.min_chars
    parts = [index.read(spark, "counts").select("a", "b", "n", F.col("n").alias("n_before"))] if index else []
    for docs, sign in ((added, 1), (removed, -1)):
        if docs is not None:
            parts.append(documents_per_line(docs, min_chars).select("a", "b", (sign * F.col("n")).alias("n"), F.lit(0).cast("bigint").alias("n_before")))
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    counts = changes.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before")).filter("n > 0 or n_before > 0")
    counts.write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    frequent = F.col("n") >= min_docs
    total = counts.filter(frequent).count()
    if index and total <= index.shards * FULL_SHARD:
        shards, old = index.shards, index.read(spark, "filters").select("shard", "cells")
        moved = counts.filter(frequent != (F.col("n_before") >= min_docs))
    else:
        shards, old = max(1, -(-total // SHARD_LINES)), spark.createDataFrame([], "shard bigint, cells binary")
        moved = counts.filter(frequent)

    def rebuilt(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((BUCKETS, SLOTS), dtype=np.uint16)
        if len(left):
            cells = np.frombuffer(left["cells"].iloc[0], dtype=np.uint16).reshape(BUCKETS, -1).copy()
        if len(right):
            right = right.sort_values(["enters", "a", "b"])  # lines that go make room first
            cells = changed_filter(cells, right["a"].to_numpy(), right["b"].to_numpy(), right["enters"].to_numpy())
        shard = (left if len(left) else right)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "cells": [cells.tobytes()]})

    shard = F.pmod("a", F.lit(shards)).alias("shard")
    moved = moved.select(shard, "a", "b", frequent.alias("enters"))
    filters = stored(old.groupBy("shard").cogroup(moved.groupBy("shard")).applyInPandas(rebuilt, "shard bigint, cells binary"))

    rare = spark.createDataFrame([], "shard bigint, a bigint, b bigint")
    for block in filter_blocks(filters.withColumn("rare", F.lit(None).cast("binary")), shards):
        sent = spark.sparkContext.broadcast(block)

        @F.arrow_udf("boolean")
        def matches(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array(sent.value.matches(a.to_numpy(), b.to_numpy()))

        rare = rare.unionByName(stored(counts.filter(~frequent & (F.col("n") > 0)).filter(matches("a", "b")).select(shard, "a", "b")))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = np.empty(len(rows), dtype=PAIR)
        pairs["a"], pairs["b"] = rows["a"], rows["b"]
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "rare": [pairs.tobytes()]})

    listed = rare.groupBy("shard").applyInPandas(packed, "shard bigint, rare binary")
    filters.join(listed, "shard", "left").write.parquet(f"{path}/filters")
    return LineIndex(path, shards, min_docs, min_chars)


def without_frequent_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) per row of ``docs`` (doc_id, text), without the index's frequent lines.

    All lines of a frequent key go, from every document; the others stay as
    they are, joined by newlines.  A null text is one empty line.  The documents
    must have been added to the index: a filter may take a line that it has
    never counted for a frequent one.
    """
    spark = docs.sparkSession
    rows = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.size(text_lines(F.col("text"))).cast("bigint").alias("n_lines"), F.lit(0).cast("bigint").alias("n_dropped")
    )
    for i, block in enumerate(filter_blocks(index.read(spark, "filters"), index.shards)):
        rows = _without_lines(stored(rows) if i else rows, block, index.min_chars)
    return rows


def _without_lines(rows: DataFrame, block: FilterBlock, min_chars: int) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf("array<boolean>")
    def frequent_lines(a: pa.Array, b: pa.Array) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(a.value_lengths().to_numpy())])
        found = sent.value.frequent(a.flatten().to_numpy(), b.flatten().to_numpy())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))

    marked = rows.withColumn("_drop", frequent_lines(*key_hashes(line_keys(F.col("text")), min_chars)))
    dropped = F.size(F.filter("_drop", lambda drop: drop))
    kept = F.filter(text_lines(F.col("text")), lambda line, i: ~F.get("_drop", i))
    return marked.select(
        "doc_id",
        F.when(dropped == 0, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        "n_lines",
        (F.col("n_dropped") + dropped).alias("n_dropped"),
    )
