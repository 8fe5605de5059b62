"""The trie of conversations: every beginning that conversations share, with what it would save to store it once.

Conversations are sorted, so those that begin alike stand next to each other.
The number of turns that neighbours share (the longest common prefix, LCP)
then tells the members of every prefix: from any of them, the interval reaches
left and right as long as no LCP is shorter.  A sparse table answers the
minimum of any stretch of LCPs at once, so each prefix finds both ends by
binary search, independently of all others.

Sorted conversations are cut into blocks, and long ones into pieces of PIECE
turns, so no task holds an unbounded conversation or group of copies.  A
prefix that lies in several blocks is put together from its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.running import with_running
from talentflow.session import stored

PIECE = 256
#: Turns that a task sorts and searches together, on average.
BLOCK_TURNS = 1 << 17
#: Prefixes with the most continuations, looked up in a broadcast instead of a shuffle.
WIDEST = 1024
INTERVALS = "block bigint, first bigint, last bigint, depth bigint, a bigint, b bigint, up_a bigint, up_b bigint, size bigint, conv_id bigint"


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, size) for every beginning of every conversation.

    (a, b) are hashes that stand for the first ``depth`` turns, (up_a, up_b)
    for one turn fewer; ``size`` is the UTF-8 length of the last turn's text.
    Depth 0 is the empty beginning that all conversations share.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.filter("conv_id is not null")
    rows = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), role, text).alias("b"), F.octet_length(text).cast("bigint").alias("size")
    )
    placed = with_running(rows, ["conv_id"], ["turn", "a", "b"], {"depth": F.lit(1).cast("bigint")})
    salted = placed.select("conv_id", "depth", F.xxhash64("depth", "a").alias("own_a"), F.xxhash64("depth", "b").alias("own_b"), "size")
    keyed = with_running(salted, ["conv_id"], ["depth"], {"a": F.col("own_a"), "b": F.col("own_b")}, xor=True)
    up = [F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in "ab"]
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").filter("conv_id is not null"))
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    roots = ids.distinct().select("conv_id", *[zero.alias(c) for c in ("depth", "a", "b")], none.alias("up_a"), none.alias("up_b"), zero.alias("size"))
    return keyed.select("conv_id", "depth", "a", "b", *up, "size").unionByName(roots)


class SparseTable:
    """Minimum of any stretch of an array, from the minima of all stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minima of the stretches from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far one can go from each ``start`` (its own value is not asked) while values are at least ``least``.

        With ``step`` 1 the values after start are passed, with -1 start's own and those before it.
        """
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level, width = self.levels[k], 1 << k
            begin = at + 1 if step > 0 else at - width + 1
            inside = (begin >= 0) & (begin < len(level))
            passed = inside & (level[np.where(inside, begin, 0)] >= least)
            at = np.where(passed, at + step * width, at)
        return at


def shared_turns(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many leading keys each row has in common with the row before it; 0 for the first."""
    both = np.minimum(lengths[1:], lengths[:-1])
    row = np.repeat(np.arange(len(both)), both)
    at = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
    same = (keys[starts[row] + at] == keys[starts[row + 1] + at]).all(axis=1)
    return np.concatenate([[0], np.bincount(row, weights=same, minlength=len(both)).astype(np.int64)])


def prefix_intervals(keys: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first row, last row, turn) of every distinct prefix of the sorted rows, from 0; ``turn`` is its last one.

    Candidates are each row's whole length and the LCP of each row with the one
    before.  All prefixes longer than what the interval shares with the rows
    around it, up to the candidate, have the same members.
    """
    starts = np.cumsum(lengths) - lengths
    shared = shared_turns(keys, starts, lengths)
    table = SparseTable(shared)
    rows = np.arange(len(lengths))
    row, length = np.concatenate([rows, rows[shared > 0]]), np.concatenate([lengths, shared[shared > 0]])
    first, last = table.reach(row, length, -1), table.reach(row, length, 1)
    _, new = np.unique(first * (PIECE + 1) + length, return_index=True)
    first, last, length = first[new], last[new], length[new]
    around = np.maximum(shared[first], np.append(shared, 0)[last + 1])
    many = length - around
    turn = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(around, many)
    return np.repeat(first, many), np.repeat(last, many), turn


def intervals(paths: DataFrame) -> DataFrame:
    """Every prefix's members, as rows ``first`` to ``last`` of a ``block`` of sorted conversations.

    A prefix that lies in several blocks has a row for each.  ``conv_id`` is
    the smallest member there.  The blocks' own rows come along as (block,
    first, conv_id), without ``last``.
    """
    step = F.struct("depth", "a", "b", "up_a", "up_b", "size")
    pieces = paths.groupBy("conv_id", F.floor(F.col("depth") / PIECE).alias("piece")).agg(F.sort_array(F.collect_list(step)).alias("steps"))
    pieces = pieces.select("conv_id", "steps", F.transform("steps", lambda s: F.struct(s["a"], s["b"])).alias("path"))
    blocks = 1 + paths.count() // BLOCK_TURNS

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        ids = rows.column("conv_id").to_numpy()
        steps = rows.column("steps").combine_chunks()
        lengths = steps.value_lengths().to_numpy().astype(np.int64)
        names = ("depth", "a", "b", "up_a", "up_b", "size")
        flat = steps.flatten()
        values = dict(zip(names, flat.flatten(), strict=True))
        first, last, turn = prefix_intervals(np.column_stack([values["a"].to_numpy(), values["b"].to_numpy()]), lengths)
        at = pa.array((np.cumsum(lengths) - lengths)[first] + turn)
        block = TaskContext.get().partitionId()
        found = {"block": np.full(len(first), block), "first": first, "last": last} | {n: values[n].take(at) for n in names}
        found["conv_id"] = SparseTable(ids).least(first, last)
        kinds = pa.schema([(field.split()[0], pa.int64()) for field in INTERVALS.split(", ")])
        members = {"block": np.full(len(ids), block), "first": np.arange(len(ids)), "conv_id": ids}
        for part in (found, members):
            n = len(part["first"])
            yield pa.RecordBatch.from_arrays([pa.array(part[c]) if c in part else pa.nulls(n, pa.int64()) for c in kinds.names], schema=kinds)

    ranged = pieces.repartitionByRange(blocks, "path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "steps")
    return ranged.mapInArrow(search, INTERVALS)


def member_sums(found: DataFrame, values: DataFrame, names: list[str]) -> DataFrame:
    """(a, b, *names): the sums of ``values`` (conv_id, *names) over all members of every prefix; absent ones are 0."""
    members = found.filter("last is null").select(F.col("block").alias("member_block"), F.col("first").alias("place"), "conv_id")
    members = members.join(values, "conv_id", "left").fillna(0, names)

    def add(prefix: pd.DataFrame, member: pd.DataFrame) -> pd.DataFrame:
        member = member.sort_values("place")
        out = prefix[["a", "b"]].copy()
        for name in names:
            upto = np.concatenate([[0], np.cumsum(member[name].to_numpy())])
            out[name] = upto[prefix["last"].to_numpy() + 1] - upto[prefix["first"].to_numpy()]
        return out

    parts = found.filter("last is not null").select("block", "first", "last", "a", "b").groupBy("block").cogroup(members.groupBy("member_block"))
    sums = parts.applyInPandas(add, "a bigint, b bigint, " + ", ".join(f"{n} bigint" for n in names))
    return sums.groupBy("a", "b").agg(*[F.sum(n).alias(n) for n in names])


def conversation_trie(paths: DataFrame) -> DataFrame:
    """(a, b, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes) for every prefix.

    ``paths`` is the stored result of ``prefixes``.  ``conv_id`` is the smallest
    conversation with the prefix and, with ``depth``, names it.  ``n_leaves``
    counts the longest prefixes within it.  ``saved_bytes`` is what storing each
    prefix's last text once saves, summed over the prefix and all longer ones.

    Sums over longer prefixes are sums over members: every prefix counts for its
    smallest conversation, less what that one counts for shorter prefixes.
    """
    found = stored(intervals(paths))
    one = F.first(F.struct("depth", "up_a", "up_b", "size")).alias("one")
    nodes = found.filter("last is not null").groupBy("a", "b").agg(F.sum(F.expr("last - first + 1")).alias("n_convs"), F.min("conv_id").alias("conv_id"), one)
    nodes = stored(nodes.select("a", "b", "conv_id", "n_convs", "one.*"))
    children = nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["a", "b"], "left").withColumn("leaf", F.col("n_children").isNull().cast("bigint"))
    nodes = nodes.withColumns({"n_children": F.coalesce("n_children", F.lit(0)), "saved": (F.col("n_convs") - 1) * F.col("size")})
    chain = stored(with_running(nodes, ["conv_id"], ["depth"], {"leaves_upto": F.col("leaf"), "saved_upto": F.col("saved"), "rank": F.lit(1)}))
    own = chain.groupBy("conv_id").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saves"))
    sums = member_sums(found, own, ["leaves", "saves"])

    # A prefix whose smallest conversation is also its parent's needs no look-up.
    tops = chain.filter("rank = 1 and depth > 0").select("a", "b", "up_a", "up_b")
    names = chain.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    widest = F.broadcast(stored(names.orderBy(F.desc("n_children"), "up_a", "up_b").limit(WIDEST)))
    up = ["up_a", "up_b"]
    parents = tops.join(widest, up).unionByName(tops.join(widest, up, "left_anti").join(names, up)).select("a", "b", "parent_conv_id")
    joined = chain.join(sums, ["a", "b"]).join(parents, ["a", "b"], "left")
    return joined.select(
        "a",
        "b",
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        (F.col("leaves") - F.col("leaves_upto") + F.col("leaf")).alias("n_leaves"),
        (F.col("saves") - F.col("saved_upto") + F.col("saved")).alias("saved_bytes"),
    )


def ending_digests(paths: DataFrame) -> DataFrame:
    """(a, b, ends_sha256) per prefix at which conversations end: the SHA-256 of their ids.

    The ids are written in decimal, in ascending order, with commas between.
    They are joined in blocks first and then hashed piece after piece, so even
    the ids of a very large group of copies are never in memory together.
    """
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("end.a", "end.b", "conv_id")
    ranged = last.repartitionByRange("a", "b", "conv_id").withColumn("block", F.spark_partition_id())
    texts = ranged.groupBy("a", "b", "block").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, names = None, hashlib.sha256(), ["a", "b", "ends_sha256"]
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == (a, b):
                    state.update(b",")
                else:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done, strict=True))), names)
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, state.hexdigest())], names)

    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids").mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), a row each.

    Turns are ordered by ``turn``, null first, and equal ones by content; a
    null role or text counts as empty.  ``conversations`` (conv_id) adds
    conversations that may have no turn: they share the empty beginning only.
    Turns without a conv_id belong to no conversation and are left out.  No
    conversation gives no rows.  See ``conversation_trie`` for the columns;
    ``ends_sha256`` hashes the ids of the conversations that end there.
    """
    paths = stored(prefixes(turns, conversations))
    nodes = conversation_trie(paths).join(ending_digests(paths), ["a", "b"], "left")
    return nodes.drop("a", "b").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
