"""Packing tokenised documents into training sequences of a fixed length.

Planning works on the histogram of piece lengths, never on the pieces: a
best-fit-decreasing pass over the counts yields runs of equal sequences, and
each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentflow.session import stored

#: Where a text can be cut without changing its tokens: the tokenizer's
#: own pre-split never joins a non-space character to a single space after it.
_JOINTS = re.compile(r"(?<=\S)(?= \S)")
_SPACED_OUT = re.compile(r"\s\s|\x00")

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:array<int>>>"

#: Documents that leave a Python worker at once.
_ROWS = 500


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> TokenEncoder:
    """One encoder per Python worker, so later tasks find the words of earlier ones."""
    return TokenEncoder(tokenizer_file)


class TokenEncoder:
    """Token ids of whole texts; each distinct word is encoded once per worker and then looked up.

    ``tokenizer_file`` holds a byte-level tokenizer.  A special token's name in
    a text gives that token, as the tokenizer does by itself.
    """

    def __init__(self, tokenizer_file: str, kept: int = 800_000, longest: int = 64):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]  # one character a byte
        self.known: dict[str, bytes] = {}
        self.kept, self.longest = kept, longest

    def __call__(self, text: str) -> np.ndarray:
        words = _JOINTS.split(text) if _SPACED_OUT.search(text) else text.replace(" ", "\x00 ").split("\x00")
        known = self.known
        new = set(words).difference(known)
        if new:
            if len(known) + len(new) > self.kept:
                known.clear()
                new = set(words)
            self._learn(new)
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<u4")
        for w in new:
            if len(w) > self.longest:
                del known[w]
        return ids

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, new: set[str]) -> None:
        """Encode words in one go; tokens never cross the spaces that they begin with."""
        spaced = [w for w in new if w[:1] == " "]
        joined = "".join(spaced)
        starts = np.flatnonzero(np.frombuffer(joined.encode(), dtype=np.uint8) == 0x20)
        if len(starts) != len(spaced) or _SPACED_OUT.search(joined):
            spaced = []
        for w in new.difference(spaced):
            self.known[w] = self._encode(w).tobytes()
        if spaced:
            ids = self._encode(joined)
            firsts = np.searchsorted(np.cumsum(self.widths[ids]), starts, side="right") * 4
            packed = ids.tobytes()
            cuts = [*firsts.tolist(), len(packed)]
            self.known.update(zip(spaced, map(packed.__getitem__, map(slice, cuts[:-1], cuts[1:])), strict=True))


def token_pieces(text: Column, tokenizer_file: str, end_id: int, most: int = 1024, with_ids: bool = True) -> Column:
    """The document's token ids, then ``end_id``, as an array of pieces of at most ``most`` ids.

    Only longer documents are cut; all pieces but the first then hold
    ``most`` ids.  ``ids_crc32`` is the checksum of the ids as little-endian
    unsigned 32-bit integers.  A null text counts as empty: one piece that
    holds the end id.  Without ``with_ids`` the ids themselves stay null.
    """

    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, end = shared_encoder(tokenizer_file), np.uint32(end_id)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                texts = batch.slice(at, _ROWS).to_pylist()
                yield _cut([np.append(encode(t or ""), end).astype("<u4") for t in texts], most, with_ids)

    return pieces(text)


def _cut(documents: list[np.ndarray], most: int, with_ids: bool) -> pa.Array:
    numbers, starts, lengths, sums, offsets = [], [], [], [], [0]
    for ids in documents:
        edges = [0, *range(len(ids) % most or most, len(ids) + 1, most)]
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            numbers.append(i)
            starts.append(a)
            lengths.append(b - a)
            sums.append(zlib.crc32(ids[a:b].tobytes()))
        offsets.append(len(numbers))
    if with_ids:
        places = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(places, np.concatenate(documents).astype(np.int32))
    else:
        tokens = pa.nulls(len(numbers), pa.list_(pa.int32()))
    columns = [
        pa.array(numbers, pa.int32()),
        pa.array(starts, pa.int64()),
        pa.array(lengths, pa.int64()),
        pa.array(sums, pa.int64()),
        tokens,
    ]
    names = ["piece", "start", "length", "ids_crc32", "ids"]
    return pa.ListArray.from_arrays(np.array(offsets, np.int32), pa.StructArray.from_arrays(columns, names))


def plan_slots(counts: dict[int, int], most: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs (length, first_rank, slots, per_sequence, first_sequence,
    offset): the pieces of that length with ranks first_rank ..
    first_rank + slots - 1 fill consecutive sequences, ``per_sequence`` side
    by side in each, starting at ``offset``.

    Sequences with equal room form one group, so the work and the number of
    runs depend on the number of distinct lengths alone.
    """
    runs = []
    rooms: list[int] = []  # sorted; groups[room] lists (first sequence, sequences)
    groups: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in groups:
                groups[room] = []
                insort(rooms, room)
            groups[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, first = most, sequences
                n = -(-left // (most // length))
                sequences += n
            each = room // length
            full = min(n, left // each)
            if full:
                runs.append((length, rank, full * each, each, first, most - room))
                put(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n and left:  # the last pieces of this length share one sequence
                runs.append((length, rank, left, left, first + full, most - room))
                put(room - left * length, first + full, 1)
                full, left = full + 1, 0
            put(room, first + full, n - full)
    return runs


def pack(pieces: DataFrame, key: list[str], most: int = 1024) -> DataFrame:
    """Give every row of ``pieces`` its ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` between 1 and ``most``; all its columns pass
    through.  It is evaluated twice, so hand in stored rows.  ``key`` names
    columns that tell pieces apart.  Ranks within a length are counted per
    shard and then shifted, so a length that many pieces share is spread
    over all tasks.  The driver sees one count per length; the broadcast plan
    has a few runs per length, however many pieces there are.  No rows give
    no rows; repeated rows are packed as often as they occur.
    """
    spark = pieces.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64(*key), F.lit(shards)))
    sizes = dealt.groupBy("length", "_shard").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_slots(counts, most),
        "length bigint, _first bigint, _slots bigint, _each bigint, _sequence bigint, _offset bigint",
    )
    within = Window.partitionBy("length", "_shard").orderBy(*key)
    ranked = dealt.withColumn("_rank", F.row_number().over(within)).join(sizes.drop("_n"), ["length", "_shard"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_rank") - 1)
    runs = F.broadcast(plan.withColumnRenamed("length", "_length"))
    fits = (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.expr("_first + _slots - 1"))
    return (
        ranked.join(runs, fits)
        .withColumn("sequence_id", F.expr("_sequence + (_rank - _first) div _each"))
        .withColumn("offset", F.expr("_offset + (_rank - _first) % _each * length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def packed_documents(docs: DataFrame, tokenizer_file: str, end_id: int, most: int = 1024, with_ids: bool = True) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of at most ``most`` ids.

    One row per piece: doc_id, piece, start, length, ids_crc32, ids (unless
    switched off), sequence_id, offset.  A null doc_id stays null.
    """
    cut = docs.select("doc_id", F.explode(token_pieces(F.col("text"), tokenizer_file, end_id, most, with_ids)).alias("_p"))
    columns = ["piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    pieces = stored(cut.select("doc_id", *[F.col(f"_p.{c}").alias(c) for c in columns]))
    return pack(pieces, ["doc_id", "piece", "start", "ids_crc32"], most)
