"""Scoring texts with a bigram model kept in a log-frequency Bloom filter.

The filter stores no counts.  An n-gram of quantised count level q is entered
as the q keys (n-gram, 1) ... (n-gram, q); asking for one key after another
until the first miss gives the level back.  It is built from the learned texts alone,
in segments of bounded size, one group of n-grams each, and stored.  Each segment
is then sent to the workers that ask it about the n-grams of all texts, so no
worker holds more than one and every n-gram counts, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from talentflow.session import stored
from talentflow.llm.words import mix, shingle_hashes, word_hashes

#: A level for every power of two that a count can reach, so counts never saturate.
PROBES, BITS_PER_KEY, LEVELS = 4, 10, 63
#: What stands for a document's beginning and end among the word hashes.
BEGIN, END = np.uint64(1), np.uint64(2)
#: Tokens per filter segment, which bounds what one task merges.
SEGMENT_TOKENS = 1 << 19
#: Bytes of text whose n-grams are looked up together; each text counts as ROW_BYTES more.
CHUNK_BYTES, ROW_BYTES = 8 << 20, 512
SCORES = "struct<n_tokens:bigint,known:bigint,base:double,score:double,rare:array<bigint>>"


def token_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts with BEGIN before and END after each, and where each text starts."""
    hashes, ends = word_hashes(texts)
    edges = ends + 2 * np.arange(len(ends))
    out = np.empty(edges[-1], dtype=np.uint64)
    inside = np.ones(len(out), dtype=bool)
    inside[edges[:-1]] = inside[edges[1:] - 1] = False
    out[inside] = hashes
    out[edges[:-1]], out[edges[1:] - 1] = BEGIN, END
    return out, edges


def bigrams(tokens: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it, BEGIN left out."""
    return np.delete(shingle_hashes(tokens, 2), edges[1:-1] - 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs in all texts, END included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, edges = token_hashes(batch.column(0).to_pylist())
            words, n = np.unique(np.delete(tokens, edges[:-1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word bigint, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def segment_of(grams: np.ndarray, segments: int) -> np.ndarray:
    """Segments are equal ranges of the hashes' upper half."""
    return ((grams >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def key_positions(grams: np.ndarray, level: int, bits: np.ndarray) -> Iterator[np.ndarray]:
    """Bit positions, below ``bits``, of the key (lower half of an n-gram's hash, level)."""
    key = mix((grams & np.uint64(0xFFFFFFFF)) + np.uint64(level << 32))
    low, high = key & np.uint64(0xFFFFFFFF), key >> np.uint64(32) | np.uint64(1)
    for i in range(PROBES):
        yield ((low + np.uint64(i) * high & np.uint64(0xFFFFFFFF)) * bits >> np.uint64(32)).astype(np.int64)


def level_of(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.minimum(np.floor(np.log2(counts)).astype(np.int64) + 1, LEVELS)


#: The middle of the counts that share a level; level 0 is an unseen n-gram.
LEVEL_COUNTS = np.array([0.0, *[1.5 * 2.0**q - 0.5 for q in range(LEVELS)]])


@dataclass
class CountFilter:
    """Segments of the filter laid end to end; sizes are in bits."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Approximate count of each n-gram, never too low a level."""
        return LEVEL_COUNTS[self.levels(grams)]

    def levels(self, grams: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(grams), dtype=np.int64)
        segments = segment_of(grams, len(self.sizes))
        left = np.arange(len(grams))
        for level in range(1, LEVELS + 1):
            own = segments[left]
            sizes, starts = self.sizes[own], self.starts[own]
            hit = np.ones(len(left), dtype=bool)
            for at in key_positions(grams[left], level, sizes):
                at += starts
                hit &= (self.data[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            left = left[hit]
            if not len(left):
                break
            levels[left] = level
        return levels


def fill_segment(grams: np.ndarray, levels: np.ndarray) -> bytes:
    """The Bloom filter of one segment, sized by the keys it holds."""
    bits = max(64, -(-int(levels.sum()) * BITS_PER_KEY // 8) * 8)
    out = np.zeros(bits, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in key_positions(grams[levels >= level].astype(np.uint64), level, np.uint64(bits)):
            out[at] = True
    return np.packbits(out, bitorder="little").tobytes()


def chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Where runs of texts of about CHUNK_BYTES begin and end."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + ROW_BYTES
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
    edges = [0, *cuts.tolist(), len(sizes)]
    return ((a, b) for a, b in pairwise(edges) if b > a)


def packed_chunks(docs: DataFrame) -> DataFrame:
    """(_chunk, rows): ``docs`` (with text) in chunks, each a compressed Arrow stream of its rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in chunks(batch.column("text")):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch.slice(start, end - start))
                yield pa.RecordBatch.from_pydict({"_chunk": pa.array([chunk]), "rows": pa.array([out.getvalue().to_pybytes()])})
                chunk += 1

    return docs.mapInArrow(pack, "_chunk bigint, rows binary")


def grams_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(tokens, their edges, sorted distinct words and bigrams, the number of each occurrence's n-gram) of the texts."""
    found, edges = token_hashes(rows["text"].to_pylist())
    return found, edges, *np.unique(np.concatenate([found, bigrams(found, edges)]), return_inverse=True)


def chunk_grams(packed: DataFrame, segments: int, learned: bool = False) -> DataFrame:
    """(_chunk, segment, grams, counts): the words and bigrams of each chunk by the segment that they belong to.

    ``grams`` packs the lower halves of the hashes, which tell the n-grams of
    a segment apart, in ascending order of the whole hash.  With ``learned``
    only rows of the chunk where ``_learn`` holds take part, and ``counts``
    packs how often they contain each n-gram; it is null otherwise.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, stream in zip(batch.column("_chunk").to_pylist(), batch.column("rows"), strict=True):
                rows = pa.ipc.open_stream(stream.as_buffer()).read_all()
                rows = rows.filter(rows["_learn"]) if learned else rows
                if not rows.num_rows:
                    continue
                _, _, grams, own = grams_of(rows)
                n = np.bincount(own, minlength=len(grams)).astype(np.uint32)
                cuts = np.searchsorted(segment_of(grams, segments), np.arange(segments + 1))
                places = [(s, a, b) for s, (a, b) in enumerate(pairwise(cuts.tolist())) if b > a]
                short = grams.astype(np.uint32)
                columns = [
                    pa.array(np.full(len(places), chunk)),
                    pa.array([s for s, _, _ in places], pa.int32()),
                    pa.array([short[a:b].tobytes() for _, a, b in places], pa.binary()),
                    pa.array([n[a:b].tobytes() if learned else None for _, a, b in places], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["_chunk", "segment", "grams", "counts"])

    return packed.mapInArrow(count, "_chunk bigint, segment int, grams binary, counts binary")


def packed_integers(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32)


def filter_segments(learned: DataFrame) -> DataFrame:
    """(segment, bits): the filter over the ``learned`` n-grams (segment, grams, counts)."""

    def fill(key: tuple, parts: pa.Table) -> pa.Table:
        distinct, own = np.unique(packed_integers(parts["grams"]), return_inverse=True)
        counts = np.bincount(own, weights=packed_integers(parts["counts"]))
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([fill_segment(distinct, level_of(counts))], pa.binary())})

    return learned.select("segment", "grams", "counts").groupBy("segment").applyInArrow(fill, "segment int, bits binary")


def gram_levels(grams: DataFrame, segments: DataFrame) -> DataFrame:
    """(_chunk, segment, levels): the count level that the filter ``segments`` give for each of the ``grams``; 0 where there is no segment."""

    def look_up(parts: pa.Table, filled: pa.Table) -> pa.Table:
        if filled.num_rows:
            bits = np.frombuffer(filled["bits"][0].as_py(), np.uint8)
            segment = CountFilter(bits, np.zeros(1, np.int64), np.array([8 * len(bits)], np.uint64))
            distinct, own = np.unique(packed_integers(parts["grams"]), return_inverse=True)
            levels = segment.levels(distinct.astype(np.uint64)).astype(np.uint8)[own]
            edges = np.cumsum([0, *[len(p) // 4 for p in parts["grams"].to_pylist()]]).tolist()
            found = [levels[a:b].tobytes() for a, b in pairwise(edges)]
        else:
            found = [bytes(len(p) // 4) for p in parts["grams"].to_pylist()]
        return pa.table({"_chunk": parts["_chunk"], "segment": parts["segment"], "levels": pa.array(found, pa.binary())})

    asked = grams.select("_chunk", "segment", "grams").groupBy("segment")
    return asked.cogroup(segments.groupBy("segment")).applyInArrow(look_up, "_chunk bigint, segment int, levels binary")


@dataclass
class WordTable:
    """Exact counts of the most frequent words, sorted by hash, and the corpus totals."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def logs(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def frequent_words(counts: DataFrame, most: int = 1 << 20) -> WordTable:
    """The words of the highest counts, at most ``most`` of them; ``counts`` is stored (word, n)."""
    steps = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("n"))
    rows = sorted(steps.collect(), reverse=True)
    taken, least = 0, None
    for row in rows:
        taken += row.words
        if taken > most:
            break
        least = row.step
    tokens, distinct = sum(r.n for r in rows), sum(r.words for r in rows)
    if least is None:
        return WordTable(np.zeros(0, np.int64), np.zeros(0, np.int64), tokens, distinct)
    # As Arrow columns, 16 bytes a word; rows of Python objects would take many times that.
    frequent = counts.filter(F.floor(F.log2("n") * 8) >= least).toArrow().sort_by("word")
    return WordTable(frequent["word"].to_numpy(), frequent["n"].to_numpy(), tokens, distinct)


def _scored(packed: DataFrame, levels: DataFrame, kept: StructType, model: Broadcast, prior: float) -> DataFrame:
    """The columns ``kept`` of the rows in ``packed`` chunks, and their SCORES as ``_s``."""
    kind = pa.struct(
        [("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))]
    )

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        table = model.value
        rows = pa.ipc.open_stream(chunk["rows"][0].as_buffer()).read_all()
        found, edges, distinct, number = grams_of(rows)
        levels = b"".join(answers.sort_by("segment")["levels"].to_pylist())
        frequency = LEVEL_COUNTS[np.frombuffer(levels, np.uint8)]
        number, pair = number[: len(found)], number[len(found) :]
        last = np.ones(len(found), dtype=bool)  # all but BEGIN
        last[edges[:-1]] = False
        first = np.append(last[1:], False)  # all but END
        starts = edges[:-1] - np.arange(len(edges) - 1)
        before, own = frequency[number[first]], number[last]
        single = (frequency + 0.5) / (table.tokens + 0.5 * (table.distinct + 1))
        joint = np.minimum(frequency[pair], before)
        logs = np.log10((joint + prior * single[own]) / (before + prior))
        words = distinct.view(np.int64)
        place = np.minimum(np.searchsorted(table.words, words), max(0, len(table.words) - 1))
        listed = table.words[place] == words if len(table.words) else np.zeros(len(words), bool)
        log = np.zeros(len(words))
        log[listed] = table.logs(table.counts[place[listed]])
        known, base, words = listed[own], log[own], words[own]
        rare = np.concatenate([[0], np.cumsum(~known)])[np.append(starts, len(words))].astype(np.int32)
        columns = [
            pa.array(np.diff(np.append(starts, len(words)))),
            pa.array(np.add.reduceat(known.astype(np.int64), starts)),
            pa.array(np.add.reduceat(base, starts)),
            pa.array(np.add.reduceat(logs, starts)),
            pa.ListArray.from_arrays(rare, words[~known]),
        ]
        return rows.select(kept.names).append_column("_s", pa.StructArray.from_arrays(columns, fields=list(kind)))

    scores = StructType([*kept.fields, StructField("_s", StructType.fromDDL(SCORES[7:-1]))])
    return packed.groupBy("_chunk").cogroup(levels.groupBy("_chunk")).applyInArrow(score, scores)


def score_documents(docs: DataFrame, learn: Column, prior: float = 20.0) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text), learning from the rows where ``learn`` holds.

    Tokens are the lower-cased (A-Z) words and one end per text; null texts
    have the end alone.  Returns the columns of ``docs`` without text, and

    * n_tokens; n_known, those that the learned texts contain; train_tokens,
      how many tokens were learned;
    * base_score, the log10 probability under exact single-word counts;
    * score, that of the bigram model: P(w | v) = (c(v w) + prior * P(w)) /
      (c(v) + prior), with counts from the filter.

    Exact counts of frequent words are broadcast, at most a million; the rest
    are rare by construction and are looked up in a join, so no word is hot
    there.  Words are told apart by 64-bit hashes.
    """
    training = docs.filter(learn).select("text")
    counts = stored(word_counts(training))
    table = frequent_words(counts)
    kept = [c for c in docs.columns if c != "text"]
    rows = docs.select(*kept, F.col("text").cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("_learn"))
    packed = stored(packed_chunks(rows))
    segments = max(1, -(-table.tokens // SEGMENT_TOKENS))
    filled = stored(filter_segments(chunk_grams(packed, segments, learned=True)))
    levels = gram_levels(chunk_grams(packed, segments), filled)
    scored = _scored(packed, levels, docs.select(*kept).schema, docs.sparkSession.sparkContext.broadcast(table), prior)
    scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()))
    rare = scored.select("_row", F.explode("_s.rare").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("_times"))
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / (table.tokens + 0.5 * (table.distinct + 1)))
    looked_up = rare.join(counts, "word", "left").groupBy("_row")
    looked_up = looked_up.agg(
        F.sum(F.col("_times") * log).alias("_log"), F.sum(F.when(F.col("n").isNotNull(), F.col("_times"))).alias("_seen")
    )
    return scored.join(looked_up, "_row", "left").select(
        *kept,
        "_s.n_tokens",
        (F.col("_s.known") + F.coalesce("_seen", F.lit(0))).alias("n_known"),
        F.lit(table.tokens).cast("bigint").alias("train_tokens"),
        (F.col("_s.base") + F.coalesce("_log", F.lit(0.0))).alias("base_score"),
        "_s.score",
    )
