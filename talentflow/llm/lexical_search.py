"""Ranked search in an inverted index, with score bounds for terms and for pairs of terms.

Documents are indexed in blocks of bounded size.  A block holds every term's
postings with their impacts and each term's largest impact.  For pairs of terms
that queries often combine it also holds the list of documents with both terms
and the largest score that the two reach together.  A search adds up the bounds
of a query's terms, taking pairs together where their joint bound is known,
and skips all documents that cannot enter the best k: single terms rarely peak
in the same document, so joint bounds skip more than independent ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentflow.llm.words import word_hashes
from talentflow.session import stored

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: A block ends at this many documents or bytes of text, whichever comes first.
BLOCK_DOCS, BLOCK_BYTES = 2048, 4 << 20
#: Term pairs with a joint bound: the most frequent ones of the queries given when indexing.
MOST_PAIRS = 16_384
#: Query terms sent to the workers at a time.
CHUNK_TERMS = 1 << 20
NO_ID = np.iinfo(np.int64).max
BLOCK = "ids binary, terms binary, starts binary, docs binary, impacts binary, largest binary, pair_starts binary, pair_docs binary, pair_largest binary"


@dataclass(frozen=True)
class SearchIndex:
    """Folder with the tables ``blocks`` and ``frequencies`` (term, df), and what scores depend on."""

    path: str
    documents: int
    terms: int
    pairs: np.ndarray  # (pairs, 2) terms


def term_ids(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit ids of all texts' terms, A-Z lower-cased, and where each text's terms begin and end."""
    hashes, ends = word_hashes(texts, TERM_BREAKS)
    return hashes.view(np.int64), ends


def term_counts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(term, text number, count) of each text's distinct terms, ordered by term and text, and all texts' lengths."""
    terms, ends = term_ids(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    order = np.lexsort((owner, terms))
    terms, owner = terms[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])])) if len(terms) else np.zeros(0, int)
    return terms[new], owner[new], np.diff(np.append(new, len(terms))), np.diff(ends)


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What an occurrence count is worth in a text of some length, against the average length."""
    length = 50 + 50 * lengths * documents // max(terms, 1)
    return 1_000_000_000 * counts // (1000 * counts + 20 * length)


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes | None]]]:
    """The rows (doc_id, text) of a partition in blocks of bounded size, which bounds a worker's memory."""
    ids: list[int] = []
    texts: list[bytes | None] = []
    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(NO_ID if doc_id is None else doc_id)
            texts.append(text.as_py())
            size += len(texts[-1] or b"")
            if len(ids) >= BLOCK_DOCS or size >= BLOCK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(term, df, n): how many documents hold a term, and how often; the null term counts documents with any term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            term, _, counts, lengths = term_counts(texts)
            new = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])) if len(term) else np.zeros(0, int)
            df, n = np.diff(np.append(new, len(term))), np.add.reduceat(counts, new) if len(new) else counts
            own = [pa.array([*term[new].tolist(), None], pa.int64()), pa.array([*df, (lengths > 0).sum()], pa.int64()), pa.array([*n, lengths.sum()], pa.int64())]
            yield pa.RecordBatch.from_arrays(own, ["term", "df", "n"])

    parts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(count, "term bigint, df bigint, n bigint")
    return parts.groupBy("term").agg(F.sum("df").alias("df"), F.sum("n").alias("n"))


def query_terms(queries: DataFrame, frequencies: DataFrame, documents: int) -> DataFrame:
    """(item_id, terms) per row of ``queries`` (item_id, text): its distinct terms that occur in
    documents, as (df, term, weight), the most frequent first."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term, owner, _, _ = term_counts(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(term)], ["query", "term"])

    numbered = stored(queries.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()))
    terms = numbered.select("query", F.col("text").cast("binary")).mapInArrow(distinct, "query bigint, term bigint")
    value = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("df") + 1))).alias("weight")
    known = terms.join(frequencies.filter("term is not null"), "term").groupBy("query")
    known = known.agg(F.sort_array(F.collect_list(F.struct("df", "term", value)), asc=False).alias("terms"))
    return numbered.join(known, "query").select("query", "item_id", "terms")


def frequent_pairs(queries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of terms next to each other by frequency in many queries, and the terms' weights.

    These have the longest lists and the lowest bounds, where knowing them jointly saves most.
    """
    steps = F.sequence(F.lit(0), F.floor(F.size("terms") / 2).cast("int") - 1)
    both = F.transform(steps, lambda i: F.struct(F.get("terms", 2 * i).alias("a"), F.get("terms", 2 * i + 1).alias("b")))
    pairs = queries.filter(F.size("terms") > 1).select(F.inline(both)).groupBy("a", "b").count()
    rows = pairs.orderBy(F.desc("count"), "a", "b").limit(MOST_PAIRS).collect()
    both = [[(t.term, t.weight) for t in (r.a, r.b)] for r in rows]
    found = np.array(both, dtype=np.int64).reshape(-1, 2, 2)
    return found[:, :, 0], found[:, :, 1]


def build_index(docs: DataFrame, path: str, expected: DataFrame) -> SearchIndex:
    """Index every row of ``docs`` (doc_id, text) in the new folder ``path``.

    ``expected`` holds queries (item_id, text) like those to come; they decide
    which pairs get joint bounds, which changes the work of a search but never
    its result.  Null and wordless texts hold no term and are never found.
    """
    spark = docs.sparkSession
    document_frequencies(docs).write.parquet(f"{path}/frequencies")
    frequencies = spark.read.parquet(f"{path}/frequencies")
    total = frequencies.filter("term is null").first()
    documents, terms = (total.df, total.n) if total else (0, 0)
    pairs, weights = frequent_pairs(query_terms(expected, frequencies, documents))
    index = SearchIndex(path, documents, terms, pairs)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            yield index_block(ids, texts, index, weights)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(blocks, BLOCK)
    rows.write.parquet(f"{path}/blocks")
    return index


def index_block(ids: list[int], texts: list[bytes | None], index: SearchIndex, weights: np.ndarray) -> pa.RecordBatch:
    term, doc, counts, lengths = term_counts(texts)
    value = impacts(counts, lengths[doc], index.documents, index.terms)
    terms, starts = np.unique(term, return_index=True)
    largest = np.maximum.reduceat(value, starts) if len(terms) else value
    starts = np.append(starts, len(term))
    place = np.zeros(len(ids), dtype=np.int64)
    pair_docs, pair_largest = [], np.zeros(len(index.pairs), dtype=np.int64)
    at, held = find(terms, index.pairs)
    for i in np.flatnonzero(held.all(axis=1)):
        (a, b), (x, y) = at[i], weights[i]
        place[doc[starts[a] : starts[a + 1]]] = np.arange(starts[a], starts[a + 1]) + 1
        second = np.arange(starts[b], starts[b + 1])
        first = place[doc[second]]
        second, first = second[first > 0], first[first > 0] - 1
        place[doc[starts[a] : starts[a + 1]]] = 0
        if len(first):
            pair_docs.append((i, doc[second]))
            pair_largest[i] = (x * value[first] + y * value[second]).max()
    sizes = np.zeros(len(index.pairs), dtype=np.int64)
    sizes[[i for i, _ in pair_docs]] = [len(d) for _, d in pair_docs]
    columns = {
        "ids": np.array(ids, np.int64),
        "terms": terms,
        "starts": starts.astype(np.int32),
        "docs": doc.astype(np.uint16),
        "impacts": value.astype(np.int32),
        "largest": largest.astype(np.int32),
        "pair_starts": np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
        "pair_docs": np.concatenate([np.zeros(0, int), *[d for _, d in pair_docs]]).astype(np.uint16),
        "pair_largest": pair_largest,
    }
    return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns.values()], list(columns))


def find(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted terms stand among the sorted ``terms``, and whether they do at all."""
    at = np.searchsorted(terms, wanted)
    at[at == len(terms)] = 0
    return at, terms[at] == wanted if len(terms) else np.zeros(wanted.shape, bool)


class Block(NamedTuple):
    """A stored block's arrays; see ``index_block``."""

    ids: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    largest: np.ndarray
    pair_starts: np.ndarray
    pair_docs: np.ndarray
    pair_largest: np.ndarray

    @classmethod
    def of(cls, row: dict[str, bytes]) -> Block:
        kinds = (np.int64, np.int64, np.int32, np.uint16, np.int32, np.int32, np.int32, np.uint16, np.int64)
        return cls(*(np.frombuffer(row[name], kind) for name, kind in zip(cls._fields, kinds, strict=True)))


@dataclass
class Query:
    """A query's terms in units of one term, or of a pair whose joint bound the index knows."""

    number: int
    terms: np.ndarray
    weights: np.ndarray
    units: np.ndarray  # (units, 2) term numbers, twice the same for single terms
    pairs: np.ndarray  # the index's pair number of each unit, or -1

    @classmethod
    def of(cls, number: int, terms: list, known: dict[tuple[int, int], int]) -> Query:
        units, pairs, at = [], [], 0
        while at < len(terms):
            pair = known.get((terms[at].term, terms[at + 1].term), -1) if at + 1 < len(terms) else -1
            units.append((at, at + (pair >= 0)))
            pairs.append(pair)
            at += 1 + (pair >= 0)
        return cls(number, np.array([t.term for t in terms]), np.array([t.weight for t in terms]), np.array(units), np.array(pairs))


def candidates(block: Block, query: Query, at: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """Documents of the block that may score ``least`` or more.

    ``at`` and ``bounds`` give each term's place in the block and its largest
    contribution, 0 if absent.  Units are ordered by bound.  Documents whose
    terms all lie in the lowest units, with bounds below ``least`` together,
    are out.  So are those that hold only one term of a higher unit, if that
    cannot make up for the lower units: then its documents with both terms remain.
    """
    one = bounds[query.units].max(axis=1)
    joint = np.where(query.pairs >= 0, block.pair_largest[query.pairs] if len(block.pair_largest) else 0, 0)
    both = np.maximum(one, joint)
    order = np.argsort(both)
    reach = np.cumsum(both[order])
    found = np.zeros(len(block.ids), dtype=bool)
    for unit, total in zip(order[reach >= least], reach[reach >= least], strict=True):
        if query.pairs[unit] >= 0 and total - both[unit] + one[unit] < least:
            a, b = block.pair_starts[query.pairs[unit] : query.pairs[unit] + 2]
            found[block.pair_docs[a:b]] = True
            continue
        for term in set(query.units[unit].tolist()):
            if bounds[term]:
                found[block.docs[block.starts[at[term]] : block.starts[at[term] + 1]]] = True
    return np.flatnonzero(found)


def scores(block: Block, query: Query, at: np.ndarray, bounds: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Exact scores of some documents."""
    total = np.zeros(len(block.ids), dtype=np.int64)
    for term in np.flatnonzero(bounds):
        a, b = block.starts[at[term]], block.starts[at[term] + 1]
        own, value = block.docs[a:b], block.impacts[a:b]
        if 16 * len(docs) < b - a:
            place, held = find(own, docs)
            total[docs[held]] += query.weights[term] * value[place[held]].astype(np.int64)
        else:
            total[own] += query.weights[term] * value.astype(np.int64)
    return total[docs]


def search(index: SearchIndex, queries: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents for each of ``queries`` (item_id, text).

    A score sums, over the query's distinct terms, weight times impact; only
    scores above 0 count and equal ones are ordered by doc_id, null last.  Rows
    equal in item_id and text are one query; others with the same item_id are
    answered and ranked on their own.  Queries are sent to the workers in
    chunks, and each worker keeps the k best of what it has read.
    """
    spark = queries.sparkSession
    frequencies = spark.read.parquet(f"{index.path}/frequencies")
    asked = stored(query_terms(queries, frequencies, index.documents))
    known = {pair: i for i, pair in enumerate(map(tuple, index.pairs.tolist()))}
    best = spark.createDataFrame([], "query bigint, doc_id bigint, score bigint")
    for chunk in _chunks(asked, known):
        best = best.unionByName(_search_chunk(spark, index, chunk, k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc())
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return ranked.join(asked.select("query", "item_id"), "query").select("item_id", "rank", doc_id, "score")


def _chunks(asked: DataFrame, known: dict[tuple[int, int], int]) -> Iterator[list[Query]]:
    chunk: list[Query] = []
    size = 0
    for row in asked.select("query", "terms").toLocalIterator():
        chunk.append(Query.of(row.query, row.terms, known))
        size += len(row.terms)
        if size >= CHUNK_TERMS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _search_chunk(spark: SparkSession, index: SearchIndex, chunk: list[Query], k: int) -> DataFrame:
    sent = spark.sparkContext.broadcast(chunk)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.of(row)
                for i, query in enumerate(asked):
                    ids, top = best[i]
                    at, held = find(block.terms, query.terms)
                    if not held.any():
                        continue
                    bounds = np.where(held, query.weights * block.largest[at], 0)
                    least = int(top[-1]) if len(top) == k else 1
                    docs = candidates(block, query, at, bounds, least)
                    if len(docs):
                        found = scores(block, query, at, bounds, docs)
                        ids = np.concatenate([ids, block.ids[docs[found >= least]]])
                        top = np.concatenate([top, found[found >= least]])
                        order = np.lexsort((ids, -top))[:k]
                        best[i] = ids[order], top[order]
        for query, (ids, top) in zip(asked, best, strict=True):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query.number)), pa.array(ids), pa.array(top)], ["query", "doc_id", "score"])

    return stored(spark.read.parquet(f"{index.path}/blocks").mapInArrow(search_blocks, "query bigint, doc_id bigint, score bigint"))
