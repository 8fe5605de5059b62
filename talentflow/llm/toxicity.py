"""Toxicity by nearest labelled examples under exact TF-IDF cosine.

Every word of the examples counts; words that tell the classes apart weigh up to
ten times as much as others.  The examples' vectors lie in an inverted index whose
postings are cut into blocks of examples.  Each term knows its largest weight per
block, so a query bounds a block's best cosine before reading it and skips blocks
that cannot reach the neighbours found so far; the neighbours are exact all the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.llm.labels import Sample
from talentflow.llm.words import NON_LETTERS, word_hashes

RESULT = "struct<score:double,similarity:double,evidence:array<bigint>>"


def word_strengths(sample: Sample, least: float = 0.1, chi_square: float = 28.0, factor: float = 3.0) -> tuple[np.ndarray, np.ndarray]:
    """(sorted hashes of the sample's words, how well each tells the classes apart, from ``least`` to 1).

    A word's strength grows with the chi-square statistic of its presence and
    is full from ``chi_square`` on, which corresponds to p < 1e-7.  Words whose
    share of documents differs by less than ``factor`` between the classes, as
    common words of longer documents do, have the least strength.
    """
    hashes, ends = word_hashes(sample.texts, NON_LETTERS)
    owner = np.repeat(np.arange(len(sample.texts)), np.diff(ends))
    words, number = np.unique(hashes, return_inverse=True)
    labels = np.array(sample.labels, dtype=float)
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    if not n1 or not n0:
        return words, np.full(len(words), least)
    seen = np.unique(number.astype(np.int64) * len(labels) + owner)
    word, label = seen // len(labels), labels[seen % len(labels)]
    ones = np.bincount(word, weights=label, minlength=len(words))
    zeros = np.bincount(word, minlength=len(words)) - ones
    both, n = ones + zeros, n0 + n1
    statistic = n * (ones * (n0 - zeros) - zeros * (n1 - ones)) ** 2 / (both * np.maximum(n - both, 1) * n0 * n1)
    share1, share0 = (ones + 0.5) / n1, (zeros + 0.5) / n0
    apart = np.maximum(share1 / share0, share0 / share1) >= factor
    return words, np.where(apart, np.clip(statistic / chi_square, least, 1), least)


def vectors(texts: list[bytes | None], words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word numbers, counts) of each text, for words of the vocabulary only."""
    hashes, ends = word_hashes(texts, NON_LETTERS)
    number = np.searchsorted(words, hashes)
    number[number == len(words)] = 0
    known = words[number] == hashes if len(words) else np.zeros(len(hashes), bool)
    kept = np.concatenate([[0], np.cumsum(known)])[ends]
    number = number[known]
    for a, b in zip(kept[:-1], kept[1:], strict=True):
        yield np.unique(number[a:b], return_counts=True) if b > a else (number[:0], number[:0])


def document_frequencies(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each vocabulary word occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, dtype=np.int64)
        for batch in batches:
            for found, _ in vectors(batch.column(0).to_pylist(), words):
                total[found] += 1
            total[-1] += batch.num_rows
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "n"])

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word bigint, n bigint")
    rows = parts.groupBy("word").agg(F.sum("n").alias("n")).toArrow()  # 16 bytes per vocabulary word
    out = np.zeros(len(words) + 1, dtype=np.int64)
    out[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return out[:-1], int(out[-1])


def spans(starts: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from starts[i] to starts[i + 1] for each i of ``numbers``, and how many each has."""
    first = starts[numbers]
    sizes = starts[numbers + 1] - first
    before = np.cumsum(sizes) - sizes
    return np.repeat(first - before, sizes) + np.arange(sizes.sum()), sizes


@dataclass
class ExampleIndex:
    """Block-max inverted index of the labelled examples.

    A cell holds the postings of one word in one block of examples.  Cells lie
    in order of word and block, postings in order of their cells.
    """

    words: np.ndarray
    weights: np.ndarray  # of the words
    labels: np.ndarray
    ids: np.ndarray
    votes: np.ndarray  # how many labelled documents each example stands for
    blocks: int
    word_cells: np.ndarray  # where each word's cells begin
    cell_block: np.ndarray
    cell_largest: np.ndarray
    cell_postings: np.ndarray  # where each cell's postings begin
    examples: np.ndarray
    values: np.ndarray
    empty_score: float

    def unit(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return unit_vector(self.weights, found, counts)

    def nearest(self, found: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(examples, cosines) of the k nearest and all that tie with the last of them."""
        query = self.unit(found, counts)
        cells, sizes = spans(self.word_cells, found)
        weight, block = np.repeat(query, sizes), self.cell_block[cells]
        bounds = np.bincount(block, weights=weight * self.cell_largest[cells], minlength=self.blocks)
        cosines, least = np.zeros(len(self.labels)), 0.0
        best = bounds >= np.partition(bounds, -min(2, self.blocks))[-min(2, self.blocks)]
        # The most promising blocks first; then all others that may still hold a neighbour.
        for chosen in (lambda: best, lambda: ~best & (bounds >= least - 1e-9)):
            read = (chosen() & (bounds > 0))[block]
            postings, sizes = spans(self.cell_postings, cells[read])
            cosines += np.bincount(self.examples[postings], weights=np.repeat(weight[read], sizes) * self.values[postings], minlength=len(cosines))
            if len(cosines) >= k:
                least = np.partition(cosines, len(cosines) - k)[-k]
        who = np.flatnonzero((cosines > 0) & (cosines >= least - 1e-9))
        who = who[np.lexsort((who, -cosines[who]))]
        return who, cosines[who]

    def score(self, found: np.ndarray, counts: np.ndarray, k: int) -> tuple[float, float, list[int]]:
        who, cosine = self.nearest(found, counts, k) if len(found) else (np.zeros(0, int), np.zeros(0))
        if not len(who):
            return self.empty_score, 0.0, []
        votes = cosine * self.votes[who]
        return float(votes @ self.labels[who] / votes.sum()), float(min(1.0, cosine[0])), self.ids[who[:k]].tolist()


def unit_vector(weights: np.ndarray, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    vector = (1 + np.log(counts)) * weights[found]
    return vector / np.sqrt((vector**2).sum())


def build_index(sample: Sample, words: np.ndarray, strengths: np.ndarray, frequencies: np.ndarray, documents: int, block: int = 512) -> ExampleIndex:
    """Index the sample; ``frequencies`` and ``documents`` describe the whole corpus.

    Votes are weighted by how many labelled documents an example stands for,
    so that scores follow the classes' true shares.  A document without any
    vocabulary word gets label 1's weighted share among such examples, or
    among all if there are none.  Examples with the same weightiest word share
    blocks, which keeps the bounds close.
    """
    weights = strengths * (np.log((1 + documents) / (1 + frequencies)) + 1)
    labels = np.array(sample.labels, dtype=float)
    drawn = np.maximum(np.bincount(np.array(sample.labels, dtype=int), minlength=2), 1)
    votes = (np.maximum(sample.totals, 1) / drawn)[np.array(sample.labels, dtype=int)]
    blocks = max(1, -(-len(labels) // block))
    rows, columns, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    heaviest = np.full(len(labels), -1)
    for i, (found, counts) in enumerate(vectors(sample.texts, words)):
        if len(found):
            rows.append(found)
            columns.append(np.full(len(found), i))
            values.append(unit_vector(weights, found, counts))
            heaviest[i] = found[values[-1].argmax()]
    word, example, value = map(np.concatenate, (rows, columns, values))
    place = np.empty(len(labels), dtype=np.int64)
    place[np.argsort(heaviest, kind="stable")] = np.arange(len(labels))
    cell = word * blocks + place[example] // block
    order = np.argsort(cell, kind="stable")
    cells, first = np.unique(cell[order], return_index=True)
    among = np.flatnonzero(heaviest < 0) if (heaviest < 0).any() else np.arange(len(labels))
    return ExampleIndex(
        words,
        weights,
        labels,
        np.array(sample.ids, dtype=np.int64),
        votes,
        blocks,
        np.searchsorted(cells, np.arange(len(words) + 1) * blocks),
        cells % blocks,
        np.maximum.reduceat(value[order], first) if len(first) else value,
        np.append(first, len(cell)),
        example[order],
        value[order],
        float(votes[among] @ labels[among] / votes[among].sum()) if len(among) else 0.0,
    )


def fit(docs: DataFrame, sample: Sample) -> ExampleIndex:
    words, strengths = word_strengths(sample)
    return build_index(sample, words, strengths, *document_frequencies(docs, words))


def toxicity(text: Column, index: ExampleIndex, k: int = 25) -> Column:
    """(score, similarity, evidence) of a text; null counts as empty.

    ``score`` is the share of label 1 among the nearest examples, weighted by
    cosine; ``evidence`` lists their ids, nearest first.
    """

    @F.arrow_udf(RESULT)
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("score", pa.float64()), ("similarity", pa.float64()), ("evidence", pa.list_(pa.int64()))])
        names = ("score", "similarity", "evidence")
        for batch in batches:
            found = vectors(batch.to_pylist(), index.words)
            yield pa.array([dict(zip(names, index.score(*v, k), strict=True)) for v in found], kind)

    return nearest.asNondeterministic()(text.cast("binary"))
