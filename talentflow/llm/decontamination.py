"""Benchmark decontamination: short test items found inside long documents.

Items are partitioned by their number of word shingles, and documents are read
through windows twice as long as the items of each partition, which makes the
sizes comparable.  Windows and items that share a MinHash value are candidates;
a candidate counts if the document really contains enough of the item's
shingles.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.llm.words import shingle_hashes, word_hashes

RESULT = "array<struct<item_id:bigint,containment:double>>"
#: ASCII signs other than letters and digits end a word.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def shingle_set(text: bytes, words: int) -> set[bytes]:
    found = _WORD.findall(text.lower())
    return {b" ".join(found[i : i + words]) for i in range(len(found) - words + 1)}


@dataclass
class ItemIndex:
    """MinHash values of one block of test items, by size partition."""

    words: int
    items: list[tuple[int, set[bytes], int]]  # id, shingles and their width in words
    factors: np.ndarray
    #: Small items by width and the hash of their first shingle.
    small: dict[int, dict[int, list[int]]] = field(default_factory=dict)
    partitions: list[int] = field(default_factory=list)  # most shingles of an item in it, ascending
    owners: list[dict[int, list[int]]] = field(default_factory=list)  # MinHash value and place -> items
    filters: list[np.ndarray] = field(default_factory=list)

    def matches(self, text: bytes, hashes: np.ndarray, least: float) -> list[dict]:
        """Items of which the text, given with its word hashes, contains at least the share ``least``."""
        found = self._large(shingle_hashes(hashes, self.words))
        for width, owners in self.small.items():
            for first in set(shingle_hashes(hashes, width).tolist()) & owners.keys():
                found.update(owners[first])
        if not found:
            return []
        own = {width: shingle_set(text, width) for width in {self.items[i][2] for i in found}}
        shares = ((item, len(shingles & own[width]) / len(shingles)) for item, shingles, width in (self.items[i] for i in sorted(found)))
        return [{"item_id": item, "containment": share} for item, share in shares if share >= least]

    def _large(self, shingles: np.ndarray) -> set[int]:
        """Candidates among the items searched by MinHash."""
        found: set[int] = set()
        if not len(shingles) or not self.partitions:
            return found
        step = self.partitions[0]
        lows = self._lows(shingles, step)
        for size, owners, seen in zip(self.partitions, self.owners, self.filters, strict=True):
            while step < size:
                lows = np.minimum.reduceat(lows, np.arange(0, lows.shape[1], 2), axis=1)
                step *= 2
            windows = np.minimum(lows[:, :-1], lows[:, 1:]) if lows.shape[1] > 1 else lows
            for place, window in zip(*np.nonzero(seen[windows & np.uint32(len(seen) - 1)]), strict=True):
                found.update(owners.get(int(windows[place, window]) << 8 | int(place), ()))
        return found

    def _lows(self, shingles: np.ndarray, step: int) -> np.ndarray:
        """Smallest value per hash function and run of ``step`` shingles."""
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        parts = []
        for at in range(0, len(short), 1 << 14):
            values = short[at : at + (1 << 14)] * self.factors[:, None]
            parts.append(np.minimum.reduceat(values, np.arange(0, values.shape[1], step), axis=1))
        return np.concatenate(parts, axis=1)


def build_index(items: list[tuple[int, bytes]], words: int = 5, hashes: int = 64, least: float = 0.8) -> ItemIndex:
    """Index (item_id, text) pairs for a search by the share ``least``.

    An item so small that all its shingles must be there is looked up by its
    first one, without MinHash, and so is never missed.  An item of fewer than
    ``words`` words is one shingle, its whole word sequence; one without words
    never matches.
    """
    factors = np.random.default_rng(1).integers(1 << 31, 1 << 32, hashes, dtype=np.uint32) | np.uint32(1)
    widths = [min(words, len(_WORD.findall(t.lower()))) for _, t in items]
    index = ItemIndex(words, [(i, shingle_set(t, w) if w else set(), w) for (i, t), w in zip(items, widths, strict=True)], factors)
    sizes = defaultdict(list)
    for number, (_, shingles, width) in enumerate(index.items):
        if shingles and len(shingles) - 1 < least * len(shingles):
            first = shingle_hashes(word_hashes([items[number][1]], SIGNS)[0], width)[0]
            index.small.setdefault(width, {}).setdefault(int(first), []).append(number)
        elif shingles:
            sizes[max(8, 1 << (len(shingles) - 1).bit_length())].append(number)
    for size in sorted(sizes):
        owners = defaultdict(list)
        for number in sizes[size]:
            found, _ = word_hashes([items[number][1]], SIGNS)
            lows = ((shingle_hashes(found, words) >> np.uint64(32)).astype(np.uint32) * factors[:, None]).min(axis=1)
            for place, low in enumerate(lows.tolist()):
                owners[low << 8 | place].append(number)
        seen = np.zeros(1 << max(16, (64 * len(owners)).bit_length()), dtype=bool)
        seen[np.array([key >> 8 for key in owners], dtype=np.int64) & (len(seen) - 1)] = True
        index.partitions.append(size)
        index.owners.append(dict(owners))
        index.filters.append(seen)
    return index


def _contained(text: Column, index: ItemIndex, least: float) -> Column:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))

    @F.arrow_udf(RESULT)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for at in range(0, len(batch), 200):
                texts = batch.slice(at, 200).to_pylist()
                hashes, ends = word_hashes(texts, SIGNS)
                for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
                    out.append(index.matches(text or b"", hashes[a:b], least))
            yield pa.array(out, kind)

    return search.asNondeterministic()(text)


def contained_items(text: Column, benchmark: DataFrame, words: int = 5, least: float = 0.8, block: int = 20_000) -> Column:
    """The test items that a text contains, as an array of (item_id, containment).

    ``benchmark`` has item_id and text.  It is read in blocks of at most
    ``block`` items; each block is one index that is sent to the workers and
    searched with every document.  Items of up to four shingles are always
    found; a longer one, contained to 0.8, is missed by all 64 hash functions
    with a chance below one in 100,000.  Null and empty texts contain nothing,
    null items are nowhere; repeated items each count.
    """
    indexes, items = [], []
    for row in benchmark.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator():
        items.append((row.item_id, bytes(row.text or b"")))
        if len(items) == block:
            indexes.append(build_index(items, words, least=least))
            items = []
    if items or not indexes:
        indexes.append(build_index(items, words, least=least))
    found = [_contained(text.cast("binary"), index, least) for index in indexes]
    return F.concat(*found) if len(found) > 1 else found[0]


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment): one row per document and test item that it contains."""
    found = docs.select("doc_id", contained_items(F.col("text"), benchmark, words, least).alias("found"))
    return found.select("doc_id", F.explode("found").alias("m")).select("doc_id", "m.item_id", "m.containment")
