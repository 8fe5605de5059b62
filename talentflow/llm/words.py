"""64-bit word hashes of many texts at once, computed with numpy.

A word's hash depends only on its bytes, so equal words of different texts,
batches and machines get equal hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

WORD_BREAKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is not a letter; bytes of non-ASCII letters belong to words.
NON_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, hence invertible modulo 2**64
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_BLOCK = 1 << 20
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        for name, base in (("up", _STEP), ("down", _BACK)):
            factors = np.full(max(n, _BLOCK + 4096), base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def _blocks(texts: Sequence[bytes | None], breaks: np.ndarray) -> Iterator[tuple[list[int], list[bytes]]]:
    """(text numbers, parts) of about a megabyte; long texts are cut at word breaks."""
    cut = re.compile(b"[" + b"".join(re.escape(bytes([b])) for b in np.flatnonzero(breaks)) + b"]")
    ids: list[int] = []
    parts: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            end = len(text)
            if end - at > _BLOCK:
                found = cut.search(text, at + _BLOCK)
                end = found.start() if found else end
            ids.append(i)
            parts.append(text[at:end])
            size += end - at
            at = end
            if size >= _BLOCK:
                yield ids, parts
                ids, parts, size = [], [], 0
    if parts:
        yield ids, parts


def _hash_block(parts: list[bytes], breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[np.frombuffer(b"".join(parts), dtype=np.uint8)]
    edges = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    solid = ~breaks[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[edges[:-1]] = solid[edges[:-1]]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    last[edges[1:] - 1] = solid[edges[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.diff(np.searchsorted(starts, edges))


def word_hashes(texts: Sequence[bytes | None], breaks: np.ndarray = WORD_BREAKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the offsets where each text's words begin and end.

    A-Z are lower-cased.  Nulls and texts without words have none.
    """
    counts = np.zeros(len(texts), dtype=np.int64)
    found = []
    for ids, parts in _blocks(texts, breaks):
        hashes, words = _hash_block(parts, breaks)
        np.add.at(counts, ids, words)
        found.append(hashes)
    return np.concatenate(found or [np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(counts)])


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, in order."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(width):
        out = mix(out * _STEP + hashes[j : j + n])
    return out
