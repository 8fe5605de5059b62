"""Document quality by a small convolutional network over bytes, in numpy.

Filters of a few bytes' width slide over every byte of a document.  The text
is cut into overlapping chunks; each filter's strongest response is taken per
chunk, and the mean and the maximum over the chunks feed one logistic unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from talentflow.llm.labels import Sample

WIDTH, CHUNK = 4, 512


@dataclass
class ByteNetwork:
    """``filters``: response of each filter to each byte at each of its places (WIDTH, 256, n)."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def pairs(self) -> np.ndarray:
        """Responses to two bytes at a time, which halves the look-ups."""
        first, second = self.filters[0::2], self.filters[1::2]
        return (first[:, :, None, :] + second[:, None, :, :]).reshape(WIDTH // 2, 65536, -1).astype(np.float32)


def byte_pairs(text: bytes) -> np.ndarray:
    """The text, padded at both ends so that every byte meets every place of a filter, as overlapping pairs."""
    data = np.frombuffer(b"\0" * (WIDTH - 1) + text + b"\0" * (WIDTH - 1), dtype=np.uint8).astype(np.int32)
    return data[:-1] * 256 + data[1:]


def chunk_edges(positions: int) -> np.ndarray:
    return np.arange(0, positions, CHUNK)


def pooled(pairs: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Each filter's strongest response per chunk (chunks, n).

    Chunks begin every CHUNK positions; since a filter reads WIDTH bytes, the
    bytes of neighbouring chunks overlap by WIDTH - 1.
    """
    n = len(codes) - (WIDTH - 2)
    out = []
    for at in range(0, n, 64 * CHUNK):
        end = min(n, at + 64 * CHUNK)
        response = pairs[0].take(codes[at:end], axis=0)
        for k in range(1, WIDTH // 2):
            response += pairs[k].take(codes[at + 2 * k : end + 2 * k], axis=0)
        whole = (end - at) // CHUNK
        if whole:
            out.append(response[: whole * CHUNK].reshape(whole, CHUNK, -1).max(axis=1))
        if (end - at) % CHUNK:
            out.append(response[whole * CHUNK :].max(axis=0, keepdims=True))
    return np.concatenate(out)


def probability(network: ByteNetwork, pairs: np.ndarray, text: bytes) -> float:
    active = np.maximum(pooled(pairs, byte_pairs(text)) + network.bias, 0)
    features = np.concatenate([active.mean(axis=0), active.max(axis=0)])
    return float(1 / (1 + np.exp(-np.clip(features @ network.weights + network.offset, -30, 30))))


def fit(sample: Sample, filters: int = 16, rounds: int = 12, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Train on labelled texts with Adam, one document per step group of 16.

    Both classes weigh the same.  Pooling passes a gradient only to the byte
    window that won its chunk, so a step touches few filter entries.  Without
    examples of both classes every document gets the share of label 1 (one
    half without any example).
    """
    draw = np.random.default_rng(seed)
    net = ByteNetwork(draw.normal(0, 0.3, (WIDTH, 256, filters)), np.zeros(filters), draw.normal(0, 0.1, 2 * filters), 0.0)
    labels = np.array(sample.labels, dtype=float)
    share = float(labels.mean()) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        net.weights[:] = 0
        net.offset = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return net
    codes = [byte_pairs(t) for t in sample.texts]
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    values = [net.filters, net.bias, net.weights, np.zeros(1)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(rounds):
        order = draw.permutation(len(codes))
        for at in range(0, len(order), 16):
            pairs = net.pairs()
            slopes = [np.zeros_like(v) for v in values]
            group = order[at : at + 16]
            for i in group:
                _add_slopes(net, pairs, codes[i], labels[i], weight[i] / len(group), slopes)
            step += 1
            for v, g, m, s in zip(values, slopes, first, second, strict=True):
                g += 1e-5 * v
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
            net.offset = float(values[3][0])
    return net


def _add_slopes(net: ByteNetwork, pairs: np.ndarray, codes: np.ndarray, label: float, weight: float, slopes: list) -> None:
    n = len(codes) - (WIDTH - 2)
    response = pairs[0].take(codes[:n], axis=0)
    for k in range(1, WIDTH // 2):
        response += pairs[k].take(codes[2 * k : n + 2 * k], axis=0)
    edges = chunk_edges(n)
    winners = np.stack([response[a : a + CHUNK].argmax(axis=0) + a for a in edges])
    best = np.take_along_axis(response, winners, axis=0) + net.bias
    active = np.maximum(best, 0)
    top = active.argmax(axis=0)
    features = np.concatenate([active.mean(axis=0), active.max(axis=0)])
    error = weight * (1 / (1 + np.exp(-np.clip(features @ net.weights + net.offset, -30, 30))) - label)
    size = len(net.bias)
    back = np.tile(error * net.weights[:size] / len(edges), (len(edges), 1))
    back[top, np.arange(size)] += error * net.weights[size:]
    back *= best > 0
    slopes[1] += back.sum(axis=0)
    slopes[2] += error * features
    slopes[3] += error
    columns = np.broadcast_to(np.arange(size), winners.shape)
    for place in range(WIDTH):
        seen = codes[winners + place // 2 * 2]
        np.add.at(slopes[0][place], (seen >> 8 if place % 2 == 0 else seen & 255, columns), back)


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Probability between 0 and 1 that a text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = network.pairs()
        for batch in batches:
            yield pa.array([probability(network, pairs, t.as_py() or b"") for t in batch], pa.float64())

    return score.asNondeterministic()(text.cast("binary"))
