"""Cosines between two blocks of word vectors, and each vector's best partners."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np

#: Words multiplied as one matrix, and pairs of single entries multiplied at once: both bound the memory.
COLUMNS, PAIRS = 512, 2_000_000
#: Words that this share of all pairs have in common go into a matrix.
FREQUENT = 1e-3


def cosines(ids_a: Sequence, weights_a: Sequence, ids_b: Sequence, weights_b: Sequence) -> np.ndarray:
    """The product of every unit vector of block a with every one of block b.

    Frequent words are multiplied as matrices; for the others, which few vectors
    have, only the entries that meet are multiplied.
    """
    shape = len(ids_a), len(ids_b)
    shared = np.intersect1d(np.concatenate(ids_a), np.concatenate(ids_b))
    out = np.zeros(shape)
    if not len(shared):
        return out

    def entries(ids, weights):
        row, word, weight = np.repeat(np.arange(len(ids)), [len(i) for i in ids]), np.concatenate(ids), np.concatenate(weights)
        at = np.minimum(np.searchsorted(shared, word), len(shared) - 1)
        known = shared[at] == word
        return row[known], at[known], weight[known]

    sides = [entries(ids_a, weights_a), entries(ids_b, weights_b)]
    met = np.prod([np.bincount(at, minlength=len(shared)) for _, at, _ in sides], axis=0)
    order = np.argsort(-met, kind="stable")
    place, met = np.argsort(order), met[order]
    sides = [(row[by], place[at][by], weight[by]) for row, at, weight in sides for by in [np.argsort(place[at], kind="stable")]]

    def part(side, first, last):
        row, column, weight = side
        i, j = np.searchsorted(column, [first, last])
        return row[i:j], column[i:j] - first, weight[i:j]

    frequent = int((met > FREQUENT * out.size).sum())
    for first in range(0, frequent, COLUMNS):
        last = min(first + COLUMNS, frequent)
        matrices = [np.zeros((n, last - first)) for n in shape]
        for matrix, side in zip(matrices, sides, strict=True):
            row, column, weight = part(side, first, last)
            matrix[row, column] = weight
        out += matrices[0] @ matrices[1].T
    group = np.cumsum(met[frequent:]) // PAIRS
    edges = frequent + np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        (row_a, column_a, weight_a), (row_b, column_b, weight_b) = part(sides[0], first, last), part(sides[1], first, last)
        partners = np.bincount(column_b, minlength=last - first)
        times = partners[column_a]
        begins = (np.cumsum(partners) - partners)[column_a] - (np.cumsum(times) - times)
        b = np.repeat(begins, times) + np.arange(times.sum())
        cells = np.repeat(row_a, times) * shape[1] + row_b[b]
        out += np.bincount(cells, np.repeat(weight_a, times) * weight_b[b], minlength=out.size).reshape(shape)
    # Equal cosines must stay equal, in whatever order they were summed up.
    return np.where(out > 1e-9, np.round(out, 12), out)


def best_partners(similarity: np.ndarray, companies: Sequence[str], k: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, columns) of each row's greatest values above 0: at most k columns of one company and 2 * k in all.

    Equal values are taken in the order of the columns.  The ``first`` greatest
    are looked at alone, the others only if these don't suffice.
    """
    top = np.argpartition(-similarity, first - 1, axis=1)[:, :first] if first < similarity.shape[1] else None

    def chosen(values: np.ndarray, among: np.ndarray) -> list[int]:
        taken, of = [], Counter()
        for c in among[np.argsort(-values[among], kind="stable")].tolist():
            if of[companies[c]] < k:
                of[companies[c]] += 1
                taken.append(c)
                if len(taken) == 2 * k:
                    break
        return taken

    rows, columns = [], []
    for r, values in enumerate(similarity):
        taken = []
        if top is not None:
            # Others may equal the least of the first, so those that equal it are left for later.
            near = np.sort(top[r])
            taken = chosen(values, near[values[near] > max(values[near].min(), 0)])
        if len(taken) < 2 * k:
            taken = chosen(values, np.flatnonzero(values > 0))
        rows += [r] * len(taken)
        columns += taken
    return np.array(rows, dtype=int), np.array(columns, dtype=int)
