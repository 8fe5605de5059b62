"""The trie of conversations against one built turn by turn, on conversations made up for these tests."""

import hashlib

import numpy as np
import pytest

from talentflow.llm import prefix_trie


def trie_by_hand(conversations: dict) -> list[tuple]:
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = sorted(c for c in own if len(conversations[c]) == len(path))
        children = sum(len(p) == len(path) + 1 for p in below)
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        out.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children, len(leaves), saved, digest))
    return sorted(out, key=str)


def found(spark, conversations, conv_ids=None):
    rows = [(c, i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie.shared_beginnings(turns, ids).collect()), key=str)


@pytest.mark.parametrize(("piece", "block"), [(256, 1 << 17), (3, 40)])
def test_trie_equals_one_built_by_hand(spark, monkeypatch, piece, block):
    """Small pieces and blocks cut conversations and groups of copies in many places."""
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    draw = np.random.default_rng(3)
    conversations = {}
    for c in range(120):
        conversations[int(c * 7 % 120)] = [("user" if i % 2 else "", "é" * int(draw.integers(0, 3))) for i in range(draw.integers(0, 9))]
    conversations |= {500 + i: [("a", "copy"), ("b", "copy"), ("a", "copy"), ("b", "end")] for i in range(60)}
    conversations |= {900: [("a", "copy")] * 30, 901: [("a", "copy")] * 29 + [("", "")]}
    assert found(spark, conversations) == trie_by_hand(conversations)


def test_odd_conversations(spark):
    assert found(spark, {}) == []
    assert found(spark, {4: [], 2: []}) == trie_by_hand({4: [], 2: []})
    rows = [(None, None, None, None), (None, 1, "a", "b"), (3, None, "", ""), (3, 1, "a", "b"), (3, 1, "a", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = prefix_trie.shared_beginnings(turns).orderBy("depth").collect()
    assert [(r.depth, r.n_convs, r.n_children) for r in nodes] == [(0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 0)]


def test_each_prefix_finds_its_own_interval():
    draw = np.random.default_rng(8)
    values = draw.integers(0, 5, 77)
    table = prefix_trie.SparseTable(values)
    first = draw.integers(0, 77, 200)
    last = np.minimum(first + draw.integers(0, 77, 200), 76)
    assert table.least(first, last).tolist() == [values[a : b + 1].min() for a, b in zip(first, last, strict=True)]
