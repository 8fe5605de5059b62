"""Line removal and ranked search on small corpora, made up for these tests, against brute force."""

import hashlib
import math
import re
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentflow.llm import lexical_search, line_dedup, queries
from talentflow.session import checkpoint_root

from conftest import data_root

ODD = [None, "", "\n", "Same Line\nown 1", " same line\t\nown 2", "SAME LINE\n\nown 3\nsame line", "É é\nÉ é", "x" * 30_000 + "\nsame line", "\x1fsame line"]


def new_path(spark) -> str:
    return f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex}"


def documents(spark, texts):
    """Texts with ids, beside columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, t, "key", i) for i, t in enumerate(texts)], "doc_id long, text string, key string, n long")


def line_key(line):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line).strip(" \t\n\x0b\x0c\r")


def lines_by_hand(texts, counted, least):
    """What stays of ``texts`` where ``counted`` texts decide which lines are frequent."""
    holders = Counter(k for t in counted for k in {line_key(x) for x in (t or "").split("\n")} if k)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if holders[line_key(x)] < least]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def found_lines(docs, index):
    rows = line_dedup.without_frequent_lines(docs, index).orderBy("doc_id").collect()
    return [(r.text, r.n_lines, r.n_dropped) for r in rows]


def test_lines_of_many_documents_go(spark):
    docs = documents(spark, ODD)
    index = line_dedup.update_index(spark, new_path(spark), added=docs, min_docs=3)
    assert found_lines(docs, index) == lines_by_hand(ODD, ODD, 3)
    none = line_dedup.update_index(spark, new_path(spark), added=docs.limit(0), min_docs=3)
    assert found_lines(docs.limit(0), none) == []
    long = line_dedup.update_index(spark, new_path(spark), added=docs, min_docs=2, min_chars=10)
    assert found_lines(docs, long) == [(t or "", (t or "").count("\n") + 1, 0) for t in ODD]


def test_removing_documents_undoes_their_addition(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 100)
    monkeypatch.setattr(line_dedup, "BLOCK_BYTES", 200_000)  # several blocks of filters
    draw = np.random.default_rng(5)
    texts = ["\n".join(f"Line {n}" for n in draw.zipf(1.3, 40) % 3000) for _ in range(300)]
    first, more = documents(spark, texts), documents(spark, texts[:150])
    one = line_dedup.update_index(spark, new_path(spark), added=first, min_docs=4)
    assert found_lines(first, one) == lines_by_hand(texts, texts, 4)
    two = line_dedup.update_index(spark, new_path(spark), one, added=more)
    assert found_lines(first, two) == lines_by_hand(texts, texts + texts[:150], 4)
    back = line_dedup.update_index(spark, new_path(spark), two, removed=more)
    assert found_lines(first, back) == lines_by_hand(texts, texts, 4)
    fewer = line_dedup.update_index(spark, new_path(spark), back, removed=more)
    assert found_lines(first, fewer) == lines_by_hand(texts, texts[150:], 4)


def test_cuckoo_filters_forget_and_grow():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-(2**63), 2**63 - 1, (2, 40_000))
    cells = np.zeros((line_dedup.BUCKETS, line_dedup.SLOTS), np.uint16)
    cells = line_dedup.changed_filter(cells, a, b, np.ones(len(a), bool))
    assert cells.shape[1] > line_dedup.SLOTS and np.count_nonzero(cells) == len(a)
    assert line_dedup.FilterBlock(1, 0, cells, np.zeros(0, line_dedup.PAIR)).matches(a, b).all()
    cells = line_dedup.changed_filter(cells, a[:30_000], b[:30_000], np.zeros(30_000, bool))
    assert np.count_nonzero(cells) == 10_000
    block = line_dedup.FilterBlock(1, 0, cells, np.zeros(0, line_dedup.PAIR))
    assert block.matches(a[30_000:], b[30_000:]).all() and block.matches(a[:30_000], b[:30_000]).mean() < 0.01


def test_rare_lines_that_look_frequent_stay(spark):
    """With so many rare lines, some share a filter entry with a frequent one."""
    texts = [f"shared {i % 2000}\nown {i}" for i in range(6000)] + ["\n".join(f"rare {n}" for n in range(60_000))]
    docs = documents(spark, texts)
    index = line_dedup.update_index(spark, new_path(spark), added=docs, min_docs=3)
    assert index.read(spark, "filters").filter("rare is not null").count() > 0
    assert found_lines(docs, index) == lines_by_hand(texts, texts, 3)


def test_the_line_job_covers_all_documents(spark):
    base = str(data_root() / "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").orderBy("doc_id").collect()
    rows = queries.drop_repeated_lines(spark, base).orderBy("doc_id").collect()
    expected = lines_by_hand([r.text for r in docs], [r.text for r in docs], 10)
    assert [r.doc_id for r in rows] == [r.doc_id for r in docs]
    assert [tuple(r)[1:] for r in rows] == [(n, d, hashlib.sha256(t.encode()).hexdigest()) for t, n, d in expected]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked_by_hand(docs, items, k):
    """Scores of all documents for all items, by the formula."""
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in held]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        found = []
        for (i, c), n in zip(held, lengths, strict=True):
            score = 0
            for t in set(terms_of(text)) & set(c):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += w * (10**9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * n * n_docs // total)))
            if score > 0:
                found.append((-score, i is None, i, score))
        out |= {(item, rank, i, score) for rank, (_, _, i, score) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize("block", [2048, 7])
def test_search_equals_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    draw = np.random.default_rng(block)
    words = [f"W{i}" if i % 3 else f"é{i}" for i in range(300)]
    made = [" ".join(words[n] for n in draw.zipf(1.2, draw.integers(1, 60)) % 300) for _ in range(400)]
    texts = [*made, None, "", "--", "w1", "W1", "w1 " * 5000, made[0], made[0]]
    items = [(i, " ".join(words[n] for n in draw.zipf(1.2, 12) % 300)) for i in range(25)]
    items += [(90, None), (91, ""), (92, "unseen"), (93, "w1"), (94, made[0]), (94, made[0])]
    docs, asked = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    index = lexical_search.build_index(docs, new_path(spark), asked)
    assert len(index.pairs)
    rows = lexical_search.search(index, asked, k=10).collect()
    assert sorted(map(tuple, rows)) == sorted(ranked_by_hand(list(enumerate(texts)), items, 10))
    others = spark.createDataFrame([(7, "w2 w4 é3 w5 w1")], "item_id long, text string")  # pairs not known beforehand
    assert set(map(tuple, lexical_search.search(index, others, k=10).collect())) == ranked_by_hand(list(enumerate(texts)), [(7, "w2 w4 é3 w5 w1")], 10)


def test_search_of_nothing(spark):
    docs, none = documents(spark, ["a b", None]), spark.createDataFrame([], "item_id long, text string")
    for indexed, asked in ((docs, none), (docs.limit(0), docs.select(F.col("doc_id").alias("item_id"), "text"))):
        index = lexical_search.build_index(indexed, new_path(spark), asked)
        assert lexical_search.search(index, asked).count() == 0
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    index = lexical_search.build_index(unnamed, new_path(spark), none)
    found = lexical_search.search(index, spark.createDataFrame([(1, "A")], "item_id long, text string")).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(1, 1, None)]


def test_joint_bounds_skip_documents_that_single_ones_keep(spark):
    """Two terms that peak in different documents reach less together than their peaks suggest."""
    texts = ["a a a a a a a a a b", "b b b b b b b b b a", *["a b x"] * 3, *["c"] * 20, "rare"]
    query = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    index = lexical_search.build_index(documents(spark, texts).coalesce(1), new_path(spark), query)
    block = lexical_search.Block.of(spark.read.parquet(f"{index.path}/blocks").first().asDict())
    at, held = lexical_search.find(block.terms, index.pairs[0])
    assert held.all() and len(block.pair_docs) == 5
    weights = spark.read.parquet(f"{index.path}/frequencies").filter(F.col("term").isin(index.pairs[0].tolist())).count()
    assert weights == 2
    w = math.floor(1000 * math.log((2 * index.documents + 2) / 11))
    assert 0 < block.pair_largest[0] < w * block.largest[at].astype(int).sum()
