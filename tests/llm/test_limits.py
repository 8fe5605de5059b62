"""Rare and extreme inputs of the corpus operators, made up for these tests."""

import os

import numpy as np

from talentflow.llm import decontamination, exact_dedup, language_model, packing
from talentflow.llm.labels import labelled_sample
from pyspark.sql import functions as F


def test_counts_never_saturate():
    counts = np.array([2**24, 2**31, 2**40 + 1, 2**62])
    levels = language_model.level_of(counts)
    near = language_model.LEVEL_COUNTS[levels] / counts
    assert len(set(levels)) == 4 and ((near > 0.5) & (near < 2)).all()
    bits = np.frombuffer(language_model.fill_segment(np.arange(4, dtype=np.uint64), levels), np.uint8)
    held = language_model.CountFilter(bits, np.zeros(1, np.int64), np.array([8 * len(bits)], np.uint64))
    assert (held.levels(np.arange(4, dtype=np.uint64)) >= levels).all()


def test_one_huge_text_costs_only_itself(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, F.repeat(F.lit("x"), 2000)).otherwise(F.concat(F.lit("t"), "id")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("good"))
    sample = labelled_sample(docs, labels, "good", F.lit(True), per_class=20, most_bytes=3000, longest=1000)
    assert sorted(sample.ids) == [i for i in range(40) if i % 4]


def test_names_of_special_tokens_are_encoded_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encode = Tokenizer.from_file(path), packing.TokenEncoder(path)
    draw = np.random.default_rng(2)
    parts = ["<|endoftext|>", "hello", "é", " ", "  ", "\n", "<|end", "x,"]
    for _ in range(300):
        text = "".join(parts[i] for i in draw.integers(0, len(parts), 12))
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_small_test_items_are_always_found(spark):
    items = [(1, "one two three"), (2, "Solo"), (3, "a b c d e"), (4, "a b c d e f"), (5, "..."), (6, "p q r s t u v w x y")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    filler = " ".join(f"word{n}" for n in range(300))
    texts = {0: "one, TWO three", 1: f"{filler} a b c d e", 2: f"a b c d e f {filler}", 3: "one two", 4: f"{filler} solo {filler}", 5: f"p q r s t u v w x z {filler}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect())
    assert found == [(0, 1), (1, 3), (2, 3), (2, 4), (4, 2), (5, 6)]


def test_very_long_texts_are_compared_whole(spark):
    """Texts of 24 million characters that differ in the last one."""
    long = F.repeat(F.lit("long té\n"), 3_000_000)
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 2, F.concat(long, F.lit("x"))).otherwise(F.concat(long, F.lit("y"))).alias("text"))
    found = sorted((r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect())
    assert found == [(0, 1, 2), (1, 1, 2), (2, 2, 1)]
