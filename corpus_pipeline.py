"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and works on what the stage before it
kept.  All but the last return rows of ``docs`` unchanged, extra columns
included.  Null texts count as empty; no rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm import decontamination, exact_dedup, packing, quality, queries, simhash
from talentflow.session import stored
from talentflow.sources.tables import table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier gives 0.3 or more."""
    network = queries.quality_model(docs, table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), network) >= 0.3)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest doc_id.

    Of rows that repeat both a doc_id and its text, one stays.
    """
    kept = exact_dedup.exact_duplicates(docs).filter("kept").select("doc_id", "text_sha256")
    sha = F.sha2(exact_dedup.lower_ascii(F.coalesce(F.col("text"), F.lit(""))), 256)
    return _only(docs, kept, _text_sha256=sha)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest doc_id.

    Documents without an id stay only if their whole group has none; then, and
    where different texts share the smallest doc_id, the text's hash decides.
    """
    kept = simhash.group_representatives(docs, words=4, distance=4)
    return _only(docs, kept, _text_sha256=F.sha2(F.coalesce("text", F.lit("")), 256))


def _only(docs: DataFrame, kept: DataFrame, **more: Column) -> DataFrame:
    """The rows of ``docs`` whose doc_id, and whatever ``more`` computes, stand in ``kept``; repeated ones once."""
    keys = ["doc_id", *more]
    listed = kept.toDF(*[f"_kept_{i}" for i in range(len(keys))])
    marked = docs.withColumns(more)
    same = F.lit(True)
    for i, key in enumerate(keys):
        same &= marked[key].eqNullSafe(listed[f"_kept_{i}"])
    return marked.join(listed, same, "left_semi").dropDuplicates(keys).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontamination.contained_items(F.col("text"), table(spark, sf_dir, "benchmark"))
    return docs.filter(F.size(found) == 0)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids and their places in sequences of 1024 tokens, a row per piece."""
    return packing.packed_documents(docs, queries.tokenizer_file(), queries.END_ID, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_fingerprints),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result before the next."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
