"""Corpus jobs: each reads its tables from a folder and returns the whole result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm import decontamination, exact_dedup, language_id, language_model, lexical_search, licenses, line_dedup, packing, quality, simhash, toxicity, warc
from talentflow.llm.labels import labelled_sample
from talentflow.session import checkpoint_root
from talentflow.sources.tables import table

#: The sequence length and document end of the packed corpus.
SEQUENCE_TOKENS, END_ID = 1024, 2


def in_fold(modulus: int, fold: int) -> Column:
    """Whether a document belongs to a fold: crc32 of its id as text leaves that remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == fold, F.lit(False))


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    docs = table(spark, sf_dir, "documents")
    return packing.packed_documents(docs, tokenizer_file(), END_ID, SEQUENCE_TOKENS, with_ids=False)


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its near-duplicate group."""
    return simhash.near_duplicate_groups(table(spark, sf_dir, "documents"), words=4, distance=4)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return exact_dedup.exact_duplicates(table(spark, sf_dir, "documents"))


def decontaminate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with that item."""
    return decontamination.contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared checkpoint folder and read them back."""
    pages = table(spark, sf_dir, "pages")
    path = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(warc.with_revisits(pages), path, warc.dictionary_for(pages))
    records = warc.read_archives(spark.read.format("binaryFile").load(path), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, sf_dir, "documents")
    model = language_id.fit(docs.filter(~in_fold(5, 0)))
    found = docs.select("doc_id", in_fold(5, 0).alias("held_out"), language_id.language(F.col("text"), model).alias("r"))
    return found.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), F.col("r.similarity").alias("score"), "r.rejected")


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is, by its nearest labelled examples."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    index = toxicity.fit(docs, labelled_sample(docs, labels, "toxic", ~in_fold(4, 2), per_class=2000))
    found = docs.select("doc_id", in_fold(4, 2).alias("held_out"), toxicity.toxicity(F.col("text"), index).alias("r"))
    return found.select("doc_id", "held_out", "r.score", (F.col("r.score") >= 0.3).cast("int").alias("predicted"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.ByteNetwork:
    return quality.fit(labelled_sample(docs, labels, "quality", ~in_fold(5, 0), per_class=600))


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, by a byte network trained on labelled ones."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    score = quality.quality_score(F.col("text"), quality_model(docs, labels))
    found = docs.select("doc_id", in_fold(5, 0).alias("held_out"), score.alias("score"))
    return found.select("*", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def score_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of four fifths of them."""
    docs = table(spark, sf_dir, "documents").select("doc_id", in_fold(5, 1).alias("held_out"), "text")
    return language_model.score_documents(docs, ~F.col("held_out"))


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with the licence's family."""
    docs = table(spark, sf_dir, "documents")
    return licenses.license_notices(docs, licenses.fit(docs))


def drop_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents hold."""
    docs = table(spark, sf_dir, "documents")
    index = line_dedup.update_index(spark, f"{checkpoint_root(spark)}/lines-{uuid.uuid4().hex}", added=docs, min_docs=10)
    left = line_dedup.without_frequent_lines(docs, index)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def search_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    items = table(spark, sf_dir, "benchmark")
    index = lexical_search.build_index(table(spark, sf_dir, "documents"), f"{checkpoint_root(spark)}/search-{uuid.uuid4().hex}", items)
    return lexical_search.search(index, items, k=50)
