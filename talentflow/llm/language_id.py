"""Language identification by the nearest of several centroids per language.

A document is the TF-IDF vector of its three-byte grams.  Each language is
described by a few centroids, found by spherical k-means, since its texts
differ in kind; the closest centroid by cosine names the language, and texts
farther from it than its own examples are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentflow.llm.words import LOWER, NON_LETTERS

GRAMS = 4096
RESULT = "struct<lang:string,similarity:double,rejected:boolean>"
_PLAIN = np.where(NON_LETTERS, np.uint8(32), LOWER)


def gram_counts(text: bytes | None) -> np.ndarray:
    """How often each hashed gram of three bytes occurs; A-Z count as a-z, other ASCII signs as spaces."""
    data = _PLAIN[np.frombuffer(b" " + (text or b"") + b" ", dtype=np.uint8)].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(GRAMS)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    codes = codes[codes != 0x202020] * np.uint32(2654435761) >> np.uint32(20)
    return np.bincount(codes, minlength=GRAMS)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    langs: list[str]
    least: np.ndarray

    def vector(self, text: bytes | None) -> np.ndarray:
        return unit(np.log1p(gram_counts(text)) * self.idf)

    def nearest(self, text: bytes | None) -> tuple[str | None, float, bool]:
        if not self.langs:
            return None, 0.0, True
        cosines = self.centroids @ self.vector(text)
        best = int(cosines.argmax())
        return self.langs[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < self.least[best])


def unit(v: np.ndarray) -> np.ndarray:
    return v / np.maximum(np.sqrt((v * v).sum(axis=-1, keepdims=True)), 1e-12)


def gram_idf(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every gram over all rows of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GRAMS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[:-1] += gram_counts(text.as_py()) > 0
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(GRAMS + 1)), pa.array(total)], ["gram", "n"])

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "gram bigint, n bigint")
    total = np.zeros(GRAMS + 1)
    for row in parts.groupBy("gram").agg(F.sum("n").alias("n")).collect():  # a row per gram
        total[row.gram] = row.n
    return np.log((1 + total[-1]) / (1 + total[:-1])) + 1


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: (centroids, each row's cosine to every centroid).

    It starts from rows at even steps between the most and the least typical
    one, so that a stray text does not get a centroid of its own.
    """
    typical = np.argsort(vectors @ unit(vectors.sum(axis=0)), kind="stable")
    steps = (np.arange(min(k, len(vectors))) + 0.5) / min(k, len(vectors)) * len(vectors)
    centroids = vectors[typical[steps.astype(int)]]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([unit(vectors[own == j].sum(axis=0)) if (own == j).any() else c for j, c in enumerate(centroids)])
    return centroids, vectors @ centroids.T


def fit(docs: DataFrame, per_language: int = 400, clusters: int = 4, rejected: float = 0.005) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or lang do not take part.

    Gram statistics cover every row.  Centroids come from up to
    ``per_language`` texts of each language, drawn by a hash of doc_id; their
    ids are broadcast, so only those texts move.  A centroid rejects what is
    farther away than all but the share ``rejected`` of its own examples.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    idf = gram_idf(known)
    draw = Window.partitionBy("lang", "part").orderBy("draw", "doc_id")
    ids = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("draw")).withColumn("part", F.pmod("draw", F.lit(64)))
    few = ids.withColumn("n", F.row_number().over(draw)).filter(F.col("n") <= -(-per_language // 64))
    texts = known.join(F.broadcast(few.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
    rows = texts.select("lang", F.col("text").cast("binary").alias("text"), "doc_id").toPandas().sort_values(["lang", "doc_id"])
    model = LanguageModel(idf, np.zeros((0, GRAMS)), [], np.zeros(0))
    centroids, least = [], []
    for lang, group in rows.groupby("lang", sort=True):
        own, cosines = cluster(np.stack([model.vector(bytes(t)) for t in group["text"]]), clusters)
        member = cosines.argmax(axis=1)
        for j in range(len(own)):
            near = cosines[member == j, j]
            centroids.append(own[j])
            least.append(np.quantile(near, rejected) if len(near) else 0.0)
            model.langs.append(lang)
    if centroids:
        model.centroids, model.least = np.stack(centroids), np.array(least)
    return model


def language(text: Column, model: LanguageModel) -> Column:
    """(lang, similarity, rejected) of a text: its nearest language, the cosine, and whether it is too far away.

    ``lang`` is ``und`` (undetermined), with similarity 0, for null texts and
    texts without a letter, and null if the model has learned no language.
    """

    @F.arrow_udf(RESULT)
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang", pa.string()), ("similarity", pa.float64()), ("rejected", pa.bool_())])
        names = ("lang", "similarity", "rejected")
        for batch in batches:
            yield pa.array([dict(zip(names, model.nearest(t.as_py()), strict=True)) for t in batch], kind)

    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("similarity"), F.lit(True).alias("rejected"))
    found = nearest.asNondeterministic()(text.cast("binary"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(none)
