"""Bounded samples of labelled documents, and blocks of text bytes, for fitting classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Sample:
    """Texts with their labels (0 or 1) and ids, in an order that does not depend on partitioning."""

    texts: list[bytes]
    labels: list[int]
    ids: list[int]
    #: How many usable labels of each class there are, drawn or not.
    totals: tuple[int, int] = (0, 0)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int, most_bytes: int = 32 << 20, longest: int = 1 << 20
) -> Sample:
    """Up to ``per_class`` labelled documents of each class, drawn by a hash of doc_id.

    ``labels`` has doc_id and the 0/1 column ``label``; rows where ``usable``
    (a condition on doc_id) fails, null labels and ids without a document do
    not take part.  Ids are drawn first and broadcast (at most 2 * per_class),
    so no text is shuffled but the chosen ones.  A text of more than ``longest``
    bytes is passed over, which costs only itself; the others are taken in hash
    order while they hold at most ``most_bytes`` bytes together.  Copies of a text
    teach nothing new, so each is returned once per label.
    """
    known = labels.filter(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    known = known.select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("draw")).distinct()
    chosen = known.filter("label = 0").orderBy("draw").limit(per_class)
    chosen = chosen.unionByName(known.filter("label = 1").orderBy("draw").limit(per_class))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id").filter(F.octet_length("text") <= longest)
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy("draw", "label", F.xxhash64("text")))
    rows = found.withColumn("_so_far", so_far).filter(F.col("_so_far") <= most_bytes)
    rows = rows.select("doc_id", "text", "label").toPandas().sort_values("doc_id", kind="stable")
    rows = rows.drop_duplicates(["text", "label"])
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    totals = (counts.get(0, 0), counts.get(1, 0))
    return Sample([bytes(t) for t in rows["text"]], rows["label"].tolist(), rows["doc_id"].tolist(), totals)
