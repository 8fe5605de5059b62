"""Postings that resemble each other, by the cosine between their weighted words.

Postings draw on the same few thousand words, so nearly every pair shares some
and rare words alone don't find the best partners.  All texts are therefore
compared, block by block: a task multiplies two blocks of bounded size and keeps
each text's best partners only.  No pair is ever written out as a row before.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions import cosines as blocks
from talentflow.functions.text import slug_from_link
from talentflow.functions.topn import top_n_per_group
from talentflow.operators.exports import latest_export
from talentflow.session import stored
from talentflow.sinks.serving import with_row_index

# The comparison travels to the executors by value, so they need not have
# this package installed.
cloudpickle.register_pickle_by_value(blocks)

#: Texts in a block; a task holds a number for every pair of two blocks.
BLOCK = 2048
#: Partners of a text in a block that are looked at first.
FIRST_POSTINGS = 64


def posting_words(exports: DataFrame) -> DataFrame:
    """(link_url, slug, words) of current postings with a description; ``slug`` is '' if the link names no company."""
    described = F.min(F.when(F.col("job_description") != "", F.col("job_description"))).alias("description")
    posts = latest_export(exports).groupBy("link_url").agg(described, F.min("job_name").alias("title")).filter("description is not null")
    found = F.regexp_extract_all(F.concat_ws(" ", "title", "description"), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return posts.select("link_url", F.coalesce(slug_from_link(F.col("link_url")), F.lit("")).alias("slug"), F.sort_array(F.transform(found, F.lower)).alias("words"))


def text_vectors(texts: DataFrame, postings: int) -> DataFrame:
    """Unit vectors (text, ids, weights) of ``texts`` (text, copies, words).

    A word weighs its count times ln(postings / postings with it).  A text whose
    words all occur everywhere has no vector.
    """
    counts = texts.select("text", "copies", F.explode("words").alias("word")).groupBy("text", "copies", "word").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.sum("copies").alias("df")).filter(F.col("df") < postings)
    weighted = counts.join(spread, "word").withColumn("weight", F.col("n") * F.log(postings / F.col("df")))
    entry = F.struct(F.xxhash64("word").alias("word"), "weight")
    rows = weighted.groupBy("text").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    length = F.sqrt(F.aggregate("entries", F.lit(0.0), lambda total, e: total + e["weight"] * e["weight"]))
    rows = rows.withColumn("length", length)
    return rows.select("text", F.col("entries.word").alias("ids"), F.transform("entries", lambda e: e["weight"] / F.col("length")).alias("weights"))


def similar_texts(vectors: DataFrame, k: int) -> DataFrame:
    """(a, b, similarity): for every text a the texts b that may be among its k best of other companies.

    ``vectors`` (text, company, ids, weights) name the company that alone uses
    a text, or '' for several.  Whichever company is left out, k remain of the
    best 2 * k if no more than k of them are of one company.
    """
    n_blocks, first = vectors.count() // BLOCK + 1, FIRST_POSTINGS
    dealt = vectors.withColumn("block", F.pmod("text", F.lit(n_blocks)).cast("int"))
    left = dealt.withColumns({"x": F.col("block"), "y": F.explode(F.sequence("block", F.lit(n_blocks - 1)))})
    right = dealt.withColumns({"y": F.col("block"), "x": F.explode(F.sequence(F.lit(0), "block"))})

    def compare(key: tuple, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"a": [], "b": [], "company": [], "similarity": []})
        a, b = a.sort_values("text", ignore_index=True), b.sort_values("text", ignore_index=True)
        both = blocks.cosines(a["ids"], a["weights"], b["ids"], b["weights"])
        found = []
        for of, others, similarity in [(a, b, both), (b, a, both.T)][: 1 if key[0] == key[1] else 2]:
            i, j = blocks.best_partners(similarity, others["company"].tolist(), k, first)
            partners = others.iloc[j]
            found.append(pd.DataFrame({"a": of["text"].to_numpy()[i], "b": partners["text"].to_numpy(), "company": partners["company"].to_numpy(), "similarity": similarity[i, j]}))
        return pd.concat(found)

    found = left.groupBy("x", "y").cogroup(right.groupBy("x", "y")).applyInPandas(compare, "a bigint, b bigint, company string, similarity double")
    for keys, most in ((["a", "company"], k), (["a"], 2 * k)):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("similarity"), "b"))
        found = found.withColumn("place", place).filter(F.col("place") <= most)
    return found.select("a", "b", "similarity")


def similar_postings(exports: DataFrame, k: int = 5) -> DataFrame:
    """(link_url, rank, similar_url, similarity): each current posting's k most similar ones of other companies.

    Equal similarities are ordered by link.  Postings with the same words are
    compared once, however many there are: such a group offers the links that
    any company can need, at most k of one company and 2 * k in all.
    """
    posts = posting_words(exports)
    posts = stored(posts.withColumn("digest", F.md5(F.array_join("words", " "))))
    low, high = F.min("slug"), F.max("slug")
    company = F.when(low == high, F.concat(F.lit("/"), low)).otherwise("").alias("company")
    texts = posts.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), company, F.min("link_url").alias("link"), F.first("words").alias("words"))
    # Numbered by link, so that the numbers order equal similarities as links do.
    texts = stored(with_row_index(texts.orderBy("link")).withColumnRenamed("_idx", "text"))
    vectors = text_vectors(texts, posts.count()).join(texts.select("text", "company"), "text")
    found = similar_texts(stored(vectors), k)
    posts = posts.drop("words").join(texts.select("digest", "text"), "digest")

    own = top_n_per_group(posts.select("text", "slug", "link_url"), ["text", "slug"], [F.col("link_url")], k, F.xxhash64("link_url")).drop("_k")
    offered = top_n_per_group(own, ["text"], [F.col("link_url")], 2 * k, F.xxhash64("link_url"))
    offered = offered.select(F.col("text").alias("b"), F.col("slug").alias("other"), F.col("link_url").alias("similar_url"))
    users = posts.select(F.col("text").alias("a"), "slug").distinct()
    partners = users.join(found, "a").join(offered, "b").filter("slug != other")
    order = Window.partitionBy("a", "slug").orderBy(F.desc("similarity"), "similar_url")
    best = partners.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    best = best.select(F.col("a").alias("text"), "slug", "rank", "similar_url", "similarity")
    return posts.select("link_url", "text", "slug").join(best, ["text", "slug"]).select("link_url", "rank", "similar_url", "similarity")
