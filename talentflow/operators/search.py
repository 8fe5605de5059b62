"""Full-text search over current postings, answered from a stored index.

The index holds a row per word and posting, ordered by word, so a search reads
only the row groups where its words lie.  Scores follow Okapi BM25.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.functions.topn import top_n_per_group
from talentflow.operators.exports import latest_export
from talentflow.session import stored

#: How soon repeated words stop adding to a score, and how much long postings are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """Runs of Unicode letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def write_index(exports: DataFrame, path: str) -> None:
    """Write the index of the newest export's postings below ``path``.

    ``words`` has (word, link_url, times, length) and ``totals`` one row with
    the number of postings and their mean length.  Ranges of (word, link_url)
    spread a word that most postings have over many files.
    """
    texts = [F.max(c).alias(c) for c in ("job_name", "location", "job_description")]
    posts = latest_export(exports).filter("link_url is not null").groupBy("link_url").agg(*texts)
    found = posts.select("link_url", words_of(F.concat_ws(" ", "job_name", "location", "job_description")).alias("words"))
    found = stored(found.withColumn("length", F.size("words")))
    found.agg(F.count(F.lit(1)).alias("postings"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")
    rows = found.select("link_url", "length", F.explode("words").alias("word")).groupBy("word", "link_url", "length").agg(F.count(F.lit(1)).alias("times"))
    rows.repartitionByRange("word", "link_url").sortWithinPartitions("word", "link_url").write.parquet(f"{path}/words")


def search_index(spark: SparkSession, path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """(search, rank, link_url, score): the ``k`` best postings of each search, from the index at ``path``.

    Case, order and repetition of a search's words don't matter, nor does a
    search given twice.  A search without a match has no row.  Scores are
    rounded to 6 decimals; equal ones are ranked by link.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words_of(F.col("search")))).alias("word"))
    wanted = sorted({r.word for r in asked.collect()})  # the words of the given searches
    rows = spark.read.parquet(f"{path}/words").filter(F.col("word").isin(wanted))
    postings, mean_length = spark.read.parquet(f"{path}/totals").select("postings", "mean_length").first()
    having = rows.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    rarity = F.log(1 + (F.lit(postings) - F.col("having") + 0.5) / (F.col("having") + 0.5))
    terms = asked.join(having, "word").select("search", "word", rarity.alias("rarity"))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean_length or 1.0))
    part = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    scored = rows.join(F.broadcast(terms), "word").groupBy("search", "link_url").agg(F.round(F.sum(part), 6).alias("score"))
    best = top_n_per_group(scored, ["search"], [F.desc("score"), F.asc("link_url")], k, F.xxhash64("link_url"))
    return best.select("search", F.col("_k").alias("rank"), "link_url", "score")
