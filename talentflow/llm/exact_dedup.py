"""Exact duplicates by deterministic block naming, in DataFrame operations only.

Texts are cut into blocks of a fixed size.  Sorting the blocks gives equal
blocks one integer name; adjacent names are then paired and named the same
way until each document has a single name.  Names stand for content, not for
a hash of it, so two documents share a name if and only if they are equal.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentflow.session import stored

#: DuckDB statement of ``exact_duplicates`` over a view named documents.
EXACT_DUPLICATES_SQL = """
WITH normal AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY body)
"""


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def with_names(rows: DataFrame, content: list[str], frequent: int = 256) -> DataFrame:
    """Add ``name``: an integer that rows share exactly when all ``content`` columns are equal.

    ``rows`` must be stored, since it is read three times.  Rows are dealt to
    sorting buckets by a hash of their content, and the name is the bucket
    and the rank in it.  The ``frequent`` most repeated contents are named
    beforehand from one row each and looked up in a broadcast of that many
    rows, so no remaining content holds more than one in ``frequent`` rows.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*content))
    top = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    top = F.broadcast(top.orderBy(F.desc("_n"), "_hash").limit(frequent).select("_hash"))
    common = hashed.join(top, "_hash", "left_semi").select("_hash", *content).distinct()
    common = common.withColumn("_common", -F.row_number().over(Window.orderBy("_hash", *content)).cast("bigint"))
    renamed = common.select("_common", F.col("_hash").alias("_h"), *[F.col(c).alias(f"_c{i}") for i, c in enumerate(content)])
    same = hashed["_hash"] == renamed["_h"]
    for i, c in enumerate(content):
        same &= hashed[c].eqNullSafe(renamed[f"_c{i}"])
    looked_up = hashed.join(F.broadcast(renamed), same, "left").select(*hashed.columns, "_common")
    first = looked_up.filter("_common is not null").withColumn("name", F.col("_common"))
    bucket = F.pmod("_hash", F.lit(1 << 22))
    order = Window.partitionBy("_bucket").orderBy(*content)
    rest = looked_up.filter("_common is null").withColumn("_bucket", bucket)
    rest = rest.withColumn("name", F.col("_bucket") * (1 << 40) + F.dense_rank().over(order))
    return first.select(*rows.columns, "name").unionByName(rest.select(*rows.columns, "name"))


def document_names(docs: DataFrame, block: int = 16_384) -> DataFrame:
    """(doc_id, text_sha256, level, name) per row of ``docs``; (level, name) is the identity of its text."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("body")
    )
    blocks = F.greatest(F.lit(1), F.ceil(F.char_length("body") / block)).cast("int")
    texts = texts.select("row", "doc_id", F.sha2("body", 256).alias("text_sha256"), blocks.alias("blocks"), "body")
    # One pass cuts a text, however long; looking for each block from the start would take the square of its length.
    parts = F.when(F.col("blocks") == 1, F.array("body")).otherwise(F.regexp_extract_all("body", F.lit(f"(?s).{{1,{block}}}"), F.lit(0)))
    columns = ["row", "doc_id", "text_sha256", "blocks", "at"]
    cut = texts.select(*columns[:-1], F.posexplode(parts).alias("at", "part"))
    level, done = 0, []
    parts = with_names(stored(cut), ["part"])
    while True:
        named = stored(parts.select(*columns, "name"))
        single = named.filter("blocks = 1").select("doc_id", "text_sha256", F.lit(level).alias("level"), "name")
        done.append(single)
        longer = named.filter("blocks > 1")
        if longer.isEmpty():
            break
        pairs = longer.groupBy("row", "doc_id", "text_sha256", "blocks", (F.col("at") / 2).cast("int").alias("at")).agg(
            F.max(F.when(longer["at"] % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(longer["at"] % 2 == 1, F.col("name"))).alias("right"),
        )
        pairs = pairs.withColumn("blocks", F.ceil(F.col("blocks") / 2).cast("int"))
        parts = with_names(stored(pairs), ["left", "right"])
        level += 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def exact_duplicates(docs: DataFrame, block: int = 16_384) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per row of ``docs`` (doc_id, text).

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the row with the largest doc_id stays.  Rows that
    repeat both a doc_id and its text all carry that row's answer.  A null
    doc_id stays only where every equal text lacks one.
    """
    named = document_names(docs, block)
    groups = named.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
