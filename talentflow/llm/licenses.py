"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

A multinomial logistic regression over sparse word n-grams names the licence
family of each paragraph or calls it unknown.  A family counts only if the
paragraph also contains most of one of the family's known notices.  All of it
runs as DataFrame operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.session import stored

UNKNOWN = "unknown"

#: Licence families and the usual wordings of their short notices.
NOTICES = [
    ("AGPL", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("AGPL", "Licensed under the GNU Affero General Public License, version 3"),
    ("AGPL", "SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Licensed under the BSD 3-Clause License"),
    ("BSD", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY", "Licensed under CC BY 4.0"),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0"),
    ("CC0", "This work has been dedicated to the public domain under CC0 1.0"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("GPL", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("LGPL", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL", "SPDX-License-Identifier: LGPL-2.1-or-later"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
]


#: Words of the notices that ordinary English texts are full of.
COMMON_WORDS = {"a", "and", "any", "as", "been", "by", "in", "is", "it", "may", "not", "of", "or", "person", "the", "this", "to", "under", "with", "work", "you"}


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def ngrams_of(words: Column) -> Column:
    """Single words and pairs of neighbours."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    pairs = F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))


@dataclass
class LicenseModel:
    features: CountVectorizerModel
    classifier: LogisticRegressionModel
    families: list[str]
    threshold: float


def anchor_words(least: float) -> list[str]:
    """Words of which a paragraph needs at least one to hold the share ``least`` of any notice's word pairs.

    Each notice gives its longest words, common ones last, until the pairs
    without any of them fall short of that share.
    """
    chosen: set[str] = set()
    for _, notice in NOTICES:
        words = re.findall(r"[a-z0-9]+", notice.lower())
        pairs = set(pairwise(words))
        for word in sorted(set(words), key=lambda w: (w in COMMON_WORDS, -len(w), w)):
            if sum(chosen.isdisjoint(pair) for pair in pairs) < least * len(pairs):
                break
            chosen.add(word)
    return sorted(w for w in chosen if not any(other in w for other in chosen - {w}))


def notices(spark: SparkSession) -> DataFrame:
    """(family, words, pairs) of the known notices; pairs are of neighbouring words."""
    words = spark.createDataFrame(NOTICES, "family string, notice string").select("family", words_of(F.col("notice")).alias("words"))
    return stored(words.select("*", F.array_except(ngrams_of(F.col("words")), F.col("words")).alias("pairs")))


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text) of every line of ``docs`` that is not blank; paragraphs count from 0."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", r"\r?\n")).alias("paragraph", "text"))
    return lines.filter(F.trim("text") != "")


def fit(docs: DataFrame, background: int = 200, false_alarms: float = 0.001) -> LicenseModel:
    """Train on the known notices, whole and with words left out, against ordinary paragraphs.

    The unknown class consists of the paragraphs of ``background`` documents,
    drawn by a hash of doc_id, but for those that hold half of a notice.  The
    probability from which a family counts is set so that at most the share
    ``false_alarms`` of such paragraphs, from as many other documents, would
    reach it.
    """
    spark = docs.sparkSession
    known = notices(spark)
    step = F.explode(F.sequence(F.lit(0), F.lit(5))).alias("step")
    varied = known.select("family", "words", step).select(
        "family", F.expr("filter(words, (w, i) -> step = 0 OR i % 5 != step - 1)").alias("words"), F.lit(1.0).alias("weight")
    )
    drawn = docs.filter(F.col("text").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id", "text")
    lines = paragraphs(drawn.limit(2 * background)).withColumn("words", words_of(F.col("text")))
    lines = stored(lines.select("doc_id", "words", ngrams_of(F.col("words")).alias("grams")))
    ordinary = lines.join(F.broadcast(known.select("pairs")), pair_share(F.col("pairs"), F.col("grams")) >= 0.5, "left_anti")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    ordinary = ordinary.select(F.lit(UNKNOWN).alias("family"), "words", F.lit(0.2).alias("weight"), half.alias("half"))
    ordinary = stored(ordinary).coalesce(1)  # a bounded number of short rows
    families = [UNKNOWN, *sorted({family for family, _ in NOTICES})]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    rows = varied.unionByName(ordinary.filter("half = 0").drop("half"))
    rows = rows.select(number.cast("double").alias("label"), "weight", ngrams_of(F.col("words")).alias("grams"))
    rows = stored(rows).coalesce(1)
    # However long the background texts are, every n-gram of the notices has its place.
    own = [r.gram for r in varied.select(F.explode(ngrams_of(F.col("words"))).alias("gram")).distinct().orderBy("gram").collect()]
    frequent = CountVectorizer(inputCol="grams", binary=True, vocabSize=1 << 14).fit(rows).vocabulary
    features = CountVectorizerModel.from_vocabulary(list(dict.fromkeys(own + frequent)), inputCol="grams", outputCol="features", binary=True)
    learner = LogisticRegression(weightCol="weight", regParam=0.003, maxIter=60, family="multinomial")
    model = LicenseModel(features, learner.fit(features.transform(rows)), families, 0.0)
    sure = _classified(ordinary.filter("half = 1"), model).agg(F.percentile("probability", 1 - false_alarms)).first()[0]
    model.threshold = max(0.5, min(sure or 0.0, 0.9))
    return model


def pair_share(pairs: Column, grams: Column) -> Column:
    """The share of a notice's word pairs that stand in a paragraph."""
    return F.size(F.array_intersect(pairs, grams)) / F.greatest(F.size(pairs), F.lit(1))


def _classified(lines: DataFrame, model: LicenseModel) -> DataFrame:
    """Add the likeliest known family of column ``words`` and its probability."""
    scored = model.classifier.transform(model.features.transform(lines.withColumn("grams", ngrams_of(F.col("words")))))
    known = F.slice(vector_to_array("probability"), 2, len(model.families) - 1)
    scored = scored.withColumn("_known", known).withColumn("probability", F.array_max("_known"))
    names = F.array(*map(F.lit, model.families[1:]))
    family = F.element_at(names, F.array_position("_known", F.col("probability")).cast("int"))
    return scored.withColumn("family", family).drop("_known", "grams", "features", "rawPrediction", "prediction")


def wrapped_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text, first, second): each line that is not blank, alone and joined with the next if that isn't blank either."""
    lines = F.split("text", r"\r?\n")
    following = F.slice("lines", F.lit(2), F.greatest(F.size("lines"), F.lit(1)))
    pairs = docs.select("doc_id", lines.alias("lines")).select("doc_id", F.posexplode(F.arrays_zip(F.col("lines").alias("first"), following.alias("second"))).alias("paragraph", "z"))
    pairs = pairs.select("doc_id", "paragraph", "z.first", "z.second").filter(F.trim("first") != "")
    alone = F.struct(F.col("first").alias("text"), F.lit(None).cast("string").alias("second"))
    joined = F.when(F.trim("second") != "", F.struct(F.concat_ws("\n", "first", "second").alias("text"), "second"))
    both = pairs.select("doc_id", "paragraph", "first", F.explode(F.array(alone, joined)).alias("t")).filter("t is not null")
    return both.select("doc_id", "paragraph", "t.text", "first", "t.second")


def license_notices(docs: DataFrame, model: LicenseModel, least: float = 0.6) -> DataFrame:
    """(doc_id, paragraph, family, probability, agreement, text): one row per line or pair of lines with a licence notice.

    ``agreement`` is the largest share of the word pairs of one of the
    family's notices that the text contains; it must reach ``least``.  A
    notice wrapped over two lines counts where neither line reaches that alone;
    ``paragraph`` is then the first line's number.  Lines without any word that
    this takes are passed over unread.  Null and empty texts have no notice;
    repeated rows are all reported.
    """
    anchored = reduce(or_, (F.contains(F.lower("text"), F.lit(word)) for word in anchor_words(least)))
    lines = wrapped_lines(docs.filter(anchored)).filter(anchored).withColumn("words", words_of(F.col("text")))
    likely = _classified(lines, model).filter(F.col("probability") >= model.threshold)
    known = notices(docs.sparkSession).groupBy("family").agg(F.collect_list("pairs").alias("notices"))
    likely = likely.join(F.broadcast(known), "family")

    def agreement(text: str) -> Column:
        grams = ngrams_of(words_of(F.coalesce(F.col(text), F.lit(""))))
        return F.array_max(F.transform("notices", lambda n: pair_share(n, grams)))

    found = likely.withColumn("agreement", agreement("text")).filter(F.col("agreement") >= least)
    whole = F.col("second").isNull() | ((agreement("first") < least) & (agreement("second") < least))
    return found.filter(whole).select("doc_id", "paragraph", "family", "probability", "agreement", "text")
