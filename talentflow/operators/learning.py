"""Learned and approximate reports over postings: near-copy detection,
job-type and salary models, and title families.  All models are Spark ML
pipelines, trained and applied on the executors."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, Normalizer, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.text import salary_parse, slug_from_link
from talentflow.operators.directory import first_per_slug
from talentflow.operators.exports import latest_export
from talentflow.session import stored

SHINGLE = 3


def shingles(text: F.Column, k: int = SHINGLE) -> F.Column:
    """Distinct k-word shingles after lower-casing and splitting on white
    space.  The word list is zipped with its own shifted copies, so each
    row is split once and no lambda re-reads the whole text."""
    words = F.filter(F.split(F.lower(text), r"(?U)[\s\x1c-\x1f]+"), lambda w: w != "")
    n = F.size(words)
    shifted = [F.slice(words, j + 1, F.greatest(n - j, F.lit(1))) for j in range(k)]
    zipped = F.arrays_zip(*shifted)
    grams = F.transform(
        F.filter(zipped, lambda z: z[str(k - 1)].isNotNull()),
        lambda z: F.concat_ws(" ", *[z[str(j)] for j in range(k)]),
    )
    return F.when(n >= k, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def minhash_signature(sets: F.Column, n: int) -> F.Column:
    """``n`` MinHash values of a non-empty set of strings: per seed, the
    minimum of a seeded 64-bit hash over the members.  One fold over the
    members keeps all ``n`` minima, so the set is read once."""
    seeds = F.array(*[F.lit(i) for i in range(n)])
    start = F.array_repeat(F.lit(9223372036854775807), n)
    return F.aggregate(
        sets,
        start,
        lambda acc, x: F.zip_with(acc, F.transform(seeds, lambda i: F.xxhash64(x, i)), lambda a, b: F.least(a, b)),
    )


def near_duplicate_postings(exports: DataFrame, threshold: float = 0.8, bands: int = 10, rows_per_band: int = 4) -> DataFrame:
    """Pairs of current postings whose descriptions are near copies.

    Each posting's 3-word shingle set gets a MinHash signature cut into
    ``bands`` bands of ``rows_per_band`` values; postings sharing a band
    are candidates, and each candidate's Jaccard similarity is computed
    exactly on the shingle sets and kept when at least ``threshold``.  A
    pair of similarity 0.8 shares a band with probability
    1 - (1 - 0.8^4)^10 > 0.99, while one of similarity 0.3 does so with
    probability below 0.08, so candidates stay close to the true pairs.
    Everything is built-in expressions and equi-joins.  Each distinct text
    is compared once, by hashed shingles; its postings join at the end.
    """
    rows = latest_export(exports).filter(F.col("job_description") != "")
    posts = rows.groupBy("link_url").agg(F.min("job_description").alias("d"))
    posts = stored(posts.filter("link_url IS NOT NULL").withColumn("text", F.sha2("d", 256)))
    hashed = F.transform(shingles(F.col("d")), lambda s: F.xxhash64(s))
    texts = stored(posts.groupBy("text").agg(F.first("d").alias("d")).select("text", hashed.alias("sh")).filter(F.size("sh") > 0))
    sig = texts.withColumn("_sig", minhash_signature(F.col("sh"), bands * rows_per_band))
    banded = sig.select(
        "text",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("_sig", b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "bucket"),
    )
    a = banded.select(F.col("text").alias("text_a"), "band", "bucket")
    b = banded.select(F.col("text").alias("text_b"), "band", "bucket")
    cands = a.join(b, ["band", "bucket"]).filter(F.col("text_a") < F.col("text_b")).select("text_a", "text_b").distinct()
    sa = texts.select(F.col("text").alias("text_a"), F.col("sh").alias("a"))
    sb = texts.select(F.col("text").alias("text_b"), F.col("sh").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    similarity = shared / (F.size("a") + F.size("b") - shared)
    near = cands.join(sa, "text_a").join(sb, "text_b").select("text_a", "text_b", similarity.alias("similarity")).filter(F.col("similarity") >= threshold)
    same = texts.select(F.col("text").alias("text_a"), F.col("text").alias("text_b"), F.lit(1.0).alias("similarity"))
    one = posts.select(F.col("text").alias("text_a"), F.col("link_url").alias("a"))
    two = posts.select(F.col("text").alias("text_b"), F.col("link_url").alias("b"))
    pairs = near.unionByName(same).join(one, "text_a").join(two, "text_b")
    pairs = pairs.filter((F.col("text_a") != F.col("text_b")) | (F.col("a") < F.col("b")))
    return pairs.select(F.least("a", "b").alias("link_a"), F.greatest("a", "b").alias("link_b"), "similarity")


def latest_posting_rows(exports: DataFrame) -> DataFrame:
    """Each distinct link's row of the latest snapshot it appears in
    (smallest job_name among that day's rows)."""
    w = Window.partitionBy("link_url")
    last = exports.filter(F.col("link_url").isNotNull()).withColumn("_top", F.max("snapshot").over(w)).filter(
        F.col("snapshot") == F.col("_top")
    )
    cols = [c for c in exports.columns if c != "link_url"]
    one = last.groupBy("link_url").agg(F.min_by(F.struct(*cols), F.col("job_name")).alias("r"))
    return one.select("link_url", *[F.col("r." + c).alias(c) for c in cols])


TEXT_FIELDS = ("job_name", "job_description", "hiring_description", "minExperience", "salaryRange", "location")


def _text_features(prefix: str = "") -> list:
    return [
        RegexTokenizer(inputCol="_text", outputCol="_tok", pattern=r"[^\p{L}\p{N}+#]+", toLowercase=True),
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=1 << 14),
        IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=1),
    ]


def _holdout(df: DataFrame, key: str, fold: int = 5) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(fold)) == 0


def predict_job_type(exports: DataFrame) -> DataFrame:
    """Fill in empty job types with a text classifier.

    Labelled postings are split by a hash of the link: one fifth is held out
    and never trained on.  A multinomial logistic regression over TF-IDF of
    the posting text is compared, on a validation slice of the training
    fifths, with always answering the most frequent training label; the
    better one is refit on all training rows.  Its held-out accuracy is
    reported on every row.
    """
    posts = latest_posting_rows(exports).withColumn("_text", F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in TEXT_FIELDS]))
    # One row per posting, read by several fits and checks below.
    posts = stored(posts)
    labelled = posts.filter(F.col("jobType") != "")
    todo = posts.filter(F.col("jobType") == "")
    held = labelled.filter(_holdout(labelled, "link_url"))
    train = labelled.filter(~_holdout(labelled, "link_url"))
    majority = train.groupBy("jobType").count().orderBy(F.col("count").desc(), F.col("jobType")).first()
    if majority is None:
        return todo.select("link_url", F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("double").alias("accuracy"))
    top = majority["jobType"]

    def fit(rows):
        idx = StringIndexer(inputCol="jobType", outputCol="label", handleInvalid="skip")
        lr = LogisticRegression(featuresCol="_tfidf", labelCol="label", maxIter=20, regParam=0.01, family="multinomial")
        return Pipeline(stages=[*_text_features(), idx, lr]).fit(rows)

    def accuracy_of(model, rows):
        if model is None:
            pred = rows.select((F.col("jobType") == F.lit(top)).cast("double").alias("hit"))
        else:
            labels = model.stages[-2].labels
            pred = model.transform(rows).select(
                (F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1) == F.col("jobType")).cast("double").alias("hit")
            )
        return pred.agg(F.avg("hit")).first()[0]

    fit_part = train.filter(F.pmod(F.xxhash64("link_url", F.lit(1)), F.lit(4)) != 0)
    val_part = train.filter(F.pmod(F.xxhash64("link_url", F.lit(1)), F.lit(4)) == 0)
    use_model = False
    if fit_part.select("jobType").distinct().count() > 1 and val_part.limit(1).count() > 0:
        trial = fit(fit_part)
        use_model = (accuracy_of(trial, val_part) or 0.0) >= (accuracy_of(None, val_part) or 0.0)
    model = fit(train) if use_model and train.select("jobType").distinct().count() > 1 else None
    acc = accuracy_of(model, held) if held.limit(1).count() > 0 else None
    if model is None:
        return todo.select("link_url", F.lit(top).alias("predicted"), F.lit(acc).cast("double").alias("accuracy"))
    labels = model.stages[-2].labels
    out = model.transform(todo.withColumn("jobType", F.lit(labels[0])))
    return out.select(
        "link_url",
        F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1).alias("predicted"),
        F.lit(acc).cast("double").alias("accuracy"),
    )


def predict_salary(exports: DataFrame, directory_latest: DataFrame) -> DataFrame:
    """Estimate the salary lower bound of postings that state none.

    Features are TF-IDF of the posting text, without the salary text that
    the answer is read from, plus the company's team size, founding year and
    funding stage; missing numbers take the mean and are marked as missing.
    Salary texts mix units ('$90K' gives 90, '$90,000' gives 90000), so a
    ridge regression learns log(1 + bound), within the range that it has
    seen.  Where it does worse than the mean on a validation slice, the mean
    answers.  A hashed fifth is held out; its RMSE in that log scale is
    reported with that of always answering the mean.
    """
    text = [F.coalesce(F.col(c), F.lit("")) for c in TEXT_FIELDS if c != "salaryRange"]
    posts = latest_posting_rows(exports).withColumn("slug", slug_from_link(F.col("link_url")))
    posts = posts.withColumn("salary_min", salary_parse(F.col("salaryRange"))["min"]).withColumn("_text", F.concat_ws(" ", *text))
    companies = first_per_slug(directory_latest).select("slug", "team_size", "founded_year", "latest_funding_stage")
    posts = posts.join(companies, "slug", "left").select(
        "link_url",
        F.log1p("salary_min").alias("_y"),
        "_text",
        F.log1p(F.col("team_size").cast("double")).alias("team_size"),
        F.col("founded_year").cast("double").alias("founded_year"),
        F.coalesce("latest_funding_stage", F.lit("unknown")).alias("stage"),
    )
    posts = stored(posts)
    known, todo = posts.filter(F.col("_y").isNotNull()), posts.filter(F.col("_y").isNull())
    held = known.filter(_holdout(known, "link_url"))
    train = known.filter(~_holdout(known, "link_url"))
    facts = train.agg(
        *[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in ("team_size", "founded_year")],
        F.avg("_y").alias("mean"),
        F.min("_y").alias("low"),
        F.max("_y").alias("high"),
        F.count("*").alias("n"),
    ).first()
    if facts["n"] < 2:
        return todo.select("link_url", *[F.lit(None).cast("double").alias(c) for c in ("predicted", "rmse", "baseline_rmse")])

    def filled(rows: DataFrame) -> DataFrame:
        for c in ("team_size", "founded_year"):
            rows = rows.withColumn(f"no_{c}", F.col(c).isNull().cast("double")).withColumn(c, F.coalesce(c, F.lit(facts[c])))
        return rows

    def fit(rows: DataFrame) -> PipelineModel:
        numbers = ["team_size", "founded_year", "no_team_size", "no_founded_year"]
        stages = [
            *_text_features(),
            StringIndexer(inputCol="stage", outputCol="_stage_i", handleInvalid="keep"),
            OneHotEncoder(inputCol="_stage_i", outputCol="_stage_v", handleInvalid="keep"),
            VectorAssembler(inputCols=["_tfidf", "_stage_v", *numbers], outputCol="_x"),
            LinearRegression(featuresCol="_x", labelCol="_y", maxIter=30, regParam=1.0, elasticNetParam=0.0, solver="l-bfgs"),
        ]
        return Pipeline(stages=stages).fit(filled(rows))

    def answered(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
        if model is None:
            return rows.withColumn("_answer", F.lit(facts["mean"]))
        return model.transform(filled(rows)).withColumn("_answer", F.greatest(F.lit(facts["low"]), F.least(F.lit(facts["high"]), "prediction")))

    def rmse(model: PipelineModel | None, rows: DataFrame) -> float | None:
        return answered(model, rows).agg(F.sqrt(F.avg((F.col("_answer") - F.col("_y")) ** 2))).first()[0]

    slice_ = F.pmod(F.xxhash64("link_url", F.lit(1)), F.lit(4)) == 0
    learned, judged, model = train.filter(~slice_), train.filter(slice_), None
    if learned.limit(2).count() == 2 and not judged.isEmpty() and rmse(fit(learned), judged) < rmse(None, judged):
        model = fit(train)
    return answered(model, todo).select(
        "link_url",
        F.expm1("_answer").alias("predicted"),
        F.lit(rmse(model, held)).cast("double").alias("rmse"),
        F.lit(rmse(None, held)).cast("double").alias("baseline_rmse"),
    )


# Words that name a level or arrangement rather than a job family.
LEVEL_WORDS = (
    "junior", "senior", "staff", "lead", "principal", "founding", "head", "chief", "associate",
    "intern", "i", "ii", "iii", "iv", "remote", "contract",
)


def title_clusters(titles: DataFrame, k: int = 12, seed: int = 11) -> DataFrame:
    """Group posting titles into job families without labels.

    Titles are tokenised, level words are removed, and the normalised word
    vectors are clustered with k-means.  Each cluster's family name
    is its most common reduced title.  Returns one row per distinct title:
    title, cluster, family and postings (rows carrying the title).
    """
    counts = titles.filter(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("postings"))
    words = F.filter(
        F.split(F.lower(F.regexp_replace("title", r"[^\p{L}\p{N}+#]+", " ")), " "),
        lambda w: (w != "") & ~w.isin(*LEVEL_WORDS),
    )
    prepared = counts.withColumn("_tok", words).withColumn("core", F.array_join("_tok", " "))
    # Titles made only of level words carry no family; they get cluster -1.
    empty = prepared.filter(F.size("_tok") == 0).select("title", "core", F.lit(-1).alias("cluster"), "postings")
    prepared = prepared.filter(F.size("_tok") > 0)
    # k-means needs at least k distinct points.
    n = prepared.select("core").distinct().count()
    if n == 0:
        return empty.select("title", F.col("cluster").cast("int"), F.lit("").alias("family"), "postings")
    model = Pipeline(
        stages=[
            # Binary term vectors, normalised: distinct word sets stay
            # distinct points, which k-means needs for k centres.
            HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=1 << 16, binary=True),
            Normalizer(inputCol="_tf", outputCol="_x"),
            KMeans(featuresCol="_x", predictionCol="cluster", k=max(1, min(k, n)), seed=seed),
        ]
    ).fit(prepared)
    assigned = model.transform(prepared).select("title", "core", "cluster", "postings").unionByName(empty)
    family = assigned.groupBy("cluster", "core").agg(F.sum("postings").alias("_n")).groupBy("cluster").agg(
        F.max_by("core", F.struct("_n", F.col("core"))).alias("family")
    )
    return assigned.join(family, "cluster").select("title", F.col("cluster").cast("int"), "family", "postings")
