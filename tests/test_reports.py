"""Reports without reference SQL, checked by brute force, exact laws or
round trips on small rows and on the generated tables."""

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from talentflow.operators import directory as d
from talentflow.operators import exports as e
from talentflow.operators import learning as ml
from talentflow.sinks import serving
from talentflow.sources.tables import table

from conftest import data_root


def test_batches_count_failures_wholly(spark):
    rows = spark.range(0, 250, 1, 3).withColumn("v", F.col("id").cast("string"))

    def insert(pdf: pd.DataFrame) -> bool:
        if 100 <= pdf["id"].min() < 200:
            raise RuntimeError("made-up insert failure for this test")
        return True

    ledger = serving.load_in_batches(rows, insert, "load-t", "jobs")
    got = {r.batch_no: (r.n_rows, r.ok) for r in ledger.collect()}
    assert sorted(n for n, _ in got.values()) == [50, 100, 100]
    from talentflow.operators.loads import load_report

    rep = load_report(ledger.drop("error").withColumn("attempted_at", F.current_timestamp())).filter(F.col("target") == "jobs").first()
    assert (rep.loaded, rep.failed, rep.status, rep.passed) == (150, 100, "partial", True)


def test_batch_numbers_are_consecutive(spark):
    df = spark.range(1000).repartition(7)
    b = serving.with_batch_numbers(df, 100).groupBy("batch_no").count().collect()
    assert sorted(r.batch_no for r in b) == list(range(10)) and {r["count"] for r in b} == {100}


def test_history_merge_one_at_a_time_equals_all_at_once(spark):
    directory = table(spark, str(data_root() / "sf0.01"), "directory")
    whole = d.company_history_scd2(directory)
    snaps = sorted(r[0] for r in directory.select("snapshot").distinct().collect())
    hist = d.company_history_scd2(directory.filter(F.col("snapshot") == F.lit(snaps[0])))
    for s in snaps[1:]:
        hist = d.merge_download(hist, directory.filter(F.col("snapshot") == F.lit(s))).cache()
    cols = list(d.HISTORY_COLUMNS)
    a = sorted(map(tuple, whole.select(*cols).collect()), key=str)
    b = sorted(map(tuple, hist.select(*cols).collect()), key=str)
    assert a == b


def test_near_duplicates_against_brute_force(spark):
    exports = table(spark, str(data_root() / "sf0.1"), "job_exports")
    got = {(r.link_a, r.link_b): r.similarity for r in ml.near_duplicate_postings(exports).collect()}
    cur = e.latest_export(exports).filter(F.col("job_description") != "").groupBy("link_url").agg(F.min("job_description").alias("d")).collect()
    sh = {}
    for r in cur:
        w = r.d.lower().split()
        if len(w) >= 3:
            sh[r.link_url] = {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}
    true = {}
    keys = sorted(sh)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
            if j >= 0.8:
                true[(a, b)] = j
    assert len(set(got) & set(true)) >= 0.95 * len(true)
    for pair, s in got.items():
        exact = len(sh[pair[0]] & sh[pair[1]]) / len(sh[pair[0]] | sh[pair[1]])
        assert exact >= 0.7 and abs(s - exact) <= 0.05 * exact


def test_approx_distinct_within_five_percent(spark):
    exports = table(spark, str(data_root() / "sf0.1"), "job_exports")
    est = {r.snapshot: r for r in e.approx_distinct_postings(exports).collect()}
    exact = exports.groupBy("snapshot").agg(F.count_distinct("link_url").alias("p"), F.count_distinct("company").alias("c")).collect()
    for r in exact:
        assert abs(est[r.snapshot].postings - r.p) <= 0.05 * r.p
        assert abs(est[r.snapshot].companies - r.c) <= 0.05 * r.c


def test_quantiles_are_values_with_close_ranks(spark):
    base = str(data_root() / "sf0.1")
    exports, latest = table(spark, base, "job_exports"), d.latest_download(table(spark, base, "directory"))
    vals = defaultdict(list)
    for r in e.current_salaries(exports, latest).collect():
        if r.salary_min is not None:
            vals[r.latest_funding_stage].append(r.salary_min)
    for r in e.salary_quantiles_by_stage(exports, latest).collect():
        v = sorted(vals.get(r.latest_funding_stage, []))
        assert r.n == len(v)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            if not v:
                assert got is None
                continue
            want_rank = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            tol = max(1, 0.01 * len(v))
            assert ranks and min(abs(k - want_rank) for k in ranks) <= tol


def test_sample_laws(spark):
    exports = table(spark, str(data_root() / "sf0.1"), "job_exports")
    s = e.sample_postings_per_company(exports).collect()
    cur = e.latest_export(exports).select(e.slug_from_link(F.col("link_url")).alias("slug"), "link_url").distinct().collect()
    pop = defaultdict(set)
    for r in cur:
        if r.slug is not None:
            pop[r.slug].add(r.link_url)
    got = defaultdict(list)
    for r in s:
        got[r.slug].append(r.link_url)
    assert set(got) == set(pop)
    for slug, links in got.items():
        assert len(links) == len(set(links)) == min(3, len(pop[slug]))
        assert set(links) <= pop[slug]


def test_job_type_beats_majority(spark):
    exports = table(spark, str(data_root() / "sf0.1"), "job_exports")
    out = ml.predict_job_type(exports).collect()
    posts = ml.latest_posting_rows(exports)
    labelled = posts.filter(F.col("jobType") != "")
    held = labelled.filter(F.pmod(F.xxhash64("link_url"), F.lit(5)) == 0)
    train = labelled.filter(F.pmod(F.xxhash64("link_url"), F.lit(5)) != 0)
    top = train.groupBy("jobType").count().orderBy(F.col("count").desc(), "jobType").first()["jobType"]
    base = held.select((F.col("jobType") == top).cast("double").alias("h")).agg(F.avg("h")).first()[0]
    labels = {r.jobType for r in train.select("jobType").distinct().collect()}
    assert out and all(r.predicted in labels for r in out)
    assert out[0].accuracy >= base - 1e-9
    assert {r.link_url for r in out} == {r.link_url for r in posts.filter(F.col("jobType") == "").collect()}


def test_alias_clusters_against_union_find(spark):
    directory = table(spark, str(data_root() / "sf0.1"), "directory")
    current = d.latest_directory(directory)
    got = {r.slug: (r.cluster, r.size) for r in d.company_alias_clusters(current).collect()}
    nodes = current.select("slug", "name", "website", d.website_host(F.col("website")).alias("h"), e.fold_key(F.col("name")).alias("k")).collect()
    parent = {n.slug: n.slug for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n in nodes:
        for key in (("h", n.h), ("k", n.k or None)):
            if key[1] is None:
                continue
            if key in first:
                a, b = find(first[key]), find(n.slug)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[key] = n.slug
    comps = defaultdict(list)
    for n in nodes:
        comps[find(n.slug)].append(n.slug)
    for members in comps.values():
        for m in members:
            assert got[m] == (min(members), len(members))


def test_title_clusters_cover_every_title(spark):
    titles = spark.createDataFrame(
        [(t,) for t in ["Senior Data Engineer", "Data Engineer", "Staff Data Engineer", "Junior Designer", "Designer", "Lead", None]],
        "title string",
    )
    rows = {r.title: r for r in ml.title_clusters(titles, k=3).collect()}
    assert set(rows) == {"Senior Data Engineer", "Data Engineer", "Staff Data Engineer", "Junior Designer", "Designer", "Lead"}
    assert len({rows[t].cluster for t in ("Senior Data Engineer", "Data Engineer", "Staff Data Engineer")}) == 1
    assert rows["Data Engineer"].family == "data engineer"
    assert rows["Lead"].cluster == -1
