"""Small corpora, made up for these tests, against brute force, round trips and held-out labels."""

import hashlib
import math
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from talentflow.llm import decontamination, exact_dedup, language_id, language_model, licenses, packing, quality, simhash, toxicity, warc
from talentflow.llm.components import connected_components
from talentflow.llm.labels import Sample

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LONG = "some words that go on " * 3000
TEXTS = [None, "", " \t\n", "One two", "one TWO", "Éa é b", "éa É b", "x" * 5000, LONG, LONG.upper(), LONG + "x", "a  b \n c", "one two"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with ids, one row repeated and one without an id, beside columns whose names clash with inner ones."""
    rows = [(i, t, "name", i) for i, t in enumerate(TEXTS)] + [(3, "One two", "name", 3), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, name string, length long")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_packing_places_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    rows = packing.packed_documents(docs, TOKENIZER, 2).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(TEXTS):
        own = rows[rows.doc_id == i].sort_values(["piece", "sequence_id"])
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        found = [t for piece in own.ids for t in piece]
        assert found == ids * (2 if i == 3 else 1)
        assert [zlib.crc32(np.array(p, "<u4").tobytes()) for p in own.ids] == own.ids_crc32.tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 1024
    assert packing.packed_documents(nothing, TOKENIZER, 2).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_planned_slots_fill_sequences_without_gaps(seed):
    draw = np.random.default_rng(seed)
    counts = {int(n): int(draw.integers(1, 500)) for n in draw.integers(1, 101, 30)}
    runs = packing.plan_slots(counts, 100)
    used = Counter()
    places = []
    for length, rank, slots, each, first, offset in runs:
        for k in range(slots):
            places.append((first + k // each, offset + k % each * length, length))
        assert rank + slots <= counts[length]
        used[length] += slots
    assert used == counts
    ends = {}
    for sequence, offset, length in sorted(places):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 100
    rooms: list[int] = []  # best fit, piece by piece
    for length in sorted(Counter(counts).elements(), reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else 100) - length)
    assert len(ends) == len(rooms)


def test_exact_duplicates_match_sql(docs, nothing):
    plain = docs.filter("doc_id is not null").distinct()
    want = duckdb.connect()
    want.register("documents", plain.select("doc_id", "text").toPandas())
    want = want.sql(exact_dedup.EXACT_DUPLICATES_SQL + "ORDER BY doc_id").fetchall()
    for block in (7, 16_384):
        assert [tuple(r) for r in exact_dedup.exact_duplicates(plain, block).orderBy("doc_id").collect()] == want
    assert exact_dedup.exact_duplicates(docs).count() == docs.count()
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_fingerprints_link_up_to_the_distance(spark, docs, nothing):
    draw = np.random.default_rng(5)
    values = set()
    for centre in draw.integers(0, 2**62, 3).tolist():
        for _ in range(60):
            bits = draw.integers(0, 64, draw.integers(0, 9)).tolist()
            value = centre ^ sum(1 << b for b in set(bits))
            values.add(value - (1 << 64) if value >> 63 else value)
    values = sorted(values)
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    for distance in (3, 4):
        found = connected_components(prints.select(F.col("print").alias("node")), simhash.near_fingerprints(prints, distance))
        found = {r.node: r.component for r in found.collect()}
        root = {v: v for v in values}
        for a in values:
            for b in values:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance and root[a] != root[b]:
                    old, new = max(root[a], root[b]), min(root[a], root[b])
                    root = {v: new if r == old else r for v, r in root.items()}
        assert found == root
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert {k[0]: c for k, c in groups.items() if k[1] == "0" * 16} == {0: 0, 1: 0, 2: 0}
    assert {c for k, c in groups.items() if k[0] in (3, 4, 12)} == {3}
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_one_document_of_each_near_duplicate_group_stays(spark, nothing):
    draw = np.random.default_rng(11)
    a, b, c, d = (" ".join(f"w{i}" for i in draw.integers(0, 5000, 300)) for _ in range(4))
    rows = [(None, a), (None, b), (None, b.upper()), (7, c), (7, d), (7, d), (8, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_fingerprints(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == sorted([(0, a), (0, b), (7, c), (7, d)])
    assert corpus_pipeline.distinct_fingerprints(spark, nothing, "").count() == 0


def test_language_model_counts_exactly_and_prefers_known_text(spark, docs, nothing):
    rows = docs.filter("doc_id is not null").distinct().select("doc_id", "text", (F.col("doc_id") % 3 == 1).alias("held_out"))
    found = {r.doc_id: r for r in language_model.score_documents(rows, ~F.col("held_out")).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, own in tokens.items() if i % 3 != 1 for w in own)
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, own in tokens.items():
        assert found[i].n_tokens == len(own) and found[i].n_known == sum(w in counts for w in own)
        assert math.isclose(found[i].base_score, sum(math.log10((counts[w] + 0.5) / total) for w in own), rel_tol=1e-9)
    assert found[8].score > found[8].base_score
    empty = language_model.score_documents(nothing.select("doc_id", "text"), F.lit(True))
    assert empty.count() == 0


def test_scores_count_every_ngram_in_any_number_of_segments(spark, monkeypatch):
    draw = np.random.default_rng(7)
    texts = [" ".join(f"w{i}" for i in draw.integers(0, 1000, 60)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    monkeypatch.setattr(language_model, "SEGMENT_TOKENS", 500)
    monkeypatch.setattr(language_model, "BITS_PER_KEY", 1 << 24)  # here only: a filter planned as a whole would seem to take gigabytes
    found = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 4 != 1).collect()}
    tokens = [["<", *t.split(), ">"] for t in texts]
    learned = [own for i, own in enumerate(tokens) if i % 4 != 1]
    exact = Counter(w for own in learned for w in own) + Counter(p for own in learned for p in zip(own, own[1:], strict=False))
    count = lambda gram: 1.5 * 2.0 ** int(math.log2(exact[gram])) - 0.5 if exact[gram] else 0.0
    total = found[0].train_tokens + 0.5 * (len({w for own in learned for w in own[1:]}) + 1)
    apart = []
    for i, own in enumerate(tokens):
        steps = [(count(a), count(b), count((a, b))) for a, b in zip(own, own[1:], strict=False)]
        want = sum(math.log10((min(ab, a) + 20 * (b + 0.5) / total) / (a + 20)) for a, b, ab in steps)
        apart.append(abs(found[i].score / want - 1))
    assert np.median(apart) < 0.02 and max(apart) < 0.1  # a filter takes a few n-grams for more frequent ones


def test_filter_returns_count_levels():
    grams = np.unique(np.random.default_rng(2).integers(0, 2**63, 5000, dtype=np.uint64))
    counts = np.random.default_rng(3).integers(1, 100, len(grams))
    data = np.frombuffer(language_model.fill_segment(grams, language_model.level_of(counts)), np.uint8)
    kept = language_model.CountFilter(data, np.zeros(1, np.int64), np.array([8 * len(data)], np.uint64))
    want = language_model.LEVEL_COUNTS[language_model.level_of(counts)]
    assert (kept.counts(grams) >= want).all() and (kept.counts(grams) == want).mean() > 0.97
    assert (kept.counts(grams + np.uint64(1)) == 0).mean() > 0.95


def test_contained_items_match_brute_force(spark, nothing):
    draw = np.random.default_rng(4)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(draw.choice(words, n))) for i, n in enumerate((5, 9, 17, 40, 300))]
    bench = spark.createDataFrame([*items, (90, None), (91, "too short")], "item_id long, text string")
    filler = lambda n: " ".join(draw.choice(words, n))
    rows = [(i, f"{filler(2000)} {text.upper()} {filler(50)}") for i, text in items]
    rows += [(10, " ".join(items[3][1].split()[:20])), (11, None), (12, ""), (13, filler(5000)), (14, " ".join(items[3][1].split()[:36]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {(i, i): 1.0 for i in range(5)} | {(14, 3): 32 / 36}
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0
    assert decontamination.contaminated(nothing, bench).count() == 0


def test_archives_round_trip(spark, out_dir):
    pages = [(1, "http://a/ b", "<p>é</p>" * 500), (2, None, "<p>é</p>" * 500), (3, "u\r\nx", None), (-4, "http://d", ""), (5, "http://e", "x" * 200_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for at, dictionary in enumerate((b"", warc.train_dictionary([f"<p>page {i} of {i * i}</p>".encode() * 20 for i in range(200)]))):
        path = f"{out_dir}/archives-{at}"
        warc.write_archives(warc.with_revisits(table), path, dictionary, most_bytes=400)
        found = {r.page_id: r for r in warc.read_archives(spark.read.format("binaryFile").load(path)).collect()}
        for page, _, html in pages:
            body = (html or "").encode()
            assert found[page].payload_digest == hashlib.sha1(body).hexdigest() and found[page].payload_bytes == len(body)
            assert page == 1 or bytes(found[page].payload) == body
        assert found[1].record_type == "revisit" and found[1].refers_to == 2 and found[2].refers_to is None
    record = warc.format_record(7, "http://x", b"body", None, "2026-01-01T00:00:00Z")
    for damaged in (record[:-1], record.replace(b"body", b"bodx"), record.replace(b"WARC/1.1", b"WARC/9.9")):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_languages_are_told_apart(spark, nothing):
    lines = {"en": "the house and the garden were quiet that evening", "de": "das haus und der garten waren an diesem abend still"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(lines[lang].split())), lang) for i in range(80) for lang in lines]
    model = language_id.fit(spark.createDataFrame([*rows, (500, None, "en"), (501, "x", None)], "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(0, lines["de"]), (1, lines["en"].upper()), (2, None), (3, "123 !"), (4, "")], "doc_id long, text string")
    found = odd.select("doc_id", language_id.language(F.col("text"), model).alias("r")).orderBy("doc_id").collect()
    assert [r.r.lang for r in found] == ["de", "en", "und", "und", "und"]
    assert language_id.fit(nothing.withColumn("lang", F.lit("en"))).nearest(b"text") == (None, 0.0, True)


def test_nearest_examples_are_exact(spark, nothing):
    draw = np.random.default_rng(6)
    vocabulary = [f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    texts, labels = [], []
    for i in range(600):
        own = list(draw.choice(vocabulary, 12)) + ["nasty", "vile"][: draw.integers(1, 3)] * (i % 3 == 0)
        texts.append(" ".join(own).encode())
        labels.append(int(i % 3 == 0))
    sample = Sample(texts, labels, list(range(600)), (400, 200))
    words, strengths = toxicity.word_strengths(sample)
    assert set(words) == set(toxicity.word_hashes([w.encode() for w in [*vocabulary, "nasty", "vile"]])[0])
    assert set(words[strengths == 1]) == set(toxicity.word_hashes([b"nasty vile"])[0])
    index = toxicity.build_index(sample, words, strengths, np.full(len(words), 50), 600, block=16)
    matrix = np.zeros((600, len(words)))
    for i, (found, counts) in enumerate(toxicity.vectors(texts, words)):
        matrix[i, found] = index.unit(found, counts)
    for i in range(0, 600, 29):
        found, counts = next(toxicity.vectors([texts[i]], words))
        cosines = matrix @ matrix[i]
        who, near = index.nearest(found, counts, 10)
        assert set(who) == set(np.flatnonzero(cosines >= np.sort(cosines)[-10] - 1e-9)) and np.allclose(near, cosines[who])
    odd = spark.createDataFrame([(0, "a VILE thing"), (1, "a ak bl thing"), (2, None), (3, "")], "doc_id long, text string")
    scores = [r.s for r in odd.select("doc_id", toxicity.toxicity(F.col("text"), index).score.alias("s")).orderBy("doc_id").collect()]
    assert scores[0] > 0.9 and scores[1] < 0.5 and scores[2:] == [pytest.approx(1 / 3)] * 2
    none = Sample([], [], [])
    assert toxicity.build_index(none, *toxicity.word_strengths(none), np.zeros(0), 0).score(words[:0], words[:0], 5)[0] == 0.0


def test_a_word_of_three_toxic_examples_is_enough(spark):
    """The texts are made up; 'zorgle' stands for a rare insult."""
    draw = np.random.default_rng(12)
    vocabulary = [f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    rows = [(i, " ".join(draw.choice(vocabulary, 15)) + " zorgle" * (i % 100 == 7) + " vile" * (i % 3 == 0 and i > 30)) for i in range(300)]
    texts = [t.encode() for _, t in rows]
    sample = Sample(texts, [int(b"zorgle" in t or b"vile" in t) for t in texts], list(range(300)), (200, 100))
    index = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string"), sample)
    new = " ".join(draw.choice(vocabulary, 15))
    plain, rare = (index.score(*next(toxicity.vectors([t.encode()], index.words)), 25) for t in (new, new + " zorgle"))
    assert set(rare[2][:3]) == {7, 107, 207} and rare[0] > plain[0] + 0.1


def test_byte_network_learns_local_patterns(spark):
    draw = np.random.default_rng(8)
    plain = [" ".join(draw.choice(["low", "river", "stone", "and", "bright"], draw.integers(5, 400))) for _ in range(160)]
    noisy = [t.replace(" ", "%% ") for t in plain]
    fitted = quality.fit(Sample([t.encode() for t in plain[:120] + noisy[:120]], [1] * 120 + [0] * 120, []), rounds=8)
    rows = [*[(t, 1) for t in plain[120:]], *[(t, 0) for t in noisy[120:]]]
    table = spark.createDataFrame([*rows, (None, None), ("", None)], "text string, good int")
    found = table.select("good", quality.quality_score(F.col("text"), fitted).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == bool(r.good) for r in found if r.good is not None]) > 0.95
    assert all(0 <= r.s <= 1 for r in found)
    assert quality.fit(Sample([], [], [])).offset == pytest.approx(0, abs=0.01)


def test_license_notices_are_named(spark):
    draw = np.random.default_rng(9)
    common = "the river ran past an old house in which the general public was free to read under licence of the mayor".split()
    rows = [(i, "\n".join(" ".join(draw.choice(common, 12)) for _ in range(4))) for i in range(120)]
    rows += [(900, "Text.\nReleased under the MIT License."), (901, "Licensed under CC BY-NC 4.0.\r\nMore"), (902, None), (903, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = licenses.fit(docs, background=60)
    found = licenses.license_notices(docs, model).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(900, 1, "MIT"), (901, 0, "CC-BY-NC")]
    gnu = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation, either version 3 of the License."
    texts = [gnu.format(f"{kind}General Public License") for kind in ("", "Lesser ", "Affero ")]
    texts += ["The MIT License (MIT)\n\nText", "This work is licensed under a Creative Commons\nAttribution 4.0 International License\nMore", "Creative Commons\n\nAttribution 4.0"]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(0, 1, "GPL"), (1, 1, "LGPL"), (2, 1, "AGPL"), (3, 0, "MIT"), (4, 0, "CC-BY")]
