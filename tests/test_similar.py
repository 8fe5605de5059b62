"""Similar postings against comparing all pairs.  The small postings are made up for the test."""

import math
import time
from collections import Counter

import numpy as np
import pytest
import regex

from conftest import data_root
from talentflow.operators import similar
from talentflow.sources.tables import table


def all_pairs(rows, k=5):
    """rows: {link: (title, description)}; every place by comparing everything."""
    words = {u: Counter(w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", f"{t} {d}")) for u, (t, d) in rows.items()}
    df = Counter(w for c in words.values() for w in c)
    vectors = {u: {w: n * math.log(len(rows) / df[w]) for w, n in c.items()} for u, c in words.items()}
    norm = {u: math.sqrt(sum(x * x for x in v.values())) for u, v in vectors.items()}
    slug = {u: u.split("/companies/")[1].split("/")[0] for u in rows}
    out = {}
    for u, v in vectors.items():
        found = []
        for o, x in vectors.items():
            if slug[u] != slug[o] and norm[u] * norm[o]:
                s = sum(y * x.get(w, 0) for w, y in v.items()) / (norm[u] * norm[o])
                if s > 1e-12:
                    found.append((-round(s, 9), o))
        out |= {(u, i): (o, -s) for i, (s, o) in enumerate(sorted(found)[:k], 1)}
    return out


def same_places(found, expected):
    got = {(r.link_url, r["rank"]): (r.similar_url, round(r.similarity, 9)) for r in found.collect()}
    assert got.keys() == expected.keys()
    assert all(got[p][1] == pytest.approx(expected[p][1], abs=1e-8) for p in expected)
    assert sum(got[p][0] == expected[p][0] for p in expected) >= 0.99 * len(expected)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_every_place_matches_comparing_all(spark, folder):
    exports = table(spark, str(data_root() / folder), "job_exports")
    latest = max(r[0] for r in exports.select("snapshot").distinct().collect())
    rows = {}
    for r in exports.filter(exports.snapshot == latest).collect():
        title, text = rows.get(r.link_url, (r.job_name, None))
        text = min(filter(None, (text, r.job_description)), default=None)
        rows[r.link_url] = (min(title, r.job_name), text)
    same_places(similar.similar_postings(exports), all_pairs({u: v for u, v in rows.items() if v[1]}))


def test_copies_and_a_dominant_company(spark, monkeypatch):
    monkeypatch.setattr(similar, "FIRST_POSTINGS", 2)
    draw = np.random.default_rng(4)
    rows = {}
    for i in range(300):
        company = "big" if i % 3 == 0 else f"c{i % 11}"
        text = "copied text of many" if i % 4 == 0 else " ".join(f"w{n}" for n in draw.zipf(1.4, 15) % 200)
        rows[f"https://x/companies/{company}/jobs/{i}"] = ("Role", text)
    frame = spark.createDataFrame([("2026-09-01", u, t, d) for u, (t, d) in rows.items()], "snapshot string, link_url string, job_name string, job_description string")
    same_places(similar.similar_postings(frame), all_pairs(rows))
    assert similar.similar_postings(frame.limit(0)).count() == 0


def test_texts_of_the_same_few_words_are_compared_in_blocks(spark, monkeypatch):
    """Nearly every pair of these shares words: forming the pairs one by one took minutes."""
    monkeypatch.setattr(similar, "BLOCK", 300)
    draw = np.random.default_rng(7)
    rows = {f"https://x/companies/c{i % 90}/jobs/{i}": ("Role", " ".join(f"w{n}" for n in draw.integers(0, 200, 60))) for i in range(1500)}
    frame = spark.createDataFrame([("2026-09-01", u, t, d) for u, (t, d) in rows.items()], "snapshot string, link_url string, job_name string, job_description string")
    began = time.monotonic()
    found = similar.similar_postings(frame).collect()
    assert time.monotonic() - began < 100
    links = sorted(rows)
    words = np.array([np.bincount([int(w[1:]) for w in rows[u][1].split()], minlength=200) for u in links], dtype=float)
    words *= np.log(len(links) / (words > 0).sum(axis=0))
    words /= np.linalg.norm(words, axis=1, keepdims=True)
    company = np.array([u.split("/")[4] for u in links])
    exact = -np.sort(-np.where(company[:, None] == company, 0, words @ words.T), axis=1)[:, :5]
    at = {u: i for i, u in enumerate(links)}
    assert len(found) == 5 * len(links)
    assert all(r.similarity == pytest.approx(exact[at[r.link_url], r["rank"] - 1], abs=1e-9) for r in found)
