"""Places of postings, posting search and the choice of companies to crawl, against plain Python.
The small postings are made up for the tests."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_root
from talentflow.operators import crawl, places
from talentflow.operators.history import new_postings_per_day
from talentflow.plans import exports, history

DAY = dt.date(2026, 8, 31)


def test_places_are_completed_where_full_forms_agree(spark):
    texts = ["Berlin; Toronto / Remote (EU)", " berlin ", "Springfield", "Toronto, ON, Canada", "REMOTE", " ; / ", "", None, "Lima, , Peru", ",", "A, b, c, D"]
    posts = [(DAY, f"l{i}", t) for i, t in enumerate(texts)] + [(dt.date(2026, 8, 1), "old", "Springfield, IL, USA"), (DAY, "l1", " "), (DAY, "l1", " berlin ")]
    companies = [("Berlin, germany", "BERLIN, Germany; Springfield, MA, USA"), (None, None), ("Remote, Peru", "Lima, PERU")]
    found = places.place_postings(
        spark.createDataFrame(posts, "snapshot date, link_url string, location string"), spark.createDataFrame(companies, "hq_location string, all_locations string")
    )
    got = defaultdict(list)
    for r in found.orderBy("link_url", "position").collect():
        got[r.link_url].append((r.position, r.city, r.region, r.country, r.remote))
    assert got == {
        "l0": [(1, "Berlin", None, "Germany", False), (2, "Toronto", "ON", "Canada", False), (3, None, None, "EU", True)],
        "l1": [(1, "berlin", None, "Germany", False)],
        "l2": [(1, "Springfield", None, None, False)],
        "l3": [(1, "Toronto", "ON", "Canada", False)],
        "l4": [(1, None, None, None, True)],
        "l8": [(1, "Lima", None, "Peru", False)],
        "l9": [(1, None, None, None, False)],
        "l10": [(1, "A", "b, c", "D", False)],
    }


def plain_search(rows, searches, k=10):
    last = max(r["snapshot"] for r in rows)
    best = defaultdict(lambda: ["", "", ""])
    for r in rows:
        if r["snapshot"] == last:
            own = best[r["link_url"]]
            for i, c in enumerate(("job_name", "location", "job_description")):
                own[i] = max(own[i], r[c], key=lambda t: t.encode())
    words = {link: Counter(w.lower() for w in re.findall(r"[^\W_]+", " ".join(t))) for link, t in best.items()}
    mean = sum(c.total() for c in words.values()) / len(words)
    out = {}
    for s in searches:
        scores = Counter()
        for w in {w.lower() for w in re.findall(r"[^\W_]+", s)}:
            having = [link for link, c in words.items() if w in c]
            for link in having:
                f, length = words[link][w], words[link].total()
                scores[link] += math.log(1 + (len(words) - len(having) + 0.5) / (len(having) + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))
        top = sorted((-round(v, 6), link) for link, v in scores.items())[:k]
        out |= {(s, i + 1): (link, -v) for i, (v, link) in enumerate(top)}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_finds_what_a_scan_finds(spark, folder):
    base = str(data_root() / folder)
    searches = [*exports.SEARCHES, "ENGINEER data remote remote", "", "qqqxyz"]
    got = {(r.search, r.rank): (r.link_url, r.score) for r in exports.search_postings(spark, base, searches).collect()}
    want = plain_search(pq.read_table(f"{base}/job_exports.parquet").to_pylist(), searches)
    assert got.keys() == want.keys() and len(got) >= 20
    assert all(got[k][1] == pytest.approx(want[k][1], abs=2e-6) for k in want)
    assert sum(got[k][0] == want[k][0] for k in want) >= len(want) - 1  # a score may round either way


def test_chosen_companies_miss_at_most_one_companys_postings(spark):
    """Against every possible choice of ten companies."""
    names = [f"c{i}" for i in range(9)] + ["never-crawled"]
    seconds, new = [10, 40, 40, 90, 5, 60, 30, 20, 70], [1.0, 3.5, 0.0, 9.0, 0.2, 2.0, 2.0, 1.5, 5.0]
    start = dt.datetime(2026, 9, 1)
    runs = [(f"2026090{d}-c01", 1, n, "success", start, start + dt.timedelta(seconds=s)) for d in (1, 2) for n, s in zip(names, seconds, strict=False)]
    outcomes = spark.createDataFrame(runs, "run_id string, ordinal long, slug string, outcome string, started_at timestamp, finished_at timestamp")
    companies = spark.createDataFrame([(n,) for n in [*names, "c1", None]], "slug string")
    rates = spark.createDataFrame(list(zip(names, new, strict=False)), "slug string, expected_new double")
    for budget in (None, 0.0, 33.0, 120.0, 1e6):
        rows = crawl.choose_companies_to_crawl(companies, outcomes, rates, budget).collect()
        assert sorted(r.slug for r in rows) == sorted(names)
        assert {r.slug: r.expected_new for r in rows}["never-crawled"] == pytest.approx(sum(new) / 9)
        limit = sum(r.expected_s for r in rows) / 2 if budget is None else budget
        sets = [[r for i, r in enumerate(rows) if chosen >> i & 1] for chosen in range(1 << len(rows))]
        best = max(sum(r.expected_new for r in s) for s in sets if sum(r.expected_s for r in s) <= limit)
        taken = [r for r in rows if r.crawl]
        assert sum(r.expected_s for r in taken) <= limit
        assert sum(r.expected_new for r in taken) >= best - max(new) - 1e-9
    assert crawl.choose_companies_to_crawl(companies.limit(0), outcomes.limit(0), rates.limit(0)).count() == 0


def test_new_postings_are_counted_after_the_first_day(spark):
    days = [dt.date(2026, 9, d) for d in (1, 2, 4)]
    rows = [("a", "x", days[0]), ("a", "x", days[1]), ("a", "y", days[1]), ("a", "y", days[2]), ("b", "z", days[2]), ("c", "w", days[0]), (None, "n", days[1])]
    df = spark.createDataFrame(rows, "slug string, link_url string, day date")
    assert {r.slug: r.expected_new for r in new_postings_per_day(df).collect()} == {"a": 0.5, "b": 0.5, "c": 0.0}
    assert {r.expected_new for r in new_postings_per_day(df.filter("day = '2026-09-01'")).collect()} == {0.0}


def test_whole_choice_keeps_to_half_the_time(spark):
    rows = history.choose_companies_to_crawl(spark, str(data_root() / "sf0.01")).collect()
    assert len({r.slug for r in rows}) == len(rows) > 0
    assert 0 < sum(r.expected_s for r in rows if r.crawl) <= sum(r.expected_s for r in rows) / 2
