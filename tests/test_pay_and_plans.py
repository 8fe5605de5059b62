"""Yearly pay of postings and the split of companies among crawl workers.
The small postings are made up for the tests."""

import datetime as dt
from collections import defaultdict

import pytest

from conftest import data_root
from talentflow.operators.exports import rate_posting_pay
from talentflow.plans import runs

PAY = {
    "$6,000 - $8,000 / monthly": (72000, 96000),
    "$90K – $1.2M": (90000, 1200000),
    "$90,000": (90000, 90000),
    "1.2.3 - 5": (None, None),
    "Competitive": (None, None),
    "": (None, None),
    None: (None, None),
}


def test_pay_is_compared_with_equal_experience(spark):
    day, years = dt.date(2026, 8, 31), "3+ years"
    texts = [(day, f"pay{i}", text, years) for i, text in enumerate(PAY)]
    more = [(day, "twice", "$90K", years), (day, "twice", "$99K", years), (day, "alone", "$1K", "9 years"), (dt.date(2026, 8, 30), "old", "$5K", years)]
    found = rate_posting_pay(spark.createDataFrame(texts + more, "snapshot date, link_url string, salaryRange string, minExperience string"))
    got = {r.link_url: r for r in found.collect()}
    assert {k: (r.pay_min, r.pay_max) for k, r in got.items() if k.startswith("pay")} == {f"pay{i}": v for i, v in enumerate(PAY.values())}
    assert {k: r.better_than for k, r in got.items() if r.pay_min} == {"pay0": 0.0, "pay1": 1 / 3, "pay2": 1 / 3, "twice": 1 / 3, "alone": None}
    assert "old" not in got and got["alone"].experience_years == 9


@pytest.mark.parametrize("workers", [1, 8, 10_000])
def test_no_worker_exceeds_its_share_by_more_than_a_company(spark, workers):
    plan = runs.plan_crawl_workers(spark, str(data_root() / "sf0.01"), workers).collect()
    assert len({r.slug for r in plan}) == len(plan) > 0
    load = defaultdict(float)
    for r in plan:
        load[r.worker] += r.expected_s
    assert set(load) <= set(range(workers))
    assert max(load.values()) <= sum(load.values()) / workers + max(r.expected_s for r in plan) + 1e-6
