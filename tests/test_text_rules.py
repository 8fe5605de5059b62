"""Field rules on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F

from talentflow.functions.text import (
    capitalize,
    company_from_url,
    experience_years,
    is_remote,
    py_float_text,
    pystrip,
    salary_parse,
    title_words,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,bad,lo,hi",
    [
        ("$90K - $120K", False, 90.0, 120.0),
        ("$90K", False, 90.0, 90.0),
        ("$6,000 - $8,000 / monthly", False, 6000.0, 8000.0),
        ("$900K - $1.2M", False, 900.0, 1.2),
        ("$90K – $120K", False, 90120.0, 90120.0),
        ("Competitive", False, None, None),
        ("", False, None, None),
        ("1.2.3", True, None, None),
        ("Neg.", True, None, None),
        ("1 - 2 - .", True, None, None),
        ("-5", False, 5.0, 5.0),
        (None, False, None, None),
    ],
)
def test_salary_ranges(spark, text, bad, lo, hi):
    r = one(spark, salary_parse, text)
    assert (r["bad"], r["min"], r["max"]) == (bad, lo, hi)


@pytest.mark.parametrize(
    "text,years",
    [("Any (new grads ok)", 0), ("6+ years", 6), ("3-5 years", 3), ("Senior", None), ("", None), (None, None)],
)
def test_experience_years(spark, text, years):
    assert one(spark, experience_years, text) == years


@pytest.mark.parametrize("text,remote", [("Remote (US)", True), ("remote", False), ("", False), (None, False)])
def test_remote_flag(spark, text, remote):
    assert one(spark, is_remote, text) is remote


@pytest.mark.parametrize(
    "text,want",
    [("3d artist", "3D Artist"), ("data engineer", "Data Engineer"), ("ML OPS lead", "Ml Ops Lead"), ("they're", "They'Re")],
)
def test_title_case_follows_python(spark, text, want):
    assert one(spark, title_words, text) == want == text.title()


@pytest.mark.parametrize("text", ["  a b  ", "\t\nx ", "　y ", "\x1cz\x1f", "none"])
def test_strip_follows_python(spark, text):
    assert one(spark, pystrip, text) == text.strip()


@pytest.mark.parametrize(
    "url,want",
    [
        ("https://board.example/companies/big-CO/jobs", "Big-co"),
        ("https://board.example/about", "未知公司"),  # "unknown company"
    ],
)
def test_company_from_url(spark, url, want):
    assert one(spark, company_from_url, url) == want


def test_capitalize(spark):
    assert one(spark, capitalize, "zEPHYRINE") == "Zephyrine"


@pytest.mark.parametrize("v,want", [(90.0, "90.0"), (210240.0, "210240.0"), (1.2, "1.2"), (None, "")])
def test_float_text_like_python(spark, v, want):
    assert one(spark, py_float_text, v, "v double") == want
