"""Retry resolution, link discovery and posting fields on invented pages.

Every page, id and company here is made up for the tests.
"""

import datetime as dt


from talentflow.functions.html_links import page_links
from talentflow.operators.details import extract_job_details
from talentflow.operators.fetch import resolve_fetch_attempts
from talentflow.operators.links import extract_job_links

CAPTURE_SCHEMA = (
    "capture_id bigint, run_id string, slug string, url string, attempt int, fetched_at timestamp, "
    "outcome string, status int, html string"
)
T0 = dt.datetime(2026, 9, 1, 2, 0, 0)


def captures(spark, rows):
    out = []
    for i, (url, attempt, outcome, status, html) in enumerate(rows):
        out.append((i + 1, "20260901-c00", "acme", url, attempt, T0 + dt.timedelta(seconds=i), outcome, status, html))
    return spark.createDataFrame(out, CAPTURE_SCHEMA)


def resolved_of(spark, rows):
    r = resolve_fetch_attempts(captures(spark, rows)).collect()
    assert len(r) == 1
    return r[0]


def test_retry_rule(spark):
    u = "https://board.example/companies/acme/jobs"
    r = resolved_of(spark, [(u, 1, "timeout", None, None), (u, 2, "http_error", 504, "gw"), (u, 3, "ok", 200, "<p>3</p>")])
    assert (r.result, r.attempts, r.html) == ("page", 3, "<p>3</p>")
    r = resolved_of(spark, [(u, 1, "http_error", 500, "x"), (u, 2, "ok", 200, "<p>2</p>")])
    assert (r.result, r.attempts, r.final_status, r.html) == ("failed", 1, 500, None)
    r = resolved_of(spark, [(u, i, "timeout", None, None) for i in (1, 2, 3)] + [(u, 4, "ok", 200, "late")])
    assert (r.result, r.attempts) == ("failed", 3)
    r = resolved_of(spark, [(u, 1, "ok", 200, "")])
    assert (r.result, r.html) == ("empty", None)
    # A restarted crawl starts again at attempt 1; only that sequence counts.
    r = resolved_of(spark, [(u, 1, "http_error", 404, None), (u, 1, "timeout", None, None), (u, 2, "ok", 200, "again")])
    assert (r.result, r.attempts, r.html) == ("page", 2, "again")
    # An http_error without a status is final.
    r = resolved_of(spark, [(u, 1, "http_error", None, None), (u, 2, "ok", 200, "x")])
    assert (r.result, r.attempts) == ("failed", 1)


def test_stream_walk_agrees(spark):
    from pyspark.sql import functions as F

    from talentflow.streaming.jobs import walk_attempt_list

    schema = "a array<struct<fetched_us:bigint,capture_id:bigint,attempt:int,outcome:string,status:int,has_body:boolean>>"
    cases = [
        ([(10, 1, 1, "timeout", None, False), (20, 2, 2, "http_error", 504, True), (30, 3, 3, "ok", 200, True)], ("page", 3, 200, 30)),
        ([(2, 2, 2, "ok", 200, True), (1, 1, 1, "http_error", None, False)], ("failed", 1, None, 1)),
        ([(1, 1, 1, "http_error", 404, False), (2, 2, 1, "ok", 200, False)], ("empty", 1, 200, 2)),
        ([(i, i, i, "timeout", None, False) for i in (1, 2, 3)] + [(4, 4, 4, "ok", 200, True)], ("failed", 3, None, 3)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], schema)
    got = [tuple(r.r) for r in df.select(walk_attempt_list(F.col("a")).alias("r")).collect()]
    assert got == [want for _, want in cases]


CARD_PAGE = (
    '<main><div class="job"><h4 class="job-title"> Data Engineer </h4>'
    '<a href="/companies/acme/jobs/k1-data-engineer">View</a></div>'
    '<li><a href="/companies/acme/jobs/k2-designer">Designer</a></li>'
    '<li><a href="/companies/acme/jobs/k3-x">Other</a></li></main>'
)


def test_cards_win_over_anchors():
    rows = list(page_links(CARD_PAGE, "acme"))
    assert [(r[1], r[2], r[3]) for r in rows] == [("card", "/companies/acme/jobs/k1-data-engineer", " Data Engineer ")]


def test_anchor_fallback_rules():
    page = (
        '<div class="job"><h5>No heading</h5><a href="/companies/acme/jobs/k0-a">A</a></div>'
        '<li><a href="/companies/ACME/jobs/k1-3d-artist"></a></li>'
        '<li><a href="/companies/acme/jobs/k1-3d-artist"></a></li>'
        '<li><a href="/companies/other/jobs/k9-x">X</a></li>'
        '<li><a href="/companies/acme/jobs/k2-y/">Y</a></li>'
        '<div><h4>Designer</h4><ul><li><a href="https://board.example/companies/acme/jobs/k3-d"></a></li></ul></div>'
        '<li><a href="/companies/acme/jobs/k4"></a></li>'
    )
    rows = list(page_links(page, "acme"))
    hrefs = [r[2] for r in rows]
    assert hrefs == [
        "/companies/acme/jobs/k0-a",
        "/companies/ACME/jobs/k1-3d-artist",
        "/companies/acme/jobs/k1-3d-artist",
        "https://board.example/companies/acme/jobs/k3-d",
        "/companies/acme/jobs/k4",
    ]
    assert rows[3][4] == "Designer"


def test_link_titles_in_spark(spark):
    # The heading search climbs three ancestors and the document root counts
    # as one, so anchors meant to miss the heading sit deeper.
    page = (
        '<main><section><div><ul><li><a href="/companies/acme/jobs/k1-3d-artist"></a></li></ul></div></section>'
        '<div><h4>  Designer &amp; Co </h4><ul><li><a href="https://board.example/companies/acme/jobs/k3-d"></a></li></ul></div>'
        '<section><div><ul><li><a href="/companies/acme/jobs/k4"></a></li></ul></div></section>'
        '<li><a href="/companies/acme/jobs/k5-x"> Text\t</a></li></main>'
    )
    u = "https://board.example/companies/acme/jobs"
    links = extract_job_links(resolve_fetch_attempts(captures(spark, [(u, 1, "ok", 200, page)]))).orderBy("link_pos").collect()
    # "未命名职位" means "unnamed posting".
    assert [r.job_name for r in links] == ["3D Artist", "Designer & Co", "未命名职位", "Text"]
    assert [r.link_url for r in links][0] == "https://board.example/companies/acme/jobs/k1-3d-artist"
    assert {r.company for r in links} == {"Acme"}


Q = "&quot;"


def posting(extra="", attrs=None, meta='<meta content="Job Description  Build pipelines. " name="description">'):
    a = attrs if attrs is not None else {
        "salaryRange": "$90K - $120K", "equityRange": "0.1% - 0.5%", "minExperience": "3+ years", "minSchoolYear": "", "visa": "Will sponsor"
    }
    block = ",".join(f"{Q}{k}{Q}:{Q}{v}{Q}" if v is not None else f"{Q}{k}{Q}:null" for k, v in a.items())
    return (
        f'<html><head>{meta}</head><body><div data-page="{{{block},{Q}hiring_description{Q}:{Q}We&#x27;re growing.{Q}}}"></div>'
        '<div><strong>Location</strong></div><span>Lisbon / Remote </span>'
        '<div><strong>Job Type</strong></div><span>Full-time</span>'
        f'{extra}</body></html>'
    )


def details_of(spark, html):
    u = "https://board.example/companies/acme/jobs/k1-data-engineer"
    return extract_job_details(resolve_fetch_attempts(captures(spark, [(u, 1, "ok", 200, html)]))).first()


def test_posting_fields(spark):
    d = details_of(spark, posting('<a href="/login?next=signup_job_id%3D7">x</a><a href="/l?signup_job_id=9">y</a>'))
    assert d.job_id == "9" and d.apply_url == "https://apply.example/jobs/9" and d.status == "ok"
    assert (d.salaryRange, d.equityRange, d.minExperience, d.minSchoolYear, d.visa) == (
        "$90K - $120K", "0.1% - 0.5%", "3+ years", "", "Will sponsor")
    assert (d.location, d.jobType) == ("Lisbon / Remote", "Full-time")
    assert d.hiring_description == "We&#x27;re growing."
    assert d.job_description == "Build pipelines."


def test_posting_id_variants(spark):
    assert details_of(spark, posting('<a href="signup_job_id%253D5">x</a>')).job_id == "5"
    d = details_of(spark, posting('<a href="signup_job_id%3d5">x</a>'))
    assert (d.job_id, d.apply_url, d.status) == (None, None, "no_id")


def test_null_attribute_voids_block(spark):
    attrs = {"salaryRange": "$1", "equityRange": "", "minExperience": "", "minSchoolYear": None, "visa": ""}
    d = details_of(spark, posting(attrs=attrs))
    assert (d.salaryRange, d.visa) == ("", "")
    assert d.location == "Lisbon / Remote" and d.hiring_description == "We&#x27;re growing."


def test_description_meta_rules(spark):
    assert details_of(spark, posting(meta='<meta name="description" content="Job Description X">')).job_description == ""
    assert details_of(spark, posting(meta='<meta content="About X" name="description">')).job_description == ""


def test_titles_built_from_the_url_keep_their_spaces(spark):
    u = "https://board.example/companies/acme/jobs"
    html = '<a href="/companies/acme/jobs/1-foo-bar-"></a><a href="/companies/acme/jobs/2-x"> Lead \n</a>'
    links = extract_job_links(resolve_fetch_attempts(captures(spark, [(u, 1, "ok", 200, html)]))).orderBy("link_pos")
    assert [r.job_name for r in links.collect()] == ["Foo Bar ", "Lead"]


def test_experience_is_saved_as_its_digits(spark):
    from pyspark.sql import functions as F

    from talentflow.functions.text import experience_years, normalized_experience

    cases = [("6+ years", "6", 6), ("3-5 years", "3", 3), ("Any (new grads ok)", "0", 0), ("Senior", "Senior", None), ("", "", None), (None, None, None)]
    df = spark.createDataFrame([c[:1] for c in cases], "c string").select("c", normalized_experience(F.col("c")), experience_years(normalized_experience(F.col("c"))))
    assert sorted(map(str, map(tuple, df.collect()))) == sorted(map(str, cases))
