"""Column expressions shared by the extraction and export operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Regular expressions are Java ones; the flags used here make
them behave like the crawler's Python patterns: ``(?U)`` gives Unicode
``\\d``/``\\s``, ``(?d)`` makes ``.`` stop only at ``\\n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOARD_BASE = "https://board.example"
APPLY_BASE = "https://apply.example/jobs/"

# Sentinel texts of the saved exports.
UNKNOWN_ID = "未知"  # job id when the page had none
NO_APPLY_LINK = "未找到申请链接"  # apply link when the page had no id
ERROR_ID = "错误"  # job id of a row whose extraction failed
ERROR_APPLY = "处理时出错"  # apply link of a row whose extraction failed
UNNAMED_TITLE = "未命名职位"  # posting title when none could be found
UNKNOWN_COMPANY = "未知公司"  # company when the URL has no /companies/ segment

NEW_GRADS = "Any (new grads ok)"

# Python's str.strip() removes Unicode white space plus the four
# information-separator controls \x1c-\x1f.
_WS = r"[\s\x1c-\x1f]"


def pystrip(c: Column) -> Column:
    """Strip leading and trailing white space as Python's ``str.strip``."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def capitalize(c: Column) -> Column:
    """First character upper-cased, the rest lower-cased."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def title_words(c: Column) -> Column:
    """Title-case as Python's ``str.title``: each run of cased letters gets an
    upper-case first letter and lower-case rest ('3d artist' -> '3D Artist')."""
    runs = F.regexp_extract_all(c, F.lit(r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"), 1)
    cased = r"^[\p{Lu}\p{Ll}\p{Lt}]"
    return F.array_join(
        F.transform(
            runs,
            lambda r: F.when(r.rlike(cased), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))).otherwise(r),
        ),
        "",
    )


def slug_from_link(c: Column) -> Column:
    """The path segment after '/companies/', or null."""
    return F.nullif(F.regexp_extract(c, r"/companies/([^/]+)", 1), F.lit(""))


def company_from_url(c: Column) -> Column:
    """Display company of a board URL: the capitalised slug segment."""
    seg = slug_from_link(c)
    return F.coalesce(capitalize(seg), F.lit(UNKNOWN_COMPANY))


def absolutize(href: Column, base: str = BOARD_BASE) -> Column:
    """Put the board base before a link unless it starts with 'http'."""
    return F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(base), href))


_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def salary_tokens(c: Column) -> Column:
    """Tokens of a salary text: all but digits, '.' and '-' deleted, split on
    '-', empty tokens dropped."""
    cleaned = F.regexp_replace(c, r"[^0-9.\-]", "")
    return F.filter(F.split(cleaned, "-"), lambda t: t != "")


def salary_parse(c: Column) -> Column:
    """struct(bad, min, max) of a salary text.

    ``bad`` is true when some token is not a decimal number; the bounds are
    then null.  Otherwise the first two numbers are min and max, one number
    is both, none gives nulls.  Bounds are unitless: '$90K' gives 90.
    """
    toks = salary_tokens(c)
    bad = F.coalesce(F.exists(toks, lambda t: ~t.rlike(_NUMBER)), F.lit(False))
    nums = F.transform(toks, lambda t: t.try_cast("double"))
    lo = F.get(nums, 0)
    hi = F.coalesce(F.get(nums, 1), F.get(nums, 0))
    return F.struct(
        bad.alias("bad"),
        F.when(bad, F.lit(None).cast("double")).otherwise(lo).alias("min"),
        F.when(bad, F.lit(None).cast("double")).otherwise(hi).alias("max"),
    )


def _first_digits(c: Column) -> Column:
    return F.nullif(F.regexp_extract(c, r"(?U)(\d+)", 1), F.lit(""))


def experience_years(c: Column) -> Column:
    """0 for 'Any (new grads ok)', else the first run of digits, else null."""
    return F.when(c == NEW_GRADS, F.lit(0)).otherwise(_first_digits(c).try_cast("int"))


def normalized_experience(c: Column) -> Column:
    """'0' for 'Any (new grads ok)', else the first run of digits, else the text itself."""
    return F.when(c == NEW_GRADS, F.lit("0")).otherwise(F.coalesce(_first_digits(c), c))


def is_remote(location: Column) -> Column:
    """True when the location contains 'Remote' (case-sensitive)."""
    return F.coalesce(location.contains("Remote"), F.lit(False))


def fold_key(c: Column) -> Column:
    """Lower case with every character that is not a letter or digit removed."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", "")


def py_float_text(c: Column) -> Column:
    """Text of a double as Python's ``str(float)`` writes it for the values
    salaries take: shortest repr without an exponent, '.0' on whole numbers,
    '' for null."""
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e16))
    as_long = F.format_string("%d.0", c.cast("long"))
    short = c.cast("string")
    plain = F.regexp_replace(short.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    return F.when(c.isNull(), F.lit("")).when(whole, as_long).when(short.contains("E"), F.coalesce(plain, short)).otherwise(short)
