"""Date and period parsing for month cells and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pensionlake.functions.text import col_, fold_digits, let, strip_ws

DEFAULT_YEARS = (2000, 2030)

# Accepted whole-value month shapes, all in one pattern: YYYYMM, YYYYMMDD, YYYY-MM,
# YYYY-MM-DD, YYYY年M月, YYYY年M月D, YYYY年M月D日, YY年M月 and YY年M月D日.  A match is
# rewritten to a marked "y-M-d" text whose day may be missing.
CANON = "\u0001"
DATE_SHAPES = (r"^(?:(\d{4})(?:(\d{2})(\d{2})?|-(\d{2})(?:-(\d{2}))?|年(\d{1,2})月(?:(\d{1,2})日?)?)"
               r"|(\d{2})年(\d{1,2})月(?:(\d{1,2})日)?)$")
CANONICAL = CANON + "$1$8-$2$4$6$9-$3$5$7$10"
# Cells that need no stripping and no folding of digits.
PLAIN_DATE = r"^[-年月日\d]*\z"
# Two-digit years below this are 20YY, others 19YY.
TWO_DIGIT_PIVOT = "50"


def _ymd(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, m, d), "y-M-d")


def standardize_date(c, years=DEFAULT_YEARS) -> Column:
    """Month cell in one of nine shapes (full-width digits allowed) to a date.

    Shapes without a day give the first of the month; impossible dates,
    other shapes and years outside ``years`` give null.
    """
    lo, hi = years

    def parse(v: Column) -> Column:
        short = F.substring(v, 4, 1) == "-"
        century = F.when(~short, "").when(F.substring(v, 2, 2) < TWO_DIGIT_PIVOT, "20").otherwise("19")
        day = F.when(v.endswith("-"), "1").otherwise("")
        date = F.concat(century, F.substring(v, 2, 32), day).try_cast("date")
        return F.when(v.startswith(CANON), let(date, lambda d: F.when(F.year(d).between(lo, hi), d)))

    cell = col_(c)
    plain = F.when(cell.rlike(PLAIN_DATE), cell).otherwise(strip_ws(fold_digits(cell)))
    return let(F.regexp_replace(plain, DATE_SHAPES, CANONICAL), parse)


# File-name period patterns, tried in order: (pattern, two-digit year).
PERIOD_PATTERNS = (
    (r"(\d{4})年(\d{1,2})月", False),
    (r"(\d{2})年(\d{1,2})月", True),
    (r"(?<!\d)(\d{4})(\d{2})(?!\d)", False),
)


def period_start(c) -> Column:
    """First day of the first year-month found in free text, or null."""
    s = col_(c)
    out = []
    for pattern, two_digit in PERIOD_PATTERNS:
        y = F.regexp_extract(s, pattern, 1)
        m = F.regexp_extract(s, pattern, 2)
        year = (F.lit(2000) + y.try_cast("int")) if two_digit else y.try_cast("int")
        month = m.try_cast("int")
        ok = s.rlike(pattern) & month.between(1, 12)
        out.append(F.when(ok, _ymd(year.cast("string"), month.cast("string"), F.lit("1"))))
    return F.coalesce(*out)


def period_fields(c) -> dict[str, Column]:
    """Month end, ISO 'YYYY-MM' text and the 'YYYY年M月' label of a period."""
    start = period_start(c)
    return {
        "period_end": F.last_day(start),
        "period_iso": F.date_format(start, "yyyy-MM"),
        "period_label": F.concat(F.year(start).cast("string"), F.lit("年"),
                                 F.month(start).cast("string"), F.lit("月")),
    }


def file_tag_date(c) -> Column:
    """Date of a trailing '_YYYYMMDD.ext' or '_YYYYMM.ext' tag of a file name."""
    s = col_(c)
    day_tag = r"_(\d{8})\.[^._]+$"
    month_tag = r"_(\d{6})\.[^._]+$"
    return (F.when(s.rlike(day_tag),
                   F.try_to_date(F.regexp_extract(s, day_tag, 1), "yyyyMMdd"))
            .when(s.rlike(month_tag),
                  F.try_to_date(F.concat(F.regexp_extract(s, month_tag, 1), F.lit("01")),
                                "yyyyMMdd")))


def month_start(period: str) -> str:
    """'2025-12' or '202512' to '2025-12-01'."""
    digits = period.replace("-", "")
    return f"{digits[:4]}-{digits[4:6]}-01"
