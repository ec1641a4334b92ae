"""Text cleaning expressions.

All helpers take and return ``Column`` objects built from Spark's native
functions, so they run inside whole-stage code generation.  Java's ``\\s``
misses U+3000 unless the pattern carries ``(?U)``, and ``trim`` alone leaves tabs,
so white-space handling always goes through :func:`strip_ws`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that stand for "no value" in the feeds.
NULL_PLACEHOLDERS = ("", "-", "N/A", "无", "暂无", "null", "NULL", "None")

# Full-width ASCII block U+FF01..U+FF5E and its half-width counterpart.
FULLWIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
HALFWIDTH = "".join(chr(c) for c in range(0x21, 0x7F))
FULLWIDTH_DIGITS = "０１２３４５６７８９"
# Every character with Unicode's White_Space property, as (?U)\s matches them.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a Column function).

    Catalyst inlines a column that an expression references several times;
    binding it as the single element of an array keeps a costly value (a
    chain of regex rewrites) from being computed once per reference.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, U+3000, ...)."""
    return F.trim(col_(c), F.lit(WHITE_SPACE))


def remove_ws(c) -> Column:
    """Remove every Unicode white-space character."""
    return F.regexp_replace(col_(c), r"(?U)\s+", "")


def is_blank(c) -> Column:
    """True when null or only white space."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == "")


def blank_to_null(c) -> Column:
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def clean_text(c, remove_control_escapes: bool = False) -> Column:
    """U+3000 becomes a space, then surrounding white space is stripped.

    With ``remove_control_escapes`` the spreadsheet escapes ``_xHHHH_`` (how
    workbooks store control characters such as carriage returns) and raw
    control characters are removed first.
    """
    c = col_(c)
    if remove_control_escapes:
        c = F.regexp_replace(c, r"_x[0-9A-Fa-f]{4}_", "")
        c = F.regexp_replace(c, r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]", "")
    return strip_ws(F.replace(c, F.lit("　"), F.lit(" ")))


def standardize_nulls(c, placeholders=NULL_PLACEHOLDERS) -> Column:
    """Null when the trimmed text is a placeholder; otherwise unchanged."""
    c = col_(c)
    return F.when(strip_ws(c).isin(list(placeholders)),
                  F.lit(None).cast("string")).otherwise(c)


def fold_fullwidth(c) -> Column:
    """Full-width ASCII letters, digits and signs become half width."""
    return F.translate(col_(c), FULLWIDTH + "　", HALFWIDTH + " ")


def to_fullwidth(c) -> Column:
    return F.translate(col_(c), HALFWIDTH, FULLWIDTH)


def fold_digits(c) -> Column:
    return F.translate(col_(c), FULLWIDTH_DIGITS, "0123456789")


def normalize_plan_code(c) -> Column:
    """Upper case, then every '-', '_', space and U+3000 removed."""
    return F.translate(F.upper(col_(c)), "-_ 　", "")


def normalize_company_code(c) -> Column:
    """Trimmed and upper case."""
    return F.upper(strip_ws(c))


def normalize_account_no(c) -> Column:
    """All leading upper-case 'C' characters removed."""
    return F.regexp_replace(col_(c), r"^C+", "")
