"""Money, unit and rate parsing as decimal expressions.

Every parse uses ``try_cast`` so dirty cells become null instead of failing
the task under ANSI mode; decimal casts round half up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pensionlake.functions.text import col_, fold_fullwidth, let, strip_ws

# Currency signs removed from money cells.
CURRENCY_SIGNS = "¥￥$€£₽"
# Money placeholders, compared after cleaning (and in lower case).
AMOUNT_PLACEHOLDERS = ("", "-", "N/A", "无", "暂无", "null", "NULL", "None")
# Unit suffixes and their factors.
UNIT_FACTORS = (("万元", 10_000), ("万", 10_000), ("亿元", 100_000_000), ("亿", 100_000_000))

PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# The same without a line break after it, which $ allows.
BARE_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
UNIT_NUMBER = r"^([+-]?(?:\d+(?:\.\d*)?|\.\d+))(万元|万|亿元|亿)$"
PERCENT_NUMBER = r"^([+-]?(?:\d+(?:\.\d*)?|\.\d+))%$"

WIDE = "decimal(32,12)"
# The type of a wide number times a unit's factor.
SCALED = "decimal(38,8)"


def _num(s: Column) -> Column:
    return s.try_cast(WIDE)


AMOUNT = r"^([+-]?(?:\d+(?:\.\d*)?|\.\d+))(万元|万|亿元|亿)?$"


def unit_factor(unit: Column) -> Column:
    """Factor of a 万 / 亿 unit suffix; 1 without a unit."""
    factors = F.create_map(*[x for u, f in UNIT_FACTORS for x in (F.lit(u), F.lit(Decimal(f)))])
    return F.coalesce(F.try_element_at(factors, unit), F.lit(Decimal(1)))


def scaled_number(s: Column) -> Column:
    """Plain number, or a number with a 万 / 亿 unit scaled to yuan; else null."""
    number = F.regexp_extract(s, AMOUNT, 1)
    return F.when(number != "", _num(number) * unit_factor(F.regexp_extract(s, AMOUNT, 2)))


def _strip_money(c) -> Column:
    return F.translate(strip_ws(c), CURRENCY_SIGNS + ", 　", "")


def _is_amount_placeholder(s: Column) -> Column:
    lowered = [p.lower() for p in AMOUNT_PLACEHOLDERS]
    return s.isin(list(AMOUNT_PLACEHOLDERS)) | F.lower(s).isin(lowered)


def clean_amount(c, scale: int = 4, precision: int = 18) -> Column:
    """Money text to decimal(precision, scale); junk and placeholders give null.

    Numbers that fit as they stand are parsed at once.  Only other cells are stripped,
    and only what then still doesn't fit is searched for a unit and rounded.
    """
    kind = f"decimal({precision},{scale})"
    fits = rf"^[+-]?\d{{1,{precision - scale}}}(?:\.\d{{0,{scale}}})?\z"

    def parse(s: Column) -> Column:
        return F.when(s.rlike(fits), s.try_cast(kind)).otherwise(scaled_number(s).try_cast(kind))

    cell = col_(c)
    return F.when(cell.rlike(fits), cell.try_cast(kind)).otherwise(let(_strip_money(cell), parse))


def amount_is_bad(c) -> Column:
    """True for a non-null, non-placeholder cell that does not parse."""
    def bad(s: Column) -> Column:
        return ~_is_amount_placeholder(s) & scaled_number(s).try_cast("decimal(18,4)").isNull()

    return col_(c).isNotNull() & let(_strip_money(c), bad)


def clean_fee(c, scale: int = 4) -> tuple[Column, Column]:
    """Fee cell: as a money cell, plus a trailing % divides by 100.

    Returns ``(value, failed)`` where ``failed`` marks junk (not placeholders).
    """
    s = _strip_money(c)
    pct = F.regexp_extract(s, PERCENT_NUMBER, 1)
    parsed = (F.when(s.rlike(PERCENT_NUMBER), _num(pct) / F.lit(Decimal(100)))
              .otherwise(scaled_number(s)))
    placeholder = col_(c).isNull() | _is_amount_placeholder(s)
    value = F.when(placeholder, F.lit(None)).otherwise(parsed).try_cast(f"decimal(18,{scale})")
    failed = ~placeholder & value.isNull()
    return value, failed


def scale_amount_units(c, scale: int = 2, precision: int = 20) -> Column:
    """Plan sizes with 万 / 亿 units to yuan: trim, drop commas, scale."""
    s = F.translate(strip_ws(c), ",", "")
    return scaled_number(s).try_cast(f"decimal({precision},{scale})")


def normalize_rate(c, scale: int = 6, precision: int = 10) -> Column:
    """Return text to a fraction, converted exactly once.

    'x%' gives x/100; a bare number above 1 in absolute value is a
    percentage and is divided by 100; otherwise it is already a fraction.
    """
    def parse(s: Column) -> Column:
        bare = _num(s)
        return (F.when(s.endswith("%"), _num(F.regexp_extract(s, PERCENT_NUMBER, 1)) / F.lit(Decimal(100)))
                .when(s.rlike(PLAIN_NUMBER),
                      F.when(F.abs(bare) > 1, bare / F.lit(Decimal(100))).otherwise(bare)))

    cell = col_(c)
    plain = F.when(cell.rlike(r"^[-+.%\d]*\z"), cell).otherwise(strip_ws(fold_fullwidth(cell)))
    return let(plain, parse).try_cast(f"decimal({precision},{scale})")


def parse_decimal(c, scale: int, precision: int = 18, drop_commas: bool = False) -> Column:
    """Trimmed plain number rounded half up at ``scale``; junk gives null."""
    s = strip_ws(c)
    if drop_commas:
        s = F.translate(s, ",", "")
    return F.when(s.rlike(PLAIN_NUMBER), _num(s)).try_cast(f"decimal({precision},{scale})")
