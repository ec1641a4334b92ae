"""Configured rule chains: clean a table column by column and count outcomes.

A rule is a named ``Column -> Column`` function; a chain is an ordered list
of rule names per column, so the whole table is cleaned by one projection
that stays inside whole-stage code generation.  Name normalisation is the
one frame-level rule: it runs once per distinct name and is joined back
(see :mod:`pensionlake.operators.names`).

Every cleaned column gets an outcome: ``null_input`` (the cell was blank),
``failed`` (a non-blank cell came out null) or ``cleansed``.  Each row
counts its cleansed and failed fields and lists the failed ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.dates import standardize_date
from pensionlake.functions.numbers import (AMOUNT_PLACEHOLDERS, CURRENCY_SIGNS, normalize_rate,
                                           scaled_number)
from pensionlake.functions.text import standardize_nulls, strip_ws
from pensionlake.operators.names import normalize_names

DECIMAL = "decimal(32,12)"
WIDE_YEARS = (1900, 2100)


def _text(c: Column) -> Column:
    return c.cast("string")


def trim_whitespace(c: Column) -> Column:
    return strip_ws(_text(c))


def remove_currency_symbols(c: Column) -> Column:
    return F.translate(_text(c), CURRENCY_SIGNS, "")


def clean_comma_separated_number(c: Column) -> Column:
    """Commas and spaces removed; placeholders null; plain numbers become decimals,
    other text passes on unchanged for later rules."""
    s = F.translate(strip_ws(_text(c)), ", 　", "")
    lowered = [p.lower() for p in AMOUNT_PLACEHOLDERS]
    is_placeholder = s.isin(list(AMOUNT_PLACEHOLDERS)) | F.lower(s).isin(lowered)
    number = s.try_cast(DECIMAL)
    return F.when(is_placeholder, F.lit(None)).otherwise(F.coalesce(number.cast("string"), s))


def convert_chinese_amount_units(c: Column) -> Column:
    """'12万元' / '3亿' to yuan; a number without a unit stays; other text fails."""
    return scaled_number(strip_ws(_text(c))).cast("string")


def handle_percentage_conversion(c: Column) -> Column:
    return normalize_rate(_text(c)).cast("string")


def parse_chinese_date_value(c: Column) -> Column:
    return standardize_date(_text(c), WIDE_YEARS).cast("string")


def null_placeholders(c: Column) -> Column:
    return standardize_nulls(_text(c))


# Column rules by name.
COLUMN_RULES: dict[str, Callable[[Column], Column]] = {
    "trim_whitespace": trim_whitespace,
    "standardize_nulls": null_placeholders,
    "remove_currency_symbols": remove_currency_symbols,
    "clean_comma_separated_number": clean_comma_separated_number,
    "convert_chinese_amount_units": convert_chinese_amount_units,
    "handle_percentage_conversion": handle_percentage_conversion,
    "parse_chinese_date_value": parse_chinese_date_value,
}
# Frame rules by name: (df, column) -> df with the column rewritten.
FRAME_RULES: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "normalize_company_name": lambda df, c: normalize_names(df, c, "__normalized").drop(c)
    .withColumnRenamed("__normalized", c),
}

DEFAULT_RULES = ("trim_whitespace",)
# Rule chains of the assets feed, by column.
_MONEY = ("remove_currency_symbols", "clean_comma_separated_number")
ASSET_RULES: dict[str, tuple[str, ...]] = {
    "customer_name": ("trim_whitespace", "normalize_company_name"),
    "plan_code": ("trim_whitespace",),
    "company_code": ("trim_whitespace",),
    "opening_aum": _MONEY,
    "closing_aum": _MONEY,
    "contribution": _MONEY,
    "outflow_incl_benefits": _MONEY,
    "outflow": _MONEY,
    "benefits": _MONEY,
    "investment_gain": _MONEY,
    "period_return": (*_MONEY, "handle_percentage_conversion"),
}


def _is_number(c: Column) -> Column:
    return c.try_cast(DECIMAL).isNotNull()


def cleanse_table(df: DataFrame, rules: Mapping[str, Sequence[str]] | None,
                  columns: Sequence[str] = (), default_rules: Sequence[str] = DEFAULT_RULES,
                  numeric: Sequence[str] = ()) -> DataFrame:
    """Apply each column's rule chain and add per-row outcome counts.

    ``rules`` maps columns to rule names; with no configuration at all,
    ``default_rules`` apply to ``columns``.  Columns listed in ``numeric``
    fail when the chain does not end in a number.  Adds
    ``_cleansed_count``, ``_failed_count`` and ``_failed_fields``.
    """
    chains = dict(rules) if rules else {c: tuple(default_rules) for c in columns}
    unknown = {r for chain in chains.values() for r in chain} - set(COLUMN_RULES) - set(FRAME_RULES)
    if unknown:
        raise ValueError(f"unknown cleansing rules: {sorted(unknown)}")
    originals = {c: f"__raw_{c}" for c in chains}
    df = df.withColumns({tmp: F.col(c) for c, tmp in originals.items()})
    for c, chain in chains.items():
        pending: Column = F.col(c)
        for name in chain:
            if name in COLUMN_RULES:
                pending = COLUMN_RULES[name](pending)
            else:
                df = FRAME_RULES[name](df.withColumn(c, pending), c)
                pending = F.col(c)
        df = df.withColumn(c, pending)
    outcomes = {}
    for c, tmp in originals.items():
        raw_blank = F.col(tmp).isNull() | (strip_ws(F.col(tmp).cast("string")) == "")
        out = F.col(c)
        bad = out.isNull() | (~_is_number(out) if c in numeric else F.lit(False))
        outcomes[c] = F.when(raw_blank, F.lit("null_input")).when(bad, F.lit("failed")).otherwise(F.lit("cleansed"))
    status = F.create_map(*[x for c, e in outcomes.items() for x in (F.lit(c), e)])
    failed = F.filter(F.array(*[F.when(e == "failed", F.lit(c)) for c, e in outcomes.items()]),
                      lambda x: x.isNotNull())
    cleansed = sum((F.when(e == "cleansed", 1).otherwise(0) for e in outcomes.values()), F.lit(0))
    return (df.withColumn("_cleansing_status", status)
            .withColumn("_failed_fields", failed)
            .withColumn("_cleansed_count", cleansed)
            .withColumn("_failed_count", F.size("_failed_fields"))
            .drop(*originals.values()))
