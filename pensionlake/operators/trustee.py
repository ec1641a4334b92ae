"""Trustee performance feed: dated, typed records with warnings.

Rows whose date cannot be derived go to a quarantine frame with their
row id and reason instead of failing the load.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.numbers import PERCENT_NUMBER, PLAIN_NUMBER
from pensionlake.functions.text import is_blank, strip_ws

RETURN_LIMIT = Decimal("0.5")
MAX_AGE_DAYS = 3650
# Warning codes, in the order they are listed.
WARNINGS = ("return_above_50pct", "scale_below_nav", "older_than_3650_days")


def _make_month(year: Column, month: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", year, month, F.lit("1")), "y-M-d")


def report_date(year_col: str = "year", month_col: str = "month", period_col: str = "period") -> Column:
    """First of the month from year and month when both are given, else from YYYYMM."""
    y = strip_ws(year_col)
    m = F.regexp_replace(strip_ws(month_col), "月$", "")
    from_ym = F.when(y.rlike(r"^\d{4}$") & m.rlike(r"^\d{1,2}$") & m.cast("int").between(1, 12),
                     _make_month(y, m))
    p = strip_ws(period_col)
    from_period = F.when(p.rlike(r"^\d{6}$") & F.substring(p, 5, 2).cast("int").between(1, 12),
                         _make_month(F.substring(p, 1, 4), F.substring(p, 5, 2)))
    both = ~is_blank(year_col) & ~is_blank(month_col)
    return F.when(both, from_ym).otherwise(from_period)


def _number(s: Column, scale: int, precision: int = 18) -> Column:
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("decimal(32,12)")).try_cast(f"decimal({precision},{scale})")


def return_rate(c: str = "return_rate") -> Column:
    s = strip_ws(c)
    pct = F.regexp_extract(s, PERCENT_NUMBER, 1).try_cast("decimal(32,12)") / F.lit(Decimal(100))
    return (F.when(s.rlike(PERCENT_NUMBER), pct)
            .when(s.rlike(PLAIN_NUMBER), s.try_cast("decimal(32,12)"))).try_cast("decimal(10,6)")


def trustee_records(rows: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """(typed records, quarantined rows) of the trustee feed."""
    typed = rows.select(
        "row_id",
        report_date().alias("report_date"),
        F.upper(strip_ws("plan_code")).alias("plan_code"),
        F.nullif(strip_ws("company_code"), F.lit("")).alias("company_code"),
        return_rate().alias("return_rate"),
        _number(strip_ws("nav"), 4).alias("net_asset_value"),
        _number(F.translate(strip_ws("fund_scale"), ",", ""), 2).alias("fund_scale"))
    checks = [
        (F.abs(F.col("return_rate")) > F.lit(RETURN_LIMIT), WARNINGS[0]),
        (F.col("fund_scale") < F.col("net_asset_value"), WARNINGS[1]),
        (F.datediff(F.lit(as_of), F.col("report_date")) > MAX_AGE_DAYS, WARNINGS[2]),
    ]
    warnings = F.filter(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]), lambda x: x.isNotNull())
    good = typed.filter(F.col("report_date").isNotNull()).withColumn("validation_warnings", warnings)
    quarantine = (typed.filter(F.col("report_date").isNull())
                  .select("row_id", F.lit("unparseable_report_date").alias("reason")))
    return good, quarantine
