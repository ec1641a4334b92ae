"""Typed asset facts: the cleaned grain every customer-history job reads.

One fact per raw asset row of the chosen file versions whose month parses
and which carries a company code.  The chosen-path set is one row per file
(bounded by the number of delivered workbooks, not by rows), so the semi
join against it is planned as a broadcast by Spark's size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.dates import DEFAULT_YEARS, standardize_date
from pensionlake.functions.numbers import clean_amount
from pensionlake.functions.text import is_blank, normalize_company_code
from pensionlake.operators.lookups import map_codes
from pensionlake.operators.transforms import default_plan_code, portfolio_code_expr
from pensionlake.sources.drops import chosen_paths
from pensionlake.sources.tables import spread

FACT_COLUMNS = ("row_id", "month", "company_id", "plan_code", "portfolio_code",
                "product_line_code", "branch_code", "aum", "contribution")


def typed_asset_rows(rows: DataFrame, code_maps: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Add the typed fact columns to raw asset rows (no filtering)."""
    zero = F.lit(0).cast("decimal(18,4)")
    df = rows.withColumns({
        "__month": standardize_date("month", years),
        "__company": normalize_company_code("company_code"),
        "__portfolio": portfolio_code_expr(),
        "__aum": F.coalesce(clean_amount("closing_aum"), zero),
        "__contribution": F.coalesce(clean_amount("contribution"), zero),
    })
    df = default_plan_code(df, code_maps, out="__plan")
    return map_codes(df, code_maps)


def clean_asset_facts(asset_rows: DataFrame, drop_files: DataFrame, code_maps: DataFrame,
                      years=DEFAULT_YEARS, strategy: str = "highest",
                      extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Facts of the chosen file versions with a month and a company code."""
    chosen = spread(asset_rows).join(chosen_paths(drop_files, strategy), on="_file", how="left_semi")
    typed = typed_asset_rows(chosen, code_maps, years)
    typed = typed.filter(F.col("__month").isNotNull() & ~is_blank("company_code"))
    return typed.select(
        "row_id",
        F.col("__month").alias("month"),
        F.col("__company").alias("company_id"),
        F.col("__plan").alias("plan_code"),
        F.col("__portfolio").alias("portfolio_code"),
        "product_line_code", "branch_code",
        F.col("__aum").alias("aum"),
        F.col("__contribution").alias("contribution"),
        *extra_cols)
