"""Feed pipelines: raw spreadsheet rows to validated, company-resolved facts.

Each pipeline is one lazy DataFrame plan composed with ``transform``; the
validated frame is persisted once because facts and rejects are both
written from it.  Reloads replace whole scopes of the stored fact table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.dates import standardize_date
from pensionlake.functions.numbers import clean_amount, clean_fee, normalize_rate, scale_amount_units
from pensionlake.functions.text import (clean_text, is_blank, normalize_account_no, normalize_plan_code,
                                        strip_ws)
from pensionlake.operators import quality
from pensionlake.operators.identity import fill_plan_from_contracts
from pensionlake.operators.lookups import code_map, lookup, map_codes, with_expanded
from pensionlake.operators.resolve import resolve_companies
from pensionlake.operators.transforms import (default_plan_code, name_from_plan_expr, portfolio_code_expr)
from pensionlake.sources.drops import chosen_paths, select_files
from pensionlake.sources.tables import spread

DEFAULT_SALT = "fixture-salt"
ASSET_MEASURES = ("opening_aum", "closing_aum", "contribution", "outflow_incl_benefits", "outflow",
                  "benefits", "investment_gain")
FEE_MEASURES = ("fixed_fee", "floating_fee", "rebate", "tax")
#: Loading a file again replaces what its earlier delivery brought, and nothing else.
SCOPE = ("delivery",)
RETURN_RANGE = (Decimal(-1), Decimal(10))
MAX_TEXT = {"plan_code": 255, "customer_name": 255, "portfolio_code": 255}
#: The closed schema of stored asset facts.
GOLD_ASSET_SCHEMA = (
    "row_id bigint, _file string, _row int, delivery string, month date, business_type string, plan_type string, plan_code string, "
    "plan_name string, portfolio_type string, portfolio_code string, portfolio_name string, customer_name string, account_name string, "
    "company_id string, resolved_by string, branch_code string, product_line_code string, group_customer_no string, "
    + ", ".join(f"{measure} decimal(18,4)" for measure in ASSET_MEASURES) + ", annualized_return decimal(10,6)")
GOLD_ASSET_COLUMNS = tuple(field.split()[0] for field in GOLD_ASSET_SCHEMA.split(", "))


def delivery(path: str = "_file") -> Column:
    """A feed file apart from its version folder: re-delivered files share it."""
    return F.regexp_replace(path, r"/V\d+/", "/")


def asset_rows_of_period(rows: DataFrame, manifest: DataFrame, period: str | None) -> DataFrame:
    """Rows of the chosen file versions (one period, or every period)."""
    files = chosen_paths(manifest if period is None else manifest.filter(F.col("period") == period))
    return spread(rows).join(files, "_file", "left_semi")


def assets_pipeline(raw: DataFrame, code_maps: DataFrame, index: DataFrame, profiles: DataFrame,
                    salt: str = DEFAULT_SALT, as_of: dt.date | None = None,
                    registry: DataFrame | None = None) -> DataFrame:
    """Clean, resolve and check asset rows; adds ``_errors`` (empty when valid)."""
    df = raw.withColumn("account_name", F.col("customer_name"))
    df = default_plan_code(df, code_maps)
    df = map_codes(df, code_maps)
    df = df.withColumn("month", standardize_date("month"))
    df = df.withColumn("portfolio_code", portfolio_code_expr())
    df = df.withColumn("group_customer_no", normalize_account_no(strip_ws("group_customer_no")))
    df = df.withColumns({m: clean_amount(m) for m in ASSET_MEASURES})
    df = df.withColumn("annualized_return", normalize_rate("period_return"))
    df = df.withColumns({c: clean_text(c) for c in ("business_type", "plan_type", "plan_name", "portfolio_type",
                                                    "portfolio_name", "customer_name")})
    df = resolve_companies(df, code_maps, index, profiles, salt, id_col="company_code", registry=registry)
    today = as_of or dt.date.today()
    rules = {
        "month_required": F.col("month").isNotNull(),
        "plan_required": ~is_blank("plan_code"),
        "company_required": ~is_blank("company_id"),
        "return_in_range": F.col("annualized_return").isNull()
        | F.col("annualized_return").between(*RETURN_RANGE),
        "month_not_future": F.col("month").isNull() | (F.col("month") <= F.lit(today)),
    }
    for c, n in MAX_TEXT.items():
        rules[f"{c}_length"] = F.col(c).isNull() | (F.length(c) <= n)
    return quality.validate_rows(df, rules)


def gold_assets(validated: DataFrame) -> DataFrame:
    valid, _ = quality.split_valid(validated)
    return valid.withColumn("delivery", delivery()).select(*GOLD_ASSET_COLUMNS)


def income_pipeline(raw: DataFrame, code_maps: DataFrame, index: DataFrame, profiles: DataFrame,
                    salt: str = DEFAULT_SALT, registry: DataFrame | None = None) -> DataFrame:
    """Income rows: plan code upper-cased, name from the plan name when missing,
    blank fees as 0, company resolved without trusting an id on the row."""
    df = raw.withColumn("plan_code", F.upper(strip_ws("plan_code")))
    df = df.withColumn("customer_name", name_from_plan_expr())
    df = df.withColumn("month", standardize_date("month"))
    df = df.withColumn("portfolio_code", portfolio_code_expr())
    zero = F.lit(0).cast("decimal(18,4)")
    fee_errors = []
    for m in FEE_MEASURES:
        value, failed = clean_fee(m)
        df = df.withColumn(f"__fail_{m}", failed).withColumn(m, F.coalesce(value, zero))
        fee_errors.append(F.when(F.col(f"__fail_{m}"), F.lit(f"{m}_not_a_number")))
    df = df.withColumn("__ignored_id", F.lit(None).cast("string"))
    df = resolve_companies(df, code_maps, index, profiles, salt, id_col="__ignored_id", registry=registry)
    rules = {"month_required": F.col("month").isNotNull(), "plan_required": ~is_blank("plan_code")}
    out = quality.validate_rows(df, rules)
    out = out.withColumn("_errors", F.concat("_errors", F.filter(F.array(*fee_errors), lambda x: x.isNotNull())))
    return out.drop("__ignored_id", *[f"__fail_{m}" for m in FEE_MEASURES])


INCOME_KEYS = ("month", "plan_code", "portfolio_code", "company_id")


def _fee_sums(rows: DataFrame, keys: Sequence[str], source_rows: Column) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[F.sum(m).cast("decimal(18,4)").alias(m) for m in FEE_MEASURES],
        F.min_by("product_line_code", "row_id").alias("product_line_code"),
        F.min_by("branch_code", "row_id").alias("branch_code"), source_rows.cast("long").alias("source_rows"), F.min("row_id").alias("row_id"))


def income_facts(validated: DataFrame) -> DataFrame:
    """Fees of the valid rows, summed per delivery, month, plan, portfolio and company."""
    valid, _ = quality.split_valid(validated)
    return _fee_sums(valid.withColumn("delivery", delivery()), ("delivery", *INCOME_KEYS), F.count("*"))


def income_totals(facts: DataFrame) -> DataFrame:
    """Stored income facts of all deliveries together, one row per month, plan, portfolio and company."""
    return _fee_sums(facts, INCOME_KEYS, F.sum("source_rows")).drop("row_id")


def event_pipeline(raw: DataFrame, code_maps: DataFrame, index: DataFrame, profiles: DataFrame,
                   contracts: DataFrame, date_col: str, extra_cols: tuple[str, ...],
                   salt: str = DEFAULT_SALT, require_plan: bool = False,
                   registry: DataFrame | None = None) -> DataFrame:
    """Win or loss reports: expand short types, parse dates, map branches,
    resolve companies, fill plan codes from contracts and only then default them."""
    df = with_expanded(spread(raw), code_maps, "business_type", "business_type_full")
    df = with_expanded(df, code_maps, "plan_type", "plan_type_full")
    df = df.withColumns({
        "report_month": standardize_date("report_month"),
        date_col: standardize_date(date_col, (1990, 2100)),
        "plan_size_yuan": scale_amount_units("plan_size"),
        "raw_name": F.col("customer_full_name"),
        "customer_name": clean_text("customer_full_name"),
    })
    df = lookup(df, code_map(code_maps, "branch"), strip_ws("branch"), "branch_code", default="G00")
    df = lookup(df, code_map(code_maps, "business_type"), F.col("business_type_full"), "product_line_code")
    df = resolve_companies(df.withColumnRenamed("company_id", "given_company_id"), code_maps, index, profiles,
                           salt, name_col="customer_name", id_col="given_company_id", registry=registry)
    df = fill_plan_from_contracts(df, contracts, code_maps)
    df = df.withColumn("plan_code", F.when(is_blank("plan_code"), F.lit(None)).otherwise(normalize_plan_code("plan_code")))
    pt = F.col("plan_type_full")
    df = df.withColumn("plan_code", F.coalesce(
        F.col("plan_code"),
        F.when(pt == "集合计划", F.lit("AN001")).when(pt == "单一计划", F.lit("AN002"))))
    rules = {"report_month_required": F.col("report_month").isNotNull(),
             "business_type_required": ~is_blank("business_type_full"),
             "name_required": ~is_blank("customer_name")}
    if require_plan:
        rules["plan_required"] = ~is_blank("plan_code")
    out = quality.validate_rows(df, rules)
    keep = ("row_id", "_file", "_sheet", "_row", "report_month", date_col, "business_type_full", "plan_type_full",
            "product_line_code", "branch_code", "customer_name", "raw_name", "company_id", "resolved_by",
            "plan_code", "trustee", "plan_size_yuan", *extra_cols, "_errors")
    return out.select(*keep).withColumnRenamed("business_type_full", "business_type") \
        .withColumnRenamed("plan_type_full", "plan_type")
