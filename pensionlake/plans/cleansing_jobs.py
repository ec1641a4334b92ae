"""Named cleaning jobs over a warehouse folder.

Each job takes ``(spark, root)``, reads the stored tables under ``root`` and
returns a DataFrame; all work is narrow (per row) except where a lookup
table is joined, and the lookup tables are reduced to one row per key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.functions import numbers, text
from pensionlake.functions.dates import DEFAULT_YEARS, standardize_date
from pensionlake.functions.hashing import legacy_hash_code, temp_company_id
from pensionlake.operators import cleansing, lookups, profiles, transforms
from pensionlake.plans import duck as _d
from pensionlake.sources.tables import read_table, spread

DEFAULT_SALT = "fixture-salt"


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Customer names with U+3000 folded and surrounding white space removed."""
    rows = read_table(spark, root, "asset_rows")
    return rows.select("row_id", text.clean_text("customer_name").alias("customer_name_clean"))


def standardize_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder cells of the assets feed become null."""
    rows = read_table(spark, root, "asset_rows")
    cols = ("branch", "plan_code", "customer_name", "company_code", "closing_aum")
    return rows.select("row_id", *[text.standardize_nulls(c).alias(c) for c in cols])


def normalize_codes(spark: SparkSession, root: str) -> DataFrame:
    """Plan codes, company codes and account numbers in canonical form."""
    rows = read_table(spark, root, "asset_rows")
    return rows.select(
        "row_id",
        text.normalize_plan_code("plan_code").alias("plan_code"),
        text.normalize_company_code("company_code").alias("company_code"),
        text.normalize_account_no("group_customer_no").alias("group_customer_no"))


AMOUNT_COLUMNS = ("opening_aum", "closing_aum", "contribution", "investment_gain")


def clean_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Money cells of the assets feed as decimal(18,4), with a bad-cell count."""
    rows = read_table(spark, root, "asset_rows")
    bad = sum(F.when(numbers.amount_is_bad(c), 1).otherwise(0) for c in AMOUNT_COLUMNS)
    return rows.select("row_id", *[numbers.clean_amount(c).alias(c) for c in AMOUNT_COLUMNS],
                       bad.cast("int").alias("bad_cells"))


def scale_amount_units(spark: SparkSession, root: str) -> DataFrame:
    """Award and loss plan sizes converted from 万 / 亿 units to yuan."""
    frames = []
    for source, table in (("award", "award_rows"), ("loss", "loss_rows")):
        rows = read_table(spark, root, table)
        frames.append(rows.select(F.lit(source).alias("source"), "row_id",
                                  numbers.scale_amount_units("plan_size").alias("plan_size_yuan")))
    return frames[0].unionByName(frames[1])


def normalize_rates(spark: SparkSession, root: str) -> DataFrame:
    """Period returns as fractions, percent text converted exactly once."""
    rows = read_table(spark, root, "asset_rows")
    return rows.select("row_id", numbers.normalize_rate("period_return").alias("period_return"))


FEE_COLUMNS = ("fixed_fee", "floating_fee", "rebate", "tax")


def quantize_decimals(spark: SparkSession, root: str) -> DataFrame:
    """Income fee cells rounded half up at scale 4; junk cells listed in errors."""
    rows = read_table(spark, root, "income_rows")
    values, errors = [], []
    for c in FEE_COLUMNS:
        value, failed = numbers.clean_fee(c)
        values.append(value.alias(c))
        errors.append(F.when(failed, F.lit(c)))
    return rows.select("row_id", *values,
                       F.filter(F.array(*errors), lambda x: x.isNotNull()).alias("errors"))


def standardize_dates(spark: SparkSession, root: str, years=DEFAULT_YEARS) -> DataFrame:
    """Month cells parsed from nine shapes into dates."""
    rows = read_table(spark, root, "asset_rows")
    return rows.select("row_id", standardize_date("month", years).alias("month_date"))


def default_plan_code(spark: SparkSession, root: str) -> DataFrame:
    """Plan codes with known typos fixed and blanks defaulted by plan type."""
    rows = read_table(spark, root, "asset_rows").select("row_id", "plan_code", "plan_type")
    maps = read_table(spark, root, "code_maps")
    return transforms.default_plan_code(rows, maps).select("row_id", "plan_code")


def default_portfolio_code(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio codes without their F prefix, blanks defaulted."""
    rows = read_table(spark, root, "asset_rows")
    return rows.select("row_id", transforms.portfolio_code_expr().alias("portfolio_code"))


def name_from_plan(spark: SparkSession, root: str) -> DataFrame:
    """Single-plan income rows without a customer get one from the plan name."""
    rows = read_table(spark, root, "income_rows")
    return rows.select("row_id", transforms.name_from_plan_expr().alias("customer_name"))


def map_codes(spark: SparkSession, root: str) -> DataFrame:
    """Branch codes and product lines of asset rows from the code tables."""
    rows = read_table(spark, root, "asset_rows").select("row_id", "branch", "business_type")
    maps = read_table(spark, root, "code_maps")
    return lookups.map_codes(rows, maps).select("row_id", "branch_code", "product_line_code")


def assign_temp_ids(spark: SparkSession, root: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Stable temporary company ids of queued normalised names."""
    queue = read_table(spark, root, "lookup_queue")
    return queue.select("queue_id", temp_company_id("normalized_name", salt).alias("temp_id"))


def assign_hash_codes(spark: SparkSession, root: str, is_branch: bool = False) -> DataFrame:
    """Legacy GM/GC hash codes of company names."""
    profiles = read_table(spark, root, "company_profiles")
    return profiles.select("company_id", legacy_hash_code("company_name", is_branch).alias("hash_code"))


def cleanse_table(spark: SparkSession, root: str) -> DataFrame:
    """The assets feed through its configured rule chains, with per-row
    counts of cleansed and failed fields."""
    rows = spread(read_table(spark, root, "asset_rows"))
    amounts = [c for c, chain in cleansing.ASSET_RULES.items() if "clean_comma_separated_number" in chain]
    out = cleansing.cleanse_table(rows, cleansing.ASSET_RULES, numeric=amounts)
    return out.select("row_id", *cleansing.ASSET_RULES, "_cleansing_status", "_failed_fields",
                      "_cleansed_count", "_failed_count")


def cleanse_company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Stored registry profiles as typed fields with a per-field status map."""
    return profiles.cleanse_company_profiles(read_table(spark, root, "company_profiles"))


# Reference queries (DuckDB) stating what each job returns.

CLEAN_TEXT_SQL = (
    "SELECT row_id, " + _d.strip("replace(customer_name, '　', ' ')")
    + " AS customer_name_clean FROM asset_rows")

STANDARDIZE_NULLS_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {_d.strip(c)} IN {_d.PLACEHOLDERS} THEN NULL ELSE {c} END AS {c}"
    for c in ("branch", "plan_code", "customer_name", "company_code", "closing_aum")) + " FROM asset_rows"

NORMALIZE_CODES_SQL = (
    "SELECT row_id, " + _d.plan_code_norm("plan_code") + " AS plan_code, "
    + _d.company_norm("company_code") + " AS company_code, "
    "regexp_replace(group_customer_no, '^C+', '') AS group_customer_no FROM asset_rows")

CLEAN_AMOUNTS_SQL = (
    "SELECT row_id, " + ", ".join(f"{_d.amount(c)} AS {c}" for c in AMOUNT_COLUMNS)
    + ", CAST(" + " + ".join(f"(CASE WHEN {_d.amount_bad(c)} THEN 1 ELSE 0 END)" for c in AMOUNT_COLUMNS)
    + " AS INTEGER) AS bad_cells FROM asset_rows")

SCALE_AMOUNT_UNITS_SQL = (
    "SELECT 'award' AS source, row_id, " + _d.units("plan_size") + " AS plan_size_yuan FROM award_rows "
    "UNION ALL SELECT 'loss' AS source, row_id, " + _d.units("plan_size") + " AS plan_size_yuan FROM loss_rows")


def _rate_sql(x: str) -> str:
    s = _d.strip(f"translate({x}, '{''.join(chr(c) for c in range(0xFF01, 0xFF5F))}', "
                 f"'{''.join(chr(c) for c in range(0x21, 0x7F)).replace(chr(39), chr(39) * 2)}')")
    pct = _d.NUM_G + "%"
    bare = f"TRY_CAST({s} AS DECIMAL(28,12))"
    return (f"TRY_CAST(CASE WHEN regexp_full_match({s}, '{pct}') THEN "
            f"TRY_CAST(regexp_extract({s}, '^{pct}$', 1) AS DECIMAL(28,12)) / 100 "
            f"WHEN regexp_full_match({s}, '{_d.NUM}') THEN "
            f"(CASE WHEN abs({bare}) > 1 THEN {bare} / 100 ELSE {bare} END) END AS DECIMAL(10,6))")


NORMALIZE_RATES_SQL = "SELECT row_id, " + _rate_sql("period_return") + " AS period_return FROM asset_rows"

QUANTIZE_DECIMALS_SQL = (
    "SELECT row_id, " + ", ".join(f"{_d.fee(c)[0]} AS {c}" for c in FEE_COLUMNS)
    + ", list_filter([" + ", ".join(f"CASE WHEN {_d.fee(c)[1]} THEN '{c}' END" for c in FEE_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS errors FROM income_rows")

STANDARDIZE_DATES_SQL = "SELECT row_id, " + _d.date_shapes("month") + " AS month_date FROM asset_rows"

DEFAULT_PLAN_CODE_SQL = (
    "SELECT a.row_id, " + _d.plan_default(f"COALESCE(pf.value, {_d.plan_code_norm('a.plan_code')})", "a.plan_type")
    + " AS plan_code FROM asset_rows a LEFT JOIN " + _d.code_map("plan_fix")
    + " pf ON pf.key = " + _d.plan_code_norm("a.plan_code"))

DEFAULT_PORTFOLIO_CODE_SQL = (
    "SELECT row_id, " + _d.portfolio_default("portfolio_code", "business_type", "plan_type")
    + " AS portfolio_code FROM asset_rows")

NAME_FROM_PLAN_SQL = (
    "SELECT row_id, CASE WHEN " + _d.strip("plan_type") + " = '单一计划' AND (customer_name IS NULL OR "
    + _d.strip("customer_name") + " IN ('', '0')) THEN (CASE WHEN ends_with(" + _d.strip("plan_name")
    + ", '企业年金计划') THEN regexp_replace(" + _d.strip("plan_name")
    + ", '企业年金计划$', '') END) ELSE customer_name END AS customer_name FROM income_rows")

MAP_CODES_SQL = (
    "SELECT a.row_id, COALESCE(br.value, 'G00') AS branch_code, bt.value AS product_line_code "
    "FROM asset_rows a LEFT JOIN " + _d.code_map("branch") + " br ON br.key = " + _d.strip("a.branch")
    + " LEFT JOIN " + _d.code_map("business_type") + " bt ON bt.key = " + _d.strip("a.business_type"))

ASSIGN_HASH_CODES_SQL = (
    "SELECT company_id, CASE WHEN " + _d.strip("company_name") + " <> '' THEN 'GM' || upper(substr(md5("
    + _d.strip("company_name") + "), 1, 14)) END AS hash_code FROM company_profiles")
