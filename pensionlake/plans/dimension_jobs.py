"""Named dimension jobs: backfill with provenance, provenance report, review
list, client rosters, branch repair and the metric scaffold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.functions.dates import standardize_date
from pensionlake.functions.numbers import clean_amount
from pensionlake.functions.text import clean_text, normalize_plan_code
from pensionlake.operators import dimensions, loads, rosters
from pensionlake.operators.facts import typed_asset_rows
from pensionlake.operators.history import OPEN_END
from pensionlake.plans import duck as _d
from pensionlake.plans import feeds
from pensionlake.plans.feed_jobs import validated_assets
from pensionlake.sources.drops import chosen_paths
from pensionlake.sources.tables import read_table

ASSETS_DOMAIN = "annuity_performance"
BACKFILL_TIME = dt.datetime(2026, 2, 1)
ROSTER_SINCE = dt.date(2023, 12, 1)
ROSTER_MONTH = dt.date(2025, 12, 1)
ROSTER_BUSINESS = "职年投资"
BRANCH_REPAIR_UNTIL = 2025


def stored_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Authoritative dimension rows: plans and portfolios from the registry,
    product lines and branches from the code tables (customers start empty)."""
    return {**dimensions.registry_dimensions(read_table(spark, root, "plan_registry")),
            **dimensions.code_map_dimensions(read_table(spark, root, "code_maps"))}


def backfilled_dimensions(spark: SparkSession, root: str, facts: DataFrame | None = None,
                          mode: str = "insert_missing", derived_at: dt.datetime = BACKFILL_TIME) -> DataFrame:
    """Next state of every dimension after a backfill from the asset facts
    (all delivered months when ``facts`` is not given), written as a new
    version partitioned by dimension."""
    if facts is None:
        facts = feeds.gold_assets(validated_assets(spark, root))
    state = dimensions.backfill_dimensions(facts, stored_dimensions(spark, root), derived_at, ASSETS_DOMAIN,
                                           mode=mode)
    return loads.write_version(spark, state, "dimensions", partition_by=("dimension",))


def backfill_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Plans, portfolios, product lines, branches and customers backfilled
    from the asset facts, parents first, with provenance and an action per row."""
    return backfilled_dimensions(spark, root)


def provenance_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Authoritative, derived and needs-review counts per dimension after a
    backfill, with alerts above 10% derived or 100 rows to review."""
    return dimensions.provenance_metrics(backfilled_dimensions(spark, root))


def pending_review(spark: SparkSession, root: str) -> DataFrame:
    """Backfilled rows that need review, newest first, company ids left out."""
    return dimensions.pending_review(backfilled_dimensions(spark, root).drop("action"))


def _registry_latest(spark: SparkSession, root: str, kind: str, key: str) -> DataFrame:
    reg = read_table(spark, root, "plan_registry").filter(F.col("kind") == kind)
    return loads.latest_per_key(reg, [key], ("updated_at", "record_id"))


def new_roster_members(spark: SparkSession, root: str, since: dt.date = ROSTER_SINCE) -> DataFrame:
    """Won plans and newly opened portfolios not yet on the client roster.

    The roster is the plans of open contracts (the existing clients); wins
    are the plan codes of both award sheets, normalised.
    """
    plans = _registry_latest(spark, root, "plan", "plan_code")
    ports = _registry_latest(spark, root, "portfolio", "portfolio_code")
    wins = read_table(spark, root, "award_rows").select(normalize_plan_code("plan_code").alias("plan_code"))
    roster = (read_table(spark, root, "contract_history")
              .filter(F.col("valid_to") == F.lit(OPEN_END)).select("plan_code"))
    return rosters.new_roster_members(wins, plans, ports, roster, since)


def _typed_assets(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "asset_rows").join(
        chosen_paths(read_table(spark, root, "drop_files")), "_file", "left_semi")
    return rows.select(
        "row_id", standardize_date("month").alias("month"),
        normalize_plan_code("plan_code").alias("plan_code"),
        clean_text("business_type").alias("business_type"),
        clean_amount("opening_aum").alias("opening_aum"))


def active_plan_roster(spark: SparkSession, root: str, month: dt.date = ROSTER_MONTH,
                       business_type: str = ROSTER_BUSINESS) -> DataFrame:
    """Registry plans qualified for the business type with positive opening
    assets summed over the month's facts."""
    plans = _registry_latest(spark, root, "plan", "plan_code")
    return rosters.active_plan_roster(plans, _typed_assets(spark, root), month, business_type)


def repair_branch_codes(spark: SparkSession, root: str, until_year: int = BRANCH_REPAIR_UNTIL) -> DataFrame:
    """Single-plan asset rows still on the default branch, given their plan's
    registered branch when that branch has a name."""
    code_maps = read_table(spark, root, "code_maps")
    rows = read_table(spark, root, "asset_rows").join(
        chosen_paths(read_table(spark, root, "drop_files")), "_file", "left_semi")
    typed = typed_asset_rows(rows, code_maps).select(
        "row_id", F.col("__month").alias("month"), F.col("__plan").alias("plan_code"),
        clean_text("plan_type").alias("plan_type"), "branch_code")
    plans = _registry_latest(spark, root, "plan", "plan_code").select("plan_code", "branch_code")
    names = code_maps.filter(F.col("map_name") == "branch").select(F.col("value").alias("branch_code"))
    return rosters.repair_branch_codes(typed, plans, names, until_year).select(
        "row_id", "month", "plan_code", "plan_type", "original_branch_code", "branch_code", "repaired")


def metric_scaffold(spark: SparkSession, root: str, month: dt.date | None = None) -> DataFrame:
    """Zero grid of metric x product line x branch for a month (default: every delivered one)."""
    periods = (read_table(spark, root, "drop_files").filter(F.col("period").isNotNull())
               .select(F.try_to_date(F.concat("period", F.lit("01")), "yyyyMMdd").alias("month")))
    wanted = F.col("month").isNotNull() if month is None else F.col("month") == F.lit(month)
    return rosters.metric_scaffold(periods.filter(wanted), read_table(spark, root, "code_maps"))


# Reference queries (DuckDB).
def _latest(kind: str, key: str) -> str:
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC NULLS LAST, "
            f"record_id DESC) AS rn FROM plan_registry WHERE kind = '{kind}') WHERE rn = 1)")


def _clean_text(x: str) -> str:
    return _d.strip(f"replace({x}, '　', ' ')")


METRIC_SCAFFOLD_SQL = (
    "WITH m AS (SELECT DISTINCT TRY_CAST(try_strptime(period || '01', '%Y%m%d') AS DATE) AS month FROM drop_files "
    "WHERE period IS NOT NULL), "
    "mt AS (SELECT unnest(" + "[" + ", ".join(f"'{x}'" for x in rosters.SCAFFOLD_METRICS) + "]) AS metric), "
    "pl AS (SELECT DISTINCT key AS product_line_code FROM code_maps WHERE map_name = 'product_line' "
    "AND key IS NOT NULL), "
    "br AS (SELECT DISTINCT value AS branch_code FROM code_maps WHERE map_name = 'branch' AND value IS NOT NULL) "
    "SELECT month, metric, product_line_code, branch_code, 0::DECIMAL(18,4) AS value "
    "FROM m, mt, pl, br WHERE month IS NOT NULL")

ACTIVE_PLAN_ROSTER_SQL = (
    f"WITH plans AS {_latest('plan', 'plan_code')}, "
    f"f AS (SELECT {_d.plan_code_norm('plan_code')} AS plan_code, {_clean_text('business_type')} AS business_type, "
    f"{_d.date_shapes('month')} AS month, {_d.amount('opening_aum')} AS opening_aum FROM asset_rows "
    f"WHERE _file IN {_d.chosen_paths()}), "
    f"q AS (SELECT plan_code, string_agg(DISTINCT {_d.nullif_blank('business_type')}, '+' "
    f"ORDER BY {_d.nullif_blank('business_type')}) AS qualification FROM f GROUP BY plan_code), "
    f"t AS (SELECT plan_code, sum(opening_aum) AS opening_aum FROM f WHERE month = DATE '{ROSTER_MONTH}' "
    f"AND business_type = '{ROSTER_BUSINESS}' GROUP BY plan_code) "
    "SELECT p.plan_code, p.plan_name, p.plan_type, q.qualification, "
    f"DATE '{ROSTER_MONTH}' AS month, '{ROSTER_BUSINESS}' AS business_type, t.opening_aum "
    "FROM plans p JOIN t ON t.plan_code = p.plan_code LEFT JOIN q ON q.plan_code = p.plan_code "
    f"WHERE (q.qualification IS NULL OR contains(q.qualification, '{ROSTER_BUSINESS}')) AND t.opening_aum > 0")

NEW_ROSTER_MEMBERS_SQL = (
    f"WITH plans AS {_latest('plan', 'plan_code')}, ports AS {_latest('portfolio', 'portfolio_code')}, "
    "roster AS (SELECT DISTINCT " + _d.strip("plan_code") + " AS plan_code FROM contract_history "
    "WHERE valid_to = DATE '9999-12-31'), "
    "wins AS (SELECT DISTINCT " + _d.strip(_d.plan_code_norm("plan_code")) + " AS plan_code FROM award_rows) "
    "SELECT 'won_plan' AS member_kind, p.plan_code, p.plan_name, p.plan_type, NULL::VARCHAR AS portfolio_code, "
    "NULL::VARCHAR AS portfolio_name, NULL::DATE AS opened_on, '新增' AS remark "
    "FROM wins w JOIN plans p ON p.plan_code = w.plan_code "
    "WHERE w.plan_code IS NOT NULL AND w.plan_code <> '' AND w.plan_code NOT IN ('AN001', 'AN002') "
    "AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.plan_code = w.plan_code) "
    "UNION ALL "
    "SELECT 'new_portfolio', o.plan_code, p.plan_name, p.plan_type, o.portfolio_code, o.portfolio_name, o.opened_on, "
    "'新增' FROM ports o LEFT JOIN plans p ON p.plan_code = o.plan_code "
    f"WHERE o.opened_on >= DATE '{ROSTER_SINCE}' AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.plan_code = o.plan_code)")

_FIX = ("COALESCE(f.plan_type = '单一计划' AND f.branch_code = 'G00' "
        f"AND year(f.month) <= {BRANCH_REPAIR_UNTIL}, false) AND pb.pbranch IS NOT NULL")
REPAIR_BRANCH_CODES_SQL = (
    f"WITH plans AS {_latest('plan', 'plan_code')}, "
    "pb AS (SELECT plan_code, branch_code AS pbranch FROM plans WHERE branch_code IN "
    "(SELECT value FROM code_maps WHERE map_name = 'branch')), "
    "f AS (SELECT a.row_id, " + _d.date_shapes("a.month") + " AS month, "
    + _d.plan_default(f"COALESCE(pf.value, {_d.plan_code_norm('a.plan_code')})", "a.plan_type") + " AS plan_code, "
    + _clean_text("a.plan_type") + " AS plan_type, COALESCE(br.value, 'G00') AS branch_code FROM asset_rows a "
    f"LEFT JOIN {_d.code_map('plan_fix')} pf ON pf.key = {_d.plan_code_norm('a.plan_code')} "
    f"LEFT JOIN {_d.code_map('branch')} br ON br.key = {_d.strip('a.branch')} "
    f"WHERE a._file IN {_d.chosen_paths()}) "
    "SELECT f.row_id, f.month, f.plan_code, f.plan_type, f.branch_code AS original_branch_code, "
    f"CASE WHEN {_FIX} THEN pb.pbranch ELSE f.branch_code END AS branch_code, {_FIX} AS repaired "
    "FROM f LEFT JOIN pb ON pb.plan_code = f.plan_code")
