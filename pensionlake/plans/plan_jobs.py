"""Summaries per plan over the feeds."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.functions.dates import standardize_date
from pensionlake.functions.text import normalize_plan_code
from pensionlake.operators import aggregates, windows
from pensionlake.operators.aggregates import concat_distinct
from pensionlake.operators.lookups import code_map, lookup
from pensionlake.operators.transforms import default_plan_code
from pensionlake.plans import duck as _d
from pensionlake.sources.tables import read_table


def _plan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Asset rows with corrected and defaulted plan codes; those without a code are left out."""
    rows = default_plan_code(read_table(spark, root, "asset_rows"), read_table(spark, root, "code_maps"))
    return rows.filter(F.col("plan_code").isNotNull())


def agg_concat_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Business types of each plan, as first seen and sorted."""
    return concat_distinct(_plan_rows(spark, root), ["plan_code"], F.col("business_type"))


PLAN_TEMPLATE = "{plan_name}_{month}_{customer_name}_{plan_name}"


def agg_template(spark: SparkSession, root: str, template: str = PLAN_TEMPLATE) -> DataFrame:
    """A line of text for each plan, whose slots take the plan's first known values."""
    rows = _plan_rows(spark, root)
    slots = sorted(set(re.findall(r"\{([^{}]*)\}", template)))
    if unknown := set(slots) - set(rows.columns):
        raise ValueError(f"no such columns: {sorted(unknown)}")
    return rows.groupBy("plan_code").agg(aggregates.agg_template(template, slots).alias("description"))


REPORT_ORDER = ("asset_rows", "income_rows", "award_rows", "loss_rows")


def dedupe_by_priority(spark: SparkSession, root: str, order: Sequence[str] = REPORT_ORDER) -> DataFrame:
    """One report for each plan: from the first feed in ``order`` that has any, and there the latest."""
    reports = []
    for rank, source in enumerate(order):
        event = source in ("award_rows", "loss_rows")
        reports.append(read_table(spark, root, source).select(
            normalize_plan_code("plan_code").alias("plan_code"), F.lit(source).alias("source_table"), F.lit(-rank).alias("priority"), "row_id",
            standardize_date("report_month" if event else "month").alias("month"), F.col("customer_full_name" if event else "customer_name").alias("customer_name")))
    fixes = code_map(read_table(spark, root, "code_maps"), "plan_fix")
    rows = lookup(windows.union_sources(reports), fixes, F.col("plan_code"), "fixed_code").withColumn("plan_code", F.coalesce("fixed_code", "plan_code")).drop("fixed_code")
    latest = F.struct(F.col("month").isNotNull(), "month", "row_id")
    return (windows.dedupe_by_priority(rows.filter(F.col("plan_code") != ""), ["plan_code"], F.col("priority"), latest)
            .select("plan_code", "source_table", "row_id", "month", "customer_name"))


# Reference queries (DuckDB).
_CODE = _d.plan_default(f"COALESCE(pf.value, {_d.plan_code_norm('a.plan_code')})", "a.plan_type")
_PLAN_ROWS = (f"(SELECT a.* EXCLUDE (plan_code), {_CODE} AS plan_code FROM asset_rows a "
              f"LEFT JOIN {_d.code_map('plan_fix')} pf ON pf.key = {_d.plan_code_norm('a.plan_code')})")
AGG_CONCAT_DISTINCT_SQL = (
    f"SELECT plan_code, string_agg(v, '+' ORDER BY f) AS first_seen, string_agg(v, '+' ORDER BY v) AS sorted FROM ("
    f"SELECT plan_code, {_d.nullif_blank('business_type')} AS v, min(row_id) AS f FROM {_PLAN_ROWS} WHERE plan_code IS NOT NULL GROUP BY ALL) GROUP BY plan_code")
_FIRST = "arg_min({0}, row_id) FILTER (WHERE {0} IS NOT NULL)"
AGG_TEMPLATE_SQL = ("SELECT plan_code, " + " || '_' || ".join(f"COALESCE({_FIRST.format(c)}, '')" for c in ("plan_name", "month", "customer_name", "plan_name"))
                    + f" AS description FROM {_PLAN_ROWS} WHERE plan_code IS NOT NULL GROUP BY plan_code")
_REPORTS = " UNION ALL ".join(
    f"SELECT {_d.plan_code_norm('plan_code')} AS code, '{t}' AS source_table, {i} AS place, row_id, {_d.date_shapes('report_month' if i > 1 else 'month')} AS month, "
    f"{'customer_full_name' if i > 1 else 'customer_name'} AS customer_name FROM {t}" for i, t in enumerate(REPORT_ORDER))
DEDUPE_BY_PRIORITY_SQL = (
    "SELECT plan_code, source_table, row_id, month, customer_name FROM (SELECT COALESCE(pf.value, code) AS plan_code, r.*, row_number() OVER "
    f"(PARTITION BY COALESCE(pf.value, code) ORDER BY place, month DESC NULLS LAST, row_id DESC) AS n FROM ({_REPORTS}) r "
    f"LEFT JOIN {_d.code_map('plan_fix')} pf ON pf.key = code) WHERE n = 1 AND plan_code <> ''")
