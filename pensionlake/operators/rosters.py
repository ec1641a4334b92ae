"""Client rosters, branch repair and the metric scaffold.

* :func:`new_roster_members` -- won plans not yet on the client roster, and
  portfolios opened since a date whose plan is not a client.
* :func:`active_plan_roster` -- plans qualified for a business type whose
  summed opening assets are positive in a month.
* :func:`repair_branch_codes` -- single-plan rows still on the default
  branch take their plan's branch, up to a cut-off year.
* :func:`metric_scaffold` -- a zero-valued grid of metric by product line
  by branch for each month, the frame reports are filled into.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.text import strip_ws
from pensionlake.operators.aggregates import agg_concat_distinct

# Placeholder plan codes given to rows without a plan; never roster members.
PLACEHOLDER_PLANS = ("AN001", "AN002")
NEW_MEMBER_REMARK = "新增"
SINGLE_PLAN = "单一计划"
DEFAULT_BRANCH = "G00"
# Metrics of the monthly report grid (facts and events the reports count).
SCAFFOLD_METRICS = ("closing_aum", "contribution", "fixed_fee", "floating_fee", "awards", "losses")


def new_roster_members(won_plans: DataFrame, plans: DataFrame, portfolios: DataFrame, roster: DataFrame,
                       since: dt.date) -> DataFrame:
    """Candidates to add to a client roster.

    ``won_plans`` holds plan codes of reported wins; ``plans`` and
    ``portfolios`` are the plan and portfolio dimensions (one row per code);
    ``roster`` holds the plan codes already on the roster.  Won plans must
    exist in the plan dimension (inner join), placeholder codes excluded;
    portfolios count when opened on or after ``since``.  Both kinds are
    filtered by an anti join against the roster.
    """
    on_roster = roster.select(strip_ws("plan_code").alias("plan_code")).distinct()
    won = (won_plans.select(strip_ws("plan_code").alias("plan_code"))
           .filter(F.col("plan_code").isNotNull() & (F.col("plan_code") != "")
                   & ~F.col("plan_code").isin(*PLACEHOLDER_PLANS))
           .distinct())
    won = (won.join(plans.select("plan_code", "plan_name", "plan_type"), "plan_code", "inner")
           .join(on_roster, "plan_code", "left_anti")
           .select(F.lit("won_plan").alias("member_kind"), "plan_code", "plan_name", "plan_type",
                   F.lit(None).cast("string").alias("portfolio_code"),
                   F.lit(None).cast("string").alias("portfolio_name"),
                   F.lit(None).cast("date").alias("opened_on")))
    opened = (portfolios.filter(F.col("opened_on") >= F.lit(since))
              .select("plan_code", "portfolio_code", "portfolio_name", "opened_on")
              .join(on_roster, "plan_code", "left_anti")
              .join(plans.select("plan_code", "plan_name", "plan_type"), "plan_code", "left")
              .select(F.lit("new_portfolio").alias("member_kind"), "plan_code", "plan_name", "plan_type",
                      "portfolio_code", "portfolio_name", "opened_on"))
    return won.unionByName(opened).withColumn("remark", F.lit(NEW_MEMBER_REMARK))


def active_plan_roster(plans: DataFrame, facts: DataFrame, month: dt.date, business_type: str) -> DataFrame:
    """Plans qualified for ``business_type`` with positive summed opening assets in ``month``.

    A plan's qualification is the '+'-joined set of business types its facts
    carry over all months; a plan qualifies when that set holds the business
    type or is empty.  ``facts`` needs plan_code, business_type, month and
    opening_aum.
    """
    qualification = facts.groupBy("plan_code").agg(
        agg_concat_distinct("business_type", "+").alias("qualification"))
    month_rows = facts.filter((F.col("month") == F.lit(month)) & (F.col("business_type") == business_type))
    totals = month_rows.groupBy("plan_code").agg(F.sum("opening_aum").alias("opening_aum"))
    qualified = F.col("qualification").isNull() | F.col("qualification").contains(business_type)
    return (plans.select("plan_code", "plan_name", "plan_type")
            .join(totals, "plan_code", "inner")
            .join(qualification, "plan_code", "left")
            .filter(qualified & (F.col("opening_aum") > 0))
            .select("plan_code", "plan_name", "plan_type", "qualification",
                    F.lit(month).alias("month"), F.lit(business_type).alias("business_type"), "opening_aum"))


def repair_branch_codes(facts: DataFrame, plan_branches: DataFrame, branch_names: DataFrame,
                        until_year: int, default_branch: str = DEFAULT_BRANCH,
                        single_plan: str = SINGLE_PLAN) -> DataFrame:
    """Give single-plan rows on the default branch their plan's branch.

    Only rows of years up to ``until_year`` are repaired, and only when the
    plan's branch has a name in ``branch_names`` (column branch_code).
    ``plan_branches`` has one row per plan_code with its branch_code.
    Adds ``original_branch_code`` and ``repaired``.
    """
    named = branch_names.select(F.col("branch_code").alias("__named")).distinct()
    plan_branch = (plan_branches.select("plan_code", F.col("branch_code").alias("__plan_branch"))
                   .join(named, F.col("__plan_branch") == F.col("__named"), "left_semi"))
    eligible = F.coalesce((F.col("plan_type") == single_plan) & (F.col("branch_code") == default_branch)
                          & (F.year("month") <= until_year), F.lit(False))
    out = facts.join(plan_branch, "plan_code", "left")
    fix = eligible & F.col("__plan_branch").isNotNull()
    return (out.withColumns({"original_branch_code": F.col("branch_code"), "repaired": fix,
                             "branch_code": F.when(fix, F.col("__plan_branch")).otherwise(F.col("branch_code"))})
            .drop("__plan_branch"))


def metric_scaffold(periods: DataFrame, code_maps: DataFrame,
                    metrics: Sequence[str] = SCAFFOLD_METRICS) -> DataFrame:
    """Zero-valued grid of metric x product line x branch for each period.

    ``periods`` has a ``month`` date column.  The distinct months, product
    lines and branch codes are gathered by one aggregate (partial sets per
    partition; the grid is bounded by the fixed code tables and the
    calendar), then exploded -- no join.
    """
    is_line = F.col("map_name") == "product_line"
    is_branch = F.col("map_name") == "branch"
    parts = (periods.select(F.col("month"), F.lit(None).cast("string").alias("line"),
                            F.lit(None).cast("string").alias("branch"))
             .unionByName(code_maps.select(F.lit(None).cast("date").alias("month"),
                                           F.when(is_line, F.col("key")).alias("line"),
                                           F.when(is_branch, F.col("value")).alias("branch"))))
    sets = parts.agg(F.array_sort(F.collect_set("month")).alias("months"),
                     F.array_sort(F.collect_set("line")).alias("lines"),
                     F.array_sort(F.collect_set("branch")).alias("branches"))
    metric_array: Column = F.array(*[F.lit(m) for m in metrics])
    return (sets.select(F.explode("months").alias("month"), "lines", "branches")
            .select("month", F.explode(metric_array).alias("metric"), "lines", "branches")
            .select("month", "metric", F.explode("lines").alias("product_line_code"), "branches")
            .select("month", "metric", "product_line_code", F.explode("branches").alias("branch_code"))
            .withColumn("value", F.lit(0).cast("decimal(18,4)")))
