"""Monthly reports over the feeds: asset bridge, fees, profit against budget, restatements, customers.

Each report first reduces its rows to the report's own keys, with partial sums before
the shuffle, and only then joins or compares months.  A plan or customer that holds a
large part of the rows therefore never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pensionlake.functions.dates import standardize_date
from pensionlake.functions.numbers import PLAIN_NUMBER, clean_amount, clean_fee, scale_amount_units
from pensionlake.functions.text import blank_to_null, is_blank, normalize_company_code, normalize_plan_code, strip_ws
from pensionlake.operators.facts import clean_asset_facts
from pensionlake.operators.lookups import code_map, lookup, map_codes, with_expanded
from pensionlake.sources.drops import chosen_paths, version_candidates
from pensionlake.sources.tables import spread

MONEY = "decimal(28,4)"
#: Report column and the feed column it sums.
BRIDGE_AMOUNTS = {"opening": "opening_aum", "contribution": "contribution", "outflow": "outflow",
                  "benefits": "benefits", "gain": "investment_gain", "closing": "closing_aum"}
FEES = ("fixed_fee", "floating_fee", "rebate", "tax")
#: The profit metric that the sheets state with the opposite sign.
NEGATED_METRIC = "收支轧差"
BUDGET, ACTUAL = "预算", "实际"


def month_of(c: str) -> Column:
    """First day of the month that a cell names, or null."""
    return F.trunc(standardize_date(c), "month")


def _total(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def asset_bridge(asset_rows: DataFrame, drop_files: DataFrame, code_maps: DataFrame) -> DataFrame:
    """How each product line and branch got from its opening to its closing assets.

    ``unexplained`` is what the flows and gains leave open.  ``carry_gap`` is the
    opening minus the closing of the calendar month before, null without such a month.
    """
    rows = spread(asset_rows).join(chosen_paths(drop_files), "_file", "left_semi")
    rows = map_codes(rows, code_maps).withColumn("month", month_of("month")).filter(F.col("month").isNotNull())
    keys = ["product_line_code", "branch_code"]
    sums = rows.groupBy("month", *keys).agg(
        *(_total(clean_amount(source)).alias(name) for name, source in BRIDGE_AMOUNTS.items()))
    before = Window.partitionBy(*keys).orderBy("month")
    explained = F.col("opening") + F.col("contribution") - F.col("outflow") - F.col("benefits") + F.col("gain")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return sums.select(
        "month", *keys, *BRIDGE_AMOUNTS, (F.col("closing") - explained).cast(MONEY).alias("unexplained"),
        F.when(follows, F.col("opening") - F.lag("closing").over(before)).cast(MONEY).alias("carry_gap"))


def fees_by_status(income_rows: DataFrame, contract_history: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Monthly fees by the contract status in force on the month's last day.

    Fees are summed per contract and month before they meet the contract versions.
    Fees without a version keep a null status, so no fee is lost or counted twice.
    """
    rows = lookup(spread(income_rows).drop("product_line_code"), code_map(code_maps, "business_type"),
                  strip_ws("business_type"), "product_line_code")
    contract = ["company_id", "plan_code", "product_line_code"]
    fees = (rows.select(month_of("month").alias("month"), normalize_company_code("company_code").alias("company_id"),
                        normalize_plan_code("plan_code").alias("plan_code"), "product_line_code",
                        *(clean_fee(name)[0].alias(name) for name in FEES))
            .filter(F.col("month").isNotNull())
            .groupBy("month", *contract).agg(F.count(F.lit(1)).alias("rows"), *(_total(F.col(n)).alias(n) for n in FEES)))
    versions = contract_history.select(*contract, "valid_from", "valid_to", F.struct("valid_from", "contract_id").alias("order"),
                                       F.struct("contract_status", "is_strategic").alias("state"))
    day, f, v = F.last_day("f.month"), fees.alias("f"), versions.alias("v")
    same = [F.col(f"f.{name}") == F.col(f"v.{name}") for name in contract]
    in_force = (F.col("v.valid_from") <= day) & (day < F.col("v.valid_to"))
    dated = (f.join(v, same[0] & same[1] & same[2] & in_force, "left")
             .groupBy("f.month", *(f"f.{name}" for name in contract))
             .agg(F.max_by("v.state", "v.order").alias("state"), *(F.first(f"f.{n}").alias(n) for n in ("rows", *FEES))))
    return (dated.groupBy("month", "product_line_code", F.col("state.contract_status").alias("contract_status"),
                          F.col("state.is_strategic").alias("is_strategic"))
            .agg(F.sum("rows").alias("rows"), F.count_distinct(blank_to_null("company_id")).alias("customers"),
                 *(F.sum(n).cast(MONEY).alias(n) for n in FEES)))


def profit_attainment(profit_rows: DataFrame) -> DataFrame:
    """Actual and budgeted profit figures side by side, accumulated from January to each month.

    Sheets are told apart by their names, ``预算_<year>`` and ``实际_<year>``.  A side
    without any number is null, not 0.
    """
    sheet = rf"^({BUDGET}|{ACTUAL})_(\d{{4}})$"
    keys = ["product_line", "product_detail", "metric"]
    rows = profit_rows.filter(F.col("_sheet").rlike(sheet) & is_blank("skip_flag")).select(
        F.regexp_extract("_sheet", sheet, 1).alias("side"), F.regexp_extract("_sheet", sheet, 2).alias("year"),
        *(strip_ws(name).alias(name) for name in keys), *(strip_ws(f"m{m:02}").alias(f"m{m:02}") for m in range(1, 13)))
    cells = rows.unpivot(["side", "year", *keys], [f"m{m:02}" for m in range(1, 13)], "name", "cell")
    cells = cells.filter(F.col("cell").rlike(PLAIN_NUMBER)).withColumn("amount", F.col("cell").cast("decimal(28,10)"))
    amount = F.when(F.col("metric") == NEGATED_METRIC, -F.col("amount")).otherwise(F.col("amount"))
    month = F.make_date(F.col("year").cast("int"), F.substring("name", 2, 2).cast("int"), F.lit(1))
    sums = cells.groupBy(month.alias("month"), *keys).agg(
        F.sum(F.when(F.col("side") == ACTUAL, amount)).cast(MONEY).alias("actual"),
        F.sum(F.when(F.col("side") == BUDGET, amount)).cast(MONEY).alias("budget"))
    return sums.withColumn("attainment", F.try_divide(F.col("actual").cast("double"), F.col("budget").cast("double")))


def restatement_history(drop_files: DataFrame, asset_rows: DataFrame) -> DataFrame:
    """Each month's closing assets as known after every file that changed them.

    A file replaces the one with its period and name that arrived last before it.  The
    windows run over files and their months, never over rows.
    """
    arrival = ["mtime", "file_id"]
    files = version_candidates(drop_files).select("file_id", "path", "mtime", F.lead(F.struct("file_id", "mtime")).over(
        Window.partitionBy("period", "file_name").orderBy(*arrival)).alias("next"))
    sums = (spread(asset_rows).select(F.col("_file").alias("path"), month_of("month").alias("month"), clean_amount("closing_aum").alias("amount"))
            .filter(F.col("month").isNotNull()).groupBy("path", "month").agg(F.count(F.lit(1)).alias("rows"), _total(F.col("amount")).alias("closing")))
    own = F.struct("file_id", "mtime", "rows", F.col("closing").alias("change"))
    replaced = F.struct("next.file_id", "next.mtime", F.lit(0).cast("long").alias("rows"), (-F.col("closing")).cast(MONEY).alias("change"))
    steps = files.join(sums, "path").select("month", F.inline(F.filter(F.array(own, replaced), lambda s: s["file_id"].isNotNull())))
    changes = steps.groupBy("month", "file_id", F.col("mtime").alias("arrived_at")).agg(
        F.sum("rows").alias("rows"), F.sum("change").cast(MONEY).alias("change"))
    so_far = Window.partitionBy("month").orderBy("arrived_at", "file_id").rowsBetween(Window.unboundedPreceding, 0)
    return changes.withColumn("closing", F.sum("change").over(so_far).cast(MONEY))


#: Where a customer is known from, best first: customer type and tag.
CUSTOMER_SOURCES = (("新客", "新建"), ("中标客户", "中标"), ("流失客户", "流失"))


def _event_customers(events: DataFrame, code_maps: DataFrame) -> DataFrame:
    rows = with_expanded(with_expanded(events, code_maps, "business_type", "business"), code_maps, "plan_type", "kind")
    return map_codes(rows, code_maps).select(
        "row_id", standardize_date("report_month").alias("month"), normalize_company_code("company_id").alias("company_id"),
        F.col("customer_full_name").alias("name"), F.col("business"), F.col("kind"),
        normalize_plan_code("plan_code").alias("plan_code"), "branch_code",
        scale_amount_units("plan_size").cast(MONEY).alias("weight"))


def customer_master(asset_rows: DataFrame, drop_files: DataFrame, awards: DataFrame, losses: DataFrame,
                    code_maps: DataFrame) -> DataFrame:
    """One row per company, described by the best source that knows it, with tags of all sources.

    Asset facts come before awards, and awards before losses.  Companies with a
    temporary id (``IN...``) are left out.
    """
    facts = clean_asset_facts(asset_rows, drop_files, code_maps, extra_cols=("customer_name", "business_type", "plan_type"))
    known = facts.select("row_id", "month", "company_id", F.col("customer_name").alias("name"), F.col("business_type").alias("business"),
                         F.col("plan_type").alias("kind"), "plan_code", "branch_code", F.col("aum").cast(MONEY).alias("weight"))
    parts = [known, _event_customers(awards, code_maps), _event_customers(losses, code_maps)]
    rows = parts[0].withColumn("source", F.lit(0))
    for place, part in enumerate(parts[1:], 1):
        rows = rows.unionByName(part.withColumn("source", F.lit(place)))
    rows = rows.filter(~is_blank("company_id") & ~F.col("company_id").startswith("IN"))

    def distinct(c: str) -> Column:
        return F.array_sort(F.collect_set(blank_to_null(c)))

    def joined(c: str, mark: str) -> Column:
        return F.when(F.size(c) > 0, F.array_join(c, mark)).alias(c)

    lead = F.max_by(F.struct("branch_code", "plan_code"), F.struct("weight", -F.col("row_id")))
    per_source = rows.groupBy("company_id", "source").agg(
        F.min_by(strip_ws("name"), F.when(~is_blank("name"), F.col("row_id"))).alias("customer_name"), lead.alias("lead"),
        distinct("business").alias("qualifications"), distinct("kind").alias("plan_types"), distinct("plan_code").alias("plans"),
        F.min("month").alias("since"))
    types, tags = (F.array(*(F.lit(pair[i]) for pair in CUSTOMER_SOURCES)) for i in (0, 1))
    tag = F.concat(F.coalesce(F.date_format("since", "yyMM"), F.lit("")), F.get(tags, F.col("source")))
    best = F.min_by(F.struct("customer_name", F.get(types, F.col("source")).alias("customer_type"), "lead", "qualifications",
                             "plan_types", "plans"), "source")
    return (per_source.groupBy("company_id").agg(best.alias("best"), F.array_sort(F.collect_list(tag)).alias("tags"))
            .select("company_id", "best.*", "tags")
            .select("company_id", "customer_name", "customer_type", F.col("lead.branch_code").alias("lead_branch"),
                    F.col("lead.plan_code").alias("key_plan"), joined("qualifications", "+"), joined("plan_types", "/"),
                    joined("plans", ","), F.size("plans").cast("long").alias("plan_count"), "tags"))
