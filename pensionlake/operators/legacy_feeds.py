"""Older business ledgers and payment feeds, cleaned by one spec-driven job.

Each legacy sheet (group-retirement payments, health cover, group awards,
fee increases, manual adjustments, win and loss ledgers, new portfolios,
renewals, portfolio performance, risk reserves, floating fees,
impairments) needs a different subset of the same steps, so a
:class:`LegacyFeedSpec` lists what applies and :func:`clean_legacy_feed`
runs the steps in a fixed order as one projection plus, where needed, a
lookup join (branch codes, company ids, a portfolio's plan) and one window
(forward fill of merged cells within a sheet).

Lookups are reduced to one row per key before joining, so a join never
multiplies rows; the optimizer broadcasts them when small.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.dates import standardize_date
from pensionlake.functions.text import is_blank, strip_ws
from pensionlake.operators.lookups import code_map
from pensionlake.operators.names import normalize_names_legacy
from pensionlake.operators.transforms import forward_fill, portfolio_code_expr

LEGACY_YEARS = (1990, 2100)
# Company id given to rows with neither a mapped plan nor a customer name.
LEGACY_DEFAULT_ID = "600866980"


@dataclass(frozen=True)
class LegacyFeedSpec:
    """What one legacy sheet needs; every step is optional."""
    kind: str
    renames: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()            # rows blank in any of these are dropped
    dates: tuple[str, ...] = ()               # cells parsed to dates
    branch: str | None = None                 # branch name column -> branch_code
    branch_suffix: str = ""                   # text removed from the branch name first
    name: str | None = None                   # customer name cleaned by the legacy rules
    ids: str | None = None                    # "by_name" or "three_tier" company-id fill
    plan: str = "plan_code"                   # plan column used by the three-tier lookup
    percents: tuple[str, ...] = ()            # 'x%' text to x/100
    numbers: tuple[str, ...] = ()             # numeric text to decimals
    portfolio: str | None = None              # leading F removed
    portfolio_default: bool = False           # blank portfolio defaulted by business and plan type
    plan_from_portfolio: bool = False         # plan_code taken from the portfolio's plan
    fill_down: tuple[str, ...] = ()           # merged cells carried down within a sheet
    product_line_from: str | None = None      # business type column -> product_line_code
    drop: tuple[str, ...] = ()                # columns removed if present
    drop_containing: tuple[str, ...] = ()     # columns whose name contains any of these


@dataclass(frozen=True)
class LegacyRefs:
    """Lookups the legacy steps read: code tables, name and plan to company id,
    portfolio to plan (each may hold several rows per key; they are reduced)."""
    code_maps: DataFrame
    name_ids: DataFrame          # lookup_key (cleaned name), company_id
    plan_ids: DataFrame          # plan_code, company_id
    portfolio_plans: DataFrame   # portfolio_code, plan_code


def clean_headers(df: DataFrame) -> DataFrame:
    """Strip header names, drop line breaks, tabs and a '（元）' unit note;
    names that then repeat get ``_1``, ``_2`` ... in order."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        name = re.sub(r"[\n\t]", "", c.replace("（元）", "")).strip()
        if name in seen:
            seen[name] += 1
            name = f"{name}_{seen[name]}"
        else:
            seen[name] = 0
        names.append(name)
    return df.toDF(*names)


def _one_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    return (df.filter(~is_blank(key) & ~is_blank(value))
            .groupBy(strip_ws(key).alias("__k")).agg(F.min(strip_ws(value)).alias("__v")))


def _lookup(df: DataFrame, table: DataFrame, key: Column, out: str) -> DataFrame:
    t = table.withColumnRenamed("__v", out)
    return df.withColumn("__key", key).join(t, F.col("__key") == F.col("__k"), "left").drop("__key", "__k")


def percent_value(c: Column) -> Column:
    s = F.translate(strip_ws(c), ",", "")
    return F.when(s.endswith("%"), F.regexp_replace(s, "%$", "").try_cast("decimal(20,8)") / 100) \
        .otherwise(s.try_cast("decimal(20,8)")).cast("decimal(20,8)")


def clean_legacy_feed(raw: DataFrame, spec: LegacyFeedSpec, refs: LegacyRefs) -> DataFrame:
    """One legacy sheet cleaned by its spec; adds ``feed`` = the spec's kind."""
    df = clean_headers(raw)
    df = df.withColumnsRenamed({k: v for k, v in spec.renames.items() if k in df.columns})

    def present(cols: tuple[str, ...]) -> list[str]:
        return [c for c in cols if c in df.columns]

    for c in present(spec.required):
        df = df.filter(~is_blank(c))
    if present(spec.fill_down):
        df = forward_fill(df.withColumns({c: F.when(~is_blank(c), F.col(c)) for c in present(spec.fill_down)}),
                          present(spec.fill_down))
    df = df.withColumns({c: standardize_date(c, LEGACY_YEARS) for c in present(spec.dates)})
    df = df.withColumns({c: percent_value(F.col(c)) for c in present(spec.percents)})
    df = df.withColumns({c: F.translate(strip_ws(c), ",", "").try_cast("decimal(18,4)")
                         for c in present(spec.numbers)})
    if spec.portfolio and spec.portfolio not in df.columns:
        df = df.withColumn(spec.portfolio, F.lit(None).cast("string"))
    if spec.portfolio:
        stripped = F.regexp_replace(strip_ws(spec.portfolio), "^F", "")
        df = df.withColumn(spec.portfolio, stripped)
        if spec.portfolio_default:
            df = df.withColumn(spec.portfolio, portfolio_code_expr(spec.portfolio))
        if spec.plan_from_portfolio:
            df = _lookup(df.drop("plan_code") if "plan_code" in df.columns else df,
                         _one_per_key(refs.portfolio_plans, "portfolio_code", "plan_code"),
                         strip_ws(spec.portfolio), "plan_code")
    if spec.branch:
        branches = _one_per_key(code_map(refs.code_maps, "branch"), "key", "value")
        name = strip_ws(spec.branch)
        if spec.branch_suffix:
            name = F.regexp_replace(name, re.escape(spec.branch_suffix), "")
        df = _lookup(df, branches, name, "branch_code")
    if spec.product_line_from:
        lines = _one_per_key(code_map(refs.code_maps, "business_type"), "key", "value")
        df = _lookup(df, lines, strip_ws(spec.product_line_from), "product_line_code")
    if spec.name:
        df = normalize_names_legacy(df.withColumn(f"{spec.name}_raw", F.col(spec.name)), spec.name, "__clean")
        df = df.withColumn(spec.name, F.col("__clean")).drop("__clean")
    if spec.ids:
        df = _fill_ids(df, spec, refs)
    drops = [c for c in df.columns if c in spec.drop or any(p in c for p in spec.drop_containing)]
    return df.drop(*drops).withColumn("feed", F.lit(spec.kind))


def _fill_ids(df: DataFrame, spec: LegacyFeedSpec, refs: LegacyRefs) -> DataFrame:
    """Company ids: ``by_name`` fills a blank id from the cleaned name;
    ``three_tier`` maps the plan, gives nameless rows their hard-coded plan
    id or the default id, then fills the rest from the name."""
    if "company_id" not in df.columns:
        df = df.withColumn("company_id", F.lit(None).cast("string"))
    by_name = _one_per_key(refs.name_ids, "lookup_key", "company_id")
    if spec.ids == "three_tier":
        by_plan = _one_per_key(refs.plan_ids, "plan_code", "company_id")
        hardcoded = _one_per_key(code_map(refs.code_maps, "hardcoded_plan"), "key", "value")
        df = _lookup(df, by_plan, strip_ws(spec.plan), "__by_plan")
        df = _lookup(df, hardcoded, strip_ws(spec.plan), "__hard")
        nameless = is_blank(spec.name) if spec.name else F.lit(True)
        df = df.withColumn("company_id", F.when(~is_blank("__by_plan"), F.col("__by_plan"))
                           .when(nameless, F.coalesce("__hard", F.lit(LEGACY_DEFAULT_ID))))
        df = df.drop("__by_plan", "__hard")
    if spec.name:
        df = _lookup(df, by_name, strip_ws(spec.name), "__by_name")
        df = df.withColumn("company_id", F.when(is_blank("company_id"), F.col("__by_name"))
                           .otherwise(F.col("company_id"))).drop("__by_name")
    return df


# Specs of the legacy sheets, by feed family.  Column names are the sheets' own headers.
PAYMENT_SPECS = {
    "group_retirement": LegacyFeedSpec(
        "group_retirement", renames={"机构": "机构名称"},
        dates=("缴费期间(起)", "缴费期间(止)", "到账日期", "交易日期", "申请日期"),
        branch="机构名称", numbers=("缴费金额",), name="企业名称", ids="by_name"),
    "health_cover": LegacyFeedSpec(
        "health_cover", renames={"机构": "机构名称", "项目名称": "项目简称", "保单号/客户名称": "保单号", "um号": "UM号",
                                 "最终业绩": "考核业绩"},
        dates=("承保时间", "生效时间", "缴费确认时间"), branch="机构名称", name="客户名称", ids="by_name",
        drop=("所属渠道", "战区", "中心", "渠道", "缴费年", "缴费月", "新/续保", "折算后业绩")),
    "group_award": LegacyFeedSpec(
        "group_award", dates=("上报月份", "中标/签约时间"), branch="机构", name="客户名称", ids="by_name"),
}
ADJUSTMENT_SPECS = {
    "fee_increase": LegacyFeedSpec(
        "fee_increase", renames={"机构": "机构名称"}, dates=("月度",), branch="机构名称",
        percents=("新客固费费率",), numbers=("已客提费扩面供款",), name="客户名称", ids="three_tier",
        plan="年金计划号"),
    "manual_adjustment": LegacyFeedSpec(
        "manual_adjustment", renames={"机构": "机构名称", "组合代码": "portfolio_code", "业务类型": "business_type",
                                      "计划类型": "plan_type"},
        dates=("月度",), branch="机构名称", portfolio="portfolio_code", portfolio_default=True,
        product_line_from="business_type", name="客户名称", ids="three_tier", plan="计划代码"),
}
LEDGER_SPECS = {
    "award": LegacyFeedSpec("award", dates=("上报月份",), branch="机构", name="客户全称",
                            drop=("insert_sql", ""), drop_containing=("Unnamed",)),
    "loss": LegacyFeedSpec("loss", required=("年金计划号",), dates=("上报月份",), branch="机构", name="客户全称",
                           drop=("insert_sql", ""), drop_containing=("Unnamed",)),
    "new_portfolio": LegacyFeedSpec("new_portfolio", dates=("上报月份", "到账月份"), branch="机构"),
    "renewal": LegacyFeedSpec("renewal", branch="机构"),
}
PORTFOLIO_SPECS = {
    "performance": LegacyFeedSpec("performance", renames={"组合编号": "portfolio_code"}, dates=("数据更新日期",),
                                  portfolio="portfolio_code"),
    "risk_reserve": LegacyFeedSpec("risk_reserve", renames={"机构": "属地", "组合代码": "portfolio_code"},
                                   dates=("结转日期",), branch="属地", portfolio="portfolio_code",
                                   plan_from_portfolio=True),
    "floating_fee": LegacyFeedSpec("floating_fee", renames={"组合代码": "portfolio_code"}, required=("计提月度",),
                                   fill_down=("portfolio_code", "组合名称", "浮动金额"), dates=("计提月度",),
                                   branch="机构", numbers=("浮动金额", "已计提浮动金额"), portfolio="portfolio_code",
                                   plan_from_portfolio=True),
    "impairment": LegacyFeedSpec("impairment", dates=("月度",), branch="分支机构", branch_suffix="分公司汇总"),
}


def clean_feeds(sheets: Mapping[str, DataFrame], specs: Mapping[str, LegacyFeedSpec],
                refs: LegacyRefs) -> DataFrame:
    """Clean every given sheet by its spec and stack them by column name."""
    out = None
    for kind, raw in sheets.items():
        part = clean_legacy_feed(raw, specs[kind], refs)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise ValueError("no legacy sheets given")
    return out
