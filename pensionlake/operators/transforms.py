"""Row-level projections and reshaping of feed frames.

Each function is ``DataFrame -> DataFrame`` and composes with
``DataFrame.transform``; none of them shuffles except where noted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pensionlake.functions.text import (col_, is_blank, normalize_plan_code,
                                        strip_ws)
from pensionlake.operators.lookups import code_map, lookup
from pensionlake.session import new_run_path

POOLED, SINGLE, OCCUPATIONAL = "集合计划", "单一计划", "职业年金"
# Default plan codes for blank codes, by plan type.
DEFAULT_PLAN_CODES = {POOLED: "AN001", SINGLE: "AN002"}
# Default portfolio codes for blank codes.
OCCUPATIONAL_BUSINESS = ("职年受托", "职年投资")
OCCUPATIONAL_PORTFOLIO = "QTAN003"
DEFAULT_PORTFOLIO_CODES = {POOLED: "QTAN001", SINGLE: "QTAN002"}
# Suffix of a single-employer plan's name.
PLAN_NAME_SUFFIX = "企业年金计划"


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; sources that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def replace_values(df: DataFrame, mappings: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Exact replacement per column; other values pass through."""
    for column, table in mappings.items():
        if column not in df.columns:
            continue
        expr = None
        for old, new in table.items():
            cond = F.col(column) == F.lit(old)
            expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
        if expr is not None:
            df = df.withColumn(column, expr.otherwise(F.col(column)))
    return df


def derive_columns(df: DataFrame, exprs: Iterable[tuple[str, Column]]) -> DataFrame:
    """Ordered calculations; later expressions see earlier results."""
    for name, expr in exprs:
        df = df.withColumn(name, expr)
    return df


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.filter(predicate)


def drop_columns(df: DataFrame, names: Iterable[str] = (), prefix: str | None = None) -> DataFrame:
    """Drop columns if present, by name or by prefix."""
    drop = [c for c in df.columns if c in set(names) or (prefix and c.startswith(prefix))]
    return df.drop(*drop)


def drop_blank_rows(df: DataFrame, data_cols: list[str], header: list[str] | None = None,
                    partition: tuple[str, ...] = ("_file", "_sheet"), order: str = "_row") -> DataFrame:
    """White-space cells become null; all-null rows go, as does a first row repeating the header."""
    out = df.select(*[F.when(~is_blank(c), F.col(c)).alias(c) if c in data_cols else F.col(c)
                      for c in df.columns])
    out = out.dropna(how="all", subset=data_cols)
    if header:
        w = Window.partitionBy(*partition).orderBy(order)
        repeats = F.lit(True)
        for c, h in zip(data_cols, header):
            repeats = repeats & (strip_ws(c) == h)
        out = (out.withColumn("__pos", F.row_number().over(w))
               .filter(~((F.col("__pos") == 1) & F.coalesce(repeats, F.lit(False))))
               .drop("__pos"))
    return out


def project_gold(df: DataFrame, allowed: list[str], aliases: Mapping[str, str] | None = None,
                 retired: Iterable[str] = ()) -> DataFrame:
    """Alias, drop retired columns, keep the allowed columns in order."""
    df = rename_columns(df, aliases or {})
    df = drop_columns(df, retired)
    return df.select(*[c for c in allowed if c in df.columns])


def default_plan_code(df: DataFrame, code_maps: DataFrame, column: str = "plan_code",
                      plan_type_col: str = "plan_type", out: str = "plan_code") -> DataFrame:
    """Normalise the code, fix known typos ('plan_fix'), default blanks by plan type."""
    df = lookup(df, code_map(code_maps, "plan_fix"), normalize_plan_code(column), "__plan_fix")
    code = F.coalesce(F.col("__plan_fix"), normalize_plan_code(column))
    plan_type = strip_ws(plan_type_col)
    default = (F.when(plan_type == POOLED, F.lit(DEFAULT_PLAN_CODES[POOLED]))
               .when(plan_type == SINGLE, F.lit(DEFAULT_PLAN_CODES[SINGLE])))
    return (df.withColumn(out, F.when(code.isNull() | (code == ""), default).otherwise(code))
            .drop("__plan_fix"))


def portfolio_code_expr(column: str = "portfolio_code", business_col: str = "business_type",
                        plan_type_col: str = "plan_type") -> Column:
    """Strip one leading F/f; default blanks by business and plan type."""
    code = F.regexp_replace(strip_ws(column), "^[Ff]", "")
    business, plan_type = strip_ws(business_col), strip_ws(plan_type_col)
    default = (F.when(business.isin(*OCCUPATIONAL_BUSINESS), F.lit(OCCUPATIONAL_PORTFOLIO))
               .when(plan_type == POOLED, F.lit(DEFAULT_PORTFOLIO_CODES[POOLED]))
               .when(plan_type == SINGLE, F.lit(DEFAULT_PORTFOLIO_CODES[SINGLE])))
    return F.when(code.isNull() | (code == ""), default).otherwise(code)


def default_portfolio_code(df: DataFrame, column: str = "portfolio_code",
                           out: str = "portfolio_code") -> DataFrame:
    return df.withColumn(out, portfolio_code_expr(column))


def name_from_plan_expr(name_col: str = "customer_name", plan_type_col: str = "plan_type",
                        plan_name_col: str = "plan_name") -> Column:
    """Single plans without a customer take the plan name minus its suffix."""
    name = strip_ws(name_col)
    plan_name = strip_ws(plan_name_col)
    missing = F.col(name_col).isNull() | name.isin("", "0")
    derived = F.when(plan_name.endswith(PLAN_NAME_SUFFIX),
                     F.regexp_replace(plan_name, re.escape(PLAN_NAME_SUFFIX) + "$", ""))
    return F.when((strip_ws(plan_type_col) == SINGLE) & missing, derived).otherwise(F.col(name_col))


def name_from_plan(df: DataFrame, out: str = "customer_name") -> DataFrame:
    return df.withColumn(out, name_from_plan_expr())


def classify_rows(df: DataFrame, rules: list[tuple[Column, str]], out: str,
                  default: str | None = None) -> DataFrame:
    """First matching rule assigns its code; otherwise the default."""
    expr = None
    for cond, code in rules:
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)


def unpivot_months(df: DataFrame, ids: list[str], year: int, metric_col: str = "metric",
                   negate: Iterable[str] = (), skip_col: str | None = None) -> DataFrame:
    """'<n>月累计' columns become dated rows (month end of year-n).

    Rows flagged in ``skip_col`` and cells that are not numbers are dropped;
    metrics listed in ``negate`` change sign.
    """
    month_cols = [c for c in df.columns if re.fullmatch(r"\d{1,2}月累计", c)]
    src = df.filter(is_blank(skip_col)) if skip_col else df
    long = src.unpivot(ids, month_cols, "month_col", "raw_value")
    month = F.regexp_extract("month_col", r"^(\d{1,2})", 1).cast("int")
    value = F.translate(strip_ws("raw_value"), ",", "").try_cast("decimal(18,4)")
    value = F.when(F.col(metric_col).isin(list(negate)), -value).otherwise(value) if negate else value
    return (long.withColumn("value", value)
            .withColumn("month", F.last_day(F.make_date(F.lit(year), month, F.lit(1))))
            .filter(F.col("value").isNotNull())
            .drop("raw_value", "month_col"))


def route_mixed_code(df: DataFrame, portfolios: DataFrame, code_col: str = "code",
                     kind_col: str = "kind", investment_kind: str = "投资") -> DataFrame:
    """One column holds a plan code (trustee rows) or a portfolio code
    (investment rows); derive both, taking the plan of a portfolio from the
    portfolio table (one row per portfolio_code)."""
    port = portfolios.groupBy("portfolio_code").agg(F.min("plan_code").alias("__plan"))
    is_inv = F.col(kind_col).contains(investment_kind)
    out = (df.withColumn("portfolio_code", F.when(is_inv, strip_ws(code_col)))
           .join(port, on="portfolio_code", how="left"))
    return (out.withColumn("plan_code", F.when(is_inv, F.col("__plan")).otherwise(strip_ws(code_col)))
            .drop("__plan"))


SPLIT_CODE_PATTERN = r"^[（(]([A-Za-z0-9]+)[)）](.*)$"
TOTAL_LABELS = ("合计", "总计")
TOTAL_CODE = "G00"


def split_code_label(df: DataFrame, column: str, code_out: str = "code",
                     name_out: str = "name", total_code: str = TOTAL_CODE) -> DataFrame:
    """'(G123)Name' to code G123 and name 'Name'; total rows get a fixed code."""
    s = strip_ws(column)
    code = F.when(s.rlike(SPLIT_CODE_PATTERN), F.regexp_extract(s, SPLIT_CODE_PATTERN, 1))
    name = F.when(s.rlike(SPLIT_CODE_PATTERN), strip_ws(F.regexp_extract(s, SPLIT_CODE_PATTERN, 2))).otherwise(s)
    is_total = name.isin(*TOTAL_LABELS)
    return (df.withColumn(code_out, F.when(is_total, F.lit(total_code)).otherwise(code))
            .withColumn(name_out, name))


CONTACT_PATTERN = r'(?:"([^"]*)"\s*)?(?:\(([^)]*)\)\s*)?<([^<>@\s]+@[^<>\s]+)>'


def extract_contacts(df: DataFrame, column: str) -> DataFrame:
    """'"name" (alias) <user@host>; ...' to one row per contact."""
    items = F.regexp_extract_all(F.col(column), F.lit(CONTACT_PATTERN), 0)
    exploded = df.withColumn("__contact", F.explode(items))
    return (exploded
            .withColumn("contact_name", F.nullif(strip_ws(F.regexp_extract("__contact", CONTACT_PATTERN, 1)), F.lit("")))
            .withColumn("contact_alias", F.nullif(strip_ws(F.regexp_extract("__contact", CONTACT_PATTERN, 2)), F.lit("")))
            .withColumn("email", F.lower(F.regexp_extract("__contact", CONTACT_PATTERN, 3)))
            .drop("__contact"))


def forward_fill(df: DataFrame, cols: Sequence[str], partition: Sequence[str] = ("_file", "_sheet"),
                 order: Sequence[str] = ("_row",)) -> DataFrame:
    """Carry the last non-null value down within each sheet (merged cells).

    A sheet may spread over many tasks: rows are stored in ranges by sheet and
    position, each range fills its own gaps, and the last values of a sheet's earlier
    ranges fill those at a range's top.  Null parts of ``partition`` form sheets of their own.
    """
    path = new_run_path(df.sparkSession, "sheet_ranges")
    sheet = F.struct(*partition)
    (df.select(F.struct(*df.columns).alias("row"), sheet.alias("sheet"), F.struct(*order).alias("place"))
     .repartitionByRange("sheet", "place").withColumn("part", F.spark_partition_id()).write.parquet(path))
    rows = df.sparkSession.read.parquet(path)
    last = [F.max_by(F.col("row")[c], F.when(F.col("row")[c].isNotNull(), F.col("place"))).alias(f"last_{i}") for i, c in enumerate(cols)]
    before = Window.partitionBy("sheet").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("sheet", "part").agg(*last)
               .select("sheet", "part", *(F.last(f"last_{i}", ignorenulls=True).over(before).alias(f"carried_{i}") for i in range(len(cols)))))
    above = Window.partitionBy("part", "sheet").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    filled = [F.coalesce(F.last(F.col("row")[c], ignorenulls=True).over(above), F.col(f"carried_{i}")).alias(f"filled_{i}") for i, c in enumerate(cols)]
    same = F.col("r.sheet").eqNullSafe(F.col("c.sheet")) & (F.col("r.part") == F.col("c.part"))
    out = rows.alias("r").join(carried.alias("c"), same, "left").select("row", "r.sheet", "r.part", "place", *(f"carried_{i}" for i in range(len(cols))))
    out = out.select("row", *filled)
    return out.select(*(F.col(f"filled_{cols.index(c)}").alias(c) if c in cols else F.col("row")[c].alias(c) for c in df.columns))


def apply_steps(df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    for step in steps:
        df = df.transform(step)
    return df
