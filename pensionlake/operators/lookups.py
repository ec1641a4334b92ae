"""Code-table lookups (branch codes, product lines, short types, overrides).

Code tables are reduced to one row per key before any join, so a lookup can
never multiply fact rows.  The join strategy is left to Spark: a code table
is tiny and is broadcast by the planner's size check, while a large lookup
falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.text import strip_ws

DEFAULT_BRANCH_CODE = "G00"


def code_map(code_maps: DataFrame, map_name: str) -> DataFrame:
    """One row per key of one named map; a repeated key takes the smaller map_id."""
    return (code_maps.filter(F.col("map_name") == map_name)
            .groupBy("key")
            .agg(F.min_by("value", "map_id").alias("value")))


def lookup(df: DataFrame, table: DataFrame, key: Column, out: str,
           default=None) -> DataFrame:
    """Left join ``table`` (key, value) on an expression; adds column ``out``."""
    tmp = f"__key_{out}"
    right = table.select(F.col("key").alias(tmp), F.col("value").alias(f"__val_{out}"))
    joined = df.withColumn(tmp, key).join(right, on=tmp, how="left").drop(tmp)
    value = F.col(f"__val_{out}")
    if default is not None:
        value = F.coalesce(value, F.lit(default))
    return joined.withColumn(out, value).drop(f"__val_{out}")


def with_expanded(df: DataFrame, code_maps: DataFrame, column: str, out: str) -> DataFrame:
    """Trimmed value expanded through map 'short_type'; unmatched values stay."""
    df = lookup(df, code_map(code_maps, "short_type"), strip_ws(column), f"__exp_{out}")
    return df.withColumn(out, F.coalesce(F.col(f"__exp_{out}"), strip_ws(column))).drop(f"__exp_{out}")


def map_codes(df: DataFrame, code_maps: DataFrame, branch_col: str = "branch",
              business_col: str = "business_type",
              default_branch: str = DEFAULT_BRANCH_CODE) -> DataFrame:
    """Branch name to branch code (default G00); business type to product line."""
    df = lookup(df, code_map(code_maps, "branch"), strip_ws(branch_col), "branch_code",
                default=default_branch)
    return lookup(df, code_map(code_maps, "business_type"), strip_ws(business_col),
                  "product_line_code")


def product_line_of_event(df: DataFrame, code_maps: DataFrame,
                          business_col: str = "business_type",
                          out: str = "product_line_code") -> DataFrame:
    """Product line of a win/loss row: expand the short type, then map it."""
    df = with_expanded(df, code_maps, business_col, "__bt_full")
    return lookup(df, code_map(code_maps, "business_type"), F.col("__bt_full"), out).drop("__bt_full")


def join_tables(primary: DataFrame, details: list[tuple[DataFrame, list[str]]],
                prefix_clashes: bool = True) -> DataFrame:
    """Left equi-join a primary table with each detail table on its keys.

    Detail columns whose names clash with columns already present get the
    detail's position as a prefix (``d1_name``) instead of silently
    shadowing them.  A detail key that repeats multiplies its primary rows,
    as a left join does; reduce the detail first when one row per key is
    wanted.
    """
    out = primary
    for i, (detail, keys) in enumerate(details, start=1):
        renamed = detail.select(*keys, *[
            F.col(c).alias(f"d{i}_{c}" if prefix_clashes and c in out.columns else c)
            for c in detail.columns if c not in keys])
        out = out.join(renamed, keys, "left")
    return out
