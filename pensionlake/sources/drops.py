"""Selecting files from the monthly drops, and auditing their headers.

The manifest has one row per file (path, period, version folder, mtime,
sheet names, header row).  Selection is a window over (period, file name)
for all periods at once, so no per-period driver loop is needed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pensionlake.functions.dates import file_tag_date, period_fields

ASSETS_FILE_GLOB = "*规模收入数据*.xlsx"
DEFAULT_EXCLUDES = ("~$*", "*副本*")
LOCK_PREFIX = "~$"


def glob_to_regex(pattern: str) -> str:
    """'*' matches any run, '?' one character; the whole name must match."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "(?s)^" + "".join(out) + "$"


def matches_glob(c, pattern: str) -> Column:
    return F.col(c).rlike(glob_to_regex(pattern)) if isinstance(c, str) else c.rlike(glob_to_regex(pattern))


def version_number(folder_col: str = "folder") -> Column:
    """n of a 'V<n>' folder as an integer; null for the base folder."""
    return F.regexp_extract(F.col(folder_col), r"^[Vv](\d+)$", 1).try_cast("int")


def version_candidates(manifest: DataFrame, extension: str = ".xlsx") -> DataFrame:
    """Files of a month folder that may be read: right extension, no lock file."""
    return manifest.filter(F.col("period").isNotNull() & F.col("file_name").endswith(extension)
                           & ~F.col("file_name").startswith(LOCK_PREFIX))


def select_version(manifest: DataFrame, strategy: str = "highest",
                   extension: str = ".xlsx") -> DataFrame:
    """Per (period, file_name), choose the version folder whose copy is read.

    'highest': largest V number (V10 beats V2); the base folder only when the
    group has no V folder.  'latest': greatest mtime, where two top mtimes
    less than one second apart make the group ambiguous.
    """
    cand = version_candidates(manifest, extension).withColumn("__v", version_number())
    group = Window.partitionBy("period", "file_name")
    if strategy == "highest":
        order = group.orderBy(F.col("__v").desc_nulls_last(), F.col("mtime").desc(), F.col("file_id").desc())
        ranked = (cand.withColumn("__rank", F.row_number().over(order))
                  .withColumn("candidates", F.count("*").over(group).cast("int")))
        return (ranked.filter(F.col("__rank") == 1)
                .select("period", "file_name", F.col("path").alias("chosen_path"), "folder",
                        F.lit("ok").alias("status"), "candidates"))
    if strategy == "latest":
        order = group.orderBy(F.col("mtime").desc(), F.col("file_id").desc())
        ranked = (cand.withColumn("__rank", F.row_number().over(order))
                  .withColumn("__next", F.lead("mtime").over(order))
                  .withColumn("candidates", F.count("*").over(group).cast("int")))
        top = ranked.filter(F.col("__rank") == 1)
        gap = F.unix_micros(F.col("mtime")) - F.unix_micros(F.col("__next"))
        ambiguous = F.col("__next").isNotNull() & (gap < 1_000_000)
        return top.select(
            "period", "file_name",
            F.when(ambiguous, F.lit(None).cast("string")).otherwise(F.col("path")).alias("chosen_path"),
            F.when(ambiguous, F.lit(None).cast("string")).otherwise(F.col("folder")).alias("folder"),
            F.when(ambiguous, F.lit("ambiguous")).otherwise(F.lit("ok")).alias("status"),
            "candidates")
    raise ValueError(f"unknown strategy {strategy!r}")


def chosen_paths(manifest: DataFrame, strategy: str = "highest") -> DataFrame:
    """Distinct paths chosen by :func:`select_version` (status ok)."""
    return (select_version(manifest, strategy)
            .filter(F.col("chosen_path").isNotNull())
            .select(F.col("chosen_path").alias("_file")).distinct())


def select_files(manifest: DataFrame, include: str = ASSETS_FILE_GLOB,
                 exclude: Sequence[str] = DEFAULT_EXCLUDES, strategy: str = "newest") -> DataFrame:
    """Per period: include glob minus exclude globs, then one file by a strategy."""
    cond = F.col("period").isNotNull() & matches_glob("file_name", include)
    for pattern in exclude:
        cond = cond & ~matches_glob("file_name", pattern)
    periods = manifest.filter(F.col("period").isNotNull()).select("period").distinct()
    cand = manifest.filter(cond)
    orders = {
        "newest": [F.col("mtime").desc(), F.col("file_id").desc()],
        "oldest": [F.col("mtime").asc(), F.col("file_id").asc()],
        "first": [F.col("path").asc()],
        "error": [F.col("path").asc()],
    }
    if strategy not in orders:
        raise ValueError(f"unknown strategy {strategy!r}")
    w = Window.partitionBy("period").orderBy(*orders[strategy])
    picked = (cand.withColumn("__rank", F.row_number().over(w))
              .withColumn("__n", F.count("*").over(Window.partitionBy("period")))
              .filter(F.col("__rank") == 1)
              .select("period", F.col("path").alias("__path"), "__n"))
    out = periods.join(picked, "period", "left")
    n = F.coalesce(F.col("__n"), F.lit(0))
    ambiguous = (n > 1) & F.lit(strategy == "error")
    return out.select(
        "period",
        n.cast("int").alias("matches"),
        F.when((n == 0) | ambiguous, F.lit(None).cast("string")).otherwise(F.col("__path")).alias("chosen_path"),
        F.when(n == 0, F.lit("none")).when(ambiguous, F.lit("ambiguous")).otherwise(F.lit("ok")).alias("status"))


def stamp_file_period(manifest: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Date of a trailing _YYYYMMDD / _YYYYMM tag of each file name."""
    return manifest.withColumn("file_date", file_tag_date(name_col))


def derive_periods(manifest: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Year and month found in each file name: month end, ISO text, label."""
    return manifest.withColumns(period_fields(name_col))


def normalize_headers(manifest: DataFrame, header_col: str = "header") -> DataFrame:
    """One row per header cell: whitespace removed, blanks named, repeats numbered."""
    cells = (manifest.filter(F.col(header_col).isNotNull())
             .select("file_id", F.posexplode(header_col).alias("position", "raw")))
    base = F.regexp_replace(F.coalesce(F.col("raw"), F.lit("")), r"(?U)\s+", "")
    named = cells.withColumn("__base", F.when(base == "", F.concat(F.lit("Unnamed_"), F.col("position").cast("string")))
                             .otherwise(base))
    w = Window.partitionBy("file_id", "__base").orderBy("position")
    occurrence = F.row_number().over(w) - 1
    return named.select(
        "file_id", F.col("position").cast("int").alias("position"), "raw",
        F.when(occurrence == 0, F.col("__base"))
         .otherwise(F.concat(F.col("__base"), F.lit("_"), occurrence.cast("string"))).alias("name"))


# Assets feed header: required columns, alias, and further known columns.
ASSETS_REQUIRED = ("月度", "业务类型", "计划类型", "机构", "计划号", "计划名称", "组合代码",
                   "客户名称", "公司代码", "期初资产规模", "期末资产规模", "供款", "投资收益",
                   "当期收益率")
ASSETS_ALIASES = {"计划代码": "计划号"}
ASSETS_KNOWN_EXTRA = ("组合类型", "组合名称", "集团企业客户号", "流失(含待遇支付)", "流失",
                      "待遇支付", "备注")
ASSETS_FILE_MARK = "规模收入数据"


def audit_headers(manifest: DataFrame, required=ASSETS_REQUIRED, aliases=ASSETS_ALIASES,
                  known_extra=ASSETS_KNOWN_EXTRA, file_mark: str = ASSETS_FILE_MARK) -> DataFrame:
    """Per file: required columns missing from the header and unknown extras."""
    files = manifest.filter(F.col("file_name").contains(file_mark) & F.col("header").isNotNull())
    names = F.transform("header", lambda x: F.regexp_replace(x, r"(?U)\s+", ""))
    def canon(x: Column) -> Column:
        out = x
        for alias, target in aliases.items():
            out = F.when(x == alias, F.lit(target)).otherwise(out)
        return out

    canonical = F.transform(names, canon)
    req = F.array(*[F.lit(r) for r in required])
    known = F.array(*[F.lit(k) for k in (*required, *known_extra, *aliases.keys())])
    missing = F.array_sort(F.filter(
        req, lambda r: ~F.coalesce(F.array_contains(F.col("__canon"), r), F.lit(False))))
    extra = F.array_sort(F.array_distinct(F.filter(F.col("__names"),
                                                   lambda x: (x != "") & ~F.array_contains(known, x))))
    return (files.withColumn("__names", names).withColumn("__canon", canonical)
            .select("file_id", missing.alias("missing"), extra.alias("extra"))
            .withColumn("ok", F.size("missing") == 0))
