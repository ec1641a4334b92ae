"""Data-quality checks and reconciliations.

Checks are single aggregates (``count_if`` per rule) so they read the data
once; only one-row summaries reach the driver, and only when a caller asks
a check to enforce its threshold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.dates import standardize_date
from pensionlake.functions.numbers import amount_is_bad, clean_amount
from pensionlake.functions.text import is_blank, strip_ws
from pensionlake.operators.windows import top_n_per_group

ASSETS_BUSINESS_KEY = ("_file", "month", "plan_code", "portfolio_code", "company_code")
BRONZE_THRESHOLD = 0.10
ERROR_RATE_LIMIT = 0.10


class QualityError(RuntimeError):
    """A quality gate failed."""


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ASSETS_BUSINESS_KEY) -> DataFrame:
    """Business keys occurring more than once (grouping is null-safe)."""
    return df.groupBy(*keys).agg(F.count("*").alias("n")).filter(F.col("n") >= 2)


def collapse_duplicates(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column],
                        first_cols: Sequence[str], order: str = "row_id") -> DataFrame:
    """One row per key: summed measures, other columns from the first row; null keys kept."""
    first = F.min_by(F.struct(F.col(order).alias(order), *[F.col(c) for c in first_cols]), F.col(order))
    aggs = [F.sum(expr).alias(name) for name, expr in measures.items()]
    out = df.groupBy(*keys).agg(first.alias("__first"), *aggs, F.count("*").alias("rows"))
    return out.select(*keys, F.col(f"__first.{order}").alias(order),
                      *[F.col(f"__first.{c}").alias(c) for c in first_cols],
                      *measures.keys(), "rows")


def validate_bronze(df: DataFrame, date_cols: Sequence[str], amount_cols: Sequence[str],
                    text_cols: Sequence[str], threshold: float = BRONZE_THRESHOLD) -> DataFrame:
    """Per checked column: rows, non-blank values, bad values, bad rate, passed."""
    rules: list[tuple[str, Column]] = []
    for c in date_cols:
        rules.append((c, F.col(c).isNotNull() & standardize_date(c).isNull()))
    for c in amount_cols:
        rules.append((c, amount_is_bad(c)))
    for c in text_cols:
        rules.append((c, F.lit(False)))
    aggs = [F.count("*").alias("__rows")]
    for c, bad in rules:
        aggs += [F.count_if(~is_blank(c)).alias(f"__nn_{c}"), F.count_if(bad).alias(f"__bad_{c}")]
    summary = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `__nn_{c}`, `__bad_{c}`" for c, _ in rules)
    long = summary.selectExpr("__rows AS rows", f"stack({len(rules)}, {stacked}) AS (column_name, non_null, bad)")
    rate = F.when(F.col("non_null") > 0, F.col("bad") / F.col("non_null"))
    return long.select("column_name", "rows", "non_null", "bad", rate.alias("bad_rate"),
                       ((F.col("non_null") > 0) & (rate <= threshold)).alias("passed"))


def enforce_bronze(report: DataFrame) -> None:
    """Fail the run when the table is empty or any checked column does not pass."""
    rows = report.select("column_name", "rows", "passed").collect()
    if not rows or rows[0]["rows"] == 0:
        raise QualityError("bronze check: table is empty")
    failed = [r["column_name"] for r in rows if not r["passed"]]
    if failed:
        raise QualityError(f"bronze check failed for columns {failed}")


def status_distribution(contracts: DataFrame, open_end) -> DataFrame:
    """Share of strategic and existing flags among open contracts, with their checks."""
    open_rows = contracts.filter(F.col("valid_to") == F.lit(open_end))
    out = open_rows.agg(
        F.count("*").alias("open_contracts"),
        F.avg(F.col("is_strategic").cast("double")).alias("strategic_share"),
        F.avg(F.col("is_existing").cast("double")).alias("existing_share"))
    return out.select("open_contracts", "strategic_share", "existing_share",
                      F.col("strategic_share").between(0.05, 0.10).alias("strategic_ok"),
                      (F.col("existing_share") >= 0.70).alias("existing_ok"))


def table_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of every table (one count aggregate per table)."""
    parts = [df.agg(F.count("*").alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_totals(left: DataFrame, right: DataFrame, keys: Sequence[str], measure: Column,
                     scale: int = 4) -> DataFrame:
    """Sums per key on both sides (keys on both only), reporting groups that differ."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum(F.coalesce(measure, F.lit(0))).alias(name))

    l, r = side(left, "left_total"), side(right, "right_total")
    cond = F.lit(True)
    for k in keys:
        cond = cond & l[k].eqNullSafe(r[k])
    j = l.join(r, cond, "inner")
    lt = F.round(F.col("left_total"), scale).cast("decimal(28,4)")
    rt = F.round(F.col("right_total"), scale).cast("decimal(28,4)")
    return (j.select(*[l[k] for k in keys], lt.alias("left_total"), rt.alias("right_total"))
            .filter(F.col("left_total") != F.col("right_total"))
            .withColumn("diff", (F.col("right_total") - F.col("left_total")).cast("decimal(28,4)")))


def validate_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Adds ``_errors``: the names of the rules a row fails (empty when valid)."""
    errs = F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return df.withColumn("_errors", F.filter(errs, lambda x: x.isNotNull()))


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows) of a frame carrying ``_errors``."""
    ok = F.size("_errors") == 0
    return validated.filter(ok).drop("_errors"), validated.filter(~ok)


def error_summary(validated: DataFrame, limit: float = ERROR_RATE_LIMIT) -> DataFrame:
    """One row: total, failed and valid rows, error count, error rate, aborted flag."""
    out = validated.agg(F.count("*").alias("total_rows"),
                        F.count_if(F.size("_errors") > 0).alias("failed_rows"),
                        F.sum(F.size("_errors")).cast("long").alias("error_count"))
    rate = F.when(F.col("total_rows") > 0, F.col("failed_rows") / F.col("total_rows")).otherwise(F.lit(0.0))
    return out.select("total_rows", "failed_rows", (F.col("total_rows") - F.col("failed_rows")).alias("valid_rows"),
                      F.coalesce("error_count", F.lit(0)).alias("error_count"), rate.alias("error_rate"),
                      (rate >= limit).alias("aborted"))


def schema_faults(df: DataFrame, schema: str) -> list[str]:
    """Columns that are missing from a closed schema, not part of it, or of another type."""
    wanted = dict(field.split(" ") for field in schema.split(", "))
    return sorted({name for name, _ in wanted.items() ^ {name: kind for name, kind in df.dtypes}.items()})


def gold_report(facts: DataFrame, schema: str, not_null: Sequence[str], non_negative: Sequence[str]) -> DataFrame:
    """All failures of stored facts together: check_name, column_name, failures, passed."""
    checks = {("not_null", c): F.count_if(F.col(c).isNull()) for c in not_null} | {("non_negative", c): F.count_if(F.col(c) < 0) for c in non_negative}
    counts = F.array(*(F.struct(F.lit(check).alias("check_name"), F.lit(c).alias("column_name"), count.alias("failures"))
                       for (check, c), count in checks.items() if c in facts.columns))
    faults = schema_faults(facts, schema)
    closed = facts.sparkSession.createDataFrame([("closed_schema", ",".join(faults), len(faults))], "check_name string, column_name string, failures bigint")
    return facts.agg(F.explode(counts).alias("c")).select("c.*").unionByName(closed).withColumn("passed", F.col("failures") == 0)


class TooManyErrors(ValueError):
    """So many rows of a batch failed their checks that none was loaded."""


def stop_on_errors(validated: DataFrame, limit: float = ERROR_RATE_LIMIT) -> None:
    """Raise :class:`TooManyErrors` if the share of failed rows is ``limit`` or more."""
    found = error_summary(validated, limit).first()
    if found["aborted"]:
        raise TooManyErrors(f"{found['failed_rows']} of {found['total_rows']} rows failed their checks; nothing was loaded")


def errors_by_type(validated: DataFrame) -> DataFrame:
    return (validated.select(F.explode("_errors").alias("error_type"))
            .groupBy("error_type").count())


def diff_cells(left: DataFrame, right: DataFrame, keys: Sequence[str], numeric: Sequence[str],
               text: Sequence[str], examples: int = 5) -> DataFrame:
    """Cell-by-cell comparison of two versions joined on keys.

    Numbers compare as exact decimals with blank as 0; text compares
    trimmed.  One row per column: compared and differing counts and up to
    ``examples`` differing keys (smallest first).
    """
    l, r = left.alias("l"), right.alias("r")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    j = l.join(r, cond, "inner")
    zero = F.lit(0).cast("decimal(18,4)")
    exprs = []
    for c in numeric:
        a = F.coalesce(clean_amount(F.col(f"l.{c}")), zero)
        b = F.coalesce(clean_amount(F.col(f"r.{c}")), zero)
        exprs.append((c, a != b))
    for c in text:
        exprs.append((c, ~F.coalesce(strip_ws(F.col(f"l.{c}")), F.lit("")).eqNullSafe(
            F.coalesce(strip_ws(F.col(f"r.{c}")), F.lit("")))))
    key_str = F.concat_ws("|", *[F.coalesce(F.col(f"l.{k}").cast("string"), F.lit("")) for k in keys])
    flags = j.select(key_str.alias("__key"), *[e.alias(f"__d_{c}") for c, e in exprs])
    stacked = ", ".join(f"'{c}', `__d_{c}`" for c, _ in exprs)
    long = flags.selectExpr("__key", f"stack({len(exprs)}, {stacked}) AS (column_name, differs)")
    counts = long.groupBy("column_name").agg(F.count("*").alias("compared"),
                                            F.count_if("differs").alias("differing"))
    first = top_n_per_group(long.filter(F.col("differs")).select("column_name", "__key"),
                            ["column_name"], [F.col("__key").asc()], examples, salt_cols=["__key"])
    shown = first.groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "__key"))), lambda x: x["__key"])
        .alias("examples"))
    return counts.join(shown, "column_name", "left").withColumn(
        "examples", F.coalesce("examples", F.array().cast("array<string>")))


# Labels of a company id that changed between two runs.
ID_UPGRADE = "upgrade"
ID_REGRESSION = "regression"
ID_SOURCE_DIFFERENCE = "source_difference"
ID_NEEDS_REVIEW = "needs_review"
# Id values that mean "no id".
INVALID_ID_VALUES = ("N", "NA", "N/A", "NONE", "NULL", "NAN", "0")


def classify_id_changes(left: DataFrame, right: DataFrame, keys: Sequence[str],
                        id_col: str = "company_id") -> DataFrame:
    """Label each id that differs between an earlier (left) and a later (right) run.

    Rows are joined on ``keys``; blank and null compare equal.  A numeric id
    has at least two digits and nothing else; temporary ids start with IN.
    The later run resolving a row the earlier one left blank, invalid or
    temporary is an upgrade; a numeric id turning temporary is a regression;
    two different numeric ids are a source difference; anything else needs
    review.
    """
    l = left.select(*keys, F.coalesce(strip_ws(F.col(id_col).cast("string")), F.lit("")).alias("earlier_id"))
    r = right.select(*keys, F.coalesce(strip_ws(F.col(id_col).cast("string")), F.lit("")).alias("later_id"))
    j = l.join(r, list(keys), "inner").filter(F.col("earlier_id") != F.col("later_id"))
    old, new = F.col("earlier_id"), F.col("later_id")

    def numeric(c: Column) -> Column:
        return c.rlike(r"^\d{2,}$")

    old_unusable = old.startswith("IN") | F.upper(old).isin(*INVALID_ID_VALUES) | (old == "") | ~numeric(old)
    label = (F.when(numeric(new) & old_unusable, F.lit(ID_UPGRADE))
             .when(numeric(old) & new.startswith("IN"), F.lit(ID_REGRESSION))
             .when(numeric(old) & numeric(new), F.lit(ID_SOURCE_DIFFERENCE))
             .otherwise(F.lit(ID_NEEDS_REVIEW)))
    return j.withColumn("classification", label)
