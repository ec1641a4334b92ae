"""Dimension backfill: derive reference rows from facts and load the missing ones.

Facts often name plans, portfolios, product lines, branches and customers
that the registry and code tables do not know yet.  Each dimension is derived with
one ``groupBy().agg()`` over the facts (partial aggregation on the map
side, so a plan holding a tenth of the rows costs no more than any other),
then merged with its stored rows by one full outer join on the key.
Dimensions are processed parents first (plan before portfolio), and all of
them share one long layout so that provenance reports and review lists are
single aggregates over one table.

Stored rows carry ``_source = 'authoritative'``; rows the backfill adds
carry ``'auto_derived'``, the run time and the fact domain, and always need
review.  Tags (``yyMM`` of the first month plus a label) merge into stored
rows even when nothing else changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.operators.aggregates import (agg_concat_distinct, agg_count_distinct, agg_first, agg_max_by,
                                              merge_tags, mode_with_weight, nonblank, yymm_tag)
from pensionlake.operators.loads import latest_per_key

AUTHORITATIVE = "authoritative"
AUTO_DERIVED = "auto_derived"
DIMENSION_ORDER = ("plan", "portfolio", "product_line", "branch", "customer")
# Long layout shared by every dimension.
ATTRIBUTES = ("name", "parent_key", "category", "company_id", "detail", "first_month")
DIMENSION_COLUMNS = ("dimension", "key", *ATTRIBUTES, "_source", "_needs_review", "_derived_at",
                     "_derived_from_domain", "tags")
LONG_SCHEMA = ("dimension string, key string, name string, parent_key string, category string, "
               "company_id string, detail string, first_month date, tags array<string>")
LOAD_MODES = ("insert_missing", "fill_nulls")
TEMP_ID_PREFIX = "IN"


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is derived from facts: its key column and one
    aggregate per attribute (missing attributes are null)."""
    name: str
    key: str
    aggregates: Callable[[], dict[str, Column]]
    category_mode: tuple[str, str] | None = None   # (column, weight): weighted most frequent value


def _plan_aggs() -> dict[str, Column]:
    return {"name": agg_first("plan_name"), "company_id": agg_max_by("company_id", "closing_aum"),
            "detail": agg_first("branch_code"), "first_month": F.min("month")}


def _portfolio_aggs() -> dict[str, Column]:
    return {"name": agg_first("portfolio_name"), "parent_key": agg_max_by("plan_code", "closing_aum"),
            "category": agg_first("portfolio_type"), "first_month": F.min("month")}


def _product_line_aggs() -> dict[str, Column]:
    return {"name": agg_first("business_type"), "first_month": F.min("month")}


def _branch_aggs() -> dict[str, Column]:
    return {"first_month": F.min("month")}


def _customer_aggs() -> dict[str, Column]:
    return {"name": agg_max_by("customer_name", "closing_aum"), "company_id": F.min("company_id"),
            "category": agg_concat_distinct("product_line_code", "+"),
            "detail": agg_count_distinct("plan_code").cast("string"), "first_month": F.min("month")}


DEFAULT_SPECS = (
    DimensionSpec("plan", "plan_code", _plan_aggs, category_mode=("plan_type", "closing_aum")),
    DimensionSpec("portfolio", "portfolio_code", _portfolio_aggs),
    DimensionSpec("product_line", "product_line_code", _product_line_aggs),
    DimensionSpec("branch", "branch_code", _branch_aggs),
    DimensionSpec("customer", "company_id", _customer_aggs),
)


def _long(df: DataFrame, dimension: str) -> DataFrame:
    """Project a per-dimension frame onto the shared attribute layout."""
    have = set(df.columns)
    cols = [F.lit(dimension).alias("dimension"), F.col("key").cast("string").alias("key")]
    for a in ATTRIBUTES:
        if a == "first_month":
            cols.append((F.col(a) if a in have else F.lit(None)).cast("date").alias(a))
        else:
            cols.append((F.col(a) if a in have else F.lit(None)).cast("string").alias(a))
    cols.append((F.col("tags") if "tags" in have else F.array()).cast("array<string>").alias("tags"))
    return df.select(*cols)


def derive_candidates(facts: DataFrame, spec: DimensionSpec, tag_label: str) -> DataFrame:
    """One candidate row per non-blank key of the facts, in the long layout."""
    key = nonblank(spec.key)
    base = facts.filter(key.isNotNull()).withColumn("__key", key)
    out = base.groupBy("__key").agg(*[e.alias(n) for n, e in spec.aggregates().items()])
    if spec.category_mode:
        col, weight = spec.category_mode
        mode = mode_with_weight(base, ["__key"], col, weight, out="category")
        out = out.join(mode, "__key", "left")
    out = out.withColumnRenamed("__key", "key")
    out = out.withColumn("tags", F.array(yymm_tag(F.col("first_month"), tag_label)))
    return _long(out, spec.name)


def stored_dimension(df: DataFrame, dimension: str, key: str, attrs: Mapping[str, str]) -> DataFrame:
    """Authoritative rows of one dimension from a reference table.

    ``attrs`` maps layout attributes to the source table's columns.
    """
    renamed = df.select(F.col(key).alias("key"), *[F.col(src).alias(dst) for dst, src in attrs.items()])
    return _long(renamed.filter(nonblank("key").isNotNull()), dimension)


def registry_dimensions(registry: DataFrame) -> dict[str, DataFrame]:
    """Plan and portfolio dimensions from the registry's newest record per key."""
    order = ("updated_at", "record_id")
    plans = latest_per_key(registry.filter(F.col("kind") == "plan"), ["plan_code"], order)
    ports = latest_per_key(registry.filter(F.col("kind") == "portfolio"), ["portfolio_code"], order)
    return {
        "plan": stored_dimension(plans, "plan", "plan_code",
                                 {"name": "plan_name", "category": "plan_type", "company_id": "company_id",
                                  "detail": "branch_code"}),
        "portfolio": stored_dimension(ports, "portfolio", "portfolio_code",
                                      {"name": "portfolio_name", "parent_key": "plan_code",
                                       "category": "portfolio_type"}),
    }


def code_map_dimensions(code_maps: DataFrame) -> dict[str, DataFrame]:
    """Product-line and branch dimensions from the fixed code tables.

    A branch code named by several spellings takes the one with the
    smallest priority, then the smallest map id.
    """
    lines = code_maps.filter(F.col("map_name") == "product_line")
    branches = (code_maps.filter(F.col("map_name") == "branch")
                .groupBy(F.col("value").alias("code"))
                .agg(F.min_by("key", F.struct("priority", "map_id")).alias("name")))
    return {
        "product_line": stored_dimension(lines, "product_line", "key", {"name": "value"}),
        "branch": stored_dimension(branches, "branch", "code", {"name": "name"}),
    }


def merge_dimension(stored: DataFrame, candidates: DataFrame, mode: str, derived_at: dt.datetime,
                    domain: str) -> DataFrame:
    """Merge one dimension's candidates into its stored rows.

    ``insert_missing`` adds keys not yet stored and leaves stored values
    alone; ``fill_nulls`` also fills stored nulls from the candidate.  In
    both modes tags are set-merged.  ``action`` says kept, inserted or
    updated (an update is a filled value or a new tag).
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    s = stored.withColumn("__in_s", F.lit(True)).alias("s")
    c = candidates.withColumn("__in_c", F.lit(True)).alias("c")
    j = s.join(c, (F.col("s.dimension") == F.col("c.dimension")) & (F.col("s.key") == F.col("c.key")),
               "full_outer")
    in_s, in_c = F.col("s.__in_s").isNotNull(), F.col("c.__in_c").isNotNull()
    attrs = []
    changed = F.lit(False)
    for a in ATTRIBUTES:
        sv, cv = F.col(f"s.{a}"), F.col(f"c.{a}")
        if mode == "fill_nulls":
            value = F.when(in_s, F.coalesce(sv, cv)).otherwise(cv)
            changed = changed | (in_s & sv.isNull() & cv.isNotNull())
        else:
            value = F.when(in_s, sv).otherwise(cv)
        attrs.append(value.alias(a))
    tags = F.when(in_s, merge_tags(F.col("s.tags"), F.col("c.tags"))).otherwise(F.col("c.tags"))
    new_tag = in_s & in_c & (F.size(F.array_except(F.coalesce(F.col("c.tags"), F.array()),
                                                   F.coalesce(F.col("s.tags"), F.array()))) > 0)
    stored_source = F.coalesce(F.col("s._source"), F.lit(AUTHORITATIVE))
    return j.select(
        F.coalesce(F.col("s.dimension"), F.col("c.dimension")).alias("dimension"),
        F.coalesce(F.col("s.key"), F.col("c.key")).alias("key"),
        *attrs,
        F.when(in_s, stored_source).otherwise(F.lit(AUTO_DERIVED)).alias("_source"),
        F.when(in_s, F.coalesce(F.col("s._needs_review"), F.lit(False))).otherwise(F.lit(True))
        .alias("_needs_review"),
        F.when(in_s, F.col("s._derived_at")).otherwise(F.lit(derived_at)).cast("timestamp").alias("_derived_at"),
        F.when(in_s, F.col("s._derived_from_domain")).otherwise(F.lit(domain)).alias("_derived_from_domain"),
        F.array_sort(tags).alias("tags"),
        F.when(~in_s, F.lit("inserted")).when(in_c & (changed | new_tag), F.lit("updated"))
        .otherwise(F.lit("kept")).alias("action"))


def _with_provenance(df: DataFrame) -> DataFrame:
    """Give a stored frame the provenance columns it may lack."""
    defaults = {"_source": F.lit(AUTHORITATIVE), "_needs_review": F.lit(False),
                "_derived_at": F.lit(None).cast("timestamp"), "_derived_from_domain": F.lit(None).cast("string")}
    return df.withColumns({k: v for k, v in defaults.items() if k not in df.columns})


def backfill_dimensions(facts: DataFrame, stored: Mapping[str, DataFrame], derived_at: dt.datetime,
                        domain: str, mode: str = "insert_missing",
                        specs: Sequence[DimensionSpec] = DEFAULT_SPECS, tag_label: str = "新建") -> DataFrame:
    """Every dimension's next state after backfilling from ``facts``, parents first.

    ``facts`` has the gold fact columns (plan, portfolio, product line,
    branch and company codes, names, month, closing assets, row id).
    ``stored`` maps a dimension name to its stored rows in the long layout;
    an absent dimension starts empty.  A portfolio whose parent plan is in
    neither the stored nor the derived plans is flagged for review.
    """
    by_name = {s.name: s for s in specs}
    ordered = [by_name[n] for n in DIMENSION_ORDER if n in by_name] + \
              [s for s in specs if s.name not in DIMENSION_ORDER]
    empty = facts.sparkSession.createDataFrame([], LONG_SCHEMA)
    results: dict[str, DataFrame] = {}
    for spec in ordered:
        cand = derive_candidates(facts, spec, tag_label)
        base = _with_provenance(stored.get(spec.name, empty.withColumn("dimension", F.lit(spec.name))))
        results[spec.name] = merge_dimension(base, cand, mode, derived_at, domain)
    if "portfolio" in results and "plan" in results:
        plan_keys = results["plan"].select(F.col("key").alias("__plan"), F.lit(True).alias("__known"))
        port = results["portfolio"].join(plan_keys, F.col("parent_key") == F.col("__plan"), "left")
        orphan = F.col("parent_key").isNotNull() & F.col("__known").isNull()
        results["portfolio"] = port.withColumn(
            "_needs_review", F.col("_needs_review") | orphan).drop("__plan", "__known")
    customers = results.get("customer")
    if customers is not None:
        results["customer"] = customers.withColumn(
            "_needs_review", F.col("_needs_review") | F.col("key").startswith(TEMP_ID_PREFIX))
    out = None
    for name in [s.name for s in ordered]:
        part = results[name].select(*DIMENSION_COLUMNS, "action")
        out = part if out is None else out.unionByName(part)
    return out


def provenance_metrics(dims: DataFrame, derived_limit: float = 0.10, review_limit: int = 100) -> DataFrame:
    """Per dimension: authoritative, derived and needs-review counts, the span of
    derivation times, contributing domains, and the two alerts."""
    derived = F.col("_source") == AUTO_DERIVED
    agg = dims.groupBy("dimension").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("_source") == AUTHORITATIVE).alias("authoritative"),
        F.count_if(derived).alias("derived"),
        F.count_if(F.col("_needs_review")).alias("needs_review"),
        F.min("_derived_at").alias("oldest_derived"), F.max("_derived_at").alias("newest_derived"),
        F.array_sort(F.collect_set("_derived_from_domain")).alias("domains"))
    share = F.when(F.col("rows") > 0, F.col("derived") / F.col("rows")).otherwise(F.lit(0.0))
    return agg.select("dimension", "rows", "authoritative", "derived", "needs_review", "oldest_derived",
                      "newest_derived", "domains", share.alias("derived_share"),
                      (share > derived_limit).alias("derived_alert"),
                      (F.col("needs_review") > review_limit).alias("review_alert"))


def pending_review(dims: DataFrame, exclude: Sequence[str] = ("company_id",)) -> DataFrame:
    """Rows that need review, newest first, without the excluded (sensitive) columns."""
    return (dims.filter(F.col("_needs_review"))
            .drop(*[c for c in exclude if c in dims.columns])
            .orderBy(F.col("_derived_at").desc_nulls_last(), "dimension", "key"))
