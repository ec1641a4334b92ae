"""Dimension derivation from facts, with one aggregate chosen per column.

Every aggregate here is an ordinary Spark aggregate (``min_by``, ``max_by``,
``count_distinct``, ``listagg``) so it combines partially on the map side;
"first" and tie-breaks use an explicit order column because Spark rows have
no inherent order.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.text import strip_ws

NEW_TAG_LABEL = "新建"
STALE_DAYS = 90


def nonblank(c) -> Column:
    s = strip_ws(c)
    return F.when(s != "", s)


def agg_first(col, order: str = "row_id") -> Column:
    """First non-blank value by ``order``."""
    v = nonblank(col)
    return F.min_by(v, F.when(v.isNotNull(), F.col(order)))


def agg_max_by(col, weight: str, order: str = "row_id") -> Column:
    """Value on the heaviest row; ties and all-null weights go to the earliest row."""
    return F.max_by(F.col(col) if isinstance(col, str) else col,
                    F.struct(F.col(weight).isNotNull(), F.col(weight), -F.col(order)))


def agg_concat_distinct(col, sep: str = ",") -> Column:
    """Sorted distinct non-blank values joined by ``sep``; null when there are none."""
    vals = F.array_sort(F.collect_set(nonblank(col)))
    return F.when(F.size(vals) > 0, F.array_join(vals, sep))


def concat_distinct(df: DataFrame, keys: Sequence[str], value: Column, order: str = "row_id", sep: str = "+") -> DataFrame:
    """Per key, the distinct non-blank values joined as first seen by ``order`` (``first_seen``) and ``sorted``.

    Each value is reduced to its first place before the shuffle, so a key with very many
    rows sends only its distinct values.  Keys without a value have nulls.
    """
    firsts = df.withColumn("__value", nonblank(value)).groupBy(*keys, "__value").agg(F.min(order).alias("__first"))
    found = F.collect_list(F.when(F.col("__value").isNotNull(), F.struct("__first", "__value")))
    seen = firsts.groupBy(*keys).agg(F.sort_array(found)["__value"].alias("__seen"))

    def joined(values: Column) -> Column:
        return F.when(F.size(values) > 0, F.array_join(values, sep))

    return seen.select(*keys, joined(F.col("__seen")).alias("first_seen"), joined(F.array_sort("__seen")).alias("sorted"))


def agg_count_distinct(col) -> Column:
    """Exact distinct count of non-blank values; null (not 0) when there are none."""
    return F.nullif(F.count_distinct(nonblank(col)), F.lit(0))


def agg_template(template: str, fields: Sequence[str], order: str = "row_id") -> Column:
    """Fill ``{field}`` slots with each field's first non-null value as stored, or ''.

    Slots may stand in any order and repeat; braces around other names stay."""
    parts = re.split("(" + "|".join(re.escape("{" + f + "}") for f in fields) + ")", template) if fields else [template]
    slots = {"{" + f + "}": F.coalesce(F.min_by(f, F.when(F.col(f).isNotNull(), F.col(order))), F.lit("")) for f in fields}
    return F.concat(*[slots.get(part, F.lit(part)) for part in parts])


def mode_with_weight(df: DataFrame, keys: Sequence[str], col: str, weight: str,
                     order: str = "row_id", out: str | None = None) -> DataFrame:
    """Most frequent non-blank value per key; a tie goes to the value found on
    the heaviest row, then on the earliest row.  Two aggregates: per
    (key, value) and then per key."""
    out = out or col
    v = nonblank(col)
    per_value = (df.withColumn("__v", v).filter(F.col("__v").isNotNull())
                 .groupBy(*keys, "__v")
                 .agg(F.count("*").alias("__n"),
                      F.max(F.struct(F.coalesce(F.col(weight), F.lit(None)).isNotNull(), F.col(weight),
                                     -F.col(order))).alias("__best")))
    return per_value.groupBy(*keys).agg(F.max_by("__v", F.struct("__n", "__best")).alias(out))


def derive_dimension(facts: DataFrame, key: str, aggs: Mapping[str, Column]) -> DataFrame:
    """One candidate row per non-blank key with an aggregate per column."""
    return facts.filter(nonblank(key).isNotNull()).groupBy(key).agg(*[e.alias(n) for n, e in aggs.items()])


def yymm_tag(month: Column, label: str = NEW_TAG_LABEL) -> Column:
    return F.concat(F.date_format(month, "yyMM"), F.lit(label))


def derive_plan_dimension(facts: DataFrame) -> DataFrame:
    """Plan candidates: name, most frequent type, company count, first month, tag.

    ``facts`` carries the typed fact columns plus the raw plan_name and
    plan_type of each row.
    """
    base = derive_dimension(facts, "plan_code", {
        "plan_name": agg_first("plan_name"),
        "company_count": F.count_distinct("company_id"),
        "first_month": F.min("month"),
    })
    mode = mode_with_weight(facts.filter(nonblank("plan_code").isNotNull()), ["plan_code"],
                            "plan_type", "aum")
    return (base.join(mode, "plan_code", "left")
            .select("plan_code", "plan_name", "plan_type", "company_count", "first_month",
                    yymm_tag(F.col("first_month")).alias("tag")))


def merge_tags(stored: Column, new: Column) -> Column:
    """Set-merge of tag arrays, sorted."""
    return F.array_sort(F.array_union(F.coalesce(stored, F.array().cast("array<string>")),
                                      F.coalesce(new, F.array().cast("array<string>"))))


def coverage(facts: DataFrame, fk: str, reference: DataFrame, ref_col: str) -> DataFrame:
    """Distinct, covered and missing values of one foreign key against a reference."""
    vals = facts.select(nonblank(fk).alias("v")).filter(F.col("v").isNotNull()).distinct()
    ref = reference.select(F.col(ref_col).alias("v")).distinct().withColumn("__hit", F.lit(True))
    j = vals.join(ref, "v", "left")
    missing = F.when(F.col("__hit").isNull(), F.col("v"))
    return j.agg(F.count("*").alias("distinct"), F.count_if(F.col("__hit").isNotNull()).alias("covered"),
                 F.array_sort(F.collect_list(missing)).alias("missing_values")).select(
        F.lit(fk).alias("fk"), "distinct", "covered", (F.col("distinct") - F.col("covered")).alias("missing"),
        "missing_values")


def profile_freshness(profiles: DataFrame, as_of: dt.datetime, days: int = STALE_DAYS) -> DataFrame:
    """Fresh, stale and never-updated profile counts, and the stale ids."""
    cutoff = as_of - dt.timedelta(days=days)
    stale = F.col("updated_at") < F.lit(cutoff)
    never = F.col("updated_at").isNull()
    return profiles.agg(
        F.count_if(~never & ~stale).alias("fresh"), F.count_if(stale).alias("stale"),
        F.count_if(never).alias("never_updated"),
        F.array_sort(F.collect_list(F.when(stale, F.col("company_id")))).alias("stale_ids"))
