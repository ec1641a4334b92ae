"""Company identity: override tables, the identity index and its upkeep.

The identity index maps (lookup_key, lookup_type) to a company id with a
confidence.  Every maintenance job here is a join or an aggregate keyed on
the index key; incoming mappings are reduced to one row per key before they
meet the index, so a repeated key can never multiply rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.registry_json import hit_fields, parse_labels
from pensionlake.functions.text import clean_text, is_blank, normalize_plan_code, strip_ws
from pensionlake.operators.lookups import code_map, lookup, with_expanded

EMPTY_MARK = "__EMPTY__"
# Override tiers, in the order they are tried.
OVERRIDE_TIERS = ("plan_override", "hardcoded_plan", "name_override")
# Company ids that stand for "no id".
PLACEHOLDER_IDS = ("N", "NA", "N/A", "NONE", "NULL", "NAN")
TEMP_ID_PREFIX = "IN"
INDEX_KEY = ("lookup_key", "lookup_type")
FORMER_NAME_CONFIDENCE = Decimal("0.90")
CURRENT_NAME_CONFIDENCE = Decimal("1.00")
# Confidence of a registry mapping by the match type of its first search hit.
MATCH_TYPE_SCORES = {"全称匹配": Decimal("1.00"), "模糊匹配": Decimal("0.80"), "拼音匹配": Decimal("0.60")}
OTHER_MATCH_SCORE = Decimal("0.70")
REGISTRY_SOURCE = "registry_api"


def resolve_overrides(df: DataFrame, code_maps: DataFrame, plan_col: str = "plan_code",
                      name_col: str = "customer_name") -> DataFrame:
    """Company id from configured overrides: plan, hard-coded plan, exact name.

    The first tier whose key matches decides; '__EMPTY__' resolves to '' and
    still stops the search.  Adds ``override_id`` and ``override_tier``.
    """
    plan_key = normalize_plan_code(plan_col)
    keys = {"plan_override": plan_key, "hardcoded_plan": plan_key, "name_override": clean_text(name_col)}
    out = df
    for tier in OVERRIDE_TIERS:
        out = lookup(out, code_map(code_maps, tier), keys[tier], f"__ov_{tier}")
    value = F.coalesce(*[F.col(f"__ov_{t}") for t in OVERRIDE_TIERS])
    tier = F.coalesce(*[F.when(F.col(f"__ov_{t}").isNotNull(), F.lit(t)) for t in OVERRIDE_TIERS])
    return (out.withColumn("override_id", F.when(value == EMPTY_MARK, F.lit("")).otherwise(value))
            .withColumn("override_tier", tier)
            .drop(*[f"__ov_{t}" for t in OVERRIDE_TIERS]))


def split_former_names(c: Column) -> Column:
    """Former names split on ',' or '，', trimmed, empty parts dropped."""
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), "[,，]"), lambda x: strip_ws(x))
    return F.filter(parts, lambda x: x != "")


def index_former_names(profiles: DataFrame) -> DataFrame:
    """Former names at 0.90; a name claimed by two or more companies is dropped."""
    pairs = (profiles.select(F.explode(split_former_names(F.col("former_names"))).alias("lookup_key"),
                             "company_id").distinct())
    unique = (pairs.groupBy("lookup_key").agg(F.count_distinct("company_id").alias("__n"),
                                              F.min("company_id").alias("company_id"))
              .filter(F.col("__n") == 1))
    return unique.select("lookup_key", F.lit("former_name").alias("lookup_type"), "company_id",
                         F.lit(FORMER_NAME_CONFIDENCE).cast("decimal(3,2)").alias("confidence"))


def build_alias_table(profiles: DataFrame) -> DataFrame:
    """One alias per name: current names at 1.00, former names at 0.90.

    The greater confidence wins; a tie goes to the smallest company id.
    """
    current = profiles.select(strip_ws("company_name").alias("alias"), "company_id",
                              F.lit(CURRENT_NAME_CONFIDENCE).cast("decimal(3,2)").alias("confidence"),
                              F.lit("current").alias("kind"))
    former = profiles.select(F.explode(split_former_names(F.col("former_names"))).alias("alias"),
                             "company_id",
                             F.lit(FORMER_NAME_CONFIDENCE).cast("decimal(3,2)").alias("confidence"),
                             F.lit("former").alias("kind"))
    cand = current.unionByName(former).filter((F.col("alias") != "") & ~is_blank("company_id"))
    best = F.min_by(F.struct("company_id", "confidence", "kind"),
                    F.struct((-F.col("confidence")).alias("c"), F.col("company_id").alias("i")))
    return (cand.groupBy("alias").agg(best.alias("__b"))
            .select("alias", "__b.company_id", "__b.confidence", "__b.kind"))


def mapping_conflicts(index: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Index keys and name overrides that map to more than one company id."""
    maps = (index.select("lookup_type", "lookup_key", "company_id")
            .unionByName(code_maps.filter(F.col("map_name") == "name_override")
                         .select(F.lit("name_override").alias("lookup_type"),
                                 F.col("key").alias("lookup_key"), F.col("value").alias("company_id"))))
    grouped = maps.groupBy("lookup_type", "lookup_key").agg(
        F.array_sort(F.collect_set("company_id")).alias("ids"))
    return grouped.withColumn("n_ids", F.size("ids")).filter(F.col("n_ids") >= 2)


def prune_reason(index: DataFrame) -> Column:
    cid, key = F.col("company_id"), strip_ws("lookup_key")
    return (F.when(F.upper(strip_ws(cid)).isin(*PLACEHOLDER_IDS), F.lit("placeholder_id"))
            .when(cid.startswith(TEMP_ID_PREFIX) & ~cid.rlike(r"^\d+$"), F.lit("temporary_id"))
            .when(key == "", F.lit("blank_key"))
            .when(key == cid, F.lit("self_key")))


def prune_index(index: DataFrame) -> DataFrame:
    """Each index row with the reason it is removed, or null when kept."""
    return index.withColumn("reason", prune_reason(index))


def pruned_index(index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows kept, counts by reason) of a pruning pass."""
    classified = prune_index(index)
    kept = classified.filter(F.col("reason").isNull()).drop("reason")
    counts = classified.filter(F.col("reason").isNotNull()).groupBy("reason").count()
    return kept, counts


LOG_KEY = ("lookup_type", "lookup_key")


def replay_log(log: DataFrame) -> DataFrame:
    """The identity index that a log of its changes leads to.

    Entries count in order of changed_at, then change_id.  A key's first entry gives
    its mapping; later ones add a hit each and replace it if their confidence is
    strictly greater (null is lowest).  An entry without a company_id removes the
    mapping.  So a key's state follows from the entries after its last removal: the
    most confident, and of those the first.  Both steps are aggregates that combine
    before the shuffle; no key's entries are gathered.
    """
    at = F.struct("changed_at", "change_id")
    removed = log.filter(F.col("company_id").isNull()).groupBy(*LOG_KEY).agg(F.max(at).alias("removed"))
    alive = log.join(removed, list(LOG_KEY), "left").filter(F.col("company_id").isNotNull() & (F.col("removed").isNull() | (at > F.col("removed"))))
    rank = F.struct(F.col("confidence").isNull(), -F.col("confidence"), "changed_at", "change_id")
    best = alive.groupBy(*LOG_KEY).agg(F.min_by(F.struct("company_id", "confidence", "source"), rank).alias("best"),
                                       (F.count("*") - 1).cast("int").alias("hit_count"))
    return best.select(*LOG_KEY, "best.company_id", "best.confidence", "best.source", "hit_count")


def without_source(log: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """(index as if ``source`` had never written, mappings that then disappear).

    ``changed`` marks keys that have another company now, or had none before.
    """
    full = replay_log(log).select(*LOG_KEY, F.col("company_id").alias("company_now"))
    rebuilt = replay_log(log.filter(F.col("source") != source))
    changed = ~F.col("company_id").eqNullSafe(F.col("company_now"))
    return (rebuilt.join(full, list(LOG_KEY), "left").withColumn("changed", changed).drop("company_now"),
            full.join(rebuilt, list(LOG_KEY), "left_anti"))


def match_score(match_type: Column) -> Column:
    expr = None
    for name, score in MATCH_TYPE_SCORES.items():
        cond = match_type == name
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.when(match_type.isNotNull(), F.lit(OTHER_MATCH_SCORE)).cast("decimal(3,2)")


def rescore_index(index: DataFrame, profiles: DataFrame) -> DataFrame:
    """Registry mappings rescored from the match type of the stored first hit."""
    hits = profiles.select("company_id", hit_fields("search_json")["match_type"].alias("__mt"))
    rows = (index.filter(F.col("source") == REGISTRY_SOURCE)
            .join(hits, "company_id", "inner")
            .filter(F.col("__mt").isNotNull()))
    score = match_score(F.col("__mt"))
    old = F.col("confidence")
    new = F.when(F.abs(score - old) < F.lit(Decimal("0.01")), old).otherwise(score).cast("decimal(3,2)")
    return rows.select("index_id", old.alias("old_confidence"), new.alias("new_confidence"),
                       (new != old).alias("changed"))


def extract_search_hits(profiles: DataFrame) -> DataFrame:
    """First registry search hit per profile: id, name, credit code, match type."""
    return profiles.select("company_id", *[c.alias(n) for n, c in hit_fields("search_json").items()])


def flatten_labels(profiles: DataFrame) -> DataFrame:
    """One row per label, with its category and an inherited company id."""
    cats = profiles.select("company_id", F.posexplode(parse_labels("labels_json").getField("labels"))
                           .alias("category_pos", "__cat"))
    first_id = F.try_element_at(F.filter(F.col("__cat.labels"),
                                     lambda x: F.coalesce(x.getField("companyId"), F.lit("")) != ""), F.lit(1))
    labs = cats.select("company_id", "category_pos", F.col("__cat.type").alias("category"),
                       first_id.getField("companyId").alias("__first"),
                       F.posexplode("__cat.labels").alias("label_pos", "__lab"))
    own = F.nullif(F.col("__lab.companyId"), F.lit(""))
    return labs.select(
        "company_id", F.col("category_pos").cast("int"), F.col("label_pos").cast("int"), "category",
        F.coalesce(own, F.col("__first"), F.col("company_id")).alias("label_company_id"),
        *[F.col(f"__lab.lv{i}Name").alias(f"lv{i}") for i in range(1, 5)])


def propagate_names(contracts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Renamed companies: profile names copied into contract rows."""
    names = profiles.select("company_id", F.col("company_name").alias("__profile_name"))
    joined = contracts.join(names, "company_id", "left")
    changed = F.col("__profile_name").isNotNull() & ~F.col("__profile_name").eqNullSafe(F.col("customer_name"))
    return (joined.withColumn("changed", changed)
            .withColumn("customer_name", F.when(changed, F.col("__profile_name")).otherwise(F.col("customer_name")))
            .drop("__profile_name"))


def renamed_plans(registry: DataFrame) -> DataFrame:
    """plan_code and newest name of the plans that the registry's log knows under several names."""
    plans = registry.filter((F.col("kind") == "plan") & F.col("plan_name").isNotNull())
    newest = F.max_by("plan_name", F.struct(F.col("updated_at").isNotNull(), "updated_at", "record_id"))
    return (plans.groupBy("plan_code").agg(F.count_distinct("plan_name").alias("names"), newest.alias("new_plan_name"))
            .filter(F.col("names") > 1).drop("names"))


def propagate_plan_names(rows: DataFrame, plans: DataFrame, lines: DataFrame) -> DataFrame:
    """Names of renamed plans and of product lines copied into contract or snapshot rows.

    ``plans`` comes from :func:`renamed_plans`; ``lines`` has key and value.  Only names
    that ``rows`` have are touched, and ``changed`` says whether any differs now.
    """
    out, changed, kept = rows, F.lit(False), rows.columns
    lines = lines.select(F.col("key").alias("product_line_code"), F.col("value").alias("new_product_line_name"))
    for name, code, table in (("plan_name", "plan_code", plans), ("product_line_name", "product_line_code", lines)):
        if name in kept:
            out = out.join(table, code, "left")
            new = F.coalesce(f"new_{name}", name)
            changed |= ~new.eqNullSafe(F.col(name))
            out = out.withColumn(f"new_{name}", new)
    names = [F.col(f"new_{c}").alias(c) if f"new_{c}" in out.columns else F.col(c) for c in kept]
    return out.select(*names, changed.alias("changed"))


def newest_per_index_key(index: DataFrame) -> DataFrame:
    """One row per (lookup_key, lookup_type): the greatest index_id."""
    cols = [c for c in index.columns if c not in INDEX_KEY]
    return (index.groupBy(*INDEX_KEY).agg(F.max_by(F.struct(*cols), "index_id").alias("__r"))
            .select(*INDEX_KEY, *[F.col(f"__r.{c}").alias(c) for c in cols]))


def split_by_created(index: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    return (index.filter(F.col("created_at") < F.lit(cutoff)),
            index.filter(~(F.col("created_at") < F.lit(cutoff))))


def merge_index(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Greater confidence wins; id and source move only on a strictly greater one.

    A key on both sides counts one more hit and keeps the stored index_id.
    """
    s = newest_per_index_key(stored).alias("s")
    i = newest_per_index_key(incoming).alias("i")
    j = s.join(i, list(INDEX_KEY), "full_outer")
    both = F.col("s.index_id").isNotNull() & F.col("i.index_id").isNotNull()
    only_s = F.col("i.index_id").isNull()
    gt = F.col("i.confidence") > F.col("s.confidence")

    def pick(c: str, both_expr: Column) -> Column:
        return (F.when(both, both_expr).when(only_s, F.col(f"s.{c}")).otherwise(F.col(f"i.{c}")).alias(c))

    return j.select(
        *INDEX_KEY,
        pick("index_id", F.col("s.index_id")),
        pick("company_id", F.when(gt, F.col("i.company_id")).otherwise(F.col("s.company_id"))),
        pick("confidence", F.greatest(F.col("s.confidence"), F.col("i.confidence"))),
        pick("source", F.when(gt, F.col("i.source")).otherwise(F.col("s.source"))),
        pick("hit_count", (F.col("s.hit_count") + 1).cast("int")))


def advance_marker(target: DataFrame, batch: DataFrame, marker: str = "last_hit_at") -> DataFrame:
    """Insert new keys; for a key on both sides only the marker moves, forward."""
    t = newest_per_index_key(target).alias("t")
    b = newest_per_index_key(batch).alias("b")
    j = t.join(b, list(INDEX_KEY), "full_outer")
    in_t = F.col("t.index_id").isNotNull()
    cols = [c for c in target.columns if c not in INDEX_KEY]
    out = [F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in cols if c != marker]
    moved = F.when(in_t, F.greatest(F.col(f"t.{marker}"), F.col(f"b.{marker}"))).otherwise(F.col(f"b.{marker}"))
    return j.select(*INDEX_KEY, *out, moved.alias(marker))


def fill_plan_from_contracts(rows: DataFrame, contracts: DataFrame, code_maps: DataFrame,
                             plan_col: str = "plan_code") -> DataFrame:
    """Blank plan codes of win/loss rows filled from the company's contracts.

    Pooled plans prefer the smallest P code, single plans the smallest S
    code, otherwise the smallest code of the same company and product line.
    The contracts are reduced to one row per (company, product line) first,
    so the join cannot fan out.
    """
    df = with_expanded(rows, code_maps, "business_type", "__bt")
    df = with_expanded(df, code_maps, "plan_type", "__pt")
    df = lookup(df, code_map(code_maps, "business_type"), F.col("__bt"), "__pl")
    per_key = contracts.groupBy(F.col("company_id").alias("__cid"), F.col("product_line_code").alias("__pl")).agg(
        F.min(F.when(F.col("plan_code").startswith("P"), F.col("plan_code"))).alias("__min_p"),
        F.min(F.when(F.col("plan_code").startswith("S"), F.col("plan_code"))).alias("__min_s"),
        F.min("plan_code").alias("__min_any"))
    df = df.withColumn("__cid", F.when(~is_blank("company_id"), strip_ws("company_id")))
    joined = df.join(per_key, ["__cid", "__pl"], "left")
    preferred = (F.when(F.col("__pt") == "集合计划", F.col("__min_p"))
                 .when(F.col("__pt") == "单一计划", F.col("__min_s")))
    filled = F.coalesce(preferred, F.col("__min_any"))
    return (joined.withColumn(plan_col, F.when(~is_blank(plan_col), F.col(plan_col)).otherwise(filled))
            .drop("__bt", "__pt", "__pl", "__cid", "__min_p", "__min_s", "__min_any"))
