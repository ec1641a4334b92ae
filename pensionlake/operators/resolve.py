"""Resolving feed rows to company ids, and feeding what was learned back.

The cascade runs on the *distinct* pairs of plan code and customer name of a
frame, not on every row: overrides, index and registry are joined to that much
smaller set, and the decision is joined back to the rows once.  Every lookup
side is reduced to one row per key first, so the row count never changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.functions.hashing import temp_company_id
from pensionlake.functions.registry_json import hit_fields
from pensionlake.functions.text import is_blank, normalize_account_no, normalize_plan_code, strip_ws
from pensionlake.operators.identity import PLACEHOLDER_IDS, TEMP_ID_PREFIX, match_score, resolve_overrides
from pensionlake.operators.loads import write_version
from pensionlake.operators.lookups import code_map, lookup
from pensionlake.operators.name_matching import closest_names
from pensionlake.operators.names import normalize_names

# Index tiers tried in order: (lookup type, key column of the key set).
INDEX_TIERS = (("plan_code", "__k_plan"), ("customer_name", "__k_name"),
               ("plan_customer", "__k_plan_name"), ("former_name", "__k_name"))
REGISTRY_CACHE_FLOOR = Decimal("0.60")
LEGACY_DEFAULT_ID = "600866980"
# Confidences of learned mappings, and the floor below which none is kept.
LEARNED_CONFIDENCE = {"plan_code": Decimal("0.95"), "plan_customer": Decimal("0.90"),
                      "customer_name": Decimal("0.85")}
LEARN_FLOOR = Decimal("0.80")
LEARN_MIN_ID_DIGITS = 10


def valid_company_id(c) -> Column:
    """A usable id: non-blank, not a placeholder and not a temporary id."""
    c = F.col(c) if isinstance(c, str) else c
    s = strip_ws(c)
    return (c.isNotNull() & (s != "") & ~F.upper(s).isin(*PLACEHOLDER_IDS)
            & ~(s.startswith(TEMP_ID_PREFIX) & ~s.rlike(r"^\d+$")))


def index_lookup(index: DataFrame, lookup_type: str) -> DataFrame:
    """One row per key of one lookup type: best valid id (highest confidence,
    then smallest id), the index entry that holds it, and whether placeholder
    ids were found."""
    rows = (index.filter(F.col("lookup_type") == lookup_type).withColumn("__key", strip_ws("lookup_key"))
            .filter(F.col("__key") != ""))
    valid = valid_company_id("company_id")
    found = F.struct(strip_ws("company_id").alias("id"), F.col("confidence").alias("conf"), F.col("index_id").alias("entry"))
    best = F.min_by(F.when(valid, found),
                    F.when(valid, F.struct((-F.col("confidence")).alias("c"), F.col("company_id").alias("i"), "index_id")))
    return (rows.groupBy("__key").agg(best.alias("__best"), F.max((~valid).cast("int")).alias("__bad"))
            .select("__key", F.col("__best.id").alias("id"), F.col("__best.conf").alias("conf"),
                    F.col("__best.entry").alias("entry"), "__bad"))


def resolve_index(keys: DataFrame, index: DataFrame) -> DataFrame:
    """Index tiers over a key set; adds index_id (the company), index_tier, index_entry
    (the entry's own id), index_confidence and decision_path."""
    out = keys
    paths = []
    for lookup_type, key_col in INDEX_TIERS:
        t = index_lookup(index, lookup_type).select(
            F.col("__key").alias(f"__j_{lookup_type}"), F.col("id").alias(f"__id_{lookup_type}"),
            F.col("conf").alias(f"__cf_{lookup_type}"), F.col("entry").alias(f"__en_{lookup_type}"),
            F.col("__bad").alias(f"__bd_{lookup_type}"))
        out = out.join(t, out[key_col] == t[f"__j_{lookup_type}"], "left").drop(f"__j_{lookup_type}")
        state = (F.when(F.col(f"__id_{lookup_type}").isNotNull(), F.lit("HIT"))
                 .when(F.col(f"__bd_{lookup_type}") == 1, F.lit("INVALID")).otherwise(F.lit("MISS")))
        paths.append((lookup_type, state))
    ids = [F.col(f"__id_{t}") for t, _ in INDEX_TIERS]
    tier = F.coalesce(*[F.when(F.col(f"__id_{t}").isNotNull(), F.lit(t)) for t, _ in INDEX_TIERS])
    conf = F.coalesce(*[F.col(f"__cf_{t}") for t, _ in INDEX_TIERS])
    # The path lists each tier tried, up to and including the first hit.
    steps = []
    hit_before = F.lit(False)
    for t, state in paths:
        steps.append(F.when(~hit_before, F.concat(F.lit(f"{t}:"), state)))
        hit_before = hit_before | F.col(f"__id_{t}").isNotNull()
    entry = F.coalesce(*[F.when(F.col(f"__id_{t}").isNotNull(), F.col(f"__en_{t}")) for t, _ in INDEX_TIERS])
    out = out.select(*keys.columns, F.coalesce(*ids).alias("index_id"), tier.alias("index_tier"),
                     entry.alias("index_entry"),
                     conf.alias("index_confidence"), F.concat_ws(">", *steps).alias("decision_path"))
    return out


def registry_matches(profiles: DataFrame) -> DataFrame:
    """Registry answers keyed by normalised company name: id and match confidence."""
    hits = profiles.select("company_id", "company_name", hit_fields("search_json")["match_type"].alias("match_type"))
    named = normalize_names(hits, "company_name", "__k_name")
    return (named.filter(F.col("__k_name") != "")
            .groupBy("__k_name").agg(F.min_by(F.struct("company_id", "match_type"), "company_id").alias("r"))
            .select("__k_name", F.col("r.company_id").alias("registry_id"),
                    match_score(F.coalesce(F.col("r.match_type"), F.lit("?"))).alias("registry_confidence")))


FUZZY_CONFIDENCE = 0.80
#: An approximate match may differ in one of so many characters.
LETTERS_PER_ERROR = 5


def resolve_registry(unresolved: DataFrame, registry: DataFrame, budget: int | None = None, max_errors: int = 0) -> DataFrame:
    """Look each distinct unresolved name up once, in first-seen order, up to ``budget``.

    ``unresolved`` has __k_name and __first (the first row id a name was
    seen at).  A budget caps calls to an external service; without one every
    name is looked up.  With ``max_errors``, names without an equal entry get
    the closest one within so many typing errors, at a lower confidence.
    """
    firsts = (unresolved.filter(F.col("__k_name") != "").groupBy("__k_name")
              .agg(F.min("__first").alias("__first")))
    chosen = firsts if budget is None else firsts.orderBy("__first", "__k_name").limit(budget)
    equal = chosen.join(registry, "__k_name", "inner").select("__k_name", "registry_id", "registry_confidence")
    if not max_errors:
        return equal
    rest = chosen.join(registry, "__k_name", "left_anti").select(F.col("__k_name").alias("name"))
    near = closest_names(rest, registry.select(F.col("__k_name").alias("alias"), F.col("registry_id").alias("company_id")), max_errors)
    near = near.filter(F.col("distance") * LETTERS_PER_ERROR <= F.length("name"))
    return equal.unionByName(near.select(F.col("name").alias("__k_name"), F.col("company_id").alias("registry_id"),
                                         F.lit(FUZZY_CONFIDENCE).cast("decimal(3,2)").alias("registry_confidence")))


def resolve_companies(rows: DataFrame, code_maps: DataFrame, index: DataFrame, profiles: DataFrame,
                      salt: str, budget: int | None = None, plan_col: str = "plan_code",
                      name_col: str = "customer_name", id_col: str = "company_code",
                      order_col: str = "row_id", registry: DataFrame | None = None) -> DataFrame:
    """The full cascade: overrides, index, valid id on the row, registry, temporary id.

    Adds company_id, resolved_by, normalized_name and decision_path.
    ``registry`` is :func:`registry_matches` of ``profiles`` when already
    built (a job resolving several feeds builds it once).
    """
    own = F.when(valid_company_id(id_col), F.upper(strip_ws(id_col)))
    pairs = (rows.groupBy(F.col(plan_col).alias("__plan"), F.col(name_col).alias("__name"))
             .agg(F.min(F.when(own.isNull(), F.col(order_col))).alias("__first")))
    pairs = resolve_overrides(write_version(rows.sparkSession, pairs, "company_keys"), code_maps, "__plan", "__name")
    pairs = normalize_names(pairs, "__name", "normalized_name")
    pairs = (pairs.withColumn("__k_plan", F.coalesce(normalize_plan_code("__plan"), F.lit("")))
             .withColumn("__k_name", F.col("normalized_name")))
    pairs = resolve_index(pairs.withColumn("__k_plan_name", F.concat_ws("|", "__k_plan", "__k_name")), index)
    pending = pairs.filter(F.coalesce("override_id", "index_id").isNull() & F.col("__first").isNotNull())
    reg = resolve_registry(pending, registry if registry is not None else registry_matches(profiles), budget)
    unknown = F.coalesce("override_id", "index_id", "registry_id").isNull() & F.col("__first").isNotNull()
    found = (pairs.join(reg, "__k_name", "left")
             .withColumn("temp_id", F.when(unknown, temp_company_id(F.nullif(F.col("normalized_name"), F.lit("")), salt)))
             .drop("__first", "__k_plan", "__k_name", "__k_plan_name"))
    # Hashing the few, distinct keys saves sorting the many, wide rows.
    df = rows.join(found.hint("shuffle_hash"), F.col(plan_col).eqNullSafe(F.col("__plan")) & F.col(name_col).eqNullSafe(F.col("__name")), "left")
    df, own = df.withColumn("__own", own), F.col("__own")
    before_registry = F.coalesce(F.col("override_id"), F.col("index_id"), own)
    registry_id = F.when(before_registry.isNull(), F.col("registry_id"))
    company = F.coalesce(before_registry, registry_id, F.col("temp_id"))
    resolved_by = (F.when(F.col("override_id").isNotNull(), F.col("override_tier"))
                   .when(F.col("index_id").isNotNull(), F.concat(F.lit("index:"), F.col("index_tier")))
                   .when(own.isNotNull(), F.lit("row_id"))
                   .when(registry_id.isNotNull(), F.lit("registry"))
                   .when(F.col("temp_id").isNotNull(), F.lit("temp_id")))
    return (df.withColumn("company_id", company).withColumn("resolved_by", resolved_by)
            .drop("__plan", "__name", "__own", "override_id", "override_tier",
                  "index_id", "index_tier", "index_confidence", "registry_id", "registry_confidence", "temp_id"))


def resolve_companies_legacy(rows: DataFrame, index: DataFrame, code_maps: DataFrame,
                             plan_col: str = "plan_code", account_col: str = "group_customer_no",
                             name_col: str = "customer_name", account_name_col: str = "account_name",
                             id_col: str = "company_code", default_id: str = LEGACY_DEFAULT_ID) -> DataFrame:
    """Older cascade: plan, account number, hard-coded plan (nameless rows,
    with a default id), customer name, account name.

    The account-number table is learned from rows that carry a real id.
    """
    def idx(t: str) -> DataFrame:
        return index_lookup(index, t).select(F.col("__key").alias("key"), F.col("id").alias("value"))

    acct = normalize_account_no(strip_ws(account_col))
    accounts = (rows.filter(valid_company_id(id_col) & ~is_blank(account_col))
                .groupBy(acct.alias("key")).agg(F.min(F.upper(strip_ws(id_col))).alias("value")))
    df = lookup(rows, idx("plan_code"), normalize_plan_code(plan_col), "__l1")
    df = lookup(df, accounts, acct, "__l2")
    df = lookup(df, code_map(code_maps, "hardcoded_plan"), normalize_plan_code(plan_col), "__l3")
    df = lookup(df, idx("customer_name"), strip_ws(name_col), "__l4")
    df = lookup(df, idx("customer_name"), strip_ws(account_name_col), "__l5")
    nameless = is_blank(name_col)
    step3 = F.when(nameless, F.coalesce(F.col("__l3"), F.lit(default_id)))
    company = F.coalesce(F.col("__l1"), F.col("__l2"), step3, F.col("__l4"), F.col("__l5"))
    return df.withColumn("company_id", company).drop("__l1", "__l2", "__l3", "__l4", "__l5")


def single_plan_owners(registry: DataFrame) -> DataFrame:
    """plan_code (key) and company (value) of single-employer plans, by their newest record."""
    plans = registry.filter(F.col("kind") == "plan")
    newest = F.max_by(F.struct("plan_type", "company_id"), F.struct(F.col("updated_at").isNotNull(), "updated_at", "record_id"))
    return (plans.groupBy(F.col("plan_code").alias("key")).agg(newest.alias("r"))
            .filter((F.col("r.plan_type") == "单一计划") & ~is_blank("r.company_id") & ~F.col("key").startswith("AN"))
            .select("key", F.col("r.company_id").alias("value")))


def repair_company_ids(missing: DataFrame, owners: DataFrame, code_maps: DataFrame, aliases: DataFrame,
                       plan_col: str = "plan_code", name_col: str = "customer_name", default_id: str = "0000000000") -> DataFrame:
    """Company ids for stored rows without one: ``company_id`` and ``repaired_by``.

    A single-employer plan gives its owner; a row without a name its hard-coded plan's
    company or the default; any other row the company registered under its exact
    name.  ``owners`` comes from :func:`single_plan_owners`, ``aliases`` has alias and company_id.
    """
    plan = normalize_plan_code(plan_col)
    df = lookup(missing.withColumn("repaired_by", F.lit(None).cast("string")), owners, plan, "by_plan")
    df = lookup(df, code_map(code_maps, "hardcoded_plan"), plan, "by_fixed_plan")
    df = lookup(df, aliases.select(F.col("alias").alias("key"), F.col("company_id").alias("value")), strip_ws(name_col), "by_name")
    nameless = is_blank(name_col)
    company = F.coalesce("by_plan", F.when(nameless, F.coalesce("by_fixed_plan", F.lit(default_id))), "by_name")
    by = F.when(F.col("by_plan").isNotNull(), "plan").when(nameless, "nameless").when(F.col("by_name").isNotNull(), "name")
    return df.withColumn("company_id", company).withColumn("repaired_by", by).drop("by_plan", "by_fixed_plan", "by_name")


def backflow_mappings(resolved: DataFrame, plan_col: str = "plan_code", source_domain: str = "annuity_performance"
                      ) -> DataFrame:
    """Rows resolved by their own real id yield plan and name mappings at 1.00."""
    own = resolved.filter((F.col("resolved_by") == "row_id") & valid_company_id("company_id"))
    stacked = own.select(
        "company_id", normalize_plan_code(plan_col).alias("__plan"), F.col("normalized_name").alias("__name"))
    pairs = stacked.select("company_id", F.explode(F.array(
        F.struct(F.lit("plan_code").alias("lookup_type"), F.col("__plan").alias("lookup_key")),
        F.struct(F.lit("customer_name").alias("lookup_type"), F.col("__name").alias("lookup_key")),
        F.struct(F.lit("plan_customer").alias("lookup_type"),
                 F.concat_ws("|", "__plan", "__name").alias("lookup_key")))).alias("m"))
    out = (pairs.select("m.lookup_type", "m.lookup_key", "company_id")
           .filter(F.col("lookup_key").isNotNull() & (F.col("lookup_key") != "") & ~F.col("lookup_key").endswith("|")
                   & ~F.col("lookup_key").startswith("|")))
    out = out.groupBy("lookup_key", "lookup_type").agg(F.min("company_id").alias("company_id"))
    return out.select("lookup_key", "lookup_type", "company_id",
                      F.lit(Decimal("1.00")).cast("decimal(3,2)").alias("confidence"),
                      F.lit("backflow").alias("source"), F.lit(source_domain).alias("source_domain"))


def learn_mappings(facts: DataFrame, plan_col: str = "plan_code", name_col: str = "normalized_name",
                   id_col: str = "company_id", confidences=LEARNED_CONFIDENCE, floor=LEARN_FLOOR,
                   min_digits: int = LEARN_MIN_ID_DIGITS) -> DataFrame:
    """Plan, plan+name and name mappings learned from rows with real numeric ids.

    A key seen with several ids keeps the most frequent one (ties: smallest).
    """
    real = facts.filter(F.col(id_col).rlike(rf"^\d{{{min_digits},}}$"))
    plan = normalize_plan_code(plan_col)
    name = F.col(name_col)
    cands = real.select(id_col, F.explode(F.array(
        F.struct(F.lit("plan_code").alias("t"), plan.alias("k")),
        F.struct(F.lit("plan_customer").alias("t"), F.concat_ws("|", plan, name).alias("k")),
        F.struct(F.lit("customer_name").alias("t"), name.alias("k")))).alias("m"))
    cands = cands.select(F.col("m.t").alias("lookup_type"), F.col("m.k").alias("lookup_key"), F.col(id_col).alias("cid"))
    cands = cands.filter((F.col("lookup_key") != "") & ~F.col("lookup_key").startswith("|")
                         & ~F.col("lookup_key").endswith("|"))
    counts = cands.groupBy("lookup_type", "lookup_key", "cid").count()
    best = counts.groupBy("lookup_type", "lookup_key").agg(
        F.max_by("cid", F.struct("count", F.lit(0) - F.col("cid").cast("decimal(38,0)"))).alias("company_id"))
    conf = F.coalesce(*[F.when(F.col("lookup_type") == t, F.lit(c)) for t, c in confidences.items()])
    return (best.withColumn("confidence", conf.cast("decimal(3,2)"))
            .filter(F.col("confidence") >= F.lit(floor))
            .withColumn("source", F.lit("domain_learning")))


def record_index_hits(index: DataFrame, resolved: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One hit per resolved row on the index entry that resolved it; stamp the time."""
    hits = (resolved.filter(F.col("resolved_by").startswith("index:"))
            .groupBy(F.col("index_entry").alias("index_id")).agg(F.count("*").alias("__hits")))
    j = index.join(hits, "index_id", "left")
    return (j.withColumn("hit_count", (F.coalesce("hit_count", F.lit(0)) + F.coalesce("__hits", F.lit(0))).cast("int"))
            .withColumn("last_hit_at", F.when(F.col("__hits").isNotNull(), F.lit(as_of)).otherwise(F.col("last_hit_at")))
            .drop("__hits"))


def seed_index(sources: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Bootstrap name mappings from real ids; per normalised name the first
    source in the given order wins.  Each source frame has (name, company_id)."""
    parts = []
    for rank, (label, df) in enumerate(sources):
        named = normalize_names(df.select("name", "company_id"), "name", "lookup_key")
        parts.append(named.filter((F.col("lookup_key") != "") & valid_company_id("company_id"))
                     .select("lookup_key", "company_id", F.lit(rank).alias("__rank"), F.lit(label).alias("seed_source")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    best = allp.groupBy("lookup_key").agg(
        F.min_by(F.struct("company_id", "seed_source"), F.struct("__rank", "company_id")).alias("b"))
    return best.select("lookup_key", F.lit("customer_name").alias("lookup_type"), "b.company_id",
                       F.lit(Decimal("1.00")).cast("decimal(3,2)").alias("confidence"), "b.seed_source")
