"""Named name-normalisation and company-resolution jobs over the feeds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pensionlake.functions.registry_json import hit_fields
from pensionlake.functions.text import is_blank, normalize_plan_code, strip_ws
from pensionlake.operators import names, resolve
from pensionlake.operators.identity import build_alias_table
from pensionlake.operators.loads import write_version
from pensionlake.operators.stored_tables import StoredTable
from pensionlake.plans import duck as _d
from pensionlake.plans.feeds import DEFAULT_SALT
from pensionlake.plans.identity_jobs import BUILD_ALIAS_TABLE_SQL, NAME_SOURCES
from pensionlake.sources.tables import read_table
from pensionlake.streaming import lookup_queue

AS_OF = dt.datetime(2026, 1, 20)
NAME_FEEDS = (("asset_rows", "customer_name"), ("income_rows", "customer_name"),
              ("award_rows", "customer_full_name"), ("loss_rows", "customer_full_name"))
REGISTRY_BUDGET = 1000
TOP_UNKNOWN = 20


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Normalised customer names of every feed row (computed once per distinct name)."""
    frames = [read_table(spark, root, t).select(F.lit(t).alias("source_table"), "row_id",
                                                F.col(c).alias("customer_name"))
              for t, c in NAME_FEEDS]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return names.normalize_names(rows, "customer_name", "normalized_name")


def normalize_names_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Asset customer names cleaned by the older rules."""
    rows = read_table(spark, root, "asset_rows").select("row_id", "customer_name")
    return names.normalize_names_legacy(rows, "customer_name", "cleaned_name")


def abbreviate_names(spark: SparkSession, root: str) -> DataFrame:
    """Short names of registered companies."""
    profiles = read_table(spark, root, "company_profiles").select("company_id", "company_name")
    return names.abbreviate_names(profiles, "company_name", "short_name")


def _assets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asset_rows").select(
        "row_id", "plan_code", "customer_name", "company_code", "group_customer_no")


def resolved_assets(spark: SparkSession, root: str, budget: int | None = None) -> DataFrame:
    return resolve.resolve_companies(_assets(spark, root), read_table(spark, root, "code_maps"),
                                     read_table(spark, root, "company_index"),
                                     read_table(spark, root, "company_profiles"), DEFAULT_SALT, budget)


def resolve_companies(spark: SparkSession, root: str) -> DataFrame:
    """Company id and deciding tier of every asset row."""
    return resolved_assets(spark, root).select("row_id", "company_id", "resolved_by", "decision_path")


def resolve_index(spark: SparkSession, root: str) -> DataFrame:
    """Per asset row: the identity-index answer and the tiers tried."""
    rows = names.normalize_names(_assets(spark, root), "customer_name", "__k_name")
    rows = (rows.withColumn("__k_plan", F.coalesce(normalize_plan_code("plan_code"), F.lit("")))
            .withColumn("__k_plan_name", F.concat_ws("|", "__k_plan", "__k_name")))
    keys = rows.select("__k_plan", "__k_name", "__k_plan_name").distinct()
    hits = resolve.resolve_index(keys, read_table(spark, root, "company_index"))
    return (rows.join(hits, ["__k_plan", "__k_name", "__k_plan_name"], "left")
            .select("row_id", F.col("index_id").alias("company_id"), "index_tier", "index_confidence",
                    "decision_path"))


def resolve_registry(spark: SparkSession, root: str, budget: int = REGISTRY_BUDGET) -> DataFrame:
    """Unresolved asset names looked up once each against the stored registry answers,
    allowing for typing errors."""
    rows = names.normalize_names(_assets(spark, root), "customer_name", "__k_name")
    unresolved = rows.filter(~resolve.valid_company_id("company_code")).select(
        "__k_name", F.col("row_id").alias("__first"))
    registry = write_version(spark, resolve.registry_matches(read_table(spark, root, "company_profiles")), "registry_matches")
    found = resolve.resolve_registry(unresolved, registry, budget, max_errors=2)
    cacheable = F.col("registry_confidence") >= F.lit(resolve.REGISTRY_CACHE_FLOOR)
    return found.select(F.col("__k_name").alias("normalized_name"), "registry_id", "registry_confidence",
                        cacheable.alias("cache"))


def resolve_companies_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Company ids by the older cascade, with the default id for nameless rows."""
    rows = read_table(spark, root, "asset_rows").select(
        "row_id", "plan_code", "group_customer_no", "customer_name", "company_code",
        F.col("customer_name").alias("account_name"))
    out = resolve.resolve_companies_legacy(rows, read_table(spark, root, "company_index"),
                                           read_table(spark, root, "code_maps"))
    return out.select("row_id", "company_id")


def repair_company_ids(spark: SparkSession, root: str, tables: Mapping[str, StoredTable] | None = None) -> DataFrame:
    """Missing company ids of all four feeds filled in their stored rows.

    ``tables`` holds each feed's stored rows by table name; without it new ones are
    made.  Only rows that get an id change.
    """
    owners = write_version(spark, resolve.single_plan_owners(read_table(spark, root, "plan_registry")), "plan_owners")
    aliases = write_version(spark, build_alias_table(read_table(spark, root, "company_profiles")), "aliases")
    found = None
    for source, id_col, name_col in NAME_SOURCES:
        table = tables[source] if tables else StoredTable.new(spark, source)
        if not table.exists():
            table.append(read_table(spark, root, source))
        stored = table.read()
        # The raw id column may be called company_id itself, so rows are repaired by their key columns alone.
        missing = stored.filter(is_blank(id_col)).select("row_id", "plan_code", F.col(name_col).alias("customer_name"))
        repaired = write_version(spark, resolve.repair_company_ids(missing, owners, read_table(spark, root, "code_maps"), aliases), "repaired_ids")
        new = repaired.filter(F.col("company_id").isNotNull()).select("row_id", F.col("company_id").alias("new_id"))
        # A table without partitions is written anew as a whole, so its other rows come along.
        how, scope = ("left", []) if table.partition is None else ("inner", ["row_id"])
        filled = stored.join(new, "row_id", how).withColumn(id_col, F.coalesce("new_id", id_col)).select(stored.columns)
        if not new.isEmpty():
            table.replace(filled, scope)
        part = repaired.select(F.lit(source).alias("source_table"), "row_id", "company_id", "repaired_by")
        found = part if found is None else found.unionByName(part)
    return found


def backflow_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Index mappings from rows that carried their own real company id."""
    return resolve.backflow_mappings(resolved_assets(spark, root))


def learn_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Plan, plan+name and name mappings learned from rows with numeric ids."""
    rows = names.normalize_names(_assets(spark, root), "customer_name", "normalized_name")
    facts = rows.withColumn("company_id", F.upper(strip_ws("company_code")))
    return resolve.learn_mappings(facts)


def record_index_hits(spark: SparkSession, root: str) -> DataFrame:
    """The identity index with one more hit per asset row it resolved."""
    resolved = resolved_assets(spark, root)
    return resolve.record_index_hits(read_table(spark, root, "company_index"), resolved, AS_OF)


def seed_index(spark: SparkSession, root: str) -> DataFrame:
    """Name mappings bootstrapped from real ids: account names, customer names,
    registered names, then search keywords (the registry hit names)."""
    assets = read_table(spark, root, "asset_rows")
    profiles = read_table(spark, root, "company_profiles")
    real = resolve.valid_company_id("company_code")
    own = assets.filter(real).select(F.col("customer_name").alias("name"),
                                     F.upper(strip_ws("company_code")).alias("company_id"))
    income = read_table(spark, root, "income_rows")
    accounts = income.filter(real).select(F.col("account_name").alias("name"),
                                          F.upper(strip_ws("company_code")).alias("company_id"))
    registered = profiles.select(F.col("company_name").alias("name"), "company_id")
    keywords = profiles.select(hit_fields("search_json")["hit_name"].alias("name"),
                               hit_fields("search_json")["hit_id"].alias("company_id"))
    return resolve.seed_index([("account_name", accounts), ("customer_name", own),
                               ("registered_name", registered), ("search_keyword", keywords)])


def enqueue_unresolved(spark: SparkSession, root: str) -> DataFrame:
    """New pending lookups for names that only got a temporary id; the queue
    is written with them."""
    resolved = resolved_assets(spark, root).select(
        "row_id", F.col("customer_name").alias("raw_name"), "normalized_name", "resolved_by")
    queue = read_table(spark, root, "lookup_queue")
    new = write_version(spark, lookup_queue.enqueue_unresolved(resolved, queue, DEFAULT_SALT, AS_OF), "lookup_requests")
    write_version(spark, queue.unionByName(new, allowMissingColumns=True), "lookup_queue")
    return new


def top_unknown_companies(spark: SparkSession, root: str, k: int = TOP_UNKNOWN) -> DataFrame:
    """Names that got temporary ids, most frequent first (a top-k report)."""
    resolved = resolved_assets(spark, root).filter(F.col("resolved_by") == "temp_id")
    counts = resolved.groupBy("normalized_name", F.col("company_id").alias("temp_id")).agg(F.count("*").alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col("normalized_name")).limit(k)


def resolution_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows per resolution tier and per decision path, with cache-hit and temporary-id rates."""
    resolved = resolved_assets(spark, root)
    tiers = resolved.groupBy(F.lit("tier").alias("kind"), F.coalesce("resolved_by", F.lit("unresolved")).alias("value")) \
        .agg(F.count("*").alias("rows"))
    paths = resolved.groupBy(F.lit("path").alias("kind"), F.coalesce("decision_path", F.lit("")).alias("value")) \
        .agg(F.count("*").alias("rows"))
    rates = resolved.agg(
        F.count_if(F.col("resolved_by").startswith("index:")).alias("cache_hit"),
        F.count_if(F.col("resolved_by") == "temp_id").alias("temp_id"), F.count("*").alias("n"))
    rates = rates.selectExpr("stack(2, 'cache_hit_rate', cache_hit, n, 'temp_id_rate', temp_id, n) AS (value, rows, n)")
    rates = rates.select(F.lit("rate").alias("kind"), "value", "rows",
                         F.when(F.col("n") > 0, F.col("rows") / F.col("n")).alias("share"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("kind"))
    return tiers.unionByName(paths).withColumn("share", share).unionByName(rates)


# Reference query (DuckDB).
_MISSING = " UNION ALL ".join(f"SELECT '{t}' AS source_table, row_id, {_d.plan_code_norm('plan_code')} AS plan, {_d.strip(n)} AS name FROM {t} WHERE {_d.blank(i)}"
                              for t, i, n in NAME_SOURCES)
REPAIR_COMPANY_IDS_SQL = (
    f"WITH a AS ({BUILD_ALIAS_TABLE_SQL}), o AS (SELECT plan_code, company_id FROM (SELECT *, row_number() OVER (PARTITION BY plan_code "
    "ORDER BY updated_at DESC NULLS LAST, record_id DESC) AS n FROM plan_registry WHERE kind = 'plan') WHERE n = 1 AND plan_type = '单一计划' "
    f"AND NOT {_d.blank('company_id')} AND NOT starts_with(plan_code, 'AN')) SELECT source_table, row_id, "
    "CASE WHEN o.company_id IS NOT NULL THEN o.company_id WHEN COALESCE(m.name, '') = '' THEN COALESCE(h.value, '0000000000') ELSE a.company_id END AS company_id, "
    "CASE WHEN o.company_id IS NOT NULL THEN 'plan' WHEN COALESCE(m.name, '') = '' THEN 'nameless' WHEN a.company_id IS NOT NULL THEN 'name' END AS repaired_by "
    f"FROM ({_MISSING}) m LEFT JOIN o ON o.plan_code = m.plan LEFT JOIN {_d.code_map('hardcoded_plan')} h ON h.key = m.plan LEFT JOIN a ON a.alias = m.name")
