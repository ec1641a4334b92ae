"""Named identity jobs: overrides, index upkeep and registry responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.functions.registry_json import HIT_FIELDS
from pensionlake.functions.text import is_blank, strip_ws
from pensionlake.operators import components, identity
from pensionlake.operators.loads import write_version
from pensionlake.operators.name_matching import closest_names
from pensionlake.plans import duck as _d
from pensionlake.sources.tables import read_table

# Index rows created before this instant form the stored side of merge tests.
INDEX_SPLIT = dt.datetime(2024, 9, 1)


def resolve_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Company ids of asset rows from the override tables, with the deciding tier."""
    rows = read_table(spark, root, "asset_rows").select("row_id", "plan_code", "customer_name")
    out = identity.resolve_overrides(rows, read_table(spark, root, "code_maps"))
    return out.select("row_id", F.col("override_id").alias("company_id"),
                      F.col("override_tier").alias("resolved_by"))


def index_former_names(spark: SparkSession, root: str) -> DataFrame:
    """Former-name index entries, unambiguous names only."""
    return identity.index_former_names(read_table(spark, root, "company_profiles"))


def build_alias_table(spark: SparkSession, root: str) -> DataFrame:
    """One alias row per current or former company name."""
    return identity.build_alias_table(read_table(spark, root, "company_profiles"))


def mapping_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys mapped to more than one company id."""
    return identity.mapping_conflicts(read_table(spark, root, "company_index"),
                                      read_table(spark, root, "code_maps"))


def prune_index(spark: SparkSession, root: str) -> DataFrame:
    """Removal reason of each index entry (null when kept).

    The index without the removed entries is written, and so are the counts by reason.
    """
    index = read_table(spark, root, "company_index")
    kept, counts = identity.pruned_index(index)
    write_version(spark, kept, "company_index")
    write_version(spark, counts, "pruned_index_counts")
    return identity.prune_index(index).select("index_id", "reason")


def rollback_source(spark: SparkSession, root: str, source: str = "legacy_migration") -> DataFrame:
    """The identity index as it would be if ``source`` had never written to it.

    The rebuilt index is written, and so are the mappings that disappear with the source.
    """
    rebuilt, gone = identity.without_source(read_table(spark, root, "index_log"), source)
    write_version(spark, gone, "rolled_back_mappings")
    return write_version(spark, rebuilt, "company_index")


def company_groups(spark: SparkSession, root: str) -> DataFrame:
    """Company ids that the identity index has ever given to one key, directly or through a chain."""
    return components.company_groups(read_table(spark, root, "index_log"))


def suggest_companies(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """For each customer name without a company id, the registered name within a few typing errors."""
    aliases = build_alias_table(spark, root)
    return closest_names(unresolved_names(spark, root), aliases, max_distance)


def rescore_index(spark: SparkSession, root: str) -> DataFrame:
    """Registry-sourced confidences recomputed from stored search hits."""
    return identity.rescore_index(read_table(spark, root, "company_index"),
                                  read_table(spark, root, "company_profiles"))


def extract_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """First search hit of each stored registry response."""
    return identity.extract_search_hits(read_table(spark, root, "company_profiles"))


def flatten_labels(spark: SparkSession, root: str) -> DataFrame:
    """One row per company label."""
    return identity.flatten_labels(read_table(spark, root, "company_profiles"))


def propagate_names(spark: SparkSession, root: str) -> DataFrame:
    """Contract customer names refreshed from company profiles."""
    out = identity.propagate_names(read_table(spark, root, "contract_history"),
                                   read_table(spark, root, "company_profiles"))
    return out.select("contract_id", "customer_name", "changed")


def merge_index(spark: SparkSession, root: str) -> DataFrame:
    """Index rows created later merged into the earlier ones."""
    stored, incoming = identity.split_by_created(read_table(spark, root, "company_index"), INDEX_SPLIT)
    return identity.merge_index(stored, incoming)


def load_advance_marker(spark: SparkSession, root: str) -> DataFrame:
    """Later index rows loaded into earlier ones, moving only the last-hit marker."""
    index = read_table(spark, root, "company_index").select(
        "lookup_key", "lookup_type", "index_id", "company_id", "last_hit_at", "created_at")
    target, batch = identity.split_by_created(index, INDEX_SPLIT)
    out = identity.advance_marker(target.drop("created_at"), batch.drop("created_at"))
    return out.select("lookup_key", "lookup_type", "index_id", "company_id", "last_hit_at")


def fill_plan_from_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Blank award plan codes filled from the company's contracts."""
    rows = read_table(spark, root, "award_rows").select("row_id", "plan_code", "business_type",
                                                       "plan_type", "company_id")
    out = identity.fill_plan_from_contracts(rows, read_table(spark, root, "contract_history"),
                                            read_table(spark, root, "code_maps"))
    return out.select("row_id", "plan_code")


# (table, company id column, name column) of each feed.
NAME_SOURCES = (("asset_rows", "company_code", "customer_name"),
                ("income_rows", "company_code", "customer_name"),
                ("award_rows", "company_id", "customer_full_name"),
                ("loss_rows", "company_id", "customer_full_name"))


def unresolved_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer names without a company id, per feed table."""
    frames = []
    for table, id_col, name_col in NAME_SOURCES:
        rows = read_table(spark, root, table)
        frames.append(rows.filter(is_blank(id_col))
                      .select(F.lit(table).alias("source_table"), strip_ws(name_col).alias("name"))
                      .filter(F.col("name") != ""))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


# Reference queries (DuckDB).
_PK = _d.plan_code_norm("a.plan_code")
_NK = _d.strip("replace(a.customer_name, '　', ' ')")

RESOLVE_OVERRIDES_SQL = (
    "SELECT a.row_id, CASE WHEN v = '__EMPTY__' THEN '' ELSE v END AS company_id, tier AS resolved_by FROM ("
    "SELECT a.row_id, COALESCE(po.value, hp.value, no.value) AS v, "
    "CASE WHEN po.value IS NOT NULL THEN 'plan_override' WHEN hp.value IS NOT NULL THEN 'hardcoded_plan' "
    "WHEN no.value IS NOT NULL THEN 'name_override' END AS tier FROM asset_rows a "
    f"LEFT JOIN {_d.code_map('plan_override')} po ON po.key = {_PK} "
    f"LEFT JOIN {_d.code_map('hardcoded_plan')} hp ON hp.key = {_PK} "
    f"LEFT JOIN {_d.code_map('name_override')} no ON no.key = {_NK}) a")

_FORMER = (f"(SELECT DISTINCT {_d.strip('p')} AS name, company_id FROM "
           "(SELECT company_id, unnest(string_split_regex(COALESCE(former_names, ''), '[,，]')) AS p "
           f"FROM company_profiles) WHERE {_d.strip('p')} <> '')")

INDEX_FORMER_NAMES_SQL = (
    f"SELECT name AS lookup_key, 'former_name' AS lookup_type, min(company_id) AS company_id, "
    f"CAST(0.90 AS DECIMAL(3,2)) AS confidence FROM {_FORMER} GROUP BY name HAVING count(DISTINCT company_id) = 1")

BUILD_ALIAS_TABLE_SQL = (
    "WITH c AS (SELECT " + _d.strip("company_name") + " AS alias, company_id, CAST(1.00 AS DECIMAL(3,2)) AS confidence, "
    f"'current' AS kind FROM company_profiles UNION ALL SELECT name, company_id, CAST(0.90 AS DECIMAL(3,2)), 'former' "
    f"FROM {_FORMER}), f AS (SELECT * FROM c WHERE alias <> '' AND NOT {_d.blank('company_id')}) "
    "SELECT alias, company_id, confidence, kind FROM (SELECT *, row_number() OVER (PARTITION BY alias "
    "ORDER BY confidence DESC, company_id ASC) AS rn FROM f) WHERE rn = 1")

MAPPING_CONFLICTS_SQL = (
    "SELECT lookup_type, lookup_key, list_sort(list(DISTINCT company_id)) AS ids, "
    "CAST(count(DISTINCT company_id) AS INTEGER) AS n_ids FROM (SELECT lookup_type, lookup_key, company_id "
    "FROM company_index UNION ALL SELECT 'name_override', key, value FROM code_maps WHERE map_name = 'name_override') "
    "GROUP BY ALL HAVING count(DISTINCT company_id) >= 2")

PRUNE_INDEX_SQL = (
    "SELECT index_id, CASE WHEN upper(" + _d.strip("company_id") + ") IN ('N', 'NA', 'N/A', 'NONE', 'NULL', 'NAN') "
    "THEN 'placeholder_id' WHEN starts_with(company_id, 'IN') AND NOT regexp_full_match(company_id, '\\d+') "
    "THEN 'temporary_id' WHEN " + _d.strip("lookup_key") + " = '' THEN 'blank_key' WHEN "
    + _d.strip("lookup_key") + " = company_id THEN 'self_key' END AS reason FROM company_index")


def _hit_sql(field_aliases, s: str = "search_json") -> str:
    hit = (f"(CASE WHEN json_array_length({s}, '$.list') > 0 THEN json_extract({s}, '$.list[0]') "
           f"ELSE json_extract({s}, '$.company') END)")
    parts = ", ".join(f"NULLIF(json_extract_string({hit}, '$.{a}'), '')" for a in field_aliases)
    return f"(CASE WHEN json_valid({s}) THEN COALESCE({parts}) END)"


EXTRACT_SEARCH_HITS_SQL = (
    "SELECT company_id, " + ", ".join(f"{_hit_sql(a)} AS {n}" for n, a in HIT_FIELDS.items())
    + " FROM company_profiles")

RESCORE_INDEX_SQL = (
    "WITH h AS (SELECT company_id, " + _hit_sql(("type", "matchType")) + " AS mt FROM company_profiles), "
    "s AS (SELECT i.index_id, i.confidence AS old, CAST(CASE WHEN mt = '全称匹配' THEN 1.00 WHEN mt = '模糊匹配' "
    "THEN 0.80 WHEN mt = '拼音匹配' THEN 0.60 ELSE 0.70 END AS DECIMAL(3,2)) AS sc FROM company_index i "
    "JOIN h ON h.company_id = i.company_id WHERE i.source = 'registry_api' AND h.mt IS NOT NULL) "
    "SELECT index_id, old AS old_confidence, CAST(CASE WHEN abs(sc - old) < 0.01 THEN old ELSE sc END "
    "AS DECIMAL(3,2)) AS new_confidence, (CASE WHEN abs(sc - old) < 0.01 THEN old ELSE sc END) <> old AS changed FROM s")

_LABEL_TYPE = ('{"labels": [{"type": "VARCHAR", "labels": [{"companyId": "VARCHAR", "lv1Name": "VARCHAR", '
               '"lv2Name": "VARCHAR", "lv3Name": "VARCHAR", "lv4Name": "VARCHAR"}]}]}')

FLATTEN_LABELS_SQL = (
    f"WITH p AS (SELECT company_id, from_json(labels_json, '{_LABEL_TYPE}') AS j FROM company_profiles "
    "WHERE json_valid(labels_json)), "
    "c AS (SELECT company_id, j.labels[ci] AS cat, CAST(ci - 1 AS INTEGER) AS category_pos FROM "
    "(SELECT company_id, j, generate_subscripts(j.labels, 1) AS ci FROM p)), "
    "l AS (SELECT company_id, category_pos, cat.type AS category, "
    "list_filter(cat.labels, lambda x: COALESCE(x.companyId, '') <> '')[1].companyId AS first_id, "
    "cat.labels[li] AS lab, CAST(li - 1 AS INTEGER) AS label_pos FROM "
    "(SELECT *, generate_subscripts(cat.labels, 1) AS li FROM c)) "
    "SELECT company_id, category_pos, label_pos, category, "
    "COALESCE(NULLIF(lab.companyId, ''), first_id, company_id) AS label_company_id, "
    "lab.lv1Name AS lv1, lab.lv2Name AS lv2, lab.lv3Name AS lv3, lab.lv4Name AS lv4 FROM l")

PROPAGATE_NAMES_SQL = (
    "SELECT h.contract_id, CASE WHEN p.company_name IS NOT NULL AND p.company_name IS DISTINCT FROM h.customer_name "
    "THEN p.company_name ELSE h.customer_name END AS customer_name, "
    "(p.company_name IS NOT NULL AND p.company_name IS DISTINCT FROM h.customer_name) AS changed "
    "FROM contract_history h LEFT JOIN company_profiles p ON p.company_id = h.company_id")

_SIDES = (
    "s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lookup_key, lookup_type ORDER BY index_id DESC) rn "
    "FROM company_index WHERE created_at < TIMESTAMP '2024-09-01') WHERE rn = 1), "
    "i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lookup_key, lookup_type ORDER BY index_id DESC) rn "
    "FROM company_index WHERE NOT (created_at < TIMESTAMP '2024-09-01')) WHERE rn = 1)")

MERGE_INDEX_SQL = (
    f"WITH {_SIDES} SELECT COALESCE(s.lookup_key, i.lookup_key) AS lookup_key, "
    "COALESCE(s.lookup_type, i.lookup_type) AS lookup_type, COALESCE(s.index_id, i.index_id) AS index_id, "
    "CASE WHEN s.index_id IS NULL THEN i.company_id WHEN i.index_id IS NULL THEN s.company_id "
    "WHEN i.confidence > s.confidence THEN i.company_id ELSE s.company_id END AS company_id, "
    "CASE WHEN s.index_id IS NULL THEN i.confidence WHEN i.index_id IS NULL THEN s.confidence "
    "ELSE greatest(s.confidence, i.confidence) END AS confidence, "
    "CASE WHEN s.index_id IS NULL THEN i.source WHEN i.index_id IS NULL THEN s.source "
    "WHEN i.confidence > s.confidence THEN i.source ELSE s.source END AS source, "
    "CASE WHEN s.index_id IS NULL THEN i.hit_count WHEN i.index_id IS NULL THEN s.hit_count "
    "ELSE CAST(s.hit_count + 1 AS INTEGER) END AS hit_count "
    "FROM s FULL OUTER JOIN i ON s.lookup_key = i.lookup_key AND s.lookup_type = i.lookup_type")

LOAD_ADVANCE_MARKER_SQL = (
    f"WITH {_SIDES} SELECT COALESCE(s.lookup_key, i.lookup_key) AS lookup_key, "
    "COALESCE(s.lookup_type, i.lookup_type) AS lookup_type, "
    "CASE WHEN s.index_id IS NOT NULL THEN s.index_id ELSE i.index_id END AS index_id, "
    "CASE WHEN s.index_id IS NOT NULL THEN s.company_id ELSE i.company_id END AS company_id, "
    "CASE WHEN s.index_id IS NOT NULL THEN greatest(s.last_hit_at, i.last_hit_at) ELSE i.last_hit_at END AS last_hit_at "
    "FROM s FULL OUTER JOIN i ON s.lookup_key = i.lookup_key AND s.lookup_type = i.lookup_type")

FILL_PLAN_FROM_CONTRACTS_SQL = (
    "WITH a AS (SELECT r.row_id, r.plan_code, "
    f"COALESCE(pt.value, {_d.strip('r.plan_type')}) AS pt, pl.value AS pl, "
    f"CASE WHEN NOT {_d.blank('r.company_id')} THEN {_d.strip('r.company_id')} END AS cid FROM award_rows r "
    f"LEFT JOIN {_d.code_map('short_type')} bt ON bt.key = {_d.strip('r.business_type')} "
    f"LEFT JOIN {_d.code_map('short_type')} pt ON pt.key = {_d.strip('r.plan_type')} "
    f"LEFT JOIN {_d.code_map('business_type')} pl ON pl.key = COALESCE(bt.value, {_d.strip('r.business_type')})), "
    "c AS (SELECT company_id, product_line_code, min(plan_code) FILTER (WHERE starts_with(plan_code, 'P')) AS mp, "
    "min(plan_code) FILTER (WHERE starts_with(plan_code, 'S')) AS ms, min(plan_code) AS ma FROM contract_history "
    "GROUP BY ALL) "
    f"SELECT a.row_id, CASE WHEN NOT {_d.blank('a.plan_code')} THEN a.plan_code ELSE COALESCE("
    "CASE WHEN a.pt = '集合计划' THEN c.mp WHEN a.pt = '单一计划' THEN c.ms END, c.ma) END AS plan_code "
    "FROM a LEFT JOIN c ON c.company_id = a.cid AND c.product_line_code = a.pl")

UNRESOLVED_NAMES_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, {_d.strip(n)} AS name FROM {t} WHERE {_d.blank(i)} AND {_d.strip(n)} <> ''"
    for t, i, n in NAME_SOURCES) + ")"

_REPLAY = ("SELECT lookup_type, lookup_key, arg_max(company_id, o) AS company_id, arg_max({{confidence: confidence}}, o).confidence AS confidence, "
           "arg_max(source, o) AS source, count(*) - 1 AS hit_count FROM (SELECT *, "
           "(COALESCE(confidence, -1), -epoch_us(changed_at), -change_id) AS o FROM (SELECT *, max(CASE WHEN company_id IS NULL THEN "
           "(changed_at, change_id) END) OVER (PARTITION BY lookup_type, lookup_key) AS removed FROM index_log WHERE {where}) "
           "WHERE company_id IS NOT NULL AND (removed IS NULL OR (changed_at, change_id) > removed)) GROUP BY ALL")
ROLLBACK_SOURCE_SQL = (
    f"WITH f AS ({_REPLAY.format(where='true')}), r AS ({_REPLAY.format(where="source <> 'legacy_migration'")}) "
    "SELECT r.lookup_type, r.lookup_key, r.company_id, r.confidence, r.source, r.hit_count::INT AS hit_count, "
    "f.company_id IS DISTINCT FROM r.company_id AS changed FROM r LEFT JOIN f USING (lookup_type, lookup_key)")

# Every id that can be reached from an id, one shared key after another.
COMPANY_GROUPS_SQL = f"""
WITH RECURSIVE l AS MATERIALIZED (
  SELECT DISTINCT lookup_type, lookup_key, {_d.company_norm('company_id')} AS id FROM index_log
  WHERE {_d.company_norm('company_id')} NOT IN ('', 'N', 'NA', 'N/A', 'NONE', 'NULL', 'NAN')),
e AS MATERIALIZED (SELECT DISTINCT a.id AS a, b.id AS b FROM l a JOIN l b ON a.lookup_key = b.lookup_key
  AND a.lookup_type IS NOT DISTINCT FROM b.lookup_type WHERE NOT {_d.blank('a.lookup_key')}),
r AS (SELECT DISTINCT id AS a, id AS b FROM l UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b)
SELECT a AS company_id, min(b) AS group_id, count(*) AS group_size FROM r GROUP BY a"""
