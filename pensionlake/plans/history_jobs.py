"""Named customer-history jobs: contract states and event flags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.operators import history, identity
from pensionlake.operators.facts import clean_asset_facts
from pensionlake.functions.text import strip_ws
from pensionlake.operators.loads import write_version
from pensionlake.operators.lookups import code_map
from pensionlake.operators.stored_tables import StoredTable
from pensionlake.plans import duck as _d
from pensionlake.session import work_dir
from pensionlake.sources.tables import read_table

DEFAULT_PERIOD = "2025-12"
SNAPSHOT_SCOPE = ("snapshot_month",)


def _facts(spark: SparkSession, root: str) -> DataFrame:
    """Typed facts, materialised once in the checkpoint folder: every history
    job reads them several times, as it would read the stored fact table."""
    work_dir(spark)
    return clean_asset_facts(read_table(spark, root, "asset_rows"), read_table(spark, root, "drop_files"),
                             read_table(spark, root, "code_maps")).checkpoint()


def existing_customers(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Contract keys with positive assets in the previous December."""
    return history.existing_customers(_facts(spark, root), year)


def contract_status(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Active or suspended per contract key as of a period."""
    return history.contract_status(_facts(spark, root), period)


def strategic_whitelist(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                        top_n: int = history.DEFAULT_TOP_N,
                        threshold=history.DEFAULT_THRESHOLD) -> DataFrame:
    """Strategic contract keys of a period."""
    return history.strategic_whitelist(_facts(spark, root), period, top_n, threshold)


def flag_event_in_year(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Won / lost this calendar year per company and product line of the month."""
    return history.flag_event_in_year(_facts(spark, root), read_table(spark, root, "award_rows"),
                                      read_table(spark, root, "loss_rows"),
                                      read_table(spark, root, "code_maps"), period)


def flag_disappeared(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Keys of last month's facts missing from this month's."""
    return history.flag_disappeared(_facts(spark, root), period)


def flag_first_appearance(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Keys of the month's facts seen for the first time."""
    return history.flag_first_appearance(_facts(spark, root), period)


def init_year(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Raised strategic and existing flags of open contracts at the start of a year."""
    out = history.init_year(read_table(spark, root, "contract_history"), _facts(spark, root), year)
    return out.select("contract_id", "is_strategic", "is_existing")


def win_loss_summary(spark: SparkSession, root: str) -> DataFrame:
    """Wins, losses and net change per month and business type."""
    return history.win_loss_summary(read_table(spark, root, "award_rows"),
                                    read_table(spark, root, "loss_rows"),
                                    read_table(spark, root, "code_maps"))


def _facts_named(spark: SparkSession, root: str) -> DataFrame:
    work_dir(spark)
    return clean_asset_facts(read_table(spark, root, "asset_rows"), read_table(spark, root, "drop_files"),
                             read_table(spark, root, "code_maps"),
                             extra_cols=("customer_name", "plan_name")).checkpoint()


def contract_names(facts: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Descriptive names per contract key: first row's customer and plan names, line name."""
    lines = code_map(code_maps, "product_line").select(F.col("key").alias("product_line_code"),
                                                      F.col("value").alias("product_line_name"))
    named = facts.groupBy(*history.KEY).agg(
        F.min_by(F.struct(strip_ws("customer_name").alias("customer_name"),
                          strip_ws("plan_name").alias("plan_name")), "row_id").alias("__n"))
    return (named.select(*history.KEY, "__n.customer_name", "__n.plan_name")
            .join(lines, "product_line_code", "left"))


def synced_contracts(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                     facts: DataFrame | None = None) -> DataFrame:
    facts = facts if facts is not None else _facts_named(spark, root)
    state = history.contract_state(facts, period)
    names = contract_names(facts, read_table(spark, root, "code_maps"))
    return history.sync_contracts(read_table(spark, root, "contract_history"), state, period, names)


def contract_history_sync(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The contract history advanced by one period; the new table version is written."""
    return write_version(spark, synced_contracts(spark, root, period), "contract_history")


def annual_cutover(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """The contract history after the 1 January cutover of ``year``."""
    facts = _facts_named(spark, root)
    names = contract_names(facts, read_table(spark, root, "code_maps"))
    out = history.annual_cutover(read_table(spark, root, "contract_history"), facts, year, names)
    return write_version(spark, out, "contract_history")


def product_line_snapshot(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                          stored: StoredTable | None = None) -> DataFrame:
    """Month-end status per company and product line; replaces its month in the
    ``stored`` snapshots and returns the new table."""
    facts = _facts_named(spark, root)
    contracts = synced_contracts(spark, root, period, facts)
    snap = history.snapshot_product_line(contracts, facts, read_table(spark, root, "award_rows"),
                                         read_table(spark, root, "loss_rows"),
                                         read_table(spark, root, "code_maps"), period)
    return (stored or StoredTable.new(spark, "product_line_snapshot", "snapshot_month")).replace(snap, SNAPSHOT_SCOPE)


def plan_snapshot(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                  stored: StoredTable | None = None) -> DataFrame:
    """Month-end status per contract in force; replaces its month in the
    ``stored`` snapshots and returns the new table."""
    facts = _facts_named(spark, root)
    contracts = synced_contracts(spark, root, period, facts)
    snap = history.snapshot_plan(contracts, facts, read_table(spark, root, "loss_rows"), period)
    return (stored or StoredTable.new(spark, "plan_snapshot", "snapshot_month")).replace(snap, SNAPSHOT_SCOPE)


def replay_contract_history(spark: SparkSession, root: str, snapshots: Mapping[str, StoredTable] | None = None) -> DataFrame:
    """The contract history rebuilt from all months of the facts; both snapshots are stored for every month end.

    ``snapshots`` holds the product_line and plan snapshots, whose months are replaced;
    without tables, new ones are made.
    """
    facts, code_maps, losses = _facts_named(spark, root), read_table(spark, root, "code_maps"), read_table(spark, root, "loss_rows")
    first, last = facts.agg(F.min("month"), F.max("month")).first()
    versions = history.replay_contracts(facts, last or history.OPEN_END)
    named = versions.join(contract_names(facts, code_maps), list(history.KEY), "left").select(
        history.version_id(*history.KEY, "valid_from").alias("contract_id"), *versions.columns,
        "customer_name", "plan_name", "product_line_name", F.year("valid_from").alias("status_year"))
    contracts = write_version(spark, named, "contract_history")
    if first is not None:
        span = f"{first:%Y-%m}", f"{last:%Y-%m}"
        snapshots = snapshots or {name: StoredTable.new(spark, f"{name}_snapshot", "snapshot_month") for name in ("product_line", "plan")}
        snapshots["product_line"].replace(history.snapshot_product_line(
            contracts, facts, read_table(spark, root, "award_rows"), losses, code_maps, *span), SNAPSHOT_SCOPE)
        snapshots["plan"].replace(history.snapshot_plan(contracts, facts, losses, *span), SNAPSHOT_SCOPE)
    return contracts.select(versions.columns)


def propagate_plan_names(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                         history_table: StoredTable | None = None, snapshots: Mapping[str, StoredTable] | None = None) -> DataFrame:
    """Renamed plans and product lines carried into the stored contract history and snapshots.

    Only rows whose names differ are written, and only their partitions.  ``snapshots``
    holds the product_line and plan snapshots; without tables, new ones are filled for ``period``.
    """
    plans = write_version(spark, identity.renamed_plans(read_table(spark, root, "plan_registry")), "renamed_plans")
    lines = code_map(read_table(spark, root, "code_maps"), "product_line")
    if history_table is None:
        history_table = StoredTable.new(spark, "contract_history", "status_year")
        history_table.replace(read_table(spark, root, "contract_history"), ["contract_id"])
    if snapshots is None:
        snapshots = {"product_line": StoredTable.new(spark, "product_line_snapshot", "snapshot_month"),
                     "plan": StoredTable.new(spark, "plan_snapshot", "snapshot_month")}
        product_line_snapshot(spark, root, period, snapshots["product_line"])
        plan_snapshot(spark, root, period, snapshots["plan"])
    before = history_table.read()
    for table, key in ((history_table, ("contract_id",)), (snapshots["product_line"], ("snapshot_month", "company_id", "product_line_code")),
                       (snapshots["plan"], ("snapshot_month", "contract_id"))):
        renamed = identity.propagate_plan_names(table.read(), plans, lines).filter("changed").drop("changed")
        if not renamed.isEmpty():
            table.replace(renamed, key)
    return identity.propagate_plan_names(before, plans, lines).select("contract_id", "plan_name", "product_line_name", "changed")


def star_schema(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The reporting fact with its customer, product-line and time attributes.

    The three dimensions and the fact are written as tables; the returned
    frame is the fact joined to its dimensions.
    """
    snap = product_line_snapshot(spark, root, period)
    tables = history.star_schema(snap, read_table(spark, root, "contract_history"),
                                 read_table(spark, root, "code_maps"))
    stored = {name: write_version(spark, df, name) for name, df in tables.items()}
    return (stored["fact_customer_monthly"].join(stored["dim_customer"], "customer_key", "left")
            .join(stored["dim_product_line"], "product_line_key", "left")
            .join(stored["dim_time"], "date_key", "left"))


# Status rules evaluated per contract key of the month: won or lost this year
# (from the reports), present last month but not now, first appearance, and a
# positive-assets aggregate.
DEFAULT_STATUS_RULES = {
    "has_assets": {"agg": "sum", "column": "aum", "op": ">", "value": 0, "source": "facts"},
    "won_this_year": {"flag": "won"},
    "churned_this_year": {"flag": "lost"},
    "disappeared": {"flag": "disappeared"},
    "new_arrival": {"and": [{"flag": "first_appearance"}, {"status": "has_assets"}]},
    "new_customer": {"and": [{"status": "won_this_year"}, {"not": {"flag": "is_existing"}}]},
    "at_risk": {"or": [{"status": "churned_this_year"}, {"status": "disappeared"}]},
}


def evaluate_statuses(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD,
                      rules: dict | None = None) -> DataFrame:
    """Configured status rules evaluated per contract key of the period's facts."""
    facts = _facts(spark, root)
    month = history.month_date(period)
    keys = list(history.KEY)
    base = facts.filter(F.col("month") == F.lit(month)).select(*keys).distinct()
    maps = read_table(spark, root, "code_maps")
    events = history.flag_event_in_year(facts, read_table(spark, root, "award_rows"),
                                        read_table(spark, root, "loss_rows"), maps, period)
    won = base.join(events, ["company_id", "product_line_code"], "left").select(*keys, "won", "lost")
    existing = history.existing_customers(facts, month.year).withColumn("is_existing", F.lit(True))
    flags = {
        "won": won.select(*keys, "won"), "lost": won.select(*keys, "lost"),
        "disappeared": history.flag_disappeared(facts, period),
        "first_appearance": history.flag_first_appearance(facts, period),
        "is_existing": existing,
    }
    aggs = history.aggregate_flags(facts.filter(F.col("month") == F.lit(month)), keys, [("facts", "sum", "aum")])
    base = base.join(aggs, keys, "left")
    return history.evaluate_statuses(base, flags, keys, rules or DEFAULT_STATUS_RULES)


def contract_coverage(spark: SparkSession, root: str, period: str = "2025-11") -> DataFrame:
    """Fact keys of the month without a contract in force, and status/asset disagreements."""
    return history.contract_coverage(_facts(spark, root), read_table(spark, root, "contract_history"), period)


# Reference queries (DuckDB), default parameters.
_F = _d.asset_facts()



def _existing_sql(december: str) -> str:
    return (f"SELECT DISTINCT company_id, plan_code, product_line_code FROM {_F} f "
            f"WHERE month = DATE '{december}' AND aum > 0 AND company_id IS NOT NULL AND plan_code IS NOT NULL "
            "AND product_line_code IS NOT NULL")


EXISTING_CUSTOMERS_SQL = _existing_sql("2024-12-01")

CONTRACT_STATUS_SQL = (
    f"WITH f AS (SELECT * FROM {_F} x WHERE month <= DATE '2025-12-01' AND company_id IS NOT NULL "
    "AND plan_code IS NOT NULL AND product_line_code IS NOT NULL), "
    "k AS (SELECT company_id, plan_code, product_line_code, max(month) AS latest_month, "
    "COALESCE(sum(CASE WHEN month >= DATE '2025-01-01' THEN contribution END), 0) AS c12 "
    "FROM f GROUP BY ALL), "
    "l AS (SELECT f.company_id, f.plan_code, f.product_line_code, sum(f.aum) AS latest_aum FROM f "
    "JOIN k USING (company_id, plan_code, product_line_code) WHERE f.month = k.latest_month GROUP BY ALL) "
    "SELECT k.company_id, k.plan_code, k.product_line_code, k.latest_month, "
    "CAST(l.latest_aum AS DECIMAL(18,4)) AS latest_aum, CAST(k.c12 AS DECIMAL(18,4)) AS contributions_12m, "
    "CASE WHEN l.latest_aum > 0 AND k.c12 > 0 THEN 'active' ELSE 'suspended' END AS status "
    "FROM k JOIN l USING (company_id, plan_code, product_line_code)")


def _whitelist_sql(month: str, top_n: int = 10, threshold: int = 500000000) -> str:
    return (
        f"(SELECT DISTINCT company_id, plan_code, product_line_code FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY branch_code, product_line_code "
        f"ORDER BY total DESC, company_id ASC, plan_code ASC) AS rk FROM ("
        f"SELECT company_id, plan_code, product_line_code, branch_code, sum(aum) AS total FROM {_F} f "
        f"WHERE month = DATE '{month}' GROUP BY ALL)) WHERE rk <= {top_n} OR total >= {threshold})")


STRATEGIC_WHITELIST_SQL = "SELECT * FROM " + _whitelist_sql("2025-12-01")


def _events(table: str) -> str:
    bt = f"COALESCE(st.value, {_d.strip('e.business_type')})"
    return (f"(SELECT DISTINCT {_d.strip('e.company_id')} AS company_id, pl.value AS product_line_code, "
            f"year({_d.date_shapes('e.report_month')}) AS y FROM {table} e "
            f"LEFT JOIN {_d.code_map('short_type')} st ON st.key = {_d.strip('e.business_type')} "
            f"LEFT JOIN {_d.code_map('business_type')} pl ON pl.key = {bt} "
            f"WHERE NOT {_d.blank('e.company_id')})")


FLAG_EVENT_IN_YEAR_SQL = (
    f"WITH b AS (SELECT DISTINCT company_id, product_line_code FROM {_F} f WHERE month = DATE '2025-12-01') "
    f"SELECT b.company_id, b.product_line_code, "
    f"EXISTS (SELECT 1 FROM {_events('award_rows')} a WHERE a.company_id = b.company_id "
    f"AND a.product_line_code = b.product_line_code AND a.y = 2025) AS won, "
    f"EXISTS (SELECT 1 FROM {_events('loss_rows')} l WHERE l.company_id = b.company_id "
    f"AND l.product_line_code = b.product_line_code AND l.y = 2025) AS lost FROM b")

FLAG_DISAPPEARED_SQL = (
    f"WITH p AS (SELECT DISTINCT company_id, plan_code, product_line_code FROM {_F} f WHERE month = DATE '2025-11-01'), "
    f"c AS (SELECT DISTINCT company_id, plan_code, product_line_code FROM {_F} f WHERE month = DATE '2025-12-01') "
    "SELECT p.company_id, p.plan_code, p.product_line_code, NOT EXISTS (SELECT 1 FROM c WHERE "
    "c.company_id IS NOT DISTINCT FROM p.company_id AND c.plan_code IS NOT DISTINCT FROM p.plan_code "
    "AND c.product_line_code IS NOT DISTINCT FROM p.product_line_code) AS disappeared FROM p")

FLAG_FIRST_APPEARANCE_SQL = (
    f"WITH a AS (SELECT * FROM {_F} f), "
    "c AS (SELECT DISTINCT company_id, plan_code, product_line_code FROM a WHERE month = DATE '2025-12-01') "
    "SELECT c.company_id, c.plan_code, c.product_line_code, NOT EXISTS (SELECT 1 FROM a WHERE "
    "a.company_id IS NOT DISTINCT FROM c.company_id AND a.plan_code IS NOT DISTINCT FROM c.plan_code "
    "AND a.product_line_code IS NOT DISTINCT FROM c.product_line_code AND a.month < DATE '2025-12-01') "
    "AS first_appearance FROM c")

INIT_YEAR_SQL = (
    f"WITH e AS ({_existing_sql('2025-12-01')}), s AS (SELECT * FROM {_whitelist_sql('2025-12-01')}) "
    "SELECT h.contract_id, CASE WHEN h.valid_to = DATE '9999-12-31' THEN h.is_strategic OR EXISTS "
    "(SELECT 1 FROM s WHERE s.company_id = h.company_id AND s.plan_code = h.plan_code AND "
    "s.product_line_code = h.product_line_code) ELSE h.is_strategic END AS is_strategic, "
    "CASE WHEN h.valid_to = DATE '9999-12-31' THEN h.is_existing OR EXISTS "
    "(SELECT 1 FROM e WHERE e.company_id = h.company_id AND e.plan_code = h.plan_code AND "
    "e.product_line_code = h.product_line_code) ELSE h.is_existing END AS is_existing FROM contract_history h")


def _side(table: str, win: bool) -> str:
    return (f"SELECT CAST(date_trunc('month', {_d.date_shapes('e.report_month')}) AS DATE) AS month, "
            f"COALESCE(st.value, {_d.strip('e.business_type')}) AS business_type, "
            f"{_d.nullif_blank('e.company_id')} AS company, {str(win).upper()} AS win FROM {table} e "
            f"LEFT JOIN {_d.code_map('short_type')} st ON st.key = {_d.strip('e.business_type')}")


WIN_LOSS_SUMMARY_SQL = (
    f"SELECT month, business_type, count(*) FILTER (WHERE win) AS wins, count(*) FILTER (WHERE NOT win) AS losses, "
    "count(DISTINCT CASE WHEN win THEN company END) AS win_companies, "
    "count(DISTINCT CASE WHEN NOT win THEN company END) AS loss_companies, "
    "count(*) FILTER (WHERE win) - count(*) FILTER (WHERE NOT win) AS net "
    f"FROM ({_side('award_rows', True)} UNION ALL {_side('loss_rows', False)}) WHERE month IS NOT NULL GROUP BY ALL")

PROPAGATE_PLAN_NAMES_SQL = (
    "WITH p AS (SELECT plan_code, arg_max(plan_name, (COALESCE(updated_at, TIMESTAMP '0001-01-01'), record_id)) AS name FROM plan_registry "
    "WHERE kind = 'plan' AND plan_name IS NOT NULL GROUP BY plan_code HAVING count(DISTINCT plan_name) > 1), "
    "n AS (SELECT c.contract_id, c.plan_name AS old_plan, c.product_line_name AS old_line, COALESCE(p.name, c.plan_name) AS plan_name, "
    "COALESCE(l.value, c.product_line_name) AS product_line_name FROM contract_history c LEFT JOIN p USING (plan_code) "
    f"LEFT JOIN {_d.code_map('product_line')} l ON l.key = c.product_line_code) "
    "SELECT contract_id, plan_name, product_line_name, plan_name IS DISTINCT FROM old_plan OR product_line_name IS DISTINCT FROM old_line AS changed FROM n")

# Every contract's state per month, then one step after another: an independent
# statement of the same history, in which each month only sees the version before it.
REPLAY_CONTRACT_HISTORY_SQL = f"""
WITH RECURSIVE f AS MATERIALIZED (SELECT * FROM {_F} x),
months AS MATERIALIZED (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM f),
k AS (SELECT * FROM f WHERE company_id IS NOT NULL AND plan_code IS NOT NULL AND product_line_code IS NOT NULL),
s AS (SELECT company_id, plan_code, product_line_code, month, sum(aum) AS aum, sum(contribution) AS c, max(aum) > 0 AS held FROM k GROUP BY ALL),
w AS (
  SELECT DISTINCT company_id, plan_code, product_line_code, month FROM (
    SELECT *, row_number() OVER (PARTITION BY month, branch_code, product_line_code ORDER BY total DESC, company_id, plan_code) AS place
    FROM (SELECT company_id, plan_code, product_line_code, branch_code, month, sum(aum) AS total FROM f GROUP BY ALL))
  WHERE place <= 10 OR total >= 500000000),
state AS MATERIALIZED (
  SELECT s.company_id, s.plan_code, s.product_line_code, m.month,
    CASE WHEN arg_max(s.aum, s.month) > 0 AND sum(s.c) FILTER (s.month > m.month - INTERVAL 12 MONTH) > 0
         THEN 'active' ELSE 'suspended' END AS status,
    COALESCE(bool_or(s.held) FILTER (s.month = make_date(year(m.month) - 1, 12, 1)), false) AS existing,
    EXISTS (SELECT 1 FROM w WHERE w.company_id = s.company_id AND w.plan_code = s.plan_code
            AND w.product_line_code = s.product_line_code AND w.month = m.month) AS strategic
  FROM months m JOIN s ON s.month <= m.month GROUP BY s.company_id, s.plan_code, s.product_line_code, m.month),
v AS (
  SELECT *, month AS since FROM state QUALIFY month = min(month) OVER (PARTITION BY company_id, plan_code, product_line_code)
  UNION ALL
  SELECT company_id, plan_code, product_line_code, n.month, CASE WHEN opens THEN n.status ELSE o.status END,
    CASE WHEN opens THEN n.existing ELSE o.existing END, CASE WHEN opens THEN n.strategic ELSE o.strategic END,
    CASE WHEN opens THEN n.month ELSE o.since END
  FROM v o JOIN (SELECT * FROM state) n USING (company_id, plan_code, product_line_code),
    LATERAL (SELECT n.status <> o.status OR n.existing <> o.existing OR (n.strategic AND NOT o.strategic) AS opens)
  WHERE n.month = o.month + INTERVAL 1 MONTH)
SELECT company_id, plan_code, product_line_code, last_day(since) AS valid_from,
  COALESCE(lead(last_day(since)) OVER (PARTITION BY company_id, plan_code, product_line_code ORDER BY since), DATE '9999-12-31') AS valid_to,
  status AS contract_status, existing AS is_existing, strategic AS is_strategic
FROM v WHERE month = since"""
