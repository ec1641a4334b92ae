"""The monthly close: every step of one period's drop as one Spark application.

Order matters and follows the business process:

1. ingest the period's assets, income, win and loss feeds (chosen versions),
   clean, resolve and validate them, export rejected rows, and load the rest
   into the stored fact tables;
2. backfill the dimensions from the period's asset facts;
3. advance the contract history by the period (and, in January, raise
   the year's strategic and existing flags);
4. refresh the product-line and plan snapshots for the month.

Each step writes a new table version under the session's work folder and
the next step reads that version, so lineage is cut between steps and a
lost executor only recomputes the step it was running.  The returned frame
lists every written table with its row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.functions.text import is_blank
from pensionlake.operators import dimensions, history, loads, quality, resolve
from pensionlake.operators.stored_tables import StoredTable
from pensionlake.plans import feeds
from pensionlake.plans.delivery_jobs import new_feed_tables
from pensionlake.plans.dimension_jobs import ASSETS_DOMAIN, stored_dimensions
from pensionlake.plans.feed_jobs import AS_OF, _refs, export_reject_rows
from pensionlake.plans.history_jobs import contract_names
from pensionlake.sources.drops import chosen_paths
from pensionlake.sources.tables import read_table, spread

DEFAULT_CLOSE_PERIOD = "202512"


def _period_files(manifest: DataFrame, period: str) -> DataFrame:
    return chosen_paths(manifest.filter(F.col("period") == period))


def _history_facts(facts: DataFrame) -> DataFrame:
    """Stored asset facts in the layout the contract jobs read."""
    return (facts.filter(F.col("month").isNotNull() & ~is_blank("company_id"))
            .select("row_id", "month", "company_id", "plan_code", "product_line_code", "branch_code",
                    F.col("closing_aum").alias("aum"), "contribution", "customer_name", "plan_name"))


def _count(df: DataFrame, step: str, table: str) -> DataFrame:
    return df.agg(F.count("*").alias("rows")).select(F.lit(step).alias("step"), F.lit(table).alias("table"), "rows")


def monthly_close(spark: SparkSession, root: str, period: str = DEFAULT_CLOSE_PERIOD,
                  closed_at: dt.datetime | None = None, stored: Mapping[str, StoredTable] | None = None,
                  error_limit: float | None = None) -> DataFrame:
    """Close ``period`` (YYYYMM): ingest, clean, resolve, validate, backfill,
    load, sync contracts, initialise the year in January, refresh snapshots.

    ``stored`` holds the fact tables of the four feeds, as ``new_feed_tables`` makes them.
    Only the period's files are then read, and what they bring replaces their earlier
    delivery.  Without it new tables take every delivered file.  If ``error_limit`` or
    a larger share of the period's asset rows fails its checks, nothing is loaded.
    """
    closed_at = closed_at or dt.datetime.combine(AS_OF, dt.time())
    month_text = f"{period[:4]}-{period[4:]}"
    manifest = read_table(spark, root, "drop_files")
    code_maps, index, profiles = _refs(spark, root)
    contracts_raw = read_table(spark, root, "contract_history")
    # Registry answers keyed by normalised name, built once for every feed.
    registry = loads.write_version(spark, resolve.registry_matches(profiles), "registry_matches")
    period_files = _period_files(manifest, period)
    files = chosen_paths(manifest) if stored is None else period_files
    tables = new_feed_tables(spark) if stored is None else stored

    # 1. Ingest and validate, each feed once; then load.
    def rows_of(table: str) -> DataFrame:
        return spread(read_table(spark, root, table)).join(files, "_file", "left_semi")

    assets = loads.write_version(
        spark, feeds.assets_pipeline(rows_of("asset_rows"), code_maps, index, profiles, as_of=AS_OF, registry=registry), "asset_rows_checked")
    batch_valid = loads.write_version(spark, assets.join(period_files, "_file", "left_semi"), "asset_batch")
    if error_limit is not None:
        quality.stop_on_errors(batch_valid, error_limit)
    rejects = export_reject_rows(spark, batch_valid, ASSETS_DOMAIN)
    batch_facts = feeds.gold_assets(batch_valid)
    facts = tables["assets"].replace(feeds.gold_assets(assets), feeds.SCOPE)
    income = loads.write_version(
        spark, feeds.income_facts(feeds.income_pipeline(rows_of("income_rows"), code_maps, index, profiles, registry=registry)), "income_batch")
    income = feeds.income_totals(tables["income"].replace(income, feeds.SCOPE))
    events = {}
    for feed, table, date_col, extra in (("awards", "award_rows", "award_date", ()), ("losses", "loss_rows", "loss_date", ("assessment_tag",))):
        valid, _ = quality.split_valid(feeds.event_pipeline(rows_of(table), code_maps, index, profiles, contracts_raw, date_col, extra, registry=registry))
        batch = loads.write_version(spark, valid.withColumn("delivery", feeds.delivery()), f"{feed}_batch")
        events[feed] = tables[feed].replace(batch, feeds.SCOPE)

    # 2. Backfill the dimensions from the period's facts.
    dims = loads.write_version(
        spark, dimensions.backfill_dimensions(batch_facts, stored_dimensions(spark, root), closed_at, ASSETS_DOMAIN),
        "dimensions", partition_by=("dimension",))

    # 3. Contract history, then the January flags.
    hfacts = _history_facts(facts)
    state = history.contract_state(hfacts, month_text)
    names = contract_names(hfacts, code_maps)
    contracts = loads.write_version(spark, history.sync_contracts(contracts_raw, state, month_text, names),
                                    "contract_history")
    if period.endswith("01"):
        contracts = loads.write_version(spark, history.init_year(contracts, hfacts, int(period[:4])),
                                        "contract_history")

    # 4. Snapshots of the month, from the reports with their resolved companies.
    awards, losses = (events[t].select("company_id", "plan_code", "business_type", F.col("report_month").cast("string"))
                      for t in ("awards", "losses"))
    line_snap = loads.write_version(
        spark, history.snapshot_product_line(contracts, hfacts, awards, losses, code_maps, month_text),
        "product_line_snapshot")
    plan_snap = loads.write_version(spark, history.snapshot_plan(contracts, hfacts, losses, month_text),
                                    "plan_snapshot")

    parts = [_count(batch_valid, "ingest", "asset_batch"), _count(rejects, "validate", "rejects"),
             _count(income, "load", "income_facts"), _count(events["awards"], "load", "award_facts"),
             _count(events["losses"], "load", "loss_facts"), _count(dims, "backfill", "dimensions"),
             _count(facts, "load", "asset_facts"), _count(contracts, "contracts", "contract_history"),
             _count(line_snap, "snapshot", "product_line_snapshot"), _count(plan_snap, "snapshot", "plan_snapshot")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("period", F.lit(period))
