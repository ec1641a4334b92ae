"""Loads of the older ledgers and payment feeds.

Each job takes the feed family's sheets as DataFrames (one per sheet kind,
read from the drop with ``_file``, ``_sheet`` and ``_row``), cleans every
sheet by its spec and writes the family's table partitioned by sheet kind.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.operators import legacy_feeds, loads
from pensionlake.sources.tables import read_table


def legacy_refs(spark: SparkSession, root: str) -> legacy_feeds.LegacyRefs:
    """Lookups for the legacy feeds from the stored tables: code tables,
    name and plan mappings of the identity index, the registry's portfolios."""
    index = read_table(spark, root, "company_index")
    portfolios = read_table(spark, root, "plan_registry").filter(F.col("kind") == "portfolio")
    return legacy_feeds.LegacyRefs(
        code_maps=read_table(spark, root, "code_maps"),
        name_ids=index.filter(F.col("lookup_type") == "customer_name").select("lookup_key", "company_id"),
        plan_ids=index.filter(F.col("lookup_type") == "plan_code")
        .select(F.col("lookup_key").alias("plan_code"), "company_id"),
        portfolio_plans=portfolios.select("portfolio_code", "plan_code"))


def _load(spark: SparkSession, sheets: Mapping[str, DataFrame], specs, refs, table: str) -> DataFrame:
    return loads.write_version(spark, legacy_feeds.clean_feeds(sheets, specs, refs), table, partition_by=("feed",))


def load_payment_feeds(spark: SparkSession, sheets: Mapping[str, DataFrame],
                       refs: legacy_feeds.LegacyRefs) -> DataFrame:
    """Group-retirement, health-cover and group-award payments: dates, branch
    code, cleaned name, company id by name where blank."""
    return _load(spark, sheets, legacy_feeds.PAYMENT_SPECS, refs, "payment_facts")


def load_adjustment_feeds(spark: SparkSession, sheets: Mapping[str, DataFrame],
                          refs: legacy_feeds.LegacyRefs) -> DataFrame:
    """Fee-increase and manual-adjustment ledgers: percent text, portfolio
    defaults, three-tier company-id lookup."""
    return _load(spark, sheets, legacy_feeds.ADJUSTMENT_SPECS, refs, "adjustment_facts")


def load_ledger_feeds(spark: SparkSession, sheets: Mapping[str, DataFrame],
                      refs: legacy_feeds.LegacyRefs) -> DataFrame:
    """Win and loss ledgers, new portfolios and pending renewals; losses
    without a plan code are dropped."""
    return _load(spark, sheets, legacy_feeds.LEDGER_SPECS, refs, "ledger_facts")


def load_portfolio_feeds(spark: SparkSession, sheets: Mapping[str, DataFrame],
                         refs: legacy_feeds.LegacyRefs) -> DataFrame:
    """Portfolio performance, risk reserves, floating fees (merged cells
    filled down) and impairments, with each portfolio's plan."""
    return _load(spark, sheets, legacy_feeds.PORTFOLIO_SPECS, refs, "portfolio_facts")
