"""Named feed jobs: assets, income, wins and losses, with validation and rejects."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.operators import loads, quality
from pensionlake.operators.stored_tables import StoredTable
from pensionlake.plans import feeds
from pensionlake.session import new_run_path
from pensionlake.sources.tables import read_table

AS_OF = dt.date(2026, 2, 1)


def _refs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "code_maps"), read_table(spark, root, "company_index"),
            read_table(spark, root, "company_profiles"))


def validated_assets(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Asset rows of the chosen versions, cleaned, resolved and checked; written once for all who read them."""
    raw = feeds.asset_rows_of_period(read_table(spark, root, "asset_rows"),
                                     read_table(spark, root, "drop_files"), period)
    maps, index, profiles = _refs(spark, root)
    return loads.write_version(spark, feeds.assets_pipeline(raw, maps, index, profiles, as_of=AS_OF), "asset_batch")


def assets_feed_load(spark: SparkSession, root: str, period: str | None = None,
                     stored: StoredTable | None = None, error_limit: float | None = None) -> DataFrame:
    """Clean asset facts of a period's files (every period when none) in the ``stored`` table.

    What an earlier delivery of the same files brought is replaced; late rows of
    other files stay.  Rejected rows are exported.  If ``error_limit`` or a larger
    share of the rows fails its checks, the load stops and the table stays as it was.
    """
    validated = validated_assets(spark, root, period)
    export_reject_rows(spark, validated, "annuity_performance")
    if error_limit is not None:
        quality.stop_on_errors(validated, error_limit)
    table = stored or StoredTable.new(spark, "asset_facts", "month")
    return table.replace(feeds.gold_assets(validated), feeds.SCOPE)


def income_feed_load(spark: SparkSession, root: str, period: str | None = None,
                     stored: StoredTable | None = None, error_limit: float | None = None) -> DataFrame:
    """Fee facts per month, plan, portfolio and company, loaded like asset facts."""
    raw = feeds.asset_rows_of_period(read_table(spark, root, "income_rows"),
                                     read_table(spark, root, "drop_files"), period)
    maps, index, profiles = _refs(spark, root)
    validated = loads.write_version(spark, feeds.income_pipeline(raw, maps, index, profiles), "income_batch")
    if error_limit is not None:
        quality.stop_on_errors(validated, error_limit)
    table = stored or StoredTable.new(spark, "income_facts", "month")
    return feeds.income_totals(table.replace(feeds.income_facts(validated), feeds.SCOPE))


def _events(spark: SparkSession, root: str, name: str, date_col: str, extra: tuple[str, ...],
            stored: StoredTable | None, error_limit: float | None) -> DataFrame:
    maps, index, profiles = _refs(spark, root)
    validated = loads.write_version(spark, feeds.event_pipeline(
        read_table(spark, root, f"{name}_rows"), maps, index, profiles, read_table(spark, root, "contract_history"), date_col, extra), f"{name}_batch")
    if error_limit is not None:
        quality.stop_on_errors(validated, error_limit)
    valid, _ = quality.split_valid(validated)
    table = stored or StoredTable.new(spark, f"{name}_facts", "report_month")
    return table.replace(valid.withColumn("delivery", feeds.delivery()), feeds.SCOPE)


def award_feed_load(spark: SparkSession, root: str, stored: StoredTable | None = None,
                    error_limit: float | None = None) -> DataFrame:
    """Reported wins, cleaned and resolved, loaded like asset facts."""
    return _events(spark, root, "award", "award_date", (), stored, error_limit)


def loss_feed_load(spark: SparkSession, root: str, stored: StoredTable | None = None,
                   error_limit: float | None = None) -> DataFrame:
    """Reported losses with loss date and assessment tag, loaded like asset facts."""
    return _events(spark, root, "loss", "loss_date", ("assessment_tag",), stored, error_limit)


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per asset row: the failed checks and whether the row is valid."""
    validated = validated_assets(spark, root)
    return validated.select("row_id", "_errors", (F.size("_errors") == 0).alias("valid"))


def error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals of failed and valid asset rows, error rate, and the abort flag."""
    return quality.error_summary(validated_assets(spark, root))


# Closed gold schema checks: not-null and non-negative columns of asset facts.
GOLD_NOT_NULL = ("month", "plan_code", "company_id", "business_type")
GOLD_NON_NEGATIVE = ("opening_aum", "closing_aum")


def validate_gold(spark: SparkSession, root: str, stored: StoredTable | None = None) -> DataFrame:
    """Closed-schema, not-null and non-negative checks of the ``stored`` asset facts, all reported together.

    Without a stored table the facts are loaded first."""
    facts = assets_feed_load(spark, root) if stored is None else stored.read()
    return quality.gold_report(facts, feeds.GOLD_ASSET_SCHEMA, GOLD_NOT_NULL, GOLD_NON_NEGATIVE)


def export_reject_rows(spark: SparkSession, validated: DataFrame, domain: str,
                       session_id: str | None = None, path: str | None = None) -> DataFrame:
    """Write rejected rows (one line per row and error type) as CSV partitioned by session."""
    session_id = session_id or uuid.uuid4().hex[:12]
    _, rejected = quality.split_valid(validated)
    raw_cols = [c for c in rejected.columns if c not in ("_errors",)]
    raw = F.to_json(F.struct(*raw_cols))  # the whole row; JSON escapes line breaks
    out = rejected.select(
        F.lit(session_id).alias("session_id"), F.current_timestamp().alias("timestamp"),
        F.lit(domain).alias("domain"), F.col("_file").alias("source_file"), F.col("_row").alias("row_index"),
        F.explode("_errors").alias("error_type"), raw.alias("raw_data"))
    target = path or new_run_path(spark, "rejects")
    out.write.mode("append").partitionBy("session_id").options(header=True, escape='"').csv(target)
    return spark.read.options(header=True, escape='"').csv(target)


def export_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected asset rows exported with session, time, domain, file, row and error."""
    return export_reject_rows(spark, validated_assets(spark, root), "annuity_performance")


def restage_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored asset facts turned back into raw input for reprocessing.

    The raw name comes back from the account name, account numbers that
    merely repeat the company id and the default branch are nulled, and
    derived ids are dropped.
    """
    facts = assets_feed_load(spark, root)
    return facts.select(
        "row_id", "_file", "_row", F.date_format("month", "yyyyMM").alias("month"), "business_type", "plan_type",
        "plan_code", "plan_name", "portfolio_type", "portfolio_code", "portfolio_name",
        F.col("account_name").alias("customer_name"),
        F.when(F.col("group_customer_no") == F.col("company_id"), F.lit(None))
         .otherwise(F.col("group_customer_no")).alias("group_customer_no"),
        F.when(F.col("branch_code") == "G00", F.lit(None)).otherwise(F.col("branch_code")).alias("branch_code"),
        *[F.col(m).cast("string").alias(m) for m in feeds.ASSET_MEASURES])
