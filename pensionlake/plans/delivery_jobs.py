"""Loads by delivery: the whole history of all feeds, and payments behind an error limit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.functions.dates import standardize_date
from pensionlake.functions.numbers import clean_amount
from pensionlake.functions.text import standardize_nulls
from pensionlake.operators import quality, resolve
from pensionlake.operators.loads import write_version
from pensionlake.operators.stored_tables import StoredTable
from pensionlake.plans import duck as _d
from pensionlake.plans import feeds
from pensionlake.plans.feed_jobs import _refs
from pensionlake.sources.drops import select_version
from pensionlake.sources.tables import read_table, spread

#: Raw table, month column and amount of each feed.
FEEDS = {"assets": ("asset_rows", "month", "closing_aum"), "income": ("income_rows", "month", "fixed_fee"),
         "awards": ("award_rows", "report_month", "plan_size_yuan"), "losses": ("loss_rows", "report_month", "plan_size_yuan")}


def new_feed_tables(spark: SparkSession) -> dict[str, StoredTable]:
    """An empty stored table for each feed, partitioned by month."""
    return {feed: StoredTable.new(spark, f"{feed}_facts", month) for feed, (_, month, _) in FEEDS.items()}


def historical_load(spark: SparkSession, root: str, tables: Mapping[str, StoredTable] | None = None) -> DataFrame:
    """Load every monthly drop of all four feeds, and report each month's rows and amount.

    Rows with a readable month are stored with their faults listed; the others
    go to quarantine.  A file replaces only what an earlier delivery of it brought,
    so late rows join their month, files may come in any order, and loading one again
    changes nothing.  ``late_rows`` counts those that a later month's drop brought.
    ``tables`` are partitioned like those of :func:`new_feed_tables`.
    """
    tables = tables or new_feed_tables(spark)
    maps, index, profiles = _refs(spark, root)
    registry = write_version(spark, resolve.registry_matches(profiles), "registry_matches")
    chosen = (select_version(read_table(spark, root, "drop_files")).filter(F.col("chosen_path").isNotNull())
              .select(F.col("chosen_path").alias("_file"), F.to_date("period", "yyyyMM").alias("drop_month")))
    totals = None
    for feed, (source, month, amount) in FEEDS.items():
        raw = spread(read_table(spark, root, source)).join(chosen, "_file")
        if feed == "assets":
            cleaned = feeds.assets_pipeline(raw, maps, index, profiles, registry=registry)
        elif feed == "income":
            cleaned = feeds.income_pipeline(raw, maps, index, profiles, registry=registry)
        else:
            date = "award_date" if feed == "awards" else "loss_date"
            cleaned = feeds.event_pipeline(raw, maps, index, profiles, read_table(spark, root, "contract_history"), date, ("drop_month",), registry=registry)
        facts = tables[feed].replace(cleaned.withColumn("delivery", feeds.delivery()), feeds.SCOPE, f"{feed}_quarantine")
        first_day = F.trunc(month, "month")
        part = facts.groupBy(F.lit(feed).alias("feed"), first_day.alias("month")).agg(
            F.count("*").alias("rows"), F.count_if(F.col("drop_month") > first_day).alias("late_rows"),
            F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,4)").alias("amount"))
        totals = part if totals is None else totals.unionByName(part)
    return totals


def payment_faults() -> Column:
    """Names of a payment row's faults: no readable arrival date, no amount, no company name."""
    faults = {"arrived_on": standardize_date("arrived_on"), "amount": clean_amount("amount"), "company_name": standardize_nulls("company_name")}
    return F.array_compact(F.array(*(F.when(value.isNull(), F.lit(name)) for name, value in faults.items())))


def load_guarded(deliveries: DataFrame, table: StoredTable, quarantine: StoredTable, threshold: float = quality.ERROR_RATE_LIMIT) -> DataFrame:
    """Load each ``_file`` of checked rows by itself, unless ``threshold`` or more of its rows have ``_errors``.

    Good rows of the other deliveries replace what they brought before; failing rows
    of all go to quarantine.  Returns rows, failed, error_rate and loaded per ``_file``.
    """
    report = (deliveries.groupBy("_file").agg(F.count("*").alias("rows"), F.count_if(F.size("_errors") > 0).alias("failed"))
              .withColumn("error_rate", F.col("failed") / F.col("rows")).withColumn("loaded", F.col("error_rate") < threshold))
    good, bad = quality.split_valid(deliveries)
    table.replace(good.join(report.filter("loaded").select("_file"), "_file", "left_semi"), ["_file"])
    quarantine.replace(bad, ["_file"])
    return report


def guarded_load(spark: SparkSession, root: str, threshold: float = quality.ERROR_RATE_LIMIT) -> DataFrame:
    """Load the payment deliveries, stopping those in which a tenth or more of the rows are bad.

    ``stored_amount`` is what a delivery has in the stored table; null if it was stopped.
    """
    rows = read_table(spark, root, "payment_rows").withColumn("_errors", payment_faults())
    batch = write_version(spark, rows.withColumn("amount", clean_amount("amount")), "payment_batch")
    table = StoredTable.new(spark, "payments")
    report = load_guarded(batch, table, StoredTable.new(spark, "payment_quarantine"), threshold)
    stored = table.read().groupBy("_file").agg(F.sum("amount").cast("decimal(28,4)").alias("stored_amount"))
    return report.join(stored, "_file", "left").select("_file", "rows", "failed", "error_rate", "loaded", "stored_amount")


# Reference queries (DuckDB).
def _history_sql(feed: str, amount: str) -> str:
    table, month, _ = FEEDS[feed]
    first_day = f"date_trunc('month', {_d.date_shapes('r.' + month)})::DATE"
    return (f"SELECT '{feed}' AS feed, {first_day} AS month, count(*) AS rows, "
            f"count(*) FILTER (WHERE strptime(d.period, '%Y%m')::DATE > {first_day}) AS late_rows, "
            f"COALESCE(sum({amount}), 0)::DECIMAL(28,4) AS amount FROM {table} r JOIN drop_files d ON d.path = r._file "
            f"WHERE r._file IN {_d.chosen_paths()} AND {first_day} IS NOT NULL GROUP BY ALL")


HISTORICAL_LOAD_SQL = " UNION ALL ".join((
    _history_sql("assets", _d.amount("r.closing_aum")), _history_sql("income", _d.fee("r.fixed_fee")[0]),
    _history_sql("awards", _d.units("r.plan_size")), _history_sql("losses", _d.units("r.plan_size"))))

_PAYMENT_NAME = "trim(company_name, ' \t\n\r\x0b\x0c　')"
GUARDED_LOAD_SQL = (
    f"WITH checked AS (SELECT _file, {_d.amount('amount')} AS amount, ({_d.date_shapes('arrived_on')} IS NULL OR {_d.amount('amount')} IS NULL "
    f"OR company_name IS NULL OR {_PAYMENT_NAME} IN ('', '-', 'N/A', '无', '暂无', 'null', 'NULL', 'None')) AS bad FROM payment_rows) "
    "SELECT _file, count(*) AS rows, count(*) FILTER (WHERE bad) AS failed, count(*) FILTER (WHERE bad) / count(*) AS error_rate, "
    "count(*) FILTER (WHERE bad) / count(*) < 0.1 AS loaded, "
    "CASE WHEN count(*) FILTER (WHERE bad) / count(*) < 0.1 THEN (sum(amount) FILTER (WHERE NOT bad))::DECIMAL(28,4) END AS stored_amount "
    "FROM checked GROUP BY _file")
