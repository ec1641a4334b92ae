"""Named jobs: trustee feed, lookup queue steps and the streaming drop ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.operators.loads import write_version
from pensionlake.operators.stored_tables import StoredTable
from pensionlake.operators.trustee import trustee_records
from pensionlake.plans import duck as _d
from pensionlake.session import new_run_path
from pensionlake.sources.tables import read_table
from pensionlake.streaming import lookup_queue
from pensionlake.streaming.drop_ingest import DropIngest
from pensionlake.streaming.fact_totals import FactTotals

QUEUE_AS_OF = dt.datetime(2026, 1, 20)
TRUSTEE_AS_OF = dt.date(2026, 2, 1)


def trustee_feed_load(spark: SparkSession, root: str, as_of: dt.date = TRUSTEE_AS_OF) -> DataFrame:
    """Typed trustee records (written), with undated rows written to quarantine."""
    good, quarantine = trustee_records(read_table(spark, root, "trustee_rows"), as_of)
    write_version(spark, quarantine, "trustee_quarantine")
    return write_version(spark, good, "trustee_performance")


def advance_lookups(spark: SparkSession, root: str, as_of: dt.datetime = QUEUE_AS_OF,
                    batch: int = lookup_queue.DEFAULT_BATCH) -> DataFrame:
    """One step of the lookup queue: the whole new queue is written, its state returned."""
    queue = lookup_queue.advance_and_store(spark, read_table(spark, root, "lookup_queue"),
                                           read_table(spark, root, "company_index"), as_of, batch)
    return queue.select(*lookup_queue.QUEUE_COLUMNS)


def drain_lookups(spark: SparkSession, root: str, as_of: dt.datetime = QUEUE_AS_OF, table: StoredTable | None = None,
                  batch: int | None = None) -> DataFrame:
    """The lookup queue worked until no request is open; ``table`` goes on from a stored state."""
    if table is None:
        table = StoredTable.new(spark, "lookup_queue")
        table.append(read_table(spark, root, "lookup_queue").withColumn("company_id", F.lit(None).cast("string")))
    return lookup_queue.drain(table, read_table(spark, root, "company_index"), as_of, batch).select("queue_id", "status", "attempts", "company_id")


def lookup_backlog(spark: SparkSession, root: str, as_of: dt.datetime = QUEUE_AS_OF,
                   limit: int = lookup_queue.DEFAULT_LIMIT) -> DataFrame:
    """Queue counts by status, due requests and the over-limit flag."""
    return lookup_queue.backlog(read_table(spark, root, "lookup_queue"), as_of, limit)


def stream_drop_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Assets workbooks ingested from the drop manifest stream, each path once.

    ``state_dir`` holds the checkpoint, raw rows and ingest log; rerunning
    with the same folder resumes after the last committed batch.  Without it
    a fresh folder under the work folder is used.
    """
    ingest = DropIngest(spark, root, read_table(spark, root, "asset_rows"),
                        state_dir=state_dir or new_run_path(spark, "drop_ingest"))
    ingest.run()
    return ingest.result()


def stream_fact_totals(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Rows and closing assets per month and product line, kept current from the drop manifest stream.

    Running it again with the same ``state_dir`` takes in only files that are new.
    """
    totals = FactTotals(spark, root, read_table(spark, root, "asset_rows"), read_table(spark, root, "code_maps"),
                        state_dir or new_run_path(spark, "fact_totals"))
    totals.run()
    return totals.result()


# Reference queries (DuckDB).
_NUM = _d.NUM
_S = _d.strip

TRUSTEE_FEED_LOAD_SQL = (
    "WITH t AS (SELECT row_id, "
    f"CASE WHEN NOT {_d.blank('year')} AND NOT {_d.blank('month')} THEN "
    f"(CASE WHEN regexp_full_match({_S('year')}, '\\d{{4}}') AND regexp_full_match(regexp_replace({_S('month')}, '月$', ''), '\\d{{1,2}}') "
    f"AND CAST(regexp_replace({_S('month')}, '月$', '') AS INT) BETWEEN 1 AND 12 THEN "
    f"make_date(CAST({_S('year')} AS INT), CAST(regexp_replace({_S('month')}, '月$', '') AS INT), 1) END) "
    f"ELSE (CASE WHEN regexp_full_match({_S('period')}, '\\d{{6}}') AND CAST(substr({_S('period')}, 5, 2) AS INT) BETWEEN 1 AND 12 "
    f"THEN make_date(CAST(substr({_S('period')}, 1, 4) AS INT), CAST(substr({_S('period')}, 5, 2) AS INT), 1) END) END AS report_date, "
    f"upper({_S('plan_code')}) AS plan_code, NULLIF({_S('company_code')}, '') AS company_code, "
    f"TRY_CAST(CASE WHEN regexp_full_match({_S('return_rate')}, '{_d.NUM_G}%') THEN "
    f"TRY_CAST(regexp_extract({_S('return_rate')}, '^{_d.NUM_G}%$', 1) AS DECIMAL(32,12)) / 100 "
    f"WHEN regexp_full_match({_S('return_rate')}, '{_NUM}') THEN TRY_CAST({_S('return_rate')} AS DECIMAL(32,12)) END "
    "AS DECIMAL(10,6)) AS return_rate, "
    f"TRY_CAST(CASE WHEN regexp_full_match({_S('nav')}, '{_NUM}') THEN TRY_CAST({_S('nav')} AS DECIMAL(32,12)) END "
    "AS DECIMAL(18,4)) AS net_asset_value, "
    f"TRY_CAST(CASE WHEN regexp_full_match(replace({_S('fund_scale')}, ',', ''), '{_NUM}') THEN "
    f"TRY_CAST(replace({_S('fund_scale')}, ',', '') AS DECIMAL(32,12)) END AS DECIMAL(18,2)) AS fund_scale "
    "FROM trustee_rows) "
    "SELECT *, list_filter([CASE WHEN abs(return_rate) > 0.5 THEN 'return_above_50pct' END, "
    "CASE WHEN fund_scale < net_asset_value THEN 'scale_below_nav' END, "
    "CASE WHEN DATE '2026-02-01' - report_date > 3650 THEN 'older_than_3650_days' END], lambda x: x IS NOT NULL) "
    "AS validation_warnings FROM t WHERE report_date IS NOT NULL")

ADVANCE_LOOKUPS_SQL = (
    "WITH r AS (SELECT *, CASE WHEN status = 'processing' AND updated_at < TIMESTAMP '2026-01-19 23:45:00' "
    "THEN 'pending' ELSE status END AS st FROM lookup_queue), "
    "d AS (SELECT queue_id FROM r WHERE st = 'pending' AND (next_retry_at IS NULL OR "
    "next_retry_at <= TIMESTAMP '2026-01-20 00:00:00') ORDER BY created_at, queue_id LIMIT 1000), "
    "n AS (SELECT lookup_key, min(company_id) AS cid FROM company_index WHERE lookup_type = 'customer_name' GROUP BY ALL), "
    "j AS (SELECT r.*, d.queue_id IS NOT NULL AS due, n.cid FROM r LEFT JOIN d USING (queue_id) "
    "LEFT JOIN n ON n.lookup_key = r.normalized_name) "
    "SELECT queue_id, CASE WHEN due AND cid IS NOT NULL THEN 'done' WHEN due AND attempts + 1 >= 3 THEN 'failed' "
    "WHEN due THEN 'pending' ELSE st END AS status, "
    "CAST(CASE WHEN due AND cid IS NULL THEN attempts + 1 ELSE attempts END AS INTEGER) AS attempts, "
    "CASE WHEN due AND cid IS NOT NULL THEN cid END AS company_id, "
    "CASE WHEN due AND cid IS NULL AND attempts + 1 < 3 THEN TIMESTAMP '2026-01-20 00:00:00' + "
    "to_minutes(CASE WHEN attempts + 1 = 1 THEN 1 WHEN attempts + 1 = 2 THEN 5 ELSE 15 END) "
    "ELSE next_retry_at END AS next_retry_at FROM j")

LOOKUP_BACKLOG_SQL = (
    "SELECT status, count(*) AS n FROM lookup_queue GROUP BY status UNION ALL "
    "SELECT 'due', count(*) FROM lookup_queue WHERE status = 'pending' AND (next_retry_at IS NULL OR "
    "next_retry_at <= TIMESTAMP '2026-01-20 00:00:00') UNION ALL "
    "SELECT 'over_limit', CAST(CASE WHEN count(*) > 1000 THEN 1 ELSE 0 END AS BIGINT) FROM lookup_queue "
    "WHERE status = 'pending'")

STREAM_DROP_INGEST_SQL = (
    "SELECT d.path, any_value(d.period) AS period, any_value(d.folder) AS folder, "
    "(SELECT count(*) FROM asset_rows a WHERE a._file = d.path) AS rows_read FROM drop_files d "
    "WHERE d.file_name LIKE '%规模收入数据%' AND d.file_name LIKE '%.xlsx' AND NOT starts_with(d.file_name, '~$') "
    "AND d.file_name NOT LIKE '%副本%' GROUP BY d.path")

DRAIN_LOOKUPS_SQL = (
    "SELECT queue_id, CASE WHEN NOT open THEN status WHEN hit IS NOT NULL THEN 'done' ELSE 'failed' END AS status, "
    "CASE WHEN open AND hit IS NULL THEN greatest(3, attempts + 1) ELSE attempts END AS attempts, CASE WHEN open THEN hit END AS company_id "
    "FROM (SELECT *, status IN ('pending', 'processing') AS open FROM lookup_queue) q LEFT JOIN (SELECT lookup_key, min(company_id) AS hit "
    "FROM company_index WHERE lookup_type = 'customer_name' GROUP BY lookup_key) i ON i.lookup_key = q.normalized_name")

STREAM_FACT_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', {_d.date_shapes('a.month')}) AS DATE) AS month, l.value AS product_line_code, count(*) AS rows,
  CAST(COALESCE(sum({_d.amount('a.closing_aum')}), 0) AS DECIMAL(28,4)) AS closing
FROM asset_rows a LEFT JOIN {_d.code_map('business_type')} l ON l.key = {_d.strip('a.business_type')}
WHERE a._file IN {_d.chosen_paths()} AND {_d.date_shapes('a.month')} IS NOT NULL GROUP BY ALL"""
