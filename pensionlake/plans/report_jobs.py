"""Named monthly reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pensionlake.operators import reports
from pensionlake.plans import duck as _d
from pensionlake.sources.tables import read_table


def asset_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Opening assets, flows, gains and closing assets per month, product line and branch."""
    return reports.asset_bridge(*(read_table(spark, root, name) for name in ("asset_rows", "drop_files", "code_maps")))


def fees_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fees by the status that each contract had at the time."""
    return reports.fees_by_status(*(read_table(spark, root, name) for name in ("income_rows", "contract_history", "code_maps")))


def profit_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Actual profit figures against the budget."""
    return reports.profit_attainment(read_table(spark, root, "profit_rows"))


def restatement_history(spark: SparkSession, root: str) -> DataFrame:
    """How late and re-delivered files changed each month's closing assets."""
    return reports.restatement_history(read_table(spark, root, "drop_files"), read_table(spark, root, "asset_rows"))


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    """One described and tagged row per known company."""
    return reports.customer_master(*(read_table(spark, root, name) for name in
                                     ("asset_rows", "drop_files", "award_rows", "loss_rows", "code_maps")))


def _month(x: str) -> str:
    return f"CAST(date_trunc('month', {_d.date_shapes(x)}) AS DATE)"


def _sum(x: str) -> str:
    return f"CAST(COALESCE(sum({x}), 0) AS DECIMAL(28,4))"


ASSET_BRIDGE_SQL = f"""
WITH r AS (
  SELECT {_month('a.month')} AS month, l.value AS product_line_code, COALESCE(b.value, 'G00') AS branch_code,
    {', '.join(f"{_d.amount('a.' + source)} AS {name}" for name, source in reports.BRIDGE_AMOUNTS.items())}
  FROM asset_rows a LEFT JOIN {_d.code_map('business_type')} l ON l.key = {_d.strip('a.business_type')}
  LEFT JOIN {_d.code_map('branch')} b ON b.key = {_d.strip('a.branch')}
  WHERE a._file IN {_d.chosen_paths()}),
s AS (
  SELECT month, product_line_code, branch_code, {', '.join(f'{_sum(name)} AS {name}' for name in reports.BRIDGE_AMOUNTS)}
  FROM r WHERE month IS NOT NULL GROUP BY ALL)
SELECT s.*, s.closing - s.opening - s.contribution + s.outflow + s.benefits - s.gain AS unexplained, s.opening - p.closing AS carry_gap
FROM s LEFT JOIN s p ON p.month = s.month - INTERVAL 1 MONTH AND p.branch_code = s.branch_code
  AND p.product_line_code IS NOT DISTINCT FROM s.product_line_code"""

FEES_BY_STATUS_SQL = f"""
WITH f AS (
  SELECT i.row_id, {_month('i.month')} AS month, {_d.company_norm('i.company_code')} AS company_id,
    {_d.plan_code_norm('i.plan_code')} AS plan_code, l.value AS product_line_code,
    {', '.join(f"{_d.fee('i.' + name)[0]} AS {name}" for name in reports.FEES)}
  FROM income_rows i LEFT JOIN {_d.code_map('business_type')} l ON l.key = {_d.strip('i.business_type')}),
v AS (
  SELECT f.*, h.contract_status, h.is_strategic,
    row_number() OVER (PARTITION BY f.row_id ORDER BY h.valid_from DESC NULLS LAST, h.contract_id DESC NULLS LAST) AS place
  FROM f LEFT JOIN contract_history h ON h.company_id = f.company_id AND h.plan_code = f.plan_code
    AND h.product_line_code = f.product_line_code AND h.valid_from <= last_day(f.month) AND last_day(f.month) < h.valid_to
  WHERE f.month IS NOT NULL)
SELECT month, product_line_code, contract_status, is_strategic, count(*) AS rows, count(DISTINCT NULLIF(company_id, '')) AS customers,
  {', '.join(f'{_sum(name)} AS {name}' for name in reports.FEES)}
FROM v WHERE place = 1 GROUP BY ALL"""

PROFIT_ATTAINMENT_SQL = f"""
WITH c AS (
  SELECT _sheet, product_line, product_detail, metric, name, {_d.strip('cell')} AS cell
  FROM (UNPIVOT (SELECT * FROM profit_rows WHERE {_d.blank('skip_flag')} AND regexp_full_match(_sheet, '(预算|实际)_[0-9]{{4}}'))
        ON {', '.join(f'm{m:02}' for m in range(1, 13))} INTO NAME name VALUE cell)),
a AS (
  SELECT make_date(CAST(_sheet[4:] AS INT), CAST(name[2:] AS INT), 1) AS month, {_d.strip('product_line')} AS product_line,
    {_d.strip('product_detail')} AS product_detail, {_d.strip('metric')} AS metric, _sheet[:2] AS side,
    CAST(cell AS DECIMAL(28,10)) * (CASE WHEN {_d.strip('metric')} = '收支轧差' THEN -1 ELSE 1 END) AS amount
  FROM c WHERE regexp_full_match(cell, '{_d.NUM}')),
s AS (
  SELECT month, product_line, product_detail, metric, CAST(sum(amount) FILTER (side = '实际') AS DECIMAL(28,4)) AS actual,
    CAST(sum(amount) FILTER (side = '预算') AS DECIMAL(28,4)) AS budget
  FROM a GROUP BY ALL)
SELECT *, CASE WHEN budget <> 0 THEN CAST(actual AS DOUBLE) / CAST(budget AS DOUBLE) END AS attainment FROM s"""

RESTATEMENT_HISTORY_SQL = f"""
WITH d AS (
  SELECT file_id, path, mtime, lag(path) OVER (PARTITION BY period, file_name ORDER BY mtime, file_id) AS replaced
  FROM drop_files WHERE period IS NOT NULL AND file_name LIKE '%.xlsx' AND NOT starts_with(file_name, '~$')),
s AS (
  SELECT _file, {_month('month')} AS month, count(*) AS rows, {_sum(_d.amount('closing_aum'))} AS closing FROM asset_rows GROUP BY ALL),
m AS (SELECT DISTINCT d.*, s.month FROM d JOIN s ON s._file IN (d.path, d.replaced) WHERE s.month IS NOT NULL),
c AS (
  SELECT m.month, m.file_id, m.mtime AS arrived_at, COALESCE(n.rows, 0) AS rows,
    CAST(COALESCE(n.closing, 0) - COALESCE(o.closing, 0) AS DECIMAL(28,4)) AS change
  FROM m LEFT JOIN s n ON n._file = m.path AND n.month = m.month LEFT JOIN s o ON o._file = m.replaced AND o.month = m.month)
SELECT *, CAST(sum(change) OVER (PARTITION BY month ORDER BY arrived_at, file_id) AS DECIMAL(28,4)) AS closing FROM c"""


def _event_rows(table: str, source: int) -> str:
    return f"""
  SELECT {source} AS source, e.row_id, {_d.date_shapes('e.report_month')} AS month, {_d.company_norm('e.company_id')} AS company_id,
    e.customer_full_name AS name, COALESCE(sb.value, e.business_type) AS business, COALESCE(sp.value, e.plan_type) AS kind,
    {_d.plan_code_norm('e.plan_code')} AS plan_code, COALESCE(b.value, 'G00') AS branch_code, {_d.units('e.plan_size')} AS weight
  FROM {table} e LEFT JOIN {_d.code_map('short_type')} sb ON sb.key = {_d.strip('e.business_type')}
  LEFT JOIN {_d.code_map('short_type')} sp ON sp.key = {_d.strip('e.plan_type')}
  LEFT JOIN {_d.code_map('branch')} b ON b.key = {_d.strip('e.branch')}"""


def _known(x: str, mark: str) -> str:
    return f"string_agg(DISTINCT {_d.nullif_blank(x)}, '{mark}' ORDER BY {_d.nullif_blank(x)})"


CUSTOMER_MASTER_SQL = f"""
WITH r AS (
  SELECT 0 AS source, row_id, month, company_id, customer_name AS name, business_type AS business, plan_type AS kind,
    plan_code, branch_code, aum AS weight
  FROM {_d.asset_facts(', a.customer_name, a.business_type, a.plan_type')}
  UNION ALL {_event_rows('award_rows', 1)} UNION ALL {_event_rows('loss_rows', 2)}),
k AS (SELECT * FROM r WHERE company_id <> '' AND NOT starts_with(company_id, 'IN')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id, source ORDER BY weight DESC NULLS LAST, row_id) AS place FROM k),
s AS (
  SELECT company_id, source, arg_min({_d.strip('name')}, row_id) FILTER (NOT {_d.blank('name')}) AS customer_name,
    {_known('business', '+')} AS qualifications, {_known('kind', '/')} AS plan_types, {_known('plan_code', ',')} AS plans,
    count(DISTINCT {_d.nullif_blank('plan_code')}) AS plan_count,
    COALESCE(strftime(min(month), '%y%m'), '') || ['新建', '中标', '流失'][any_value(source) + 1] AS tag
  FROM k GROUP BY company_id, source),
t AS (SELECT company_id, min(source) AS source, list_sort(list(tag)) AS tags FROM s GROUP BY ALL)
SELECT company_id, s.customer_name, ['新客', '中标客户', '流失客户'][source + 1] AS customer_type, p.branch_code AS lead_branch,
  p.plan_code AS key_plan, s.qualifications, s.plan_types, s.plans, s.plan_count, t.tags
FROM t JOIN s USING (company_id, source) JOIN ranked p USING (company_id, source) WHERE p.place = 1"""
