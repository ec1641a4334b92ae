"""Named load jobs: merge modes over the plan registry and scope reloads of assets.

The registry's change log is split at a cut-over instant into a stored side
(older records) and an incoming batch (newer records); each side is first
reduced to its newest record per key.  Asset reloads take the base and V1
deliveries as stored rows and V2-or-later re-deliveries as the batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pensionlake.functions.dates import standardize_date
from pensionlake.operators import loads
from pensionlake.operators.stored_tables import StoredTable
from pensionlake.plans import duck as _d
from pensionlake.session import new_run_path, work_dir
from pensionlake.sources.tables import read_table

REGISTRY_KEY = ("kind", "plan_code", "portfolio_code")
REGISTRY_VALUES = ("plan_name", "plan_type", "portfolio_name", "portfolio_type", "company_id", "branch_code")
REGISTRY_SPLIT = dt.datetime(2025, 1, 1)
SCOPE = ("month", "business_type", "plan_type")
DEFAULT_DELETE_MONTHS = ("2024-01", "2025-12")


def _registry_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    reg = read_table(spark, root, "plan_registry")
    older = F.col("updated_at").isNull() | (F.col("updated_at") < F.lit(REGISTRY_SPLIT))
    order = ("updated_at", "record_id")
    return (loads.latest_per_key(reg.filter(older), REGISTRY_KEY, order),
            loads.latest_per_key(reg.filter(~older), REGISTRY_KEY, order))


def load_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Newer registry records upserted into the older state."""
    target, batch = _registry_sides(spark, root)
    return loads.upsert(target, batch, REGISTRY_KEY).select(
        *REGISTRY_KEY, "record_id", "plan_name", "branch_code", "updated_at", "action")


def load_insert_missing(spark: SparkSession, root: str) -> DataFrame:
    """Newer registry records inserted only where the key is new."""
    target, batch = _registry_sides(spark, root)
    return loads.insert_missing(target, batch, REGISTRY_KEY).select(*REGISTRY_KEY, "record_id", "origin")


_MERGE_COLS = (*REGISTRY_KEY, "record_id", *REGISTRY_VALUES, "updated_at")


def load_fill_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Stored registry values kept; only their nulls filled from newer records."""
    target, batch = _registry_sides(spark, root)
    return loads.fill_nulls(target, batch, REGISTRY_KEY, REGISTRY_VALUES).select(*_MERGE_COLS)


def load_patch(spark: SparkSession, root: str) -> DataFrame:
    """Newer non-null registry values patched over the stored ones."""
    target, batch = _registry_sides(spark, root)
    return loads.patch(target, batch, REGISTRY_KEY, REGISTRY_VALUES).select(*_MERGE_COLS)


def version_folder(path_col: str = "_file"):
    """n of the 'V<n>' segment of a path, or null."""
    return F.regexp_extract(F.col(path_col), r"(?:^|/)V(\d+)/", 1).try_cast("int")


def _asset_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rows = read_table(spark, root, "asset_rows")
    v = version_folder()
    return rows.filter(v.isNull() | (v == 1)), rows.filter(v >= 2)


def load_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Re-delivered asset rows replace the stored rows of their scopes.

    The stored table is partitioned by the month that its month text stands for,
    so that only months with re-delivered rows are written anew.
    """
    table = StoredTable.new(spark, "asset_rows", "period")
    period = F.trunc(standardize_date("month"), "month").alias("period")
    for rows, origin in zip(_asset_sides(spark, root), ("target", "batch")):
        state = table.replace(rows.select("*", period, F.lit(origin).alias("origin")), (*SCOPE, "period"))
    return state.select("row_id", "origin")


APPEND_FROM = "202501"
NOT_STORED = ("region", "pension_center", "reporter", "insert_sql")


def load_append(spark: SparkSession, root: str) -> DataFrame:
    """Reported wins of newer drops appended to those stored, which lack some columns of the sheets."""
    rows = read_table(spark, root, "award_rows")
    newer = F.coalesce(F.regexp_extract("_file", r"(?:^|/)(\d{6})/", 1) >= APPEND_FROM, F.lit(False))
    table = StoredTable.new(spark, "award_rows")
    table.append(rows.filter(~newer).drop(*NOT_STORED))
    dropped = table.append(rows.filter(newer), batch_id=f"from-{APPEND_FROM}")
    loads.write_version(spark, spark.createDataFrame([(APPEND_FROM, dropped)], "batch string, dropped array<string>"), "appended_batches")
    return table.read()


def preview_load(spark: SparkSession, root: str) -> DataFrame:
    """What the scope reload would delete and insert, writing nothing."""
    target, batch = _asset_sides(spark, root)
    return loads.preview_refresh(target, batch, SCOPE)


def delete_by_scope(spark: SparkSession, root: str, months=DEFAULT_DELETE_MONTHS,
                    column: str | None = None, values=()) -> DataFrame:
    """Asset rows that survive deleting whole months (or listed column values)."""
    rows = read_table(spark, root, "asset_rows")
    if column is not None:
        kept = loads.delete_values(rows, column, values)
    else:
        dates = [dt.date(int(m[:4]), int(m[-2:]), 1) for m in months]
        kept = loads.delete_months(rows, F.trunc(standardize_date("month"), "month"), dates)
    return kept.select("row_id")


def latest_per_key(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Newest registry record per plan or portfolio key, optionally since a time."""
    reg = read_table(spark, root, "plan_registry").select(*REGISTRY_KEY, "record_id", "updated_at")
    if since is not None:
        reg = reg.filter(F.col("updated_at") >= F.lit(since))
    return loads.latest_per_key(reg, REGISTRY_KEY, ("updated_at", "record_id"))


def add_virtual_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """A placeholder portfolio QT<plan> for every plan that has none."""
    reg = read_table(spark, root, "plan_registry")
    plans = reg.filter(F.col("kind") == "plan").select("plan_code").distinct()
    with_portfolio = reg.filter(F.col("kind") == "portfolio").select("plan_code")
    missing = plans.join(with_portfolio, "plan_code", "left_anti")
    return missing.select("plan_code", F.concat(F.lit("QT"), F.col("plan_code")).alias("portfolio_code"))


SYNC_COLUMNS = (*REGISTRY_KEY, *REGISTRY_VALUES, "updated_at")


def reference_changes(registry: DataFrame, mark: dt.datetime | None) -> tuple[DataFrame, dt.datetime | None]:
    """Newest record per key among rows at or after the mark, and the new mark."""
    src = registry if mark is None else registry.filter(F.col("updated_at") >= F.lit(mark))
    newest = src.agg(F.max("updated_at")).first()[0]
    new_mark = newest if newest is not None and (mark is None or newest > mark) else mark
    latest = loads.latest_per_key(src.select(*SYNC_COLUMNS, "record_id"), REGISTRY_KEY, ("updated_at", "record_id"))
    return latest.select(*SYNC_COLUMNS), new_mark


MARK_TABLE = "reference_sync_marks"
SYNC_SCHEMA = "source string, mark timestamp, dimensions string, synced_at timestamp"


def _mark_path(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/{MARK_TABLE}"


def last_sync(spark: SparkSession, source: str) -> Row | None:
    """``mark`` and ``dimensions`` (a path) of the last sync of ``source``; None before the first."""
    try:
        syncs = spark.read.schema(SYNC_SCHEMA).parquet(_mark_path(spark))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return syncs.filter(F.col("source") == source).orderBy(F.desc("synced_at")).first()


def stored_mark(spark: SparkSession, source: str) -> dt.datetime | None:
    """The sync mark stored for ``source``; None before its first sync."""
    last = last_sync(spark, source)
    return last and last["mark"]


def synced_dimensions(spark: SparkSession, source: str) -> DataFrame | None:
    """The plan and portfolio dimensions as the last sync of ``source`` left them."""
    last = last_sync(spark, source)
    return last and spark.read.parquet(last["dimensions"])


def reference_sync(spark: SparkSession, root: str, mark: dt.datetime | None = None,
                   incremental: bool = False) -> DataFrame:
    """Plans and portfolios changed since a mark, stamped authoritative.

    With ``incremental`` and no explicit ``mark`` the last mark stored for
    this registry is used (everything is read on the first run).  The
    changes are upserted into the stored dimensions, as a new version.  One row
    then names that version and the new mark, so a run that stops
    earlier leaves both as they were.
    """
    last = last_sync(spark, root) if incremental or mark is not None else None
    if mark is None and last is not None:
        mark = last["mark"]
    changes, new_mark = reference_changes(read_table(spark, root, "plan_registry"), mark)
    stamped = changes.select(
        *SYNC_COLUMNS, F.lit("authoritative").alias("source"), F.lit(False).alias("needs_review"),
        F.lit(new_mark).cast("timestamp").alias("new_mark"))
    written = loads.write_version(spark, stamped, "reference_sync", partition_by=("kind",))
    rows = written.select(*SYNC_COLUMNS, "source", "needs_review")
    if last is not None:
        rows = loads.upsert(spark.read.parquet(last["dimensions"]), rows, REGISTRY_KEY).drop("action")
    path = new_run_path(spark, "reference_dimensions")
    rows.write.parquet(path)
    if new_mark is not None:
        (spark.createDataFrame([(root, new_mark, path)], "source string, mark timestamp, dimensions string")
         .withColumn("synced_at", F.current_timestamp()).write.mode("append").parquet(_mark_path(spark)))
    return written.select(*SYNC_COLUMNS, "source", "needs_review", "new_mark")


# Reference queries (DuckDB).
_REG_SIDES = (
    "t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kind, plan_code, portfolio_code "
    "ORDER BY updated_at DESC NULLS LAST, record_id DESC) rn FROM plan_registry "
    "WHERE updated_at IS NULL OR updated_at < TIMESTAMP '2025-01-01') WHERE rn = 1), "
    "b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kind, plan_code, portfolio_code "
    "ORDER BY updated_at DESC NULLS LAST, record_id DESC) rn FROM plan_registry "
    "WHERE updated_at >= TIMESTAMP '2025-01-01') WHERE rn = 1)")
_REG_ON = ("t.kind IS NOT DISTINCT FROM b.kind AND t.plan_code IS NOT DISTINCT FROM b.plan_code "
           "AND t.portfolio_code IS NOT DISTINCT FROM b.portfolio_code")
_KEYS = ", ".join(f"CASE WHEN t.record_id IS NOT NULL THEN t.{k} ELSE b.{k} END AS {k}" for k in REGISTRY_KEY)

LOAD_UPSERT_SQL = (
    f"WITH {_REG_SIDES} SELECT {_KEYS}, "
    + ", ".join(f"CASE WHEN b.record_id IS NOT NULL THEN b.{c} ELSE t.{c} END AS {c}"
                for c in ("record_id", "plan_name", "branch_code", "updated_at"))
    + ", CASE WHEN b.record_id IS NOT NULL AND t.record_id IS NOT NULL THEN 'updated' "
    "WHEN b.record_id IS NOT NULL THEN 'inserted' ELSE 'kept' END AS action "
    f"FROM t FULL OUTER JOIN b ON {_REG_ON}")

LOAD_INSERT_MISSING_SQL = (
    f"WITH {_REG_SIDES} SELECT kind, plan_code, portfolio_code, record_id, 'target' AS origin FROM t "
    f"UNION ALL SELECT kind, plan_code, portfolio_code, record_id, 'batch' FROM b "
    f"WHERE NOT EXISTS (SELECT 1 FROM t WHERE {_REG_ON})")


def _merge_sql(batch_first: bool) -> str:
    meta = "b" if batch_first else "t"
    vals = []
    for c in REGISTRY_VALUES:
        merged = f"COALESCE(b.{c}, t.{c})" if batch_first else f"COALESCE(t.{c}, b.{c})"
        vals.append(f"CASE WHEN t.record_id IS NOT NULL AND b.record_id IS NOT NULL THEN {merged} "
                    f"WHEN t.record_id IS NOT NULL THEN t.{c} ELSE b.{c} END AS {c}")
    metas = [f"CASE WHEN t.record_id IS NOT NULL AND b.record_id IS NOT NULL THEN {meta}.{c} "
             f"WHEN t.record_id IS NOT NULL THEN t.{c} ELSE b.{c} END AS {c}" for c in ("record_id", "updated_at")]
    return (f"WITH {_REG_SIDES} SELECT {_KEYS}, {metas[0]}, " + ", ".join(vals) + f", {metas[1]} "
            f"FROM t FULL OUTER JOIN b ON {_REG_ON}")


LOAD_FILL_NULLS_SQL = _merge_sql(False)
LOAD_PATCH_SQL = _merge_sql(True)

_V = "TRY_CAST(regexp_extract(_file, '(?:^|/)V(\\d+)/', 1) AS INT)"
_ASSET_SIDES = (f"t AS (SELECT * FROM asset_rows WHERE {_V} IS NULL OR {_V} = 1), "
                f"b AS (SELECT * FROM asset_rows WHERE {_V} >= 2)")
_SCOPE_ON = ("t.month IS NOT DISTINCT FROM b.month AND t.business_type IS NOT DISTINCT FROM b.business_type "
             "AND t.plan_type IS NOT DISTINCT FROM b.plan_type")

LOAD_REFRESH_SQL = (
    f"WITH {_ASSET_SIDES} SELECT row_id, 'target' AS origin FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_SCOPE_ON}) "
    "UNION ALL SELECT row_id, 'batch' FROM b")

PREVIEW_LOAD_SQL = (
    f"WITH {_ASSET_SIDES}, s AS (SELECT DISTINCT month, business_type, plan_type FROM b), "
    "d AS (SELECT count(*) AS n FROM t WHERE EXISTS (SELECT 1 FROM s b WHERE " + _SCOPE_ON + ")) "
    "SELECT (SELECT count(*) FROM s) AS scopes, (SELECT n FROM d) AS rows_deleted, "
    "(SELECT count(*) FROM b) AS rows_inserted, "
    "(SELECT count(*) FROM t) - (SELECT n FROM d) + (SELECT count(*) FROM b) AS rows_after")

DELETE_BY_SCOPE_SQL = (
    f"SELECT row_id FROM asset_rows WHERE {_d.date_shapes('month')} IS NULL OR "
    f"date_trunc('month', {_d.date_shapes('month')}) NOT IN (DATE '2024-01-01', DATE '2025-12-01')")

LATEST_PER_KEY_SQL = (
    "SELECT kind, plan_code, portfolio_code, record_id, updated_at FROM (SELECT *, row_number() OVER ("
    "PARTITION BY kind, plan_code, portfolio_code ORDER BY updated_at DESC NULLS LAST, record_id DESC) rn "
    "FROM plan_registry) WHERE rn = 1")

ADD_VIRTUAL_PORTFOLIOS_SQL = (
    "SELECT DISTINCT plan_code, 'QT' || plan_code AS portfolio_code FROM plan_registry p WHERE kind = 'plan' "
    "AND NOT EXISTS (SELECT 1 FROM plan_registry q WHERE q.kind = 'portfolio' AND q.plan_code = p.plan_code)")

REFERENCE_SYNC_SQL = (
    "SELECT kind, plan_code, portfolio_code, " + ", ".join(REGISTRY_VALUES) + ", updated_at, "
    "'authoritative' AS source, false AS needs_review, (SELECT max(updated_at) FROM plan_registry) AS new_mark "
    "FROM (SELECT *, row_number() OVER (PARTITION BY kind, plan_code, portfolio_code "
    "ORDER BY updated_at DESC NULLS LAST, record_id DESC) rn FROM plan_registry) WHERE rn = 1")

LOAD_APPEND_SQL = "SELECT * EXCLUDE (region, pension_center, reporter, insert_sql) FROM award_rows"
