"""Jobs that carry state from run to run keep it whole, and repeating a run changes nothing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from pensionlake.operators import resolve
from pensionlake.operators.aggregates import agg_template
from pensionlake.operators.stored_tables import StoredTable
from pensionlake.plans import history_jobs, load_jobs
from pensionlake.streaming import lookup_queue

NOW = dt.datetime(2026, 1, 20)
INDEX = "index_id long, lookup_key string, lookup_type string, company_id string, confidence decimal(3,2), hit_count int, last_hit_at timestamp"
QUEUE = ("queue_id long, raw_name string, normalized_name string, temp_id string, status string, attempts int, last_error string, "
         "created_at timestamp, updated_at timestamp, next_retry_at timestamp")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_queue_goes_on_from_its_stored_state(spark):
    queue = spark.createDataFrame([(1, "A", "a", "IN1", "pending", 0, None, NOW, NOW, None),
                                   (2, "B", "b", "IN2", "pending", 0, None, NOW, NOW, None)], QUEUE)
    index = spark.createDataFrame([(1, "a", "customer_name", "11", Decimal(1), 0, None)], INDEX)
    state = queue
    for step, expected in enumerate([("pending", 1), ("pending", 2), ("failed", 3)]):
        state = lookup_queue.advance_and_store(spark, state, index, NOW + dt.timedelta(hours=step))
        found = {r["queue_id"]: r for r in state.collect()}
        assert (found[1]["status"], found[1]["company_id"], found[1]["attempts"]) == ("done", "11", 0)
        assert (found[2]["status"], found[2]["attempts"]) == expected
        assert found[2]["raw_name"] == "B"


def test_new_requests_join_the_queue_once(spark):
    resolved = spark.createDataFrame([(1, "B ", "b", "temp_id"), (2, "B", "b", "temp_id"), (3, "A", "a", "row_id")],
                                     "row_id long, raw_name string, normalized_name string, resolved_by string")
    queue = spark.createDataFrame([], QUEUE)
    new = lookup_queue.enqueue_unresolved(resolved, queue, "salt", NOW)
    assert [(r["raw_name"], r["status"], r["queue_id"] >= 0) for r in new.collect()] == [("B ", "pending", True)]
    assert lookup_queue.enqueue_unresolved(resolved, queue.unionByName(new), "salt", NOW).count() == 0


def test_every_tier_of_the_cascade(spark):
    maps = spark.createDataFrame([(1, "plan_override", "P1", "100", 1)],
                                 "map_id long, map_name string, key string, value string, priority int")
    index = spark.createDataFrame([
        (1, "P2", "plan_code", "200", Decimal("0.90"), 0, None), (2, "P2 ", "plan_code", "201", Decimal("0.95"), 4, None),
        (3, "东方钢铁", "customer_name", "N/A", Decimal("1.00"), 0, None), (4, "西部矿业", "customer_name", "300", Decimal("1.00"), 0, None),
        (5, "P3|南方电力", "plan_customer", "400", Decimal("1.00"), 0, None), (6, "北方重工", "former_name", "500", Decimal("1.00"), 0, None)], INDEX)
    registry = spark.createDataFrame([("中原化工", "600", Decimal("0.90"))],
                                     "__k_name string, registry_id string, registry_confidence decimal(3,2)")
    cases = [(1, "P1", "西部矿业", "9", "100", None), (2, "P2", "西部矿业", "9", "201", "index:plan_code"),
             (3, "P9", "西部矿业", "9", "300", "index:customer_name"), (4, "P3", "南方电力", None, "400", "index:plan_customer"),
             (5, None, "北方重工", None, "500", "index:former_name"), (6, None, "中原化工", "77", "77", "row_id"),
             (7, None, "中原化工", "IN5", "600", "registry"), (8, None, "东方钢铁", "N/A", None, "temp_id"), (9, None, None, None, None, None)]
    feed = spark.createDataFrame([c[:4] for c in cases], "row_id long, plan_code string, customer_name string, company_code string")
    resolved = resolve.resolve_companies(feed, maps, index, None, "salt", registry=registry)
    found = {r["row_id"]: r for r in resolved.collect()}
    assert len(found) == len(cases)
    for row_id, _, _, _, company, tier in cases:
        if tier == "temp_id":
            assert found[row_id]["company_id"].startswith("IN")
        else:
            assert found[row_id]["company_id"] == company
        assert row_id == 1 or found[row_id]["resolved_by"] == tier
    hits = {r["index_id"]: r["hit_count"] for r in resolve.record_index_hits(index, resolved, NOW).collect()}
    assert hits == {1: 0, 2: 5, 3: 0, 4: 1, 5: 1, 6: 1}


def test_snapshots_keep_their_months(spark, small):
    for job in (history_jobs.product_line_snapshot, history_jobs.plan_snapshot):
        table = StoredTable.new(spark, "snapshots", "snapshot_month")
        november = job(spark, small, "2025-11", table)
        both = job(spark, small, "2025-12", table)
        assert {r[0] for r in both.select("snapshot_month").distinct().collect()} == {dt.date(2025, 11, 30), dt.date(2025, 12, 31)}
        assert rows(both.filter(F.month("snapshot_month") == 11)) == rows(november)
        assert rows(job(spark, small, "2025-12", table)) == rows(both)


def test_synced_dimensions_hold_every_key(spark, odd, tmp_path):
    tables = str(tmp_path / "tables")  # the last sync's mark is kept per folder
    os.symlink(odd, tables)
    full = load_jobs.reference_sync(spark, tables, incremental=True)
    again = load_jobs.reference_sync(spark, tables, incremental=True)
    assert again.count() <= full.count()
    columns = full.drop("new_mark").columns
    assert rows(load_jobs.synced_dimensions(spark, tables).select(columns)) == rows(full.select(columns))


def test_template_slots_in_any_order(spark):
    df = spark.createDataFrame([(1, None, "x%s"), (2, "b", "y")], "row_id int, a string, c string")
    assert df.agg(agg_template("{c}-{a}/{c} {other}", ["a", "c"])).first()[0] == "x%s-b/x%s {other}"
