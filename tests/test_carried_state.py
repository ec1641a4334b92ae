"""State carried through renames, stops and long sheets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pensionlake.operators import identity, transforms
from pensionlake.operators.stored_tables import StoredTable
from pensionlake.plans import history_jobs
from pensionlake.sources.tables import read_table
from pensionlake.streaming import lookup_queue

NOW = dt.datetime(2026, 1, 20)
QUEUE = ("queue_id long, normalized_name string, status string, attempts int, last_error string, created_at timestamp_ntz, "
         "updated_at timestamp_ntz, next_retry_at timestamp_ntz, company_id string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_fill_over_many_ranges_equals_a_loop(spark):
    cells = [(sheet, n, None if (n * 7 + len(sheet)) % 11 else f"{sheet}{n}", "x" if n == 3 else None) for sheet in ("a", "bb", "c") for n in range(300)]
    expected, last = [], {}
    for sheet, n, value, mark in cells:
        last[sheet] = tuple(new if new is not None else old for new, old in zip((value, mark), last.get(sheet, (None, None))))
        expected.append((sheet, n, *last[sheet]))
    df = spark.createDataFrame(cells, "s string, n int, value string, mark string").repartition(5, "value")
    filled = transforms.forward_fill(df, ["value", "mark"], ["s"], ["n"])
    assert rows(filled) == sorted(expected, key=str)
    assert filled.columns == df.columns and rows(transforms.forward_fill(filled, ["value", "mark"], ["s"], ["n"])) == rows(filled)


def test_replayed_log(spark):
    def at(minute):
        return NOW + dt.timedelta(minutes=minute)

    log = [(1, at(0), "k", "10", Decimal("0.80"), "a"), (2, at(0), "k", "11", Decimal("0.80"), "b"), (3, at(1), "k", "12", Decimal("0.90"), "b"),
           (4, at(2), "k", "13", Decimal("0.90"), "a"), (5, at(0), "gone", "20", None, "a"), (6, at(1), "gone", None, None, "a"),
           (7, at(1), "back", None, None, "b"), (8, at(0), "back", "30", Decimal(1), "a"), (9, at(2), "back", "31", None, "b"), (10, at(3), "only", "40", None, "b")]
    frame = spark.createDataFrame(log, "change_id long, changed_at timestamp_ntz, lookup_key string, company_id string, confidence decimal(3,2), source string")
    frame = frame.withColumn("lookup_type", F.lit("t"))
    index = {r["lookup_key"]: (r["company_id"], r["source"], r["hit_count"]) for r in identity.replay_log(frame).collect()}
    assert index == {"k": ("12", "b", 3), "back": ("31", "b", 0), "only": ("40", "b", 0)}
    rebuilt, gone = identity.without_source(frame, "b")
    assert {r["lookup_key"]: (r["company_id"], r["hit_count"], r["changed"]) for r in rebuilt.collect()} == {"k": ("13", 1, True), "back": ("30", 0, True)}
    assert [r["lookup_key"] for r in gone.collect()] == ["only"]


def test_queue_drains_alike_after_a_stop(spark, monkeypatch):
    index = spark.createDataFrame([("a", "customer_name", "7"), ("a", "customer_name", "5"), ("b", "plan_code", "6")], "lookup_key string, lookup_type string, company_id string")
    later = NOW + dt.timedelta(days=2)
    queue = spark.createDataFrame([(1, "a", "pending", 1, None, NOW, NOW, later, None), (2, "b", "processing", 0, None, NOW, NOW, None, None),
                                   (3, "b", "pending", 5, None, NOW, NOW, None, None), (4, "b", "done", 2, None, NOW, NOW, None, None)], QUEUE)
    expected = {1: ("done", 1, "5"), 2: ("failed", 3, None), 3: ("failed", 6, None), 4: ("done", 2, None)}

    def state(table):
        return {r["queue_id"]: (r["status"], r["attempts"], r["company_id"]) for r in table.read().collect()}

    for batch in (None, 1):
        table = StoredTable.new(spark, "queue")
        table.append(queue)
        steps = []
        real = lookup_queue.advance
        with monkeypatch.context() as stopped:
            stopped.setattr(lookup_queue, "advance", lambda *args: real(*args) if not steps.append(1) and len(steps) < 3 else 1 / 0)
            with pytest.raises(ZeroDivisionError):
                lookup_queue.drain(table, index, NOW, batch)
        assert state(table) != expected
        lookup_queue.drain(table, index, NOW, batch)
        assert state(table) == expected


def test_renames_touch_only_their_rows(spark, small):
    history = StoredTable.new(spark, "contract_history", "status_year")
    before = read_table(spark, small, "contract_history")
    history.replace(before, ["contract_id"])
    snapshots = {"product_line": StoredTable.new(spark, "product_line_snapshot", "snapshot_month"), "plan": StoredTable.new(spark, "plan_snapshot", "snapshot_month")}
    for month in ("2025-11", "2025-12"):
        history_jobs.product_line_snapshot(spark, small, month, snapshots["product_line"])
        history_jobs.plan_snapshot(spark, small, month, snapshots["plan"])
    old = {name: table.read() for name, table in snapshots.items()}
    renamed = history_jobs.propagate_plan_names(spark, small, history_table=history, snapshots=snapshots)
    new_names = {r["contract_id"]: r["plan_name"] for r in renamed.collect()}
    assert renamed.filter("changed").count() > 0
    assert {r["contract_id"]: r["plan_name"] for r in history.read().collect()} == new_names
    assert rows(history.read().drop("plan_name", "product_line_name")) == rows(before.drop("plan_name", "product_line_name"))
    plans = snapshots["plan"].read()
    assert rows(plans.drop("plan_name")) == rows(old["plan"].drop("plan_name"))
    assert plans.select("snapshot_month").distinct().count() == 2
    names_by_plan = {r["plan_code"]: r["new_plan_name"] for r in identity.renamed_plans(read_table(spark, small, "plan_registry")).collect()}
    assert all(r["plan_name"] == names_by_plan.get(r["plan_code"], r["plan_name"]) for r in plans.collect())
    versions = history.versions().count()
    assert history_jobs.propagate_plan_names(spark, small, history_table=history, snapshots=snapshots).filter("changed").isEmpty()
    assert history.versions().count() == versions
