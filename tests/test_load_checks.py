"""Checks before and after a load, on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pensionlake.operators import quality, resolve
from pensionlake.operators.stored_tables import StoredTable
from pensionlake.plans import feed_jobs
from pensionlake.plans.delivery_jobs import load_guarded


def test_gold_report_names_every_fault(spark):
    facts = spark.createDataFrame([("a", -1, 1), (None, 2, 1), (None, -3, 1)], "code string, amount int, extra int")
    report = quality.gold_report(facts, "code string, amount bigint, month date", ["code", "month"], ["amount"])
    assert {(r["check_name"], r["column_name"], r["failures"], r["passed"]) for r in report.collect()} == {
        ("not_null", "code", 2, False), ("non_negative", "amount", 2, False), ("closed_schema", "amount,extra,month", 3, False)}


def test_stored_asset_facts_keep_their_schema(spark, small):
    report = {(r["check_name"], r["column_name"]): r["passed"] for r in feed_jobs.validate_gold(spark, small).collect()}
    assert report[("closed_schema", "")] and report[("not_null", "month")]


def test_bad_feed_leaves_stored_facts_alone(spark, small):
    table = StoredTable.new(spark, "asset_facts", "month")
    before = feed_jobs.assets_feed_load(spark, small, "202501", table)
    with pytest.raises(quality.TooManyErrors):
        feed_jobs.assets_feed_load(spark, small, "202502", table, error_limit=0.01)
    assert table.versions().count() == 1 and table.read().count() == before.count() > 0


def test_each_delivery_stops_by_itself(spark):
    def rows(file, good, bad):
        return [(file, n, []) for n in range(good)] + [(file, -1, ["amount", "name"])] * bad

    table, quarantine = StoredTable.new(spark, "payments"), StoredTable.new(spark, "quarantine")
    schema = "_file string, n int, _errors array<string>"
    first = spark.createDataFrame(rows("a", 9, 1) + rows("b", 10, 1) + rows("c", 3, 0), schema)
    report = {r["_file"]: (r["rows"], r["failed"], r["loaded"]) for r in load_guarded(first, table, quarantine).collect()}
    assert report == {"a": (10, 1, False), "b": (11, 1, True), "c": (3, 0, True)}
    load_guarded(spark.createDataFrame(rows("c", 1, 5) + rows("b", 2, 0), schema), table, quarantine)
    kept = {r["_file"]: r["n"] for r in table.read().groupBy("_file").agg(F.count("*").alias("n")).collect()}
    assert kept == {"b": 2, "c": 3}  # the broken second delivery of c changed nothing
    assert quarantine.read().groupBy("_file").count().count() == 3


def test_registry_forgives_typing_errors(spark):
    registry = spark.createDataFrame([("东方钢铁有限公司", "1", Decimal("1.00")), ("南方电力", "2", Decimal("0.60"))],
                                     "__k_name string, registry_id string, registry_confidence decimal(3,2)")
    names = spark.createDataFrame([("东方钢铁有限公司", 1), ("东方钢铁有限公", 2), ("南方电力", 3), ("南方电", 4), ("别家公司", 5)], "__k_name string, __first long")
    found = {r[0]: (r[1], float(r[2])) for r in resolve.resolve_registry(names, registry, max_errors=2).collect()}
    assert found == {"东方钢铁有限公司": ("1", 1.0), "东方钢铁有限公": ("1", 0.8), "南方电力": ("2", 0.6)}
    assert resolve.resolve_registry(names, registry).count() == 2
