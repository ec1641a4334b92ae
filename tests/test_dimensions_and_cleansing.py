"""Dimension backfill, rosters, rule-chain cleansing, profile cleansing and id
change labels, checked on small hand-built rows (odd rows included) against
plain-Python expectations."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pensionlake.operators import cleansing, dimensions, profiles, quality, rosters

FACT_SCHEMA = ("row_id long, month date, plan_code string, plan_name string, plan_type string, "
               "portfolio_code string, portfolio_name string, portfolio_type string, product_line_code string, "
               "business_type string, branch_code string, company_id string, customer_name string, "
               "closing_aum decimal(18,4)")
D = dt.date


def _facts(spark):
    rows = [
        (1, D(2024, 1, 1), "P1", "Plan one", "集合计划", "F1", "Port one", "A", "PL201", "企年受托", "G01",
         "6000000001", "甲公司", Decimal(10)),
        (2, D(2024, 2, 1), "P1", None, "单一计划", "F1", None, "A", "PL201", "企年受托", "G01",
         "6000000001", "甲公司(新)", Decimal(50)),
        (3, D(2023, 12, 1), "P2", "Plan two", "单一计划", "F2", "Port two", "B", "PL202", "企年投资", "G99",
         "IN7ABC", "乙公司", Decimal(5)),
        (4, D(2024, 3, 1), None, "no plan", None, "  ", None, None, "PL202", "企年投资", None,
         None, None, None),
        (5, D(2024, 3, 1), "P1", "Plan one again", "单一计划", "F3", "Port three", "C", "PL201", "企年受托", "G01",
         "6000000001", "甲公司", Decimal(20)),
    ]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_backfill_inserts_missing_keys_with_provenance_and_keeps_stored(spark):
    facts = _facts(spark)
    stored = {"plan": dimensions._long(spark.createDataFrame(
        [("P1", "Registered plan one", None)], "key string, name string, category string"), "plan")}
    at = dt.datetime(2026, 2, 1)
    out = dimensions.backfill_dimensions(facts, stored, at, "assets").collect()
    by = {(r["dimension"], r["key"]): r for r in out}
    # Stored plan: values kept, tag of the first month merged, still authoritative.
    p1 = by[("plan", "P1")]
    assert p1["name"] == "Registered plan one" and p1["category"] is None
    assert p1["_source"] == "authoritative" and not p1["_needs_review"]
    assert p1["tags"] == ["2401新建"] and p1["action"] == "updated"
    # Missing plan derived from facts.
    p2 = by[("plan", "P2")]
    assert p2["_source"] == "auto_derived" and p2["_needs_review"] and p2["_derived_at"] == at
    assert p2["name"] == "Plan two" and p2["category"] == "单一计划" and p2["tags"] == ["2312新建"]
    # Blank and null keys never become dimension rows.
    assert not [k for k in by if k[1] is None or k[1].strip() == ""]
    # Portfolio parent is the plan with the most assets; first non-blank name by row order.
    assert by[("portfolio", "F1")]["parent_key"] == "P1" and by[("portfolio", "F1")]["name"] == "Port one"
    # Customer: name on the heaviest row; temporary ids need review.
    assert by[("customer", "6000000001")]["name"] == "甲公司(新)"
    assert by[("customer", "6000000001")]["category"] == "PL201"
    assert by[("customer", "IN7ABC")]["_needs_review"]
    assert {k[0] for k in by} == {"plan", "portfolio", "product_line", "branch", "customer"}


def test_backfill_fill_nulls_mode_fills_only_stored_nulls(spark):
    facts = _facts(spark)
    stored = {"plan": dimensions._long(spark.createDataFrame(
        [("P1", "Registered plan one", None)], "key string, name string, category string"), "plan")}
    out = dimensions.backfill_dimensions(facts, stored, dt.datetime(2026, 2, 1), "assets", mode="fill_nulls")
    p1 = out.filter((F.col("dimension") == "plan") & (F.col("key") == "P1")).first()
    assert p1["name"] == "Registered plan one"
    # Weighted most frequent plan type: 单一计划 twice (70 of assets) beats 集合计划 once.
    assert p1["category"] == "单一计划"


def test_provenance_metrics_and_pending_review(spark):
    out = dimensions.backfill_dimensions(_facts(spark), {}, dt.datetime(2026, 2, 1), "assets")
    metrics = {r["dimension"]: r for r in dimensions.provenance_metrics(out, review_limit=1).collect()}
    assert metrics["plan"]["derived"] == 2 and metrics["plan"]["derived_alert"]
    assert metrics["plan"]["review_alert"]
    review = dimensions.pending_review(out.drop("action"))
    assert "company_id" not in review.columns
    assert review.count() == out.filter("_needs_review").count()


def test_new_roster_members(spark):
    wins = spark.createDataFrame([("P1",), ("AN001",), (None,), ("P9",), ("P1",), ("S5",)], "plan_code string")
    plans = spark.createDataFrame([("P1", "one", "集合计划"), ("S5", "five", "单一计划"), ("P2", "two", "集合计划")],
                                  "plan_code string, plan_name string, plan_type string")
    ports = spark.createDataFrame([("P2", "F20", "p20", D(2024, 1, 1)), ("P1", "F10", "p10", D(2024, 5, 1)),
                                   ("S5", "F50", "p50", D(2020, 1, 1))],
                                  "plan_code string, portfolio_code string, portfolio_name string, opened_on date")
    roster = spark.createDataFrame([("P1",)], "plan_code string")
    got = {(r["member_kind"], r["plan_code"], r["portfolio_code"])
           for r in rosters.new_roster_members(wins, plans, ports, roster, D(2023, 12, 1)).collect()}
    assert got == {("won_plan", "S5", None), ("new_portfolio", "P2", "F20")}


def test_active_plan_roster_sums_opening_assets(spark):
    facts = spark.createDataFrame([
        ("P1", "职年投资", D(2023, 12, 1), Decimal(5)), ("P1", "职年投资", D(2023, 12, 1), Decimal(-1)),
        ("P2", "职年投资", D(2023, 12, 1), Decimal(-3)), ("P3", "企年受托", D(2023, 12, 1), Decimal(9)),
        ("P1", "企年受托", D(2023, 11, 1), Decimal(7))],
        "plan_code string, business_type string, month date, opening_aum decimal(18,4)")
    plans = spark.createDataFrame([("P1", "one", "集合计划"), ("P2", "two", "集合计划"), ("P3", "three", "单一计划")],
                                  "plan_code string, plan_name string, plan_type string")
    out = rosters.active_plan_roster(plans, facts, D(2023, 12, 1), "职年投资").collect()
    assert [(r["plan_code"], r["opening_aum"], r["qualification"]) for r in out] == [
        ("P1", Decimal(4), "企年受托+职年投资")]


def test_repair_branch_codes(spark):
    facts = spark.createDataFrame([
        (1, "S1", "单一计划", "G00", D(2024, 5, 1)), (2, "S1", "单一计划", "G00", D(2026, 1, 1)),
        (3, "P1", "集合计划", "G00", D(2024, 5, 1)), (4, "S2", "单一计划", "G00", D(2024, 5, 1)),
        (5, "S1", "单一计划", "G05", D(2024, 5, 1))],
        "row_id long, plan_code string, plan_type string, branch_code string, month date")
    plans = spark.createDataFrame([("S1", "G07"), ("P1", "G07"), ("S2", "G77")], "plan_code string, branch_code string")
    names = spark.createDataFrame([("G07",), ("G05",)], "branch_code string")
    got = {r["row_id"]: (r["branch_code"], r["repaired"])
           for r in rosters.repair_branch_codes(facts, plans, names, 2025).collect()}
    assert got == {1: ("G07", True), 2: ("G00", False), 3: ("G00", False), 4: ("G00", False), 5: ("G05", False)}


def test_metric_scaffold_is_the_full_grid(spark):
    periods = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 1),), (D(2024, 2, 1),)], "month date")
    maps = spark.createDataFrame([("product_line", "PL1", "x"), ("product_line", "PL2", "y"),
                                  ("branch", "a", "G01"), ("branch", "b", "G01"), ("branch", "c", "G02"),
                                  ("short_type", "k", "v")], "map_name string, key string, value string")
    grid = rosters.metric_scaffold(periods, maps, ("m1", "m2", "m3"))
    rows = grid.collect()
    assert len(rows) == 2 * 3 * 2 * 2
    assert len({(r.month, r.metric, r.product_line_code, r.branch_code) for r in rows}) == len(rows)
    assert all(r.value == 0 for r in rows)


def test_cleanse_table_counts_outcomes(spark):
    df = spark.createDataFrame([
        (1, " ¥1,234.50 ", "1.5%", " P1 "), (2, "", None, "P2"), (3, "待核实", "2", None), (4, "12万", "x", "P3")],
        "row_id long, amount string, rate string, code string")
    rules = {"amount": ("remove_currency_symbols", "clean_comma_separated_number"),
             "rate": ("remove_currency_symbols", "clean_comma_separated_number", "handle_percentage_conversion"),
             "code": ("trim_whitespace",)}
    out = {r.row_id: r for r in cleansing.cleanse_table(df, rules, numeric=["amount"]).collect()}
    assert Decimal(out[1].amount) == Decimal("1234.5") and Decimal(out[1].rate) == Decimal("0.015")
    assert out[1].code == "P1" and out[1]._cleansed_count == 3 and out[1]._failed_count == 0
    assert out[2]._cleansing_status["amount"] == "null_input" and out[2]._failed_count == 0
    assert out[3]._failed_fields == ["amount"] and Decimal(out[3].rate) == Decimal("0.02")
    assert sorted(out[4]._failed_fields) == ["amount", "rate"]


def test_cleanse_table_rejects_unknown_rules(spark):
    df = spark.createDataFrame([(1, "a")], "row_id long, v string")
    try:
        cleansing.cleanse_table(df, {"v": ("no_such_rule",)})
    except ValueError as err:
        assert "no_such_rule" in str(err)
    else:
        raise AssertionError("unknown rule accepted")


def test_cleanse_company_profiles(spark):
    # Made-up registry responses for the test, including a truncated one.
    docs = [
        ("c1", json.dumps({"businessInfodto": {"registerCaptial": "1,200万元", "registered_date": "2015年07月12日",
                                               "collegues_num": "100-499人", "company_name": " 甲 ",
                                               "status": "存续"}}, ensure_ascii=False)),
        ("c2", json.dumps({"registerCaptial": "1000万美元", "registered_date": "20080414",
                           "collegues_num": "少于50人"}, ensure_ascii=False)),
        ("c3", json.dumps({"businessInfodto": {"registerCaptial": "", "collegues_num": "超过1000人"}},
                          ensure_ascii=False)),
        ("c4", '{"businessInfodto": {"registerCaptial": "3亿"'),
        ("c5", None),
    ]
    df = spark.createDataFrame(docs, "company_id string, profile_json string")
    out = {r.company_id: r for r in profiles.cleanse_company_profiles(df).collect()}
    assert out["c1"].registered_capital == Decimal("12000000.00")
    assert out["c1"].registered_date == D(2015, 7, 12) and out["c1"].colleagues_num == 100
    assert out["c1"].company_name == "甲" and out["c1"].registered_status == "存续"
    assert out["c1"].cleansing_status["registered_capital"] == "cleansed"
    assert out["c2"].registered_capital is None
    assert out["c2"].cleansing_status["registered_capital"] == "parse_failed"
    assert out["c2"].registered_date == D(2008, 4, 14) and out["c2"].colleagues_num == 50
    assert out["c3"].cleansing_status["registered_capital"] == "null_input"
    assert out["c3"].colleagues_num is None and out["c3"].cleansing_status["colleagues_num"] == "parse_failed"
    assert out["c4"].cleansing_status["registered_capital"] == "parse_failed"
    assert out["c5"].cleansing_status["registered_capital"] == "null_input"
    assert len(profiles.TEXT_FIELDS) + len(profiles.AMOUNT_FIELDS) + len(profiles.DATE_FIELDS) + 1 >= 38


def test_classify_id_changes(spark):
    left = spark.createDataFrame([(1, ""), (2, "6000000001"), (3, "6000000001"), (4, "IN1"), (5, "600"),
                                  (6, "N/A"), (7, None), (8, "6000000009")], "row_id long, company_id string")
    right = spark.createDataFrame([(1, "6000000002"), (2, "INXYZ"), (3, "6000000003"), (4, "IN2"), (5, "600"),
                                   (6, "6000000004"), (7, ""), (8, None)], "row_id long, company_id string")
    got = {r.row_id: r.classification for r in quality.classify_id_changes(left, right, ["row_id"]).collect()}
    assert got == {1: "upgrade", 2: "regression", 3: "source_difference", 4: "needs_review", 6: "upgrade",
                   8: "needs_review"}


def test_join_tables_left_joins_details_without_shadowing(spark):
    from pensionlake.operators.lookups import join_tables
    primary = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, name string")
    d1 = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "id long, name string")
    d2 = spark.createDataFrame([(2, 20)], "id long, size int")
    rows = sorted(join_tables(primary, [(d1, ["id"]), (d2, ["id"])]).collect(), key=lambda r: (r.id, r.d1_name or ""))
    assert [(r.id, r.name, r.d1_name, r.size) for r in rows] == [
        (1, "a", "x", None), (1, "a", "y", None), (2, "b", "z", 20), (3, None, None, None)]


def test_incremental_reference_sync_resumes_from_the_stored_mark(spark, small):
    from pensionlake.plans import load_jobs
    first = load_jobs.reference_sync(spark, small, incremental=True).collect()
    mark = load_jobs.stored_mark(spark, small)
    assert mark is not None and mark == max(r.updated_at for r in first if r.updated_at is not None)
    second = load_jobs.reference_sync(spark, small, incremental=True).collect()
    assert 0 < len(second) <= len(first)
    assert all(r.updated_at is not None and r.updated_at >= mark for r in second)
    full = load_jobs.reference_sync(spark, small).count()
    assert full == len(first)
