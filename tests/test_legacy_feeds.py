"""The spec-driven legacy feed cleaner on hand-built sheets (odd rows included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pensionlake.operators.legacy_feeds import (LEGACY_DEFAULT_ID, LegacyFeedSpec, LegacyRefs, clean_feeds,
                                                clean_legacy_feed)


def _refs(spark):
    maps = spark.createDataFrame(
        [(1, "branch", "北京", "G01", 0), (2, "branch", "北京分公司", "G01", 0), (3, "branch", "上海", "G02", 0),
         (4, "hardcoded_plan", "S9", "6000000009", 0), (5, "business_type", "企年受托", "PL201", 0)],
        "map_id long, map_name string, key string, value string, priority int")
    names = spark.createDataFrame([("甲公司", "6000000001"), ("乙公司", "6000000002"), ("乙公司", "6000000003")],
                                  "lookup_key string, company_id string")
    plans = spark.createDataFrame([("P1", "6000000007")], "plan_code string, company_id string")
    ports = spark.createDataFrame([("0001", "P1"), ("0002", "P2"), ("0002", "P0")],
                                  "portfolio_code string, plan_code string")
    return LegacyRefs(maps, names, plans, ports)


def test_three_tier_ids_dates_percents_and_branches(spark):
    sheet = spark.createDataFrame([
        ("f", 2, "2024年3月", " 北京分公司 ", "P1", "乙公司", "1.5%", "1,000"),
        ("f", 3, "20240301", "上海", "P5", "甲公司-已转出", "0.02", "x"),
        ("f", 4, "", "火星", "S9", None, None, None),
        ("f", 5, "2024-03", "北京", "P5", "", "2%", "3"),
    ], "_file string, _row int, `月度` string, `机构` string, `年金计划号` string, `客户名称` string, "
       "`新客固费费率` string, `已客提费扩面供款` string")
    spec = LegacyFeedSpec("fee_increase", renames={"机构": "机构名称"}, dates=("月度",), branch="机构名称",
                          percents=("新客固费费率",), numbers=("已客提费扩面供款",), name="客户名称",
                          ids="three_tier", plan="年金计划号")
    out = {r["_row"]: r for r in clean_legacy_feed(sheet.withColumn("_sheet", sheet["_file"]), spec,
                                                   _refs(spark)).collect()}
    assert out[2]["月度"] == dt.date(2024, 3, 1) and out[2]["branch_code"] == "G01"
    assert out[2]["company_id"] == "6000000007"          # plan mapping wins
    assert out[2]["新客固费费率"] == Decimal("0.015") and out[2]["已客提费扩面供款"] == Decimal("1000")
    assert out[3]["company_id"] == "6000000001"          # by cleaned name
    assert out[3]["客户名称"] == "甲公司" and out[3]["客户名称_raw"] == "甲公司-已转出"
    assert out[3]["已客提费扩面供款"] is None and out[3]["新客固费费率"] == Decimal("0.02")
    assert out[4]["branch_code"] is None and out[4]["月度"] is None
    assert out[4]["company_id"] == "6000000009"          # nameless: hard-coded plan id
    assert out[5]["company_id"] == LEGACY_DEFAULT_ID      # nameless, no plan id: default
    assert {r["feed"] for r in out.values()} == {"fee_increase"}


def test_fill_down_required_portfolio_plan_and_drops(spark):
    sheet = spark.createDataFrame([
        ("f", "s", 2, "F0001", "组合一", "10", "2024-01", "区", "x"),
        ("f", "s", 3, "", "", "", "2024-02", "区", "x"),
        ("f", "s", 4, "F0002", "组合二", "5", None, "区", "x"),
        ("f", "s", 5, None, None, None, "2024-03", "区", "x"),
        ("g", "s", 2, None, None, None, "2024-01", "区", "x"),
    ], "_file string, _sheet string, _row int, `组合代码` string, `组合名称` string, `浮动金额` string, "
       "`计提月度` string, `渠道\\n` string, `Unnamed_9` string")
    spec = LegacyFeedSpec("floating_fee", renames={"组合代码": "portfolio_code"}, required=("计提月度",),
                          fill_down=("portfolio_code", "组合名称", "浮动金额"), dates=("计提月度",),
                          numbers=("浮动金额",), portfolio="portfolio_code", plan_from_portfolio=True,
                          drop=("渠道",), drop_containing=("Unnamed",))
    rows = clean_feeds({"floating_fee": sheet}, {"floating_fee": spec}, _refs(spark)).collect()
    got = {(r["_file"], r["_row"]): (r["portfolio_code"], r["组合名称"], r["浮动金额"], r["plan_code"]) for r in rows}
    # Row 4 has no accrual month and is dropped before filling; fills never cross files.
    assert got == {("f", 2): ("0001", "组合一", Decimal(10), "P1"), ("f", 3): ("0001", "组合一", Decimal(10), "P1"),
                   ("f", 5): ("0001", "组合一", Decimal(10), "P1"), ("g", 2): (None, None, None, None)}
    assert "渠道" not in rows[0].asDict() and "Unnamed_9" not in rows[0].asDict()


def test_clean_headers_numbers_repeats(spark):
    from pensionlake.operators.legacy_feeds import clean_headers
    df = spark.createDataFrame([("a", "b", "c", "d")]).toDF("名称", "名称\n", "金额（元）", "名称 ")
    assert clean_headers(df).columns == ["名称", "名称_1", "金额", "名称_2"]
