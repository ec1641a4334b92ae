"""Literal cases for the name normalisers."""

from __future__ import annotations

import pytest

from pensionlake.operators import names

PLAIN = "中国平安"
MARKED = [f"{PLAIN}-已转出", f"{PLAIN}(终止)", f"已转出-{PLAIN}", f"{PLAIN}及下属子企业", f"{PLAIN}-养老",
          f"{PLAIN}(团托)", f"{PLAIN}（）", f"  {PLAIN}  ", f"{PLAIN}——待转出", f"(原){PLAIN}", f"{PLAIN}（已转出）", f"已转出{PLAIN}",
          f"待转移{PLAIN}"]


def _run(spark, values, fn, **kw):
    df = spark.createDataFrame([(v,) for v in values], "customer_name string")
    out = fn(df, "customer_name", "n", **kw).collect()
    return {r["customer_name"]: r["n"] for r in out}


def test_placeholders_give_empty(spark):
    got = _run(spark, [None, "null", "N/A", " - "], names.normalize_names)
    assert set(got.values()) == {""}


def test_markers_and_suffixes_are_removed(spark):
    got = _run(spark, MARKED + [PLAIN], names.normalize_names)
    assert got == {v: PLAIN for v in MARKED + [PLAIN]}


@pytest.mark.parametrize("raw,expected", [
    ("abc（集团）公司", "ABC（集团）公司"),
    ("公司（集团）", "公司"),
    ("公司（普通合伙）", "公司（普通合伙）"),
    ("ＡＢＣ公司。", "ABC公司"),
    ("保留账户管理", "保留账户管理"),
    ("合并资产管理", "合并资产管理"),
    ("“甲”公司", "“甲”公司"),
])
def test_literal_cases(spark, raw, expected):
    assert _run(spark, [raw], names.normalize_names)[raw] == expected


def test_legacy_keeps_markers_next_to_han(spark):
    got = _run(spark, ["原野公司", "原-中国平安", "中国平安(已转出)", None], names.normalize_names_legacy)
    assert got["原野公司"] == "原野公司"
    assert got["原-中国平安"] == "中国平安"
    assert got["中国平安(已转出)"] == "中国平安"
    assert got[None] == ""


def test_legacy_full_width_output(spark):
    got = _run(spark, ["ABC(集团)公司"], names.normalize_names_legacy, to_full=True)
    assert got["ABC(集团)公司"] == "ＡＢＣ（集团）公司"


@pytest.mark.parametrize("name,expected", [
    ("深圳市华星科技有限公司", "华星科技"),
    ("上海源明钢铁集团有限公司", "源明钢铁"),
    ("湖南省长沙市天恒生物医药股份有限公司", "天恒生物"),
    ("东方红太阳能源有限公司", "东方红太阳"),
    ("国家大剧院艺术团体联合会", "国家大剧"),
    ("北京大学", "北京大学"),
    ("科技有限公司", "科技有限"),
    ("", ""),
])
def test_short_names(spark, name, expected):
    df = spark.createDataFrame([(name,)], "c string")
    assert names.abbreviate_names(df, "c", "n").first()["n"] == expected
