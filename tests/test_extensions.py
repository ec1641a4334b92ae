"""Custom rules, row steps and custom aggregates on hand-built rows."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pensionlake.operators import cleansing, extensions


def test_registered_rule_runs_in_a_chain(spark):
    extensions.register_rule("mask_digits_test", lambda c, mark: F.regexp_replace(c, r"\d", mark), mark="#")
    try:
        df = spark.createDataFrame([(1, " a1b22 "), (2, None)], "id long, v string")
        out = {r.id: r for r in cleansing.cleanse_table(df, {"v": ("trim_whitespace", "mask_digits_test")}).collect()}
        assert out[1].v == "a#b##" and out[1]._cleansed_count == 1
        assert out[2]._cleansing_status["v"] == "null_input"
        with pytest.raises(ValueError):
            extensions.register_rule("mask_digits_test", lambda c: c)
    finally:
        cleansing.COLUMN_RULES.pop("mask_digits_test", None)


def test_pandas_rule(spark):
    rule = extensions.pandas_rule(lambda s: s.str.upper().str.strip())
    df = spark.createDataFrame([(1, " ab "), (2, None)], "id long, v string")
    got = {r.id: r.v for r in extensions.apply_rule(df, "v", rule).collect()}
    assert got == {1: "AB", 2: None}


def _make_step():
    # Built inside a function so the worker receives the step by value.
    def step(row):
        if row["amount"] is None:
            raise ValueError("amount missing")
        warnings = ["large"] if row["amount"] > 100 else []
        return {**row, "amount": row["amount"] * 2}, warnings
    return step


def test_row_step_keeps_failed_rows_and_reports(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 500.0)], "id long, amount double")
    out = {r.id: r for r in extensions.apply_row_step(df, _make_step()).collect()}
    assert out[1].amount == 10.0 and out[1]._warnings == [] and out[1]._errors == []
    assert out[2].amount is None and out[2]._errors == ["ValueError: amount missing"]
    assert out[3].amount == 1000.0 and out[3]._warnings == ["large"]


def test_row_step_can_stop_the_run(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None)], "id long, amount double")
    with pytest.raises(Exception, match="row step failed"):
        extensions.apply_row_step(df, _make_step(), stop_on_error=True).collect()


def test_custom_aggregate_splits_a_hot_key(spark):
    # One key holds most rows; the partial step runs on salted sub-groups.
    rows = [("hot", float(i % 3)) for i in range(3000)] + [("cold", 1.0), ("cold", 3.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "k string, v double")

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "s": [pdf["v"].sum()], "n": [len(pdf)]})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "mean": [pdf["s"].sum() / pdf["n"].sum()],
                             "parts": [len(pdf)]})

    out = {r.k: r for r in extensions.agg_custom(df, ["k"], partial=partial, partial_schema="k string, s double, n long",
                                                 merge=merge, out_schema="k string, mean double, parts long",
                                                 salt_buckets=16).collect()}
    assert out["hot"].mean == pytest.approx(1.0)
    assert 1 < out["hot"].parts <= 16
    assert out["cold"].mean == 2.0 and out[None].mean == 7.0
    plain = {r.k: r["avg(v)"] for r in extensions.agg_custom(df, ["k"], F.avg("v")).collect()}
    assert plain["hot"] == pytest.approx(out["hot"].mean)
