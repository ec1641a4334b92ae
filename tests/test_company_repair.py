"""Missing company ids are filled in the stored rows, and nothing else in them changes."""

import datetime as dt

import pytest

from pensionlake.operators.stored_tables import StoredTable
from pensionlake.plans.identity_jobs import NAME_SOURCES
from pensionlake.plans.resolution_jobs import repair_company_ids

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


@pytest.mark.parametrize("partition", [None, "period"])
def test_ids_are_filled_in_place(spark, small, partition, monkeypatch):
    tables = {}
    for source, id_col, name_col in NAME_SOURCES:
        tables[source] = StoredTable.new(spark, source, partition)
        # Row 2 has an id, row 3 an unknown name; row 4 comes twice, so each copy takes both copies' ids.
        tables[source].append(spark.createDataFrame(
            [(1, JAN, " ", None, "a"), (2, JAN, "700", None, "b"), (3, FEB, None, "查无此名", "c"), (4, FEB, None, "", "d"), (4, FEB, "", None, "e"), (None, FEB, None, None, "f")],
            f"row_id long, period date, {id_col} string, {name_col} string, note string").selectExpr("*", "'XX1' AS plan_code"))
    replaced, replace = [], StoredTable.replace
    monkeypatch.setattr(StoredTable, "replace", lambda self, batch, scope: replaced.append(list(scope)) or replace(self, batch, scope))
    found = repair_company_ids(spark, small, tables)
    assert sorted((r["row_id"] or 0, r["repaired_by"]) for r in found.filter("source_table = 'asset_rows'").collect() if r["row_id"] != 3) == [
        (0, "nameless"), (1, "nameless"), (4, "nameless"), (4, "nameless")]
    assert replaced == [[] if partition is None else ["row_id"]] * 4
    zero = "0000000000"
    for source, id_col, _ in NAME_SOURCES:
        got = sorted((r["note"], r[id_col]) for r in tables[source].read().fillna("-", [id_col]).collect())
        assert got == [("a", zero), ("b", "700"), ("c", "-"), ("d", zero), ("d", zero), ("e", zero), ("e", zero), ("f", "-")]
    assert repair_company_ids(spark, small, tables).filter("row_id < 3").isEmpty()
