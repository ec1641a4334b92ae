"""Stored tables: reloads touch only their partitions, and old versions stay readable."""

from __future__ import annotations

import datetime as dt

import pytest

from pensionlake.operators.stored_tables import StoredTable
from pensionlake.session import work_dir

SCHEMA = "month date, kind string, file string, amount int"
JAN, FEB, MAR = (dt.date(2025, month, 1) for month in (1, 2, 3))


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def folders(table):
    return {place["part"]: place["folder"] for place in table._version()["folders"]}


@pytest.fixture
def table(spark):
    table = StoredTable.new(spark, "monthly_amounts", "month")
    table.replace(spark.createDataFrame([(JAN, "a", "f1", 1), (JAN, "b", "f1", 2), (FEB, "a", "f2", 3), (JAN, None, "f2", 4), (None, "a", "f3", 5)], SCHEMA), ["month", "kind"])
    return table


def test_reload_writes_only_its_month(spark, table):
    before, old = folders(table), table.read()
    batch = spark.createDataFrame([(JAN, "a", "f9", 10), (JAN, "a", "f9", 10), (JAN, None, "f9", 11), (MAR, "c", "f9", 12)], SCHEMA)
    expected = sorted([(JAN, "a", "f9", 10), (JAN, "a", "f9", 10), (JAN, None, "f9", 11), (JAN, "b", "f1", 2), (FEB, "a", "f2", 3), (MAR, "c", "f9", 12), (None, "a", "f3", 5)], key=str)
    assert rows(table.replace(batch, ["month", "kind"])) == expected
    after = folders(table)
    assert {part for part in before if after[part] == before[part]} == {"2025-02-01", "__HIVE_DEFAULT_PARTITION__"}
    assert len(rows(old)) == 5 and rows(table.read(version=1)) == rows(old)
    assert rows(table.replace(batch, ["month", "kind"])) == expected


def test_scope_outside_the_partition(spark, table):
    before = folders(table)
    batch = spark.createDataFrame([(FEB, "a", "f1", 20)], SCHEMA)  # f1 no longer has rows of January
    assert rows(table.replace(batch, ["file"])) == sorted([(FEB, "a", "f1", 20), (FEB, "a", "f2", 3), (JAN, None, "f2", 4), (None, "a", "f3", 5)], key=str)
    assert folders(table)["__HIVE_DEFAULT_PARTITION__"] == before["__HIVE_DEFAULT_PARTITION__"]
    assert rows(table.replace(spark.createDataFrame([], SCHEMA), ["file"])) == rows(table.read())


def test_append_by_name_and_once_per_batch(spark, table):
    batch = spark.createDataFrame([("x", 7, FEB)], "note string, amount int, month date")
    assert table.append(batch, "b1") == table.append(batch, "b1") == ["note"]
    assert rows(table.read().filter("amount = 7")) == [(FEB, None, None, 7)]
    table.append(batch)
    table.append(batch)
    assert table.read().filter("amount = 7").count() == 3
    version = table._version()["version"]
    assert table.append(batch.limit(0), "b2") == ["note"] and table._version()["version"] == version
    with pytest.raises(ValueError):
        table.append(spark.createDataFrame([(1,)], "other int"))


def test_interrupted_load_leaves_the_table_alone(spark, table, monkeypatch):
    before = rows(table.read())
    batch = spark.createDataFrame([(JAN, "a", "f1", 30)], SCHEMA)
    with monkeypatch.context() as broken:
        broken.setattr(StoredTable, "_publish", lambda *args: 1 / 0)
        for load in (lambda: table.replace(batch, ["file"]), lambda: table.append(batch, "b1")):
            with pytest.raises(ZeroDivisionError):
                load()
    assert rows(table.read()) == before
    table.append(batch, "b1")
    assert table.read().count() == len(before) + 1


def test_table_without_partitions(spark):
    table = StoredTable.new(spark, "plain")
    assert not table.exists()
    with pytest.raises(LookupError):
        table.read()
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    table.append(first)
    assert rows(table.replace(spark.createDataFrame([(2, "c")], "k int, v string"), ["k"])) == [(1, "a"), (2, "c")]


def test_rows_without_a_month_go_to_quarantine(spark, table):
    before = rows(table.read().filter("month IS NULL"))
    batch = spark.createDataFrame([(JAN, "a", "f1", 10), (None, "a", "f3", 11)], SCHEMA)
    stored = table.replace(batch, ["file"], quarantine="amounts_without_month")
    assert rows(stored) == sorted([(JAN, "a", "f1", 10), (FEB, "a", "f2", 3), (JAN, None, "f2", 4), *before], key=str)
    assert rows(spark.read.parquet(f"{work_dir(spark)}/amounts_without_month/*")) == [(None, "a", "f3", 11)]
    with pytest.raises(ValueError):
        StoredTable.new(spark, "plain").replace(batch, ["file"], quarantine="amounts_without_month")


def jobs_reading_rows(spark, table, load, monkeypatch):
    """How often ``load`` reads stored rows."""
    read, count = StoredTable._rows, []
    with monkeypatch.context() as counted:
        counted.setattr(StoredTable, "_rows", lambda self, *args: count.append(args) or read(self, *args))
        load()
    return len(count)


def test_scope_with_the_partition_reads_stored_rows_once(spark, table, monkeypatch):
    batch = spark.createDataFrame([(JAN, "a", "f9", 10), (None, "a", "f9", 11)], SCHEMA)
    # The batch's scopes, the stored rows and the result.
    assert jobs_reading_rows(spark, table, lambda: table.replace(batch, ["month", "kind"]), monkeypatch) == 3
    assert rows(table.read()) == sorted([(JAN, "a", "f9", 10), (JAN, "b", "f1", 2), (FEB, "a", "f2", 3), (JAN, None, "f2", 4), (None, "a", "f9", 11)], key=str)


def test_whole_partitions_are_replaced_unread(spark, table, monkeypatch):
    batch = spark.createDataFrame([(JAN, "z", "f9", 10), (JAN, "z", "f9", 10), (None, "z", "f9", 11)], SCHEMA)
    assert jobs_reading_rows(spark, table, lambda: table.replace(batch, ["month"]), monkeypatch) == 1
    expected = sorted([(FEB, "a", "f2", 3), *map(tuple, batch.collect())], key=str)
    assert rows(table.read()) == expected
    assert rows(table.replace(batch.limit(0), ["month"])) == expected


def test_empty_scope_replaces_the_table(spark, table):
    plain = StoredTable.new(spark, "plain")
    batch = spark.createDataFrame([(MAR, "z", "f9", 10)], SCHEMA)
    plain.append(table.read())
    for stored in (table, plain):
        before = rows(stored.read())
        assert rows(stored.replace(batch.limit(0), [])) == before
        assert rows(stored.replace(batch, [])) == rows(batch)
