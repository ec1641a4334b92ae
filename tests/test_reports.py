"""Reports, company groups, the replayed history and streamed totals on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pensionlake.operators import components, history, reports
from pensionlake.operators.stored_tables import StoredTable
from pensionlake.plans import history_jobs
from pensionlake.streaming.fact_totals import FactTotals

FILES = "file_id long, path string, period string, folder string, file_name string, mtime timestamp"
CELLS = "_file string, month string, closing_aum string, branch string, business_type string"


def files(*rows):
    """(id, period, folder, hour of arrival) of copies of one workbook."""
    return [(i, f"{period}/{folder}/a.xlsx", period, folder, "a.xlsx", dt.datetime(2024, 2, 1, hour)) for i, period, folder, hour in rows]


def cells(*rows):
    return [(path, month, amount, "北京", "企年受托") for path, month, amount in rows]


def test_restatements_follow_arrival_and_not_version_numbers(spark):
    listed = spark.createDataFrame(files((1, "202401", "V2", 1), (2, "202401", "V1", 2), (3, "202402", "", 3)), FILES)
    rows = spark.createDataFrame(cells(
        ("202401/V2/a.xlsx", "202401", "100"), ("202401/V2/a.xlsx", "202312", "7"), ("202401/V1/a.xlsx", "202401", "90"),
        ("202402//a.xlsx", "202401", "5"), ("202402//a.xlsx", "待定", "1000")), CELLS)
    found = {(r.month.isoformat()[:7], r.file_id): (r.rows, int(r.change), int(r.closing))
             for r in reports.restatement_history(listed, rows).collect()}
    assert found == {("2024-01", 1): (1, 100, 100), ("2024-01", 2): (1, -10, 90), ("2024-01", 3): (1, 5, 95),
                     ("2023-12", 1): (1, 7, 7), ("2023-12", 2): (0, -7, 0)}


def test_attainment_keeps_missing_sides_apart_from_zero(spark):
    months = {f"m{m:02}": None for m in range(1, 13)}
    rows = [dict(_sheet=sheet, skip_flag=skip, product_line=" a ", product_detail=None, metric=metric, **(months | {"m02": cell}))
            for sheet, skip, metric, cell in (
                ("预算_2024", None, "费", "200"), ("实际_2024", " ", "费", " 50.00005"), ("实际_2024", "", "费", "100"),
                ("实际_2024", "否", "费", "9"), ("其他_2024", None, "费", "9"), ("实际_2024", None, "费", "1,000"),
                ("实际_2024", None, "收支轧差", "3"), ("预算_2024", None, "零", "0"), ("实际_2024", None, "零", "1"))]
    schema = "_sheet string, skip_flag string, product_line string, product_detail string, metric string, " + ", ".join(f"{m} string" for m in months)
    found = {r.metric: r for r in reports.profit_attainment(spark.createDataFrame(rows, schema)).collect()}
    fee = found["费"]
    assert (fee.month, fee.product_line, fee.actual, fee.budget) == (dt.date(2024, 2, 1), "a", Decimal("150.0001"), 200)
    assert abs(fee.attainment - 0.7500005) < 1e-9
    assert (found["收支轧差"].actual, found["收支轧差"].budget, found["收支轧差"].attainment) == (-3, None, None)
    assert (found["零"].budget, found["零"].attainment) == (0, None)


def test_components_equal_a_plain_search(spark):
    random.seed(5)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(120)]
    star = [("hub", f"s{i}") for i in range(200)]
    links = chain + star + [(f"n{random.randrange(150)}", f"n{random.randrange(150)}") for _ in range(120)] + [("alone", "alone")]
    random.shuffle(links)
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    expected = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in expected:
                expected[node] = start
                waiting.extend(near[node])
    found = components.connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(found) == len(expected) and dict(found) == expected


def test_blank_keys_and_placeholders_group_nothing(spark):
    log = spark.createDataFrame([("name", "x", " a1 "), ("name", "x", "B1"), ("plan", "x", "C1"), ("name", " ", "C1"), ("name", " ", "A1"),
                                 ("name", "y", "n/a"), ("name", "y", None), (None, "z", "C1"), (None, "z", "D1")],
                                "lookup_type string, lookup_key string, company_id string")
    found = {tuple(row) for row in components.company_groups(log).collect()}
    assert found == {("A1", "A1", 2), ("B1", "A1", 2), ("C1", "C1", 2), ("D1", "C1", 2)}


def test_another_month_changes_no_closed_version(spark, small):
    facts = history_jobs._facts(spark, small)
    before, after = (history.replay_contracts(facts, day).filter("valid_to < '9999-12-31'") for day in (dt.date(2025, 6, 1), dt.date(2025, 7, 1)))
    assert before.count() > 0 and before.subtract(after).isEmpty()


def test_replay_stores_snapshots_of_every_month_end(spark, small):
    tables = {name: StoredTable.new(spark, f"{name}_snapshot", "snapshot_month") for name in ("product_line", "plan")}
    versions = history_jobs.replay_contract_history(spark, small, tables)
    first, last = versions.selectExpr("min(valid_from)", "max(valid_from)").first()
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    for table in tables.values():
        assert table.read().select("snapshot_month").distinct().count() >= months
    day = dt.date(2025, 3, 31)
    in_force = versions.filter((versions.valid_from <= day) & (versions.valid_to > day))
    assert tables["plan"].read().filter(f"snapshot_month = '{day}'").count() == in_force.count()


def test_streamed_totals_follow_the_highest_version_and_survive_restarts(spark, tmp_path):
    code_maps = spark.createDataFrame([(1, "business_type", "企年受托", "PL1"), (2, "branch", "北京", "G01")],
                                      "map_id long, map_name string, key string, value string")
    rows = spark.createDataFrame(cells(
        ("202401/V1/a.xlsx", "202401", "1"), ("202401/V1/a.xlsx", "202312", "2"), ("202401/V2/a.xlsx", "202401", "10"),
        ("202402//a.xlsx", "202402", "100"), ("202403//a.xlsx", "202402", "1000")), CELLS)
    manifest, state = tmp_path / "drop", str(tmp_path / "state")

    def arrive(*listed):
        part = spark.createDataFrame(files(*listed), FILES)
        part.coalesce(1).write.mode("append").parquet(f"{manifest}/drop_files.parquet")
        totals = FactTotals(spark, str(manifest), rows, code_maps, state)
        totals.run()
        return totals, {r.month.isoformat()[:7]: (r.rows, int(r.closing)) for r in totals.result().collect()}

    totals, found = arrive((1, "202401", "V1", 1), (2, "202402", "", 2))
    assert found == {"2023-12": (1, 2), "2024-01": (1, 1), "2024-02": (1, 100)}
    totals, found = arrive((3, "202401", "V2", 3))
    assert found == {"2024-01": (1, 10), "2024-02": (1, 100)}
    newest = {row["version"]: {f["part"]: f["folder"] for f in row["folders"]} for row in totals.totals.versions().collect()}
    assert newest[2]["2024-02-01"] == newest[1]["2024-02-01"]  # not written again
    totals, found = arrive((1, "202401", "V1", 1), (4, "202403", "", 4))
    assert found == {"2024-01": (1, 10), "2024-02": (2, 1100)}
    totals.update(spark.createDataFrame(files((4, "202403", "", 4)), FILES), 2)  # the same batch once more
    assert {r.month.isoformat()[:7]: int(r.closing) for r in totals.result().collect()} == {"2024-01": 10, "2024-02": 1100}
