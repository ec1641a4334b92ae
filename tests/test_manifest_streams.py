"""Manifest files that wait together are taken in together, so the cells are read once for all."""

import os

import pytest

from pensionlake.streaming.drop_ingest import DropIngest
from pensionlake.streaming.fact_totals import FactTotals

MANIFEST = ("file_id long, path string, period string, folder string, file_name string, mtime timestamp, size_bytes long, "
            "sheet_names array<string>, header array<string>")


@pytest.mark.parametrize("job", [DropIngest, FactTotals])
def test_waiting_files_make_one_batch(spark, tmp_path, job):
    names = [f"2024年{month}月规模收入数据.xlsx" for month in (1, 2, 3)]
    for i, name in enumerate(names):
        row = (i, f"drop/20240{i + 1}/{name}", f"20240{i + 1}", "", name, None, 1, [], [])
        spark.createDataFrame([row], MANIFEST).coalesce(1).write.mode("append").parquet(str(tmp_path / "drop_files.parquet"))
    cells = spark.createDataFrame([(f"drop/20240{i + 1}/{name}", f"20240{i + 1}", "甲", "乙", "5") for i, name in enumerate(names)],
                                  "_file string, month string, branch string, business_type string, closing_aum string")
    state = str(tmp_path / "state")
    if job is DropIngest:
        stream = DropIngest(spark, str(tmp_path), cells, state)
    else:
        stream = FactTotals(spark, str(tmp_path), cells, spark.createDataFrame([], "map_id long, map_name string, key string, value string"), state)
    for _ in range(2):
        stream.run()
        assert [name for name in os.listdir(f"{state}/checkpoint/commits") if name.isdigit()] == ["0"]
        assert stream.result().count() == 3
