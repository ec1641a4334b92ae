"""Sequence numbers and slices over many partitions, from the rows as written."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from pensionlake.operators import resolve, windows
from pensionlake.plans import feed_jobs
from pensionlake.session import new_run_path


def _written(df):
    path = new_run_path(df.sparkSession, "test-output")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def test_every_number_once_and_in_order(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        n = 1_000_000
        rows = spark.range(n).select("id", F.when(F.col("id") % 100 > 0, F.pmod(F.xxhash64("id"), F.lit(5000))).alias("size"))
        ranked = _written(windows.rank_by_size(rows, "size", "id"))
        assert ranked.agg(F.count("seq"), F.countDistinct("seq"), F.min("seq"), F.max("seq")).first()[:] == (n, n, 1, n)
        after = ranked.alias("a").join(ranked.alias("b"), F.expr("b.seq = a.seq + 1"))
        wrong = after.filter("(a.size is null and b.size is not null) or a.size < b.size or (a.size <=> b.size and a.id > b.id)")
        assert wrong.count() == 0
        assert _written(windows.slice_rows(rows, "id", 3, 3)).agg(F.count("id"), F.min("id")).first()[:] == (333_334, 666_666)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_registry_takes_every_name_without_a_budget(spark):
    names = spark.range(1500).select(F.concat(F.lit("n"), "id").alias("__k_name"), F.col("id").alias("__first"))
    registry = names.select("__k_name", F.lit("C1").alias("registry_id"), F.lit(1.0).alias("registry_confidence"))
    assert resolve.resolve_registry(names, registry).count() == 1500
    assert resolve.resolve_registry(names, registry, 1000).count() == 1000


def test_rejects_keep_the_whole_row(spark):
    text = 'a "quoted", long\nremark ' * 100
    row = spark.createDataFrame([("f.xlsx", 2, text, ["bad"])], "_file string, _row int, remarks string, _errors array<string>")
    out = feed_jobs.export_reject_rows(spark, row, "test").first()
    assert json.loads(out["raw_data"])["remarks"] == text

