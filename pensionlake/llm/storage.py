"""Intermediate tables in the shared work folder.

Operators that read a result more than once write it here first: the stored
table cuts lineage, survives lost executors, and gives every later read the
same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pensionlake.session import work_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def new_path(spark: SparkSession, name: str) -> str:
    """A location under the session's shared work folder that nothing uses yet."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``frame`` once as Parquet in the shared folder and read it back.

    Python functions in it get at most ``batch_rows`` rows at a time, so that long texts
    don't fill a worker's memory; None leaves the session's setting.
    """
    spark, path = frame.sparkSession, new_path(frame.sparkSession, name)
    before = spark.conf.get(BATCH_SETTING)
    if batch_rows is not None:
        spark.conf.set(BATCH_SETTING, batch_rows)
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return spark.read.schema(frame.schema).parquet(path)
