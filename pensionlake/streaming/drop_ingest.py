"""Ingest assets workbooks as they arrive in the drop, each file once.

The drop manifest is read as a file stream.  Each micro-batch keeps the
qualifying workbooks, drops paths already ingested, appends the files' raw
rows to the raw table and records the paths in an ingest log.  Outputs of a
micro-batch are written under its epoch id with overwrite, so a batch that
is replayed after a failure replaces its own output instead of adding a
second copy; the stream checkpoint makes a restart resume after the last
committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pensionlake.session import work_dir
from pensionlake.sources.drops import LOCK_PREFIX

ASSETS_MARK = "规模收入数据"
COPY_MARK = "副本"


def qualifies(df: DataFrame) -> DataFrame:
    name = F.col("file_name")
    return df.filter(name.contains(ASSETS_MARK) & name.endswith(".xlsx")
                     & ~name.startswith(LOCK_PREFIX) & ~name.contains(COPY_MARK))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class DropIngest:
    """A restartable stream from a drop manifest into a raw assets table."""

    def __init__(self, spark: SparkSession, manifest_dir: str, cells: DataFrame, state_dir: str | None = None,
                 manifest_file: str = "drop_files.parquet"):
        self.spark = spark
        self.manifest_dir = manifest_dir
        self.manifest_file = manifest_file
        self.cells = cells
        self.state_dir = state_dir or os.path.join(work_dir(spark).removeprefix("file:"), "drop_ingest")
        self.log_dir = os.path.join(self.state_dir, "ingest_log")
        self.raw_dir = os.path.join(self.state_dir, "raw_rows")
        self.checkpoint = os.path.join(self.state_dir, "checkpoint")

    def _ingested_paths(self, before_epoch: int) -> DataFrame | None:
        log = _read_or_none(self.spark, self.log_dir)
        if log is None:
            return None
        return log.filter(F.col("epoch") < before_epoch).select("path").distinct()

    def _process(self, batch: DataFrame, epoch: int) -> None:
        files = qualifies(batch).select("path", "period", "folder", "mtime")
        seen = self._ingested_paths(epoch)
        if seen is not None:
            files = files.join(seen, "path", "left_anti")
        files = files.dropDuplicates(["path"])
        rows = self.cells.join(files.select(F.col("path").alias("_file")), "_file", "left_semi")
        counts = rows.groupBy("_file").agg(F.count("*").alias("rows_read"))
        log = (files.join(counts, files["path"] == counts["_file"], "left")
               .select("path", "period", "folder", "mtime",
                       F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"))
               .withColumn("epoch", F.lit(epoch)))
        rows.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").parquet(
            os.path.join(self.raw_dir, f"epoch={epoch}"))
        log.drop("epoch").write.mode("overwrite").parquet(os.path.join(self.log_dir, f"epoch={epoch}"))

    def run(self) -> None:
        """Process everything available now, then stop."""
        schema = self.spark.read.parquet(os.path.join(self.manifest_dir, self.manifest_file)).schema
        stream = (self.spark.readStream.schema(schema)
                  .parquet(f"{self.manifest_dir}/{{{self.manifest_file}}}"))  # a pattern: one file or a folder of part files
        query = (stream.writeStream.foreachBatch(self._process)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def result(self) -> DataFrame:
        """One row per ingested path with the number of raw rows read for it."""
        log = _read_or_none(self.spark, self.log_dir)
        if log is None:
            return self.spark.createDataFrame([], "path string, period string, folder string, rows_read bigint")
        first = log.groupBy("path").agg(F.min_by(F.struct("period", "folder", "rows_read"), "epoch").alias("r"))
        return first.select("path", "r.period", "r.folder", "r.rows_read")

    def raw_rows(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.raw_dir)
