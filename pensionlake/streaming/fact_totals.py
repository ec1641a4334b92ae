"""Monthly asset totals that stay current while files arrive.

The drop manifest is read as a stream.  Totals are stored per file, month and product
line, in a table with one partition per month.  When a file is read for the first time,
or gives way to a copy in a higher version folder, only the months that it touches are
written.  A batch that is repeated after a stop gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.functions.numbers import clean_amount
from pensionlake.operators.loads import write_version
from pensionlake.operators.lookups import map_codes
from pensionlake.operators.reports import MONEY, month_of
from pensionlake.operators.stored_tables import StoredTable
from pensionlake.sources.drops import chosen_paths
from pensionlake.sources.tables import spread

MANIFEST_FILE = "drop_files.parquet"


class FactTotals:
    """Totals under ``state_dir`` over a manifest stream and the cells of its files."""

    def __init__(self, spark: SparkSession, manifest_dir: str, cells: DataFrame, code_maps: DataFrame, state_dir: str):
        self.spark, self.manifest_dir, self.cells, self.code_maps = spark, manifest_dir, cells, code_maps
        self.checkpoint = f"{state_dir}/checkpoint"
        self.files = StoredTable(spark, f"{state_dir}/files")
        self.totals = StoredTable(spark, f"{state_dir}/totals", "month")

    def _file_totals(self, files: DataFrame) -> DataFrame:
        """Rows and closing assets of files, per month and product line."""
        rows = map_codes(spread(self.cells.join(files, "_file", "left_semi")), self.code_maps)
        return (rows.select(month_of("month").alias("month"), "_file", "product_line_code", clean_amount("closing_aum").alias("amount"))
                .filter(F.col("month").isNotNull()).groupBy("month", "_file", "product_line_code")
                .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("closing")))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in newly listed files."""
        self.files.append(batch, f"batch-{batch_id}")
        if not self.files.exists():
            return
        chosen = chosen_paths(self.files.read())
        if not self.totals.exists():
            self.totals.replace(self._file_totals(chosen), ["month"])
            return
        stored = self.totals.read()
        counted = stored.select("_file").distinct()
        added = write_version(self.spark, self._file_totals(chosen.join(counted, "_file", "left_anti")), "added_totals")
        replaced = stored.join(chosen, "_file", "left_anti").filter("rows > 0")
        touched = added.select("month").union(replaced.select("month")).distinct()
        kept = stored.join(touched, "month", "left_semi").join(chosen, "_file", "left_semi")
        # A row without a file stands for a month that may have lost all of its files.
        marks = touched.select("month", F.lit("").alias("_file"), F.lit(None).cast("string").alias("product_line_code"),
                               F.lit(0).cast("long").alias("rows"), F.lit(0).cast(MONEY).alias("closing"))
        self.totals.replace(kept.unionByName(added).unionByName(marks), ["month"])

    def run(self) -> None:
        """Take in every manifest file that is there and not yet read, then stop."""
        schema = self.spark.read.parquet(f"{self.manifest_dir}/{MANIFEST_FILE}").schema
        stream = (self.spark.readStream.schema(schema)
                  .parquet(f"{self.manifest_dir}/{{{MANIFEST_FILE}}}"))  # a pattern: one file or a folder of part files
        (stream.writeStream.foreachBatch(self.update).option("checkpointLocation", self.checkpoint)
         .trigger(availableNow=True).start().awaitTermination())

    def result(self) -> DataFrame:
        """Rows and closing assets per month and product line over all files that count."""
        return (self.totals.read().filter("rows > 0").groupBy("month", "product_line_code")
                .agg(F.sum("rows").alias("rows"), F.sum("closing").cast(MONEY).alias("closing")))
