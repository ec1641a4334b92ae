"""Access to the warehouse's stored tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw feeds and state tables the jobs read.
FEED_TABLES = (
    "drop_files", "asset_rows", "income_rows", "award_rows", "loss_rows",
    "trustee_rows", "plan_registry", "code_maps", "company_index",
    "company_profiles", "contract_history", "lookup_queue",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy per-row work.

    A scan is split by file and Parquet row group; one large file with a
    single row group (or an unsplittable text or workbook file) reads as one
    partition, and every regex of the cleaning would run in one task.  When
    the scan has fewer partitions than the cluster has cores, rows are
    redistributed round-robin; a scan that is already wide is returned
    unchanged, so a large input never pays for an extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
