"""Load modes: each computes the next state of a stored table from a batch.

Parquet has no in-place MERGE, so every mode is a pure function of
(stored rows, batch) built from joins keyed on the table key, followed by a
write of the result to a fresh location (:func:`write_version`).  A path
that a running plan is reading is never overwritten.  Key comparisons are
null-safe: a null key part equals a null key part, as in the feeds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.session import new_run_path


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on equal keys, where null equals null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (null-safe): greatest ``order`` tuple, nulls lowest."""
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*others), F.struct(*[F.col(o) for o in order])).alias("__r"))
            .select(*keys, *[F.col(f"__r.{c}").alias(c) for c in others]))


def _full(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    t = target.withColumn("__in_t", F.lit(True)).alias("t")
    b = batch.withColumn("__in_b", F.lit(True)).alias("b")
    return t.join(b, null_safe_on(t, b, keys), "full_outer")


def _key_cols(keys: Sequence[str]) -> list[Column]:
    return [F.when(F.col("__in_t").isNotNull(), F.col(f"t.{k}")).otherwise(F.col(f"b.{k}")).alias(k)
            for k in keys]


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming row wins on key conflict; ``action`` says inserted, updated or kept."""
    j = _full(target, batch, keys)
    in_b = F.col("__in_b").isNotNull()
    in_t = F.col("__in_t").isNotNull()
    cols = [c for c in target.columns if c not in keys]
    return j.select(
        *_key_cols(keys),
        *[F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols],
        F.when(in_b & in_t, F.lit("updated")).when(in_b, F.lit("inserted")).otherwise(F.lit("kept"))
         .alias("action"))


def insert_missing(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows unchanged, plus batch rows whose key is not stored; ``origin`` tags each."""
    new = batch.join(target, null_safe_on(batch, target, keys), "left_anti")
    return (target.withColumn("origin", F.lit("target"))
            .unionByName(new.withColumn("origin", F.lit("batch"))))


def _merge_values(target: DataFrame, batch: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                  batch_first: bool, meta_from_batch: bool) -> DataFrame:
    j = _full(target, batch, keys)
    in_t, in_b = F.col("__in_t").isNotNull(), F.col("__in_b").isNotNull()
    both = in_t & in_b
    out = []
    for c in target.columns:
        if c in keys:
            continue
        t, b = F.col(f"t.{c}"), F.col(f"b.{c}")
        if c in value_cols:
            merged = F.coalesce(b, t) if batch_first else F.coalesce(t, b)
        else:
            merged = b if meta_from_batch else t
        out.append(F.when(both, merged).when(in_t, t).otherwise(b).alias(c))
    return j.select(*_key_cols(keys), *out)


def fill_nulls(target: DataFrame, batch: DataFrame, keys: Sequence[str],
               value_cols: Sequence[str]) -> DataFrame:
    """Stored values win; only stored nulls are filled from the batch."""
    return _merge_values(target, batch, keys, value_cols, batch_first=False, meta_from_batch=False)


def patch(target: DataFrame, batch: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Incoming non-null values win; an incoming null keeps the stored value."""
    return _merge_values(target, batch, keys, value_cols, batch_first=True, meta_from_batch=True)


def refresh_by_scope(target: DataFrame, batch: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Delete stored rows whose scope occurs in the batch, then insert the whole batch.

    Applying the same batch to the result again gives the same rows; an
    empty batch leaves the target unchanged.
    """
    scopes = batch.select(*scope).distinct()
    kept = target.join(scopes, null_safe_on(target, scopes, scope), "left_anti")
    return (kept.withColumn("origin", F.lit("target"))
            .unionByName(batch.withColumn("origin", F.lit("batch"))))


def preview_refresh(target: DataFrame, batch: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Counts a scope refresh would produce, without writing anything."""
    scopes = batch.select(*scope).distinct()
    deleted = target.join(scopes, null_safe_on(target, scopes, scope), "left_semi")
    tagged = (scopes.select(F.lit("scope").alias("k"))
              .unionByName(deleted.select(F.lit("deleted").alias("k")))
              .unionByName(batch.select(F.lit("inserted").alias("k")))
              .unionByName(target.select(F.lit("target").alias("k"))))
    agg = tagged.agg(*[F.count_if(F.col("k") == k).alias(k) for k in ("scope", "deleted", "inserted", "target")])
    return agg.select(
        F.col("scope").alias("scopes"), F.col("deleted").alias("rows_deleted"),
        F.col("inserted").alias("rows_inserted"),
        (F.col("target") - F.col("deleted") + F.col("inserted")).alias("rows_after"))


def delete_months(df: DataFrame, month: Column, months: Sequence[dt.date]) -> DataFrame:
    """Rows whose parsed month is not listed; rows without a month are kept."""
    return df.filter(month.isNull() | ~month.isin(list(months)))


def delete_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose stored value is not listed; null never matches."""
    return df.filter(F.col(column).isNull() | ~F.col(column).isin(list(values)))


def write_version(spark: SparkSession, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table state to a fresh location under the work folder and read it back."""
    path = new_run_path(spark, table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
