"""Ranking, latest-row and slicing operators.

Windows are always partitioned by a key; where a partition may be hot (a
default branch or a pooled plan can hold a large share of rows) top-N is
computed in two stages: a local top-N per (group, salt) bucket, then the
final ranking over at most ``n * buckets`` rows per group.  The result is
exact because every global top-N row is in its bucket's local top-N.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pensionlake.session import new_run_path

DEFAULT_SALT_BUCKETS = 32


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", salt_cols: Sequence[str] | None = None,
                    buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (row_number semantics)."""
    salt_cols = list(salt_cols or [c for c in df.columns if c not in group])
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    local = Window.partitionBy(*group, "__salt").orderBy(*order)
    reduced = (salted.withColumn("__local", F.row_number().over(local))
               .filter(F.col("__local") <= n).drop("__local", "__salt"))
    final = Window.partitionBy(*group).orderBy(*order)
    return reduced.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= n)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   since: Column | None = None) -> DataFrame:
    """Newest row per key (DISTINCT ON), optionally only rows passing ``since``.

    Implemented as ``max_by`` over a struct of the order columns, an
    aggregate with map-side partial combining, so a hot key never gathers
    its rows in one task.
    """
    src = df.filter(since) if since is not None else df
    others = [c for c in src.columns if c not in keys]
    ordering = F.struct(*order)
    payload = F.struct(*[F.col(c) for c in others])
    return (src.groupBy(*keys).agg(F.max_by(payload, ordering).alias("__row"))
            .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]))


def dedupe_by_priority(df: DataFrame, keys: Sequence[str], priority: Column,
                       order: Column) -> DataFrame:
    """One row per key: highest priority class first, then the latest by ``order``."""
    return latest_per_key(df, keys, [priority, order])


def rank_by_size(df: DataFrame, measure: str, tiebreak: str, out: str = "seq") -> DataFrame:
    """Global 1..N sequence by descending measure (nulls last), ties by ``tiebreak``.

    A global ``row_number`` without a partition would pull every row into one
    task.  Instead the data is range-partitioned on the sort key and stored
    with the number of each range.  Ranges number their rows locally, and the
    counts per range (one row each) give every range its offset.  Both read
    the stored rows, because range bounds are sampled anew by each run.
    """
    key = F.struct(F.col(measure).isNull().alias("n"), (-F.col(measure)).alias("m"),
                   F.col(tiebreak).alias("t"))
    path = new_run_path(df.sparkSession, "ranges")
    (df.withColumn("__key", key).repartitionByRange("__key")
     .withColumn("__part", F.spark_partition_id()).write.parquet(path))
    local = df.sparkSession.read.parquet(path)
    w = Window.partitionBy("__part").orderBy("__key")
    numbered = local.withColumn("__local", F.row_number().over(w))
    counts = local.groupBy("__part").agg(F.count("*").alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("__part", "__offset")), "__part")
            .withColumn(out, (F.col("__offset") + F.col("__local")).cast("long"))
            .drop("__key", "__part", "__local", "__offset"))


def slice_rows(df: DataFrame, order: str, index: int, count: int) -> DataFrame:
    """Contiguous slice ``index`` (1-based) of ``count``; the last takes the rest.

    Positions come from the range-partitioned numbering of
    :func:`rank_by_size`; only the row total (a scalar) reaches the driver.
    """
    total = df.count()
    size = total // count
    lo = (index - 1) * size + 1
    hi = total if index == count else index * size
    numbered = rank_by_size(df.withColumn("__neg", -F.col(order)), "__neg", order, out="__pos")
    return numbered.filter(F.col("__pos").between(lo, hi)).drop("__neg", "__pos")


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; absent columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def diff_row_sets(left: DataFrame, right: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Rows compared as sets over the common columns: side left, right or both.

    One aggregate over the tagged union (null-safe, since grouping treats
    nulls as equal) instead of separate subtract and intersect jobs.
    """
    cols = [c for c in left.columns if c in right.columns and c not in set(exclude)]
    tagged = (left.select(*cols, F.lit(1).alias("__l"), F.lit(0).alias("__r"))
              .unionByName(right.select(*cols, F.lit(0).alias("__l"), F.lit(1).alias("__r"))))
    agg = tagged.groupBy(*cols).agg(F.max("__l").alias("__l"), F.max("__r").alias("__r"))
    side = (F.when((F.col("__l") == 1) & (F.col("__r") == 1), F.lit("both"))
            .when(F.col("__l") == 1, F.lit("left")).otherwise(F.lit("right")))
    return agg.withColumn("side", side).drop("__l", "__r")
