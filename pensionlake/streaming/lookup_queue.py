"""The registry lookup queue as a state table advanced one step at a time.

Each step is a pure function of (queue state, identity index, clock): stuck
rows are released, the oldest due requests are resolved from the index or
backed off, and the new state is written to a fresh location.  Rerunning a
step after a stop recomputes the same state from the same inputs, so a crash
between steps never double-counts an attempt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.functions.hashing import temp_company_id
from pensionlake.operators.loads import write_version
from pensionlake.operators.stored_tables import StoredTable

PENDING, PROCESSING, DONE, FAILED = "pending", "processing", "done", "failed"
STUCK_AFTER = dt.timedelta(minutes=15)
MAX_ATTEMPTS = 3
# Back-off after the n-th failed attempt (minutes), last value for later ones.
BACKOFF_MINUTES = (1, 5, 15)
DEFAULT_BATCH = 1000
DEFAULT_LIMIT = 1000
QUEUE_COLUMNS = ("queue_id", "status", "attempts", "company_id", "next_retry_at")


def _backoff(attempts) -> F.Column:
    expr = F.lit(BACKOFF_MINUTES[-1])
    for n in range(len(BACKOFF_MINUTES) - 1, 0, -1):
        expr = F.when(attempts == n, F.lit(BACKOFF_MINUTES[n - 1])).otherwise(expr)
    return expr


def is_due(as_of: dt.datetime) -> F.Column:
    return (F.col("status") == PENDING) & (F.col("next_retry_at").isNull()
                                          | (F.col("next_retry_at") <= F.lit(as_of)))


def advance(queue: DataFrame, index: DataFrame, as_of: dt.datetime, batch: int | None = DEFAULT_BATCH) -> DataFrame:
    """One step of the queue: every request with its new state, ready for the next step.

    ``company_id`` is added to the queue's columns and holds what was found."""
    released = queue.withColumn(
        "status", F.when((F.col("status") == PROCESSING)
                         & (F.col("updated_at") < F.lit(as_of - STUCK_AFTER)), F.lit(PENDING))
        .otherwise(F.col("status")))
    # The batch cap is the feature here: only the oldest due requests are taken, or all without one.
    chosen = released.filter(is_due(as_of))
    if batch is not None:
        chosen = chosen.orderBy("created_at", "queue_id").limit(batch)
    chosen = chosen.select("queue_id").withColumn("__due", F.lit(True))
    names = (index.filter(F.col("lookup_type") == "customer_name")
             .groupBy("lookup_key").agg(F.min("company_id").alias("__hit")))
    state = (released.join(chosen, "queue_id", "left")
             .join(names, released["normalized_name"] == names["lookup_key"], "left"))
    due = F.col("__due").isNotNull()
    hit = due & F.col("__hit").isNotNull()
    miss = due & F.col("__hit").isNull()
    tries = F.col("attempts") + 1
    status = (F.when(hit, F.lit(DONE))
              .when(miss & (tries >= MAX_ATTEMPTS), F.lit(FAILED))
              .when(miss, F.lit(PENDING)).otherwise(F.col("status")))
    retry = F.when(miss & (tries < MAX_ATTEMPTS),
                   F.col("__now") + F.make_dt_interval(mins=_backoff(tries)))
    found_before = F.col("company_id") if "company_id" in queue.columns else F.lit(None)
    changed = {
        "status": status,
        "attempts": F.when(miss, tries).otherwise(F.col("attempts")).cast("int"),
        "company_id": F.when(hit, F.col("__hit")).otherwise(found_before).cast("string"),
        "next_retry_at": F.coalesce(retry, F.col("next_retry_at")),
        "updated_at": F.when(due, F.lit(as_of)).otherwise(F.col("updated_at")),
        "last_error": F.when(miss, F.lit("no match in the index")).when(~due, F.col("last_error")),
    }
    kept = [c for c in queue.columns if c not in changed]
    return state.withColumn("__now", F.lit(as_of)).select(*kept, *[c.alias(name) for name, c in changed.items()])


def advance_and_store(spark: SparkSession, queue: DataFrame, index: DataFrame, as_of: dt.datetime,
                      batch: int = DEFAULT_BATCH) -> DataFrame:
    """Advance one step and write the new queue state; returns the stored state."""
    return write_version(spark, advance(queue, index, as_of, batch), "lookup_queue")


def backlog(queue: DataFrame, as_of: dt.datetime, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Counts by status, the requests now due, and an over-limit flag."""
    by_status = queue.groupBy("status").agg(F.count("*").alias("n"))
    extra = queue.agg(F.count_if(is_due(as_of)).alias("due"),
                      F.count_if(F.col("status") == PENDING).alias("__pending"))
    extra = extra.select(F.expr(f"stack(2, 'due', due, 'over_limit', "
                                f"CAST(IF(__pending > {int(limit)}, 1, 0) AS BIGINT)) AS (status, n)"))
    return by_status.unionByName(extra)


def next_step(queue: DataFrame, as_of: dt.datetime) -> dt.datetime | None:
    """When every open request is due or stuck; None if none is open."""
    stuck = F.col("updated_at") + F.expr(f"INTERVAL {int(STUCK_AFTER.total_seconds())} SECONDS 1 MICROSECOND")
    ready = F.when(F.col("status") == PROCESSING, stuck).otherwise(F.coalesce("next_retry_at", F.lit(as_of)))
    last = queue.filter(F.col("status").isin(PENDING, PROCESSING)).agg(F.max(ready.cast("timestamp_ntz"))).first()[0]
    return last and max(last, as_of)


def drain(table: StoredTable, index: DataFrame, as_of: dt.datetime, batch: int | None = None) -> DataFrame:
    """Advance the stored queue step by step until no request is open.

    Each step waits until all open requests are due, so their number doesn't grow with
    the queue, and stores the new state before the next one.  A drain that
    stopped goes on from there: no attempt is lost or made twice.
    """
    while (as_of := next_step(table.read(), as_of)) is not None:
        table.replace(advance(table.read(), index, as_of, batch), ["queue_id"])
    return table.read()


def enqueue_unresolved(resolved: DataFrame, queue: DataFrame, salt: str, as_of: dt.datetime) -> DataFrame:
    """New pending requests: one per normalised name that got a temporary id
    and is not already queued.  ``resolved`` has raw_name, normalized_name and
    resolved_by; the earliest raw spelling (smallest row_id) is kept.  A
    request's id is a hash of its name, so a repeated run gives the same one."""
    temp = resolved.filter(F.col("resolved_by") == "temp_id").filter(F.col("normalized_name") != "")
    first = temp.groupBy("normalized_name").agg(F.min_by("raw_name", "row_id").alias("raw_name"))
    new = first.join(queue.select("normalized_name"), "normalized_name", "left_anti")
    return new.select(
        F.xxhash64("normalized_name").bitwiseAND(F.lit(2**63 - 1)).alias("queue_id"), "raw_name", "normalized_name", temp_company_id(F.col("normalized_name"), salt).alias("temp_id"),
        F.lit(PENDING).alias("status"), F.lit(0).alias("attempts"),
        F.lit(None).cast("string").alias("last_error"),
        F.lit(as_of).alias("created_at"), F.lit(as_of).alias("updated_at"),
        F.lit(None).cast("timestamp").alias("next_retry_at"))
