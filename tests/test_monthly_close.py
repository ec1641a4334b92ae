"""The monthly close on the small tables: every step runs (January included,
which also raises the year's flags), files replace only their own earlier
delivery, and a rerun on the stored facts gives the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pensionlake.operators.quality import TooManyErrors
from pensionlake.plans import close_jobs
from pensionlake.plans.delivery_jobs import new_feed_tables
from pensionlake.sources.drops import chosen_paths
from pensionlake.sources.tables import read_table

PERIOD = "202501"
STEPS = {"asset_batch", "rejects", "income_facts", "award_facts", "loss_facts", "dimensions", "asset_facts",
         "contract_history", "product_line_snapshot", "plan_snapshot"}


def counts(summary):
    return {r["table"]: r["rows"] for r in summary.collect()}


@pytest.fixture(scope="module")
def closed(spark, small):
    first = counts(close_jobs.monthly_close(spark, small, PERIOD))
    tables = new_feed_tables(spark)
    for period in ("202502", PERIOD):  # the later month is delivered first
        last = counts(close_jobs.monthly_close(spark, small, period, stored=tables))
    return first, tables, last


def test_close_runs_every_step(spark, small, closed):
    summary, _, last = closed
    assert set(summary) == set(last) == STEPS
    assert summary["contract_history"] >= read_table(spark, small, "contract_history").count()
    assert summary["asset_batch"] == last["asset_batch"] and summary["asset_facts"] > last["asset_facts"]


def test_files_keep_each_others_rows(spark, small, closed):
    _, tables, last = closed
    files = chosen_paths(read_table(spark, small, "drop_files").filter(F.col("period").isin("202502", PERIOD)))
    for feed, table in (("assets", "asset_rows"), ("awards", "award_rows"), ("losses", "loss_rows")):
        facts = tables[feed].read()
        delivered = read_table(spark, small, table).join(files, "_file", "left_semi")
        assert facts.join(delivered, "row_id", "left_anti").isEmpty()
    assert tables["assets"].read().select("_file").distinct().count() == 2
    late = tables["assets"].read().filter((F.month("month") == 1) & F.col("_file").contains("/202502/"))
    assert not late.isEmpty()  # January rows of the February drop outlive January's load


def test_rerun_on_stored_facts_is_stable(spark, small, closed):
    _, tables, last = closed
    before = {feed: sorted(map(str, table.read().collect())) for feed, table in tables.items()}
    assert counts(close_jobs.monthly_close(spark, small, PERIOD, stored=tables)) == last
    assert {feed: sorted(map(str, table.read().collect())) for feed, table in tables.items()} == before


def test_bad_period_loads_nothing(spark, small, closed):
    _, tables, _ = closed
    versions = {feed: table.versions().count() for feed, table in tables.items()}
    with pytest.raises(TooManyErrors):
        close_jobs.monthly_close(spark, small, PERIOD, stored=tables, error_limit=0.0)
    assert {feed: table.versions().count() for feed, table in tables.items()} == versions
