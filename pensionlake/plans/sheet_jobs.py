"""Jobs over the portfolio performance and award sheets as they were typed."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.functions.dates import standardize_date
from pensionlake.functions.text import is_blank
from pensionlake.operators import extensions, transforms
from pensionlake.operators.extensions import RowFault
from pensionlake.plans import duck as _d
from pensionlake.sources.tables import read_table

MERGED_CELLS = ("branch", "trustee", "plan_code", "plan_name")
POSITION = ("row_id", "_file", "_sheet", "_row")


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio rows with merged cells filled from above, within each file and sheet.

    Rows without any value separate plans and are left out.
    """
    rows = read_table(spark, root, "portfolio_rows")
    filled_in = F.lit(False)
    for column in set(rows.columns) - set(POSITION):
        filled_in |= ~is_blank(column)
    rows = rows.filter(filled_in).select(*POSITION, *(F.when(~is_blank(c), F.col(c)).alias(c) for c in MERGED_CELLS), "portfolio_code", "style")
    return (transforms.forward_fill(rows, MERGED_CELLS, order=("_row", "row_id"))
            .select("row_id", *MERGED_CELLS, "portfolio_code", "style"))


PORTFOLIO_RULES = ((("存款", "定存", "协存"), "DEPOSIT"), (("虚拟",), "VIRTUAL"))


def classify_rows(spark: SparkSession, root: str, rules: Sequence[tuple[Sequence[str], str]] = PORTFOLIO_RULES, default: str = "OTHER") -> DataFrame:
    """The code of the first rule of which a keyword occurs in each portfolio's name."""
    name = F.col("portfolio_name")
    tests = [(functools.reduce(lambda a, b: a | b, (name.contains(word) for word in words)), code) for words, code in rules]
    return transforms.classify_rows(read_table(spark, root, "portfolio_rows"), tests, "code", default).select("row_id", "code")


def award_date_step(row: dict) -> tuple[dict, list[str]]:
    """Write the award date the same way everywhere; ``readable`` holds it if it can be read."""
    if row["readable"] is not None:
        return row | {"award_date": str(row["readable"])}, []
    if not (row["award_date"] or "").strip():
        return row, ["blank award_date"]
    raise RowFault("bad award_date")


def apply_row_step(spark: SparkSession, root: str, step: Callable[[dict], tuple[dict, list[str]]] = award_date_step,
                   stop_on_error: bool = False) -> DataFrame:
    """Reported wins after a step that rewrites one row at a time, with its warnings and errors."""
    rows = read_table(spark, root, "award_rows").withColumn("readable", standardize_date("award_date").cast("string"))
    done = extensions.apply_row_step(rows.select("row_id", "award_date", "readable"), step, stop_on_error)
    return done.select("row_id", "award_date", F.col("_warnings").alias("warnings"), F.col("_errors").alias("errors"))


# Reference queries (DuckDB).
_SHEET = "PARTITION BY _file, _sheet ORDER BY _row, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_CELLS = ("branch", "trustee", "plan_code", "plan_name", "portfolio_code", "portfolio_name", "style", "opened_on", "updated_on", "nav", "year_return")
FORWARD_FILL_SQL = (
    "SELECT row_id, " + ", ".join(f"last_value(CASE WHEN NOT {_d.blank(c)} THEN {c} END IGNORE NULLS) OVER ({_SHEET}) AS {c}" for c in MERGED_CELLS)
    + ", portfolio_code, style FROM portfolio_rows WHERE NOT (" + " AND ".join(_d.blank(c) for c in _CELLS) + ")")
CLASSIFY_ROWS_SQL = ("SELECT row_id, CASE WHEN contains(portfolio_name, '存款') OR contains(portfolio_name, '定存') OR contains(portfolio_name, '协存') "
                     "THEN 'DEPOSIT' WHEN contains(portfolio_name, '虚拟') THEN 'VIRTUAL' ELSE 'OTHER' END AS code FROM portfolio_rows")
_DAY = _d.date_shapes("award_date")
APPLY_ROW_STEP_SQL = (f"SELECT row_id, COALESCE({_DAY}::VARCHAR, award_date) AS award_date, "
                      f"CASE WHEN {_d.blank('award_date')} THEN ['blank award_date'] ELSE [] END AS warnings, "
                      f"CASE WHEN {_DAY} IS NULL AND NOT {_d.blank('award_date')} THEN ['bad award_date'] ELSE [] END AS errors FROM award_rows")
