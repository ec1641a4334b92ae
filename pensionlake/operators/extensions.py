"""Extension points: custom cleansing rules, row steps and custom aggregates.

* :func:`register_rule` adds a named ``Column -> Column`` rule (optionally
  with fixed arguments) that configured rule chains can use; a
  :func:`pandas_rule` wraps a vectorised pandas function when no built-in
  expression can state the rule.
* :func:`apply_row_step` runs a Python function on every row (Arrow
  batches via ``mapInPandas``) and collects its warnings and errors per
  row; a row that raises either stops the run or is kept unchanged and
  reported.
* :func:`agg_custom` aggregates per key with a Spark aggregate ``Column``
  (partially combined on the map side), or with a pair of pandas
  functions -- a partial run over salted sub-groups and a merge of the
  partials -- so even a key holding a third of the rows is split across
  many tasks.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pensionlake.operators import cleansing

DEFAULT_SALT_BUCKETS = 64


def register_rule(name: str, rule: Callable[..., Column], **kwargs) -> None:
    """Make ``rule`` (``Column -> Column``, with ``kwargs`` bound) usable by
    name in :func:`pensionlake.operators.cleansing.cleanse_table` chains."""
    if name in cleansing.COLUMN_RULES or name in cleansing.FRAME_RULES:
        raise ValueError(f"cleansing rule {name!r} already exists")
    cleansing.COLUMN_RULES[name] = functools.partial(rule, **kwargs) if kwargs else rule


def pandas_rule(fn: Callable[[pd.Series], pd.Series], return_type: str = "string") -> Callable[[Column], Column]:
    """A rule from a vectorised pandas function (Arrow batches, not rows)."""
    udf = F.pandas_udf(fn, return_type)
    return lambda c: udf(c)


def apply_rule(df: DataFrame, column: str, rule: str | Callable[[Column], Column]) -> DataFrame:
    """Rewrite one column with a registered rule name or a rule function."""
    fn = cleansing.COLUMN_RULES[rule] if isinstance(rule, str) else rule
    return df.withColumn(column, fn(F.col(column)))


class RowStepError(RuntimeError):
    """A row step failed and the run was asked to stop on errors."""


class RowFault(ValueError):
    """Raised by a row step for a fault of the row; only its text is reported."""


def apply_row_step(df: DataFrame, step: Callable[[dict], tuple[dict, list[str]]],
                   stop_on_error: bool = False) -> DataFrame:
    """Run ``step(row) -> (row, warnings)`` on every row.

    The output has the input columns (the step may change values, not
    add columns) plus ``_warnings`` and ``_errors`` (arrays of text).  A row
    whose step raises is kept unchanged with the error text, unless
    ``stop_on_error`` is set, in which case the task fails with
    :class:`RowStepError`.
    """
    schema = StructType(list(df.schema.fields) + [
        StructField("_warnings", ArrayType(StringType())), StructField("_errors", ArrayType(StringType()))])
    names = df.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, warns, errs = [], [], []
            # Missing values reach the step as None, not as NaN.
            for row in batch.astype(object).where(batch.notna(), None).to_dict("records"):
                try:
                    new, w = step(dict(row))
                    out.append({c: new.get(c, row[c]) for c in names})
                    warns.append(list(w))
                    errs.append([])
                except Exception as err:
                    if stop_on_error:
                        raise RowStepError(f"row step failed at {names[0]} {row[names[0]]}: {err!r}") from err
                    out.append(row)
                    warns.append([])
                    errs.append([str(err) if isinstance(err, RowFault) else f"{type(err).__name__}: {err}"])
            frame = pd.DataFrame(out, columns=names)
            frame["_warnings"] = warns
            frame["_errors"] = errs
            yield frame

    return df.mapInPandas(run, schema)


def agg_custom(df: DataFrame, keys: Sequence[str], agg: Column | None = None, *,
               partial: Callable[[pd.DataFrame], pd.DataFrame] | None = None, partial_schema: str | None = None,
               merge: Callable[[pd.DataFrame], pd.DataFrame] | None = None, out_schema: str | None = None,
               salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """A custom aggregate per key.

    With ``agg`` (a Spark aggregate ``Column``) this is ``groupBy().agg()``.
    Otherwise ``partial`` runs on each (key, salt) sub-group and returns
    partial rows with the key columns (``partial_schema``), and ``merge``
    combines a key's partials into its result (``out_schema``); each merge
    sees at most ``salt_buckets`` partial rows per key.
    """
    if agg is not None:
        return df.groupBy(*keys).agg(agg)
    if partial is None or merge is None or partial_schema is None or out_schema is None:
        raise ValueError("give an aggregate Column, or partial and merge functions with their schemas")
    # Salt by row position, not content, so repeated identical rows of a hot
    # key are split as well.
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(salt_buckets)))

    def run_partial(pdf: pd.DataFrame) -> pd.DataFrame:
        return partial(pdf.drop(columns=["__salt"]))

    partials = salted.groupBy(*keys, "__salt").applyInPandas(run_partial, partial_schema)
    return partials.groupBy(*keys).applyInPandas(merge, out_schema)
