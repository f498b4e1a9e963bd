"""Row numbers, ranks and running totals over a whole table, without a task that sees all rows.

Rows are dealt out by range of the order, and each range is numbered for
itself.  It starts from the total of the ranges before it, which needs one
number per range from Spark's executors.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

_RANGE = "_range"


def _with_totals_before(rows: DataFrame, order_by: list[str], amount: Column) -> DataFrame:
    """Adds each row's range and the sum of ``amount`` over the ranges before it.

    Equal values of ``order_by`` share a range.  The ranges are stored, so
    they stay as they were summed.
    """
    ranged = materialize(rows.repartitionByRange(*order_by).withColumn(_RANGE, F.spark_partition_id()), "ranges")
    totals = sorted(ranged.groupBy(_RANGE).agg(F.sum(amount)).collect())
    before = accumulate((total or 0 for _, total in totals), initial=0)
    starts = [(number, start) for (number, _), start in zip(totals, before)]
    return ranged.join(rows.sparkSession.createDataFrame(starts, f"{_RANGE} int, _before long"), _RANGE)


def _add(rows: DataFrame, order_by: list[str], amount: Column, own: Column, name: str) -> DataFrame:
    numbered = _with_totals_before(rows, order_by, amount)
    return numbered.withColumn(name, F.col("_before") + own).drop(_RANGE, "_before")


def _within_range(order_by: list[str]) -> Window:
    return Window.partitionBy(_RANGE).orderBy(*order_by)


def with_row_number(rows: DataFrame, order_by: list[str], name: str = "row_number") -> DataFrame:
    """Numbers rows from 1 without gaps, as ``row_number`` over one window would."""
    return _add(rows, order_by, F.lit(1), F.row_number().over(_within_range(order_by)), name)


def with_rank(rows: DataFrame, order_by: list[str], name: str = "rank") -> DataFrame:
    """Ranks rows; those with equal values share a rank, as ``rank`` over one window would give them."""
    return _add(rows, order_by, F.lit(1), F.rank().over(_within_range(order_by)), name)


def with_running_total(rows: DataFrame, order_by: list[str], amount: str, name: str = "running_total") -> DataFrame:
    """Adds the sum of a whole-number column over all rows up to this one; rows with equal values share it."""
    return _add(rows, order_by, F.col(amount), F.sum(amount).over(_within_range(order_by)), name)
