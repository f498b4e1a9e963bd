"""Aggregate expressions used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.columns import cents
from shelfwise.sources.schemas import MONEY


def money_sum(col: str = "revenue") -> Column:
    """Exact sum of a decimal(18,2) money column, as decimal(18,2)."""
    return F.sum(F.col(col)).cast(MONEY)


def money_sum_or_zero(col: str = "revenue") -> Column:
    """Like :func:`money_sum` but 0.00 over no rows."""
    return F.coalesce(F.sum(F.col(col)), F.lit(0)).cast(MONEY)


def cents_sum(col: str = "revenue") -> Column:
    """Exact sum of a money column in whole cents (long)."""
    return F.sum(cents(F.col(col)))


def units_sum_or_zero(col: str = "units_sold") -> Column:
    return F.coalesce(F.sum(F.col(col)), F.lit(0)).cast("long")


def line_count() -> Column:
    return F.count(F.lit(1))
