"""Small hand-made sale lines with known answers (ties, tier bounds, New Year, zero divisors)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.schemas import RAW_SALES

LINE_SCHEMA = (
    "id long, branch_id string, city string, product_id string, category string, units_sold long, "
    "revenue decimal(18,2), stock_remaining long, sale_date date"
)

SMALL_LINES = [
    (1, "B1", "Alpha", "P1", "Toys", 10, Decimal("100.00"), 50, dt.date(2024, 12, 29)),
    (2, "B1", "Alpha", "P1", "Toys", 4, Decimal("40.00"), 25, dt.date(2024, 12, 30)),
    (3, "B1", "Alpha", "P2", "Food", 6, Decimal("60.00"), 42, dt.date(2024, 12, 30)),
    (4, "B1", "Alpha", "P1", "Toys", 5, Decimal("50.00"), 30, dt.date(2025, 1, 1)),
    (5, "B1", "Alpha", "P1", "Toys", 2, Decimal("20.00"), 21, dt.date(2025, 1, 1)),
    (6, "B2", "Beta", "P1", "Toys", 0, Decimal("0.00"), 9, dt.date(2024, 12, 30)),
    (7, "B2", "Beta", "P2", "Food", 9, Decimal("270.00"), 10, dt.date(2025, 1, 1)),
]


def small_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SMALL_LINES, LINE_SCHEMA)


def raw_lines(spark: SparkSession, rows) -> DataFrame:
    """Raw feed rows: (id, branch, city, product, category, units, revenue, stock, sale_date text, created_at)."""
    return spark.createDataFrame(rows, RAW_SALES)


def series_lines(spark: SparkSession, units) -> DataFrame:
    """One branch-product series with the given units on consecutive days."""
    start = dt.date(2024, 1, 1)
    rows = [
        (i + 1, "B1", "Alpha", "P1", "Toys", u, Decimal(u), 100, start + dt.timedelta(days=i))
        for i, u in enumerate(units)
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)
