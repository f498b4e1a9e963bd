"""Explicit schemas: no table is read with inference."""

from __future__ import annotations

from pyspark.sql import types as T

#: Money is held as exact cents.
MONEY = T.DecimalType(18, 2)

#: The raw feed as the stores send it.  ``sale_date`` is text on purpose: it
#: is validated before it is typed.
RAW_SALES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("stock_remaining", T.LongType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

#: Fields every sale line must carry, in the order the rules check them.
REQUIRED_FIELDS = (
    "branch_id",
    "city",
    "product_id",
    "category",
    "units_sold",
    "revenue",
    "stock_remaining",
    "sale_date",
)

#: Business columns of a validated line.
LINE_COLUMNS = ("id",) + REQUIRED_FIELDS

#: The stored fact table: validated lines plus audit and partition columns.
FACT_SALES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("revenue", MONEY),
        T.StructField("stock_remaining", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("sale_month", T.StringType()),
    ]
)

FACT_COLUMNS = tuple(f.name for f in FACT_SALES.fields)

#: Quarantine rows: one per failing id with the first rule it breaks.
REJECTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_sale_date", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

BRANCHES = T.StructType(
    [
        T.StructField("branch_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("base_revenue_multiplier", T.DoubleType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("avg_units", T.LongType()),
    ]
)

MONTH_FACTORS = T.StructType(
    [
        T.StructField("month", T.IntegerType()),
        T.StructField("factor", T.DoubleType()),
    ]
)

FORECAST_SCENARIOS = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("scenario_date", T.DateType()),
        T.StructField("lag_7_units", T.DoubleType()),
        T.StructField("lag_14_units", T.DoubleType()),
        T.StructField("rolling_7_mean", T.DoubleType()),
        T.StructField("rolling_14_mean", T.DoubleType()),
        T.StructField("rolling_7_std", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "branch_sales": RAW_SALES,
    "branches": BRANCHES,
    "products": PRODUCTS,
    "month_factors": MONTH_FACTORS,
    "forecast_scenarios": FORECAST_SCENARIOS,
}
