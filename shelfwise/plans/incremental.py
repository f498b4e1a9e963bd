"""Catch-up jobs: a load window merged into a warehouse that holds everything before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import utc_instant
from shelfwise.plans import loading, refresh
from shelfwise.session import fresh_folder
from shelfwise.sources.schemas import FACT_COLUMNS, FACT_SALES
from shelfwise.sources.tables import Tables

#: The window of both jobs unless the caller names another: the last quarter of 2024.
START, END = "2024-10-01 00:00:00", "2025-01-01 00:00:00"


def merge_window(spark: SparkSession, root: str, start: str, end: str, with_marts: bool) -> tuple[str, DataFrame]:
    """Loads the lines from before ``start`` into a new warehouse and merges [start, end) into it."""
    warehouse = fresh_folder(spark, "incremental")
    raw = Tables(spark, root).raw_sales()
    fact, quarantine = f"{warehouse}/fact_sales", f"{warehouse}/quarantine"
    loading.load_fact_table(raw.where(F.col("created_at") < utc_instant(start)), fact, quarantine, load_time=start)
    if with_marts:
        refresh.refresh_marts_from_fact(spark, fact, warehouse)
    merged = loading.merge_batch(spark, loading.load_window(raw, start, end), fact, quarantine)
    return warehouse, merged["lines"]


def merge_sales_batch(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """The fact table after merging a load window into the lines stored before it."""
    warehouse, _ = merge_window(spark, root, start, end, with_marts=False)
    return spark.read.schema(FACT_SALES).parquet(f"{warehouse}/fact_sales").select(*FACT_COLUMNS)


def refresh_marts_incremental(spark: SparkSession, root: str, start: str = START, end: str = END) -> DataFrame:
    """The mart summary after merging a load window and refreshing what it touched."""
    warehouse, batch = merge_window(spark, root, start, end, with_marts=True)
    return refresh.refresh_after_merge(spark, f"{warehouse}/fact_sales", warehouse, batch)
