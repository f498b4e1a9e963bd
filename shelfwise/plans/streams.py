"""Streaming jobs over the ``branch_sales`` feed of a tables folder.

Each job runs the ingest stream over the feed file (available-now trigger)
into a fresh folder below the work root, then reads the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import fresh_folder, is_folder
from shelfwise.streaming import ingest

FEED_FILE = "branch_sales.parquet"


def _run(spark: SparkSession, root: str, out_dir: str | None) -> ingest.StreamLayout:
    out_dir = out_dir or fresh_folder(spark, "stream")
    feed = f"{root.rstrip('/')}/{FEED_FILE}"
    if is_folder(spark, feed):
        return ingest.run_ingest(spark, feed, out_dir)
    return ingest.run_ingest(spark, root, out_dir, file_glob=FEED_FILE)


def stream_sales_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Streamed fact table: one row per valid id, each id written once across micro-batches."""
    return ingest.fact_table(spark, _run(spark, root, out_dir))


def stream_daily_branch_totals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-branch, per-day totals maintained by the stream, late lines included."""
    return ingest.daily_branch_totals(spark, _run(spark, root, out_dir))


def stream_latest_stock(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Latest stock snapshot per item maintained by the stream."""
    return ingest.latest_stock(spark, _run(spark, root, out_dir))


def stream_table_compaction(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per month of the streamed fact table, after its small files were merged: totals and the number of files."""
    layout = _run(spark, root, out_dir)
    ingest.compact_all(spark, layout)
    return ingest.month_files(spark, layout)
