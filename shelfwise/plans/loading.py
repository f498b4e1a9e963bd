"""Loading jobs: the nightly full load, the quarantine and the incremental merge.

The fact table is Parquet partitioned by ``sale_month``.  The full load
replaces it; the merge inserts only ids not yet stored, reading stored ids
from the months the batch touches (partition pruning), so a rerun of a batch
or a late copy never duplicates a row.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import utc_instant
from shelfwise.operators.reports import ingest_totals
from shelfwise.session import job_folder, materialize, work_root
from shelfwise.sources import feed, sinks
from shelfwise.sources.schemas import FACT_COLUMNS, FACT_SALES, REJECTS
from shelfwise.sources.tables import Tables

log = logging.getLogger(__name__)

PARTITION = ("sale_month",)


def warehouse_for(spark: SparkSession, root: str) -> str:
    """Default warehouse folder for the tables under ``root`` (below the shared work folder)."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return job_folder(spark, "warehouse", key)


def feed_high_water_mark(raw: DataFrame):
    """The latest load time seen in the feed: the logical time of a load of it."""
    return raw.agg(F.max("created_at")).first()[0]


def _load_time_column(load_time) -> F.Column:
    return F.current_timestamp() if load_time is None else utc_instant(load_time)


def load_fact_table(raw: DataFrame, fact_path: str, quarantine_path: str, load_time=None) -> dict:
    """Validate ``raw``, quarantine rejects and replace the fact table.

    ``load_time`` (the run's logical time) fills a missing ``created_at``; a
    rerun with the same input and load time writes the same table.  Returns
    the loaded line, unit and revenue totals.
    """
    sinks.replace_table(feed.rejected_lines(raw), quarantine_path)
    facts = feed.valid_lines_with_audit(raw, _load_time_column(load_time))
    sinks.replace_table(facts, fact_path, PARTITION, grouped=True)
    spark = raw.sparkSession
    stored = spark.read.schema(FACT_SALES).parquet(fact_path)
    totals = ingest_totals(stored).first().asDict()
    log.info("loaded %(records)s lines, %(total_units)s units, revenue %(total_revenue)s", totals)
    return totals


def daily_sales_load(spark: SparkSession, root: str, warehouse: str | None = None, load_time=None) -> DataFrame:
    """Nightly load of ``branch_sales``: validate, quarantine, one row per id, replace the fact table.

    The run's load time defaults to the feed's high-water mark, so reruns of
    the same feed are idempotent.  Returns the stored fact table.
    """
    warehouse = warehouse or warehouse_for(spark, root)
    raw = Tables(spark, root).raw_sales()
    if load_time is None:
        load_time = feed_high_water_mark(raw)
    load_fact_table(raw, f"{warehouse}/fact_sales", f"{warehouse}/quarantine", load_time)
    return spark.read.schema(FACT_SALES).parquet(f"{warehouse}/fact_sales").select(*FACT_COLUMNS)


def sales_rejects(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the quarantine of ``branch_sales`` (apart from the fact table) and return it."""
    warehouse = warehouse or warehouse_for(spark, root)
    path = f"{warehouse}/quarantine"
    sinks.replace_table(feed.rejected_lines(Tables(spark, root).raw_sales()), path)
    return spark.read.schema(REJECTS).parquet(path)


def merge_batch(spark: SparkSession, batch_raw: DataFrame, fact_path: str, quarantine_path: str) -> dict:
    """Merge one load window of raw lines into the fact table by id.

    Valid new ids are appended once to their own ``sale_month`` partition,
    however many copies arrive; ids already stored are left unchanged.
    Invalid lines not yet quarantined are appended to the quarantine.
    Merging the same batch twice changes nothing.  Returns counts, the
    touched months and the batch's valid lines, stored before or not (staged
    in the shared work folder).
    """
    work_root(spark)
    batch_raw = batch_raw.persist()
    try:
        lines = materialize(feed.valid_lines_with_audit(batch_raw).select(*FACT_COLUMNS), "batch_lines")
        months = [r[0] for r in lines.select("sale_month").distinct().collect()]
        stored = sinks.read_table(spark, fact_path, FACT_SALES)
        new = lines
        if stored is not None and months:
            # Only ids are compared with the stored lines.  Those found are staged in the
            # shared work folder, so the append does not depend on the files it is adding to.
            stored_ids = stored.where(F.col("sale_month").isin(months)).select("id")
            known = materialize(lines.select("id").join(stored_ids, "id", "left_semi"), "known_ids")
            new = lines.join(known, "id", "left_anti")
        inserted = new.count()
        if inserted:
            sinks.append_table(new.select(*FACT_COLUMNS), fact_path, PARTITION, grouped=True)

        rejects = feed.rejected_lines(batch_raw)
        quarantined = sinks.read_table(spark, quarantine_path, REJECTS)
        if quarantined is not None:
            rejects = rejects.join(quarantined.select("id"), "id", "left_anti")
        staged_rejects = materialize(rejects, "merge_rejects")
        rejected = staged_rejects.count()
        if rejected:
            sinks.append_table(staged_rejects, quarantine_path)
    finally:
        batch_raw.unpersist()
    log.info("merged %s new lines, quarantined %s", inserted, rejected)
    return {"inserted": inserted, "quarantined": rejected, "months": sorted(months), "lines": lines}


def load_window(raw: DataFrame, start, end) -> DataFrame:
    """Raw lines with ``start <= created_at < end`` (lines without a load time belong to no window)."""
    lo, hi = utc_instant(start), utc_instant(end)
    return raw.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))


def refresh_marts(spark: SparkSession, root: str, warehouse: str | None = None, computed_at=None) -> DataFrame:
    """Load ``branch_sales`` and rebuild the three marts from one read of the valid lines.

    Returns one row per mart with its row count, units and revenue totals.
    """
    from shelfwise.plans.refresh import ITEM_CLUSTER, mart_summary, refresh_all

    warehouse = warehouse or warehouse_for(spark, root)
    refresh_all(Tables(spark, root).sales(ITEM_CLUSTER), warehouse, computed_at)
    return mart_summary(spark, warehouse)
