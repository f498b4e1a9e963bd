"""Mart refresh jobs: full rebuild and incremental upkeep after a merge.

Stored marts carry a surrogate ``mart_row_id`` and the run's ``computed_at``.
The weekly and monthly marts are partitioned by month (``week_month`` = the
month of the week's Monday; ``year``/``month``), so an incremental refresh
rewrites only the months a batch touched, recomputed from the fact table's
matching ``sale_month`` partitions.  The inventory mart covers all history, so
partial totals per item and month are stored beside it (``item_months``): a
refresh replaces those of the touched months and adds all of them up, without
reading the lines of any other month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import utc_instant
from shelfwise.operators import marts
from shelfwise.session import materialize, path_exists, work_root
from shelfwise.sources import sinks
from shelfwise.sources.schemas import FACT_SALES, LINE_COLUMNS

#: Partial totals of the inventory mart, partitioned by sale_month.
ITEM_MONTHS = "item_months"

#: Columns that lines are dealt out by for a full rebuild.
ITEM_CLUSTER = ("branch_id", "product_id")

MART_NAMES = ("inventory_summary", "weekly_aggregates", "monthly_aggregates")

#: Stored partition columns of each mart.
MART_PARTITIONS = {
    "inventory_summary": (),
    "weekly_aggregates": ("week_month",),
    "monthly_aggregates": ("year", "month"),
}

UNITS_COLUMN = {
    "inventory_summary": "total_units_sold",
    "weekly_aggregates": "total_units",
    "monthly_aggregates": "total_units",
}


def mart_paths(warehouse: str) -> dict:
    return {name: f"{warehouse}/{name}" for name in MART_NAMES}


#: Columns that identify a mart's rows.
MART_KEYS = {
    "inventory_summary": marts.ITEM_KEYS,
    "weekly_aggregates": ("year", "week_number", "week_start", "branch_id", "city", "category"),
    "monthly_aggregates": ("branch_id", "city", "year", "month", "category"),
}


def _stamp(df: DataFrame, name: str, computed_at) -> DataFrame:
    """Adds the row id, a digest of the row's key, so that partial refreshes never repeat one."""
    key = F.to_json(F.array(*(F.col(c).cast("string") for c in MART_KEYS[name])))
    return df.withColumn("mart_row_id", F.md5(key)).withColumn("computed_at", utc_instant(computed_at))


def _with_week_month(weekly: DataFrame) -> DataFrame:
    return weekly.withColumn("week_month", F.date_format("week_start", "yyyy-MM"))


def build_marts(days: DataFrame) -> dict:
    """The three marts from the item days of validated lines, in their stored layout (without stamps)."""
    return {
        "inventory_summary": marts.inventory_of_days(days),
        "weekly_aggregates": _with_week_month(marts.weekly_of_days(days)),
        "monthly_aggregates": marts.monthly_of_days(days),
    }


def mart_schemas(spark: SparkSession) -> dict:
    """The stored schema of each mart."""
    lines = spark.createDataFrame([], FACT_SALES).select(*LINE_COLUMNS)
    now = _dt.datetime.now(_dt.timezone.utc)
    return {name: _stamp(df, name, now).schema for name, df in build_marts(marts.item_days(lines)).items()}


def mart_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per stored mart: row count, units total and revenue total."""
    parts = []
    for name, path in mart_paths(warehouse).items():
        # A partitioned table without rows has no files to take a schema from.
        t = spark.read.schema(f"{UNITS_COLUMN[name]} long, total_revenue decimal(18,2)").parquet(path)
        parts.append(
            t.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(F.sum(UNITS_COLUMN[name]), F.lit(0)).cast("long").alias("total_units"),
                F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
            ).select(F.lit(name).alias("mart"), "row_count", "total_units", "total_revenue")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _replace_marts(built: dict, warehouse: str, computed_at) -> None:
    computed_at = computed_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    for name, df in built.items():
        sinks.replace_table(_stamp(df, name, computed_at), mart_paths(warehouse)[name], MART_PARTITIONS[name])


def refresh_all(lines: DataFrame, warehouse: str, computed_at=None) -> None:
    """Rebuild all three marts from one read of ``lines`` and replace the stored ones.

    The totals of each item's days are written once to the shared work folder,
    and all marts are added up from them.  With ``lines`` dealt out by
    :data:`ITEM_CLUSTER` an item's days lie together, so tasks pass on little
    more than the finished totals.
    """
    spark = lines.sparkSession
    work_root(spark)
    days = materialize(marts.item_days(lines), "item_days")
    sinks.replace_table(marts.item_months_of_days(days), f"{warehouse}/{ITEM_MONTHS}", ("sale_month",))
    _replace_marts(build_marts(days), warehouse, computed_at)


def refresh_marts_from_fact(spark: SparkSession, fact_path: str, warehouse: str, computed_at=None) -> DataFrame:
    """Full rebuild of the marts from the stored fact table; returns the mart summary.

    The table's files hold neighbouring items of one month, so tasks add up
    most of a mart's totals before they pass anything on; lines aren't moved.
    """
    lines = spark.read.schema(FACT_SALES).parquet(fact_path).select(*LINE_COLUMNS)
    months = marts.item_months(lines)
    sinks.replace_table(months, f"{warehouse}/{ITEM_MONTHS}", ("sale_month",))
    stored = spark.read.schema(months.schema).parquet(f"{warehouse}/{ITEM_MONTHS}")
    _replace_marts({
        "inventory_summary": marts.inventory_of_months(stored),
        "weekly_aggregates": _with_week_month(marts.weekly_aggregates(lines)),
        "monthly_aggregates": marts.monthly_aggregates(lines),
    }, warehouse, computed_at)
    return mart_summary(spark, warehouse)


def refresh_after_merge(
    spark: SparkSession, fact_path: str, warehouse: str, batch: DataFrame, computed_at=None
) -> DataFrame:
    """Bring the stored marts up to date after a ``batch`` of valid lines was merged into the fact table.

    The months and items come from the whole batch, not from the lines that
    the last merge added: if a job stops between merge and refresh, running
    both again still updates the marts.

    * weekly and monthly marts: the touched months are recomputed from the
      fact partitions they read (a week's lines can lie in the month before
      or after its Monday's month) and written with dynamic partition
      overwrite;
    * inventory: the touched months' partial totals are replaced and those of
      all months added up.

    The result equals a full rebuild over the merged fact table; rerunning it
    changes nothing.  Returns the mart summary.
    """
    work_root(spark)
    paths = mart_paths(warehouse)
    if not all(path_exists(spark, p) for p in (*paths.values(), f"{warehouse}/{ITEM_MONTHS}")):
        return refresh_marts_from_fact(spark, fact_path, warehouse, computed_at)
    months = [r[0] for r in batch.select("sale_month").distinct().collect()]
    if not months:
        return mart_summary(spark, warehouse)
    computed_at = computed_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    fact = spark.read.schema(FACT_SALES).parquet(fact_path)
    months = sorted(set(months))

    # Monthly mart: whole (year, month) partitions from the same sale_month.
    month_lines = fact.where(F.col("sale_month").isin(months)).select(*LINE_COLUMNS)
    monthly = marts.monthly_aggregates(month_lines)
    sinks.replace_partitions(_stamp(monthly, "monthly_aggregates", computed_at), paths["monthly_aggregates"], ("year", "month"))

    # Weekly mart: a line of month M belongs to a week whose Monday lies in M
    # or the month before; such a week's lines lie in its Monday's month and
    # the next, so months M-1 to M+1 are read.
    def shift(m: str, k: int) -> str:
        y, mo = int(m[:4]), int(m[5:7]) + k
        y, mo = y + (mo - 1) // 12, (mo - 1) % 12 + 1
        return f"{y:04d}-{mo:02d}"

    week_months = sorted({shift(m, k) for m in months for k in (-1, 0, 1)})
    around = fact.where(F.col("sale_month").isin(week_months)).select(*LINE_COLUMNS)
    weekly = _with_week_month(marts.weekly_aggregates(around))
    touched_weeks = sorted({shift(m, k) for m in months for k in (-1, 0)})
    weekly = weekly.where(F.col("week_month").isin(touched_weeks))
    sinks.replace_partitions(_stamp(weekly, "weekly_aggregates", computed_at), paths["weekly_aggregates"], ("week_month",))

    # Inventory: new partial totals for the touched months, then the sum of all months.
    partial = marts.item_months(month_lines)
    sinks.replace_partitions(partial, f"{warehouse}/{ITEM_MONTHS}", ("sale_month",))
    stored = spark.read.schema(partial.schema).parquet(f"{warehouse}/{ITEM_MONTHS}")
    inventory = _stamp(marts.inventory_of_months(stored), "inventory_summary", computed_at)
    sinks.replace_table(inventory, paths["inventory_summary"])
    return mart_summary(spark, warehouse)
