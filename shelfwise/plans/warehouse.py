"""The stored warehouse: loaded once, then read by the reports and by SQL statements.

A load writes the fact table, the quarantine, the three marts and the ten
reports as one version.  Reports read the stored tables only, never the raw
feed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import STOCK_TIERS
from shelfwise.operators import marts, reports
from shelfwise.plans import loading, refresh
from shelfwise.session import job_folder
from shelfwise.sources import sinks, versions
from shelfwise.sources.schemas import FACT_SALES, LINE_COLUMNS
from shelfwise.sources.tables import Tables

#: The database that holds the tables and views for SQL statements.
DATABASE = "sales_warehouse"

#: Column with the units of each name; the alert view has none.
UNITS = {
    "branch_sales": "units_sold",
    **refresh.UNITS_COLUMN,
    "sales_summary": "units_sold",
    "stock_alert_view": None,
}

_LINE = "branch_id, city, product_id, category"
_TIERS = " ".join(f"WHEN stock_remaining < {below} THEN '{tier}'" for tier, below in STOCK_TIERS)

#: The views, as statements over the tables beside them.
VIEWS = {
    "sales_summary": f"""
        SELECT {_LINE}, units_sold, revenue, stock_remaining, sale_date,
               lpad(floor((dayofyear(sale_date) + 6 - weekday(sale_date)) / 7), 2, '0') AS week_number,
               date_format(sale_date, 'MM') AS month_number, date_format(sale_date, 'yyyy') AS year
        FROM branch_sales""",
    "stock_alert_view": f"""
        SELECT {_LINE}, stock_remaining, sale_date, CASE {_TIERS} ELSE 'LOW' END AS risk_level
        FROM branch_sales WHERE sale_date = (SELECT max(sale_date) FROM branch_sales)""",
}

#: The reports of the nightly run: what each computes from the stored lines, inventory and weekly mart, and its money column.
REPORTS: dict[str, tuple[Callable[[DataFrame, DataFrame, DataFrame], DataFrame], str | None]] = {
    "weekly_branch_revenue": (lambda lines, *_: reports.weekly_branch_revenue(lines), "total_revenue"),
    "top_products": (lambda lines, *_: reports.top_products(lines), "total_revenue"),
    "low_stock_rows": (lambda lines, *_: reports.low_stock_rows(lines), None),
    "monthly_growth": (lambda lines, *_: reports.monthly_growth(lines), "total_revenue"),
    "branch_category_share": (lambda lines, *_: reports.branch_category_share(lines), "total_revenue"),
    "branch_leaderboard": (lambda lines, *_: reports.branch_leaderboard(lines), "total_revenue"),
    "sales_velocity": (lambda lines, *_: reports.sales_velocity(lines), "daily_revenue"),
    "top_branches_weekly": (lambda _lines, _inventory, weekly: marts.top_branches_weekly(weekly), "total_revenue"),
    "category_ranking": (lambda lines, *_: marts.category_ranking(lines), "revenue"),
    "risk_level_counts": (lambda _lines, inventory, _weekly: marts.risk_level_counts(inventory), None),
}


def load_version(spark: SparkSession, root: str, warehouse: str, load_time=None) -> str:
    """Loads the feed into a new, unpublished version: fact table, quarantine and marts.  Returns its folder."""
    version = versions.new_version(warehouse)
    loading.daily_sales_load(spark, root, version, load_time)
    refresh.refresh_marts_from_fact(spark, f"{version}/fact_sales", version)
    return version


def write_reports(spark: SparkSession, version: str) -> None:
    """Writes the ten reports below ``version``, each in its own folder, from that version's tables."""
    schemas = refresh.mart_schemas(spark)

    def stored(name: str) -> DataFrame:
        return spark.read.schema(schemas[name]).parquet(f"{version}/{name}")

    lines = spark.read.schema(FACT_SALES).parquet(f"{version}/fact_sales").select(*LINE_COLUMNS)
    for name, (report, _) in REPORTS.items():
        found = report(lines, stored("inventory_summary"), stored("weekly_aggregates"))
        sinks.replace_table(found, f"{version}/reports/{name}")


def report_totals(spark: SparkSession, version: str) -> DataFrame:
    """Rows and revenue of each stored report."""
    totals = []
    for name, (_, money) in REPORTS.items():
        revenue = F.coalesce(F.sum(money), F.lit(0)) if money else F.lit(None)
        stored = spark.read.parquet(f"{version}/reports/{name}")
        totals.append(stored.agg(F.count("*").alias("row_count"), revenue.cast("decimal(18,2)").alias("total_revenue"))
                      .select(F.lit(name).alias("report"), "row_count", "total_revenue"))
    return reduce(DataFrame.unionByName, totals)


def nightly_reporting_run(spark: SparkSession, root: str, warehouse: str | None = None, load_time=None) -> DataFrame:
    """Loads the feed, rebuilds the marts, writes the ten reports and then publishes all of it at once.

    Until then, and if the run stops, readers of :func:`versions.current_version`
    find the version before.  Returns each report's rows and revenue.
    """
    warehouse = warehouse or loading.warehouse_for(spark, root)
    version = load_version(spark, root, warehouse, load_time)
    write_reports(spark, version)
    versions.publish(spark, warehouse, version)
    return report_totals(spark, version)


@contextmanager
def _partitions_from_files(spark: SparkSession) -> Iterator[None]:
    """Tables created in the block find their partitions in their folder, so a new location needs no repair."""
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def offer_by_name(spark: SparkSession, version: str, database: str = DATABASE) -> None:
    """Makes a version's tables and the views over them available to SQL statements as ``database.name``.

    A name that exists already is pointed at the new version; whoever uses it
    needs to do nothing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{job_folder(spark, 'sql', database)}'")
    folders = {"branch_sales": ("fact_sales", FACT_SALES, loading.PARTITION)}
    for name, schema in refresh.mart_schemas(spark).items():
        folders[name] = name, schema, refresh.MART_PARTITIONS[name]
    with _partitions_from_files(spark):
        for name, (folder, schema, partition_by) in folders.items():
            location = f"'{version}/{folder}'"
            if spark.catalog.tableExists(f"{database}.{name}"):
                spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION {location}")
            else:
                partitioned = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
                spark.sql(f"CREATE TABLE {database}.{name} ({_ddl(schema)}) USING parquet {partitioned} LOCATION {location}")
            spark.catalog.refreshTable(f"{database}.{name}")
    for name, statement in VIEWS.items():
        source = f"{database}.branch_sales"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {statement.replace('branch_sales', source)}")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)


def sql_warehouse(spark: SparkSession, root: str, warehouse: str | None = None, database: str = DATABASE) -> DataFrame:
    """Loads the feed, offers the four tables and two views by name, and returns what SQL finds under each.

    One row per name: its kind, rows and units.
    """
    warehouse = warehouse or loading.warehouse_for(spark, root)
    version = load_version(spark, root, warehouse)
    versions.publish(spark, warehouse, version)
    offer_by_name(spark, version, database)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS name, '{'view' if name in VIEWS else 'table'}' AS kind, count(*) AS row_count, "
        f"{f'coalesce(sum({units}), 0)' if units else 'CAST(NULL AS BIGINT)'} AS total_units FROM {database}.{name}"
        for name, units in UNITS.items()
    ))
