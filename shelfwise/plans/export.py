"""Chart and dashboard exports: the datasets behind the sales charts and the dashboard tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import insights, marts
from shelfwise.plans.loading import warehouse_for
from shelfwise.session import materialize, work_root
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables

CHART_DATASETS = ("weekly_city_trend", "category_revenue_share", "city_category_matrix", "daily_forecast")


def chart_datasets(sales: DataFrame) -> dict:
    """The four chart datasets of validated lines."""
    daily = insights.daily_units(sales)
    return {
        "weekly_city_trend": insights.weekly_city_trend(sales),
        "category_revenue_share": insights.category_revenue_share(sales),
        "city_category_matrix": insights.city_category_matrix(sales),
        "daily_forecast": insights.daily_forecast(daily),
    }


def write_datasets(spark: SparkSession, datasets: dict, out_dir: str) -> DataFrame:
    """Replace each dataset's folder below ``out_dir``; return (dataset, rows) read back."""
    parts = []
    for name, df in datasets.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        sinks.replace_table(df, path)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chart_data_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the chart datasets of ``branch_sales`` and return their row counts.

    The valid lines are written once to the shared work folder and shared by
    the four datasets.
    """
    work_root(spark)
    out_dir = out_dir or f"{warehouse_for(spark, root)}/charts"
    sales = materialize(Tables(spark, root).sales(), "chart_lines")
    return write_datasets(spark, chart_datasets(sales), out_dir)


def dashboard_snapshot(
    spark: SparkSession,
    root: str,
    start=None,
    end=None,
    city: str = insights.ALL,
    category: str = insights.ALL,
    out_dir: str | None = None,
) -> DataFrame:
    """One dashboard refresh: filter choices, KPI tiles and chart data for the matching lines.

    Writes ``filter_domains``, ``weekly_city_trend``, ``category_revenue_share``
    and ``daily_forecast`` of the matching lines below ``out_dir`` and returns
    the KPI tile row.  The HIGH-risk count ignores the filters.
    """
    work_root(spark)
    out_dir = out_dir or f"{warehouse_for(spark, root)}/dashboard"
    sales = materialize(Tables(spark, root).sales(), "dashboard_lines")
    matching = insights.filter_sales(sales, start, end, city, category)
    datasets = {
        "filter_domains": insights.filter_domains(sales),
        "weekly_city_trend": insights.weekly_city_trend(matching),
        "category_revenue_share": insights.category_revenue_share(matching),
        "daily_forecast": insights.daily_forecast(insights.daily_units(matching)),
    }
    for name, df in datasets.items():
        sinks.replace_table(df, f"{out_dir.rstrip('/')}/{name}")
    return insights.dashboard_tiles(matching, marts.inventory_summary(sales))
