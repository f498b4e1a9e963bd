"""Read-only report jobs: each validates the raw feed and runs one operator.

The validated lines are built from the raw feed on every call; a production
schedule would instead point the operators at the stored fact table written
by :func:`shelfwise.plans.loading.daily_sales_load`, which is already
validated and de-duplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import approx, demand, features, insights, marts, quality, reports, supply
from shelfwise.session import materialize, path_exists
from shelfwise.sources import feed
from shelfwise.sources.tables import Tables


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).sales()


def _codes(spark: SparkSession, root: str) -> DataFrame:
    """Label codes from the valid lines before de-duplication (copies add no distinct values)."""
    return features.label_codes(Tables(spark, root).valid_copies())


def _series_lines(spark: SparkSession, root: str) -> DataFrame:
    """The few columns that series features need, written out: they are read several times, the feed only once."""
    return materialize(_sales(spark, root).select(*features.SERIES_INPUT), "series_lines")


def _features(spark: SparkSession, root: str, include_current: bool = True) -> DataFrame:
    lines = _series_lines(spark, root)
    # Written out, the codes have a known size, by which Spark chooses the join.
    codes = materialize(features.label_codes(lines), "label_codes")
    return features.feature_table(lines, include_current, codes=codes)


# Reports and views -------------------------------------------------------


def scan_sales(spark: SparkSession, root: str) -> DataFrame:
    """The validated, typed sale lines, one row per id; a missing feed is an error."""
    tables = Tables(spark, root)
    if not path_exists(spark, tables.path("branch_sales")):
        raise FileNotFoundError(f"no sales feed at {tables.path('branch_sales')}")
    return tables.sales()


def conform_sales(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every raw line with typed values and the first rule it breaks (null when valid)."""
    return feed.conform_lines(Tables(spark, root).raw_sales(), strict=strict)


def sales_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every valid line with text week, month and year."""
    return reports.sales_calendar(_sales(spark, root))


def weekly_branch_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Report 1: per Monday-based week and branch."""
    return reports.weekly_branch_revenue(_sales(spark, root))


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Report 2: best-selling products by units."""
    return reports.top_products(_sales(spark, root), k=k)


def low_stock_rows(spark: SparkSession, root: str, below: int = 25, k: int = 50) -> DataFrame:
    """Report 3: lowest stock snapshots."""
    return reports.low_stock_rows(_sales(spark, root), below=below, k=k)


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Report 4: month-over-month revenue change per branch."""
    return reports.monthly_growth(_sales(spark, root))


def branch_category_share(spark: SparkSession, root: str) -> DataFrame:
    """Report 5: category share of branch revenue."""
    return reports.branch_category_share(_sales(spark, root))


def branch_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Report 6: all-time branch leaderboard."""
    return reports.branch_leaderboard(_sales(spark, root))


def sales_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Report 7: daily branch totals with trailing 7-row means."""
    return reports.sales_velocity(_sales(spark, root))


def latest_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Lines on the latest sale date with a four-tier stock label."""
    return reports.latest_stock_alerts(_sales(spark, root))


def ingest_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.ingest_totals(_sales(spark, root))


def branch_load_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.branch_load_summary(_sales(spark, root))


def category_load_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_load_summary(_sales(spark, root))


# Marts ---------------------------------------------------------------------


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.inventory_summary(_sales(spark, root))


def product_velocity(spark: SparkSession, root: str) -> DataFrame:
    return marts.product_velocity(_sales(spark, root))


def latest_stock(spark: SparkSession, root: str) -> DataFrame:
    return marts.latest_stock(_sales(spark, root))


def weekly_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return marts.weekly_aggregates(_sales(spark, root))


def monthly_category_metrics(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_category_metrics(_sales(spark, root))


def monthly_peak_day(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_peak_day(_sales(spark, root))


def monthly_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_aggregates(_sales(spark, root))


def risk_level_counts(spark: SparkSession, root: str) -> DataFrame:
    return marts.risk_level_counts(marts.inventory_summary(_sales(spark, root)))


def top_branches_weekly(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_branches_weekly(marts.weekly_aggregates(_sales(spark, root)))


def category_ranking(spark: SparkSession, root: str) -> DataFrame:
    return marts.category_ranking(_sales(spark, root))


def restock_priority(spark: SparkSession, root: str, per_branch: int = 10) -> DataFrame:
    return marts.restock_priority(marts.inventory_summary(_sales(spark, root)), per_branch=per_branch)


# Dashboard and charts -------------------------------------------------------


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    return insights.filter_domains(_sales(spark, root))


def filter_sales(
    spark: SparkSession, root: str, start=None, end=None, city: str = insights.ALL, category: str = insights.ALL
) -> DataFrame:
    """Valid lines in ``[start, end]`` (open when None) for a city and category ('All' for any)."""
    return insights.filter_sales(_sales(spark, root), start, end, city, category)


def kpi_summary(
    spark: SparkSession, root: str, start=None, end=None, city: str = insights.ALL, category: str = insights.ALL
) -> DataFrame:
    sales = _sales(spark, root)
    matching = insights.filter_sales(sales, start, end, city, category)
    return insights.kpi_summary(matching, marts.inventory_summary(sales))


def dashboard_kpi_cube(spark: SparkSession, root: str) -> DataFrame:
    return insights.dashboard_kpi_cube(_sales(spark, root))


def weekly_city_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.weekly_city_trend(_sales(spark, root))


def peak_week(spark: SparkSession, root: str) -> DataFrame:
    return insights.peak_week(insights.weekly_city_trend(_sales(spark, root)))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return insights.category_revenue_share(_sales(spark, root))


def city_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    return insights.city_category_matrix(_sales(spark, root))


def city_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    return insights.city_category_pivot(_sales(spark, root))


def daily_units(spark: SparkSession, root: str) -> DataFrame:
    return insights.daily_units(_sales(spark, root))


def baseline_forecast(spark: SparkSession, root: str) -> DataFrame:
    return insights.baseline_forecast(insights.daily_units(_sales(spark, root)))


def forecast_band(spark: SparkSession, root: str) -> DataFrame:
    return insights.forecast_band(insights.daily_units(_sales(spark, root)))


def baseline_accuracy(spark: SparkSession, root: str) -> DataFrame:
    daily = insights.daily_units(_sales(spark, root))
    return insights.baseline_accuracy(insights.baseline_forecast(daily))


# Demand, features and statistics ---------------------------------------------


def expected_demand(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return demand.expected_demand(t.sales(), t.products(), t.branches(), t.month_factors())


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return features.calendar_features(_sales(spark, root))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    return _codes(spark, root)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return features.lag_features(_series_lines(spark, root))


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    return features.rolling_features(_series_lines(spark, root))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    return features.drop_model_columns(_features(spark, root))


def leak_free_features(spark: SparkSession, root: str) -> DataFrame:
    return features.drop_model_columns(_features(spark, root, include_current=False))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return features.train_test_split(_features(spark, root)).select("id", "is_test")


def chronological_split(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    ft = _features(spark, root)
    return features.chronological_split(ft, cutoff).select("id", "sale_date", "is_test")


def approx_branch_reach(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_branch_reach(_sales(spark, root))


def approx_units_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_units_quantiles(_sales(spark, root))


def load_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.load_quality_report(Tables(spark, root).raw_sales())


def weekly_category_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_category_trend(_sales(spark, root))


def region_sales_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_sales_report(_sales(spark, root), Tables(spark, root).branches())


def month_end_stock(spark: SparkSession, root: str) -> DataFrame:
    return marts.month_end_stock(_sales(spark, root))


def stock_out_trend(spark: SparkSession, root: str) -> DataFrame:
    return marts.stock_out_trend(month_end_stock(spark, root))


def stock_transfer_list(spark: SparkSession, root: str) -> DataFrame:
    # The items are read twice, in need and as donors.
    inventory = materialize(marts.inventory_summary(_sales(spark, root)), "inventory")
    return supply.stock_transfer_list(inventory)


def stock_rebalancing_plan(spark: SparkSession, root: str) -> DataFrame:
    return supply.stock_rebalancing_plan(marts.branch_product_stock(_sales(spark, root)))


def demand_outlook(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    # The daily totals are read three times, the feed once.
    days = materialize(demand.category_days(_sales(spark, root)), "category_days")
    return demand.demand_outlook(days, as_of)


def comparable_branch_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.comparable_branch_growth(_sales(spark, root), Tables(spark, root).branches())


def month_factor_review(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return demand.month_factor_review(t.sales(), t.products(), t.branches(), t.month_factors())


def master_data_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.master_data_audit(t.sales(), t.branches(), t.products())


def branch_feed_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.branch_feed_completeness(_sales(spark, root), Tables(spark, root).branches())


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    lines = feed.typed_lines(Tables(spark, root).raw_sales().repartition("id"), with_audit=True).distinct()
    return quality.month_close_restatement(lines)
