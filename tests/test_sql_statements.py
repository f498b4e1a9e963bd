"""Each query against its independent SQL statement (DuckDB), at sf0.01 and on the odd tables."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from shelfwise.operators import demand_sql, features_sql, insights_sql, marts_sql, quality_sql, reports_sql
from shelfwise.plans import loading, reports, streams
from shelfwise.sources import loading_sql

CASES = {
    "scan_sales": (reports.scan_sales, insights_sql.FILTER_SALES_SQL),
    "conform_sales": (reports.conform_sales, loading_sql.CONFORM_SALES_SQL),
    "daily_sales_load": (loading.daily_sales_load, loading_sql.DAILY_SALES_LOAD_SQL),
    "sales_rejects": (loading.sales_rejects, loading_sql.SALES_REJECTS_SQL),
    "load_quality_report": (reports.load_quality_report, loading_sql.LOAD_QUALITY_REPORT_SQL),
    "ingest_totals": (reports.ingest_totals, reports_sql.INGEST_TOTALS_SQL),
    "branch_load_summary": (reports.branch_load_summary, reports_sql.BRANCH_LOAD_SUMMARY_SQL),
    "category_load_summary": (reports.category_load_summary, reports_sql.CATEGORY_LOAD_SUMMARY_SQL),
    "sales_calendar": (reports.sales_calendar, reports_sql.SALES_CALENDAR_SQL),
    "weekly_branch_revenue": (reports.weekly_branch_revenue, reports_sql.WEEKLY_BRANCH_REVENUE_SQL),
    "top_products": (reports.top_products, reports_sql.TOP_PRODUCTS_SQL),
    "low_stock_rows": (reports.low_stock_rows, reports_sql.LOW_STOCK_ROWS_SQL),
    "monthly_growth": (reports.monthly_growth, reports_sql.MONTHLY_GROWTH_SQL),
    "branch_category_share": (reports.branch_category_share, reports_sql.BRANCH_CATEGORY_SHARE_SQL),
    "branch_leaderboard": (reports.branch_leaderboard, reports_sql.BRANCH_LEADERBOARD_SQL),
    "sales_velocity": (reports.sales_velocity, reports_sql.SALES_VELOCITY_SQL),
    "latest_stock_alerts": (reports.latest_stock_alerts, reports_sql.LATEST_STOCK_ALERTS_SQL),
    "weekly_category_trend": (reports.weekly_category_trend, reports_sql.WEEKLY_CATEGORY_TREND_SQL),
    "region_sales_report": (reports.region_sales_report, reports_sql.REGION_SALES_REPORT_SQL),
    "stock_out_trend": (reports.stock_out_trend, marts_sql.STOCK_OUT_TREND_SQL),
    "stock_transfer_list": (reports.stock_transfer_list, marts_sql.STOCK_TRANSFER_LIST_SQL),
    "stock_rebalancing_plan": (reports.stock_rebalancing_plan, marts_sql.STOCK_REBALANCING_PLAN_SQL),
    "comparable_branch_growth": (reports.comparable_branch_growth, reports_sql.COMPARABLE_BRANCH_GROWTH_SQL),
    "month_factor_review": (reports.month_factor_review, demand_sql.MONTH_FACTOR_REVIEW_SQL),
    "master_data_audit": (reports.master_data_audit, quality_sql.MASTER_DATA_AUDIT_SQL),
    "branch_feed_completeness": (reports.branch_feed_completeness, quality_sql.BRANCH_FEED_COMPLETENESS_SQL),
    "month_close_restatement": (reports.month_close_restatement, quality_sql.MONTH_CLOSE_RESTATEMENT_SQL),
    "month_end_stock": (reports.month_end_stock, marts_sql.MONTH_END_STOCK_SQL),
    "inventory_summary": (reports.inventory_summary, marts_sql.INVENTORY_SUMMARY_SQL),
    "product_velocity": (reports.product_velocity, marts_sql.PRODUCT_VELOCITY_SQL),
    "latest_stock": (reports.latest_stock, marts_sql.LATEST_STOCK_SQL),
    "stream_latest_stock": (streams.stream_latest_stock, marts_sql.LATEST_STOCK_SQL),
    "stream_daily_branch_totals": (streams.stream_daily_branch_totals, reports_sql.DAILY_BRANCH_TOTALS_SQL),
    "weekly_aggregates": (reports.weekly_aggregates, marts_sql.WEEKLY_AGGREGATES_SQL),
    "monthly_category_metrics": (reports.monthly_category_metrics, marts_sql.MONTHLY_CATEGORY_METRICS_SQL),
    "monthly_peak_day": (reports.monthly_peak_day, marts_sql.MONTHLY_PEAK_DAY_SQL),
    "monthly_aggregates": (reports.monthly_aggregates, marts_sql.MONTHLY_AGGREGATES_SQL),
    "risk_level_counts": (reports.risk_level_counts, marts_sql.RISK_LEVEL_COUNTS_SQL),
    "top_branches_weekly": (reports.top_branches_weekly, marts_sql.TOP_BRANCHES_WEEKLY_SQL),
    "category_ranking": (reports.category_ranking, marts_sql.CATEGORY_RANKING_SQL),
    "restock_priority": (reports.restock_priority, marts_sql.RESTOCK_PRIORITY_SQL),
    "filter_domains": (reports.filter_domains, insights_sql.FILTER_DOMAINS_SQL),
    "filter_sales": (reports.filter_sales, insights_sql.FILTER_SALES_SQL),
    "kpi_summary": (reports.kpi_summary, insights_sql.KPI_SUMMARY_SQL),
    "dashboard_kpi_cube": (reports.dashboard_kpi_cube, insights_sql.DASHBOARD_KPI_CUBE_SQL),
    "weekly_city_trend": (reports.weekly_city_trend, insights_sql.WEEKLY_CITY_TREND_SQL),
    "peak_week": (reports.peak_week, insights_sql.PEAK_WEEK_SQL),
    "category_revenue_share": (reports.category_revenue_share, insights_sql.CATEGORY_REVENUE_SHARE_SQL),
    "city_category_matrix": (reports.city_category_matrix, insights_sql.CITY_CATEGORY_MATRIX_SQL),
    "daily_units": (reports.daily_units, insights_sql.DAILY_UNITS_SQL),
    "baseline_forecast": (reports.baseline_forecast, insights_sql.BASELINE_FORECAST_SQL),
    "forecast_band": (reports.forecast_band, insights_sql.FORECAST_BAND_SQL),
    "baseline_accuracy": (reports.baseline_accuracy, insights_sql.BASELINE_ACCURACY_SQL),
    "expected_demand": (reports.expected_demand, demand_sql.EXPECTED_DEMAND_SQL),
    "calendar_features": (reports.calendar_features, features_sql.CALENDAR_FEATURES_SQL),
    "label_encode": (reports.label_encode, features_sql.LABEL_ENCODE_SQL),
    "lag_features": (reports.lag_features, features_sql.LAG_FEATURES_SQL),
    "rolling_features": (reports.rolling_features, features_sql.ROLLING_FEATURES_SQL),
    "feature_table": (reports.feature_table, features_sql.FEATURE_TABLE_SQL),
    "leak_free_features": (reports.leak_free_features, features_sql.LEAK_FREE_FEATURES_SQL),
    "train_test_split": (reports.train_test_split, features_sql.TRAIN_TEST_SPLIT_SQL),
    "chronological_split": (reports.chronological_split, features_sql.CHRONOLOGICAL_SPLIT_SQL),
}


def _check(spark, root, name):
    job, sql = CASES[name]
    cols, got = rows_of_spark(job(spark, root))
    names, want = rows_of_duck(duck(root), sql, cols)
    assert sorted(names) == sorted(cols)
    assert diff(got, want) == []


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf01, name):
    _check(spark, sf01, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("include_current", [True, False])
def test_features_of_many_blocks_match_sql(spark, sf01, include_current):
    from shelfwise.operators import features
    from shelfwise.sources.tables import Tables

    tables = Tables(spark, sf01)
    ft = features.feature_table(
        tables.sales(), include_current, codes=features.label_codes(tables.valid_copies()), block_lines=20
    )
    sql = features_sql.FEATURE_TABLE_SQL if include_current else features_sql.LEAK_FREE_FEATURES_SQL
    cols, got = rows_of_spark(features.drop_model_columns(ft))
    _, want = rows_of_duck(duck(sf01), sql, cols)
    assert diff(got, want) == []
