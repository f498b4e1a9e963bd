"""Plan shape: no Python in the relational plans, pruned scans, pushed filters, partitioned windows."""

from shelfwise.operators import insights
from shelfwise.plans import loading, reports
from shelfwise.sources.schemas import FACT_SALES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_relational_plans(spark, sf01):
    for job in (reports.branch_leaderboard, reports.inventory_summary, reports.feature_table,
                reports.dashboard_kpi_cube, reports.sales_velocity, reports.expected_demand):
        text = plan(job(spark, sf01))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_scan_reads_only_needed_columns(spark, sf01):
    text = plan(reports.branch_leaderboard(spark, sf01))
    assert "created_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_fact_table_filters_reach_the_scan(spark, sf01, scratch):
    loading.daily_sales_load(spark, sf01, warehouse=scratch)
    fact = spark.read.schema(FACT_SALES).parquet(f"{scratch}/fact_sales")
    text = plan(insights.filter_sales(fact, "2024-03-01", "2024-03-31", "Halton"))
    assert "PushedFilters" in text and "sale_date" in text.split("PushedFilters:")[1].split("]")[0]
    assert "PartitionFilters" in text and "sale_month" in text.split("PartitionFilters:")[1].split("]")[0]


def test_series_windows_are_partitioned(spark, sf01):
    text = plan(reports.lag_features(spark, sf01))
    assert "Window [" in text
    assert "hashpartitioning(branch_id" in text and "SinglePartition" not in text


def test_snapshot_aggregates_are_hash_based(spark, sf01):
    for job in (reports.inventory_summary, reports.latest_stock, reports.branch_leaderboard):
        assert "SortAggregate" not in plan(job(spark, sf01)), job.__name__
