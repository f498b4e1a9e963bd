"""Jobs around the models and the approximate statistics, against exact counts."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from shelfwise.operators import insights, marts
from shelfwise.plans import export, forecasting, reports
from shelfwise.sources.tables import Tables

SMALL_FOREST = {"numTrees": 5, "maxDepth": 4}


@pytest.fixture(scope="module")
def tiny(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def run(spark, tiny):
    return forecasting.ForecastRun(spark, tiny, forest_params=SMALL_FOREST)


@pytest.fixture(scope="module")
def leak_free_days(spark, tiny):
    return sorted(r.sale_date for r in reports.leak_free_features(spark, tiny).select("sale_date").collect())


def metrics(pairs):
    """R squared and RMSE of (actual, predicted) pairs."""
    mean = sum(a for a, _ in pairs) / len(pairs)
    errors = sum((a - p) ** 2 for a, p in pairs)
    return 1 - errors / sum((a - mean) ** 2 for a, _ in pairs), math.sqrt(errors / len(pairs))


def test_plotted_predictions_have_each_models_axis(spark, tiny, run):
    rows = forecasting.actual_vs_predicted(spark, tiny, run).collect()
    tested = {r.id: r.units_sold for r in run.test.collect()}
    assert len(rows) == 2 * len(tested) and all(r.actual_units == tested[r.id] for r in rows)
    for model in {r.model for r in rows}:
        own = [r for r in rows if r.model == model]
        top = max(max(r.actual_units, r.predicted_units) for r in own)
        assert {r.axis_max for r in own} == {top} and {r.id for r in own} == set(tested)


def test_training_run_reports_the_errors_of_its_predictions(spark, tiny, run, scratch):
    found = {r.model: r for r in forecasting.forecast_training_run(spark, tiny, scratch, run).collect()}
    pairs = defaultdict(list)
    for r in spark.read.parquet(f"{scratch}/test_predictions").collect():
        pairs[r.model].append((r.actual_units, r.predicted_units))
    for model, r in found.items():
        r2, rmse = metrics(pairs[model])
        assert r.test_rows == len(pairs[model]) and math.isclose(r.accuracy_pct, 100 * r.r2)
        assert math.isclose(r.r2, r2, rel_tol=1e-9, abs_tol=1e-9) and math.isclose(r.rmse, rmse, rel_tol=1e-9)
    best = max(found.values(), key=lambda r: r.r2)
    assert [r.model for r in found.values() if r.is_best] == [best.model]


def test_evaluation_trains_on_earlier_rows_only(spark, tiny, leak_free_days):
    found = forecasting.chronological_forecast_eval(spark, tiny).collect()
    n = len(leak_free_days)
    earlier = min(k for d in set(leak_free_days) if (k := sum(x < d for x in leak_free_days)) >= 0.8 * n)
    assert len(found) == 2
    assert {(r.train_rows, r.test_rows) for r in found} == {(earlier, n - earlier)}


def test_backtest_scores_each_month_after_all_earlier_rows(spark, tiny, leak_free_days):
    least = int(len(leak_free_days) * 0.9)
    found = forecasting.walk_forward_backtest(spark, tiny, min_train_rows=least).collect()
    want = set()
    for month in {d.replace(day=1) for d in leak_free_days}:
        train = sum(d < month for d in leak_free_days)
        if train >= least:
            want.add((month, train, sum(d.replace(day=1) == month for d in leak_free_days)))
    assert want and {(r.month_start, r.train_rows, r.test_rows) for r in found} == want and len(found) == 2 * len(want)


def test_snapshot_has_the_tiles_and_charts_of_the_matching_lines(spark, sf01, scratch):
    start, end = dt.date(2024, 3, 1), dt.date(2024, 5, 31)
    sales = Tables(spark, sf01).sales().cache()
    city = sales.groupBy("city").count().orderBy("count", "city").first().city
    tiles = export.dashboard_snapshot(spark, sf01, start, end, city=city, out_dir=scratch).collect()
    matching = insights.filter_sales(sales, start, end, city)
    lines = matching.collect()
    assert lines and tiles == insights.dashboard_tiles(matching, marts.inventory_summary(sales)).collect()
    shares = spark.read.parquet(f"{scratch}/category_revenue_share").collect()
    assert sum(r.revenue for r in shares) == sum(r.revenue for r in lines)
    daily = spark.read.parquet(f"{scratch}/daily_forecast").collect()
    assert len(daily) == len({r.sale_date for r in lines})


def test_approximate_reach_is_near_the_exact_one(spark, sf01):
    branches, days = defaultdict(set), defaultdict(set)
    for r in Tables(spark, sf01).sales().collect():
        branches[r.product_id].add(r.branch_id)
        days[r.product_id].add(r.sale_date)
    found = reports.approx_branch_reach(spark, sf01).collect()
    assert {r.product_id for r in found} == set(branches)
    for r in found:
        for value, exact in zip((r.approx_branches, r.approx_days), (branches[r.product_id], days[r.product_id])):
            assert abs(value - len(exact)) <= max(1, 0.05 * len(exact))


def test_approximate_quantiles_have_about_their_rank(spark, sf01):
    units = defaultdict(list)
    for r in Tables(spark, sf01).sales().collect():
        units[r.branch_id, r.category].append(r.units_sold)
    found = reports.approx_units_quantiles(spark, sf01).collect()
    assert {(r.branch_id, r.category) for r in found} == set(units)
    for r in found:
        own = units[r.branch_id, r.category]
        for share, value in zip((0.5, 0.9, 0.99), tuple(r)[-3:]):
            below, upto = sum(u < value for u in own), sum(u <= value for u in own)
            assert below - 0.02 * len(own) - 1 <= share * len(own) <= upto + 0.02 * len(own) + 1
