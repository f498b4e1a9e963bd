"""The forecast of each item's next sale, and planner requests against what was sold."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators import features
from shelfwise.plans import forecasting
from shelfwise.sources.tables import Tables
from small import LINE_SCHEMA, raw_lines

SMALL_FOREST = {"numTrees": 5, "maxDepth": 4}


def test_features_equal_those_of_an_appended_line(spark, sf01):
    sales = Tables(spark, sf01).sales().where("product_id < 'SKU3'").cache()
    found = {(r.branch_id, r.product_id): r for r in features.next_line_features(sales).collect()}
    day = sales.agg(F.max("sale_date")).first()[0] + dt.timedelta(days=1)
    keys = sales.select("branch_id", "product_id").distinct().collect()
    added = [(10**12 + i, b, "-", p, "-", 0, Decimal(0), 0, day) for i, (b, p) in enumerate(keys)]
    longer = sales.unionByName(spark.createDataFrame(added, LINE_SCHEMA))
    want = features.feature_table(longer, include_current=False).where(F.col("id") >= 10**12).collect()
    assert len(found) == len(want) > 10
    for r in want:
        got = found[r.branch_id, r.product_id]
        for name in features.FEATURES:
            if not name.endswith("_encoded"):
                assert math.isclose(got[name], r[name], rel_tol=1e-9, abs_tol=1e-9), name


def _feed(spark, folder, lines_per_item):
    start, now = dt.date(2024, 1, 1), dt.datetime(2024, 6, 1)
    rows = []
    for item, n in enumerate(lines_per_item):
        for i in range(n):
            day = (start + dt.timedelta(days=i)).isoformat()
            rows.append((len(rows), f"B{item}", "Alpha", "P1", "Toys", 4, 40.0, [1000, 0][item % 2], day, now))
    raw_lines(spark, rows).write.parquet(f"{folder}/branch_sales.parquet")


def test_items_whose_stock_is_too_low_are_flagged(spark, scratch):
    _feed(spark, scratch, [40, 39, 13])
    found = {r.branch_id: r for r in forecasting.stock_out_forecast(spark, scratch, SMALL_FOREST).collect()}
    assert set(found) == {"B0", "B1"}
    assert {(r.category, r.forecast_date) for r in found.values()} == {("Toys", dt.date(2024, 2, 10))}
    assert all(abs(r.predicted_forest - 4) < 1e-6 and r.lag_14_units == 4 for r in found.values())
    assert (found["B0"].stock_out_expected, found["B1"].stock_out_expected) == (False, True)


def test_without_training_rows_forecasts_are_null(spark, scratch):
    _feed(spark, scratch, [14])
    (row,) = forecasting.stock_out_forecast(spark, scratch).collect()
    assert row.predicted_linear is None and row.predicted_forest is None and row.stock_out_expected is None


def test_requests_are_compared_with_the_mean_units_of_their_day(spark, sf01):
    run = forecasting.ForecastRun(spark, sf01, forest_params=SMALL_FOREST)
    found = forecasting.scenario_outcomes(spark, sf01, run=run).collect()
    asked = {r.scenario_id: r for r in Tables(spark, sf01).forecast_scenarios().collect()}
    assert len(found) == len(asked)
    sold = {}
    for r in Tables(spark, sf01).sales().collect():
        sold.setdefault((r.branch_id, r.category, r.sale_date), []).append(r.units_sold)
    for r in found:
        s = asked[r.scenario_id]
        units = sold.get((s.branch_id, s.category, s.scenario_date), [])
        assert r.actual_lines == len(units)
        mean = sum(units) / len(units) if units else None
        assert r.actual_units == mean or math.isclose(r.actual_units, mean)
        missing = mean is None or r.predicted_forest is None
        assert r.error_forest is None if missing else math.isclose(r.error_forest, r.predicted_forest - mean)
