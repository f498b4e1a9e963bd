"""Plans for the days ahead: stock moved between branches, and the demand outlook."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators import demand, supply
from shelfwise.sources.tables import Tables
from small import LINE_SCHEMA

ITEMS = "product_id string, branch_id string, avg_daily_units double, current_stock long"


def _plan(spark, rows):
    found = supply.stock_rebalancing_plan(spark.createDataFrame(rows, ITEMS)).collect()
    assert len({(r.product_id, r.to_branch_id, r.from_branch_id) for r in found}) == len(found)
    return {(r.product_id, r.to_branch_id, r.from_branch_id): r.units for r in found}


def test_largest_needs_meet_largest_surpluses_and_the_rest_is_ordered(spark):
    # Each item wants 7 units: A lacks 7, B and C lack 5 (a tie), D is right, E can spare 9, F can spare 3.
    stock = {"A": 0, "B": 2, "C": 2, "D": 7, "E": 16, "F": 10}
    plan = _plan(spark, [("P", b, 1.0, s) for b, s in stock.items()])
    assert plan == {
        ("P", "A", "E"): 7, ("P", "B", "E"): 2, ("P", "B", "F"): 3, ("P", "C", None): 5
    }


def test_targets_round_up_and_products_do_not_mix(spark):
    rows = [("P", "A", 0.0, 0), ("P", "B", 1.01, -1), ("Q", "A", 1.0, 500), ("R", "A", 0.15, 1), ("R", "B", 0.1, 2)]
    assert _plan(spark, rows) == {("P", "A", None): 1, ("P", "B", None): 9, ("R", "A", "B"): 1}
    assert _plan(spark, []) == {}


def _days(spark, units, first=dt.date(2024, 1, 1), branch="B1"):
    rows = [
        (i, branch, "Alpha", "P1", "Toys", n, Decimal(n), 100, first + dt.timedelta(days=i)) for i, n in enumerate(units)
    ]
    return demand.category_days(spark.createDataFrame(rows, LINE_SCHEMA))


def test_outlook_repeats_a_weekly_pattern(spark):
    week = [1, 2, 3, 4, 5, 6, 0]
    found = demand.demand_outlook(_days(spark, week * 10)).orderBy("forecast_date").collect()
    assert [r.forecast_date for r in found] == [dt.date(2024, 3, 11) + dt.timedelta(days=i) for i in range(28)]
    assert all(math.isclose(r.forecast_units, n, abs_tol=1e-9) for r, n in zip(found, week * 4, strict=True))


def test_outlook_counts_silent_series_and_late_starters(spark):
    old = _days(spark, [5] * 7, branch="silent")
    new = _days(spark, [3] * 14, first=dt.date(2024, 6, 1), branch="new")
    found = demand.demand_outlook(old.union(new)).groupBy("branch_id").agg(F.sum("forecast_units"), F.count("*"))
    assert {tuple(r) for r in found.collect()} == {("silent", 0.0, 28), ("new", 84.0, 28)}
    assert demand.demand_outlook(old.limit(0)).collect() == []


def test_outlook_beats_repeating_the_last_28_days_and_ignores_later_sales(spark, sf01):
    days = demand.category_days(Tables(spark, sf01).sales()).cache()
    as_of = days.agg(F.max("sale_date")).first()[0] - dt.timedelta(days=28)
    found = demand.demand_outlook(days, as_of).collect()
    assert sorted(found) == sorted(demand.demand_outlook(days.where(F.col("sale_date") <= as_of)).collect())
    sold = {(r.branch_id, r.category, r.sale_date): r.units for r in days.collect()}
    ours = repeated = 0.0
    for branch, category, day, units in found:
        actual = sold.get((branch, category, day), 0)
        ours += (units - actual) ** 2
        repeated += (sold.get((branch, category, day - dt.timedelta(days=28)), 0) - actual) ** 2
    assert len(found) == 28 * len({(b, c) for b, c, d in sold if d <= as_of})
    assert ours < 0.8 * repeated
