"""Operators on small hand-made lines with answers worked out by hand."""

import datetime as dt
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators import features, insights, marts, reports
from shelfwise.sources import feed
from small import raw_lines, series_lines, small_lines


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_inventory_summary_ties_and_bounds(spark):
    inv = by(marts.inventory_summary(small_lines(spark)).collect(), "branch_id", "product_id")
    b1p1 = inv[("B1", "P1")]
    assert (b1p1["avg_daily_units"], b1p1["current_stock"], b1p1["stock_out_risk"]) == (7.0, 21, "MEDIUM")
    assert inv[("B1", "P2")]["stock_out_risk"] == "LOW"
    assert inv[("B2", "P1")]["stock_out_risk"] == "LOW"
    assert inv[("B2", "P2")]["stock_out_risk"] == "HIGH"
    counts = {r["stock_out_risk"]: r["items"] for r in marts.risk_level_counts(marts.inventory_summary(small_lines(spark))).collect()}
    assert counts == {"HIGH": 1, "MEDIUM": 1, "LOW": 2}


def test_latest_stock_alerts(spark):
    rows = {r["id"]: r["risk_level"] for r in reports.latest_stock_alerts(small_lines(spark)).collect()}
    assert rows == {4: "MEDIUM", 5: "HIGH", 7: "HIGH"}


def test_weekly_branch_revenue_week_zero(spark):
    rows = reports.weekly_branch_revenue(small_lines(spark)).where("branch_id = 'B1'").collect()
    assert {(r["year"], r["week_number"]): r["total_revenue"] for r in rows} == {
        ("2024", "52"): Decimal("100.00"),
        ("2024", "53"): Decimal("100.00"),
        ("2025", "00"): Decimal("70.00"),
    }


def test_weekly_aggregates_calendar_year_with_iso_week(spark):
    rows = marts.weekly_aggregates(small_lines(spark)).where("branch_id = 'B1' AND category = 'Toys'").collect()
    got = {(r["year"], r["week_number"]): (r["total_revenue"], r["week_start"]) for r in rows}
    assert got == {
        (2024, 52): (Decimal("100.00"), dt.date(2024, 12, 23)),
        (2024, 1): (Decimal("40.00"), dt.date(2024, 12, 30)),
        (2025, 1): (Decimal("70.00"), dt.date(2024, 12, 30)),
    }


def test_monthly_growth_zero_base(spark):
    rows = by(reports.monthly_growth(small_lines(spark)).where("month = '01'").collect(), "branch_id")
    assert rows[("B1",)]["pct_change_vs_prev_month"] == -65.0
    assert rows[("B2",)]["pct_change_vs_prev_month"] is None


def test_branch_category_share(spark):
    rows = by(reports.branch_category_share(small_lines(spark)).where("branch_id = 'B1'").collect(), "category")
    assert rows[("Toys",)]["revenue_pct_of_branch"] == 77.78
    assert rows[("Food",)]["revenue_pct_of_branch"] == 22.22


def test_shared_and_ordinal_ranks(spark):
    lines = small_lines(spark)
    shared = [r["revenue_rank"] for r in reports.branch_leaderboard(lines).collect()]
    assert shared == [1, 1]
    ordinal = [(r["rank"], r["branch_id"]) for r in marts.top_branches_weekly(marts.weekly_aggregates(lines)).collect()]
    assert ordinal == [(1, "B1"), (2, "B2")]


def test_sales_velocity_partial_frames(spark):
    rows = reports.sales_velocity(small_lines(spark)).where("branch_id = 'B1'").orderBy("sale_date").collect()
    assert [r["rolling_7day_avg_units"] for r in rows] == [10.0, 10.0, 9.0]


def test_monthly_peak_day_tie(spark):
    rows = by(marts.monthly_peak_day(small_lines(spark)).collect(), "branch_id", "month")
    assert (rows[("B1", 12)]["peak_day"], rows[("B1", 12)]["peak_revenue"]) == (dt.date(2024, 12, 29), Decimal("100.00"))
    monthly = marts.monthly_aggregates(small_lines(spark)).where("branch_id = 'B1' AND month = 12").collect()
    assert {r["category"]: r["peak_revenue"] for r in monthly} == {"Toys": Decimal("100.00"), "Food": Decimal("100.00")}


def test_low_stock_rows(spark):
    rows = [(r["id"], r["risk_level"], r["days_of_stock_left"]) for r in reports.low_stock_rows(small_lines(spark)).collect()]
    assert rows == [(6, "CRITICAL", None), (7, "HIGH", 1.1), (5, "HIGH", 10.5)]


def test_feature_rows_of_one_series(spark):
    ft = features.feature_table(series_lines(spark, list(range(1, 17)))).orderBy("sale_date").collect()
    assert len(ft) == 2
    first = ft[0]
    assert (first["lag_7_units"], first["lag_14_units"]) == (8, 1)
    assert (first["rolling_7_mean"], first["rolling_14_mean"]) == (12.0, 8.5)
    assert round(first["rolling_7_std"], 4) == 2.1602
    lf = features.feature_table(series_lines(spark, list(range(1, 17))), include_current=False).orderBy("sale_date").first()
    assert (lf["rolling_7_mean"], lf["rolling_14_mean"]) == (11.0, 7.5)


def test_empty_filter_kpis(spark):
    lines = small_lines(spark)
    empty = insights.filter_sales(lines, "2030-01-01", "2030-12-31")
    row = insights.kpi_summary(empty, marts.inventory_summary(lines)).first()
    assert (row["total_revenue"], row["total_units"], row["avg_stock"], row["high_risk_items"]) == (
        Decimal("0.00"), 0, None, 1)
    assert insights.filter_sales(lines, "2025-01-02", "2024-01-01").count() == 0
    assert insights.filter_sales(lines, None, None, "Alpha", "Food").count() == 1
    assert insights.filter_sales(lines, None, None, "alpha").count() == 0


def test_rejects_and_copies(spark):
    ts = dt.datetime(2024, 3, 16, 1, 0)
    rows = [
        (1, "B1", None, "P1", "Toys", 1, 1.0, 5, "2024-03-15", ts),
        (2, "B1", "Alpha", "P1", "Toys", 1, 1.0, 5, "2024-02-30", ts),
        (3, "B1", "Alpha", "P1", "Toys", 1, 1.0, 5, " 2024-03-15", None),
        (4, "B1", "Alpha", "P1", "Toys", 2, 2.5, 5, "2024-03-15", ts),
        (4, "B1", "Alpha", "P1", "Toys", 2, 2.5, 5, "2024-03-15", ts),
        (5, None, None, None, None, None, None, None, None, None),
    ]
    raw = raw_lines(spark, rows)
    rejects = {r["id"]: r["reason"] for r in feed.rejected_lines(raw).collect()}
    assert rejects == {1: "missing city", 2: "bad sale_date", 3: "bad sale_date", 5: "missing branch_id"}
    valid = feed.valid_lines(raw).collect()
    assert [(r["id"], r["revenue"]) for r in valid] == [(4, Decimal("2.50"))]


def test_dashboard_cube_fills_empty_pairs(spark):
    cube = insights.dashboard_kpi_cube(small_lines(spark)).collect()
    assert len(cube) == 3 * 3
    cells = by(cube, "city", "category")
    assert cells[("Beta", "Toys")]["matched_lines"] == 1
    assert cells[(None, None)]["matched_lines"] == 7
    assert cells[("Alpha", None)]["total_revenue"] == Decimal("270.00")
    matrix = insights.city_category_matrix(small_lines(spark).where(F.col("id") != 6)).collect()
    assert len(matrix) == 4
    assert by(matrix, "city", "category")[("Beta", "Toys")]["revenue"] == Decimal("0.00")


def test_baseline_forecast_and_accuracy(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, d), u) for d, u in zip(range(1, 5), [1, 2, 4, 7])], "sale_date date, actual_units long"
    )
    base = [r["forecast_units"] for r in insights.baseline_forecast(daily).orderBy("sale_date").collect()]
    assert base == [1, 2, 2, 4]
    band = insights.forecast_band(daily).orderBy("sale_date").first()
    assert (band["ci_lower"], band["ci_upper"]) == (1.0, 1.0)
    acc = insights.baseline_accuracy(insights.baseline_forecast(daily)).first()
    assert acc["days"] == 4 and abs(acc["r2"] - (1 - 13 / 21)) < 1e-12


def test_city_category_pivot_and_strict_conform(spark):
    import pytest

    wide = insights.city_category_pivot(small_lines(spark).where(F.col("id") != 6)).collect()
    assert [r["city"] for r in wide] == ["Alpha", "Beta"]
    assert list(wide[0].asDict()) == ["city", "Food", "Toys"]
    assert wide[1]["Toys"] == Decimal("0.00") and wide[1]["Food"] == Decimal("270.00")

    ts = dt.datetime(2024, 3, 16, 1, 0)
    raw = raw_lines(spark, [(1, "B1", "Alpha", "P1", "Toys", 1, 1.0, 5, "2024-3-15", ts)])
    assert feed.conform_lines(raw).first()["reject_reason"] == "bad sale_date"
    with pytest.raises(Exception):
        feed.conform_lines(raw, strict=True).collect()


def test_series_features_across_blocks(spark):
    rows = []
    import random

    rnd = random.Random(5)
    i = 0
    for b in ("B1", "B2"):
        for p_ in ("P1", "P2", "P3"):
            day = dt.date(2024, 1, 1)
            for _ in range(rnd.randint(1, 40)):
                day += dt.timedelta(days=rnd.choice([0, 0, 1, 2, 5]))
                i += 1
                rows.append(((i * 37) % 211 * 1000 + i, b, "C", p_, "Toys", rnd.randint(0, 30), Decimal("1.00"), 5, day))
    lines = spark.createDataFrame(rows, "id long, branch_id string, city string, product_id string, category string, "
                                  "units_sold long, revenue decimal(18,2), stock_remaining long, sale_date date")

    series = {}
    for r in sorted(rows, key=lambda r: (r[8], r[0])):
        series.setdefault((r[1], r[3]), []).append((r[0], r[5]))

    def mean(units):
        return round(statistics.mean(units), 9) if units else None

    def deviation(units, alone):
        return round(statistics.stdev(units), 9) if len(units) > 1 else alone

    def rounded(df):
        return {r[0]: tuple(round(v, 9) if isinstance(v, float) else v for v in r[1:]) for r in df.collect()}

    lags, current, earlier = {}, {}, {}
    for members in series.values():
        units = [u for _, u in members]
        for i, (line, _) in enumerate(members):
            lags[line] = (units[i - 7] if i >= 7 else None, units[i - 14] if i >= 14 else None)
            last7, last14 = units[max(0, i - 6) : i + 1], units[max(0, i - 13) : i + 1]
            current[line] = (mean(last7), mean(last14), deviation(last7, 0.0))
            last7, last14 = units[max(0, i - 7) : i], units[max(0, i - 14) : i]
            earlier[line] = (mean(last7), mean(last14), deviation(last7, None))
    full = {line for line, (_, lag14) in lags.items() if lag14 is not None}
    for block_lines in (14, 17, 100_000):
        assert rounded(features.lag_features(lines, block_lines)) == lags
        for inc, want in ((True, current), (False, earlier)):
            assert rounded(features.rolling_features(lines, inc, block_lines)) == want
            table = features.feature_table(lines, inc, block_lines=block_lines)
            columns = ["id", "lag_7_units", "lag_14_units", "rolling_7_mean", "rolling_14_mean", "rolling_7_std"]
            assert rounded(table.select(columns)) == {line: lags[line] + want[line] for line in full}


def test_empty_input_shapes(spark):
    empty = small_lines(spark).where("id < 0")
    cube = insights.dashboard_kpi_cube(empty).collect()
    assert len(cube) == 1 and cube[0]["matched_lines"] == 0 and cube[0]["avg_stock"] is None
    dom = insights.filter_domains(empty).first()
    assert (dom["cities"], dom["categories"], dom["first_date"]) == ([], [], None)
    assert reports.ingest_totals(empty).first()["total_revenue"] == Decimal("0.00")
    assert insights.city_category_matrix(empty).count() == 0
    assert [r["items"] for r in marts.risk_level_counts(marts.inventory_summary(empty)).collect()] == [0, 0, 0]
