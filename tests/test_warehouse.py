"""The stored warehouse: reports from stored tables, names that follow a new load, loads that stop halfway."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import reports
from shelfwise.plans import warehouse
from shelfwise.sources import versions
from shelfwise.sources.tables import Tables
from small import raw_lines

T = dt.datetime(2024, 3, 2, 1, 0)


def line(i, day="2024-03-01", units=3, stock=40):
    return (i, f"B{i % 2}", "Alpha", "P1", "Toys", units, 10.0 * units, stock, day, T)


def write_feed(spark, folder, rows, mode="overwrite"):
    raw_lines(spark, rows).coalesce(1).write.mode(mode).parquet(f"{folder}/branch_sales.parquet")


def totals(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def test_names_answer_sql_and_follow_a_second_load(spark, scratch):
    write_feed(spark, scratch, [line(1), line(1), line(2, "2024-03-04", stock=9), line(3, "bad")])
    found = totals(warehouse.sql_warehouse(spark, scratch, f"{scratch}/w", "names_test"))
    assert found["branch_sales"] == ("table", 2, 6) and found["sales_summary"] == ("view", 2, 6)
    assert found["stock_alert_view"] == ("view", 1, None)
    assert {units for _, _, units in found.values()} == {6, None} and len(found) == 6
    alerts = spark.sql("SELECT branch_id, risk_level FROM names_test.stock_alert_view")
    assert [tuple(r) for r in alerts.collect()] == [("B0", "CRITICAL")]

    write_feed(spark, scratch, [line(4, "2024-04-01", units=5)], "append")
    again = totals(warehouse.sql_warehouse(spark, scratch, f"{scratch}/w", "names_test"))
    assert again["branch_sales"] == ("table", 3, 11) and again["sales_summary"] == ("view", 3, 11)
    assert [r.risk_level for r in spark.sql("SELECT * FROM names_test.stock_alert_view").collect()] == ["MEDIUM"]


def test_views_equal_the_reports(spark, sf01, scratch):
    counts = totals(warehouse.sql_warehouse(spark, sf01, scratch, "views_test"))
    assert len({units for _, _, units in counts.values() if units is not None}) == 1
    sales = Tables(spark, sf01).sales()
    for name, report in (("sales_summary", reports.sales_calendar), ("stock_alert_view", reports.latest_stock_alerts)):
        want, view = report(sales).drop("id"), spark.table(f"views_test.{name}")
        assert view.columns == want.columns
        assert view.exceptAll(want).isEmpty() and want.exceptAll(view).isEmpty()


def test_reports_hold_all_revenue_and_ignore_later_lines(spark, scratch):
    write_feed(spark, scratch, [line(i, f"2024-03-{i % 28 + 1:02d}", units=i % 5) for i in range(60)])
    first = totals(warehouse.nightly_reporting_run(spark, scratch, f"{scratch}/w"))
    revenue = sum(Decimal(10 * (i % 5)) for i in range(60))
    assert len(first) == 10
    assert {r for name, (_, r) in first.items() if name != "top_products"} == {revenue, None}

    write_feed(spark, scratch, [line(100)], "append")
    version = versions.current_version(spark, f"{scratch}/w")
    warehouse.write_reports(spark, version)
    assert totals(warehouse.report_totals(spark, version)) == first
    assert totals(warehouse.nightly_reporting_run(spark, scratch, f"{scratch}/w")) != first


def test_a_run_that_stops_halfway_leaves_the_version_before(spark, scratch, monkeypatch):
    write_feed(spark, scratch, [line(1)])
    warehouse.nightly_reporting_run(spark, scratch, f"{scratch}/w")
    before = versions.current_version(spark, f"{scratch}/w")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setitem(warehouse.REPORTS, "monthly_growth", (stop, "total_revenue"))
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.nightly_reporting_run(spark, scratch, f"{scratch}/w")
    monkeypatch.undo()
    assert versions.current_version(spark, f"{scratch}/w") == before
    assert totals(warehouse.report_totals(spark, before))["branch_leaderboard"] == (1, Decimal(30))


def test_an_empty_feed(spark, scratch):
    write_feed(spark, scratch, [])
    found = totals(warehouse.nightly_reporting_run(spark, scratch, f"{scratch}/w"))
    assert found.pop("risk_level_counts") == (3, None) and found.pop("low_stock_rows") == (0, None)
    assert set(found.values()) == {(0, Decimal(0))}
    assert {n for _, n, _ in totals(warehouse.sql_warehouse(spark, scratch, f"{scratch}/w", "empty_test")).values()} == {0}
