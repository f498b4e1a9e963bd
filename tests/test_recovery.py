"""Jobs that keep state: empty input, retries after a stop, tables in several files, changed data."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import diff, duck, rows_of_duck, rows_of_spark
from shelfwise.functions.columns import utc_instant
from shelfwise.operators import marts
from shelfwise.plans import export, incremental, loading, refresh, streams
from shelfwise.sources import feed, loading_sql
from shelfwise.sources.tables import Tables
from shelfwise.streaming import ingest
from small import raw_lines, small_lines

T = dt.datetime(2024, 3, 2, 1, 0)


def line(i, day="2024-03-01", branch="B1"):
    return (i, branch, "Alpha", "P1", "Toys", 3, 30.0, 40, day, T)


def test_date_with_trailing_newline_is_rejected(spark):
    rejects = feed.rejected_lines(raw_lines(spark, [line(1), line(2, "2024-03-15\n")])).collect()
    assert [r["id"] for r in rejects] == [2]


def test_streaming_takes_a_table_of_part_files_and_batches_of_one_kind(spark, scratch):
    for rows in ([line(1), line(2)], [line(3, "bad")], [line(3, "bad"), line(4), line(1)]):
        raw_lines(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/branch_sales.parquet")
    found = streams.stream_sales_ingest(spark, scratch)
    assert sorted(r["id"] for r in found.collect()) == [1, 2, 4]
    layout = ingest.run_ingest(spark, f"{scratch}/branch_sales.parquet", f"{scratch}/out", max_files_per_trigger=1)
    assert sorted(r["id"] for r in ingest.fact_table(spark, layout).collect()) == [1, 2, 4]
    assert [r["id"] for r in ingest.quarantine_table(spark, layout).collect()] == [3]


def test_marts_of_an_empty_feed_have_no_rows(spark, scratch):
    refresh.refresh_all(feed.valid_lines(raw_lines(spark, [])), scratch)
    assert {r["row_count"] for r in refresh.mart_summary(spark, scratch).collect()} == {0}


def test_refresh_after_a_stop_between_merge_and_refresh(spark, sf01, scratch):
    raw = Tables(spark, sf01).raw_sales()
    t0, t1 = "2024-06-01 00:00:00", "2024-09-01 00:00:00"
    fact, quarantine = f"{scratch}/fact_sales", f"{scratch}/quarantine"
    loading.load_fact_table(raw.where(F.col("created_at") < utc_instant(t0)), fact, quarantine, load_time=t0)
    refresh.refresh_marts_from_fact(spark, fact, scratch)
    window = loading.load_window(raw, t0, t1)
    loading.merge_batch(spark, window, fact, quarantine)
    retried = loading.merge_batch(spark, window, fact, quarantine)
    assert retried["inserted"] == 0
    found = sorted(refresh.refresh_after_merge(spark, fact, scratch, retried["lines"]).collect())
    refresh.refresh_marts_from_fact(spark, fact, f"{scratch}/full")
    assert found == sorted(refresh.mart_summary(spark, f"{scratch}/full").collect())
    for name in refresh.MART_NAMES:
        stored = spark.read.parquet(f"{scratch}/{name}")
        assert stored.select("mart_row_id").distinct().count() == stored.count()


def test_refresh_reads_no_lines_of_other_months(spark, scratch):
    """A late line updates all marts although the fact table's other months are out of reach."""
    days = ("2024-01-30", "2024-03-15", "2024-06-03")
    first, late = [line(i, day) for i, day in enumerate(days)], [line(9, "2024-06-04"), line(10, "2024-06-03")]
    fact, quarantine = f"{scratch}/fact_sales", f"{scratch}/quarantine"
    loading.load_fact_table(raw_lines(spark, first), fact, quarantine, load_time=T)
    refresh.refresh_marts_from_fact(spark, fact, scratch)
    merged = loading.merge_batch(spark, raw_lines(spark, late), fact, quarantine)
    refresh.refresh_all(feed.valid_lines(raw_lines(spark, first + late)), f"{scratch}/full")
    for month in ("2024-01", "2024-03"):
        os.rename(f"{fact}/sale_month={month}", f"{scratch}/hidden-{month}")
    spark.catalog.refreshByPath(fact)
    for _ in range(2):
        refresh.refresh_after_merge(spark, fact, scratch, merged["lines"])
        for name in refresh.MART_NAMES:
            found, want = (spark.read.parquet(f"{d}/{name}").drop("computed_at") for d in (scratch, f"{scratch}/full"))
            assert sorted(found.collect()) == sorted(want.select(found.columns).collect()), name


def test_merged_window_matches_its_statement(spark, sf01):
    columns, found = rows_of_spark(incremental.merge_sales_batch(spark, sf01))
    _, want = rows_of_duck(duck(sf01), loading_sql.MERGE_SALES_BATCH_SQL, columns)
    assert diff(found, want) == []


def test_chart_export_replaces_its_earlier_output(spark, sf01):
    first, second = (sorted(export.chart_data_export(spark, sf01).collect()) for _ in range(2))
    assert first == second and all(r["rows"] > 0 for r in first)


def _two_lines_a_day(spark):
    line = ("B1", "Alpha", "P1", "Toys", 3, 10.5)
    days = ["2024-01-30", "2024-01-30", "2024-01-31", "2024-02-01"]
    return raw_lines(spark, [(i, *line, 40 - i, day, None) for i, day in enumerate(days)])


def test_a_rebuild_moves_each_line_once(spark):
    days = marts.item_days(feed.valid_lines(_two_lines_a_day(spark), refresh.ITEM_CLUSTER))
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _moves(df):
    return _plan(df).count("Exchange ")


def test_a_load_deals_out_lines_once_and_by_month(spark):
    lines = feed.valid_lines_with_audit(_two_lines_a_day(spark), utc_instant(T))
    assert _moves(lines) == 1 and "Exchange rangepartitioning(sale_month" in _plan(lines)


def test_item_months_are_added_up_before_they_move(spark):
    lines = feed.valid_lines(_two_lines_a_day(spark), refresh.ITEM_CLUSTER)
    months = marts.item_months(small_lines(spark))
    assert _moves(months) == 1
    assert sorted(months.collect()) == sorted(marts.item_months_of_days(marts.item_days(small_lines(spark))).collect())
    found = {r.sale_month: (r.units, r.days, r.last_stock) for r in marts.item_months(lines).collect()}
    assert found == {"2024-01": (9, 2, 38), "2024-02": (3, 1, 37)}


def test_the_latest_stock_moves_once_per_item(spark):
    stock = marts.latest_stock(small_lines(spark))
    assert _moves(stock) == 1 and "SortAggregate" not in _plan(stock)
    found = {(r.branch_id, r.product_id): (r.last_id, r.stock_remaining) for r in stock.collect()}
    assert found == {("B1", "P1"): (5, 21), ("B1", "P2"): (3, 42), ("B2", "P1"): (6, 9), ("B2", "P2"): (7, 10)}


def test_stored_marts_equal_those_of_the_lines(spark, scratch):
    lines = feed.valid_lines(_two_lines_a_day(spark))
    refresh.refresh_all(lines, scratch)
    expected = {
        "inventory_summary": marts.inventory_summary(lines),
        "weekly_aggregates": marts.weekly_aggregates(lines),
        "monthly_aggregates": marts.monthly_aggregates(lines),
    }
    for name, mart in expected.items():
        stored = spark.read.parquet(f"{scratch}/{name}").select(*mart.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, mart.collect())), name
