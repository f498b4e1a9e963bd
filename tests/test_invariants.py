"""Laws that hold on the real tables: totals reconcile, shares add up, reruns and repartitioning change nothing."""

from pyspark.sql import functions as F

from shelfwise.functions.columns import utc_instant
from shelfwise.operators import insights, marts, reports
from shelfwise.plans import loading, refresh
from shelfwise.sources import feed
from shelfwise.sources.tables import Tables


def test_marts_reconcile_with_lines(spark, sf01, scratch):
    summary = {r["mart"]: r for r in loading.refresh_marts(spark, sf01, warehouse=scratch).collect()}
    totals = reports.ingest_totals(Tables(spark, sf01).sales()).first()
    assert set(summary) == set(refresh.MART_NAMES)
    for row in summary.values():
        assert row["total_units"] == totals["total_units"]
        assert row["total_revenue"] == totals["total_revenue"]
    stored = spark.read.parquet(f"{scratch}/inventory_summary")
    assert {"mart_row_id", "computed_at"} <= set(stored.columns)
    assert stored.select("mart_row_id").distinct().count() == stored.count()


def test_shares_sum_to_100(spark, sf01):
    sales = Tables(spark, sf01).sales()
    per_branch = reports.branch_category_share(sales).groupBy("branch_id").agg(
        F.sum("revenue_pct_of_branch").alias("s"), F.count("*").alias("n")
    )
    for r in per_branch.collect():
        assert abs(r["s"] - 100) <= 0.01 * r["n"]
    share = insights.category_revenue_share(sales).agg(F.sum("share_pct"), F.count("*")).first()
    assert abs(share[0] - 100) <= 0.05 * share[1]


def test_repartitioning_changes_nothing(spark, sf01):
    sales = Tables(spark, sf01).sales()
    for op in (reports.branch_leaderboard, marts.inventory_summary, reports.sales_velocity):
        assert sorted(op(sales).collect()) == sorted(op(sales.repartition(13, "id")).collect())


def test_reload_is_idempotent_and_ids_partition(spark, sf01, scratch):
    first = sorted(loading.daily_sales_load(spark, sf01, warehouse=scratch).collect())
    second = sorted(loading.daily_sales_load(spark, sf01, warehouse=scratch).collect())
    assert first == second
    raw = Tables(spark, sf01).raw_sales()
    valid_ids = {r[0] for r in feed.valid_lines(raw).select("id").collect()}
    reject_ids = {r[0] for r in feed.rejected_lines(raw).select("id").collect()}
    all_ids = {r[0] for r in raw.select("id").distinct().collect()}
    assert not (valid_ids & reject_ids) and valid_ids | reject_ids == all_ids


def test_incremental_refresh_equals_full_rebuild(spark, sf01, scratch):
    raw = Tables(spark, sf01).raw_sales()
    t0, t1 = "2024-06-01 00:00:00", "2024-09-01 00:00:00"
    inc, full = f"{scratch}/inc", f"{scratch}/full"
    before = raw.where(F.col("created_at") < utc_instant(t0))
    loading.load_fact_table(before, f"{inc}/fact_sales", f"{inc}/quarantine", load_time=t0)
    refresh.refresh_marts_from_fact(spark, f"{inc}/fact_sales", inc)
    window = loading.load_window(raw, t0, t1)
    merged = loading.merge_batch(spark, window, f"{inc}/fact_sales", f"{inc}/quarantine")
    refresh.refresh_after_merge(spark, f"{inc}/fact_sales", inc, merged["lines"])
    again = loading.merge_batch(spark, window, f"{inc}/fact_sales", f"{inc}/quarantine")
    assert again["inserted"] == 0

    upto = raw.where(F.col("created_at") < utc_instant(t1))
    refresh.refresh_all(feed.valid_lines(upto), full)
    for name in refresh.MART_NAMES:
        a = spark.read.parquet(f"{inc}/{name}").drop("mart_row_id", "computed_at")
        b = spark.read.parquet(f"{full}/{name}").drop("mart_row_id", "computed_at").select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
