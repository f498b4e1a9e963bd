"""The management reports and views over validated sale lines.

* ``sales_calendar`` - every line with text week, month and year.
* ``weekly_branch_revenue`` - report 1, per Monday-based week and branch.
* ``top_products`` - report 2, best sellers by units.
* ``low_stock_rows`` - report 3, the lowest stock snapshots.
* ``monthly_growth`` - report 4, month-over-month revenue change.
* ``branch_category_share`` - report 5, category share of branch revenue.
* ``branch_leaderboard`` - report 6, all-time branch ranking.
* ``sales_velocity`` - report 7, daily totals with trailing 7-row means.
* ``latest_stock_alerts`` - the alert view on the latest sale date.
* ``ingest_totals``, ``branch_load_summary``, ``category_load_summary`` -
  load summaries.

Means are rounded from exact integer sums (units, cents), so results do not
depend on summation order or partitioning.  Windows run after aggregation,
on one row per branch-day or branch-month, partitioned by branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    cents,
    monday_week_text,
    ratio_half_up,
    stock_tier,
    week_start,
)
from shelfwise.operators.aggregates import (
    cents_sum,
    line_count,
    money_sum,
    money_sum_or_zero,
    units_sum_or_zero,
)


def _cents_to_money_half_up(num_cents, den):
    """Mean of cents over ``den`` lines, rounded to whole cents, in currency units."""
    return ratio_half_up(num_cents, den, 0) / 100


def sales_calendar(sales: DataFrame) -> DataFrame:
    """Every line with ``week_number`` (Monday-based, '00'-'53'), ``month_number`` and ``year`` as text."""
    return sales.select(
        "id",
        "branch_id",
        "city",
        "product_id",
        "category",
        "units_sold",
        "revenue",
        "stock_remaining",
        "sale_date",
        monday_week_text(F.col("sale_date")).alias("week_number"),
        F.date_format("sale_date", "MM").alias("month_number"),
        F.date_format("sale_date", "yyyy").alias("year"),
    )


def weekly_branch_revenue(sales: DataFrame) -> DataFrame:
    """Lines, units and revenue per (year, Monday-based week, branch, city).

    ``avg_daily_revenue`` is the mean revenue per line, rounded to cents with
    ties away from zero.  A week spanning New Year yields a row in each year.
    """
    keyed = sales.select(
        F.date_format("sale_date", "yyyy").alias("year"),
        monday_week_text(F.col("sale_date")).alias("week_number"),
        "branch_id",
        "city",
        "units_sold",
        "revenue",
    )
    agg = keyed.groupBy("year", "week_number", "branch_id", "city").agg(
        line_count().alias("transactions"),
        F.sum("units_sold").alias("total_units"),
        money_sum().alias("total_revenue"),
        cents_sum().alias("_cents"),
    )
    return agg.select(
        "year",
        "week_number",
        "branch_id",
        "city",
        "transactions",
        "total_units",
        "total_revenue",
        _cents_to_money_half_up(F.col("_cents"), F.col("transactions")).alias("avg_daily_revenue"),
    ).orderBy("year", "week_number", F.desc("total_revenue"), "branch_id", "city")


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (product_id, category) groups with the most units.

    Ties go to the smaller product_id, then category.  ``avg_daily_units`` is
    the mean units per line (2 dp, ties away from zero).  Planned as a
    partial aggregate followed by a per-partition top-k.
    """
    agg = sales.groupBy("product_id", "category").agg(
        F.sum("units_sold").alias("total_units_sold"),
        money_sum().alias("total_revenue"),
        F.countDistinct("branch_id").alias("branches_sold_in"),
        line_count().alias("_lines"),
    )
    top = agg.orderBy(F.desc("total_units_sold"), "product_id", "category").limit(k)
    w = Window.orderBy(F.desc("total_units_sold"), "product_id", "category")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        "category",
        "total_units_sold",
        "total_revenue",
        "branches_sold_in",
        ratio_half_up(F.col("total_units_sold"), F.col("_lines"), 2).alias("avg_daily_units"),
    )


def low_stock_rows(sales: DataFrame, below: int = 25, k: int = 50) -> DataFrame:
    """The ``k`` lowest-stock lines with stock under ``below``, ties by id.

    ``risk_level`` is CRITICAL under 10, else HIGH; ``days_of_stock_left`` is
    stock / units of the same line (1 dp, ties away from zero), null at zero
    units.
    """
    low = sales.where(F.col("stock_remaining") < below).orderBy("stock_remaining", "id").limit(k)
    return low.select(
        "id",
        "branch_id",
        "city",
        "product_id",
        "category",
        "stock_remaining",
        "sale_date",
        F.when(F.col("stock_remaining") < 10, "CRITICAL").otherwise("HIGH").alias("risk_level"),
        ratio_half_up(F.col("stock_remaining"), F.col("units_sold"), 1).alias("days_of_stock_left"),
    ).orderBy("stock_remaining", "id")


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Revenue per branch and month with the change against the previous month with lines.

    ``prev_month_revenue`` is the branch's previous row in (year, month, city)
    order; ``pct_change_vs_prev_month`` is rounded to 2 dp, ties away from
    zero, and null on the first row or a zero base.
    """
    monthly = (
        sales.select(
            "branch_id",
            "city",
            F.date_format("sale_date", "yyyy").alias("year"),
            F.date_format("sale_date", "MM").alias("month"),
            "units_sold",
            "revenue",
        )
        .groupBy("branch_id", "city", "year", "month")
        .agg(F.sum("units_sold").alias("total_units"), money_sum().alias("total_revenue"))
    )
    w = Window.partitionBy("branch_id").orderBy("year", "month", "city")
    with_prev = monthly.withColumn("prev_month_revenue", F.lag("total_revenue").over(w))
    change = (cents(F.col("total_revenue")) - cents(F.col("prev_month_revenue"))) * 100
    return with_prev.select(
        "branch_id",
        "city",
        "year",
        "month",
        "total_units",
        "total_revenue",
        "prev_month_revenue",
        ratio_half_up(change, cents(F.col("prev_month_revenue")), 2).alias("pct_change_vs_prev_month"),
    ).orderBy("branch_id", "year", "month", "city")


def branch_category_share(sales: DataFrame) -> DataFrame:
    """Each category's percent of its branch's revenue (2 dp, ties away from zero)."""
    agg = sales.groupBy("branch_id", "city", "category").agg(
        F.sum("units_sold").alias("total_units"),
        money_sum().alias("total_revenue"),
        cents_sum().alias("_cents"),
    )
    branch_total = F.sum("_cents").over(Window.partitionBy("branch_id"))
    return agg.select(
        "branch_id",
        "city",
        "category",
        "total_units",
        "total_revenue",
        ratio_half_up(F.col("_cents") * 100, branch_total, 2).alias("revenue_pct_of_branch"),
    ).orderBy("branch_id", F.desc("total_revenue"), "category")


def branch_leaderboard(sales: DataFrame) -> DataFrame:
    """All-time totals, per-line means and a shared revenue rank per (branch, city)."""
    agg = sales.groupBy("branch_id", "city").agg(
        line_count().alias("total_transactions"),
        F.sum("units_sold").alias("total_units_sold"),
        money_sum().alias("total_revenue"),
        cents_sum().alias("_cents"),
        F.sum("stock_remaining").alias("_stock"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )
    rank = F.rank().over(Window.orderBy(F.desc("total_revenue")))
    n = F.col("total_transactions")
    return agg.select(
        "branch_id",
        "city",
        "total_transactions",
        "total_units_sold",
        "total_revenue",
        _cents_to_money_half_up(F.col("_cents"), n).alias("avg_transaction_revenue"),
        ratio_half_up(F.col("total_units_sold"), n, 2).alias("avg_units_per_transaction"),
        ratio_half_up(F.col("_stock"), n, 1).alias("avg_stock_remaining"),
        "first_sale_date",
        "last_sale_date",
        rank.cast("int").alias("revenue_rank"),
    ).orderBy(F.desc("total_revenue"), "branch_id")


def sales_velocity(sales: DataFrame, window_rows: int = 7) -> DataFrame:
    """Daily units and revenue per (branch, city, day) with trailing row means.

    Within a branch, rows are ordered by date then city; the frame is the row
    and up to ``window_rows - 1`` earlier rows (days without lines are not
    filled).  Means are rounded to 2 dp, ties away from zero.
    """
    daily = sales.groupBy("branch_id", "city", "sale_date").agg(
        F.sum("units_sold").alias("daily_units"),
        money_sum().alias("daily_revenue"),
        cents_sum().alias("_cents"),
    )
    w = Window.partitionBy("branch_id").orderBy("sale_date", "city").rowsBetween(-(window_rows - 1), 0)
    rows = F.count(F.lit(1)).over(w)
    return daily.select(
        "branch_id",
        "city",
        "sale_date",
        "daily_units",
        "daily_revenue",
        ratio_half_up(F.sum("daily_units").over(w), rows, 2).alias("rolling_7day_avg_units"),
        _cents_to_money_half_up(F.sum("_cents").over(w), rows).alias("rolling_7day_avg_revenue"),
    ).orderBy("branch_id", "sale_date", "city")


def latest_stock_alerts(sales: DataFrame) -> DataFrame:
    """Lines on the latest sale date of the data, with a four-tier stock label.

    The latest date is a scalar subquery, evaluated once.
    """
    last_day = sales.select(F.max("sale_date")).scalar()
    return sales.where(F.col("sale_date") == last_day).select(
        "id",
        "branch_id",
        "city",
        "product_id",
        "category",
        "stock_remaining",
        "sale_date",
        stock_tier(F.col("stock_remaining")).alias("risk_level"),
    )


def ingest_totals(sales: DataFrame) -> DataFrame:
    """One row: lines, units and revenue of the loaded lines (zeros when empty)."""
    return sales.agg(
        line_count().alias("records"),
        units_sum_or_zero().alias("total_units"),
        money_sum_or_zero().alias("total_revenue"),
    )


def branch_load_summary(sales: DataFrame) -> DataFrame:
    """Lines, units, revenue and unrounded mean stock per (branch, city), largest revenue first."""
    return (
        sales.groupBy("branch_id", "city")
        .agg(
            line_count().alias("records"),
            F.sum("units_sold").alias("units_sold"),
            money_sum().alias("revenue"),
            F.avg("stock_remaining").alias("avg_stock"),
        )
        .orderBy(F.desc("revenue"), "branch_id", "city")
    )


def category_load_summary(sales: DataFrame) -> DataFrame:
    """Lines, units and revenue per category, largest revenue first."""
    return (
        sales.groupBy("category")
        .agg(
            line_count().alias("records"),
            F.sum("units_sold").alias("units"),
            money_sum().alias("revenue"),
        )
        .orderBy(F.desc("revenue"), "category")
    )


def weekly_category_trend(sales: DataFrame) -> DataFrame:
    """Revenue per (Monday, category); weeks are not split at New Year."""
    weeks = sales.select(week_start(F.col("sale_date")).alias("week_start"), "category", "revenue")
    return weeks.groupBy("week_start", "category").agg(money_sum().alias("total_revenue"))


def region_sales_report(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Sales of the chain, each region, state and branch, told apart by ``level``.

    Lines are summed per branch before they meet the store list, so a large
    branch is one row there.  Stores without a region or state, or missing
    from the list, form groups of their own.
    """
    per_branch = sales.groupBy("branch_id").agg(
        F.count("*").alias("lines"), F.sum("units_sold").alias("units"), F.sum("revenue").alias("revenue")
    )
    placed = per_branch.join(branches.select("branch_id", "region", "state"), "branch_id", "left")
    level = F.when(F.grouping_id() == 7, "chain").when(F.grouping_id() == 3, "region").when(F.grouping_id() == 1, "state")
    return placed.rollup("region", "state", "branch_id").agg(
        level.otherwise("branch").alias("level"),
        F.count("*").alias("branches"),
        F.sum("lines").alias("lines"),
        F.sum("units").cast("long").alias("total_units"),
        F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
    ).select("level", "region", "state", "branch_id", "branches", "lines", "total_units", "total_revenue")


def comparable_branch_growth(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Each region's monthly revenue against the same month a year earlier, over branches that sold in both.

    A branch that opened after the first day of the earlier month isn't
    comparable.  Branches without a region, or missing from the list, form a
    group of their own.  Months of a branch meet their counterparts after
    aggregation.
    """
    monthly = sales.groupBy("branch_id", F.trunc("sale_date", "month").alias("month_start")).agg(
        F.sum("revenue").alias("revenue")
    )
    earlier = monthly.select(
        "branch_id", F.add_months("month_start", 12).alias("month_start"), F.col("revenue").alias("prior_year_revenue")
    )
    both = monthly.join(earlier, ["branch_id", "month_start"])
    both = both.join(branches.select("branch_id", "region", "opened_on"), "branch_id", "left")
    opened_late = F.coalesce(F.col("opened_on") > F.add_months("month_start", -12), F.lit(False))
    regions = both.where(~opened_late).groupBy("region", "month_start").agg(
        F.count("*").alias("comparable_branches"), money_sum().alias("revenue"),
        money_sum("prior_year_revenue").alias("prior_year_revenue"),
    )
    now, before = F.col("revenue").cast("double"), F.col("prior_year_revenue").cast("double")
    return regions.withColumn("growth_pct", F.when(before != 0, (now - before) / before * 100))
