"""The summary marts and the rankings read from them.

* ``product_velocity`` and ``latest_stock`` feed ``inventory_summary``
  (branch x product velocity, current stock and days-of-cover risk).
* ``weekly_aggregates`` - calendar year x ISO week x branch x category.
* ``monthly_category_metrics`` and ``monthly_peak_day`` feed
  ``monthly_aggregates``.
* ``risk_level_counts``, ``top_branches_weekly``, ``category_ranking`` and
  ``restock_priority`` summarise the marts.

The inventory mart is one aggregation: a first pass per (branch, product,
day) and a second per (branch, product), so distinct selling days, totals and
the latest snapshot come out of the same two hash aggregates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    STOCK_TIERS,
    cover_risk,
    days_of_cover,
    iso_week,
    ratio_half_even,
    week_start,
)
from shelfwise.operators.aggregates import cents_sum, line_count, money_sum
from shelfwise.sources.schemas import MONEY

ITEM_KEYS = ("branch_id", "city", "product_id", "category")

#: The three days-of-cover risk levels, in report order.
RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")


def _line_order(id_column: str) -> Column:
    """Sale date, then id, in one number: hash aggregates take the last line by it in one step."""
    return F.unix_date("sale_date").cast("decimal(10,0)") * F.lit(Decimal(10**20)) + F.col(id_column)


def item_days(sales: DataFrame, keys: tuple[str, ...] = ITEM_KEYS) -> DataFrame:
    """Per (item, day): lines, units, revenue, stock sum, and the day's last line (greatest id) with its stock.

    All three stored marts can be added up from these totals.
    """
    return sales.groupBy(*keys, "sale_date").agg(
        F.sum("units_sold").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.max("id").alias("last_id"),
        F.max_by("stock_remaining", "id").alias("last_stock"),
        F.sum("stock_remaining").alias("stock"),
        line_count().alias("lines"),
    )


def _item_totals(sales: DataFrame, keys: tuple[str, ...] = ITEM_KEYS) -> DataFrame:
    """Per item: totals, selling days and the latest day's last line.

    Both stages are hash aggregates with fixed-width buffers (``max_by`` on
    long and date orderings), so they combine map-side and never sort; the
    first stage spreads a hot item over its days.
    """
    return _totals_of_days(item_days(sales, keys), keys)


def _totals_of_days(days: DataFrame, keys: tuple[str, ...] = ITEM_KEYS) -> DataFrame:
    return days.groupBy(*keys).agg(
        F.sum("units").alias("total_units"),
        money_sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("selling_days"),
        F.max("sale_date").alias("last_sale_date"),
        F.max_by("last_id", "sale_date").alias("last_id"),
        F.max_by("last_stock", "sale_date").alias("current_stock"),
    )


def item_months(sales: DataFrame) -> DataFrame:
    """Partial totals of each item and month, from which :func:`inventory_of_months` makes the inventory mart."""
    return item_months_of_days(_line_totals(sales))


def item_months_of_days(days: DataFrame) -> DataFrame:
    """The partial totals of :func:`item_months` from :func:`item_days`.

    One aggregation: a month's selling days are the bits of one number.
    """
    parts = days.select(
        *ITEM_KEYS,
        F.date_format("sale_date", "yyyy-MM").alias("sale_month"),
        "units",
        "revenue",
        "last_stock",
        "sale_date",
        F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("sale_date")).alias("_day"),
        _line_order("last_id").alias("_order"),
    )
    return parts.groupBy(*ITEM_KEYS, "sale_month").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.bit_count(F.bit_or("_day")).cast("long").alias("days"),
        F.max_by("last_stock", "_order").alias("last_stock"),
        F.max("sale_date").alias("sale_date"),
    )


def inventory_of_months(months: DataFrame) -> DataFrame:
    """The inventory mart from the partial totals of all months; the latest month has the stock."""
    return _with_risk(months.groupBy(*ITEM_KEYS).agg(
        F.sum("units").alias("total_units"),
        money_sum("revenue").alias("total_revenue"),
        F.sum("days").alias("selling_days"),
        F.max_by("last_stock", "sale_date").alias("current_stock"),
    ))


def product_velocity(sales: DataFrame) -> DataFrame:
    """Units, revenue, distinct selling days and units per selling day (2 dp, ties to even)."""
    t = _item_totals(sales)
    return t.select(
        *ITEM_KEYS,
        "total_units",
        "total_revenue",
        "selling_days",
        ratio_half_even(F.col("total_units"), F.col("selling_days"), 2).alias("avg_daily_units"),
    )


def latest_stock(sales: DataFrame) -> DataFrame:
    """Stock on each item's latest line: greatest sale date, then greatest id.

    Snapshots are independent; nothing is summed.
    """
    return sales.withColumn("_order", _line_order("id")).groupBy(*ITEM_KEYS).agg(
        F.max("sale_date").alias("last_sale_date"),
        F.max_by("id", "_order").alias("last_id"),
        F.max_by("stock_remaining", "_order").alias("stock_remaining"),
    )


def inventory_summary(sales: DataFrame) -> DataFrame:
    """Per item: totals, velocity, current stock and stock-out risk.

    Risk uses the rounded velocity: HIGH below 3 days of cover, MEDIUM below
    7, else LOW; velocity is floored at 0.1 units a day.
    """
    return inventory_of_days(item_days(sales))


def inventory_of_days(days: DataFrame) -> DataFrame:
    """The inventory mart from :func:`item_days`."""
    return _with_risk(_totals_of_days(days))


def _with_risk(t: DataFrame) -> DataFrame:
    velocity = ratio_half_even(F.col("total_units"), F.col("selling_days"), 2)
    return t.select(
        *ITEM_KEYS,
        F.col("total_units").alias("total_units_sold"),
        "total_revenue",
        velocity.alias("avg_daily_units"),
        "current_stock",
    ).withColumn("stock_out_risk", cover_risk(F.col("current_stock"), F.col("avg_daily_units")))


def branch_product_stock(sales: DataFrame) -> DataFrame:
    """Velocity and current stock per branch and product, whatever city or category its lines name."""
    t = _item_totals(sales, ("branch_id", "product_id"))
    velocity = ratio_half_even(F.col("total_units"), F.col("selling_days"), 2)
    return t.select("branch_id", "product_id", velocity.alias("avg_daily_units"), "current_stock")


def _line_totals(sales: DataFrame) -> DataFrame:
    """Lines with the names that their totals have in :func:`item_days`."""
    renamed = sales.withColumnsRenamed({"units_sold": "units", "stock_remaining": "stock", "id": "last_id"})
    return renamed.withColumns({"last_stock": F.col("stock"), "lines": F.lit(1).cast("long")})


def weekly_aggregates(sales: DataFrame) -> DataFrame:
    """Per (calendar year, ISO week, Monday, Sunday, branch, city, category).

    A week spanning New Year yields one row per calendar year, both with the
    same Monday.  ``avg_stock`` is rounded to 1 dp, ties to even.
    """
    return weekly_of_days(_line_totals(sales))


def weekly_of_days(days: DataFrame) -> DataFrame:
    """The weekly mart from :func:`item_days`."""
    keyed = days.select(
        F.year("sale_date").alias("year"),
        iso_week(F.col("sale_date")).alias("week_number"),
        week_start(F.col("sale_date")).alias("week_start"),
        "branch_id",
        "city",
        "category",
        "units",
        "revenue",
        "stock",
        "lines",
    )
    agg = keyed.groupBy("year", "week_number", "week_start", "branch_id", "city", "category").agg(
        F.sum("units").alias("total_units"),
        money_sum().alias("total_revenue"),
        F.sum("stock").alias("_stock"),
        F.sum("lines").alias("transaction_count"),
    )
    return agg.select(
        F.col("year").cast("int").alias("year"),
        F.col("week_number").cast("int").alias("week_number"),
        "week_start",
        F.date_add("week_start", 6).alias("week_end"),
        "branch_id",
        "city",
        "category",
        "total_units",
        "total_revenue",
        ratio_half_even(F.col("_stock"), F.col("transaction_count"), 1).alias("avg_stock"),
        "transaction_count",
    )


def _category_days(days: DataFrame) -> DataFrame:
    """Per (branch, city, category, day): units, revenue, stock sum and lines, with the day's year and month."""
    days = days.groupBy("branch_id", "city", "category", "sale_date").agg(
        *[F.sum(total).alias(total) for total in ("units", "revenue", "stock", "lines")]
    )
    return days.withColumns({"year": F.year("sale_date"), "month": F.month("sale_date")})


def _month_metrics(days: DataFrame, *further: Column) -> DataFrame:
    """Adds up category days to months; ``further`` aggregates come last."""
    agg = days.groupBy("branch_id", "city", "year", "month", "category").agg(
        F.sum("units").alias("total_units"),
        money_sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("_days"),
        F.sum("stock").alias("_stock"),
        F.sum("lines").alias("_lines"),
        *further,
    )
    return agg.select(
        "branch_id",
        "city",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "category",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        "total_units",
        "total_revenue",
        ratio_half_even(F.col("total_units"), F.col("_days"), 2).alias("avg_daily_units"),
        ratio_half_even(F.col("_stock"), F.col("_lines"), 1).alias("avg_stock"),
        *agg.columns[10:],
    )


def monthly_category_metrics(sales: DataFrame) -> DataFrame:
    """Per (branch, city, year, month, category): totals, units per selling day, mean stock, month name."""
    return _month_metrics(_category_days(_line_totals(sales)))


def monthly_peak_day(sales: DataFrame) -> DataFrame:
    """Each branch-month's highest-revenue day over all categories; the earliest day wins a tie."""
    daily = sales.groupBy("branch_id", "sale_date").agg(money_sum().alias("day_revenue"))
    keyed = daily.select(
        "branch_id",
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        "sale_date",
        "day_revenue",
    )
    w = Window.partitionBy("branch_id", "year", "month").orderBy(F.desc("day_revenue"), "sale_date")
    return (
        keyed.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "branch_id",
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            F.col("sale_date").alias("peak_day"),
            F.col("day_revenue").alias("peak_revenue"),
        )
    )


def monthly_aggregates(sales: DataFrame) -> DataFrame:
    """Monthly category metrics, each row carrying its branch-month's peak day.

    The peak is branch-wide, so it repeats on every category row and can
    exceed the row's own revenue.  Both come from the same category days,
    dealt out by branch and month once; the windows run over those days.
    """
    return monthly_of_days(_line_totals(sales))


def monthly_of_days(days: DataFrame) -> DataFrame:
    """The monthly mart from :func:`item_days`."""
    month = ["branch_id", "year", "month"]
    days = _category_days(days).repartition(*month)
    days = days.withColumn("_day", F.sum("revenue").over(Window.partitionBy(*month, "sale_date")))
    best = Window.partitionBy(*month).orderBy(F.desc("_day"), "sale_date")
    days = days.withColumns({"_peak": F.first("sale_date").over(best), "_peak_revenue": F.first("_day").over(best)})
    return _month_metrics(
        days, F.max("_peak").alias("peak_day"), F.max("_peak_revenue").cast(MONEY).alias("peak_revenue")
    )


def risk_level_counts(inventory: DataFrame) -> DataFrame:
    """Items at each risk level: always HIGH, MEDIUM and LOW rows, zero-filled."""
    counts = inventory.agg(
        *[F.count_if(F.col("stock_out_risk") == level).alias(level) for level in RISK_LEVELS]
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(level).alias("stock_out_risk"), F.col(level).cast("long").alias("items"))
                    for level in RISK_LEVELS
                ]
            )
        ).alias("r")
    ).select("r.stock_out_risk", "r.items")


def top_branches_weekly(weekly: DataFrame) -> DataFrame:
    """Branches ranked from the weekly mart: revenue, units, distinct week numbers (years merged), ordinal rank."""
    agg = weekly.groupBy("branch_id", "city").agg(
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("total_units").alias("total_units"),
        F.countDistinct("week_number").alias("weeks"),
    )
    w = Window.orderBy(F.desc("total_revenue"), "branch_id", "city")
    return agg.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "branch_id",
        "city",
        "total_revenue",
        "total_units",
        "weeks",
    ).orderBy("rank")


def category_ranking(sales: DataFrame, bar_width: int = 30) -> DataFrame:
    """Categories by revenue with units and a 0-30 bar score against the leader (truncated)."""
    agg = sales.groupBy("category").agg(
        money_sum().alias("revenue"),
        F.sum("units_sold").alias("units"),
        cents_sum().alias("_cents"),
    )
    top = F.max("_cents").over(Window.partitionBy())
    num = (F.col("_cents") * bar_width).cast("decimal(38,0)")
    den = top.cast("decimal(38,0)")
    score = F.when(den > 0, ((num - F.pmod(num, den)) / den).cast("int")).otherwise(F.lit(0))
    w = Window.orderBy(F.desc("revenue"), "category")
    return agg.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "category",
        "revenue",
        "units",
        score.alias("score"),
    ).orderBy("rank")


def restock_priority(inventory: DataFrame, per_branch: int = 10) -> DataFrame:
    """Per branch, the HIGH-risk items with the least days of cover (unrounded), up to ``per_branch``."""
    high = inventory.where(F.col("stock_out_risk") == "HIGH").withColumn(
        "days_of_cover", days_of_cover(F.col("current_stock"), F.col("avg_daily_units"))
    )
    w = Window.partitionBy("branch_id").orderBy("days_of_cover", "product_id", "category", "city")
    return (
        high.withColumn("priority", F.row_number().over(w).cast("int"))
        .where(F.col("priority") <= per_branch)
        .select(
            "branch_id",
            "priority",
            "city",
            "product_id",
            "category",
            "current_stock",
            "avg_daily_units",
            "days_of_cover",
        )
    )


__all__ = [
    "ITEM_KEYS",
    "RISK_LEVELS",
    "product_velocity",
    "latest_stock",
    "inventory_summary",
    "branch_product_stock",
    "weekly_aggregates",
    "monthly_category_metrics",
    "monthly_peak_day",
    "monthly_aggregates",
    "risk_level_counts",
    "top_branches_weekly",
    "category_ranking",
    "restock_priority",
]


def month_end_stock(sales: DataFrame) -> DataFrame:
    """Each item's latest stock snapshot at every month end, from its first month to the last month with sales.

    A month without lines repeats the snapshot before it.  The window runs
    over one row per item and month.
    """
    month = F.trunc("sale_date", "month")
    monthly = sales.withColumn("_order", _line_order("id")).groupBy(*ITEM_KEYS, month.alias("month")).agg(
        F.max("sale_date").alias("last_sale_date"), F.max_by("stock_remaining", "_order").alias("stock_remaining")
    )
    final_month = sales.select(F.max(month)).scalar()
    next_month = F.lead("month").over(Window.partitionBy(*ITEM_KEYS).orderBy("month"))
    until = F.coalesce(F.add_months(next_month, -1), final_month)
    months = monthly.withColumn("until", until).withColumn(
        "month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    )
    return months.select(
        *ITEM_KEYS,
        F.last_day("month").alias("month_end"),
        "last_sale_date",
        "stock_remaining",
    )


#: Stock below which an item is critically low.
CRITICAL_BELOW = dict(STOCK_TIERS)["CRITICAL"]


def stock_out_trend(month_ends: DataFrame) -> DataFrame:
    """Per month end: items, those out of stock or critically low, their share, and how far it fell within a year."""
    trend = month_ends.groupBy("month_end").agg(
        F.count("*").alias("items"),
        F.count_if(F.col("stock_remaining") <= 0).alias("out_of_stock"),
        F.count_if(F.col("stock_remaining") < CRITICAL_BELOW).alias("critical_items"),
    )
    trend = trend.withColumn("critical_pct", F.col("critical_items") / F.col("items") * 100)
    before = trend.select(F.last_day(F.add_months("month_end", 12)).alias("month_end"), F.col("critical_pct").alias("before"))
    fall = F.when(F.col("before") != 0, (F.col("before") - F.col("critical_pct")) / F.col("before") * 100)
    return trend.join(before, "month_end", "left").withColumn("reduction_pct", fall).drop("before")
