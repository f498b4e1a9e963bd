"""Dashboard and chart data: filters, KPI tiles, trends, shares and the baseline forecast.

* ``filter_domains`` / ``filter_sales`` / ``kpi_summary`` / ``dashboard_kpi_cube``
  - the dashboard's filter choices and KPI tiles.
* ``weekly_city_trend``, ``peak_week``, ``category_revenue_share``,
  ``city_category_matrix``, ``daily_units`` - chart datasets.
* ``baseline_forecast``, ``forecast_band``, ``baseline_accuracy`` - a
  chain-wide moving-average baseline with a +/-0.6 standard deviation band.

The chain-wide daily series has one row per sale date, so its windows are
unpartitioned by design; they run after the daily aggregation, on a table
whose size grows with the calendar, not with the number of lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    is_weekend,
    ratio_half_even,
    week_start,
)
from shelfwise.operators.aggregates import (
    cents_sum,
    line_count,
    money_sum,
    money_sum_or_zero,
    units_sum_or_zero,
)

#: Filter value that switches a city or category predicate off.
ALL = "All"

#: Half-width of the baseline band, in trailing standard deviations.
BAND_WIDTH = 0.6


def filter_domains(sales: DataFrame) -> DataFrame:
    """One row: sorted distinct cities and categories, first and last sale date.

    Distinct values are found with partial aggregates; only the distinct
    lists reach the final row.  Sorting is by Unicode code point.
    """
    cities = sales.select("city").distinct().agg(F.sort_array(F.collect_list("city")).alias("cities"))
    cats = sales.select("category").distinct().agg(F.sort_array(F.collect_list("category")).alias("categories"))
    dates = sales.agg(F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"))
    return cities.select(
        "cities",
        cats.select("categories").scalar().alias("categories"),
        dates.select("first_date").scalar().alias("first_date"),
        dates.select("last_date").scalar().alias("last_date"),
    )


def _as_date(value):
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def filter_sales(
    sales: DataFrame,
    start=None,
    end=None,
    city: str | None = ALL,
    category: str | None = ALL,
) -> DataFrame:
    """Lines with ``start <= sale_date <= end``, optionally one city and one category.

    ``'All'`` (or ``None``) switches a predicate off; other values match
    exactly.  Open ends (``None``) are unbounded.  The date predicate is a
    plain range, so it reaches the Parquet scan; on the stored fact table the
    matching ``sale_month`` range prunes month partitions as well.
    """
    cond = F.lit(True)
    start, end = _as_date(start), _as_date(end)
    partitioned = "sale_month" in sales.columns
    if start is not None:
        cond = cond & (F.col("sale_date") >= F.lit(start))
        if partitioned:
            cond = cond & (F.col("sale_month") >= F.lit(start.strftime("%Y-%m")))
    if end is not None:
        cond = cond & (F.col("sale_date") <= F.lit(end))
        if partitioned:
            cond = cond & (F.col("sale_month") <= F.lit(end.strftime("%Y-%m")))
    if city is not None and city != ALL:
        cond = cond & (F.col("city") == F.lit(city))
    if category is not None and category != ALL:
        cond = cond & (F.col("category") == F.lit(category))
    return sales.where(cond).select(
        "id",
        "branch_id",
        "city",
        "product_id",
        "category",
        "units_sold",
        "revenue",
        "stock_remaining",
        "sale_date",
    )


def high_risk_count(inventory: DataFrame):
    """Scalar column: inventory items at HIGH risk."""
    return inventory.select(F.count_if(F.col("stock_out_risk") == "HIGH").cast("long")).scalar()


def kpi_summary(matching: DataFrame, inventory: DataFrame) -> DataFrame:
    """KPI tiles of already-filtered lines plus the chain-wide HIGH-risk item count.

    Revenue and units are 0 over no lines; mean stock is then null.
    """
    return matching.agg(
        money_sum_or_zero().alias("total_revenue"),
        units_sum_or_zero().alias("total_units"),
        F.avg("stock_remaining").alias("avg_stock"),
    ).select("total_revenue", "total_units", "avg_stock", high_risk_count(inventory).alias("high_risk_items"))


def dashboard_tiles(matching: DataFrame, inventory: DataFrame) -> DataFrame:
    """``kpi_summary`` with the matched line count in front."""
    return matching.agg(
        line_count().alias("matched_lines"),
        money_sum_or_zero().alias("total_revenue"),
        units_sum_or_zero().alias("total_units"),
        F.avg("stock_remaining").alias("avg_stock"),
    ).select(
        "matched_lines",
        "total_revenue",
        "total_units",
        "avg_stock",
        high_risk_count(inventory).alias("high_risk_items"),
    )


def weekly_city_trend(sales: DataFrame) -> DataFrame:
    """Revenue per (Monday, city); weeks are not split at New Year."""
    return (
        sales.select(week_start(F.col("sale_date")).alias("week_start"), "city", "revenue")
        .groupBy("week_start", "city")
        .agg(money_sum().alias("total_revenue"))
    )


def peak_week(trend: DataFrame) -> DataFrame:
    """The best (week, city) of a weekly city trend; ties to the earliest week, then city."""
    return trend.orderBy(F.desc("total_revenue"), "week_start", "city").limit(1)


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """Revenue per category, the grand total, and the percent share (1 dp, ties to even)."""
    agg = sales.groupBy("category").agg(money_sum().alias("revenue"), cents_sum().alias("_cents"))
    everything = Window.partitionBy()
    grand_cents = F.sum("_cents").over(everything)
    return agg.select(
        "category",
        "revenue",
        F.sum("revenue").over(everything).cast("decimal(18,2)").alias("grand_total"),
        ratio_half_even(F.col("_cents") * 100, grand_cents, 1).alias("share_pct"),
    ).orderBy(F.desc("revenue"), "category")


def _category_order(pair_totals: DataFrame) -> DataFrame:
    cat = pair_totals.groupBy("category").agg(F.sum("revenue").alias("_cat_revenue"))
    w = Window.orderBy(F.desc("_cat_revenue"), "category")
    return cat.select("category", F.row_number().over(w).cast("int").alias("category_order"))


def city_category_matrix(sales: DataFrame) -> DataFrame:
    """City x category revenue in long form, every pair present, zero-filled.

    Lines are summed per pair once.  Every city then gets the list of all
    categories, which is one row, and looks its revenue up.  ``category_order``
    ranks categories by chain-wide revenue (ties by name).
    """
    pairs = sales.groupBy("city", "category").agg(money_sum().alias("revenue"))
    categories = _category_order(pairs).agg(F.array_sort(F.collect_list(F.struct("category_order", "category")))).scalar()
    of_city = F.map_from_entries(F.collect_list(F.struct("category", "revenue")))
    cities = pairs.groupBy("city").agg(of_city.alias("revenues")).withColumn("categories", categories)
    grid = cities.select("city", "revenues", F.inline("categories"))
    revenue = F.coalesce(F.try_element_at("revenues", "category"), F.lit(0)).cast("decimal(18,2)")
    return grid.select("city", "category", revenue.alias("revenue"), "category_order")


def city_category_pivot(sales: DataFrame) -> DataFrame:
    """City rows, one revenue column per category (descending chain revenue), zero-filled.

    The category list is collected first (one value per category), then
    Spark pivots with that explicit list, so the grid is one aggregation.
    """
    pairs = sales.groupBy("city", "category").agg(money_sum().alias("revenue"))
    order = _category_order(pairs).orderBy("category_order").collect()
    names = [r["category"] for r in order]
    wide = pairs.groupBy("city").pivot("category", names).agg(F.first("revenue"))
    return wide.select(
        "city",
        *[F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("decimal(18,2)").alias(n) for n in names],
    ).orderBy("city")


def dashboard_kpi_cube(sales: DataFrame) -> DataFrame:
    """KPI tiles for every (city or All) x (category or All) choice, including empty pairs.

    Lines are summed per city and category once; the other choices are sums
    of those.  Each city then gets a tile for every category that any city has.
    A null city or category means 'All'.
    """
    measures = ["matched_lines", "total_revenue", "total_units", "_stock"]
    pairs = sales.groupBy("city", "category").agg(
        line_count().alias("matched_lines"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("units_sold").alias("total_units"),
        F.sum("stock_remaining").alias("_stock"),
    )
    sums = [F.sum(m).alias(m) for m in measures]
    city, category = F.col("city"), F.col("category")
    tiles = pairs.groupingSets([[city, category], [city], [category]], "city", "category").agg(*sums)
    # A global sum has a row even over no lines.
    everything = pairs.agg(*sums).select(*(F.lit(None).cast("string").alias(c) for c in ("city", "category")), *measures)
    # Map keys can't be null, so a category is marked and 'All' is empty.
    key = F.coalesce(F.concat(F.lit("="), "category"), F.lit(""))
    of_city = F.map_from_entries(F.collect_list(F.struct(key, F.struct(*measures))))
    cities = tiles.unionByName(everything).groupBy("city").agg(of_city.alias("tiles"))
    # One row per city.
    keys = F.array_distinct(F.flatten(F.collect_list(F.map_keys("tiles")).over(Window.partitionBy())))
    named = cities.withColumn("keys", keys).select("city", "tiles", F.explode("keys").alias("key")).select(
        "city",
        F.when(F.col("key") != "", F.substring("key", 2, 2**31 - 1)).alias("category"),
        F.try_element_at("tiles", "key").alias("m"),
    )
    n = F.coalesce(F.col("m.matched_lines"), F.lit(0)).cast("long")
    return named.select(
        "city",
        "category",
        n.alias("matched_lines"),
        F.coalesce(F.col("m.total_revenue"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.coalesce(F.col("m.total_units"), F.lit(0)).cast("long").alias("total_units"),
        F.when(n > 0, F.col("m._stock") / n).alias("avg_stock"),
    )


def daily_units(sales: DataFrame) -> DataFrame:
    """Chain-wide units per sale date with lines, with a weekend flag."""
    return (
        sales.groupBy("sale_date")
        .agg(F.sum("units_sold").alias("actual_units"))
        .select("sale_date", "actual_units", is_weekend(F.col("sale_date")).alias("is_weekend"))
    )


def _trailing(rows: int):
    return Window.orderBy("sale_date").rowsBetween(-(rows - 1), 0)


def baseline_forecast(daily: DataFrame, window_rows: int = 7) -> DataFrame:
    """Each day's forecast: mean units of the day and up to 6 earlier rows, rounded half to even, floored at 0."""
    w = _trailing(window_rows)
    forecast = ratio_half_even(F.sum("actual_units").over(w), F.count(F.lit(1)).over(w), 0)
    return daily.select(
        "sale_date",
        "actual_units",
        F.greatest(forecast, F.lit(0.0)).cast("long").alias("forecast_units"),
    )


def forecast_band(daily: DataFrame, window_rows: int = 7, width: float = BAND_WIDTH) -> DataFrame:
    """Baseline +/- ``width`` trailing sample deviations (0 on a one-row frame), lower bound floored at 0."""
    w = _trailing(window_rows)
    base = baseline_forecast(daily, window_rows)
    s = F.coalesce(F.stddev_samp("actual_units").over(w), F.lit(0.0))
    f = F.col("forecast_units").cast("double")
    return base.select(
        "sale_date",
        "forecast_units",
        F.greatest(f - F.lit(width) * s, F.lit(0.0)).alias("ci_lower"),
        (f + F.lit(width) * s).alias("ci_upper"),
        "actual_units",
    ).drop("actual_units")


def daily_forecast(daily: DataFrame, window_rows: int = 7, width: float = BAND_WIDTH) -> DataFrame:
    """Daily actuals with the baseline forecast and its band, in one window pass."""
    w = _trailing(window_rows)
    forecast = ratio_half_even(F.sum("actual_units").over(w), F.count(F.lit(1)).over(w), 0)
    s = F.coalesce(F.stddev_samp("actual_units").over(w), F.lit(0.0))
    step = daily.select(
        "sale_date",
        "actual_units",
        "is_weekend",
        F.greatest(forecast, F.lit(0.0)).cast("long").alias("forecast_units"),
        s.alias("_s"),
    )
    f = F.col("forecast_units").cast("double")
    return step.select(
        "sale_date",
        "actual_units",
        "is_weekend",
        "forecast_units",
        F.greatest(f - F.lit(width) * F.col("_s"), F.lit(0.0)).alias("ci_lower"),
        (f + F.lit(width) * F.col("_s")).alias("ci_upper"),
    )


def baseline_accuracy(baseline: DataFrame) -> DataFrame:
    """R squared of the baseline against actual daily units, and as a percent.

    Sums of squares are formed from exact integer sums; null when the actuals
    are constant or there are fewer than two days.
    """
    y = F.col("actual_units").cast("decimal(38,0)")
    err = (F.col("actual_units") - F.col("forecast_units")).cast("decimal(38,0)")
    agg = baseline.agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(y).alias("_sy"),
        F.sum(y * y).alias("_syy"),
        F.sum(err * err).alias("_sse"),
    )
    n = F.col("days").cast("decimal(38,0)")
    sst_n = n * F.col("_syy") - F.col("_sy") * F.col("_sy")
    r2 = F.when((F.col("days") >= 2) & (sst_n > 0), 1 - (F.col("_sse") * n).cast("double") / sst_n.cast("double"))
    return agg.select("days", r2.alias("r2"), (r2 * 100).alias("accuracy_pct"))


__all__ = [
    "ALL",
    "BAND_WIDTH",
    "cents",
    "filter_domains",
    "filter_sales",
    "kpi_summary",
    "dashboard_tiles",
    "dashboard_kpi_cube",
    "weekly_city_trend",
    "peak_week",
    "category_revenue_share",
    "city_category_matrix",
    "city_category_pivot",
    "daily_units",
    "baseline_forecast",
    "forecast_band",
    "baseline_accuracy",
    "daily_forecast",
]
