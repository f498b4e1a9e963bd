"""Expected demand: of each sale line from the planning factors, and of the coming days from past sales.

expected_units = product base units x month factor x weekend factor x branch
factor.  A month missing from the factor sheet gets 1.0; an unknown product
or branch leaves its factor and the expectation null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import is_weekend

#: Demand multiplier on Saturdays and Sundays.
WEEKEND_FACTOR = 1.2


def expected_demand(sales: DataFrame, products: DataFrame, branches: DataFrame, month_factors: DataFrame) -> DataFrame:
    """Per line: base_units, month_factor, weekend_factor, branch_factor and expected_units.

    Which of the lists is broadcast is left to the planner, by their size.
    """
    lines = sales.select("id", "product_id", "branch_id", F.month("sale_date").alias("_month"), "sale_date")
    base = products.select("product_id", F.col("avg_units").alias("base_units"))
    months = month_factors.select(F.col("month").alias("_month"), F.col("factor"), F.lit(True).alias("_listed"))
    stores = branches.select("branch_id", F.col("base_revenue_multiplier").alias("branch_factor"))
    joined = (
        lines.join(base, "product_id", "left")
        .join(months, "_month", "left")
        .join(stores, "branch_id", "left")
    )
    month_factor = F.when(F.col("_listed").isNull(), F.lit(1.0)).otherwise(F.col("factor"))
    weekend = F.when(is_weekend(F.col("sale_date")), F.lit(WEEKEND_FACTOR)).otherwise(F.lit(1.0))
    out = joined.select(
        "id",
        F.col("base_units").cast("long").alias("base_units"),
        month_factor.alias("month_factor"),
        weekend.alias("weekend_factor"),
        F.col("branch_factor").cast("double").alias("branch_factor"),
    )
    return out.withColumn(
        "expected_units",
        F.col("base_units") * F.col("month_factor") * F.col("weekend_factor") * F.col("branch_factor"),
    )


def month_factor_review(
    sales: DataFrame, products: DataFrame, branches: DataFrame, month_factors: DataFrame
) -> DataFrame:
    """The factor each month's sales imply, beside the planners' one (null where their sheet lacks the month).

    Sold units are compared with the units planned without any month factor.
    Lines are summed per product, branch and kind of day before they meet the
    lists; lines whose product or branch isn't listed are left out.
    """
    weekend = F.when(is_weekend(F.col("sale_date")), F.lit(WEEKEND_FACTOR)).otherwise(F.lit(1.0))
    kept = sales.groupBy("product_id", "branch_id", F.month("sale_date").alias("month"), weekend.alias("weekend"))
    kept = kept.agg(F.count("*").alias("lines"), F.sum("units_sold").alias("units"))
    kept = kept.join(products.select("product_id", "avg_units"), "product_id")
    kept = kept.join(branches.select("branch_id", "base_revenue_multiplier"), "branch_id")
    planned = F.col("lines") * F.col("avg_units") * F.col("weekend") * F.col("base_revenue_multiplier")
    months = kept.where("avg_units IS NOT NULL AND base_revenue_multiplier IS NOT NULL").groupBy("month").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("actual_units"), F.sum(planned).alias("planned")
    )
    sheet = month_factors.select("month", F.col("factor").alias("sheet_factor"))
    implied = F.when(F.col("planned") != 0, F.col("actual_units") / F.col("planned"))
    return months.join(sheet, "month", "left").select(
        F.col("month").cast("int").alias("month"), "lines", "actual_units", "sheet_factor", implied.alias("implied_factor")
    )


#: Days in 52 weeks: a day a year earlier that is the same day of the week.
YEAR = 364


def category_days(sales: DataFrame) -> DataFrame:
    """Units sold per branch, category and day."""
    return sales.groupBy("branch_id", "category", "sale_date").agg(F.sum("units_sold").alias("units"))


def _day_factors(days: DataFrame, horizon: int, window: int) -> Column:
    """The chain's demand on each day of the week, Monday first, relative to a mean day of the window.

    Each holds the chain's seasonal rise: what the days ahead sold a year
    earlier against the window before them.  It is 1 if sales don't reach back
    over both.
    """
    recent = F.col("ago") < window
    total = F.sum(F.when(recent, F.col("units")))
    before = F.sum(F.when(F.col("ago").between(YEAR, YEAR + window - 1), F.col("units"))) / window
    after = F.sum(F.when(F.col("ago").between(YEAR - horizon, YEAR - 1), F.col("units"))) / horizon
    rise = F.when((F.max("ago") >= YEAR + window - 1) & (before > 0), after / before)
    of_week = [F.sum(F.when(recent & (F.weekday("sale_date") == day), F.col("units"))) * 7 for day in range(7)]
    share = [F.when(total > 0, F.coalesce(units, F.lit(0)) / total) for units in of_week]
    rise = F.coalesce(rise, F.lit(1.0))
    return days.select(F.array(*[F.coalesce(s, F.lit(1.0)) * rise for s in share])).scalar()


def demand_outlook(days: DataFrame, as_of: dt.date | None = None, horizon: int = 28, window: int = 56) -> DataFrame:
    """Expected units of each branch and category on each of the ``horizon`` days after ``as_of``.

    ``days`` comes from :func:`category_days`; days after ``as_of`` (by
    default the last one) are ignored.  A forecast is the mean daily units of
    the last ``window`` days, a number of whole weeks, times the chain's
    factor for the day of the week and the season.  Days without sales count
    as zero, but not those before the first sale of a branch and category.
    """
    if window % 7 or not 0 < window or not 0 < horizon <= YEAR:
        raise ValueError("window must be whole weeks and horizon 1 to 364 days")
    last = days.select(F.max("sale_date")).scalar() if as_of is None else F.lit(as_of)
    known = days.withColumns({"as_of": last, "ago": F.date_diff(last, "sale_date")}).where("ago >= 0")
    level = F.sum(F.when(F.col("ago") < window, F.col("units")).otherwise(0)) / F.least(F.lit(window), F.max("ago") + 1)
    series = known.groupBy("branch_id", "category", "as_of").agg(level.alias("level"))
    ahead = series.withColumns({
        "factors": _day_factors(known, horizon, window), "ahead": F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    }).withColumn("forecast_date", F.date_add("as_of", F.col("ahead")))
    units = F.col("level") * F.get("factors", F.weekday("forecast_date"))
    return ahead.select("branch_id", "category", "forecast_date", F.greatest(units, F.lit(0.0)).alias("forecast_units"))
