"""Demand features per branch-product series, and the train/test splits.

A series is the lines of one (branch_id, product_id) ordered by sale date,
then id.  Offsets count lines, not days: gaps are not filled.  Series are cut
into blocks of a fixed number of lines, each with the few lines before it, so
a task never holds a whole series however long it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import day_of_week, iso_week

SERIES_KEYS = ("branch_id", "product_id")

#: The columns that series features are made from.
SERIES_INPUT = ("id", *SERIES_KEYS, "category", "sale_date", "units_sold")

#: The twelve model features, in the order the models consume them.
FEATURES = (
    "day_of_week",
    "month",
    "day_of_month",
    "week_number",
    "is_weekend",
    "branch_encoded",
    "category_encoded",
    "lag_7_units",
    "lag_14_units",
    "rolling_7_mean",
    "rolling_14_mean",
    "rolling_7_std",
)

#: Fields encoded as integer codes, and the feature each code fills.
ENCODED_FIELDS = (("branch_id", "branch_encoded"), ("category", "category_encoded"))

#: Seed of the random split, and its test share.
SPLIT_SEED = 42
TEST_SHARE = 0.2


def calendar_columns(d: Column) -> list[Column]:
    """Weekday (Monday 0), month, day of month, ISO week and a 0/1 weekend flag."""
    dow = day_of_week(d)
    return [
        dow.cast("int").alias("day_of_week"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        iso_week(d).cast("int").alias("week_number"),
        F.when(dow >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
    ]


def calendar_features(sales: DataFrame) -> DataFrame:
    """Per line: day_of_week, month, day_of_month, ISO week_number and is_weekend."""
    return sales.select("id", *calendar_columns(F.col("sale_date")))


def label_codes(sales: DataFrame) -> DataFrame:
    """Codes for branch_id and category: 0-based position in sorted (code point) order.

    One row per (field, value).  The distinct (branch, category) pairs are
    found in one pass with partial aggregates (the pair table's exchange is
    reused by both fields); only distinct values are ranked.
    """
    pairs = sales.select(*[field for field, _ in ENCODED_FIELDS]).distinct()
    parts = []
    for field, _ in ENCODED_FIELDS:
        values = pairs.select(F.col(field).alias("value")).distinct()
        w = Window.orderBy("value")
        parts.append(
            values.select(
                F.lit(field).alias("field"),
                "value",
                (F.row_number().over(w) - 1).cast("int").alias("code"),
            )
        )
    return parts[0].unionByName(parts[1])


def _lags(units: Column, w: Window) -> list[Column]:
    return [
        F.lag(units, 7).over(w).cast("long").alias("lag_7_units"),
        F.lag(units, 14).over(w).cast("long").alias("lag_14_units"),
    ]


def _rolling(units: Column, w: Window, include_current: bool) -> list[Column]:
    if include_current:
        w7, w14 = w.rowsBetween(-6, 0), w.rowsBetween(-13, 0)
    else:
        w7, w14 = w.rowsBetween(-7, -1), w.rowsBetween(-14, -1)
    std = F.stddev_samp(units).over(w7)
    return [
        F.avg(units).over(w7).alias("rolling_7_mean"),
        F.avg(units).over(w14).alias("rolling_14_mean"),
        (F.coalesce(std, F.lit(0.0)) if include_current else std).alias("rolling_7_std"),
    ]


#: Lines of a series that one block holds, and earlier lines that the features look back on.
BLOCK_LINES = 100_000
LOOK_BACK = 14


def series_blocks(sales: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Lines with their position in their series and the block they are in.

    Positions come from the number of lines per day and the order within the
    day.  The last LOOK_BACK lines of a block also appear, marked
    ``_before``, in the next one.
    """
    if block_lines < LOOK_BACK:
        raise ValueError(f"a block needs {LOOK_BACK} lines or more")
    day = [*SERIES_KEYS, "sale_date"]
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
    days = sales.groupBy(*day).agg(F.count("*").alias("_lines"))
    days = days.select(*day, F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_earlier"))
    in_day = F.row_number().over(Window.partitionBy(*day).orderBy("id"))
    placed = sales.withColumn("_in_day", in_day).join(days, day)
    placed = placed.select(*sales.columns, (F.col("_earlier") + F.col("_in_day") - 1).alias("_position"))
    own = F.floor(F.col("_position") / block_lines)
    looked_at = F.floor((F.col("_position") + LOOK_BACK) / block_lines)
    blocks = placed.select("*", own.alias("_own"), F.explode(F.sequence(own, looked_at)).alias("_block"))
    return blocks.withColumn("_before", F.col("_block") > F.col("_own")).drop("_own")


def _series_columns(sales: DataFrame, make_columns: Callable[[Window], list[Column]], block_lines: int) -> DataFrame:
    """Adds columns computed over the window of each line's series."""
    w = Window.partitionBy(*SERIES_KEYS, "_block").orderBy("_position")
    computed = series_blocks(sales, block_lines).select("*", *make_columns(w))
    return computed.where(~F.col("_before")).drop("_before", "_block", "_position")


def lag_features(sales: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Units of the 7th and 14th earlier line of each line's series (null when missing)."""
    lines = sales.select("id", *SERIES_KEYS, "sale_date", "units_sold")
    lagged = _series_columns(lines, lambda w: _lags(F.col("units_sold"), w), block_lines)
    return lagged.select("id", "lag_7_units", "lag_14_units")


def rolling_features(sales: DataFrame, include_current: bool = True, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Trailing 7- and 14-line means and the 7-line sample deviation of units.

    With ``include_current`` (the default) frames end at the line itself and
    a one-line frame has deviation 0; otherwise frames hold only earlier
    lines.
    """
    lines = sales.select("id", *SERIES_KEYS, "sale_date", "units_sold")
    units = F.col("units_sold").cast("double")
    rolled = _series_columns(lines, lambda w: _rolling(units, w, include_current), block_lines)
    return rolled.select("id", "rolling_7_mean", "rolling_14_mean", "rolling_7_std")


def _with_codes(sales: DataFrame, codes: DataFrame) -> DataFrame:
    out = sales
    for field, feature in ENCODED_FIELDS:
        c = codes.where(F.col("field") == field).select(F.col("value").alias(field), F.col("code").alias(feature))
        out = out.join(c, field, "left")
    return out


def feature_table(
    sales: DataFrame,
    include_current: bool = True,
    codes: DataFrame | None = None,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Model rows: the twelve features and the units target.

    Windows and codes are computed over all lines first; then lines with
    fewer than 14 earlier lines in their series are dropped.  With
    ``include_current=False`` the rolling values use only earlier lines, so
    the target never feeds its own features.  The result also carries
    ``category`` for the model's encoders.
    """
    codes = label_codes(sales) if codes is None else codes
    base = list(SERIES_INPUT)
    series = ["lag_7_units", "lag_14_units", "rolling_7_mean", "rolling_14_mean", "rolling_7_std"]
    units = F.col("units_sold")
    with_series = _series_columns(
        sales.select(*base),
        lambda w: [*_lags(units, w), *_rolling(units.cast("double"), w, include_current)],
        block_lines,
    )
    wide = with_series.select(*base, *calendar_columns(F.col("sale_date")), *series).where(
        F.col("lag_14_units").isNotNull()
    )
    coded = _with_codes(wide, codes)
    return coded.select(
        "id",
        "branch_id",
        "product_id",
        "category",
        "sale_date",
        "units_sold",
        *[F.col(f) for f in FEATURES],
    )


def next_line_features(sales: DataFrame) -> DataFrame:
    """The leak-free features of each series' next line, if it were sold on the day after the data ends.

    One row per series of 14 lines or more, with the last line's category and
    its stock as ``current_stock``.  Every task passes on the last 14 lines of
    each series it has seen, so a long series never meets in one task.
    """
    forecast_date = F.date_add(sales.select(F.max("sale_date")).scalar(), 1)
    latest_first = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("sale_date"), F.desc("id"))
    last = sales.select(*SERIES_KEYS, "category", "units_sold", "stock_remaining", "sale_date", "id")
    last = last.withColumn("_back", F.row_number().over(latest_first)).where(F.col("_back") <= LOOK_BACK)

    def at(column: str, back: int) -> Column:
        return F.max(F.when(F.col("_back") == back, F.col(column)))

    units = F.col("units_sold").cast("double")
    week = F.when(F.col("_back") <= 7, units)
    series = last.groupBy(*SERIES_KEYS).agg(
        at("category", 1).alias("category"),
        at("stock_remaining", 1).alias("current_stock"),
        at("units_sold", 7).alias("lag_7_units"),
        at("units_sold", 14).alias("lag_14_units"),
        F.avg(week).alias("rolling_7_mean"),
        F.avg(units).alias("rolling_14_mean"),
        F.stddev_samp(week).alias("rolling_7_std"),
    )
    dated = series.where(F.col("lag_14_units").isNotNull()).withColumn("forecast_date", forecast_date)
    return dated.select("*", *calendar_columns(F.col("forecast_date")))


def drop_model_columns(features: DataFrame) -> DataFrame:
    """The published feature-table columns (without the encoder input ``category``)."""
    return features.drop("category")


def split_draw(id_col: Column, seed: int = SPLIT_SEED) -> Column:
    """A uniform [0, 1) draw that is a fixed function of (seed, id).

    The first 8 hex digits of md5("<seed>:<id>") over 2^32: independent of
    partitioning and run.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2**32)


def train_test_split(features: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``is_test``: a stable pseudo-random 80/20 split by id."""
    return features.withColumn("is_test", split_draw(F.col("id"), seed) < test_share)


def chronological_cutoff(features: DataFrame, train_share: float = 1 - TEST_SHARE) -> Column:
    """Scalar column: the least sale date with at least ``train_share`` of rows before it.

    Computed from per-date counts, so only one row per date is ordered.
    """
    per_day = features.groupBy("sale_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_n").over(Window.partitionBy())
    before = F.coalesce(F.sum("_n").over(w), F.lit(0))
    marked = per_day.select("sale_date", before.alias("_before"), total.alias("_total"))
    return (
        marked.where(F.col("_before") >= F.col("_total") * F.lit(train_share))
        .select(F.min("sale_date"))
        .scalar()
    )


def chronological_split(features: DataFrame, cutoff=None) -> DataFrame:
    """Adds ``is_test`` = sale_date on or after the cutoff (default: the 80% cutoff)."""
    c = chronological_cutoff(features) if cutoff is None else F.lit(cutoff).cast("date")
    return features.withColumn("is_test", F.coalesce(F.col("sale_date") >= c, F.lit(False)))
