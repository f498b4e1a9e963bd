"""Approximate statistics: sketch-based distinct counts and quantiles.

Both run as ordinary partial/final aggregates (HyperLogLog++ registers and
quantile summaries merge across partitions), so hot groups never gather
their lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.aggregates import line_count

#: Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
#: Accuracy parameter of the quantile summaries (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_branch_reach(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per product: exact lines, estimated distinct branches and distinct sale days (at least 1)."""
    agg = sales.groupBy("product_id").agg(
        line_count().alias("lines"),
        F.approx_count_distinct("branch_id", rsd).alias("_b"),
        F.approx_count_distinct("sale_date", rsd).alias("_d"),
    )
    return agg.select(
        "product_id",
        "lines",
        F.greatest(F.col("_b"), F.lit(1)).cast("long").alias("approx_branches"),
        F.greatest(F.col("_d"), F.lit(1)).cast("long").alias("approx_days"),
    )


def approx_units_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (branch, category): exact lines and approximate p50, p90, p99 of units per line."""
    agg = sales.groupBy("branch_id", "category").agg(
        line_count().alias("lines"),
        F.percentile_approx("units_sold", list(QUANTILES), accuracy).alias("_q"),
    )
    return agg.select(
        "branch_id",
        "category",
        "lines",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )
