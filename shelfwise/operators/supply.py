"""Stock across branches: which branch can help out an item that is about to run out, and what to order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import COVER_FLOOR, COVER_MEDIUM_BELOW


def product_donors(inventory: DataFrame) -> DataFrame:
    """Per product, the best item of the two branches with the most low-risk stock, best first.

    Two branches are enough to find another than the one in need.  Both steps
    are top-k windows, which Spark cuts down within each task before rows
    move, so a product that every branch sells stays spread out.
    """
    most = [F.desc("current_stock"), "branch_id", "city", "category"]
    of_branch = F.row_number().over(Window.partitionBy("product_id", "branch_id").orderBy(*most))
    best = inventory.where(F.col("stock_out_risk") == "LOW").withColumn("_place", of_branch).where("_place = 1")
    of_product = F.row_number().over(Window.partitionBy("product_id").orderBy(*most))
    best = best.withColumn("_place", of_product).where("_place <= 2")
    donor = F.struct("_place", "branch_id", "city", "current_stock")
    return best.groupBy("product_id").agg(F.array_sort(F.collect_list(donor)).alias("donors"))


def stock_transfer_list(inventory: DataFrame) -> DataFrame:
    """Every item at high risk with the other branch that has the most of its product to spare, if any.

    Nothing is deducted: one donor may appear for several items.
    """
    short = inventory.where(F.col("stock_out_risk") == "HIGH")
    matched = short.join(product_donors(inventory), "product_id", "left")
    donor = F.get(F.filter("donors", lambda d: d["branch_id"] != F.col("branch_id")), F.lit(0))
    return matched.withColumn("donor", donor).select(
        "branch_id", "city", "product_id", "category", "current_stock",
        F.col("donor.branch_id").alias("donor_branch_id"),
        F.col("donor.city").alias("donor_city"),
        F.col("donor.current_stock").alias("donor_stock"),
    )


def stock_rebalancing_plan(items: DataFrame, cover_days: int = COVER_MEDIUM_BELOW) -> DataFrame:
    """Brings every item up to ``cover_days`` of stock: first from other branches' surplus, then by supplier order.

    ``items`` has branch_id, product_id, avg_daily_units and current_stock.
    Of each product, the units that items need lie on one line, largest need
    first, and the units to spare on another beside it, largest surplus
    first.  Units at the same place move between their branches; needed units
    beyond the last spare one are ordered (from_branch_id is null).

    Cut at every end of an item's units on either line, the line falls into
    pieces with one receiver and one giver each, so no item meets all others.
    All steps share one shuffle by product, after the lines were folded to a
    row per branch and product: its largest group has a row per branch.
    """
    target = F.ceil(F.greatest("avg_daily_units", F.lit(COVER_FLOOR)) * cover_days)
    gaps = items.select("product_id", "branch_id", (target - F.col("current_stock")).alias("gap")).where("gap <> 0")
    gaps = gaps.repartition("product_id").select("*", (F.col("gap") > 0).alias("needs"), F.abs("gap").alias("units"))

    in_line = Window.partitionBy("product_id", "needs").orderBy(F.desc("units"), "branch_id")
    ends = gaps.withColumn("end", F.sum("units").over(in_line)).groupBy("product_id", "end").agg(
        F.max(F.when(F.col("needs"), F.col("branch_id"))).alias("to_branch_id"),
        F.max(F.when(~F.col("needs"), F.col("branch_id"))).alias("from_branch_id"),
    )
    # From the far end, the last branch seen on each line owns the piece that ends here.
    backwards = Window.partitionBy("product_id").orderBy(F.desc("end"))
    pieces = ends.select(
        "product_id",
        F.last("to_branch_id", ignorenulls=True).over(backwards).alias("to_branch_id"),
        F.last("from_branch_id", ignorenulls=True).over(backwards).alias("from_branch_id"),
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("units"),
    )
    return pieces.where("to_branch_id IS NOT NULL")
