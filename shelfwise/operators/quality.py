"""Checks of the feed: load quality per day, codes against the store and product lists, silent branches, restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import parse_iso_date, utc_date
from shelfwise.operators.aggregates import money_sum
from shelfwise.sources.feed import reject_reason

#: A line is late when it is loaded more than this many days after its sale.
LATE_AFTER_DAYS = 2


def load_quality_report(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC load day: lines received, distinct ids, repeated copies, rejects and late lines.

    Lines with no load time form one group with a null load_date.  Copies of
    an id are identical, so a first aggregate per (load day, id) counts the
    copies and a second sums per load day: two hash aggregates, no
    multi-distinct expansion.
    """
    load_date = utc_date(F.col("created_at"))
    reason = reject_reason()
    sale_day = parse_iso_date(F.col("sale_date"))
    late = reason.isNull() & (F.datediff(load_date, sale_day) > late_after_days)
    per_id = (
        raw.select(
            load_date.alias("load_date"),
            "id",
            reason.isNotNull().alias("_rejected"),
            F.coalesce(late, F.lit(False)).alias("_late"),
        )
        .groupBy("load_date", "id", "_rejected", "_late")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    agg = per_id.groupBy("load_date").agg(
        F.sum("_copies").alias("received"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("_rejected")).alias("rejected"),
        F.count_if(F.col("_late")).alias("late_lines"),
    )
    return agg.select(
        "load_date",
        F.col("received").cast("long"),
        F.col("distinct_ids").cast("long"),
        (F.col("received") - F.col("distinct_ids")).cast("long").alias("repeated_copies"),
        F.col("rejected").cast("long"),
        F.col("late_lines").cast("long"),
    )


def master_data_audit(sales: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
    """Where sale lines disagree with the store and product lists.

    One row per issue, code and sent value, with the lines and revenue
    concerned: an unknown branch or product, or a city or category other than
    the listed one.  Lines are read once and summed per pair of code and value
    before they meet the lists.
    """
    pairs = [["branch_id", "city"], ["product_id", "category"]]
    columns = [c for pair in pairs for c in pair]
    sent = sales.groupingSets([[F.col(c) for c in pair] for pair in pairs], *columns).agg(
        F.when(F.grouping("branch_id") == 0, "branch").otherwise("product").alias("list"),
        F.count("*").alias("lines"),
        money_sum().alias("total_revenue"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )
    sent = sent.withColumns({"code": F.coalesce("branch_id", "product_id"), "sent_value": F.coalesce("city", "category")})
    known = F.lit(True).alias("known")
    listed = branches.select(F.lit("branch").alias("list"), F.col("branch_id").alias("code"), F.col("city").alias("listed_value"), known)
    listed = listed.union(products.select(F.lit("product"), "product_id", "category", known))
    differs = ~F.col("sent_value").eqNullSafe(F.col("listed_value"))
    mismatch = F.when(F.col("list") == "branch", "city mismatch").otherwise("category mismatch")
    issue = F.when(F.col("known").isNull(), F.concat(F.lit("unknown "), "list")).when(differs, mismatch)
    found = sent.join(listed, ["list", "code"], "left").withColumn("issue", issue).where("issue IS NOT NULL")
    return found.select(
        "issue", "code", "sent_value", "listed_value", "lines", "total_revenue", "first_sale_date", "last_sale_date"
    )


def branch_feed_completeness(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Per listed or selling branch: days with sales, days without, the longest gap and the days of silence since.

    The window runs over one row per branch and day.
    """
    data_end = sales.select(F.max("sale_date")).scalar()
    days = sales.groupBy("branch_id", "sale_date").agg(F.count("*").alias("lines"))
    following = F.lead("sale_date").over(Window.partitionBy("branch_id").orderBy("sale_date"))
    gap = F.coalesce(F.datediff(following, "sale_date") - 1, F.datediff(data_end, F.col("sale_date")))
    sent = days.withColumn("gap", gap).groupBy("branch_id").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count("*").alias("days_sent"),
        F.sum("gap").alias("missing_days"),
        F.max("gap").cast("long").alias("longest_gap"),
    )
    sent = sent.withColumn("silent_days", F.datediff(data_end, F.col("last_sale_date")).cast("long"))
    everyone = sent.join(branches.select("branch_id"), "branch_id", "full")
    return everyone.withColumn("days_sent", F.coalesce("days_sent", F.lit(0)).cast("long"))


#: Days after a month's last day for which its books stay open.
CLOSE_AFTER_DAYS = 2


def month_close_restatement(lines: DataFrame, close_after_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Each branch's monthly revenue as known when the month was closed, and what later lines changed.

    ``lines`` carry ``created_at`` as sent; those without one count as undated.
    """
    month = F.trunc("sale_date", "month")
    open_until = F.date_add(F.last_day("sale_date"), close_after_days)
    late = utc_date(F.col("created_at")) > open_until
    kind = F.when(F.col("created_at").isNull(), "undated").when(late, "late").otherwise("closed")
    summed = lines.withColumn("kind", kind).groupBy("branch_id", month.alias("month_start"))

    def revenue(of: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == of, F.col("revenue"))), F.lit(0)).cast("decimal(18,2)")

    months = summed.agg(
        revenue("closed").alias("closed_revenue"),
        F.count_if(F.col("kind") == "late").alias("late_lines"),
        revenue("late").alias("late_revenue"),
        revenue("undated").alias("undated_revenue"),
    )
    closed, changed = F.col("closed_revenue").cast("double"), F.col("late_revenue").cast("double")
    return months.withColumn("restated_pct", F.when(closed != 0, changed / closed * 100))
