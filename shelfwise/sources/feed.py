"""The raw sale-line feed: reading, validation, quarantine and de-duplication.

A line is valid when its eight required fields are present and its sale date
is exactly ``YYYY-MM-DD`` naming a real day.  Lines repeating an id are exact
copies of one line, so keeping one copy of each validated row is the same as
keeping one row per id; it is done with a hash aggregate (map-side combine,
one shuffle by row hash), not a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import parse_iso_date, valid_iso_date
from shelfwise.sources.schemas import FACT_COLUMNS, MONEY, RAW_SALES, REQUIRED_FIELDS


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read raw sale lines from Parquet with the fixed feed schema."""
    return spark.read.schema(RAW_SALES).parquet(path)


def reject_reason(sale_date_text: Column | None = None) -> Column:
    """The first validation rule a raw line breaks, or null for a valid line.

    Rules in order: each required field non-null (``missing <field>``), then a
    real ``YYYY-MM-DD`` sale date (``bad sale_date``).
    """
    expr = None
    for field in REQUIRED_FIELDS:
        cond = F.col(field).isNull()
        label = f"missing {field}"
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    text = F.col("sale_date") if sale_date_text is None else sale_date_text
    return expr.when(~valid_iso_date(text), "bad sale_date")


def is_valid_line() -> Column:
    """True for a raw line that passes every rule."""
    cond = valid_iso_date(F.col("sale_date"))
    for field in REQUIRED_FIELDS:
        cond = cond & F.col(field).isNotNull()
    return cond


def sale_month() -> Column:
    """The month (``YYYY-MM``) of a valid raw line."""
    return F.substring("sale_date", 1, 7)


def typed_lines(raw: DataFrame, with_audit: bool = False) -> DataFrame:
    """Valid raw lines with typed columns, copies not yet removed.

    ``revenue`` becomes decimal(18,2) (exact cents) and ``sale_date`` a date.
    With ``with_audit`` the raw ``created_at`` (possibly null) and
    ``sale_month`` are kept too.
    """
    cols = [
        F.col("id"),
        F.col("branch_id"),
        F.col("city"),
        F.col("product_id"),
        F.col("category"),
        F.col("units_sold"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("stock_remaining"),
        parse_iso_date(F.col("sale_date")).alias("sale_date"),
    ]
    if with_audit:
        cols += [
            F.col("created_at"),
            sale_month().alias("sale_month"),
        ]
    return raw.where(is_valid_line()).select(*cols)


def valid_lines(raw: DataFrame, cluster_by: tuple[str, ...] = ("id",)) -> DataFrame:
    """One typed row per valid id: the input of every report.

    Columns: ``id`` and the eight business columns (see
    :data:`~shelfwise.sources.schemas.LINE_COLUMNS`).

    Lines are hashed by ``cluster_by``; validation and typing run wherever
    Spark places them around that one shuffle, de-duplication after it.
    Copies of an id agree on every column, so any clustering keeps them
    together: by ``id`` (the default) partitions are even whatever the key
    skew; by the series keys the per-series windows reuse the same shuffle.
    """
    return typed_lines(raw.repartition(*cluster_by)).distinct()


#: Order of the ranges that lines are dealt out by for the fact table.
STORED_ORDER = ("sale_month", "branch_id", "product_id", "id")


def valid_lines_with_audit(raw: DataFrame, load_time: Column | None = None) -> DataFrame:
    """One row per valid id in the fact-table layout, dealt out by range of :data:`STORED_ORDER`.

    Copies agree on every column, so they share a range, and a month's lines
    lie in neighbouring ranges: one shuffle serves both de-duplication and
    the table's partitions.  A null ``created_at`` becomes ``load_time``
    (default: the query's current timestamp), after de-duplication so all
    copies agree.
    """
    months = raw.where(is_valid_line()).withColumn("sale_month", sale_month())
    lines = typed_lines(months.repartitionByRange(*STORED_ORDER).distinct(), with_audit=True)
    stamp = F.current_timestamp() if load_time is None else load_time
    return lines.withColumn("created_at", F.coalesce(F.col("created_at"), stamp)).select(*FACT_COLUMNS)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Quarantine rows: one per distinct failing id with its first broken rule."""
    return (
        raw.select(
            F.col("id"),
            reject_reason().alias("reason"),
            F.col("sale_date").alias("raw_sale_date"),
            F.col("created_at"),
        )
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def conform_lines(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Every raw line (copies included) with typed values and its first broken rule.

    ``revenue`` becomes decimal(18,2) and ``sale_date`` a date (null when the
    text is not a valid day; the text is kept as ``raw_sale_date``);
    ``reject_reason`` is null for a valid line.  With ``strict`` the query
    fails on the first invalid line instead, naming the id and the rule.
    """
    reason = reject_reason()
    checked = reason
    if strict:
        message = F.concat(F.lit("invalid sale line "), F.col("id").cast("string"), F.lit(": "), reason)
        checked = F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(None).cast("string"))
    return raw.select(
        "id",
        "branch_id",
        "city",
        "product_id",
        "category",
        "units_sold",
        F.col("revenue").cast(MONEY).alias("revenue"),
        "stock_remaining",
        F.when(valid_iso_date(F.col("sale_date")), parse_iso_date(F.col("sale_date"))).alias("sale_date"),
        F.col("sale_date").alias("raw_sale_date"),
        "created_at",
        checked.alias("reject_reason"),
    )
