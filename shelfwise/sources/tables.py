"""A folder of Parquet tables, one ``<table>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import feed
from shelfwise.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Tables:
    """Readers for the retail tables below ``root``.

    ``sales()`` is the validated, de-duplicated view of the raw feed that all
    reports start from; the other readers return the lookup tables with
    their fixed schemas.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def raw_sales(self) -> DataFrame:
        return feed.read_feed(self.spark, self.path("branch_sales"))

    def sales(self, cluster_by: tuple[str, ...] = ("id",)) -> DataFrame:
        return feed.valid_lines(self.raw_sales(), cluster_by)

    def valid_copies(self) -> DataFrame:
        """Valid typed lines with copies still in: enough for distinct values, minima and maxima."""
        return feed.typed_lines(self.raw_sales())

    def branches(self) -> DataFrame:
        return self.read("branches")

    def products(self) -> DataFrame:
        return self.read("products")

    def month_factors(self) -> DataFrame:
        return self.read("month_factors")

    def forecast_scenarios(self) -> DataFrame:
        return self.read("forecast_scenarios")
