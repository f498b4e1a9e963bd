"""Numbers over range partitions against one window over all rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import numbering


def test_numbers_equal_those_of_one_window(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, *range(40), *[7] * 40]), rng.randint(0, 9)) for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, value long, amount long").repartition(5)
    by_value, by_row = Window.orderBy("value"), Window.orderBy("value", "id")
    found = numbering.with_row_number(table, ["value", "id"])
    found = numbering.with_rank(found, ["value"])
    found = numbering.with_running_total(found, ["value"], "amount")
    want = table.select(
        "*", F.row_number().over(by_row).alias("row_number"), F.rank().over(by_value).alias("rank"),
        F.sum("amount").over(by_value).alias("running_total"),
    )
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    assert "SinglePartition" not in found._jdf.queryExecution().executedPlan().toString()


def test_an_empty_table(spark):
    assert numbering.with_row_number(spark.range(0), ["id"]).collect() == []
