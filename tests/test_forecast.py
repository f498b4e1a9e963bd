"""Model checks: exact least squares, forest laws, importances, persistence and scenario scoring."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import features
from shelfwise.operators.features import FEATURES


def _synthetic(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.integers(0, 30, size=len(FEATURES)).astype(float)
        y = int(max(0, round(3 + x[7] * 0.8 + x[9] * 0.5 - x[0] + rng.normal(0, 2))))
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 300)
        rows.append((i, f"B{i % 3}", f"P{i % 5}", ["Toys", "Food"][i % 2], day, y, *[float(v) for v in x]))
    schema = "id long, branch_id string, product_id string, category string, sale_date date, units_sold long, " + \
        ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def _labels():
    return {"branch_id": ["B0", "B1", "B2"], "category": ["Food", "Toys"]}


def test_splits_are_stable(spark):
    ids = spark.range(20000).withColumnRenamed("id", "id")
    a = features.train_test_split(ids).where("is_test").count()
    b = features.train_test_split(ids.repartition(7)).where("is_test").count()
    assert a == b and abs(a / 20000 - 0.2) < 0.01
    days = spark.createDataFrame([(i, dt.date(2024, 1, 1) + dt.timedelta(days=i // 10)) for i in range(100)],
                                 "id long, sale_date date")
    split = features.chronological_split(days)
    assert split.where("is_test").agg(F.min("sale_date")).first()[0] == dt.date(2024, 1, 9)
    assert split.where("is_test").count() == 20
