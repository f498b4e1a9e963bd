import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions import columns as C


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_rounding_ties(spark):
    assert one(spark, C.ratio_half_up(F.lit(125), F.lit(1000), 2)) == 0.13
    assert one(spark, C.ratio_half_even(F.lit(125), F.lit(1000), 2)) == 0.12
    assert one(spark, C.ratio_half_even(F.lit(135), F.lit(1000), 2)) == 0.14
    assert one(spark, C.ratio_half_up(F.lit(-125), F.lit(1000), 2)) == -0.13
    assert one(spark, C.ratio_half_up(F.lit(1), F.lit(0), 2)) is None
    assert one(spark, C.ratio_half_up(F.lit(125), F.lit(-1000), 2)) == -0.13
    assert one(spark, C.ratio_half_even(F.lit(-125), F.lit(-1000), 2)) == 0.12
    assert one(spark, C.ratio_half_up(F.lit(1), F.lit(None).cast("long"), 2)) is None
    assert one(spark, C.ratio_half_up(F.lit(2675), F.lit(1000), 2)) == 2.68
    assert one(spark, C.ratio_half_even(F.lit(25), F.lit(10), 0)) == 2.0
    assert one(spark, C.ratio_half_even(F.lit(35), F.lit(10), 0)) == 4.0


def test_rounding_matches_exact_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

    pairs = [(n, d) for n in range(0, 400, 7) for d in (1, 3, 8, 16, 40, 125, 400)]
    df = spark.createDataFrame(pairs, "n long, d long").select(
        "n", "d", C.ratio_half_up(F.col("n"), F.col("d"), 2).alias("up"),
        C.ratio_half_even(F.col("n"), F.col("d"), 1).alias("even"),
    )
    for r in df.collect():
        q = Decimal(r["n"]) / Decimal(r["d"])
        assert r["up"] == float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert r["even"] == float(q.quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN))


def test_week_numbers(spark):
    cases = {
        dt.date(2024, 12, 30): ("53", 1, dt.date(2024, 12, 30)),
        dt.date(2025, 1, 1): ("00", 1, dt.date(2024, 12, 30)),
        dt.date(2023, 1, 1): ("00", 52, dt.date(2022, 12, 26)),
        dt.date(2024, 1, 1): ("01", 1, dt.date(2024, 1, 1)),
    }
    for day, (monday_week, iso, start) in cases.items():
        d = F.lit(day)
        assert one(spark, C.monday_week_text(d)) == monday_week
        assert one(spark, C.iso_week(d)) == iso
        assert one(spark, C.week_start(d)) == start


def test_date_validation(spark):
    good = ["2024-02-29", "2024-03-15", "2023-12-31"]
    bad = ["2024-02-30", "31/12/2023", "2024-3-15", " 2024-03-15", "2024-06-31 ", "N/A", "", "20240315",
           "2023-13-01", "2023-00-10", "2024/03/15", "TBD"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(
        "t", C.valid_iso_date(F.col("t")).alias("ok")
    ).collect()
    result = {r["t"]: r["ok"] for r in rows}
    assert all(result[t] for t in good)
    assert not any(result[t] for t in bad)
    assert one(spark, C.valid_iso_date(F.lit(None).cast("string"))) is False


def test_risk_labels(spark):
    df = spark.createDataFrame([(3, 1.0), (7, 1.0), (2, 1.0), (1, 0.0), (0, 0.0)], "s long, v double")
    labels = [r[0] for r in df.select(C.cover_risk(F.col("s"), F.col("v"))).collect()]
    assert labels == ["MEDIUM", "LOW", "HIGH", "LOW", "HIGH"]
    tiers = spark.createDataFrame([(9,), (10,), (24,), (25,), (49,), (50,)], "s long")
    assert [r[0] for r in tiers.select(C.stock_tier(F.col("s"))).collect()] == [
        "CRITICAL", "HIGH", "HIGH", "MEDIUM", "MEDIUM", "LOW"
    ]


def test_utc_helpers_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = C.utc_instant("2024-03-02 01:30:00")
        assert one(spark, C.utc_date(ts)) == dt.date(2024, 3, 2)
        assert one(spark, F.unix_seconds(ts)) == 1709343000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
