"""Streaming ingest: copies across micro-batches, late lines, quarantine, restart from the checkpoint."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import marts
from shelfwise.sources import feed
from shelfwise.streaming import ingest
from small import raw_lines


def _feed_rows():
    t = dt.datetime(2024, 3, 2, 1, 0)
    late = dt.datetime(2024, 6, 1, 1, 0)
    first = [
        (1, "B1", "Alpha", "P1", "Toys", 3, 30.0, 40, "2024-03-01", t),
        (2, "B1", "Alpha", "P1", "Toys", 5, 50.0, 20, "2024-03-02", t),
        (3, "B2", "Beta", "P2", "Food", 1, 9.99, 7, "2024-03-01", None),
        (4, "B2", "Beta", "P2", "Food", 1, 9.99, 7, "2024-02-30", t),
    ]
    second = [
        (2, "B1", "Alpha", "P1", "Toys", 5, 50.0, 20, "2024-03-02", t),  # copy of id 2
        (5, "B1", "Alpha", "P1", "Toys", 2, 20.0, 99, "2024-03-01", late),  # late, older day
        (4, "B2", "Beta", "P2", "Food", 1, 9.99, 7, "2024-02-30", t),  # copy of a reject
    ]
    third = [
        (6, "B1", "Alpha", "P1", "Toys", 7, 70.0, 11, "2024-03-02", late),
        (7, None, "Alpha", "P1", "Toys", 7, 70.0, 11, "2024-03-02", late),
        (1, "B1", "Alpha", "P1", "Toys", 3, 30.0, 40, "2024-03-01", t),  # copy of id 1
    ]
    return [first, second, third]


def _write_parts(spark, folder, parts, first=0):
    for i, rows in enumerate(parts, start=first):
        raw_lines(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_stage{i}")
        staged = [f for f in os.listdir(f"{folder}/_stage{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_stage{i}/{staged}", f"{folder}/part-{i:03d}.parquet")


def test_stream_ingest_resumes_and_writes_each_id_once(spark, scratch):
    src, out = f"{scratch}/feed", f"{scratch}/out"
    os.makedirs(src)
    parts = _feed_rows()
    _write_parts(spark, src, parts[:2])
    ingest.run_ingest(spark, src, out, file_glob="part-*.parquet", max_files_per_trigger=1)
    first_ids = sorted(r["id"] for r in ingest.fact_table(spark, ingest.StreamLayout(out)).collect())
    assert first_ids == [1, 2, 3, 5]

    _write_parts(spark, src, parts[2:], first=2)
    layout = ingest.run_ingest(spark, src, out, file_glob="part-*.parquet", max_files_per_trigger=1)
    fact = ingest.fact_table(spark, layout)
    assert sorted(r["id"] for r in fact.collect()) == [1, 2, 3, 5, 6]
    assert fact.where("id = 3").first()["created_at"] is not None
    rejects = {r["id"]: r["reason"] for r in ingest.quarantine_table(spark, layout).collect()}
    assert rejects == {4: "bad sale_date", 7: "missing branch_id"}

    every = raw_lines(spark, [r for p in parts for r in p])
    lines = feed.valid_lines(every)
    want = {
        (r["branch_id"], r["sale_date"]): (r["lines"], r["units"], r["revenue"])
        for r in lines.groupBy("branch_id", "sale_date").agg(
            F.count("*").alias("lines"), F.sum("units_sold").alias("units"), F.sum("revenue").alias("revenue")
        ).collect()
    }
    got = {
        (r["branch_id"], r["sale_date"]): (r["lines"], r["units"], r["revenue"])
        for r in ingest.daily_branch_totals(spark, layout).collect()
    }
    assert got == want
    stock = {(r["branch_id"], r["product_id"]): (r["last_id"], r["stock_remaining"])
             for r in ingest.latest_stock(spark, layout).collect()}
    batch = {(r["branch_id"], r["product_id"]): (r["last_id"], r["stock_remaining"])
             for r in marts.latest_stock(lines).collect()}
    assert stock == batch == {("B1", "P1"): (6, 11), ("B2", "P2"): (3, 7)}


def test_replayed_batch_changes_nothing(spark, scratch):
    out = f"{scratch}/out"
    layout = ingest.StreamLayout(out)
    parts = _feed_rows()
    for i, rows in enumerate(parts):
        ingest.process_batch(layout, raw_lines(spark, rows), i)
    before = sorted(ingest.fact_table(spark, layout).drop("created_at").collect())
    ingest.process_batch(layout, raw_lines(spark, parts[1]), 1)
    after = sorted(ingest.fact_table(spark, layout).drop("created_at").collect())
    assert before == after
    totals = sorted(ingest.daily_branch_totals(spark, layout).collect())
    ingest.process_batch(layout, raw_lines(spark, parts[2]), 2)
    assert sorted(ingest.daily_branch_totals(spark, layout).collect()) == totals


def _monthly_parts(batches, per_batch=6):
    """Batches of lines in two months, each with a copy of the batch before."""
    t, rows = dt.datetime(2024, 3, 2, 1, 0), []
    for b in range(batches):
        ids = range(b * per_batch, (b + 1) * per_batch)
        new = [(i, f"B{i % 3}", "Alpha", "P1", "Toys", i, 1.0 * i, 5, f"2024-0{i % 2 + 3}-01", t) for i in ids]
        rows.append(new + (rows[-1][:1] if rows else []))
    return rows


def _ids(spark, layout):
    return sorted(r["id"] for r in ingest.fact_table(spark, layout).collect())


def test_compaction_bounds_files_and_keeps_every_row_once(spark, scratch):
    layout, parts = ingest.StreamLayout(f"{scratch}/out"), _monthly_parts(7)
    for i, rows in enumerate(parts):
        ingest.process_batch(layout, raw_lines(spark, rows), i, compact_every=3)
        assert _ids(spark, layout) == list(range(6 * (i + 1)))
    assert all(r.data_files > 1 for r in ingest.month_files(spark, layout).collect())
    for _ in range(2):
        ingest.compact_all(spark, layout)
        months = ingest.month_files(spark, layout).collect()
        assert {(r.sale_month, r.lines, r.data_files) for r in months} == {("2024-03", 21, 1), ("2024-04", 21, 1)}
    ingest.process_batch(layout, raw_lines(spark, parts[6]), 6, compact_every=3)
    ingest.process_batch(layout, raw_lines(spark, parts[0]), 7, compact_every=3)
    assert _ids(spark, layout) == list(range(42))


def test_a_compaction_that_stops_before_its_manifest_is_done_again(spark, scratch, monkeypatch):
    layout, parts = ingest.StreamLayout(f"{scratch}/out"), _monthly_parts(4)
    for i, rows in enumerate(parts[:3]):
        ingest.process_batch(layout, raw_lines(spark, rows), i)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "_merged_months", stop)
        patch.setattr(ingest, "MANIFEST", "not a schema")
        with pytest.raises(Exception):
            ingest.compact(spark, layout, 2)
    assert os.listdir(layout.merged) and _ids(spark, layout) == list(range(18))
    ingest.process_batch(layout, raw_lines(spark, parts[3]), 3, compact_every=3)
    assert os.path.exists(f"{layout.manifests}/upto_batch=2/_SUCCESS") and _ids(spark, layout) == list(range(24))
