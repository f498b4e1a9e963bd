import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import line_dedup
from shelfwise.llm.line_dedup import drop_lines, line_bitmaps

from .corpora import documents, texts

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, keep_first):
    places = defaultdict(list)
    for doc_id, text in rows:
        for i, line in enumerate((text or "").split("\n")):
            places[line.strip(" \t\n\x0b\f\r").translate(FOLD)].append((doc_id, i))
    drop = set()
    for key, at in places.items():
        if key and len({d for d, _ in at}) >= min_docs:
            drop |= set(sorted(at)[int(keep_first) :])
    out = set()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for i, line in enumerate(lines) if (doc_id, i) not in drop]
        out.add((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_brute_force(spark, keep_first):
    rows = list(enumerate([*texts(), "x\nSHARED footer", "É\né"], 1))
    docs = documents(spark, rows)
    kept = drop_lines(docs, line_bitmaps(docs, min_docs=3, keep_first=keep_first))
    found = {(r.row.doc_id, r.n_lines, r.n_dropped, r.kept) for r in kept.collect()}
    assert found == expected(rows, 3, keep_first)


def test_repeated_rows_count_once_and_odd_columns_pass(spark):
    rows = [(1, "same line"), (1, "same line"), (2, "other"), (None, "same line"), (1, "different")]
    docs = documents(spark, rows).withColumn("dropped", F.lit("mine")).withColumn("kept", F.lit(7))
    found = drop_lines(docs, line_bitmaps(docs, min_docs=2)).collect()
    assert sorted((str(r.row.doc_id), r.row.text, r.kept, r.row.dropped) for r in found) == [
        ("1", "different", "different", "mine"),
        ("1", "same line", "", "mine"),
        ("1", "same line", "", "mine"),
        ("2", "other", "other", "mine"),
        ("None", "same line", "", "mine"),
    ]
    empty = documents(spark, [])
    assert drop_lines(empty, line_bitmaps(empty)).count() == 0


def test_digest_of_long_document_with_many_marked_lines(spark):
    text = "\n".join(f"line {i}" if i % 3 else "again" for i in range(1000))
    docs = documents(spark, [text, text.replace("line", "row")])
    kept = drop_lines(docs, line_bitmaps(docs, min_docs=2)).filter("row.doc_id = 1").first()
    want = "\n".join(f"line {i}" for i in range(1000) if i % 3)
    assert hashlib.sha256(kept.kept.encode()).digest() == hashlib.sha256(want.encode()).digest()


def test_one_pass_over_sorted_ranges_finds_first_occurrences(spark, monkeypatch):
    plans = []
    store = line_dedup.materialize
    monkeypatch.setattr(
        line_dedup, "materialize",
        lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df, name),
    )
    line_bitmaps(documents(spark, texts()))
    steps = re.findall(r"\b(SortAggregate|Sort|Window|Exchange \w+)\b", plans[1])
    assert steps == ["SortAggregate", "Sort", "Exchange hashpartitioning", "SortAggregate", "Window", "Sort", "Exchange rangepartitioning"]
