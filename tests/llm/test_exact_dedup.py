import hashlib
import re
from collections import defaultdict

from shelfwise.llm.exact_dedup import directory, exact_duplicates

from .corpora import documents, texts


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {
        (d, min(g)[1], len(g), d == min(g)[1], hashlib.sha256(body.encode()).hexdigest())
        for body, g in groups.items()
        for _, d in g
    }


def test_matches_brute_force(spark):
    rows = list(enumerate(texts(), 1))
    found = exact_duplicates(documents(spark, rows), bucket_rows=4, max_depth=6).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)


def test_empty_table_and_missing_ids(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
    found = exact_duplicates(documents(spark, [(None, "a b"), (4, "ab"), (4, "ab"), (None, None)])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found) == [
        ("4", "None", 3, False),
        ("4", "None", 3, False),
        ("None", "None", 1, True),
        ("None", "None", 3, True),
    ]


def test_directory_splits_full_buckets_only(spark):
    crowded = [(k << 40,) for k in range(100)]
    spread = [((1 << 63) - 1 - k,) for k in range(3)]
    slots = directory(spark.createDataFrame(crowded + spread, "key long"), bucket_rows=10, max_depth=8).collect()
    assert {(r.slot, r.bucket, r.pages) for r in slots} == {(0, 0, 10), (127, 64, 1)}


def test_copies_on_several_pages_are_one_group(spark):
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(1, 301)]
    found = exact_duplicates(documents(spark, rows), bucket_rows=5, max_depth=2).collect()
    assert {tuple(r) for r in found} == expected(rows)
