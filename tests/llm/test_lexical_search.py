import math
import random
import re
from collections import Counter

import pytest

from shelfwise.llm import lexical_search
from shelfwise.llm.lexical_search import best_matches

from .corpora import documents, sentence, texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items, k):
    """Scores of every document for every item, one by one."""
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in rows]
    n_docs, length = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    best = set()
    for item_id, text in items:
        scored = []
        for doc_id, counts in docs:
            m = 25 + (75 * sum(counts.values()) * n_docs) // length
            held = [t for t in terms(text) if counts[t]]
            scored.append((-sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in held), doc_id))
        ranked = sorted(s for s in scored if s[0] < 0)[:k]
        best |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(ranked, 1)}
    return best


@pytest.mark.parametrize("block_docs, bundle_items", [(4_000, 256), (20, 3)])
def test_matches_brute_force(spark, monkeypatch, block_docs, bundle_items):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", bundle_items)
    rng = random.Random(12)
    rows = list(enumerate([*texts(n=150), *["Same TEXT été"] * 30], 1))
    items = [(i, sentence(rng, rng.randint(1, 30))) for i in range(8)] + [(8, None), (9, "..."), (10, "same same text")]
    found = best_matches(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert {tuple(r) for r in found.collect()} == expected(rows, items, 10)


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, "red fox", 0), (1, "red fox", 0), (None, "owl", 0)], "item_id long, text string, doc_id int")
    docs = documents(spark, [(None, "red fox"), (4, "red fox"), (4, "red fox"), (5, "a grey owl"), (6, None), (7, "b")])
    found = best_matches(docs, items).collect()
    assert sorted((str(r.item_id), r.rank, r.doc_id) for r in found) == [("1", 1, 4), ("1", 2, 4), ("None", 1, 5)]
    assert best_matches(documents(spark, []), items).count() == 0
    assert best_matches(docs, items.limit(0)).count() == 0
