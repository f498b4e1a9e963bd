import random
import re

from pyspark.sql import functions as F

from shelfwise.llm.personal_data import FORMATS, personal_data, running_totals

from .corpora import documents, texts

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    numbers = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(numbers))]
        return 14 <= len(numbers) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(numbers) <= 15


def expected(text):
    found = [
        (m.start(), n, m.end())
        for n, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]
    return sorted(found)


def test_base_spans_match_plain_expressions(spark):
    # Made-up scraps of addresses and numbers, glued together at random.
    rng = random.Random(9)
    scraps = ["a.b@c.de", "@", ".", "x_", "-", " ", "+1 (555) 010-9999", "10.0.0.1", "256.1.1.1", "4111 1111 1111 1111", "7", "é", "😀", "\n", "+"]
    rows = ["".join(rng.choices(scraps, k=rng.randint(1, 14))) for _ in range(1500)]
    rows += texts() + ["a" * 200_000 + "@", "1" * 100_000, "a@b" + ".c" * 30_000, "u@v.w " * 3000, "+1(" * 20_000]
    found = {r.doc_id: r.base for r in personal_data(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, text in enumerate(rows, 1):
        if len(text or "") < 100_000:
            assert [tuple(s) for s in found[doc_id]] == expected(text), text[:200]
        else:
            assert found[doc_id] == []


def test_contexts_reveal_unseen_identifiers(spark):
    # Invented addresses and numbers; those after the first 60 rows have forms that the formats miss.
    rows = [f"please mail user{i}@example.com today" for i in range(30)]
    rows += [f"the phone +1-555-010-{1000 + i} is free" for i in range(30)]
    rows += ["please mail user77@intranet today", "nothing at user78@intranet", "my phone 1-555-010-4444, or", "in 1-555-010-4444"]
    found = {r.doc_id: r for r in personal_data(documents(spark, [*rows, None])).collect()}
    assert [[tuple(s) for s in found[i].all_spans] for i in range(61, 66)] == [[(12, 0, 27)], [], [(9, 3, 23)], [], []]
    assert all(found[i].base == [] for i in range(61, 66))
    assert all(found[i].all_spans == found[i].base and len(found[i].base) == 1 for i in range(1, 61))


def test_contexts_reach_over_white_space_long_words_and_grouped_numbers(spark):
    # Invented numbers; those after the first 60 rows lack the country code or its plus.
    link = "https://example.com/a/long/way/to/the/contact/page"
    rows = [f"please call +1 (743) 555-{3000 + i} now" for i in range(30)]
    rows += [f"{link} +1-555-010-{1000 + i} is free" for i in range(30)]
    new = ["call (743) 555-3824, or", "call  (743) 555-3825", "call:\r\n call\r\n\t1 (743) 555-3826", f"{link} 1-555-010-4444", "in (743) 555-3827"]
    found = {r.doc_id: r for r in personal_data(documents(spark, rows + new)).collect()}
    spans = [[text[s.start : s.end] for s in found[i].all_spans] for i, text in enumerate(new, 61)]
    assert spans == [["(743) 555-3824"], ["(743) 555-3825"], ["1 (743) 555-3826"], ["1-555-010-4444"], []]
    assert all(found[i].all_spans == found[i].base and len(found[i].base) == 1 for i in range(1, 61))


def test_empty_and_repeated_rows(spark):
    assert personal_data(documents(spark, [])).count() == 0
    found = personal_data(documents(spark, [(1, "a@b.cc"), (1, "a@b.cc"), (None, "a@b.cc"), (1, None)])).collect()
    assert sorted(len(r.base) for r in found) == [0, 1, 1, 1]
    assert list(FORMATS) == list(PLAIN)


def test_running_totals_over_several_blocks(spark):
    row = spark.range(1).select(running_totals(F.sequence(F.lit(1), F.lit(1000))).alias("t")).first()
    assert row.t == [n * (n + 1) // 2 for n in range(1, 1001)]
