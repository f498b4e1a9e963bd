"""The reports over whole tables, against plain Python over the same rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from shelfwise.llm import queries

from .corpora import documents, texts

SPACE = " \t\n\x0b\f\r"
#: Invented addresses, numbers and card digits.
PERSONAL = [
    "mail a.b+c@ex-ample.co.uk or x@y, ip 10.0.0.255 and 10.0.0.256, call +1 (555) 010-4444!",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; +12 34 is short",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    return list(enumerate([*texts(n=25), *PERSONAL], 1))


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    pages = [(i, "http://example.com", t) for i, t in rows]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows], "doc_id long, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")
    items = spark.createDataFrame([(7, rows[3][1])], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def found(frame):
    return {tuple(r) for r in frame.collect()}


def test_repeated_lines(spark, tables, rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    docs = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            docs[key(line)].add(i)
    want = set()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(docs[key(line)]) < 10]
        want.add((i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    assert found(queries.repeated_line_report(spark, tables)) == want


def test_exact_duplicates(spark, tables, rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(f"[{SPACE}]", "", text or "")].append((-len(text or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], sha256(body)) for body, g in groups.items() for _, i in g}
    assert found(queries.exact_duplicate_report(spark, tables)) == want


def test_token_counts(spark, tables, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in rows}
    want = {(i, len((t or "").encode()), sizes[i], sizes[i] > 1024) for i, t in rows}
    assert found(queries.token_count_report(spark, tables)) == want


def test_web_archive(spark, tables, rows):
    last = {t or "": i for i, t in rows}
    want = set()
    for i, text in rows:
        data = (text or "").encode()
        again = len(data) >= 1000 and last[text] != i
        kind, to = ("revisit", last[text]) if again else ("response", None)
        want.add((i, len(data), hashlib.sha1(data).hexdigest(), kind, to))
    assert found(queries.web_archive_report(spark, tables)) == want


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, tables, rows):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) < 256 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(d := re.sub("[^0-9]", "", t)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(re.sub("[^0-9]", "", t)) <= 15),
    }
    reported = {r.doc_id: r for r in queries.personal_data_report(spark, tables).collect()}
    assert len(reported) == len(rows)
    for i, text in rows:
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, fits)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "") if fits(m[0])
        ]
        listed = [name for _, _, name in sorted(spans)]
        r, counts = reported[i], Counter(name.split(":")[0] for name in listed)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[kind] for kind in kinds)
        assert r.base_sha256 == sha256(",".join(listed)) and set(listed) <= set(filter(None, r.spans.split(",")))


def test_repeated_passages(spark, tables, rows):
    words = {i: re.findall(f"[^{SPACE}]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at : at + 13]), i)
    want = set()
    for i, own in words.items():
        gone = {at + j for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < i for j in range(13)}
        want.add((i, len(own), len(gone), sha256(" ".join(w for at, w in enumerate(own) if at not in gone))))
    assert found(queries.repeated_passage_report(spark, tables)) == want


def test_reports_that_pass_on_an_operators_result(spark, tables, rows):
    ids = {i for i, _ in rows}
    groups = {r.doc_id: r for r in queries.near_duplicate_report(spark, tables).collect()}
    assert set(groups) == ids and groups[26].component_id == groups[4].component_id == 4
    assert {(r.doc_id, r.item_id) for r in queries.benchmark_leak_report(spark, tables).collect()} >= {(4, 7), (26, 7)}
    pieces = queries.piece_id_report(spark, tables).collect()
    assert {r.doc_id for r in pieces} == ids and all(r.round_trip for r in pieces)
    scores = queries.quality_report(spark, tables).collect()
    assert {r.doc_id for r in scores} == ids and all(r.predicted == (r.score >= 0.3) for r in scores)
