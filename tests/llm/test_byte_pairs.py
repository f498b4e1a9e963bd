import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from shelfwise.llm.byte_pairs import NEVER, SPLIT, WIDTHS, Encoder, PairTable, byte_pair_ids, read_ranks
from shelfwise.llm.queries import byte_pair_report

from .corpora import documents, texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as file:
        ranks = read_ranks(file.read())
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    """Random texts of mixed scripts, and words around every width of the matrices."""
    rng = random.Random(8)
    mixed = ["".join(rng.choices("abcdeéß日 本\n\t 😀xyz  0123.;'’\x00\x1c", k=rng.randint(0, 60))) for _ in range(1500)]
    words = ["".join(rng.choices("etaoinsé", k=width + d)) for width in WIDTHS for d in (-1, 0, 1)]
    return [*texts(), *mixed, *words, "it's we'll", "x" * 3000, "ab" * 40_000, "<|endoftext|>", " " * 40]


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, path, library):
    rows = list(enumerate(odd_texts(), 1))
    found = {r.doc_id: r for r in byte_pair_ids(documents(spark, rows), path).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        assert found[doc_id].ids == library.encode_ordinary(text or ""), repr(text)[:80]
        assert found[doc_id].decoded == (text or "").encode()


def test_report_has_the_digests_of_ids_and_text(spark, scratch, library):
    rows = [(1, "Two words, été"), (2, None), (3, "Two words, été")]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    for r in byte_pair_report(spark, scratch).collect():
        text = dict(rows)[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_missing_ids_and_empty_table(spark, path):
    docs = documents(spark, [(None, "a b"), (4, "a b"), (4, "a b")]).selectExpr("*", "lang AS ids", "lang AS decoded")
    found = byte_pair_ids(docs, path).collect()
    assert sorted(str(r.doc_id) for r in found) == ["4", "4", "None"] and len({tuple(r.ids) for r in found}) == 1
    assert byte_pair_ids(documents(spark, []), path).count() == 0


def test_pairs_join_by_the_rank_of_their_bytes():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"xyz": 259}
    pairs = PairTable(ranks)
    a, b, c, x, y = (ord(letter) for letter in "abcxy")
    left, right = np.array([[a, b, 256, a], [x, y, -1, b]]), np.array([[b, c, c, 257], [y, x, a, -1]])
    assert pairs(left, right).tolist() == [[256, 257, 258, 258], [NEVER] * 4]
    ids, counts = Encoder(ranks, SPLIT).encode(["abcab", "", "xyz"])
    assert ids.tolist() == [258, 256, x, y, ord("z")] and counts.tolist() == [2, 0, 3]
