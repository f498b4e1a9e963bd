import os

import pytest
from tokenizers import Tokenizer

from shelfwise.llm.token_counts import pieces, token_counts

from .corpora import documents, texts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_those_of_whole_texts(spark, vocabulary):
    rows = list(enumerate([*texts(), "a<|endoftext|>b" * 9000, "  x \n\n  y" * 9000, " " * 90_000, None], 1))
    tokenizer = Tokenizer.from_file(vocabulary)
    want = {
        (d, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False)), n > 100)
        for d, t in rows
    }
    assert {tuple(r) for r in token_counts(documents(spark, rows), vocabulary, limit=100).collect()} == want
    assert token_counts(documents(spark, []), vocabulary, limit=100).count() == 0


def test_pieces_join_to_the_text():
    text = "ab  cd \n e" * 50
    cut = list(pieces(text, size=7))
    assert "".join(cut) == text and len(cut) > 20
    assert all(p[0] == " " and not q[-1].isspace() for q, p in zip(cut, cut[1:]))
