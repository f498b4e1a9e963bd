import os
import random

import pytest
import sentencepiece

from shelfwise.llm.pieces import Coder, Vocabulary, piece_ids

from .corpora import documents, texts


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_the_library(spark, model):
    rng = random.Random(8)
    odd = ["".join(rng.choices("abcdeéß日 本\n\t 😀xyz  0123.;'’\x00", k=rng.randint(0, 60))) for _ in range(2000)]
    rows = list(enumerate([*texts(), *odd, "   lead", "trail   ", " " * 40, "x" * 3000], 1))
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in piece_ids(documents(spark, rows), model).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        assert found[doc_id].ids == library.encode(text or ""), repr(text)[:80]
        assert found[doc_id].round_trip and found[doc_id].n_ids == len(found[doc_id].ids)


def test_space_mark_in_text_is_reported_and_empty_table_passes(spark, model):
    assert [r.round_trip for r in piece_ids(documents(spark, ["a▁b"]), model).collect()] == [False]
    assert piece_ids(documents(spark, []), model).count() == 0


def test_score_models_take_the_best_sum():
    pieces = ["<unk>", "▁", "a", "b", "ab", "▁a", "ba"]
    scores = [0.0, -2.5, -2.0, -2.0, -2.2, -3.1, -0.5]
    coder = Coder(Vocabulary(pieces, scores, {}, {0}, merges=False))
    rng = random.Random(1)

    def best(word):
        options = [(0.0, ())] if not word else []
        for i, p in enumerate(pieces[1:], 1):
            if word.startswith(p):
                score, ids = best(word[len(p) :])
                options.append((score + scores[i], (i, *ids)))
        return max(options)

    for _ in range(50):
        word = "▁" + "".join(rng.choices("ab", k=rng.randint(1, 8)))
        ids = coder.segment(word)
        assert "".join(pieces[i] for i in ids) == word
        assert abs(sum(scores[i] for i in ids) - best(word)[0]) < 1e-9
    assert coder.segment("▁zb") == (1, 0, 3)
