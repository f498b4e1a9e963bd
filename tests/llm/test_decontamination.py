import random

import numpy as np
import pytest

from shelfwise.llm.decontamination import PassageIndex, allowed_edits, benchmark_matches, edit_ends

from .corpora import documents, texts

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def invented(rng, n):
    return ["".join(rng.choices(LETTERS, k=rng.randint(2, 7))) for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.choice([0, 1])] = rng.choice([[], ["changed"]])
    return words


def test_finds_edited_passages_and_leaves_clean_texts(spark):
    rng = random.Random(11)
    items = [invented(rng, rng.randint(12, 60)) for _ in range(60)]
    rows, planted = [], {}
    for i, item in enumerate(items):
        passage = edited(rng, item, rng.randint(0, allowed_edits(len(item), 0.8)))
        around = invented(rng, 80), invented(rng, rng.choice([0, 70]))
        text = " ".join([*around[0], *passage, *around[1]])
        rows.append(text.upper().replace(" ", ", ") if i % 3 == 0 else text)
        planted[i + 1] = i
    clean = len(rows)
    rows += [" ".join(invented(rng, 200)) for _ in range(40)] + texts()
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(98, None), (99, "a b")], "item_id long, text string")
    found = benchmark_matches(documents(spark, rows), bench).collect()
    assert {r.doc_id for r in found} <= set(range(1, clean + 1))
    hit = {(r.doc_id, r.item_id) for r in found}
    assert hit <= set(planted.items()) and len(hit) >= 0.95 * len(planted)
    assert all(r.similarity >= 0.8 for r in found)


def test_reports_the_place_of_each_copy(spark):
    passage = "one red fox ran over nine old hills before noon today"
    text = f"É start. {passage}! And again: {passage.title()}."
    bench = spark.createDataFrame([(5, passage)], "item_id long, text string")
    found = benchmark_matches(documents(spark, [(None, text), (3, "")]), bench).collect()
    assert sorted(text[r.start : r.end].lower() for r in found) == [passage, passage]
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(None, 5, 0)}


def test_reports_an_edited_copy_before_an_exact_one(spark):
    passage = "one red fox ran over nine old hills before noon today"
    text = f"{passage.replace('red', 'blue').replace('old', 'new')} {passage} {passage.replace('noon', 'dawn')}"
    bench = spark.createDataFrame([(5, passage)], "item_id long, text string")
    found = benchmark_matches(documents(spark, [text]), bench).collect()
    assert [r.edits for r in sorted(found, key=lambda r: r.start)] == [2, 0, 1]


def test_short_items_match_word_for_word(spark):
    text = "So: who wrote Hamlet? Nobody knows who wrote hamlets."
    bench = spark.createDataFrame([(5, "Who wrote Hamlet?"), (6, "who wrote it"), (7, "?")], "item_id long, text string")
    found = benchmark_matches(documents(spark, [text, "who wrote"]), bench).collect()
    assert [(r.doc_id, r.item_id, text[r.start : r.end], r.edits) for r in found] == [(1, 5, "who wrote Hamlet", 0)]


def test_blocks_of_a_benchmark_find_what_one_index_finds(spark):
    rng = random.Random(3)
    items = [invented(rng, rng.randint(3, 40)) for _ in range(30)]
    rows = [" ".join([*invented(rng, 9), *item, *invented(rng, 9)]) for item in items]
    docs = documents(spark, [*rows, rows[0]])
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] * 2, "item_id long, text string")
    whole, blocks = (benchmark_matches(docs, bench, block_bytes=b).collect() for b in (1 << 20, 700))
    assert sorted(whole) == sorted(blocks) and {(i + 1, i) for i in range(30)} | {(31, 0)} == {r[:2] for r in whole}


def test_low_similarities_are_refused(spark):
    bench = spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string")
    with pytest.raises(ValueError, match="similarity"):
        benchmark_matches(documents(spark, ["a"]), bench, similarity=0.5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(documents(spark, ["some text"]), none).count() == 0
    bench = spark.createDataFrame([(1, "one red fox ran over nine old hills")], "item_id long, text string")
    assert benchmark_matches(documents(spark, []), bench).count() == 0


def test_edit_distances_equal_the_table_method():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.randint(0, 3) for _ in range(rng.randint(1, 9))] for _ in range(2))
        row = list(range(len(a) + 1))
        want = []
        for x in b:
            new = [0]
            for i, y in enumerate(a, 1):
                new.append(min(new[-1] + 1, row[i] + 1, row[i - 1] + (x != y)))
            row = new
            want.append(row[-1])
        assert edit_ends(a, b) == want


def test_a_window_that_many_walks_find_is_one_candidate():
    item = list(range(1, 13))
    index = PassageIndex([7], [item], {str(word): word for word in item}, 0.8, 0.99)
    tokens, _ = index.joined([[0] * 5 + item + [0] * 5 + item])
    starts, items = index.candidates(tokens)
    assert {5, 22} <= set(starts.tolist()) and set(items.tolist()) == {0}
    assert (np.diff(starts) > 0).all()
