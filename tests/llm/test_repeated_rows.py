"""Every operator on rows that come twice, on columns whose names it uses itself, and on empty tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.byte_pairs import byte_pair_ids
from shelfwise.llm.decontamination import benchmark_matches
from shelfwise.llm.exact_dedup import exact_duplicates
from shelfwise.llm.lexical_search import best_matches
from shelfwise.llm.line_dedup import drop_lines, line_bitmaps
from shelfwise.llm.passages import without_repeats
from shelfwise.llm.personal_data import personal_data
from shelfwise.llm.pieces import piece_ids
from shelfwise.llm.quality import quality_scores
from shelfwise.llm.simhash import near_duplicate_groups
from shelfwise.llm.token_counts import token_counts

from .corpora import documents, texts

CLASHING = (
    "anchor base begins bucket count doc fingerprint first id ids key kept label length line n part row score "
    "sample slot start term text_key words"
).split()


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def items_of(docs):
    return docs.filter("doc_id = 4").select(F.lit(7).cast("long").alias("item_id"), "text").distinct()


def labels_of(docs):
    return docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality")).distinct()


#: Operators that give each row the same result, whether others repeat it or not.
STEADY = {
    "benchmark matches": lambda docs: benchmark_matches(docs, items_of(docs)),
    "byte pairs": lambda docs: byte_pair_ids(docs, vocabulary("byte_bpe_50k.tiktoken")),
    "near duplicates": near_duplicate_groups,
    "passages": without_repeats,
    "personal data": personal_data,
    "pieces": lambda docs: piece_ids(docs, vocabulary("piece_bpe_32k.model")),
    "repeated lines": lambda docs: drop_lines(docs, line_bitmaps(docs)).select("row.doc_id", "kept", "n_lines", "n_dropped"),
    "token counts": lambda docs: token_counts(docs, vocabulary("byte_bpe_50k.json"), 1024),
}
OTHERS = {
    "exact duplicates": exact_duplicates,
    "lexical search": lambda docs: best_matches(docs, items_of(docs)),
    "quality": lambda docs: quality_scores(docs, labels_of(docs)),
}


@pytest.fixture(scope="module")
def docs(spark):
    # One row has no id.
    return documents(spark, [*enumerate(texts(n=20), 1), (None, "a row without an id")]).cache()


def found(frame):
    return Counter(map(str, frame.collect()))


@pytest.mark.parametrize("name", STEADY)
def test_repeated_rows_get_equal_results(docs, name):
    once, twice = found(STEADY[name](docs)), found(STEADY[name](docs.unionAll(docs)))
    assert once and twice == {row: 2 * n for row, n in once.items()}


def test_repeated_rows_count_as_copies(docs):
    sizes = {r.doc_id: r.group_size for r in exact_duplicates(docs).collect()}
    twice = exact_duplicates(docs.unionAll(docs)).collect()
    assert len(twice) == 2 * len(sizes) and all(r.group_size == 2 * sizes[r.doc_id] for r in twice)


def test_repeated_rows_get_one_score(docs):
    scores = quality_scores(docs.unionAll(docs), labels_of(docs)).collect()
    assert len(scores) == 2 * docs.count() == 2 * len({(r.doc_id, r.score) for r in scores})


@pytest.mark.parametrize("name", [*STEADY, *OTHERS])
def test_columns_with_names_in_use(docs, name):
    apply = {**STEADY, **OTHERS}[name]
    assert found(apply(docs.withColumns({c: F.lit("clash") for c in CLASHING}))) == found(apply(docs))


@pytest.mark.parametrize("name", [*STEADY, *OTHERS])
def test_empty_tables(docs, name):
    assert not found({**STEADY, **OTHERS}[name](docs.limit(0)))
