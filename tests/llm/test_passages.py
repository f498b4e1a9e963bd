import random

import pytest

from shelfwise.llm import passages
from shelfwise.llm.passages import without_repeats

from .corpora import documents, texts


def expected(rows, window):
    first = {}
    split = {d: (t or "").encode().split() for d, t in rows}
    for d in sorted(split):
        for i in range(len(split[d]) - window + 1):
            first.setdefault(tuple(split[d][i : i + window]), d)
    out = set()
    for d, words in split.items():
        gone = {
            i + j for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < d for j in range(window)
        }
        out.add((d, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("anchor_passages", [20_000, 2])
def test_matches_brute_force(spark, anchor_passages):
    rng = random.Random(21)
    rows = texts(n=40)
    passages = [" ".join(rng.choices("a bb ccc dddd e".split(), k=rng.randint(3, 30))) for _ in range(12)]
    rows += [" ".join(rng.choices(passages, k=rng.randint(1, 5))) for _ in range(80)]
    rows = list(enumerate(rows, 1))
    found = {tuple(r) for r in without_repeats(documents(spark, rows), anchor_passages=anchor_passages).collect()}
    assert found == expected(rows, 13)


@pytest.mark.parametrize("window", [2, 17])
def test_windows_must_fit_the_index(spark, window):
    with pytest.raises(ValueError, match="3 to 16 words"):
        without_repeats(documents(spark, ["a b c"]), window=window)


def test_no_index_gathers_a_line_that_many_documents_share(spark, monkeypatch):
    line = " ".join(f"word{i}" for i in range(13))
    rows = [(d, f"{' '.join(f'a{d}x{i}' for i in range(9))} {line} {' '.join(f'b{d}x{i}' for i in range(9))}") for d in range(60)]
    search, largest = passages.search_passages, []

    def watched(units, window):
        largest.append(max((r["count"] for r in units.groupBy(units.columns[0]).count().collect()), default=0))
        return search(units, window)

    monkeypatch.setattr(passages, "search_passages", watched)
    found = {tuple(r) for r in without_repeats(documents(spark, rows), anchor_passages=5).collect()}
    assert found == expected(rows, 13)
    assert largest and max(largest) <= 5


def test_odd_rows(spark):
    assert without_repeats(documents(spark, [])).count() == 0
    text = " ".join(map(str, range(20)))
    rows = [(None, text), (4, text), (4, text), (4, "x " + text), (9, text), (2, None)]
    found = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in without_repeats(documents(spark, rows)).collect())
    assert found == [("2", 0, 0), ("4", 20, 0), ("4", 20, 0), ("4", 21, 0), ("9", 20, 20), ("None", 20, 0)]
