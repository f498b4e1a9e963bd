"""Documents that hold passages of a benchmark, also slightly edited ones."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import whole_texts

WORD = re.compile(r"[^\W_]+")
MATCH = "doc_id long, item_id long, start long, end long, edits long, similarity double"
#: Row of the text, item id, first word, end word, edits and similarity.
Passage = tuple[int, int, int, int, int, float]
#: Embedded positions that make up one key.
SAMPLED = 2


def allowed_edits(words: int, similarity: float) -> int:
    return int(words * (1 - similarity) + 1e-9)


def embed(tokens: np.ndarray, starts: np.ndarray, turns: np.ndarray, steps: int) -> Iterator[np.ndarray]:
    """The random-walk embedding: at each step the walk's word, for all starts and walks at once.

    A walk stays on its word or goes on to the next, as a random bit of the
    word for that step says.  After an edit two walks soon meet again, so a
    few edits change few steps.
    """
    at = np.repeat(starts[None, :], len(turns), axis=0)
    bits, rows = turns.ravel(), np.arange(len(turns))[:, None] * turns.shape[1]
    for step in range(steps):
        word = tokens.take(at)
        yield word
        at += (bits.take(word + rows) >> np.uint64(step % 64) & np.uint64(1)).view(np.int64)


def edit_ends(pattern: list[int], text: list[int]) -> list[int]:
    """Fewest word edits between the pattern and any part of the text that ends at each position (bit-parallel)."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    at: dict[int, int] = {}
    for i, word in enumerate(pattern):
        at[word] = at.get(word, 0) | 1 << i
    plus, minus, score, scores = full, 0, size, []
    for word in text:
        equal = at.get(word, 0)
        across = equal | minus
        down = ((equal & plus) + plus ^ plus) | equal
        more, less = minus | ~(down | plus) & full, plus & down
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        plus, minus = less | ~(across | more) & full, more & across
        scores.append(score)
    return scores


@dataclass
class PassageIndex:
    """Benchmark items under sampled positions of their embeddings."""

    ids: list[int]
    items: list[list[int]]
    vocabulary: dict[str, int]
    similarity: float
    recall: float

    def __post_init__(self) -> None:
        rng = np.random.default_rng(7)
        sizes = [len(i) for i in self.items]
        self.longest = max(sizes)
        # Edits leave at least one run of this many words as it was.
        self.run = min((n - (k := allowed_edits(n, self.similarity))) // (k + 1) for n in sizes)
        runs = [(j, *i[j : j + self.run]) for i in self.items for j in range(len(i) - self.run + 1)]
        places, *words = np.array(runs, np.int64).T
        self.runs, which = np.unique(self.run_keys(np.stack(words)), return_inverse=True)
        # Where in an item each run may stand, as far as edits before it may move it.
        slack = allowed_edits(self.longest, self.similarity)
        self.least, self.most = np.full(len(self.runs), self.longest), np.zeros(len(self.runs), np.int64)
        np.minimum.at(self.least, which, places - slack)
        np.maximum.at(self.most, which, places + slack)
        self.distinct = [set(i) for i in self.items]
        self.classes = sorted({self.size_class(n) for n in sizes})
        self.steps = 1 + max(map(self.span, self.classes))
        walks = self.walks_needed(rng)
        self.turns = self.random_turns(rng, walks)
        self.sampled = {c: rng.integers(0, self.span(c), (walks, SAMPLED)) for c in self.classes}
        tokens, starts = self.joined(self.items)
        keys = {c: self.keys(tokens, starts, c) for c in self.classes}
        self.tables = {}
        for c in self.classes:
            own = np.array([i for i, n in enumerate(sizes) if self.size_class(n) == c])
            table = keys[c][:, own]
            order = np.argsort(table, axis=1, kind="stable")
            self.tables[c] = np.take_along_axis(table, order, axis=1), own[order]

    def random_turns(self, rng: np.random.Generator, walks: int) -> np.ndarray:
        """64 random bits for each walk and word; word 0 stands for all that no item has."""
        return rng.integers(0, (1 << 64) - 1, (walks, len(self.vocabulary) + 1), np.uint64, endpoint=True)

    @staticmethod
    def size_class(words: int) -> int:
        return int(math.log(words, 1.5))

    @staticmethod
    def span(size_class: int) -> int:
        """Steps that lead through the shortest item of a class: walks move on every second step."""
        return max(2, int(2 * 1.5**size_class * 0.9))

    @staticmethod
    def run_keys(words: np.ndarray) -> np.ndarray:
        key = np.zeros(words.shape[1], np.uint64)
        for word in words.astype(np.uint64):
            key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        return key

    def joined(self, sequences: list) -> tuple[np.ndarray, np.ndarray]:
        """All sequences in one array with room between them, and where each begins."""
        room = np.zeros(self.steps + self.longest, np.int64)
        starts = np.cumsum([0, *(len(s) + len(room) for s in sequences)])
        return np.concatenate([room[:0], *(x for s in sequences for x in (np.asarray(s, np.int64), room))]), starts[:-1]

    def walks_needed(self, rng: np.random.Generator) -> int:
        """Walks that find a passage with the most edits allowed at the target recall, by trial on the items."""
        agree = []
        for i in rng.integers(0, len(self.items), 60):
            item = self.items[i]
            other = list(item)
            for _ in range(allowed_edits(len(item), self.similarity)):
                at = int(rng.integers(0, len(other)))
                kind = rng.integers(0, 3)
                other[at : at + (kind != 0)] = [] if kind == 1 else [0]
            turns = self.random_turns(rng, 20)
            tokens, starts = self.joined([item, other])
            span = self.span(self.size_class(len(item)))
            words = np.stack(list(embed(tokens, starts, turns, span)))
            same = (words[:, :, 0] == words[:, :, 1]).mean(axis=0)
            agree.append((same**SAMPLED).mean())
        hit = max(float(np.quantile(agree, 0.1)), 0.02)
        return max(1, math.ceil(math.log(1 - self.recall) / math.log(1 - min(hit, 0.999))))

    def keys(self, tokens: np.ndarray, starts: np.ndarray, *classes: int) -> np.ndarray:
        return self.all_keys(tokens, starts, classes)[classes[0]]

    def all_keys(self, tokens: np.ndarray, starts: np.ndarray, classes: tuple[int, ...]) -> dict[int, np.ndarray]:
        """For each class a key per walk and start, from the words at the class's sampled steps."""
        found = {c: np.zeros((SAMPLED, len(self.turns), len(starts)), np.int64) for c in classes}
        last = max(int(self.sampled[c].max()) for c in classes)
        for step, word in enumerate(embed(tokens, starts, self.turns, last + 1)):
            for c in classes:
                walk, place = np.nonzero(self.sampled[c] == step)
                found[c][place, walk] = word[walk]
        # Key zero, which matches nothing, stands for samples outside of items.
        return {
            c: self.run_keys(f.reshape(SAMPLED, -1)).reshape(f.shape[1:]) * (f > 0).all(axis=0) for c, f in found.items()
        }

    def candidates(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows' starts and items whose keys agree in some walk, each pair once and in order."""
        size = len(tokens) - self.run + 1
        if size < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        known = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(tokens > 0, self.run).all(axis=1))
        keys = self.run_keys(np.stack([tokens[known + j] for j in range(self.run)]))
        place = np.minimum(np.searchsorted(self.runs, keys), len(self.runs) - 1)
        hit = self.runs[place] == keys
        known, place = known[hit], place[hit]
        near = np.zeros(len(tokens) + 1, np.int32)
        np.add.at(near, np.clip(known - self.most[place], 0, len(tokens)), 1)
        np.add.at(near, np.clip(known - self.least[place] + 1, 0, len(tokens)), -1)
        starts = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (tokens > 0))
        found = [np.zeros(0, np.int64)]
        for first in range(0, len(starts), 4096):
            part = starts[first : first + 4096]
            for c, keys in self.all_keys(tokens, part, tuple(self.classes)).items():
                table, items = self.tables[c]
                for own, ids, key in zip(table, items, keys):
                    lo = np.searchsorted(own, key, "left")
                    hit = np.flatnonzero((own.take(lo, mode="clip") == key) & (key > 0))
                    lo = lo[hit]
                    many = np.searchsorted(own, key[hit], "right") - lo
                    # Each hit's places in the table, one after the other.
                    place = np.arange(many.sum()) + np.repeat(lo - np.cumsum(many) + many, many)
                    found.append(np.repeat(part[hit], many) * len(self.items) + ids[place])
        return np.divmod(np.unique(np.concatenate(found)), len(self.items))

    def matches(self, tokens: list[int], candidates: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
        """Checks candidates of one document: item, first and end word, edits of each passage."""
        regions: dict[int, list[list[int]]] = {}
        for start, item in sorted(candidates):
            size = len(self.items[item])
            slack = allowed_edits(size, self.similarity)
            lo, hi = max(0, start - slack), start + size + 2 * slack
            own = regions.setdefault(item, [])
            if own and lo <= own[-1][1]:
                own[-1][1] = hi
            else:
                own.append([lo, hi])
        for item, spans in regions.items():
            pattern = self.items[item]
            most = allowed_edits(len(pattern), self.similarity)
            while spans:
                lo, hi = spans.pop()
                # Each word of the item that the region lacks takes an edit.
                if len(self.distinct[item].difference(tokens[lo:hi])) > most:
                    continue
                scores = edit_ends(pattern, tokens[lo:hi])
                if not scores or (edits := min(scores)) > most:
                    continue
                end = lo + scores.index(edits) + 1
                back = edit_ends(pattern[::-1], tokens[lo:end][::-1])
                start = end - 1 - back.index(min(back))
                yield item, start, end, edits
                # Other copies in the region, before or after, are passages of their own.
                spans += [[lo, start], [end, hi]]

    def search(self, texts: list[list[str]]) -> Iterator[Passage]:
        """Passages of the items in texts given as their words."""
        code = self.vocabulary.get
        coded = [[code(word, 0) for word in words] for words in texts]
        tokens, starts = self.joined(coded)
        found: dict[int, list[tuple[int, int]]] = {}
        begins, items = self.candidates(tokens)
        rows = np.searchsorted(starts, begins, "right") - 1
        for row, start, item in zip(rows.tolist(), (begins - starts[rows]).tolist(), items.tolist()):
            found.setdefault(row, []).append((start, item))
        for row, candidates in sorted(found.items()):
            for item, first, end, edits in self.matches(coded[row], candidates):
                yield row, self.ids[item], first, end, edits, 1 - edits / len(self.items[item])


@dataclass
class ShortItems:
    """Items too short for edits: ids by words, and the lengths of the items that begin with a word."""

    ids: dict[tuple[str, ...], list[int]]
    lengths: dict[str, set[int]]

    def matches(self, words: list[str]) -> Iterator[tuple[tuple[str, ...], int]]:
        """Items that stand in a text word for word, and where; copies of an item don't overlap."""
        free: dict[tuple[str, ...], int] = {}
        for at, word in enumerate(words):
            for size in self.lengths.get(word, ()):
                item = tuple(words[at : at + size])
                if item in self.ids and at >= free.get(item, 0):
                    free[item] = at + size
                    yield item, at

    def search(self, texts: list[list[str]]) -> Iterator[Passage]:
        for row, words in enumerate(texts):
            for item, at in self.matches(words):
                yield from ((row, item_id, at, at + len(item), 0, 1.0) for item_id in self.ids[item])


def indexes(
    benchmark: DataFrame, block_bytes: int, min_words: int, similarity: float, recall: float
) -> Iterator[PassageIndex | ShortItems]:
    """Indexes of at most about ``block_bytes`` of items each, so that each is safe to broadcast."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_bytes)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        every = [(r.item_id, found) for r in rows if (found := WORD.findall(r.text.lower()))]
        short = ShortItems({}, {})
        for item, found in every:
            if len(found) < min_words:
                short.ids.setdefault(tuple(found), []).append(item)
                short.lengths.setdefault(found[0], set()).add(len(found))
        if short.ids:
            yield short
        words = [(item, found) for item, found in every if len(found) >= min_words]
        if words:
            vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for _, found in words for w in found), 1)}
            coded = [[vocabulary[w] for w in found] for _, found in words]
            yield PassageIndex([i for i, _ in words], coded, vocabulary, similarity, recall)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    recall: float = 0.99,
    min_words: int = 8,
    block_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Finds the passages of whole documents that equal a benchmark item but for a few words.

    Words are compared without case and punctuation.  A passage matches if
    its word edit distance to the item is at most ``1 - similarity`` of the
    item's words.  Windows the size of an item are embedded so that few edits
    change few positions; windows and items that agree at sampled positions in
    any of several random walks are compared exactly.  The number of walks
    follows from ``recall`` for passages with the most edits allowed; those
    with fewer are found more surely.

    Returns one row per passage: doc_id, item_id, start and end (code points),
    edits and similarity.  Clean documents have no rows.  Null texts and items
    hold nothing; items of fewer than ``min_words`` words match only word for
    word.  Rows that repeat an id or a whole row are searched like any other.
    ``similarity`` must be above 0.5: below, edits could change every word
    that ties a passage to its item.

    The benchmark is indexed in blocks of ``block_bytes``, which all tasks
    get.  Every text is read and split into words once, whatever their number.
    """
    if not 0.5 < similarity <= 1:
        raise ValueError("similarity must be above 0.5 and at most 1")
    share = docs.sparkSession.sparkContext.broadcast
    blocks = [share(index) for index in indexes(benchmark, block_bytes, min_words, similarity, recall)]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, rows = [WORD.findall(text.lower()) for text in frame["text"]], []
            for block in blocks:
                places: dict[int, list[tuple[int, int]]] = {}
                for row, item, first, end, edits, alike in block.value.search(texts):
                    text = frame["text"].iloc[row]
                    if row not in places:
                        places[row] = [m.span() for m in WORD.finditer(text)]
                    spans = places[row]
                    # Lower-casing can change the number of words; then the whole text is the place.
                    place = (spans[first][0], spans[end - 1][1]) if len(spans) == len(texts[row]) else (0, len(text))
                    rows.append((frame["doc_id"].iloc[row], item, *place, edits, alike))
            made = pd.DataFrame(rows, columns=[c.split()[0] for c in MATCH.split(", ")])
            yield made.astype({"doc_id": "Int64", "item_id": "Int64"})

    texts = whole_texts(docs, id_col, text_col).select(F.col("doc_id").cast("long"), "text")
    return texts.mapInPandas(search, MATCH)
