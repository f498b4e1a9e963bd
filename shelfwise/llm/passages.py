"""Passages that earlier documents hold too, found with FM-indexes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import whole_texts
from shelfwise.session import materialize, temporary_stages

ANCHOR_WORDS = 3
#: The longest window: indexes sort by so many words.
MOST_WORDS = 16
#: Words that one index holds, but for the last anchor's passages.
INDEX_WORDS = 400_000
ANCHORED = "anchor long, passage long, doc_id long, text_key long, start int, words int"
UNIT = "anchor long, passage long, shift int, text binary, first_doc long"
FOUND = "anchor long, passage long, shift int, first_docs array<long>"


def column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def joined_words(text: str) -> tuple[bytes, np.ndarray]:
    """A text's words joined by single spaces, and where each begins; one more offset ends the last."""
    joined = b" ".join(text.encode("utf-8", "replace").split())
    if not joined:
        return joined, np.zeros(1, np.int64)
    return joined, np.r_[0, np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")) + 1, len(joined) + 1]


def word_marks(joined: bytes, offsets: np.ndarray) -> np.ndarray:
    """A number for each word from its first eight bytes and its length."""
    eights = np.ndarray(len(joined), "<u8", joined + bytes(8), strides=(1,))
    sizes = np.diff(offsets) - 1
    beyond = 8 * (8 - np.minimum(sizes, 8))
    return (eights[offsets[:-1]] << beyond.astype(np.uint64)) + sizes.astype(np.uint64)


def anchored(joined: bytes, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts a text into passages that hold each of its windows once: anchor, start and number of words.

    A window's anchor is the run of ANCHOR_WORDS words in it with the largest
    hash.  Neighbouring windows with the same anchor form a passage.  Equal
    windows have equal anchors wherever they stand, so they meet under the
    anchor, while runs of several words seldom meet by chance.
    """
    word = word_marks(joined, offsets)
    order = np.zeros(len(word) - ANCHOR_WORDS + 1, np.uint64)
    for i in range(ANCHOR_WORDS):
        order = (order ^ word[i : i + len(order)]) * np.uint64(0x9E3779B97F4A7C15)
        order ^= order >> np.uint64(32)
    at = np.arange(len(word) - window + 1)
    most = order[: len(at)].copy()
    for i in range(1, window - ANCHOR_WORDS + 1):
        there = order[i : i + len(at)]
        larger = there > most
        np.copyto(most, there, where=larger)
        np.copyto(at, np.arange(i, i + len(at)), where=larger)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    size = np.diff(np.r_[first, len(at)]) + window - 1
    return order[at[first]].view(np.int64), first, size


class FMIndex:
    """Finds runs of up to 16 words in a sequence by backward search.

    Bits of the transformed sequence stand in a wavelet tree, level by level,
    packed 64 to a word with a count before each.
    """

    def __init__(self, codes: np.ndarray) -> None:
        size = len(codes)
        rank = codes.astype(np.int64)
        for step in (1, 2, 4, 8):
            after = np.zeros(size, np.int64)
            after[:-step] = rank[step:] + 1
            key = rank * (size + 2) + after
            self.order = np.argsort(key)
            new = np.r_[False, np.diff(key[self.order]) != 0]
            rank = np.empty(size, np.int64)
            rank[self.order] = np.cumsum(new)
        self.levels = []
        column = codes[self.order - 1]
        self.bits = max(1, int(codes.max()).bit_length())
        for level in reversed(range(self.bits)):
            ones = (column >> level & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(64 - size % 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self.levels.append((packed, before, size - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        self.smaller = np.r_[0, np.cumsum(np.bincount(codes))]
        every = np.arange(len(self.smaller) - 1)
        self.base = self.smaller[:-1] - self.sink(every, np.zeros(len(every), np.int64))

    def sink(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follows positions down the tree along the bits of their codes."""
        for level, (packed, before, zeros) in zip(reversed(range(self.bits)), self.levels):
            block = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & mask)
            at = np.where(codes >> level & 1, zeros + ones, at - ones)
        return at

    def search(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each run (a column of codes, itself in the sequence) the interval of suffixes that begin with it.

        A run's search ends once a single suffix is left.  That suffix then
        begins within the run's only occurrence, not always at its start.
        """
        low, high = self.smaller[runs[-1]], self.smaller[runs[-1] + 1]
        for codes in runs[-2::-1]:
            several = np.flatnonzero(high - low > 1)
            codes = codes[several]
            low[several] = self.base[codes] + self.sink(codes, low[several])
            high[several] = self.base[codes] + self.sink(codes, high[several])
        return low, high


def first_documents(passages: list[list[bytes]], docs: np.ndarray, window: int) -> list[np.ndarray]:
    """For each window of each passage the smallest document of all passages that hold the window."""
    lengths = np.fromiter(map(len, passages), np.int64, len(passages)) + 1
    words = np.array([w for p in passages for w in (*p, b"")], object)
    codes = pd.factorize(words)[0].astype(np.int64)
    index = FMIndex(codes)
    owner = np.repeat(np.arange(len(passages)), lengths)
    begins = np.concatenate([np.arange(e - n, e - window) for e, n in zip(np.cumsum(lengths), lengths)])
    low, high = index.search(np.stack([codes[begins + j] for j in range(window)]))
    spans, which = np.unique(low * (len(codes) + 1) + high, return_inverse=True)
    spans = np.stack(np.divmod(spans, len(codes) + 1), axis=1)
    held = np.r_[docs[owner[index.order]], np.iinfo(np.int64).max]
    smallest = np.minimum.reduceat(held, spans.reshape(-1))[::2][which]
    return np.split(smallest, np.cumsum(lengths - window)[:-1])


def passage_places(texts: DataFrame, window: int) -> DataFrame:
    """The passages of every text: anchor, hash of the passage, and where it stands."""

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = [np.empty((len(column_names(ANCHORED)), 0), np.int64)]
            for doc_id, key, text in zip(frame["doc_id"], frame["text_key"], frame["text"]):
                joined, offsets = joined_words(text)
                if len(offsets) <= window:
                    continue
                anchor, start, size = anchored(joined, offsets, window)
                ends = zip(offsets[start].tolist(), (offsets[start + size] - 1).tolist())
                hashes = np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in ends), np.uint64, len(start))
                parts.append(np.stack(np.broadcast_arrays(anchor, hashes.view(np.int64), doc_id, key, start, size)))
            yield pd.DataFrame(dict(zip(column_names(ANCHORED), np.concatenate(parts, axis=1))))

    return texts.mapInPandas(places, ANCHORED)


def cut_passages(texts: DataFrame, distinct: DataFrame, window: int | None = None) -> DataFrame:
    """The text of each different passage, taken from the first document that holds it.

    With ``window`` there is a row for each run of that many words instead,
    with a hash of 128 bits for its text.
    """
    fields = ("anchor", "passage", "start", "words")
    listed = distinct.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(*fields)).alias("places"))
    listed = listed.select("doc_id", "text_key", *(F.col(f"places.{name}").alias(name) for name in fields))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples():
                joined, offsets = joined_words(row.text)
                offsets = offsets.tolist()
                for anchor, passage, start, size in zip(*(getattr(row, name).tolist() for name in fields)):
                    if window is None:
                        rows.append((anchor, passage, 0, joined[offsets[start] : offsets[start + size] - 1], row.doc_id))
                        continue
                    for shift in range(size - window + 1):
                        text = joined[offsets[start + shift] : offsets[start + shift + window] - 1]
                        rows.append((anchor, passage, shift, xxhash.xxh3_128_digest(text), row.doc_id))
            yield pd.DataFrame(rows, columns=column_names(UNIT))

    return texts.join(listed, ["doc_id", "text_key"]).mapInPandas(cut, UNIT)


def match_windows(windows: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For each window the first document that holds it, found without gathering equal windows.

    The documents are written out before the join, which can then split the
    rows of a window that very many passages share.
    """
    windows = stage(windows)
    first = stage(windows.groupBy("text").agg(F.min("first_doc").alias("least")))
    return windows.join(first, "text").select("anchor", "passage", "shift", F.array("least").alias("first_docs"))


def search_passages(units: DataFrame, window: int) -> DataFrame:
    """For each window of each passage, the first document that holds it."""

    def searched(held: list[tuple]) -> pd.DataFrame:
        docs = np.array([row.first_doc for row, _ in held], np.int64)
        found = pd.DataFrame([(row.anchor, row.passage, row.shift) for row, _ in held], columns=column_names(FOUND)[:3])
        return found.assign(first_docs=first_documents([words for _, words in held], docs, window))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        words = 0
        last = None
        for frame in frames:
            for row in frame.itertuples(index=False):
                unit = (row.anchor, row.passage)
                if unit == last:  # from a repeated input row
                    continue
                if words >= INDEX_WORDS and row.anchor != last[0]:
                    yield searched(held)
                    held, words = [], 0
                last = unit
                held.append((row, row.text.split()))
                words += len(held[-1][1])
        if held:
            yield searched(held)

    owned = units.repartition("anchor").sortWithinPartitions("anchor", "passage")
    return owned.mapInPandas(search, FOUND)


def repeated_windows(texts: DataFrame, window: int, anchor_passages: int) -> DataFrame:
    """Where windows to remove begin, written out: doc_id, text_key and begins."""
    spark = texts.sparkSession
    with temporary_stages(spark) as stage:
        with temporary_stages(spark) as early_stage:
            places = early_stage(passage_places(texts, window))
            shared = places.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
            shared = early_stage(shared.filter("least < most").select("anchor"))
            places = stage(places.join(shared, "anchor"))
        first = F.min(F.struct("doc_id", "text_key", "start", "words")).alias("first")
        distinct = stage(places.groupBy("anchor", "passage").agg(first).select("anchor", "passage", "first.*"))
        # What very many different passages share is no good anchor, so their windows are matched one by one.
        crowded = distinct.groupBy("anchor").count().filter(F.col("count") > anchor_passages)
        crowded = stage(crowded.select("anchor"))
        found = search_passages(cut_passages(texts, distinct.join(crowded, "anchor", "left_anti")), window)
        if not crowded.isEmpty():
            windows = cut_passages(texts, distinct.join(crowded, "anchor"), window)
            found = found.unionByName(match_windows(windows, stage))
        found = stage(found)

        begin = F.col("start") + F.col("shift")
        begins = F.transform("first_docs", lambda doc, i: F.when(doc < F.col("doc_id"), begin + i))
        hits = places.join(found, ["anchor", "passage"]).select("doc_id", "text_key", F.array_compact(begins).alias("begins"))
        hits = hits.filter("size(begins) > 0").groupBy("doc_id", "text_key")
        return materialize(hits.agg(F.flatten(F.collect_set("begins")).alias("begins")), "repeats")


def without_repeats(
    docs: DataFrame, window: int = 13, anchor_passages: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Removes words covered by a run of ``window`` words that a document with a smaller id holds too.

    Anchors bring together the passages that may share a run, copies counted
    once.  Each task builds FM-indexes of the passages it owns and searches
    all their windows, so no document meets the indexes of others' unrelated
    text.  An anchor of more than ``anchor_passages`` different passages gets
    no index; its windows are grouped by their text.  Windows have 3 to 16 words and are judged on the input.

    Returns doc_id, n_words, n_removed and kept, the other words joined by
    spaces.  Words are split at ASCII white space.  Null texts have no words;
    rows without an id are left whole and remove nothing; rows that repeat an
    id never remove each other's words.
    """
    if not ANCHOR_WORDS <= window <= MOST_WORDS:
        raise ValueError(f"window must be {ANCHOR_WORDS} to {MOST_WORDS} words")
    texts = whole_texts(docs, id_col, text_col).select(F.col("doc_id").cast("long"), "text").withColumn("text_key", F.xxhash64("text"))
    named = texts.filter("doc_id IS NOT NULL")
    repeats = repeated_windows(named, window, anchor_passages)
    repeats = repeats.withColumnsRenamed({"doc_id": "cut_id", "text_key": "cut_key"})

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, begins in zip(frame["text"], frame["begins"]):
                words = text.encode("utf-8", "replace").split()
                stays = np.ones(len(words), bool)
                if begins is not None:
                    edges = np.zeros(len(words) + 1, np.int64)
                    begins = np.unique(begins)
                    edges[begins] += 1
                    np.add.at(edges, begins + window, -1)
                    stays = np.cumsum(edges)[:-1] == 0
                kept = b" ".join(words[i] for i in np.flatnonzero(stays)).decode()
                rows.append((len(words), int(len(words) - stays.sum()), kept))
            made = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
            yield made.assign(doc_id=frame["doc_id"].astype("Int64").to_numpy())[["doc_id", "n_words", "n_removed", "kept"]]

    same = (texts.doc_id == repeats.cut_id) & (texts.text_key == repeats.cut_key)
    return texts.join(repeats, same, "left").select("doc_id", "text", "begins").mapInPandas(
        remove, "doc_id long, n_words long, n_removed long, kept string"
    )
