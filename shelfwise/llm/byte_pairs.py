"""Encoding text to byte-level BPE ids and back."""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import whole_texts
from shelfwise.llm.token_counts import batches

#: Splits English-centred vocabularies' texts: endings, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The rank of what can't merge.
NEVER = np.int32(2**31 - 1)
#: Widths of the matrices; words with more bytes than the last merge by a heap.
WIDTHS = (8, 16, 32, 64, 256, 1024)
#: Words remembered in a worker, and texts that are coded at once.
REMEMBERED = 500_000
TEXTS = 256


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and ranks from lines of a base64 token and its rank."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class PairTable:
    """A hash table from two neighbouring ids to the id of both joined, read with whole arrays."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.joined: dict[tuple[int, int], int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.joined[left, right] = rank
        pairs = np.array(list(self.joined), dtype=np.uint64).reshape(-1, 2)
        keys, values = self.key(pairs[:, 0], pairs[:, 1]), np.array(list(self.joined.values()), dtype=np.int32)
        self.bits = max(4, len(keys).bit_length() + 2)
        self.keys = np.zeros(1 << self.bits, dtype=np.uint64)
        self.values = np.full(1 << self.bits, NEVER)
        slots = self.slot(keys)
        while len(keys):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], self.next(slots[~placed])

    @staticmethod
    def key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Both ids in one number, never 0, which marks a free slot."""
        return (left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)) + np.uint64(1)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self.keys) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined ids, NEVER where there is none; a negative id joins with nothing."""
        found = np.full(left.shape, NEVER)
        open_at = np.flatnonzero((left >= 0) & (right >= 0))
        keys = self.key(left.ravel()[open_at], right.ravel()[open_at])
        slots = self.slot(keys)
        while len(open_at):
            seen = self.keys[slots]
            hit = seen == keys
            found.ravel()[open_at[hit]] = self.values[slots[hit]]
            on = ~hit & (seen != 0)
            open_at, keys, slots = open_at[on], keys[on], self.next(slots[on])
        return found


class Encoder:
    """Codes texts with the ranks of a vocabulary and remembers the words it has seen."""

    def __init__(self, ranks: dict[bytes, int], split: str) -> None:
        self.pairs, self.split = PairTable(ranks), regex.compile(split)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.starts = self.sizes = np.empty(0, np.int64)

    def merge(self, ids: np.ndarray) -> np.ndarray:
        """Merges the words in the rows of a matrix, all at once.

        Each round joins the leftmost of the best-ranked pairs of every row,
        which makes each row one id shorter; rows without a pair to join leave
        the matrix.  Ids end with -1s.
        """
        merged, rows = np.full_like(ids, -1), np.arange(len(ids))
        ranks = self.pairs(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NEVER
            if done.any():
                merged[rows[done], : ids.shape[1]] = ids[done]
                rows, ids, ranks, at, best = (a[~done] for a in (rows, ids, ranks, at, best))
            n, width = ids.shape
            if not n:
                break
            each = np.arange(n)
            ids[each, at] = best
            stay = np.ones((n, width), bool)
            stay[each, at + 1] = False
            ids = ids[stay].reshape(n, width - 1)
            # The joined pair's rank goes; those of its neighbours are looked up again.
            stay = np.ones((n, width - 1), bool)
            stay[each, at] = False
            ranks = ranks[stay].reshape(n, width - 2)
            for side in (at - 1, at):
                near = np.flatnonzero((side >= 0) & (side < width - 2))
                ranks[near, side[near]] = self.pairs(ids[near, side[near]], ids[near, side[near] + 1])
            if width == 2:
                merged[rows, :1] = ids
                break
        return merged

    def merge_long(self, ids: list[int]) -> list[int]:
        """Merges one long word in the same order, with a heap of its pairs."""
        joined, n = self.pairs.joined, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(joined[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in joined]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or joined.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (pair := (ids[left], ids[after[left]])) in joined:
                    heapq.heappush(heap, (joined[pair], left))
        return [i for i in ids if i >= 0]

    def learn(self, words: list[str]) -> None:
        """Merges new words in matrices of words of similar length and remembers their ids."""
        spelled = [word.encode("utf-8", "replace") for word in words]
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        starts, sizes, ids, filled = np.zeros_like(lengths), np.zeros_like(lengths), [self.ids], len(self.ids)
        shorter = 0
        for width in WIDTHS:
            chosen = np.flatnonzero((lengths > shorter) & (lengths <= width))
            shorter = width
            if not len(chosen):
                continue
            matrix = np.full((len(chosen), width), -1, np.int32)
            letters = np.frombuffer(b"".join(spelled[i] for i in chosen), np.uint8)
            matrix[np.arange(width) < lengths[chosen, None]] = self.byte_ids[letters]
            matrix = self.merge(matrix)
            sizes[chosen] = (matrix >= 0).sum(axis=1)
            starts[chosen] = filled + np.cumsum(sizes[chosen]) - sizes[chosen]
            ids.append(matrix[matrix >= 0])
            filled += len(ids[-1])
        for i in np.flatnonzero(lengths > shorter):
            ids.append(np.array(self.merge_long(self.byte_ids[list(spelled[i])].tolist()), np.int32))
            starts[i], sizes[i] = filled, len(ids[-1])
            filled += len(ids[-1])
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.ids = np.concatenate(ids)
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and the number of ids of each."""
        split = [self.split.findall(text) for text in texts]
        words = [word for text in split for word in text]
        if len(self.words) > REMEMBERED:
            self.forget()
        if new := set(words).difference(self.words):
            self.learn(sorted(new))
        number = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        ends = np.cumsum([0, *map(len, split)])
        counted = np.concatenate([[0], np.cumsum(self.sizes[number])])
        return slices(self.ids, self.starts[number], self.sizes[number]), np.diff(counted[ends])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the ids' tokens."""
        return slices(self.token_bytes, self.token_starts[ids], self.token_sizes[ids])


def slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The parts of an array that begin at ``starts``, joined."""
    places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return values[places + np.arange(len(places))]


@lru_cache(maxsize=1)
def encoder_of(ranks: bytes, split: str) -> Encoder:
    """One encoder per worker process, so later tasks find its tables and words ready."""
    return Encoder(read_ranks(ranks), split)


def byte_pair_ids(
    docs: DataFrame, ranks_path: str, split: str = SPLIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encodes every whole text and decodes the ids again.

    ``ranks_path`` names a rank file that Spark's driver can read; tasks get
    its content.  The ids equal those of the tiktoken library without special
    tokens.  Returns one row per input row: doc_id, ids and decoded (bytes).
    Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def code(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value, split)
        for group in groups:
            for start in range(0, len(group), TEXTS):
                part = group.slice(start, TEXTS)
                sizes, ids = np.zeros(len(part), np.int64), [np.empty(0, np.int32)]
                for rows, pieces in batches(part.column("text").to_pylist()):
                    found, counts = encoder.encode(pieces)
                    np.add.at(sizes, rows, counts)
                    ids.append(found)
                yield coded(encoder, part.column("doc_id"), np.concatenate(ids), sizes)

    texts = whole_texts(docs, id_col, text_col).select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(code, "doc_id long, ids array<int>, decoded binary")


def coded(encoder: Encoder, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """Rows of ids and the bytes they decode to."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    spelled = np.concatenate([[0], np.cumsum(encoder.token_sizes[ids])])[ends]
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
    buffers = [None, pa.py_buffer(spelled.astype(np.int32)), pa.py_buffer(encoder.decode(ids))]
    decoded = pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
    return pa.RecordBatch.from_arrays([doc_ids, lists, decoded], ["doc_id", "ids", "decoded"])
