"""Encoding text to SentencePiece ids and back."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import whole_texts

#: SentencePiece writes a space as this character.
SPACE = "▁"
#: Runs of spaces with the word that follows.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words and piece pairs remembered in a worker.
REMEMBERED = 300_000
#: The rank of what is no piece.
NEVER = float("inf")


@dataclass(eq=False)
class Vocabulary:
    """Pieces of a model with what encoding needs to know about them."""

    pieces: list[str]
    scores: list[float]
    byte_ids: dict[int, int]
    special: set[int]
    merges: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Reads a model file.  Models whose pieces are ranked by whole numbers are merge (BPE) models."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces, scores = [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        byte_ids = {int(pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        merges = all(s == int(s) for s in scores)
        return cls(pieces, scores, byte_ids, special, merges)


@dataclass
class Coder:
    """Encodes words by one pass over an Aho-Corasick automaton of all pieces.

    Each match that ends at a position extends the best segmentation of the
    text before it.  In a unigram model the highest sum of scores is best.  In
    a merge model a piece may follow another only if merging the two together
    would leave them as they are; exactly one segmentation meets that
    everywhere, and it is the one that merging yields.
    """

    vocabulary: Vocabulary
    words: dict[str, tuple[int, ...]] = field(default_factory=dict)
    pairs: dict[tuple[int, int], bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        v = self.vocabulary
        skip = v.special | set(v.byte_ids.values())
        self.rank = {p: (-v.scores[i], i) for i, p in enumerate(v.pieces) if i not in skip}
        self.order = {p: rank for p, (rank, _) in self.rank.items()}
        self.automaton = ahocorasick.Automaton()
        self.borders: dict[int, tuple[list, list]] = {}
        for piece, (_, i) in self.rank.items():
            if v.merges:
                left, right = self.growth(piece)
                if left[-1][1] != piece:
                    continue
                self.borders[i] = left, right
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.unknown = min(v.scores) - 10
        self.inner_space = any(SPACE in p.lstrip(SPACE) for p in self.rank)

    def growth(self, piece: str) -> tuple[list, list]:
        """How a piece's first and last parts grow as merging builds it: pairs of rank and part.

        Merging joins the neighbours that form the best-ranked piece, leftmost first.
        """
        parts = list(piece)
        left, right = [(0.0, parts[0])], [(0.0, parts[-1])]
        while len(parts) > 1:
            rank, i = min((self.order.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                left.append((rank, parts[0]))
            if i == len(parts) - 1:
                right.append((rank, parts[-1]))
        return left, right

    def follows(self, left: int, right: int) -> bool:
        """Whether two neighbours stay as they are: nothing joins across their border while they grow."""
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        before, after = self.borders[left][1], self.borders[right][0]
        i = j = 0
        while True:
            across = self.order.get(before[i][1] + after[j][1], NEVER)
            grow_left = before[i + 1][0] if i + 1 < len(before) else NEVER
            grow_right = after[j + 1][0] if j + 1 < len(after) else NEVER
            if across < grow_left and across <= grow_right:
                known = False
                break
            if grow_left == grow_right == NEVER:
                known = True
                break
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = known
        return known

    def merged(self, word: str) -> tuple[list[int], list[int]]:
        """For each end in the word: the last piece (-1 for a character without one) and its length."""
        last, lengths, pairs = [-1], [0], self.pairs
        for end, (piece, length) in self.automaton.iter(word):
            if len(last) == end + 2:
                continue
            while len(last) <= end:
                last.append(-1)
                lengths.append(1)
            before = last[end + 1 - length]
            if before >= 0:
                known = pairs.get((before, piece))
                if not (self.follows(before, piece) if known is None else known):
                    continue
            last.append(piece)
            lengths.append(length)
        return last, lengths

    def best_scored(self, word: str) -> tuple[list[int], list[int]]:
        """As ``merged``, by the highest sum of scores."""
        last, lengths, totals, scores = [-1], [0], [0.0], self.vocabulary.scores
        for end, (piece, length) in self.automaton.iter(word):
            while len(last) <= end:
                last.append(-1)
                lengths.append(1)
                totals.append(totals[-1] + self.unknown)
            total = totals[end + 1 - length] + scores[piece]
            if len(last) == end + 1:
                last.append(piece)
                lengths.append(length)
                totals.append(total)
            elif total > totals[-1]:
                last[-1], lengths[-1], totals[-1] = piece, length, total
        return last, lengths

    def segment(self, word: str) -> tuple[int, ...]:
        """The ids of one word; characters without a piece become their bytes or the unknown id."""
        last, lengths = (self.merged if self.vocabulary.merges else self.best_scored)(word)
        at, ids = len(word), []
        while at:
            piece, length = (last[at], lengths[at]) if at < len(last) else (-1, 1)
            if piece >= 0:
                ids.append(piece)
            elif self.vocabulary.byte_ids:
                ids += [self.vocabulary.byte_ids[b] for b in reversed(word[at - 1].encode("utf-8", "replace"))]
            else:
                ids.append(0)
            at -= length
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, with the space that SentencePiece puts before its first word."""
        if not text:
            return []
        ids: list[int] = []
        known, line = self.words, SPACE + text.replace(" ", SPACE)
        for word in [line] if self.inner_space else WORDS.findall(line):
            found = known.get(word)
            if found is None:
                found = self.segment(word)
                if len(word) <= 40:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space put before the first word."""
        if not hasattr(self, "spelled"):
            v = self.vocabulary
            self.spelled = [b"" if i in v.special else p.replace(SPACE, " ").encode() for i, p in enumerate(v.pieces)]
            for value, i in v.byte_ids.items():
                self.spelled[i] = bytes([value])
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def coder_of(vocabulary: Vocabulary) -> Coder:
    """One coder per worker process, so later tasks find its automaton and words ready."""
    return Coder(vocabulary)


def piece_ids(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every whole text and decodes it again.

    ``model_path`` names a model file that Spark's driver can read; tasks get
    its pieces.  Ids equal those of the sentencepiece library for models that
    leave characters as they are.  Returns doc_id, ids, n_ids, and round_trip:
    whether decoding gives the text back, which fails only for texts that
    contain the library's own space mark.  Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(shared.value)
        for batch in batches:
            frame: dict[str, list] = {"ids": [], "n_ids": [], "round_trip": []}
            for text in batch.column("text").to_pylist():
                ids = coder.encode(text)
                frame["ids"].append(pa.array(ids, pa.int32()))
                frame["n_ids"].append(len(ids))
                frame["round_trip"].append(coder.decode(ids) == text)
            offsets = pa.array([0, *pd.Series(frame["n_ids"], dtype="int64").cumsum()], pa.int32())
            values = pa.concat_arrays(frame["ids"]) if frame["ids"] else pa.array([], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(offsets, values),
                    pa.array(frame["n_ids"], pa.int64()),
                    pa.array(frame["round_trip"], pa.bool_()),
                ],
                ["doc_id", "ids", "n_ids", "round_trip"],
            )

    texts = whole_texts(docs, id_col, text_col).select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(code, "doc_id long, ids array<int>, n_ids long, round_trip boolean")
