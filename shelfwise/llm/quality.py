"""Text quality scores by a factorisation machine."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

#: Slots that words are hashed to; the structure statistics follow them.
WORD_SLOTS = 1 << 14
STATISTICS = 14
SIZE = WORD_SLOTS + STATISTICS
LETTER_RUN = re.compile(r"[^\W\d_]+")


def statistics(text: str, words: list[str], counts: Counter, n_chars: float | None) -> list[float]:
    """Structure of a text, each value about 0 to 1; ``n_chars`` is the recorded length, if any."""
    size, n = max(len(text), 1), max(len(words), 1)
    letters = sum(map(len, LETTER_RUN.findall(text)))
    spaces = size - sum(map(len, words)) if words else size
    lines = text.split("\n")
    upper = sum(map(str.isupper, words))
    top = counts.most_common(1)[0][1] if counts else 0
    known = n_chars is not None and n_chars == n_chars and n_chars >= 0
    return [
        1.0,
        math.log1p(len(text)) / 12,
        letters / size,
        (size - letters - spaces) / size,
        spaces / size,
        upper / n,
        sum(not LETTER_RUN.search(w) for w in words) / n,
        sum(not w[-1].isalnum() for w in words) / n,
        len(counts) / n,
        top / n,
        min(sum(map(len, words)) / n / 20, 2.0),
        1 - len(set(lines)) / len(lines),
        min(len(lines) / n, 1.0),
        math.log1p(n_chars) / 12 if known else 0.0,
    ]


def features(text: str | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of a whole text: hashed words with unit length in all, then statistics."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    slots = np.fromiter((zlib.crc32(w.lower().encode("utf-8", "replace")) % WORD_SLOTS for w in counts), np.int32, len(counts))
    weights = np.log1p(np.fromiter(counts.values(), np.float32, len(counts)))
    weights /= max(float(np.sqrt((weights**2).sum())), 1e-9)
    at = np.concatenate([slots, np.arange(WORD_SLOTS, SIZE, dtype=np.int32)])
    return at, np.concatenate([weights, np.array(statistics(text, words, counts, n_chars), np.float32)])


@dataclass
class FactorisationMachine:
    """A linear model plus products of all pairs of features, whose weights have low rank."""

    linear: np.ndarray
    factors: np.ndarray

    def margins(self, at: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and each row's factor sums.

        The sum over all pairs is half of the square of the sum less the sum
        of squares, so the time is linear in the number of features.
        """
        scaled = self.factors[at] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled**2, starts)
        return np.add.reduceat(self.linear[at] * values, starts) + 0.5 * (sums**2 - squares).sum(axis=1), sums

    def scores(self, at: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(at, values, starts)[0], -30, 30)))


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    rank: int = 8,
    epochs: int = 12,
    rate: float = 0.05,
    decay: float = 1e-5,
    batch: int = 64,
) -> FactorisationMachine:
    """Fits by adaptive gradient steps over small batches in a fixed random order."""
    rng = np.random.default_rng(0)
    model = FactorisationMachine(np.zeros(SIZE, np.float32), rng.normal(0, 0.02, (SIZE, rank)).astype(np.float32))
    if not rows:
        return model
    seen_linear, seen_factors = np.full(SIZE, 1e-4, np.float32), np.full((SIZE, rank), 1e-4, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for first in range(0, len(rows), batch):
            chosen = order[first : first + batch]
            lengths = np.array([len(rows[i][0]) for i in chosen])
            at = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen])
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            margins, sums = model.margins(at, values, starts)
            error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[chosen]) / len(chosen)
            pull = np.repeat(error, lengths) * values
            own = np.repeat(sums, lengths, axis=0) - model.factors[at] * values[:, None]
            used, inverse = np.unique(at, return_inverse=True)
            step = np.bincount(inverse, pull, len(used)) + decay * model.linear[used]
            steps = np.stack([np.bincount(inverse, pull * own[:, f], len(used)) for f in range(rank)], axis=1)
            steps += decay * model.factors[used]
            seen_linear[used] += step**2
            seen_factors[used] += steps**2
            model.linear[used] -= rate * step / np.sqrt(seen_linear[used])
            model.factors[used] -= rate * steps / np.sqrt(seen_factors[used])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int, label_col: str) -> pd.DataFrame:
    """At most ``sample_rows`` labelled texts, chosen by a hash of the id, as features."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label_col).alias("label"))
    chosen = materialize(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "labels")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [features(t, n) for t, n in zip(frame["text"], frame["n_chars"])]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"],
                    "label": frame["label"],
                    "at": [a.tobytes() for a, _ in made],
                    "values": [v.tobytes() for _, v in made],
                }
            )

    # The sample has a fixed bound, so its ids are safe to broadcast and its rows to collect.
    texts = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text", "n_chars")
    rows = texts.mapInPandas(read, "doc_id long, label int, at binary, values binary")
    return rows.toPandas().sort_values(["doc_id", "at", "values"]).head(sample_rows)


def is_held_out(doc_id: Column) -> Column:
    """Rows that never take part in a fit: those whose crc32(id as text) % 5 is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, label_col: str = "quality"
) -> Callable[[str, str], Column]:
    """Fits the model and returns a function from text and length columns to a score column.

    The fit uses at most ``sample_rows`` labelled documents and no held-out
    ones.  ``docs`` has the columns doc_id, text and n_chars.
    """
    rows = docs.select("doc_id", "text", F.col("n_chars").cast("double"))
    sample = labelled_sample(rows, labels.filter(~is_held_out(F.col("doc_id"))), sample_rows, label_col)
    vectors = [(np.frombuffer(a, np.int32), np.frombuffer(v, np.float32)) for a, v in zip(sample["at"], sample["values"])]
    model = docs.sparkSession.sparkContext.broadcast(fit(vectors, sample["label"].to_numpy(np.float32)))

    @F.pandas_udf("double")
    def score(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        out = np.empty(len(texts))
        for i, (text, n_chars) in enumerate(zip(texts, lengths)):
            out[i] = model.value.scores(*features(text, n_chars), np.zeros(1, int))[0]
        return pd.Series(out)

    return lambda text, length: score(F.col(text), F.col(length).cast("double"))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_rows: int = 12_000) -> DataFrame:
    """Scores every whole text for quality after fitting the model on labelled rows.

    Inputs are hashed words, structure statistics and the recorded length,
    never a label, language, source or id.  Returns doc_id, held_out (never
    used in the fit), score (0 to 1) and predicted (1 from ``threshold`` on).
    Null texts count as empty and get a score like any other; without labels
    all scores are about one half.
    """
    score = quality_model(docs, labels, sample_rows)
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score("text", "n_chars").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
