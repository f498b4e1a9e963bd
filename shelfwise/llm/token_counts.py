"""Token counts of whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import whole_texts

#: Texts are cut into pieces of about this many characters.
PIECE_CHARS = 20_000
#: UTF-8 bytes that are encoded in one call.
BATCH_BYTES = 2_000_000


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cuts a text before spaces that follow another kind of character.

    A byte-level splitter always ends a word there, whatever comes next, so
    the counts of the pieces add up to that of the text.  A stretch without
    such a place stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def batches(texts: pd.Series, limit: int = BATCH_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of all texts in batches of about equal bytes, each with the rows they belong to."""
    rows, batch, filled = [], [], 0
    for row, text in enumerate(texts):
        for piece in pieces(text):
            rows.append(row)
            batch.append(piece)
            filled += len(piece.encode("utf-8", "replace"))
            if filled >= limit:
                yield rows, batch
                rows, batch, filled = [], [], 0
    if batch:
        yield rows, batch


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Counts the tokens of every text as the tokenizers library encodes it.

    ``tokenizer_path`` names a byte-level BPE file that Spark's driver can
    read; tasks get its content.  Only lengths leave the tasks.  No special
    tokens are added; their strings inside texts are one token each.  Returns
    doc_id, n_bytes (UTF-8), n_tokens and over_limit (more tokens than
    ``limit``).  Null texts are empty and have no tokens.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    @F.pandas_udf("long")
    def count(groups: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.value)
        for texts in groups:
            counts = [0] * len(texts)
            for rows, batch in batches(texts):
                for row, encoded in zip(rows, tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                    counts[row] += len(encoded)
            yield pd.Series(counts, dtype="int64")

    counted = whole_texts(docs, id_col, text_col).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), count("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
