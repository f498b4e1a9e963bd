"""Lines that repeat across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import WHITESPACE, ascii_lower, whole_texts
from shelfwise.session import materialize

WORD = 64
#: Parts that the documents of each line are split into; a common line fills as many tasks.
PARTS = 256


def line_bitmaps(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Marks the lines whose key occurs in at least ``min_docs`` documents.

    A line's key is the line without white space at its ends, A-Z
    lower-cased; keys of fewer than ``min_chars`` code points are never
    marked.  With ``keep_first`` the first line with a key, by document and
    position, is spared.

    Hashes of the keys are dealt out by range and sorted by document and
    position.  Each task passes over its rows once: a row that follows one of
    the same line and document is skipped, the others are first occurrences.
    A line's documents are split into parts that ranges may fall between, so
    one that a third of all documents share spreads over many tasks.  Each
    passes on one row with the count and the first place it has seen.

    Returns only documents with marked lines: doc_id, text_key (a hash of the
    text, which keeps rows with equal ids apart), n_dropped and dropped, an
    array of 64-bit words in which bit i % 64 of word i / 64 is set if line i
    is marked.  Words after the last marked line are left out.  Rows that
    repeat an id and its text count as one document.
    """
    texts = whole_texts(docs, id_col, text_col)
    keys = F.transform(
        F.split(ascii_lower(F.col("text")), "\n", -1), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    # Two hashes with different seeds make 128 bits.
    hashes = F.transform(
        keys,
        lambda key: F.when(
            F.length(key) >= min_chars, F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
        ),
    )
    lines = materialize(texts.select("doc_id", F.xxhash64("text").alias("text_key"), hashes.alias("lines")), "lines")
    lines = lines.select("doc_id", "text_key", F.posexplode("lines").alias("line", "key")).filter("key IS NOT NULL")
    lines = lines.select("doc_id", "text_key", "line", "key.h1", "key.h2")

    place = ["doc_id", "text_key", "line"]
    document = F.struct("doc_id", "text_key")
    part = ["h1", "h2", "part"]
    ranges = lines.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(PARTS))).repartitionByRange(*part)
    before = F.lag(document).over(Window.partitionBy(*part).orderBy(*place))
    firsts = ranges.withColumn("again", before.eqNullSafe(document)).filter("NOT again")
    seen = firsts.groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.min(F.struct(*place)).alias("first"))
    repeated = materialize(seen.filter(F.col("docs") >= min_docs).select("h1", "h2", "first"), "lines")

    marked = lines.join(repeated, ["h1", "h2"])
    if keep_first:
        marked = marked.filter(~F.struct(*place).eqNullSafe(F.col("first")))
    words = marked.distinct().groupBy("doc_id", "text_key", F.expr(f"line div {WORD}").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, line % {WORD})")).alias("bits"), F.count("*").alias("n")
    )
    listed = words.groupBy("doc_id", "text_key").agg(
        F.sum("n").alias("n_dropped"), F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words")
    )

    def append(dense: Column, word: Column) -> Column:
        gap = F.array_repeat(F.lit(0).cast("long"), (word["word"] - F.size(dense)).cast("int"))
        return F.concat(dense, gap, F.array(word["bits"]))

    dense = F.aggregate("words", F.array().cast("array<bigint>"), append)
    return listed.select("doc_id", "text_key", "n_dropped", dense.alias("dropped"))


def drop_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Applies bitmaps to the documents they were made from.

    Returns row (a struct of all input columns), kept (the text without its
    marked lines), n_lines and n_dropped.  A null or empty text has one empty
    line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    same = rows.id.eqNullSafe(bitmaps.doc_id) & (rows.key == bitmaps.text_key)
    found = rows.join(bitmaps, same, "left")

    def stays(_: Column, line: Column) -> Column:
        word = F.get("dropped", F.floor(line / WORD).cast("int"))
        bit = F.call_function("shiftright", word, line % WORD)
        return F.coalesce(bit.bitwiseAND(F.lit(1)) == 0, F.lit(True))

    lines = F.split("text", "\n", -1)
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return found.select(
        "row",
        kept.alias("kept"),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
