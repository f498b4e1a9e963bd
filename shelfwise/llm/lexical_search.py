"""Ranked lexical search: the documents that match each query text best."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.text import UPPER
from shelfwise.session import materialize

#: Runs of ASCII letters and digits and of all characters outside ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Stands for the document itself among its terms; its count is the document's length.
WHOLE = ""
#: Owners of terms by their least weight, in the order in which they are visited: rare terms, then frequent ones.
OWNERS = (4000, 0)
#: Documents and items that meet in one group.
BLOCK_DOCS = 4_000
BUNDLE_ITEMS = 256

#: A bundle of items at a block of documents: the terms that its items want, the block's documents met so far, and the
#: scores other than zero, each with the places of its item and its document.
BUNDLE = (
    "bundle long, block long, items array<long>, want_item array<int>, want_term array<long>, want_times array<long>, "
    "docs array<long>, doc_ids array<long>, at_item array<int>, at_doc array<int>, scores array<long>"
)


def term_counts(rows: DataFrame) -> DataFrame:
    """The terms of every text (columns id and text): id, length and one row per term with its count n.

    Only A-Z are lower-cased.  Each text also has a row for the term WHOLE.
    """
    lower = str.maketrans(UPPER, UPPER.lower())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term = regex.compile(TERM)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = [term.findall((text or "").translate(lower)) for text in part.column("text").to_pylist()]
                counts = [{WHOLE: len(words), **Counter(words)} for words in found]
                ends = pa.array(np.cumsum([0, *map(len, counts)]), pa.int32())
                terms = pa.array([t for c in counts for t in c], pa.string())
                times = pa.array([n for c in counts for n in c.values()], pa.int64())
                entries = pa.StructArray.from_arrays([terms, times], ["term", "n"])
                lengths = pa.array(map(len, found), pa.int64())
                columns = [part.column("id"), lengths, pa.ListArray.from_arrays(ends, entries)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "length", "entries"])

    counted = rows.select("id", "text").mapInArrow(count, "id long, length long, entries array<struct<term string, n long>>")
    return counted.withColumn("row", F.monotonically_increasing_id()).select("row", "id", "length", F.inline("entries"))


def add_scores(bundles: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
    """Adds what one owner's terms contribute to the scores that a bundle carries."""
    if bundles.empty or postings.empty:
        return bundles
    b = bundles.iloc[0]
    docs, first = np.unique(np.concatenate([b.docs, postings.doc]), return_index=True)
    scores = np.zeros((len(b["items"]), len(docs)), np.int64)
    scores[b.at_item, np.searchsorted(docs, b.docs)[b.at_doc]] = b.scores
    by_term = postings.sort_values("term")
    terms, starts = np.unique(by_term.term, return_index=True)
    ends = {t: (s, e) for t, s, e in zip(terms.tolist(), starts.tolist(), [*starts.tolist()[1:], len(by_term)])}
    places, values = np.searchsorted(docs, by_term.doc), by_term.score.to_numpy()
    for item, term, times in zip(b.want_item.tolist(), b.want_term.tolist(), b.want_times.tolist()):
        if term in ends:
            start, end = ends[term]
            scores[item, places[start:end]] += times * values[start:end]
    at_item, at_doc = scores.nonzero()
    carried = {
        "docs": docs, "doc_ids": np.concatenate([b.doc_ids, postings.doc_id])[first],
        "at_item": at_item, "at_doc": at_doc, "scores": scores[at_item, at_doc],
    }
    return pd.DataFrame([{**b.to_dict(), **carried}])


def best_of_blocks(bundles: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The best documents of each item within each block."""
    for b in (row for batch in bundles for row in batch.itertuples()):
        scores = pd.DataFrame({"item": b.items[b.at_item], "doc_id": b.doc_ids[b.at_doc], "score": b.scores})
        yield scores.sort_values(["score", "doc_id"], ascending=[False, True]).groupby("item").head(k)


def best_matches(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Ranks all documents for each item and returns the ``k`` with the highest scores above zero.

    A document's score sums, over the item's terms with repeats, the term's
    weight times a saturating share of its count in the document; long
    documents need more occurrences for the same share.  All sums are whole
    numbers, so their order doesn't matter.  Equal scores rank by doc_id.

    Items travel in bundles.  Each bundle carries the scores of a block of
    documents from one owner of terms to the next, and every owner adds what
    its terms contribute.  Blocks have a bounded number of documents, so a
    term that all documents hold spreads over all of them.

    Every input row is a document of its own, also if it repeats another one.
    Rows without an id count in the statistics but can't be found.  Items that
    repeat id and text are one item; null texts have no terms and find
    nothing.  Returns item_id, rank, doc_id and score.
    """
    asked = items.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).distinct()
    asked = materialize(term_counts(asked), "items")
    # Written out, the terms have a known size, by which Spark chooses the join.
    wanted = asked.select("term").distinct().withColumn("term_no", F.monotonically_increasing_id())
    wanted = materialize(wanted, "terms")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = materialize(term_counts(texts).join(wanted, "term").drop("term"), "postings")

    whole = wanted.filter(F.col("term") == WHOLE).select("term_no")
    texts_n, docs_n, length = (
        found.join(whole, "term_no").agg(F.count("*"), F.count_if(F.col("length") > 0), F.sum("length")).first()
    )
    bundles_n = ceil(asked.filter(F.col("term") == WHOLE).count() / BUNDLE_ITEMS)
    blocks, many, length = max(1, ceil(texts_n / BLOCK_DOCS)), F.lit(docs_n), F.lit(max(1, length or 0))

    asked = asked.filter(F.col("term") != WHOLE).join(wanted, "term")
    asked = asked.withColumn("bundle", F.pmod(F.xxhash64("row"), F.lit(max(1, bundles_n))))
    weight = F.floor(1000 * F.ln((2 * many + 2).cast("double") / (2 * F.col("df") + 1).cast("double")))
    weights = found.groupBy("term_no").agg(F.count("*").alias("df")).select("term_no", weight.alias("weight"))
    terms = materialize(asked.select("term_no", "bundle").distinct().join(weights, "term_no"), "weights")

    measure = 25 + F.call_function("div", 75 * F.col("length") * many, length)
    share = F.call_function("div", 1_000_000_000 * F.col("n"), 1000 * F.col("n") + 8 * measure)
    postings = found.filter("id IS NOT NULL").join(terms, "term_no").select(
        "bundle", F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), F.col("row").alias("doc"),
        F.col("id").alias("doc_id"), F.col("term_no").alias("term"), (F.col("weight") * share).alias("score"), "weight",
    )

    bundles = asked.groupBy("bundle").agg(
        F.array_sort(F.collect_set("row")).alias("items"), F.collect_list(F.struct("row", "term_no", "n")).alias("want")
    )
    place = F.transform("want", lambda w: (F.array_position("items", w["row"]) - 1).cast("int"))
    none = F.array()
    bundles = bundles.select(
        "bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "items",
        place.alias("want_item"), F.col("want.term_no").alias("want_term"), F.col("want.n").alias("want_times"),
        *(none.cast(f"array<{t}>").alias(c) for c, t in
          [("docs", "long"), ("doc_ids", "long"), ("at_item", "int"), ("at_doc", "int"), ("scores", "long")]),
    )
    above = None
    for least in OWNERS:
        owned = postings.filter((F.col("weight") >= least) & (F.lit(True) if above is None else F.col("weight") < above))
        met = bundles.groupBy("bundle", "block").cogroup(owned.drop("weight").groupBy("bundle", "block"))
        bundles, above = met.applyInPandas(add_scores, BUNDLE), least

    best = bundles.mapInPandas(lambda b: best_of_blocks(b, k), "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = best.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
    ids = asked.select(F.col("row").alias("item"), F.col("id").alias("item_id")).distinct()
    return ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score")
