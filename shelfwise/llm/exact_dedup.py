"""Exact duplicates by an extendible-hash index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import whole_texts, without_whitespace
from shelfwise.session import materialize


def directory(entries: DataFrame, bucket_rows: int, max_depth: int) -> DataFrame:
    """The index's directory: for each slot (the first max_depth bits of a key) its bucket and the bucket's pages.

    Starting from one bucket, every bucket with more than ``bucket_rows``
    rows is split by one more bit, up to ``max_depth``.  All depths are
    counted at once from a histogram of at most 2**max_depth slots.  Buckets
    that are still too full then, such as one with millions of copies of a
    text, get several pages.  A bucket is named by its first slot.
    """
    slots = entries.groupBy(F.shiftrightunsigned("key", 64 - max_depth).alias("slot")).agg(F.count("*").alias("n"))
    depths = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    depths = depths.withColumn("spare", F.lit(max_depth) - F.col("depth"))
    depths = depths.withColumn("bucket", F.expr("shiftleft(shiftright(slot, spare), spare)"))
    buckets = depths.groupBy("depth", "bucket").agg(F.ceil(F.sum("n") / bucket_rows).alias("pages"))
    fitting = buckets.filter((F.col("pages") <= 1) | (F.col("depth") == max_depth))
    named = depths.join(fitting, ["depth", "bucket"]).groupBy("slot")
    return named.agg(F.min_by("bucket", "depth").alias("bucket"), F.min_by("pages", "depth").alias("pages"))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_rows: int = 2_000,
    max_depth: int = 16,
) -> DataFrame:
    """Finds documents whose texts are equal once white space is deleted.

    A 64-bit hash of a text is its key in an index on shared files, whose
    buckets are ranges of keys with about ``bucket_rows`` rows.  Each page of
    a bucket belongs to one task, which compares its texts byte for byte, so
    different texts with equal keys stay apart, and passes on one row for
    equal ones.  Pages of the same bucket are then merged without the texts.
    Every text moves once, whatever the size of the input.  Of equal texts the row
    with the most code points stays, then the one with the smallest id; rows
    without an id stay only if no other row of their group has one.  Input
    rows that repeat both id and text are members of the group like any other
    and share the mark of their id.

    Returns one row per input row: doc_id, keep_id, group_size, kept and
    text_sha256 (of the text without white space).  Null texts are empty.
    """
    texts = whole_texts(docs, id_col, text_col).select(
        "doc_id", F.length("text").alias("n_chars"), without_whitespace(F.col("text")).alias("body")
    )
    keyed = texts.withColumn("key", F.xxhash64("body"))
    entries = materialize(
        keyed.select("doc_id", "n_chars", "key", F.sha2("body", 256).alias("text_sha256")), "entries"
    )
    # The directory has at most 2**max_depth rows of three numbers.
    slots = F.broadcast(materialize(directory(entries, bucket_rows, max_depth), "directory"))
    placed = keyed.withColumn("slot", F.shiftrightunsigned("key", 64 - max_depth)).join(slots, "slot")
    placed = placed.withColumn("page", F.pmod(F.xxhash64("doc_id"), "pages"))
    # Complementing the id makes the smallest id the largest value.
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("turned"))).alias("best")
    compared = placed.repartition("bucket", "page").groupBy("bucket", "page", "key", "body")
    compared = compared.agg(F.count("*").alias("members"), best)
    chains = compared.select("key", F.sha2("body", 256).alias("text_sha256"), "members", "best")
    groups = chains.groupBy("key", "text_sha256").agg(F.sum("members").alias("members"), F.max("best").alias("best"))
    groups = materialize(
        groups.filter("members > 1").select(
            "key",
            "text_sha256",
            "members",
            F.bitwise_not("best.turned").alias("best_id"),
            F.col("best.n_chars").alias("best_chars"),
        ),
        "groups",
    )
    found = entries.join(groups, ["key", "text_sha256"], "left")
    alone = F.col("members").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("best_id")) & (F.col("n_chars") == F.col("best_chars")))).alias("kept"),
        "text_sha256",
    )
