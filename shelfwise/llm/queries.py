"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.byte_pairs import byte_pair_ids
from shelfwise.llm.decontamination import benchmark_matches
from shelfwise.llm.exact_dedup import exact_duplicates
from shelfwise.llm.lexical_search import best_matches
from shelfwise.llm.line_dedup import drop_lines, line_bitmaps
from shelfwise.llm.passages import without_repeats
from shelfwise.llm.personal_data import FORMATS, personal_data, span_count, span_list
from shelfwise.llm.pieces import piece_ids
from shelfwise.llm.quality import quality_scores
from shelfwise.llm.simhash import near_duplicate_groups
from shelfwise.llm.token_counts import token_counts
from shelfwise.llm.warc import read_archive, write_archive
from shelfwise.session import fresh_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops lines found in ten or more documents and reports, for each document, what is left."""
    docs = table(spark, tables_dir, "documents")
    kept = drop_lines(docs, line_bitmaps(docs, min_docs=10, min_chars=1))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(table(spark, tables_dir, "documents"), tokenizer, limit=1024)


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def web_archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page and reports the records as they are read back."""
    folder = fresh_folder(spark, "archive")
    write_archive(table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of benchmark items in documents."""
    return benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def piece_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_ids(table(spark, tables_dir, "documents"), model)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by format, and the places of all that was found."""
    found = personal_data(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(span_count(F.col("base"), kind).alias(f"n_{kind}") for kind in FORMATS),
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.col("all_spans")).alias("spans"),
    )


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes runs of 13 words that earlier documents hold, and reports what is left of each document."""
    left = without_repeats(table(spark, tables_dir, "documents"), window=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def byte_pair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text that they decode to, as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_pair_ids(table(spark, tables_dir, "documents"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def lexical_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=10)
