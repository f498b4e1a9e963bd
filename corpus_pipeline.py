"""Prepares a document corpus for language-model training, in five stages.

Poor texts go first, then lines that repeat across documents, then all but one
of each group of near duplicates, then documents that hold benchmark passages;
what is left becomes SentencePiece ids.  Every stage takes (spark, docs,
tables_dir), where docs has the columns of the documents table, and works on
all that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import benchmark_matches
from shelfwise.llm.line_dedup import drop_lines, line_bitmaps
from shelfwise.llm.pieces import piece_ids
from shelfwise.llm.quality import quality_model
from shelfwise.llm.queries import table
from shelfwise.llm.simhash import near_duplicate_groups
from shelfwise.session import discarded_stages, fresh_folder, materialize, temporary_stages


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality model scores below 0.3."""
    score = quality_model(docs, table(spark, tables_dir, "labels"))
    return docs.filter(score("text", "n_chars") >= 0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves the first of the lines that ten or more documents share, and drops the others.

    Null texts stay null; a document without any line left stays as an empty text.
    """
    kept = drop_lines(docs, line_bitmaps(docs, min_docs=10, keep_first=True))
    changed = F.col("n_dropped") > 0
    new = {
        "text": F.when(changed, F.col("kept")).otherwise(F.col("row.text")),
        "n_chars": F.when(changed, F.length("kept").cast("long")).otherwise(F.col("row.n_chars")),
    }
    return kept.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves one document of each group of near duplicates, that with the smallest id.

    Each row is judged by its own text, also where ids are missing or
    repeated.  Rows that repeat both id and text stay or go together.
    """
    text_key = F.xxhash64("text")
    row_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_key.alias("text_key"))
    groups = near_duplicate_groups(docs.select(row_key.alias("row_key"), "text"), 3, 3, id_col="row_key")
    others = groups.filter("doc_id <> component_id").select("doc_id.*").distinct()
    others = materialize(others.withColumnRenamed("doc_id", "id"), "copies")
    return docs.join(others, docs.doc_id.eqNullSafe(others.id) & (text_key == others.text_key), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, exactly or with a few words changed.

    Each row is judged by its own text, also where ids are missing or repeated.
    """
    row_key = F.xxhash64("doc_id", "text")
    keyed = docs.select(row_key.alias("row_key"), "text")
    found = benchmark_matches(keyed, table(spark, tables_dir, "benchmark"), id_col="row_key").select("doc_id")
    leaks = materialize(found.distinct().withColumnRenamed("doc_id", "leak"), "leaks")
    return docs.join(leaks, row_key == leaks.leak, "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turns the texts into SentencePiece ids that decode to the same texts."""
    return piece_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all stages over the documents table; each result is written and read again.

    Only the last result stays, until the session ends.
    """
    docs, path = table(spark, tables_dir, "documents"), fresh_folder(spark, "corpus")
    with temporary_stages(spark) as store, discarded_stages(spark):
        for _, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, tables_dir))
        STAGES[-1][1](spark, docs, tables_dir).write.parquet(path)
    return spark.read.parquet(path)
