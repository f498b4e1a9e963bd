"""Streaming ingest with exactly-once tables, built on ``foreachBatch``.

The raw feed is read as a file stream with the fixed schema.  Each
micro-batch is validated; invalid lines go to a quarantine table and valid
lines are de-duplicated against everything already stored.  Every table the
stream writes is partitioned by the micro-batch id (``batch_id``), and each
batch replaces only its own partitions, computed against the batches before
it, so a batch replayed after a failure rewrites exactly what it wrote
before: no row is lost or repeated, and the stream resumes from its
checkpoint.  No id state is kept in the stream itself, so state does not grow
with the number of lines; the stored ids of the months a batch touches serve
as the de-duplication state (partition pruning on ``sale_month``).

Besides the fact table, each batch writes two small derived deltas of its new
lines: per (branch, day) line, unit and revenue totals, and per item the
latest stock snapshot.  Reading a derived table sums (or takes the latest
of) the deltas, so late lines update the day they belong to, and an older
sale date never replaces a newer snapshot.

Micro-batches leave many small files, so every few batches the fact table's
earlier ones are merged.  A compaction writes the touched months anew and then
a manifest, which names the merged files of every month; only with the
manifest do they count.  Readers take the months from the last manifest and
later batches from their own files, so they find each row once at any time,
and a compaction that stops halfway is simply done again.  Superseded files
stay for readers that still use them, until the table's owner removes them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import utc_instant
from shelfwise.operators import marts
from shelfwise.operators.aggregates import line_count, money_sum
from shelfwise.session import hadoop_path, path_exists
from shelfwise.sources import feed, sinks
from shelfwise.sources.schemas import FACT_COLUMNS, FACT_SALES, RAW_SALES, REJECTS

BATCH = "batch_id"
#: Files in a micro-batch unless the caller says otherwise, so a backlog is taken in steps.
MAX_FILES = 1000
#: Earlier batches are merged after so many new ones.
COMPACT_EVERY = 20
#: Partition column of merged files and manifests: the last batch they include.
UPTO = "upto_batch"
MANIFEST = "sale_month string, written int"


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one streaming ingest."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_sales"

    @property
    def merged(self) -> str:
        return f"{self.root}/fact_merged"

    @property
    def manifests(self) -> str:
        return f"{self.root}/fact_manifests"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def daily_totals(self) -> str:
        return f"{self.root}/daily_branch_totals_delta"

    @property
    def latest_stock(self) -> str:
        return f"{self.root}/latest_stock_delta"


def feed_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    """The raw feed files below ``source_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(RAW_SALES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _with_batch(schema: T.StructType | str) -> T.StructType:
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return T.StructType([*fields.fields, T.StructField(BATCH, T.LongType())])


def _stored(spark: SparkSession, path: str, schema: T.StructType, before_batch: int) -> DataFrame | None:
    """What earlier batches wrote; the schema is given because a table without rows has no files."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(_with_batch(schema)).parquet(path).where(F.col(BATCH) < before_batch)


def _last_manifest(spark: SparkSession, layout: StreamLayout, before_batch: int) -> int | None:
    """The last batch of the latest finished compaction that includes only batches before ``before_batch``."""
    if not path_exists(spark, layout.manifests):
        return None
    folder, store = hadoop_path(spark, layout.manifests)
    names = [entry.getPath().getName() for entry in store.listStatus(folder)]
    done = [int(n.split("=")[1]) for n in names if path_exists(spark, f"{layout.manifests}/{n}/_SUCCESS")]
    return max((upto for upto in done if upto < before_batch), default=None)


def _merged_months(spark: SparkSession, layout: StreamLayout, upto: int) -> dict[str, int]:
    """For each month in the manifest, the compaction that wrote its files."""
    return dict(spark.read.schema(MANIFEST).parquet(f"{layout.manifests}/{UPTO}={upto}").collect())


def stored_lines(spark: SparkSession, layout: StreamLayout, before_batch: int = 2**62) -> DataFrame:
    """The lines of all batches before ``before_batch``, each once, from merged files where there are any."""
    empty = spark.createDataFrame([], FACT_SALES)
    lines = _stored(spark, layout.fact, FACT_SALES, before_batch)
    lines = empty if lines is None else lines
    upto = _last_manifest(spark, layout, before_batch)
    if upto is None:
        return lines.select(*FACT_COLUMNS)
    schema = T.StructType([*FACT_SALES.fields, T.StructField(UPTO, T.IntegerType())])
    months = _merged_months(spark, layout, upto)
    current = [(F.col("sale_month") == month) & (F.col(UPTO) == written) for month, written in months.items()]
    merged = spark.read.schema(schema).parquet(layout.merged).where(reduce(Column.__or__, current, F.lit(False)))
    return merged.select(*FACT_COLUMNS).unionByName(lines.where(F.col(BATCH) > upto).select(*FACT_COLUMNS))


def compact(spark: SparkSession, layout: StreamLayout, upto: int) -> None:
    """Merges the files of all batches up to ``upto``, in the months that changed since the last compaction.

    Doing it again, after a stop or for good measure, changes no row.
    """
    before = _last_manifest(spark, layout, upto + 1)
    batches = _stored(spark, layout.fact, FACT_SALES, upto + 1)
    if before == upto or batches is None:
        return
    new = batches if before is None else batches.where(F.col(BATCH) > before)
    months = [r[0] for r in new.select("sale_month").distinct().collect()]
    if months:
        lines = stored_lines(spark, layout, upto + 1).where(F.col("sale_month").isin(months))
        sinks.replace_partitions(lines.withColumn(UPTO, F.lit(upto)), layout.merged, (UPTO, "sale_month"))
    written = {} if before is None else _merged_months(spark, layout, before)
    manifest = spark.createDataFrame(list((written | dict.fromkeys(months, upto)).items()), MANIFEST)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{layout.manifests}/{UPTO}={upto}")


def _replace_batch(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def process_batch(
    layout: StreamLayout, batch: DataFrame, batch_id: int, compact_every: int = COMPACT_EVERY
) -> None:
    """Validate one micro-batch and write its new lines, rejects and deltas; merge earlier batches now and then."""
    spark = batch.sparkSession
    if batch_id and batch_id % compact_every == 0:
        compact(spark, layout, batch_id - 1)
    processed_at = _dt.datetime.now(_dt.timezone.utc)
    batch = batch.persist()
    try:
        rejects = feed.rejected_lines(batch)
        old_rejects = _stored(spark, layout.quarantine, REJECTS, batch_id)
        if old_rejects is not None:
            rejects = rejects.join(old_rejects.select("id"), "id", "left_anti")
        _replace_batch(rejects.withColumn(BATCH, F.lit(batch_id)), layout.quarantine, (BATCH,))

        lines = feed.valid_lines_with_audit(batch, utc_instant(processed_at)).persist()
        months = [r[0] for r in lines.select("sale_month").distinct().collect()]
        old = stored_lines(spark, layout, batch_id).where(F.col("sale_month").isin(months)).select("id")
        new = lines.join(old, "id", "left_anti") if batch_id and months else lines
        new = new.select(*FACT_COLUMNS).withColumn(BATCH, F.lit(batch_id)).persist()
        _replace_batch(new, layout.fact, ("sale_month", BATCH))

        totals = new.groupBy("branch_id", "sale_date").agg(
            line_count().alias("lines"), F.sum("units_sold").alias("units"), money_sum().alias("revenue")
        )
        _replace_batch(totals.withColumn(BATCH, F.lit(batch_id)), layout.daily_totals, (BATCH,))
        stock = marts.latest_stock(new)
        _replace_batch(stock.withColumn(BATCH, F.lit(batch_id)), layout.latest_stock, (BATCH,))
        new.unpersist()
        lines.unpersist()
    finally:
        batch.unpersist()


def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = MAX_FILES, available_now: bool = True,
                 compact_every: int = COMPACT_EVERY):
    """Start (or resume from its checkpoint) the ingest stream; returns the StreamingQuery."""
    layout = StreamLayout(out_dir.rstrip("/"))
    stream = feed_stream(spark, source_dir, file_glob, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(layout, df, bid, compact_every))
        .option("checkpointLocation", layout.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_ingest(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
               max_files_per_trigger: int | None = MAX_FILES, compact_every: int = COMPACT_EVERY) -> StreamLayout:
    """Run the ingest over everything available now and wait for it to finish."""
    q = start_ingest(spark, source_dir, out_dir, file_glob, max_files_per_trigger, compact_every=compact_every)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return StreamLayout(out_dir.rstrip("/"))


_DELTA_SCHEMAS = {
    "quarantine": REJECTS,
    "daily_totals": "branch_id string, sale_date date, lines long, units long, revenue decimal(18,2)",
    "latest_stock": "branch_id string, city string, product_id string, category string, "
    "last_sale_date date, last_id long, stock_remaining long",
}


def _read(spark: SparkSession, layout: StreamLayout, name: str) -> DataFrame:
    """A table the stream wrote, or an empty one when no batch had rows for it."""
    path = getattr(layout, name)
    if path_exists(spark, path):
        return spark.read.schema(_with_batch(_DELTA_SCHEMAS[name])).parquet(path).drop(BATCH)
    return spark.createDataFrame([], _DELTA_SCHEMAS[name])


def fact_table(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The streamed fact table: one row per valid id."""
    return stored_lines(spark, layout)


def compact_all(spark: SparkSession, layout: StreamLayout) -> None:
    """Merges everything stored so far; for a stream that isn't running."""
    if path_exists(spark, layout.fact):
        stored = _stored(spark, layout.fact, FACT_SALES, 2**62)
        last = stored.agg(F.max(BATCH)).first()[0]
        if last is not None:
            compact(spark, layout, last)


def month_files(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Per month of the fact table: lines, units, revenue and the number of files that hold them."""
    placed = stored_lines(spark, layout).withColumn("file", F.input_file_name())
    return placed.groupBy("sale_month").agg(
        line_count().alias("lines"),
        F.sum("units_sold").alias("total_units"),
        money_sum().alias("total_revenue"),
        F.count_distinct("file").alias("data_files"),
    )


def quarantine_table(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return _read(spark, layout, "quarantine")


def daily_branch_totals(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Per (branch, day): lines, units and revenue over all batches."""
    deltas = _read(spark, layout, "daily_totals")
    return deltas.groupBy("branch_id", "sale_date").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"),
        money_sum("revenue").alias("revenue"),
    )


def latest_stock(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Per item: the latest snapshot over all batches (greatest sale date, then id)."""
    deltas = _read(spark, layout, "latest_stock")
    best = deltas.groupBy(*marts.ITEM_KEYS).agg(
        F.max(F.struct("last_sale_date", "last_id", "stock_remaining")).alias("_b")
    )
    return best.select(
        *marts.ITEM_KEYS,
        F.col("_b.last_sale_date").alias("last_sale_date"),
        F.col("_b.last_id").alias("last_id"),
        F.col("_b.stock_remaining").alias("stock_remaining"),
    )
