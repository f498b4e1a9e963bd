"""Writing web pages to WARC archives and reading them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import Any
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.numbering import with_running_total
from shelfwise.session import materialize

RECORD_URN = "urn:x-page:"
MANIFEST = "manifest.parquet"
ENTRY = "shard int, name string, staged string, records long, bytes long"
RECORD = (
    "page_id long, record_type string, refers_to long, url string, payload_digest string, payload_bytes long, payload binary"
)


def digest_label(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None) -> bytes:
    """One record: a response, or a revisit that holds the response's headers without its payload."""
    sha1 = hashlib.sha1(payload).digest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    own = f"{RECORD_URN}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, sha1.hex())}"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{own}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None,
        "WARC-Payload-Digest": digest_label(sha1),
        "WARC-Block-Digest": digest_label(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<{RECORD_URN}{refers_to}>"
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def compressed(data: bytes) -> bytes:
    """A gzip member that depends on the data alone."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


class RollingWriter:
    """Writes one shard's records to files of about ``file_bytes`` each, under temporary names."""

    def __init__(self, folder: str, shard: int, file_bytes: int) -> None:
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.entries, self.file = shard, file_bytes, [], None

    def add(self, data: bytes) -> None:
        if self.file is None:
            name = f"pages-{self.shard:06d}-{len(self.entries):04d}.warc.gz"
            # Each attempt at a task has its own names, so a repeated task never meets an earlier one's file.
            self.entries.append([self.shard, name, f"_staged/{uuid.uuid4().hex}-{name}", 0, 0])
            self.file = self.store.open_output_stream(f"{self.root}/{self.entries[-1][2]}", compression=None)
        packed = compressed(data)
        self.file.write(packed)
        self.entries[-1][3] += 1
        self.entries[-1][4] += len(packed)
        if self.entries[-1][4] >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            self.file = None


def revisits(sized: DataFrame, min_bytes: int) -> DataFrame:
    """Rows page_id, body_key, refers_to for pages whose payload a page with a larger id holds."""
    long_enough = sized.filter((F.col("bytes") >= min_bytes) & F.col("page_id").isNotNull())
    groups = long_enough.groupBy("body_key").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    groups = materialize(groups.filter("n > 1").drop("n"), "payloads")
    return long_enough.join(groups, "body_key").filter("page_id < refers_to").select(
        "page_id", "body_key", "refers_to"
    ).distinct()


def shard_starts(sized: DataFrame, shard_bytes: int) -> list[float]:
    """Ids at which shards begin, so that each but the last has ``shard_bytes`` of payload or little more.

    Spark's driver gets one id per shard.
    """
    ids = sized.filter("page_id IS NOT NULL").groupBy("page_id").agg(F.sum("bytes").alias("bytes"))
    placed = with_running_total(ids, ["page_id"], "bytes", "through")
    number = F.floor((F.col("through") - F.col("bytes")) / shard_bytes)
    starts = placed.groupBy(number.alias("shard")).agg(F.min("page_id").alias("start")).select("start").collect()
    return sorted({float(r.start) for r in starts})[1:]


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    shard_bytes: int = 128 << 20,
    file_bytes: int = 64 << 20,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Writes a record for every page to a new archive in ``folder``.

    Pages are range-partitioned and sorted by id; a shard holds about
    ``shard_bytes`` of payload, and its files roll at ``file_bytes`` of
    compressed data.  Of equal payloads of at least ``min_revisit_bytes``, the
    page with the largest id is a response and the others revisit it.  Lengths
    and digests are made anew from the payloads.  The same pages give the same
    files whatever the cluster.

    Files get their names once all are complete, and the manifest that makes
    them readable is written last.  Executors reach ``folder`` through
    pyarrow's file systems.  A null payload is empty; pages without an id are
    always responses, in the first shard; a repeated id repeats its record.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), body.alias("body"))
    rows = rows.withColumn("body_key", F.sha2("body", 256))
    sized = materialize(rows.select("page_id", "body_key", F.octet_length("body").alias("bytes")), "payloads")
    starts = shard_starts(sized, shard_bytes)

    # A revisit's mark is sorted in just before its page, which saves a second shuffle of the payloads.
    marks = revisits(sized, min_revisit_bytes)
    both = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(marks, allowMissingColumns=True)
    if starts:
        both = both.withColumn("id_value", F.col("page_id").cast("double"))
        splits = [-math.inf, *starts, math.inf]
        placed = Bucketizer(splits=splits, inputCol="id_value", outputCol="shard", handleInvalid="keep").transform(both)
        shard = F.when(F.col("page_id").isNull(), 0).otherwise(F.col("shard")).cast("int")
        placed = placed.withColumn("shard", shard).drop("id_value")
    else:
        placed = both.withColumn("shard", F.lit(0))
    ordered = placed.repartitionById(len(starts) + 1, F.col("shard")).sortWithinPartitions(
        "page_id", F.col("body").isNotNull(), "body_key", "url"
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, marked = None, {}
        for frame in frames:
            for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                if row.body is None:
                    if marked.get("page_id") != row.page_id:
                        marked = {"page_id": row.page_id}
                    marked[row.body_key] = int(row.refers_to)
                    continue
                page_id = None if row.page_id is None else int(row.page_id)
                refers_to = marked.get(row.body_key) if page_id is not None and marked.get("page_id") == page_id else None
                writer = writer or RollingWriter(folder, int(row.shard), file_bytes)
                writer.add(record(page_id, row.url, row.body.encode("utf-8", "replace"), date, refers_to))
        if writer:
            writer.close()
            yield pd.DataFrame(writer.entries, columns=["shard", "name", "staged", "records", "bytes"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/_staged", recursive=True)
    # Only entries of tasks that succeeded are in this table.
    written = materialize(ordered.mapInPandas(write, ENTRY), "archive")

    def name_files(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for entry in frame.itertuples():
                # After a lost executor a repeated task finds some files renamed already.
                if store.get_file_info(f"{root}/{entry.staged}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{entry.staged}", f"{root}/{entry.name}")
            yield frame

    # Many tasks name the files; only the list of names is brought into one file.
    named = written.repartition(len(starts) + 1, "name").mapInPandas(name_files, ENTRY).drop("staged")
    materialize(named, "archive").coalesce(1).sortWithinPartitions("name").write.parquet(f"{folder}/{MANIFEST}")


def parse(stream: Any) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, str] = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def page_number(urn: str | None) -> int | None:
    found = re.search(rf"{RECORD_URN}(-?\d+)>$", urn or "")
    return int(found[1]) if found else None


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Reads the records that the archive's manifest lists, one task per file.

    Returns page_id, record_type, refers_to, url, payload_digest (lower-case
    hex SHA-1), payload_bytes and payload, which is null for revisits and
    without ``with_payload``.  A response whose payload does not match its
    digest raises an error.
    """
    files = spark.read.parquet(f"{folder}/{MANIFEST}").select("name")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (name for frame in frames for name in frame["name"]):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for headers, block in parse(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response = headers["warc-type"] == "response"
                    digest = headers["warc-payload-digest"]
                    if response and digest_label(hashlib.sha1(payload).digest()) != digest:
                        raise ValueError(f"{name}: the payload of {headers['warc-record-id']} does not match its digest")
                    length = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
                    rows.append(
                        (
                            page_number(headers["warc-record-id"]),
                            headers["warc-type"],
                            page_number(headers.get("warc-refers-to")),
                            headers.get("warc-target-uri"),
                            base64.b32decode(digest.partition(":")[2]).hex(),
                            int(length[1]),
                            payload if response and with_payload else None,
                        )
                    )
                    held += len(payload) if with_payload else 0
                    if len(rows) >= 5000 or held > 32 << 20:
                        yield as_frame(rows)
                        rows, held = [], 0
            yield as_frame(rows)

    def as_frame(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
        return frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return files.repartition(max(1, files.count()), "name").mapInPandas(read, RECORD)
