import gzip
import hashlib
import os
import random

import pytest

from shelfwise.llm.warc import parse, read_archive, write_archive

SCHEMA = "page_id long, url string, html string"


@pytest.fixture()
def folder(scratch):
    return f"{scratch}/archive"


def archived(folder):
    files = sorted(f for f in os.listdir(folder) if f.endswith(".warc.gz"))
    return {f: open(f"{folder}/{f}", "rb").read() for f in files}


def test_round_trip_with_revisits(spark, folder):
    rng = random.Random(4)
    bodies = ["<p>" + "".join(rng.choices("abc é\n\r", k=rng.randint(0, 3000))) for _ in range(40)]
    bodies += [bodies[0] * 3, bodies[0] * 3, bodies[0] * 3, "short", "short", "", None, "a\r\n\r\nWARC/1.1\r\n" * 100]
    rows = [(i * 7 - 20, f"http://example.com/a b/{i}\né" if i % 5 else None, b) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, SCHEMA)
    write_archive(pages, folder, shard_bytes=20_000, file_bytes=5_000)
    groups = {}
    for i, _, b in rows:
        groups.setdefault(b or "", []).append(i)
    want = set()
    for i, _, b in rows:
        data = (b or "").encode()
        last = max(groups[b or ""])
        again = len(data) >= 1000 and i != last
        kind = "revisit" if again else "response"
        want.add((i, len(data), hashlib.sha1(data).hexdigest(), kind, last if again else None, None if again else data))
    found = read_archive(spark, folder).collect()
    assert len(found) == len(rows)
    assert {
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))
        for r in found
    } == want
    files = archived(folder)
    assert len(files) > 5
    order = [int(h["warc-record-id"][12:-1]) for data in files.values() for h, _ in parse(gzip.io.BytesIO(gzip.decompress(data)))]
    assert order == sorted(order)


def test_same_pages_give_same_files(spark, folder):
    rows = [(i, "http://example.com/", f"<p>{i % 9}" * 400) for i in range(100)]
    for part, pages in enumerate((rows, rows[::-1])):
        write_archive(spark.createDataFrame(pages, SCHEMA).repartition(3 + part), f"{folder}{part}", shard_bytes=30_000)
    assert archived(f"{folder}0") == archived(f"{folder}1")


def test_odd_rows(spark, folder):
    rows = [(None, None, "x" * 2000), (None, "u", None), (3, "u", "x" * 2000), (3, "u", "x" * 2000), (2, "u", "x" * 2000)]
    write_archive(spark.createDataFrame(rows, SCHEMA), folder)
    found = [(r.page_id, r.record_type, r.refers_to) for r in read_archive(spark, folder).collect()]
    assert sorted(found, key=str) == [
        (2, "revisit", 3), (3, "response", None), (3, "response", None), (None, "response", None), (None, "response", None)
    ]
    write_archive(spark.createDataFrame([], SCHEMA), f"{folder}-empty")
    assert read_archive(spark, f"{folder}-empty").count() == 0


def test_shards_keep_their_size_on_uneven_pages(spark, folder):
    rows = [(i, "u", "ab" * 50 if i < 900 else f"{i:04d}" * 2500) for i in range(1000)]
    write_archive(spark.createDataFrame(rows, SCHEMA), folder, shard_bytes=120_000, file_bytes=10**9)
    sizes = [
        sum(len(block) for _, block in parse(gzip.io.BytesIO(gzip.decompress(data)))) for data in archived(folder).values()
    ]
    assert len(sizes) == 10 and max(sizes) < 200_000
