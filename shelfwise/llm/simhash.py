"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.text import whole_texts
from shelfwise.session import materialize

BITS = 64
FULL = (1 << BITS) - 1
#: Hashes whose bits are counted at once, which bounds memory for long texts.
COUNTED_AT_ONCE = 1 << 16
SPLITS = 3
#: Size of the blocks of a shard that splits leave too large, as a multiple of the size asked for.
BLOCK = 4


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned number.

    Shingles are runs of ``shingle_words`` words, A-Z lower-cased, joined by
    a space and hashed by XXH64 (seed 42).  A bit is set if it is set in over
    half of the hashes, repeats included.  A text with fewer words is a single
    shingle; one without words has the fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    stops = [e - 1 for e in ends[shingle_words - 1 :]] or [len(line)]
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    hashes = np.fromiter(
        map(digest, map(line.__getitem__, map(slice, starts, stops))), np.uint64, len(stops)
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at : at + COUNTED_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id and fingerprint (a signed long holding the 64 bits)."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return whole_texts(docs, id_col, text_col).select("doc_id", of_texts("text").alias("fingerprint"))


class BKTree:
    """Fingerprints as a tree whose children are keyed by their distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> list[int]:
        """All stored fingerprints at most ``radius`` bits away."""
        found, left = [], [self.root] if self.root else []
        while left:
            held, children = left.pop()
            distance = (held ^ value).bit_count()
            if distance <= radius:
                found.append(held)
            if children:
                # By the triangle inequality no other edge leads to a match.
                left += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        return found


def linked(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Edges (fingerprint, group's smallest) that join what is within the radius, one for each member."""
    tree, parent = BKTree(), {v: v for v in values}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    for value in parent:
        for near in tree.within(value, radius):
            a, b = top(near), top(value)
            parent[max(a, b)] = min(a, b)
        tree.add(value)
    return [(v, top(v)) for v in parent if top(v) != v]


def split_mask(mask: int, parts: int) -> list[int]:
    """Masks that add to ``mask`` one of ``parts`` blocks of the bits that it leaves free."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    cuts = [round(len(free) * i / parts) for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[lo:hi]) for lo, hi in zip(cuts, cuts[1:])]


def long(value: int) -> Column:
    """An unsigned number as the column of the signed long with the same bits."""
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("long")


def in_blocks(rows: DataFrame, large: DataFrame, size: int) -> DataFrame:
    """Cuts large shards into blocks of about ``size``; a part holds two of them, and every two meet in one."""
    blocks = F.coalesce(F.ceil(F.col("count") / size), F.lit(1))
    rows = rows.join(large, ["mask", "bucket"], "left").withColumn("blocks", blocks)
    rows = rows.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    part = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    return rows.filter("own <> other OR blocks = 1").select("mask", "bucket", part.alias("part"), "fingerprint")


def shards(values: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Puts fingerprints into shards of about ``tree_size`` so that all within the radius meet.

    Two fingerprints that differ in ``radius`` bits agree on at least one of
    ``radius + 1`` blocks, so each goes to one shard per block.  A shard that
    is still too large is split again by the bits that its key leaves free, up
    to SPLITS times.  What then still shares a key, 37 bits at a radius of 3,
    is alike throughout and is cut into blocks that meet in pairs.  Returns
    mask, bucket (the bits under the mask), part (a pair of blocks) and
    fingerprint.
    """
    done, parts = None, radius + 1
    masks, rows = [0], values.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    for split in range(1, SPLITS + 1):
        finer = {m: split_mask(m, parts) for m in masks}
        choices = F.create_map(*(x for m, several in finer.items() for x in (long(m), F.array(*map(long, several)))))
        rows = rows.select(F.explode(F.element_at(choices, F.col("mask"))).alias("mask"), "fingerprint")
        rows = materialize(
            rows.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"), "fingerprint"),
            "shards",
        )
        masks = sorted({n for several in finer.values() for n in several})
        large = rows.groupBy("mask", "bucket").count().filter(F.col("count") > tree_size)
        large = materialize(large, "shards")
        if split == SPLITS or large.isEmpty():
            break
        small = rows.join(large, ["mask", "bucket"], "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = rows.join(large, ["mask", "bucket"], "left_semi").select("mask", "fingerprint")
    # Shards of up to two blocks would only be copied.
    rows = in_blocks(rows, large.filter(F.col("count") > 2 * BLOCK * tree_size), BLOCK * tree_size)
    return rows if done is None else rows.unionByName(done.withColumn("part", F.lit(0).cast("long")))


def near_links(values: DataFrame, radius: int, tree_size: int = 1024) -> DataFrame:
    """Edges a, b between fingerprints that together join all pairs within the radius."""
    keys = ["mask", "bucket", "part"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row
            for frame in frames
            for row in zip(
                *(frame[key].tolist() for key in keys), frame["fingerprint"].to_numpy().view(np.uint64).tolist()
            )
        )
        edges: list[tuple[int, int]] = []
        for _, members in groupby(rows, key=lambda row: row[:-1]):
            edges += linked([row[-1] for row in members], radius)
            if len(edges) > 50_000:
                yield as_frame(edges)
                edges = []
        yield as_frame(edges)

    def as_frame(edges: list[tuple[int, int]]) -> pd.DataFrame:
        pairs = np.array(edges, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    placed = shards(values, radius, tree_size)
    placed = placed.repartition(*keys).sortWithinPartitions(*keys, "fingerprint")
    return placed.mapInPandas(search, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Groups documents whose fingerprints link at ``max_bits`` or fewer differing bits, directly or in steps.

    Equal fingerprints become one node before any search, so thousands of
    copies cost as much as one.  Shards of the rest become BK-trees in the
    tasks that own them.  Returns one row per input row: doc_id, fingerprint
    (16 lower-case hex digits) and component_id, the smallest doc_id of the
    group.  Null and empty texts have the fingerprint zero and link like any
    other; rows without an id join a group but never name it unless no member
    has one.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = connected_components(near_links(nodes.select("fingerprint"), max_bits))
    placed = nodes.join(groups, nodes.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
    )
    names = placed.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = materialize(placed.join(names, "label").select("fingerprint", "component_id"), "fingerprints")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
