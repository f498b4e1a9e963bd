"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.session import materialize

#: Bytes of a turn's key.
KEY = 16
NODE = (
    "node_id binary, parent_id binary, depth int, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, at_edge boolean"
)
#: The first and last path of a partition follow its nodes in the same table.
SCHEMA = f"{NODE}, part int, path binary, words array<int>"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path and words.

    ``turns`` has conv_id, turn, role and text.  A path joins the 128-bit keys
    of a conversation's turns, ordered by turn (null first), so equal openings
    are equal bytes; words counts the words of each turn.  A null role or text
    is empty.  Rows with equal turn numbers are all kept, in the order of
    their keys.  ``conversations`` may name further ids that have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("int")
    keyed = turns.select("conv_id", F.struct("turn", key.alias("key"), words.alias("words")).alias("turn"))
    if conversations is not None:
        no_turn = F.lit(None).cast(keyed.schema["turn"].dataType)
        keyed = keyed.unionByName(conversations.select("conv_id", no_turn.alias("turn")))
    # Null turns aren't collected, so a conversation without any has an empty list.
    ordered = keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    joined = F.unhex(F.array_join(F.transform("turns.key", F.hex), ""))
    return ordered.select("conv_id", joined.alias("path"), F.col("turns.words").alias("words"))


@dataclass
class Path:
    """A distinct conversation: its turns' keys and word counts, and the ids of the nodes from the root to its end."""

    keys: bytes
    words: list[int]
    nodes: list[bytes]

    @classmethod
    def read(cls, keys: bytes, words: list[int]) -> Path:
        """A node's id is the MD5 of the keys that lead to it."""
        digest = hashlib.md5()
        nodes = [digest.digest()]
        for start in range(0, len(keys), KEY):
            digest.update(keys[start : start + KEY])
            nodes.append(digest.digest())
        return cls(keys, words, nodes)

    def shared(self, other: Path) -> int:
        """The number of first turns that two paths have in common."""
        depth = 0
        for mine, theirs in zip(self.nodes[1:], other.nodes[1:]):
            if mine != theirs:
                break
            depth += 1
        return depth


@dataclass
class Top:
    """The highest node of a component, with the sums over its members and over the nodes below it."""

    path: Path
    depth: int
    n_convs: int
    conv_id: int | None
    n_children: int = 0
    leaves_below: int = 0
    saved_below: int = 0

    def rise(self, depth: int) -> Iterator[tuple]:
        """Moves up to the node at ``depth`` and yields the nodes it leaves, each the only child of the next."""
        while self.depth > depth:
            d, nodes = self.depth, self.path.nodes
            leaves = self.leaves_below if self.n_children else 1
            saved = self.saved_below + ((self.n_convs - 1) * self.path.words[d - 1] if d else 0)
            parent = nodes[d - 1] if d else None
            yield nodes[d], parent, d, self.conv_id, self.n_convs, self.n_children, leaves, saved
            self.depth, self.n_children, self.leaves_below, self.saved_below = d - 1, 1, leaves, saved

    def absorb(self, other: Top) -> None:
        """Adds a component whose top is the same node."""
        self.n_convs += other.n_convs
        self.conv_id = least(self.conv_id, other.conv_id)
        self.n_children += other.n_children
        self.leaves_below += other.leaves_below
        self.saved_below += other.saved_below


def least(a: int | None, b: int | None) -> int | None:
    return min((x for x in (a, b) if x is not None), default=None)


def forest(tops: list[Top]) -> Iterator[tuple]:
    """Nodes of the trie over sorted, distinct paths.

    Neighbours are joined in descending order of the turns they share.  Each
    union takes two components to the node where they part.
    """
    owner = list(range(len(tops)))

    def find(i: int) -> int:
        while owner[i] != i:
            owner[i] = i = owner[owner[i]]
        return i

    shared = [a.path.shared(b.path) for a, b in pairwise(tops)]
    for edge in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
        left, right = find(edge), find(edge + 1)
        yield from tops[left].rise(shared[edge])
        yield from tops[right].rise(shared[edge])
        tops[left].absorb(tops[right])
        owner[right] = left
    yield from tops[find(0)].rise(-1)


def mend(last: Path, first: Path) -> Iterator[tuple]:
    """What to add to the nodes that two neighbouring forests share, given the paths on both sides of the border.

    Both forests counted the shared nodes: each but the deepest has one child
    too many, the words of every one are saved once more, and a path that
    ended on the left is no leaf if it goes on at the right.
    """
    border, saved = last.shared(first), 0
    for depth in range(border, -1, -1):
        saved += last.words[depth - 1] if depth else 0
        parent = last.nodes[depth - 1] if depth else None
        yield last.nodes[depth], parent, depth, None, 0, -(depth < border), -(len(last.words) == border), saved


def batch_of(nodes: list[tuple], edge: set[bytes] | None = None, ends: tuple[int, list[Path]] = (0, [])) -> pa.RecordBatch:
    """Nodes as rows; those in ``edge``, or all without it, may be shared with other forests."""
    conv_of = {node: conv for node, _, _, conv, *_ in nodes}
    rows = [(*n[:4], conv_of.get(n[1]), *n[4:], edge is None or n[0] in edge, None, None, None) for n in nodes]
    part, paths = ends
    rows += [(None,) * 10 + (part, p.keys, p.words) for p in paths]
    types = [pa.binary()] * 2 + [pa.int32()] + [pa.int64()] * 6 + [pa.bool_(), pa.int32(), pa.binary(), pa.list_(pa.int32())]
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)


def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grows a forest from each batch of a partition's sorted paths, mending the borders between batches."""
    first = last = None
    for batch in batches:
        rows = batch.to_pylist()
        if not rows:
            continue
        paths = [Path.read(bytes(r["path"]), r["words"]) for r in rows]
        tops = [Top(p, len(p.words), r["n_convs"], r["conv_id"]) for p, r in zip(paths, rows)]
        yield batch_of(list(forest(tops)), {*paths[0].nodes, *paths[-1].nodes})
        if last is not None:
            yield batch_of(list(mend(last, paths[0])))
        first, last = first or paths[0], paths[-1]
    if last is not None:
        yield batch_of([], ends=(TaskContext.get().partitionId(), [first, last]))


def mend_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            left, right = (Path.read(bytes(r[side]["path"]), r[side]["words"]) for side in ("last", "first"))
            yield batch_of(list(mend(left, right)))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The trie over the paths of conversations, one row per node.

    A node is a distinct sequence of first turns; the root is the empty one.
    Conversations that start with it, ended or not, are its members.

    Equal paths are counted first, so a conversation with millions of copies
    is one path.  Distinct paths are sorted by range and each batch of a task
    grows its own forest, which bounds a task's memory.  Only nodes on the
    border between two forests are then merged; their number depends on the
    number of batches.

    Returns node_id, parent_id, depth, conv_id (the smallest member; ids may
    be null), parent_conv_id (the parent's conv_id), n_convs (members),
    n_children, n_leaves (nodes without children at or below this one) and
    saved_tokens: the words of turns that need to be read once only instead of
    once for each member, at or below this node.  No paths give no nodes.
    """
    distinct = paths.groupBy("path", "words").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path")
    grown = materialize(ordered.mapInArrow(grow, SCHEMA), "trie")

    # Two rows per partition: its first path, then its last.
    ends = grown.filter("part IS NOT NULL").select("part", F.struct("path", "words").alias("last"))
    following = ends.withColumn("first", F.lead("last").over(Window.orderBy("part", "last.path")))
    following = following.withColumn("next", F.lead("part").over(Window.orderBy("part", "last.path")))
    borders = following.filter("next > part").select("last", "first")
    mended = borders.mapInArrow(mend_partitions, SCHEMA)

    nodes = grown.filter("part IS NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    edge = nodes.filter("at_edge").unionByName(mended).groupBy("node_id", "parent_id", "depth")
    edge = materialize(edge.agg(F.min("conv_id").alias("conv_id"), *sums), "trie_edge")
    # Only parents at an edge have a smallest member that their children's forest may not know.
    parents = edge.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("merged"), F.lit(True).alias("known"))
    whole = nodes.filter("NOT at_edge").select(*edge.columns, "parent_conv_id")
    whole = whole.unionByName(edge.withColumn("parent_conv_id", F.lit(None).cast("long")))
    parent_conv = F.when(F.col("known"), F.col("merged")).otherwise(F.col("parent_conv_id"))
    return whole.join(parents, "parent_id", "left").select(
        "node_id", "parent_id", "depth", "conv_id", parent_conv.alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
    )


def ending_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    The digest needs the ids in order, so a node's ids stream through one
    task, which holds a batch of them at a time.  Null ids are left out.
    Nodes where no conversation ends have no row.  Returns node_id and
    ends_sha256.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for at, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at == node:
                    running.update(b",%d" % conv_id)
                    continue
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = at, hashlib.sha256(b"%d" % conv_id)
            yield rows(done)
        yield rows([] if node is None else [(node, running.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        columns = [pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))]
        return pa.RecordBatch.from_arrays(columns, ["node_id", "ends_sha256"])

    ends = paths.filter("conv_id IS NOT NULL").select(F.unhex(F.md5("path")).alias("node_id"), "conv_id")
    ordered = ends.repartition("node_id").sortWithinPartitions("node_id", "conv_id")
    return ordered.mapInArrow(digest, "node_id binary, ends_sha256 string")
