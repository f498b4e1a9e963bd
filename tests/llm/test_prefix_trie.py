import hashlib
import random
from collections import defaultdict

from shelfwise.llm.prefix_trie import conversation_paths, ending_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node_id string"


def conversations(rng: random.Random, n: int) -> dict:
    """Invented chats with shared openings, copies, null ids and fields, and one very long chat."""
    turns = [("user", "one two"), ("user", None), (None, "three"), ("assistant", "a  b\tc"), ("user", "")]
    chats = {i: [rng.choice(turns) for _ in range(rng.randint(0, 5))] for i in range(n)}
    chats |= {n + i: [turns[0], turns[3]] for i in range(n)}
    return chats | {3 * n: turns * 60, None: [turns[0]]}


def expected(chats: dict) -> set:
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in chats.items():
        path = tuple((role or "", text or "") for role, text in turns)
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    below, nodes = {}, set()
    for path in sorted(members, key=len, reverse=True):
        under = [below[child] for child in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        below[path] = sum(u[0] for u in under) or 1, saved + sum(u[1] for u in under)
        first = [min((m for m in members[p] if m is not None), default=None) if p is not None else None
                 for p in (path, path[:-1] if path else None)]
        ids = ",".join(map(str, sorted(c for c in ends[path] if c is not None)))
        digest = hashlib.sha256(ids.encode()).hexdigest() if ids else None
        nodes.add((len(path), *first, len(members[path]), len(children[path]), *below[path], digest))
    return nodes


def found(spark, chats: dict) -> list:
    rows = [(c, i or None, *turn, "clash") for c, turns in chats.items() for i, turn in enumerate(turns)]
    random.Random(3).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    paths = conversation_paths(spark.createDataFrame(rows, SCHEMA), ids).cache()
    nodes = prefix_trie(paths).join(ending_digests(paths), "node_id", "left")
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return [tuple(r) for r in nodes.select(columns).collect()]


def test_nodes_match_brute_force_across_batches_and_partitions(spark):
    chats = conversations(random.Random(13), 150)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        for rows_per_batch in ("4", before):
            spark.conf.set(size, rows_per_batch)
            nodes = found(spark, chats)
            assert len(nodes) == len(set(nodes)) and set(nodes) == expected(chats)
    finally:
        spark.conf.set(size, before)


def test_few_or_no_conversations(spark):
    assert found(spark, {}) == []
    (root,) = found(spark, {5: []})
    assert root[:7] == (0, 5, None, 1, 0, 1, 0)
    repeated = spark.createDataFrame([(1, 0, "user", "hi", "")] * 2, SCHEMA)
    assert sorted(r.depth for r in prefix_trie(conversation_paths(repeated)).collect()) == [0, 1, 2]
