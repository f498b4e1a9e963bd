import random

import xxhash

from shelfwise.llm.components import connected_components
from shelfwise.llm.simhash import BKTree, fingerprint, near_duplicate_groups, near_links, shards

from .corpora import documents, texts

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slow_fingerprint(text):
    words = [w for w in (text or "").translate(FOLD).replace("\t", " ").replace("\n", " ").split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(pairs, nodes):
    label = {n: n for n in nodes}
    while True:
        lower = dict(label)
        for a, b in pairs:
            lower[a] = lower[b] = min(lower[a], lower[b])
        if lower == label:
            return label
        label = lower


def test_matches_brute_force(spark):
    rows = list(enumerate(texts(), 1))
    prints = {d: slow_fingerprint(t) for d, t in rows}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    label = components(close, prints)
    found = {tuple(r) for r in near_duplicate_groups(documents(spark, rows)).collect()}
    assert found == {(d, f"{prints[d]:016x}", label[d]) for d in prints}


def test_all_close_pairs_meet_in_crowded_shards(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(12)) for c in centres for _ in range(40)})
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    edges = near_links(spark.createDataFrame(signed, "fingerprint long"), radius=3, tree_size=8)
    found = {r.node & (1 << 64) - 1: r.label for r in connected_components(edges).collect()}
    close = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    label = components(close, values)
    assert {frozenset(v for v in found if found[v] == x) for x in set(found.values())} == {
        g for x in set(label.values()) if len(g := frozenset(v for v in label if label[v] == x)) > 1
    }


def test_no_tree_holds_all_of_many_alike_fingerprints(spark):
    values = random.Random(8).sample(range(1 << 10), 200)
    rows = shards(spark.createDataFrame([(v,) for v in values], "fingerprint long"), radius=3, tree_size=8).collect()
    trees = {}
    for *key, value in rows:
        trees.setdefault(tuple(key), set()).add(value)
    assert max(map(len, trees.values())) <= 100
    held = {v: {key for key, tree in trees.items() if v in tree} for v in values}
    assert all(held[a] & held[b] for a in values for b in values if (a ^ b).bit_count() <= 3)


def test_tree_finds_all_within_radius():
    rng = random.Random(3)
    tree, values = BKTree(), [rng.getrandbits(16) for _ in range(300)]
    for v in values:
        tree.add(v)
    for v in values[:40]:
        assert sorted(tree.within(v, 3)) == sorted({x for x in values if (x ^ v).bit_count() <= 3})


def test_odd_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    found = near_duplicate_groups(documents(spark, [(None, ""), (7, None), (7, " "), (9, "word")])).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found) == [("7", 7), ("7", 7), ("9", 9), ("None", 7)]
    assert fingerprint("", 3) == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a long, b long")
    found = {r.node: r.label for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
