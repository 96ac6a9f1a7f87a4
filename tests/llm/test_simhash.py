"""Fingerprints, BK-trees and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import xxhash

from edgescore.llm.components import connected_components
from edgescore.llm.simhash import (BKTree, fingerprint, fingerprint_links, near_duplicate_groups,
                                   one_of_each_group)


def slow_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(points: dict[int, int], links) -> dict[int, int]:
    label = {i: i for i in points}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprint_counts_every_shingle(sentence):
    for text in ("", " \n", "One", "one TWO three", "a b c a b c a b c d", "É é x y z w", sentence(1, 400)):
        assert fingerprint(text.encode()) == slow_fingerprint(text)
    assert fingerprint(None) == 0


def test_tree_finds_all_points_in_the_radius():
    rng = random.Random(5)
    points = [rng.getrandbits(10) for _ in range(300)]
    tree = BKTree()
    for i, point in enumerate(points):
        tree.add(point, i)
    for query in points[:40]:
        assert sorted(tree.within(query, 2)) == [i for i, p in enumerate(points) if (p ^ query).bit_count() <= 2]


def test_links_connect_the_same_groups_as_all_pairs(spark):
    rng = random.Random(3)
    points = set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            points.add(value)
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    points = dict(enumerate(sorted(points)))
    pairs = [(a, b) for a in points for b in points if a < b and (points[a] ^ points[b]).bit_count() <= 2]
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in points.items()],
                                  "id long, fingerprint long")
    links = [tuple(r) for r in fingerprint_links(table).collect()]
    assert all((points[a] ^ points[b]).bit_count() <= 2 for a, b in links)
    assert groups(points, links) == groups(points, pairs)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (None, 3), (1, 0)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {n: 100 for n in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_copies_null_and_repeated_rows(make_docs, sentence):
    text = sentence(1, 60)
    docs = make_docs([(5, text), (3, text.upper()), (9, sentence(2, 60)), (4, None), (2, " "), (None, text), (9, "x")])
    found = sorted(((r["doc_id"], r["component_id"]) for r in near_duplicate_groups(docs).collect()), key=str)
    assert found == [(2, 2), (3, 3), (4, 2), (5, 3), (9, 9), (9, 9), (None, 3)]
    kept = [r["doc_id"] for r in one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == [2, 3, 9, 9, None]
    assert near_duplicate_groups(make_docs([])).count() == 0
