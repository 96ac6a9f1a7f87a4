"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from edgescore.llm import minhash
from edgescore.llm.minhash import near_duplicate_sets, shingle_sets
from edgescore.llm.runs import runs, spanning_links


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    found = []
    for i, (doc_id, _) in enumerate(rows):
        low = min((r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None), default=None)
        found.append((doc_id, len(sets[i]), low, doc_id == low))
    return sorted(found, key=str)


def edited(text, rng, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = "new%d" % rng.randrange(10**6)
    return " ".join(words)


def test_sets_hold_every_shingle_once(sentence):
    texts = ["", None, " \n", "One", "one TWO", "a b c", "a b c a b c a b c", "É é x y", sentence(1, 700)]
    assert [len(s) for s in shingle_sets([t and t.encode() for t in texts])] == [len(shingles(t)) for t in texts]
    a, b, c, d = shingle_sets([b"a b", b"A  b", b"b a", b"a b a"])
    assert a.tolist() == b.tolist() and not {*a} & {*c} and not {*a} & {*d}


def test_runs_cross_batches():
    keys = [1, 1, 2, 3, 3, 3, 3, 4]
    for size in (1, 2, 3, 8):
        batches = [pa.RecordBatch.from_pydict({"k": keys[i:i + size], "v": list(range(i, min(i + size, 8)))})
                   for i in range(0, 8, size)]
        assert [t.column("v").to_pylist() for t in runs(iter(batches), 1)] == [[0, 1], [2], [3, 4, 5, 6], [7]]


def test_links_span_the_groups_of_all_pairs():
    places = np.array([0, 9, 1, 10, 2, 11, 30, 3])
    links = spanning_links(8, lambda at, others: abs(places[others] - places[at]) <= 1)
    assert len(links) == 5 and all(abs(places[a] - places[b]) == 1 for a, b in links)


def test_equals_all_pairs(make_docs, sentence, monkeypatch):
    rng, rows = random.Random(4), []
    for base in range(25):
        text = sentence(base, rng.choice([8, 40, 150, 600]))
        # Chains of edits, so that the ends of a group are not similar themselves.
        for _ in range(rng.randrange(1, 12)):
            rows.append((rng.randrange(10**6), text))
            text = edited(text, rng, rng.randrange(1 + len(text.split()) // 40 * 2))
    rows += [(3, None), (4, ""), (5, "\t"), (6, "one"), (7, "ONE"), (8, "one two"), (9, "one  two"), (None, rows[0][1]),
             (None, "alone"), (None, None), *rows[:3]]
    expected = brute_force(rows)
    assert sum(not r[3] for r in expected) > 40
    assert sorted(map(tuple, near_duplicate_sets(make_docs(rows)).collect()), key=str) == expected
    # Small blocks split every group.
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 3)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 400)
    assert sorted(map(tuple, near_duplicate_sets(make_docs(rows)).collect()), key=str) == expected


def test_empty_table(make_docs):
    assert near_duplicate_sets(make_docs([])).count() == 0
