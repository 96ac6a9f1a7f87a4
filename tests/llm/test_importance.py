"""Importance resampling against a plain count of all word runs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from edgescore.llm import importance
from edgescore.llm.importance import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_force(rows, target):
    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([r[1] for r in rows], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + 10_000) / ((s[b] + 1) * (sum(t.values()) + 10_000))))
            for b in s}
    found = []
    for doc_id, text in rows:
        words, buckets = runs(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        found.append((words >= 20, doc_id, len(buckets), weight, weight + noise))
    able = sorted((f for f in found if f[0]), key=lambda f: (-f[4], f[1] is None, f[1]))
    rank = {id(f): i + 1 for i, f in enumerate(able[:5 * len(able) // 100])}
    return sorted((f[1:] + (rank.get(id(f)),) for f in found), key=str)


def test_equals_a_plain_count(make_docs, spark, sentence, monkeypatch):
    rows = [(i, sentence(i % 90, 15 + i % 30)) for i in range(200)]
    rows += [(500, None), (501, ""), (502, "?!"), (503, "One"), (504, "two, WORDS"), (505, "Ünï-Çode 3.5%\x00x y z"),
             (506, sentence(3, 5000)), (None, sentence(4, 40)), (7, sentence(7, 22)), (7, sentence(7, 22))]
    target = [sentence(3, 60), None, "", sentence(5, 30)]
    table = spark.createDataFrame([("a", t) for t in target], "item_id string, text string")
    expected = brute_force(rows, target)
    assert sorted(map(tuple, resample(make_docs(rows), table).collect()), key=str) == expected
    assert sum(r[4] is not None for r in expected) == 8
    monkeypatch.setattr(importance, "RUNS_AT_ONCE", 100)
    assert len(importance.run_buckets(rows[206][1].encode())) == 2 * 14_997


def test_empty_tables(make_docs):
    assert resample(make_docs([]), make_docs([(1, "a")])).count() == 0
    assert resample(make_docs([(1, "a b c")]), make_docs([])).collect()[0]["rank"] is None
