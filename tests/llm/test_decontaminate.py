"""Winnowed matches against a direct search for every window."""

from __future__ import annotations

import re
import time

from edgescore.llm import decontaminate
from edgescore.llm.decontaminate import clean_documents, contamination


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    have, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(have) - size + 1):
            if tuple(have[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                if item_id is not None:
                    found.add(str(item_id))
    return len(have), len(hit), sorted(found)


def test_every_shared_window_is_found(spark, make_docs, sentence):
    a, b = sentence(1, 40), sentence(2, 25)
    items = [(1, a), (2, b), (10, "Short Benchmark, item"), (3, ""), (4, None), (5, "w " * 14), (None, sentence(3, 12)),
             (6, sentence(4, 10)), (7, a)]
    cut = a.split()
    docs = [(0, f"{sentence(8, 30)} {a.upper()} {sentence(9, 5)} {b}"), (1, " ".join(cut[7:17])),
            (2, " ".join(cut[7:16])), (3, "a short benchmark item! short benchmark"), (4, None), (5, ""),
            (6, "w " * 30), (7, sentence(3, 12)), (8, " ".join(cut[:12] + ["x"] + cut[12:])), (9, sentence(4, 10)),
            (10, "short-benchmark-ITEM"), (11, "…É é, " + " ".join(cut[30:]))]
    docs += [(20 + i, " ".join(cut[i:i + 10 + i % 3])) for i in range(30)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in
             contamination(make_docs(docs), benchmark).collect()}
    assert found == {i: expected(text, items) for i, text in docs}


def test_repeated_rows_and_empty_tables(spark, make_docs, sentence):
    text = sentence(1, 20)
    docs = make_docs([(1, text), (1, text), (1, "other words"), (None, text)])
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    found = sorted((str(r["doc_id"]), r["n_hit"]) for r in contamination(docs, benchmark).collect())
    assert found == [("1", 0), ("1", 20), ("1", 20), ("None", 20)]
    assert contamination(make_docs([]), benchmark).count() == 0
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r["n_hit"] for r in contamination(docs, none).collect()} == {0}
    assert clean_documents(make_docs([(1, text), (2, "fine words")]), benchmark).collect()[0]["doc_id"] == 2


def test_time_grows_with_the_length_of_a_match(spark, make_docs, sentence):
    item = sentence(1, 50_000)
    docs = make_docs([(1, "start " + item + " end"), (2, "w " * 50_000), (3, sentence(2, 300))])
    benchmark = spark.createDataFrame([("long", item), ("same", "w " * 20_000)], "item_id string, text string")
    started = time.monotonic()
    found = sorted(map(tuple, contamination(docs, benchmark).collect()))
    assert found == [(1, 50_002, 50_000, ["long"]), (2, 50_000, 50_000, ["same"]), (3, 300, 0, [])]
    assert time.monotonic() - started < 60


def test_large_benchmarks_are_joined_by_a_shuffle(spark, make_docs, sentence, monkeypatch):
    docs = make_docs([(i, f"{sentence(i, 20)} {sentence(i // 3, 15)}") for i in range(60)] + [(60, None)])
    benchmark = spark.createDataFrame([(i, sentence(i, 15)) for i in range(0, 30, 4)], "item_id long, text string")
    sent = sorted(map(tuple, contamination(docs, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", 0)
    assert sorted(map(tuple, contamination(docs, benchmark).collect())) == sent
