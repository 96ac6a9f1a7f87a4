"""Parsing landed lines, batch and streaming, including restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from edgescore.plans import ingest_jobs
from edgescore.sources import landed

LINE_SCHEMA = "path string, line_no long, line string, arrived_at timestamp"
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def lines(spark, path, texts, arrived=T0):
    return spark.createDataFrame([(path, i + 1, t, arrived) for i, t in enumerate(texts)],
                                 LINE_SCHEMA)


def test_node_lines(spark):
    # Invented node lines covering quoting, short, long and blank lines.
    texts = ['1,1999,"A, b",,J,"x ""y"" z"', "2,2000", "3,a,b,c,d,e,f,g", "   ",
             '4,,"","Ann,Bob",,"t"', '5,"q"w",x,y,z,w', '6,1,"x, ""y"" z","x ""y, z"""']
    df = landed.read_nodes(lines(spark, "landing/batch=1/node_information.csv", texts))
    got = {r.node_id: tuple(r)[3:] for r in df.collect()}
    assert got["1"] == ("1999", "A, b", None, "J", '"x ""y"" z"')
    assert got["2"] == ("2000", None, None, None, None)
    assert got["3"] == ("a", "b", "c", "d", "e")
    assert got["4"] == (None, "", "Ann,Bob", None, "t")
    assert got["5"] == ('"q"w"', "x", "y", "z", "w")
    assert got["6"] == ("1", '"x, ""y"" z"', '"x ""y', ' z"""', None)
    assert len(got) == 6


def test_training_lines(spark):
    # Invented training lines: good, malformed and odd separators.
    texts = ["a b 1", "a b 1.0", "a b yes", "a b 1\r", "a  b 0", "a b +2 extra", "a b",
             "# c -1", "a\tb 1", "a b 99999999999", "a b 1 ", ""]
    good, bad = landed.read_labeled_pairs(lines(spark, "landing/batch=1/training_set.txt", texts))
    got = sorted((r.line_no, r.src_id, r.dst_id, r.label) for r in good.collect())
    assert got == [(1, "a", "b", 1), (6, "a", "b", 2), (8, "#", "c", -1), (11, "a", "b", 1)]
    assert {r.line_no for r in bad.collect()} == {2, 3, 4, 5, 7, 9, 10, 12}
    labels = {r.line_no: r.label for r in good.collect()}
    assert labels == {1: 1, 6: 2, 8: -1, 11: 1}


def test_candidate_and_edge_lines(spark):
    cands, bad_c = landed.read_candidate_pairs(
        lines(spark, "landing/batch=1/testing_set.txt", ["a b", "a  b", "a", "a b\r", "a\tb"]))
    assert sorted((r.line_no, r.src_id, r.dst_id) for r in cands.collect()) == [
        (1, "a", "b"), (2, "a", ""), (4, "a", "b\r")]
    assert {r.line_no for r in bad_c.collect()} == {3, 5}
    edges, bad_e = landed.read_edges(
        lines(spark, "landing/batch=1/citation_edges.tsv", ["a\tb", "a b", "a\t\tb", "a\tb\t"]))
    assert sorted((r.line_no, r.src_id, r.dst_id) for r in edges.collect()) == [
        (1, "a", "b"), (3, "a", ""), (4, "a", "b")]
    assert {r.line_no for r in bad_e.collect()} == {2}


def test_redelivered_file_counts_once(spark, scratch):
    first = lines(spark, "landing/batch=1/testing_set.txt", ["a b", "c d", "bad"])
    again = lines(spark, "landing/batch=1/testing_set.txt", ["a b", "c d", "bad"],
                  arrived=T0 + dt.timedelta(days=3))
    report = ingest_jobs.ingest(first.union(again), f"{scratch}/out").collect()
    assert [(r.kind, r.lines, r.loaded, r.quarantined, r.blank) for r in report] == [
        ("testing", 3, 2, 1, 0)]
    assert spark.read.parquet(f"{scratch}/out/candidate_pairs").count() == 2


def test_reading_files_from_storage(spark, scratch):
    from edgescore.sources import files

    # Invented upstream files.
    with open(f"{scratch}/node_information.csv", "w") as fh:
        fh.write('1,1999,"A, b",Ann,J,abs\n2,2000,,,,\n')
    with open(f"{scratch}/training_set.txt", "w") as fh:
        fh.write("1 2 1\n1 2 x\n")
    nodes = files.read_node_csv(spark, f"{scratch}/node_information.csv").collect()
    assert [tuple(r) for r in nodes] == [("1", "1999", "A, b", "Ann", "J", "abs"),
                                         ("2", "2000", None, None, None, None)]
    good, bad = files.read_labeled_pair_file(spark, f"{scratch}/training_set.txt")
    assert [(r.src_id, r.dst_id, r.label) for r in good.collect()] == [("1", "2", 1)]
    assert bad.count() == 1
