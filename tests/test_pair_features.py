"""Pair features, labelling and text preparation on small hand-worked inputs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgescore.functions.text import multiset_overlap, usable_year
from edgescore.operators import features as FT
from edgescore.operators import pairs as P
from edgescore.operators import text_prep as T

PAPER_SCHEMA = "node_id string, year string, title string, authors string, journal string, abstract string"

# Six small papers; the last has an unusable year.
PAPERS = [
    ("1", "1999", "The String Duality", "Ann,Bob", "Nucl.Phys.", "gauge gauge field of strings"),
    ("2", "2001", "string duality revisited", "Bob,Cy", "Nucl.Phys.", "a gauge gauge gauge theory"),
    ("3", "1995", "Black holes, again", "Ann, Bob", None, "entropy  of holes"),
    ("4", "1995", None, None, None, None),
    ("5", "2003", None, None, None, None),
    ("6", "n/a", "Bad year", "Dee", "JHEP", "field theory"),
]
TRAIN = [("1", "2", 1), ("1", "3", 0), ("3", "4", 0), ("4", "5", 2), ("1", "9", 1), ("1", "6", 1)]


@pytest.fixture()
def tables(spark):
    papers = spark.createDataFrame(PAPERS, PAPER_SCHEMA)
    train = spark.createDataFrame(TRAIN, "src_id string, dst_id string, label int")
    return papers, train


def test_pair_features_hand_worked(tables):
    papers, train = tables
    got = FT.pair_feature_table(train, T.tokenize(papers), hot=P.HotKeys.of(train)).collect()
    rows = {(r.src_id, r.dst_id): (r.common_title_words, r.common_authors,
                                   r.common_abstract_words, r.publication_year_difference,
                                   r.is_same_journal, r.label) for r in got}
    assert rows == {
        ("1", "2"): (2, 1, 2, 2, 1, 1.0),
        ("1", "3"): (0, 1, 0, 4, 0, 0.0),
        ("3", "4"): (0, 0, 1, 0, 1, 0.0),
        ("4", "5"): (1, 1, 1, 8, 1, 0.0),
    }


def test_incomplete_rows_are_listed(tables):
    papers, train = tables
    joined = FT.joined_features(train, T.tokenize(papers))
    bad = FT.incomplete_rows(joined).collect()
    assert [(r.src_id, r.dst_id, r.missing_label, r.missing_year) for r in bad] == [
        ("1", "6", False, True)]


def test_salted_join_gives_the_plain_join_rows(spark, tables):
    papers, _ = tables
    # Made-up pairs where paper 2 is cited by most rows.
    rows = [("1", "2", 1)] * 40 + [("3", "2", 0)] * 30 + [("4", "5", 1), ("2", "1", 0)]
    train = spark.createDataFrame(rows, "src_id string, dst_id string, label int")
    nodes = T.tokenize(papers)
    salted = FT.pair_feature_table(train, nodes, hot=P.HotKeys({}, {("2",): 32}))
    plain = FT.pair_feature_table(train, nodes, hot=P.HotKeys.none())
    assert Counter(salted.collect()) == Counter(plain.collect())
    assert salted.count() == 72


def test_label_pairs_keeps_fan_out_and_direction(spark):
    cands = spark.createDataFrame([("1", "2"), ("2", "1"), ("1", "3"), ("4", "5")],
                                  "src_id string, dst_id string")
    edges = spark.createDataFrame([("1", "2"), ("4", "5"), ("4", "5")],
                                  "src_id string, dst_id string")
    got = Counter(tuple(r) for r in P.label_pairs(cands, edges).collect())
    assert got == Counter({("1", "2", 1): 1, ("2", "1", 0): 1, ("1", "3", 0): 1,
                           ("4", "5", 1): 2})


def test_label_pairs_with_a_heavily_repeated_candidate(spark):
    # Made-up candidates: one pair is a third of all rows; some ids are null.
    cand_rows = [("7", "8")] * 400 + [(str(i), str(i + 1)) for i in range(800)]
    cand_rows += [(None, "8"), ("7", None), (None, None)]
    edge_rows = [("7", "8"), ("7", "8"), (None, "8"), ("3", "4"), ("4", "3")]
    cands = spark.createDataFrame(cand_rows, "src_id string, dst_id string")
    edges = spark.createDataFrame(edge_rows, "src_id string, dst_id string")
    want = Counter()
    for c in cand_rows:
        hits = sum(1 for e in edge_rows if e == c)
        want[c + (1,)] += hits
        if not hits:
            want[c + (0,)] += 1
    keys = ("spark.sql.autoBroadcastJoinThreshold",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    saved = {k: spark.conf.get(k) for k in keys}
    # Small thresholds make adaptive execution split the repeated pair's partition.
    spark.conf.set(keys[0], "-1")
    spark.conf.set(keys[1], "1k")
    spark.conf.set(keys[2], "1k")
    try:
        got = Counter(tuple(r) for r in P.label_pairs(cands, edges).collect())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert got == +want
    # ("7", "8") also comes up once in the sequence: 401 copies, two edges each.
    assert got[("7", "8", 1)] == 401 * 2
    assert sum(got.values()) == 401 * 2 + 799 + 3


def test_tokens_keep_inner_empties_and_drop_trailing(spark):
    df = spark.createDataFrame([("x", " The  Cat, "), ("y", " "), ("z", None)],
                               "node_id string, title string")
    df = df.withColumn("year", F.lit("2000")).withColumn("authors", F.lit(None).cast("string")) \
        .withColumn("journal", F.lit(None).cast("string")) \
        .withColumn("abstract", F.lit("").cast("string"))
    got = {r.node_id: (r.title_tokens, r.title_clean, r.authors_tokens)
           for r in T.tokenize(df).collect()}
    assert got["x"] == (["", "the", "", "cat,"], ["", "", "cat,"], [""])
    assert got["y"] == ([], [], [""])
    assert got["z"] == ([""], [""], [""])


def test_hashing_buckets_and_idf(spark):
    from pyspark.ml.feature import IDF, HashingTF

    words = spark.createDataFrame([(["", "string", "theory", "dual", "a", "b"],)], "w array<string>")
    tf = HashingTF(inputCol="w", outputCol="tf", numFeatures=10_000).transform(words)
    assert sorted(tf.first().tf.indices.tolist()) == sorted([3372, 9897, 1468, 7233, 6467, 4165])
    docs = spark.createDataFrame([(0, ["a", "a", "b"]), (1, ["b"]), (2, ["b", "c"])],
                                 "i int, w array<string>")
    tf = HashingTF(inputCol="w", outputCol="tf", numFeatures=10_000).transform(docs)
    out = IDF(inputCol="tf", outputCol="x").fit(tf).transform(tf).filter("i = 0").first().x
    assert dict(zip(out.indices.tolist(), out.values.tolist())) == pytest.approx(
        {4165: 0.0, 6467: 1.3862943611198906})


def test_idf_weights_match_the_fitted_stage(spark, data_root):
    papers = spark.read.parquet(f"{data_root}/sf0.001/papers.parquet")
    prepared = T.prepare_nodes(papers)
    idf_model = prepared.model.stages[-1]
    doc_freq, idf_vector = list(idf_model.docFreq), idf_model.idf.toArray()
    table = {r.bucket: (r.doc_freq, r.idf) for r in T.idf_weights(papers).collect()}
    assert len(table) == 10_000
    for b, (df, idf) in table.items():
        assert df == doc_freq[b]
        assert idf == pytest.approx(idf_vector[b])


def test_multiset_overlap_against_counter(spark):
    import random

    rng = random.Random(3)
    rows = []
    for _ in range(200):
        a = [rng.choice("xyz ") for _ in range(rng.randint(0, 8))]
        b = [rng.choice("xyw ") for _ in range(rng.randint(0, 8))]
        rows.append((a, b))
    df = spark.createDataFrame(rows, "a array<string>, b array<string>")
    got = [r.n for r in df.select(multiset_overlap("a", "b").alias("n")).collect()]
    want = [sum((Counter(a) & Counter(b)).values()) for a, b in rows]
    assert got == want


def test_usable_year(spark):
    values = ["1999", "1999.0", " 1994", "\t2001 ", "n/a", "199x", "", None, "1999.", "+1999"]
    df = spark.createDataFrame([(v,) for v in values], "y string")
    got = [r.v for r in df.select(usable_year("y").alias("v")).collect()]
    assert got == [1999, 1999, 1994, 2001, None, None, None, None, None, None]


def test_opt_in_overlap_options(tables):
    papers, train = tables
    opts = P.OverlapOptions(trim_authors=True, missing_matches=False)
    got = {(r.src_id, r.dst_id): (r.common_title_words, r.common_authors,
                                  r.common_abstract_words, r.is_same_journal)
           for r in FT.pair_feature_table(train, T.tokenize(papers), options=opts).collect()}
    assert got[("1", "3")] == (0, 2, 0, 0)
    assert got[("3", "4")] == (0, 0, 0, 0)
    assert got[("4", "5")] == (0, 0, 0, 0)
