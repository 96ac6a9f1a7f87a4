"""Pairs joined to their papers, assembled vectors, the row sample and bounded fits."""

from __future__ import annotations

import pytest

from edgescore.operators import features as FT
from edgescore.operators import models as MD
from edgescore.operators import pairs as P
from edgescore.operators import text_prep as T
from edgescore.operators import tuning as TU
from edgescore.plans import predict_edges as PE
from edgescore.sources import sampling, tables


@pytest.fixture()
def papers(spark):
    rows = [("1", "1999", "String duality", "Ann,Bob", "JHEP", "gauge field"), ("2", "2001", "Dual strings", "Cy", None, "gauge"),
            ("2", "2002", "Dual strings again", "Cy", None, "holes"), ("3", "n/a", None, None, None, None)]
    return spark.createDataFrame(rows, "node_id string, year string, title string, authors string, journal string, abstract string")


def test_source_attributes_follow_the_citing_paper(spark, papers):
    pairs = spark.createDataFrame([("1", "9", 1), ("2", "1", 0), ("8", "1", 1), (None, "1", 1), ("3", "3", None)],
                                  "src_id string, dst_id string, label int")
    found = P.attach_source(pairs, T.tokenize(papers)).select("src_id", "dst_id", "label", "src_year", "src_authors", "src_title_clean")
    assert sorted(map(tuple, found.collect())) == [
        ("1", "9", 1, "1999", ["Ann", "Bob"], ["string", "duality"]), ("2", "1", 0, "2001", ["Cy"], ["dual", "strings"]),
        ("2", "1", 0, "2002", ["Cy"], ["dual", "strings"]), ("3", "3", None, "n/a", [""], [""])]


def test_destination_adds_the_cited_paper_and_its_vector(spark, papers):
    nodes = T.prepare_nodes(papers).nodes
    pairs = spark.createDataFrame([("1", "2", 1), ("1", "9", 1), ("3", "1", 0)], "src_id string, dst_id string, label int")
    found = P.attach_both(pairs, nodes, overlap_inputs=False, tfidf=True).collect()
    assert sorted((r.src_id, r.dst_id, r.src_year, r.dst_year) for r in found) == [
        ("1", "2", "1999", "2001"), ("1", "2", "1999", "2002"), ("3", "1", "n/a", "1999")]
    vectors = {(r.node_id, r.year): r.tf_idf for r in nodes.collect()}
    assert all(r.dst_tf_idf == vectors[r.dst_id, r.dst_year] for r in found)


def test_words_travel_as_one_text_and_come_back_as_lists(spark):
    lists = [["a", "", "b,c"], [""], [], None, ["", ""]]
    side = spark.createDataFrame([(i, x, [t.replace(",", "\n") for t in x] if x is not None else None) for i, x in enumerate(lists)],
                                 "id int, src_title_clean array<string>, src_authors array<string>")
    packed = P.packed_lists(side)
    assert dict(packed.dtypes) == {"id": "int", "src_title_clean": "string", "src_authors": "string"}
    assert sorted(P.unpacked_lists(packed, side).collect()) == sorted(side.collect())


def test_slots_of_the_assembled_vector(spark, papers):
    nodes = T.prepare_nodes(papers).nodes
    pairs = spark.createDataFrame([("2", "1", 1)], "src_id string, dst_id string, label int")
    rows = FT.assemble_features(FT.pair_feature_table(pairs, nodes, tfidf=True)).collect()
    assert len(rows) == 2
    for row in rows:
        vector = row.features.toArray()
        assert len(vector) == 10_005
        assert vector[:5].tolist() == [row[name] for name in (
            "common_title_words", "common_authors", "common_abstract_words", "publication_year_difference", "is_same_journal")]
        assert vector[5:].tolist() == row.dst_tf_idf.toArray().tolist() and vector[5:].any()


def test_row_sample_keeps_each_row_by_itself(spark):
    rows = spark.range(40_000).selectExpr("cast(id div 100 as string) AS node_id", "id")
    kept = sampling.sample_rows(rows, 0.1, 3)
    found = [r.id for r in kept.collect()]
    assert len(found) == pytest.approx(4000, abs=5 * 60) and len(set(found)) == len(found)
    ids = {i // 100 for i in found}
    assert len(ids) > 390  # rows that share an id are kept or dropped one by one
    assert sorted(found) == sorted(r.id for r in sampling.sample_rows(rows, 0.1, 3).collect())


@pytest.mark.parametrize("name", ["gradient_boosted_trees", "decision_tree", "random_forest", "multilayer_perceptron"])
def test_bounded_fits_still_score_every_candidate(spark, data_root, name, monkeypatch):
    folder = f"{data_root}/sf0.001"
    feats = PE.build_features(tables.papers(spark, folder), tables.train_pairs(spark, folder), tables.test_pairs(spark, folder),
                              tables.cite_edges(spark, folder), with_tfidf=False)
    fitted_on = []
    estimator = MD.estimator

    def watched(*args, **kwargs):
        made = estimator(*args, **kwargs)
        fit = made.fit
        made.fit = lambda data: fitted_on.append(data.count()) or fit(data)
        return made

    monkeypatch.setattr(MD, "estimator", watched)
    every = feats.train.count()
    model, _, _ = PE.fit_model(name, feats.train, tune=False, fit_rows=every // 4)
    assert 0 < fitted_on[0] < every / 2
    assert MD.score_pairs(model, feats.test).count() == feats.test.count()


def test_depth_search_takes_a_bound(spark, data_root):
    folder = f"{data_root}/sf0.001"
    feats = PE.build_features(tables.papers(spark, folder), tables.train_pairs(spark, folder), tables.test_pairs(spark, folder),
                              tables.cite_edges(spark, folder), with_tfidf=False)
    bounded = TU.tune_depth(feats.train, depths=(2,), folds=2, fit_rows=300)
    alone = TU.tune_depth(TU.bounded_rows(feats.train, 300), depths=(2,), folds=2, fit_rows=None)
    assert bounded.leaderboard.collect() == alone.leaderboard.collect()
    assert bounded.model.toDebugString.split("\n", 1)[1] == alone.model.toDebugString.split("\n", 1)[1]


def test_repeated_edges_can_label_a_candidate_once(spark):
    pairs = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "b")], "src_id string, dst_id string")
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), (None, "b")], "src_id string, dst_id string")
    assert sorted(map(tuple, P.label_pairs(pairs, edges).collect())) == [("a", "b", 1)] * 4 + [("b", "a", 0)]
    assert sorted(map(tuple, P.label_pairs(pairs, edges, dedupe=True).collect())) == [("a", "b", 1)] * 2 + [("b", "a", 0)]


def test_depth_search_can_compare_scores(spark):
    # Positives are 1, 9 and 4 in ten by the value of x, so first and last have one prediction but two scores.
    rows = [(f"s{i}", f"d{i}", float(i % 10 < (1, 9, 4)[i // 10 % 3]), i // 10 % 3) for i in range(1200)]
    table = spark.createDataFrame(rows, "src_id string, dst_id string, label double, x int")
    train = FT.assembler(["x"]).transform(table)
    hard, soft = [TU.tune_depth(train, depths=(2,), folds=2, **options).leaderboard.first().asDict()
                  for options in ({}, {"score_col": "probability"})]
    name = next(k for k, v in hard.items() if isinstance(v, float))
    assert soft[name] > hard[name] + 0.01
