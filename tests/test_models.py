"""Classifiers, tuning and sampling on small inputs built from the tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from edgescore.operators import models as MD
from edgescore.operators import tuning as TU
from edgescore.plans import predict_edges as PE
from edgescore.sources import sampling, tables


@pytest.fixture(scope="module")
def small(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return (tables.papers(spark, folder), tables.train_pairs(spark, folder),
            tables.test_pairs(spark, folder), tables.cite_edges(spark, folder))


@pytest.fixture(scope="module")
def scalar_features(small):
    return PE.build_features(*small, with_tfidf=False).persist()


def test_naive_bayes_matches_closed_form(scalar_features):
    train, test = scalar_features.train, scalar_features.test
    cols = ["common_title_words", "common_authors", "common_abstract_words",
            "publication_year_difference", "is_same_journal"]
    rows = train.select("label", *cols).collect()
    n = len(rows)
    stats = {}
    for c in (0.0, 1.0):
        sub = [r for r in rows if r.label == c]
        sums = [sum(r[k] for r in sub) for k in cols]
        prior = math.log((len(sub) + 1) / (n + 2))
        weights = [math.log((s + 1) / (sum(sums) + len(cols))) for s in sums]
        stats[c] = (prior, weights)
    scored = MD.score_pairs(MD.naive_bayes().fit(train), test,
                            keep=("src_id", "dst_id", "label", *cols)).collect()
    assert len(scored) == test.count()
    for row in scored:
        r = {c: stats[c][0] + sum(row[k] * w for k, w in zip(cols, stats[c][1]))
             for c in (0.0, 1.0)}
        expected = math.exp(r[1.0]) / (math.exp(r[0.0]) + math.exp(r[1.0]))
        assert row.score == pytest.approx(expected, rel=1e-9)
        assert row.prediction == (1.0 if r[1.0] > r[0.0] else 0.0)


def test_classifiers_know_the_classes_without_a_pass_over_the_rows(scalar_features):
    for table in (scalar_features.train, scalar_features.test):
        assert table.schema["label"].metadata["ml_attr"]["type"] == "binary"


@pytest.mark.parametrize("name", ["logistic_regression", "linear_svm", "gradient_boosted_trees",
                                  "decision_tree", "random_forest"])
def test_models_score_every_candidate(scalar_features, name):
    train, test = scalar_features.train, scalar_features.test
    scored = MD.score_pairs(MD.estimator(name).fit(train), test)
    rows = scored.collect()
    assert len(rows) == test.count()
    for r in rows:
        if name == "linear_svm":
            assert r.prediction == (1.0 if r.score > 0 else 0.0)
        else:
            assert 0.0 <= r.score <= 1.0
            assert r.prediction == (1.0 if r.score > 0.5 else 0.0)


def test_depth_search_marks_one_winner(scalar_features):
    found = TU.tune_depth(scalar_features.train, "decision_tree", depths=(2, 4), folds=3)
    board = found.leaderboard.collect()
    assert [r.max_depth for r in board] == [2, 4]
    assert sum(r.is_best for r in board) == 1
    assert all(0.0 <= r.avg_metric <= 1.0 for r in board)
    best = max(board, key=lambda r: (r.avg_metric, -r.max_depth))
    assert best.is_best and found.best_depth == best.max_depth


def test_layer_shapes():
    shapes = TU.layer_shapes()
    assert len(shapes) == 34
    assert shapes[:5] == [(4,), (8,), (12,), (16,), (4, 4)]
    assert shapes[-1] == (16, 16, 16)


def test_shape_search_returns_one_winner(scalar_features):
    found = TU.search_layer_shapes(scalar_features.train, scalar_features.test,
                                   shapes=[(2,), (3,)], parallelism=2)
    board = found.leaderboard.collect()
    assert [r.hidden_layers for r in board] == ["2", "3"]
    assert sum(r.is_best for r in board) == 1
    assert found.scored.count() == scalar_features.test.count()


def test_folds_are_stable_and_balanced(spark, small):
    _, train, _, _ = small
    a = TU.add_folds(train).groupBy("fold").count().collect()
    b = TU.add_folds(train.repartition(7)).groupBy("fold").count().collect()
    assert sorted(a) == sorted(b)
    sizes = [r["count"] for r in a]
    assert len(sizes) == 5 and max(sizes) < 2 * min(sizes)


def test_sample_by_id_keeps_ids_whole_and_is_layout_free(spark, small):
    papers = small[0]
    a = sampling.sample_by_id(papers).collect()
    b = sampling.sample_by_id(papers.repartition(5)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    kept = {r.node_id for r in a}
    assert papers.filter(F.col("node_id").isin(list(kept))).count() == len(a)
    other = sampling.sample_by_id(papers, seed=99).collect()
    assert {r.node_id for r in other} != kept


def test_predict_edges_end_to_end(spark, small, scratch):
    result = PE.predict_edges(*small, "naive_bayes", fraction=0.5, work=f"{scratch}/run")
    scored = result.scored.collect()
    report = result.report.collect()
    assert len(report) == 1
    assert report[0].tp + report[0].fp + report[0].tn + report[0].fn == len(scored)


def test_validation_table_and_fixed_threshold(spark, small, scratch):
    papers, train, test, edges = small
    result = PE.predict_edges(papers, train, test, edges, "multilayer_perceptron",
                              fraction=None, shapes=[(2,)], validation=test,
                              threshold=0.5, parallelism=1)
    rep = result.report.first()
    assert rep.threshold == 0.5
    assert rep.tp + rep.fp + rep.tn + rep.fn == result.scored.count()
