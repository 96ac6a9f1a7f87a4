"""Jobs that train classifiers on the pair features and score candidates.

The single-model jobs train on every labelled training pair with both papers
(TF-IDF fitted over all papers) and score every labelled candidate pair.  The
``predict_edges_*`` jobs are the project's full job: they keep a tenth of the
papers first.  Results and reports are written under the session's shared
checkpoint folder and returned read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgescore.operators import backtest
from edgescore.operators import models as MD
from edgescore.operators import tuning as TU
from edgescore.plans import predict_edges as PE
from edgescore.plans.ingest_jobs import ingest
from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources import tables


def _inputs(spark: SparkSession, folder: str):
    return (tables.papers(spark, folder), tables.train_pairs(spark, folder),
            tables.test_pairs(spark, folder), tables.cite_edges(spark, folder))


def _single_model(spark: SparkSession, folder: str, name: str, **overrides) -> DataFrame:
    papers, train, test, edges = _inputs(spark, folder)
    work = run_folder(spark, name)
    feats = PE.build_features(papers, train, test, edges).persist()
    try:
        width = MD.feature_width(feats.train) if name == "multilayer_perceptron" else None
        model = MD.estimator(name, input_size=width, **overrides).fit(feats.train)
        scored = write_table(MD.score_pairs(model, feats.test), f"{work}/scored")
        write_table(PE.quality_report(name, scored), f"{work}/report")
    finally:
        feats.release()
    return scored


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression on all training vectors; scored candidates."""
    return _single_model(spark, folder, "logistic_regression")


def naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes on all training vectors; scored candidates."""
    return _single_model(spark, folder, "naive_bayes")


def linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVM on all training vectors; margins and hard predictions."""
    return _single_model(spark, folder, "linear_svm")


def gradient_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Two boosted trees of depth 2 on all training vectors; scored candidates."""
    return _single_model(spark, folder, "gradient_boosted_trees")


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """One depth-5 tree on all training vectors; scored candidates."""
    return _single_model(spark, folder, "decision_tree")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty depth-5 trees on all training vectors; scored candidates."""
    return _single_model(spark, folder, "random_forest")


def multilayer_perceptron(spark: SparkSession, folder: str) -> DataFrame:
    """A network with one hidden layer of 4 units; scored candidates."""
    return _single_model(spark, folder, "multilayer_perceptron")


def score_test_pairs_naive_bayes_scalars(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes on the five pair features alone; scored candidates."""
    papers, train, test, edges = _inputs(spark, folder)
    work = run_folder(spark, "naive_bayes_scalars")
    feats = PE.build_features(papers, train, test, edges, with_tfidf=False).persist()
    try:
        model = MD.naive_bayes().fit(feats.train)
        scored = write_table(MD.score_pairs(model, feats.test), f"{work}/scored")
    finally:
        feats.release()
    return scored


def _tune(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    papers, train, test, edges = _inputs(spark, folder)
    work = run_folder(spark, f"tune_{kind}")
    feats = PE.build_features(papers, train, test, edges)
    feats.train.persist()
    try:
        found = TU.tune_depth(feats.train, kind)
        found.model.save(f"{work}/model")
        board = write_table(found.leaderboard, f"{work}/leaderboard")
    finally:
        feats.train.unpersist()
    return board


def tune_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """5-fold depth search for the decision tree; one row per depth."""
    return _tune(spark, folder, "decision_tree")


def tune_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """5-fold depth search for the random forest; one row per depth."""
    return _tune(spark, folder, "random_forest")


def search_mlp_architecture(spark: SparkSession, folder: str) -> DataFrame:
    """34 network shapes ranked by accuracy at their best-F1 threshold."""
    papers, train, test, edges = _inputs(spark, folder)
    work = run_folder(spark, "search_mlp_architecture")
    feats = PE.build_features(papers, train, test, edges).persist()
    try:
        found = TU.search_layer_shapes(feats.train, feats.test)
        board = write_table(found.leaderboard, f"{work}/leaderboard")
        scored = write_table(found.scored, f"{work}/scored")
        write_table(PE.quality_report("multilayer_perceptron", scored), f"{work}/report")
    finally:
        feats.release()
    return board


def _predict(spark: SparkSession, folder: str, name: str) -> DataFrame:
    papers, train, test, edges = _inputs(spark, folder)
    work = run_folder(spark, f"predict_edges_{name}")
    return PE.predict_edges(papers, train, test, edges, name, work=work).scored


def predict_edges_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The default job: sampled papers, tuned decision tree, scored candidates."""
    return _predict(spark, folder, "decision_tree")


def predict_edges_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "logistic_regression")


def predict_edges_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "naive_bayes")


def predict_edges_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "linear_svm")


def predict_edges_gradient_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "gradient_boosted_trees")


def predict_edges_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "random_forest")


def predict_edges_mlp_search(spark: SparkSession, folder: str) -> DataFrame:
    return _predict(spark, folder, "multilayer_perceptron")


def predict_edges_from_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """From landed lines to scored candidates, with a tuned decision tree and all papers.

    The parsed tables, the malformed lines and the report are written beside them.
    """
    work = run_folder(spark, "predict_edges_from_landed_files")
    ingest(tables.read_table(spark, folder, "delivery_lines"), f"{work}/tables")
    papers, train, candidates, edges = [
        spark.read.parquet(f"{work}/tables/{name}").drop("path", "line_no")
        for name in ("nodes", "labeled_pairs", "candidate_pairs", "edges")]
    return PE.predict_edges(papers, train, candidates, edges, fraction=None, work=work).scored


def backtest_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """How well naive Bayes foresees the citations of each year from earlier years alone."""
    work = run_folder(spark, "backtest_by_year")
    return backtest.backtest_by_year(tables.papers(spark, folder), tables.train_pairs(spark, folder), work)
