"""The end-to-end link-prediction job.

Given papers, labelled training pairs, candidate pairs and the citation list:
optionally keep a random tenth of paper rows, fit the text preparation and
TF-IDF on the kept papers, label the candidates from the citations, build the
training and candidate feature tables, train the chosen classifier (tuning
tree depth or network shape where the project does), score the candidates and
report quality.  Feature tables are persisted around the fits, which reuse
them many times, and released afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgescore.operators import features as FT
from edgescore.operators import metrics as M
from edgescore.operators import models as MD
from edgescore.operators import pairs as P
from edgescore.operators import text_prep as T
from edgescore.operators import tuning as TU
from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources import sampling

DEFAULT_MODEL = "decision_tree"


@dataclass
class FeatureSet:
    """Assembled training and candidate tables and the preparation behind them."""

    preparation: T.PreparedNodes | None
    train: DataFrame
    test: DataFrame
    nodes: DataFrame | None = None

    def persist(self) -> "FeatureSet":
        """Keep both tables; fits reread them."""
        self.train.persist(StorageLevel.MEMORY_AND_DISK)
        self.test.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def build_features(papers: DataFrame, train: DataFrame, candidates: DataFrame,
                   edges: DataFrame, *, num_features: int = T.TF_BUCKETS,
                   with_tfidf: bool = True) -> FeatureSet:
    """Prepare papers, label candidates and assemble both feature tables."""
    prepared = T.prepare_nodes(papers, num_features) if with_tfidf else None
    # Written once and read by all four pair joins.
    nodes = P.coded_papers(prepared.nodes if prepared else T.tokenize(papers), keep=["tf_idf"] if with_tfidf else [])
    labelled = P.label_pairs(candidates, edges)
    train_f = FT.pair_feature_table(train, nodes, hot=P.HotKeys.of(train), tfidf=with_tfidf)
    test_f = FT.pair_feature_table(labelled, nodes, hot=P.HotKeys.of(candidates),
                                   tfidf=with_tfidf)
    return FeatureSet(prepared,
                      FT.assemble_features(train_f, with_tfidf=with_tfidf).drop("dst_tf_idf"),
                      FT.assemble_features(test_f, with_tfidf=with_tfidf).drop("dst_tf_idf"), nodes)


@dataclass
class EdgePrediction:
    """A trained model, its scored candidates, its report and any search table."""

    model_name: str
    model: object
    scored: DataFrame
    report: DataFrame
    search: DataFrame | None = None
    details: dict = field(default_factory=dict)


def fit_model(name: str, train: DataFrame, test: DataFrame | None = None, *,
              depths=MD.DEPTH_GRID, folds: int = TU.FOLDS, shapes=None,
              parallelism: int = 4, tune: bool = True, fit_rows: int | None = None):
    """Fit ``name`` the project's way; returns (model, search table, details).

    ``fit_rows`` bounds the labelled rows of every fit, which trees, forests
    and networks hold in memory as dense vectors.  By default the searches have
    their own bounds and single fits take all rows.

    Trees and forests pick their depth by cross-validation; the network picks
    its hidden layers by accuracy at the best-F1 threshold on ``test``.
    """
    if tune and name in ("decision_tree", "random_forest"):
        found = TU.tune_depth(train, name, depths, folds, parallelism, fit_rows=fit_rows or TU.TREE_FIT_ROWS)
        return found.model, found.leaderboard, {"max_depth": found.best_depth}
    if tune and name == "multilayer_perceptron":
        if test is None:
            raise ValueError("the shape search scores candidate pairs")
        found = TU.search_layer_shapes(train, test, shapes, parallelism, fit_rows=fit_rows or TU.MLP_FIT_ROWS)
        return found.model, found.leaderboard, {"hidden_layers": found.best_shape}
    width = MD.feature_width(train) if name == "multilayer_perceptron" else None
    return MD.estimator(name, input_size=width).fit(TU.bounded_rows(train, fit_rows)), None, {}


def quality_report(name: str, scored: DataFrame, threshold: float | None = None) -> DataFrame:
    """One-row report: hard-prediction report for the SVM, score report otherwise.

    Without scored rows, its counts are zero and its ratios null.

    The score report picks the best-F1 threshold on the scored rows, unless a
    ``threshold`` chosen elsewhere is given.
    """
    tagged = scored.withColumn("model", F.lit(name))
    if name == "linear_svm":
        report = M.hard_prediction_report(tagged, ("model",))
    elif threshold is not None:
        report = M.report_at_threshold(tagged, threshold, ("model",))
    else:
        report = M.score_report(tagged, ("model",))
    if not scored.isEmpty():
        return report
    kinds = dict(report.dtypes)
    return scored.sparkSession.range(1).select(*[
        (F.lit(name) if c == "model" else F.lit(0 if kinds[c] in ("bigint", "int") else None)).cast(kinds[c]).alias(c)
        for c in report.columns])


def predict_edges(papers: DataFrame, train: DataFrame, candidates: DataFrame,
                  edges: DataFrame, model: str = DEFAULT_MODEL, *,
                  fraction: float | None = sampling.NODE_FRACTION,
                  seed: int = sampling.NODE_SEED, work: str | None = None,
                  num_features: int = T.TF_BUCKETS, depths=MD.DEPTH_GRID,
                  folds: int = TU.FOLDS, shapes=None, parallelism: int = 4,
                  validation: DataFrame | None = None,
                  threshold: float | None = None, fit_rows: int | None = None) -> EdgePrediction:
    """Run the whole job for one classifier.

    ``fraction`` keeps each paper row with that probability (None keeps all).
    The kept papers, the scored candidates and the report are written to
    ``work``, by default a fresh folder of the shared checkpoint root, so the
    sample is fixed once and results survive.
    By default the network shape and the report's threshold are chosen on the
    scored candidates themselves; ``validation`` (candidate pairs labelled
    from the same citations) takes over the shape choice, and ``threshold``
    fixes the report's threshold.  ``fit_rows`` bounds the labelled pairs that
    models are fitted on (see ``fit_model``); every candidate is scored.
    """
    work = work or run_folder(papers.sparkSession, "predict_edges")
    kept = papers if fraction is None else sampling.sample_rows(papers, fraction, seed)
    kept = write_table(kept, f"{work}/papers_kept")
    feats = build_features(kept, train, candidates, edges, num_features=num_features).persist()
    selection = None
    if validation is not None:
        labelled = P.label_pairs(validation, edges)
        selection = FT.assemble_features(FT.pair_feature_table(
            labelled, feats.nodes, hot=P.HotKeys.of(validation), tfidf=True))
    try:
        fitted, search, details = fit_model(model, feats.train,
                                            selection if selection is not None else feats.test,
                                            depths=depths, folds=folds, shapes=shapes,
                                            parallelism=parallelism, fit_rows=fit_rows)
        scored = write_table(MD.score_pairs(fitted, feats.test), f"{work}/scored")
        report = write_table(quality_report(model, scored, threshold), f"{work}/report")
        if search is not None:
            search = write_table(search, f"{work}/search")
    finally:
        feats.release()
    return EdgePrediction(model, fitted, scored, report, search, details)
