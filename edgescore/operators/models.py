"""The seven classifiers and scoring of held-out pairs.

Trees, forests and boosted trees are those of ``operators.trees``; the others
are stock Spark ML estimators.  All have the project's settings and are fitted
on the assembled feature vectors.
Scored output keeps the pair ids so predictions can be joined back.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgescore.functions.vectors import class_one_probability, vector_size
from edgescore.operators.trees import TreeClassifier

MODEL_NAMES = (
    "logistic_regression",
    "naive_bayes",
    "linear_svm",
    "gradient_boosted_trees",
    "decision_tree",
    "random_forest",
    "multilayer_perceptron",
)

# Iteration cap of logistic regression, and the seeds the project fixes.
LOGISTIC_ITERATIONS = 100
BOOSTING_SEED = 1234
MLP_SEED = 1234
# Seeds for the tree learners, which the project leaves to the library.
TREE_SEED = 4242
FOREST_SEED = 4243

# Depths searched for the decision tree and the random forest.
DEPTH_GRID = (5, 10, 15, 20)


def logistic_regression(**overrides) -> LogisticRegression:
    params = dict(maxIter=LOGISTIC_ITERATIONS, regParam=0.0, elasticNetParam=0.0, tol=1e-6,
                  standardization=True, fitIntercept=True, family="binomial")
    params.update(overrides)
    return LogisticRegression(**params)


def naive_bayes(**overrides) -> NaiveBayes:
    params = dict(modelType="multinomial", smoothing=1.0)
    params.update(overrides)
    return NaiveBayes(**params)


def linear_svm(**overrides) -> LinearSVC:
    params = dict(maxIter=10, regParam=0.1, tol=1e-4, standardization=True, fitIntercept=True)
    params.update(overrides)
    return LinearSVC(**params)


def gradient_boosted_trees(**overrides) -> TreeClassifier:
    params = dict(max_depth=2, trees=2, step=0.1, seed=BOOSTING_SEED)
    params.update(overrides)
    return TreeClassifier("gradient_boosted_trees", **params)


def decision_tree(max_depth: int = DEPTH_GRID[0], **overrides) -> TreeClassifier:
    return TreeClassifier("decision_tree", max_depth, **dict(seed=TREE_SEED) | overrides)


def random_forest(max_depth: int = DEPTH_GRID[0], **overrides) -> TreeClassifier:
    return TreeClassifier("random_forest", max_depth, **dict(trees=20, seed=FOREST_SEED) | overrides)


def multilayer_perceptron(input_size: int, hidden=(4,), **overrides
                          ) -> MultilayerPerceptronClassifier:
    params = dict(layers=[int(input_size), *[int(h) for h in hidden], 2], maxIter=100,
                  blockSize=128, seed=MLP_SEED, solver="l-bfgs")
    params.update(overrides)
    return MultilayerPerceptronClassifier(**params)


def estimator(name: str, *, input_size: int | None = None, **overrides):
    """The estimator for a model name, with the project's settings."""
    builders = {
        "logistic_regression": logistic_regression,
        "naive_bayes": naive_bayes,
        "linear_svm": linear_svm,
        "gradient_boosted_trees": gradient_boosted_trees,
        "decision_tree": decision_tree,
        "random_forest": random_forest,
    }
    if name == "multilayer_perceptron":
        if input_size is None:
            raise ValueError("the network needs the feature vector's width")
        return multilayer_perceptron(input_size, **overrides)
    if name not in builders:
        raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")
    return builders[name](**overrides)


def feature_width(df: DataFrame, features: str = "features") -> int:
    """Width of the assembled vector, from column metadata when present."""
    meta = df.schema[features].metadata.get("ml_attr", {})
    if "num_attrs" in meta:
        return int(meta["num_attrs"])
    row = df.select(vector_size(features).alias("n")).first()
    return int(row["n"]) if row else 0


def score_pairs(model, pairs: DataFrame, keep=("src_id", "dst_id", "label")) -> DataFrame:
    """Apply a fitted classifier: ``score`` and ``prediction`` per pair.

    score is the class-1 probability, or the signed margin for models without
    probabilities (the SVM); prediction is 1.0 above 0.5 (above 0 for a
    margin), matching the model's own decision rule.
    """
    out = model.transform(pairs)
    if "probability" in out.columns:
        score = class_one_probability(out, "probability")
        prediction = F.when(score > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    else:
        score = F.get(F.col("_raw"), 1)
        out = out.withColumn("_raw", _vector_array("rawPrediction"))
        prediction = F.when(score > 0.0, F.lit(1.0)).otherwise(F.lit(0.0))
    return out.select(*keep, score.alias("score"), prediction.alias("prediction"))


def _vector_array(col: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))
