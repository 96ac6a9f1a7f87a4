"""Model selection: cross-validated tree depth and network-shape search.

Folds come from a hash of the pair, so they are the same in every run and
under any partitioning.  The tuning objective is the ROC area of hard 0/1
predictions, which is balanced accuracy.  Candidate fits run in parallel
threads; every fit is itself a distributed MLlib job.
"""

from __future__ import annotations

import itertools
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgescore.operators import metrics as M
from edgescore.operators.models import (
    DEPTH_GRID,
    decision_tree,
    feature_width,
    multilayer_perceptron,
    random_forest,
    score_pairs,
)

FOLDS = 5
FOLD_SEED = 2024

# Hidden-layer widths and depth limit of the network search.
MLP_WIDTHS = (4, 8, 12, 16)
MLP_MAX_HIDDEN_LAYERS = 3
# Labelled pairs that a search fits its models on, about; all candidates are scored.  Fits hold a
# dense copy of their rows: 40 KB each for trees and forests, 80 KB for networks, at full width.
TREE_FIT_ROWS = 200_000
MLP_FIT_ROWS = 1000


def memory_bounded_parallelism(spark, bytes_per_fit: float, cap: int) -> int:
    """How many fits may run at once so their copies of the data fit in memory.

    MLlib trees bin every row into a dense int array and networks stack rows
    into dense blocks, so each concurrent fit holds about ``bytes_per_fit``.
    The budget is half the unified memory that the session's settings give to
    the executors, or to the driver in local mode.
    """
    conf, local = spark.sparkContext.getConf(), spark.sparkContext.master.startswith("local")
    heap = _megabytes(conf.get("spark.driver.memory" if local else "spark.executor.memory", "1g"))
    executors = 1 if local else int(conf.get("spark.executor.instances", conf.get(
        "spark.dynamicAllocation.minExecutors", "1")))
    share = float(conf.get("spark.memory.fraction", "0.6"))
    if bytes_per_fit <= 0:
        return max(1, cap)
    return int(max(1, min(cap, (0.5 * share * heap * executors * (1 << 20)) // bytes_per_fit)))


def _megabytes(size: str) -> float:
    """A memory setting such as '8g' or '512m' in MB; a bare number counts as MB."""
    number, unit = re.fullmatch(r"(\d+)\s*([kmgt]?)b?", size.strip().lower()).groups()
    return int(number) * {"k": 1 / 1024, "": 1, "m": 1, "g": 1024, "t": 1 << 20}[unit]


def _dense_bytes(df: DataFrame, width: int, bytes_per_value: int) -> float:
    return float(df.count()) * width * bytes_per_value


def add_folds(df: DataFrame, folds: int = FOLDS, seed: int = FOLD_SEED,
              cols=("src_id", "dst_id"), name: str = "fold") -> DataFrame:
    """Assign each row a fold from a hash of its pair ids.

    Folds are ranges of the hash cut at its quantiles over distinct pairs, so
    they have about equal numbers of pairs, on small samples too.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    shares = [i / folds for i in range(1, folds)]
    cuts = df.select(key.alias("key")).distinct().agg(F.percentile_approx("key", shares)).first()[0] or []
    fold = F.lit(0)
    for cut in cuts:
        fold = fold + (key > F.lit(cut)).cast("int")
    return df.withColumn(name, fold)


def bounded_rows(df: DataFrame, rows: int | None, seed: int = FOLD_SEED,
                 cols=("src_id", "dst_id")) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of the pair; all for None."""
    total = df.count() if rows else 0
    if not rows or total <= rows:
        return df
    parts = 1 << 30
    return df.filter(F.pmod(F.xxhash64(F.lit(seed + 1), *[F.col(c) for c in cols]), F.lit(parts))
                     < int(parts * rows / total))


def roc_evaluator(label: str = "label", score_col: str = "prediction") -> BinaryClassificationEvaluator:
    """ROC area with ``score_col`` as the score, by default the 0/1 prediction."""
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label,
                                         metricName="areaUnderROC")


def _areas_of_predictions(tables: list[DataFrame], label: str) -> list[float]:
    """ROC area of the 0/1 ``prediction`` of each table, all counted in one job."""
    rows = [table.select(F.lit(i).alias("_table"), F.col(label).alias("label"), "prediction")
            for i, table in enumerate(tables)]
    found = {(r["_table"], r["label"], r["prediction"]): r["count"] for r in
             reduce(DataFrame.union, rows).groupBy("_table", "label", "prediction").count().collect()}

    def area(table: int) -> float:
        shares = []
        for actual in (0.0, 1.0):
            no, yes = (found.get((table, actual, predicted), 0) for predicted in (0.0, 1.0))
            shares.append([0.0, yes / max(no + yes, 1), float(no + yes > 0), 1.0])
        return sum((x1 - x0) * (y0 + y1) / 2 for x0, x1, y0, y1 in zip(shares[0], shares[0][1:], shares[1], shares[1][1:]))

    return [area(i) for i in range(len(tables))]


@dataclass
class DepthSearch:
    """Outcome of a depth search: per-depth scores and the refitted winner."""

    leaderboard: DataFrame
    best_depth: int
    model: object


def tune_depth(train: DataFrame, kind: str = "decision_tree", depths=DEPTH_GRID,
               folds: int = FOLDS, parallelism: int = 4, seed: int = FOLD_SEED,
               features: str = "features", label: str = "label",
               fit_rows: int | None = TREE_FIT_ROWS, score_col: str = "prediction") -> DepthSearch:
    """k-fold search over ``depths``; the best (ties to the smaller depth) is
    fitted on all rows of the search: about ``fit_rows`` of ``train``, or all for None.

    A tree of some depth is the start of a deeper one, so each fold's trees grow once.

    Depths are compared by ROC area of the 0/1 predictions; with ``score_col``
    'probability', by that of the scores.
    """
    train = bounded_rows(train, fit_rows)
    build = decision_tree if kind == "decision_tree" else random_forest
    data = add_folds(train, folds, seed).persist()
    try:
        *fitted, whole = build(features=features, label=label).fit_folds(data, [*range(folds), -1], depths)
        tasks = list(itertools.product(range(folds), range(len(depths))))
        held_out = [fitted[fold][at].transform(data.filter(F.col("fold") == fold)) for fold, at in tasks]
        if score_col == "prediction":
            areas = _areas_of_predictions(held_out, label)
        else:
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                areas = pool.map(roc_evaluator(label, score_col).evaluate, held_out)
        found = dict(zip(tasks, areas))
    finally:
        data.unpersist()
    metrics = [sum(found[fold, at] for fold in range(folds)) / folds for at in range(len(depths))]
    best = max(range(len(depths)), key=lambda i: (metrics[i], -depths[i]))
    spark = train.sparkSession
    board = spark.createDataFrame(
        [(int(d), float(m), i == best) for i, (d, m) in enumerate(zip(depths, metrics))],
        "max_depth int, avg_metric double, is_best boolean")
    return DepthSearch(board, int(depths[best]), whole[best])


def layer_shapes(widths=MLP_WIDTHS, max_layers: int = MLP_MAX_HIDDEN_LAYERS) -> list[tuple]:
    """Hidden-layer shapes with non-decreasing widths: 1 to ``max_layers`` layers,
    each length in lexicographic order (34 shapes for the defaults)."""
    shapes = []
    for k in range(1, max_layers + 1):
        shapes.extend(itertools.combinations_with_replacement(widths, k))
    return shapes


@dataclass
class ShapeSearch:
    """Outcome of a network-shape search."""

    leaderboard: DataFrame
    best_shape: tuple
    model: object
    scored: DataFrame


def accuracies_at_best_threshold(scored: list[DataFrame]) -> list[float | None]:
    """Accuracy of each scored table when predicting 1 at its best-F1 threshold."""
    tagged = [df.select("label", "score", F.lit(i).alias("_table")) for i, df in enumerate(scored)]
    curve = M.score_curve(reduce(DataFrame.union, tagged), ["_table"], "score", "label")
    rows = M.report_at_best(M.best_f1(curve, ["_table"]), ["_table"]).select("_table", "accuracy").collect()
    found = {r["_table"]: r["accuracy"] for r in rows}
    return [found.get(i) for i in range(len(scored))]


def search_layer_shapes(train: DataFrame, test: DataFrame, shapes=None, parallelism: int = 8,
                        features: str = "features", label: str = "label",
                        fit_rows: int | None = MLP_FIT_ROWS) -> ShapeSearch:
    """Fit one network per shape on ``train``, score ``test``, keep the best.

    Networks are fitted on about ``fit_rows`` rows of ``train`` (None for all),
    the same ones for every shape; all of ``test`` is scored.  A shape's score
    is its accuracy on ``test`` at its best-F1 threshold; the first shape wins
    ties.  The input width is read from the vector metadata.
    """
    shapes = list(shapes or layer_shapes())
    train = bounded_rows(train, fit_rows)
    if fit_rows:
        # Every training step is a job; few rows in few partitions keep it short.
        train = train.coalesce(-(-fit_rows // 1000))
    train = train.persist()
    width = feature_width(train, features)
    # Each fit stacks the rows into dense blocks of doubles.
    parallelism = memory_bounded_parallelism(train.sparkSession,
                                             _dense_bytes(train, width, 8), parallelism)

    def run(shape):
        est = multilayer_perceptron(width, shape).setFeaturesCol(features).setLabelCol(label)
        model = est.fit(train)
        return model, score_pairs(model, test)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(run, shapes))
    finally:
        train.unpersist()
    accuracies = accuracies_at_best_threshold([scored for _, scored in results])
    accs = [a if a is not None else float("-inf") for a in accuracies]
    best = max(range(len(shapes)), key=lambda i: (accs[i], -i))
    spark = train.sparkSession
    board = spark.createDataFrame(
        [(",".join(str(w) for w in s), i + 1, accuracies[i], i == best)
         for i, s in enumerate(shapes)],
        "hidden_layers string, shape_no int, accuracy double, is_best boolean")
    return ShapeSearch(board, tuple(shapes[best]), results[best][0], results[best][1])
