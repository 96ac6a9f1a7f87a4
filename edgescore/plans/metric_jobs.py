"""Jobs over stored model scores: confusion metrics, curves, areas and reports.

``model_scores`` holds one row per (run, pair) with the true label, the
class probabilities (null for models without them) and the hard prediction.
Repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgescore.operators import metrics as M
from edgescore.plans.sql_common import CURVE_POINTS, PR_AREA, ROC_AREA, SCORES, curve_cte, ratio
from edgescore.sources import tables

RUN = ("run_id",)


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return M.positive_probability(tables.model_scores(spark, folder))


def _hard(spark: SparkSession, folder: str) -> DataFrame:
    return tables.model_scores(spark, folder).select("run_id", "model", "label", "prediction")


def positive_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Class-1 probability of every scored pair that has probabilities."""
    return _scores(spark, folder)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """tp, fp, tn, fn of each run's hard predictions."""
    return M.confusion_counts(_hard(spark, folder), ("run_id", "model"))


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of both classes per run."""
    return M.per_class_metrics(_hard(spark, folder), RUN)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct hard predictions per run."""
    return M.accuracy(_hard(spark, folder), RUN)


def hard_prediction_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced accuracy of hard predictions per run."""
    return M.hard_prediction_auc(_hard(spark, folder), RUN)


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 at every distinct class-1 probability of each run."""
    return M.threshold_curve(_scores(spark, folder), RUN)


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-F1 threshold per run, ties to the higher threshold."""
    best = M.best_f1(M.score_curve(_scores(spark, folder), RUN), RUN)
    return best.select("run_id", "threshold", "f1_1", "precision_1", "recall_1")


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored pair re-predicted at its run's best-F1 threshold."""
    scores = _scores(spark, folder)
    best = M.best_f1(M.score_curve(scores, RUN), RUN)
    return M.apply_threshold(scores, best, RUN).select(
        "run_id", "pair_id", "label", "score", "predicted")


def area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area of each run's class-1 probabilities."""
    return M.roc_area(M.score_curve(_scores(spark, folder), RUN), RUN)


def area_under_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Exact precision-recall area of each run's class-1 probabilities."""
    return M.pr_area(M.score_curve(_scores(spark, folder), RUN), RUN)


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area, best-F1 threshold and the confusion metrics there, per run."""
    return M.score_report(_scores(spark, folder), RUN)


def hard_prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report from hard predictions only: counts, class metrics, accuracy, areas."""
    return M.hard_prediction_report(_hard(spark, folder), RUN)


def accuracy_at_best_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each probabilistic run at its best-F1 threshold."""
    best = M.best_f1(M.score_curve(_scores(spark, folder), RUN), RUN)
    return M.report_at_best(best, RUN).select("run_id", "accuracy")


def compare_model_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard of probabilistic runs by ROC area, with best F1 and accuracy."""
    ms = tables.model_scores(spark, folder)
    scores = M.positive_probability(ms)
    summary = M.curve_summary(M.score_curve(scores, RUN), RUN)
    at_best = M.report_at_best(summary, RUN, extra=("auc",)).select(
        "run_id", F.col("auc").alias("auc_roc"), F.col("f1_1").alias("best_f1"), "accuracy")
    models = ms.filter(F.col("probability").isNotNull()).groupBy("run_id").agg(
        F.min("model").alias("model"))
    # One row per run: ranking them in a single window is a tiny sort.
    rank = Window.orderBy(F.desc("auc_roc"), F.asc("run_id"))
    return (at_best.join(models, "run_id")
            .select("run_id", "model", "auc_roc", "best_f1", "accuracy",
                    F.row_number().over(rank).cast("int").alias("run_rank")))


def approx_area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area per run from at most 999 exact points, without sorting scores."""
    return M.approx_roc_area(_scores(spark, folder), RUN)


def approx_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """At most 1,000 exact threshold-curve points per run, evenly spaced in rows."""
    curve = M.score_curve(_scores(spark, folder), RUN)
    return M.curve_metrics(M.coarse_curve(curve, RUN), RUN)


# ---------------------------------------------------------------- DuckDB statements
# Independent SQL statements of what the jobs above return, used in tests.

_CONFUSION = """
cm AS (
  SELECT run_id, any_value(model) AS model,
         count(*) FILTER (WHERE prediction = 1.0 AND label = 1.0) AS tp,
         count(*) FILTER (WHERE prediction = 1.0 AND label = 0.0) AS fp,
         count(*) FILTER (WHERE prediction = 0.0 AND label = 0.0) AS tn,
         count(*) FILTER (WHERE prediction = 0.0 AND label = 1.0) AS fn
  FROM model_scores GROUP BY run_id)"""

POSITIVE_PROBABILITY_SQL = SCORES

CONFUSION_MATRIX_SQL = f"""WITH {_CONFUSION}
SELECT run_id, model, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn
FROM cm"""

PER_CLASS_METRICS_SQL = f"""WITH {_CONFUSION}
SELECT run_id, {ratio('tp', 'tp + fp')} AS precision_1, {ratio('tp', 'tp + fn')} AS recall_1,
       {ratio('2 * tp', '2 * tp + fp + fn')} AS f1_1,
       {ratio('tn', 'tn + fn')} AS precision_0, {ratio('tn', 'tn + fp')} AS recall_0,
       {ratio('2 * tn', '2 * tn + fn + fp')} AS f1_0
FROM cm"""

ACCURACY_SQL = f"""WITH {_CONFUSION}
SELECT run_id, (tp + tn)::DOUBLE / (tp + fp + tn + fn) AS accuracy FROM cm"""

HARD_PREDICTION_AUC_SQL = f"""WITH {_CONFUSION}
SELECT run_id,
       CASE WHEN tn + fp = 0 THEN 1.0::DOUBLE WHEN tp + fn = 0 THEN 0.0::DOUBLE
            ELSE (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2 END AS auc
FROM cm"""

THRESHOLD_CURVE_SQL = f"""WITH {curve_cte()}, {CURVE_POINTS}
SELECT run_id, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, precision_1, recall_1, f1_1
FROM curve_m"""

BEST_F1_THRESHOLD_SQL = f"""WITH {curve_cte()}, {CURVE_POINTS}
SELECT run_id, threshold, f1_1, precision_1, recall_1 FROM best"""

APPLY_THRESHOLD_SQL = f"""WITH {curve_cte()}, {CURVE_POINTS}
SELECT s.run_id, s.pair_id, s.label, s.score,
       CASE WHEN s.score >= b.threshold THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS predicted
FROM s JOIN best b USING (run_id)"""

AREA_UNDER_ROC_SQL = f"""WITH {curve_cte()}, {ROC_AREA}
SELECT run_id, auc FROM roc"""

AREA_UNDER_PR_SQL = f"""WITH {curve_cte()}, {PR_AREA}
SELECT run_id, auc_pr FROM pr"""

_AT_BEST = """
at_best AS (
  SELECT run_id, threshold, f1_1, precision_1, recall_1, tp, fp,
         n_total - fp AS tn, p_total - tp AS fn
  FROM best)"""

SCORE_REPORT_SQL = f"""WITH {curve_cte()}, {CURVE_POINTS}, {ROC_AREA}, {_AT_BEST}
SELECT run_id, roc.auc AS auc_roc, threshold, f1_1, precision_1, recall_1,
       tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       {ratio('tn', 'tn + fn')} AS precision_0, {ratio('tn', 'tn + fp')} AS recall_0,
       {ratio('2 * tn', '2 * tn + fn + fp')} AS f1_0,
       (tp + tn)::DOUBLE / (tp + fp + tn + fn) AS accuracy
FROM at_best JOIN roc USING (run_id)"""

ACCURACY_AT_BEST_F1_SQL = f"""WITH {curve_cte()}, {CURVE_POINTS}, {_AT_BEST}
SELECT run_id, (tp + tn)::DOUBLE / (tp + fp + tn + fn) AS accuracy FROM at_best"""

_HARD_SCORES = "SELECT run_id, label, prediction FROM model_scores"

HARD_PREDICTION_REPORT_SQL = f"""WITH {_CONFUSION}, {curve_cte(_HARD_SCORES, 'prediction')},
{ROC_AREA}, {PR_AREA}
SELECT run_id, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       {ratio('tp', 'tp + fp')} AS precision_1, {ratio('tp', 'tp + fn')} AS recall_1,
       {ratio('2 * tp', '2 * tp + fp + fn')} AS f1_1,
       {ratio('tn', 'tn + fn')} AS precision_0, {ratio('tn', 'tn + fp')} AS recall_0,
       {ratio('2 * tn', '2 * tn + fn + fp')} AS f1_0,
       (tp + tn)::DOUBLE / (tp + fp + tn + fn) AS accuracy,
       roc.auc AS auc_roc, pr.auc_pr
FROM cm JOIN roc USING (run_id) JOIN pr USING (run_id)"""

COMPARE_MODEL_RUNS_SQL = f"""WITH {curve_cte()}, {CURVE_POINTS}, {ROC_AREA}, {_AT_BEST},
models AS (SELECT run_id, min(model) AS model FROM model_scores
           WHERE probability IS NOT NULL GROUP BY run_id)
SELECT run_id, model, roc.auc AS auc_roc, f1_1 AS best_f1,
       (tp + tn)::DOUBLE / (tp + fp + tn + fn) AS accuracy,
       (row_number() OVER (ORDER BY roc.auc DESC, run_id ASC))::INTEGER AS run_rank
FROM at_best JOIN roc USING (run_id) JOIN models USING (run_id)"""

# Runs under 1,000 rows are exact, so on such data the exact area is the answer.
APPROX_AREA_UNDER_ROC_SQL = AREA_UNDER_ROC_SQL

APPROX_THRESHOLD_CURVE_SQL = f"""WITH {curve_cte()}, {CURVE_POINTS},
stepped AS (
  SELECT *, ceil((p_total + n_total) / 1000.0)::BIGINT AS step, tp + fp AS cum,
         tp + fp - pos_at - neg_at AS cum0
  FROM curve_m)
SELECT run_id, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, precision_1, recall_1, f1_1
FROM stepped
WHERE floor(cum / step) > floor(cum0 / step) OR cum = p_total + n_total"""
