"""Quality metrics of scored pairs, grouped by model run (or any key).

Inputs are tables of ``label`` (1.0 positive, anything else negative) with a
``score`` or a hard ``prediction``.  Everything is a grouped aggregate or a
window over bounded groups:

* Confusion counts are one aggregate with four conditional counts.
* The exact threshold curve needs, for every distinct score t, the number of
  positives and negatives scoring at least t.  A plain window ordered by score
  would put a whole run on one task, so the curve is a two-level prefix sum:
  counts per distinct score, dealt to ranges of run and score, a running sum
  inside each range, and one offset for each range.
* Each curve row carries its own counts and its cumulative counts, so the
  previous point is a subtraction and the areas are plain sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgescore.operators.joins import find_hot_keys, skew_safe_join
from edgescore.plans.workspace import run_folder, write_table

# Per-group tables up to this many rows are brought to the driver and
# broadcast; larger ones are joined with hot keys spread.
BROADCAST_GROUPS = 4096

# Coarsened curves: at most this many points per run.
APPROX_POINTS = 1000
# Quantile levels per class used for the cheap ROC area; 2 * 499 + 1 points.
APPROX_LEVELS = 499
APPROX_QUANTILE_ACCURACY = 100_000


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _positive(label: str) -> Column:
    return F.col(label) == 1.0


def positive_probability(scores: DataFrame, probability: str = "probability",
                         keep: Sequence[str] = ("run_id", "pair_id", "label")) -> DataFrame:
    """``score`` = class-1 element of the probability; rows without one dropped."""
    from edgescore.functions.vectors import class_one_probability

    score = class_one_probability(scores, probability)
    return (scores.filter(F.col(probability).isNotNull())
            .select(*keep, score.alias("score")))


# ---------------------------------------------------------------- hard predictions

def confusion_counts(df: DataFrame, group_cols: Sequence[str] = ("run_id",),
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn per group, repeated rows counted each time."""
    pred_pos = F.col(prediction) == 1.0
    pred_neg = F.col(prediction) == 0.0
    pos = F.col(label) == 1.0
    neg = F.col(label) == 0.0
    return df.groupBy(*group_cols).agg(
        F.count_if(pred_pos & pos).alias("tp"),
        F.count_if(pred_pos & neg).alias("fp"),
        F.count_if(pred_neg & neg).alias("tn"),
        F.count_if(pred_neg & pos).alias("fn"),
    )


def class_metrics(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    """Precision, recall and F1 of both classes; 0.0 on a zero denominator."""
    return {
        "precision_1": ratio(tp, tp + fp),
        "recall_1": ratio(tp, tp + fn),
        "f1_1": ratio(2 * tp, 2 * tp + fp + fn),
        "precision_0": ratio(tn, tn + fn),
        "recall_0": ratio(tn, tn + fp),
        "f1_0": ratio(2 * tn, 2 * tn + fn + fp),
    }


def accuracy_of(tp: Column, fp: Column, tn: Column, fn: Column) -> Column:
    """(tp + tn) / rows; null when there are no rows."""
    return F.try_divide((tp + tn).cast("double"), (tp + fp + tn + fn).cast("double"))


def balanced_accuracy(tp: Column, fp: Column, tn: Column, fn: Column) -> Column:
    """ROC area of 0/1 predictions: (TPR + TNR) / 2; 1.0 without negatives,
    0.0 without positives."""
    p = tp + fn
    n = tn + fp
    return (F.when(n == 0, F.lit(1.0)).when(p == 0, F.lit(0.0))
            .otherwise((tp.cast("double") / p + tn.cast("double") / n) / 2))


def per_class_metrics(df: DataFrame, group_cols: Sequence[str] = ("run_id",),
                      label: str = "label", prediction: str = "prediction") -> DataFrame:
    c = confusion_counts(df, group_cols, label, prediction)
    m = class_metrics(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return c.select(*group_cols, *[v.alias(k) for k, v in m.items()])


def accuracy(df: DataFrame, group_cols: Sequence[str] = ("run_id",), label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    c = confusion_counts(df, group_cols, label, prediction)
    return c.select(*group_cols, accuracy_of(F.col("tp"), F.col("fp"), F.col("tn"),
                                             F.col("fn")).alias("accuracy"))


def hard_prediction_auc(df: DataFrame, group_cols: Sequence[str] = ("run_id",),
                        label: str = "label", prediction: str = "prediction") -> DataFrame:
    c = confusion_counts(df, group_cols, label, prediction)
    return c.select(*group_cols, balanced_accuracy(F.col("tp"), F.col("fp"), F.col("tn"),
                                                   F.col("fn")).alias("auc"))


# ---------------------------------------------------------------- small per-group tables

def local_if_small(df: DataFrame, max_rows: int = BROADCAST_GROUPS) -> DataFrame | None:
    """A driver-built copy of ``df`` if it has at most ``max_rows`` rows, else None.

    Only used on tables with one row per group, so the bound is checked, not
    assumed; the copy is safe to broadcast.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return df.sparkSession.createDataFrame(rows, df.schema)


def attach_per_group(df: DataFrame, per_group: DataFrame, group_cols: Sequence[str],
                     max_rows: int = BROADCAST_GROUPS) -> DataFrame:
    """Join a one-row-per-group table onto every row of its group.

    Broadcast when the group table is proven small; otherwise a shuffle join
    that spreads the rows of the biggest groups over sub-keys.
    """
    small = local_if_small(per_group, max_rows)
    if small is not None:
        return df.join(F.broadcast(small), list(group_cols), "inner")
    renamed = per_group.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols],
                               *[c for c in per_group.columns if c not in group_cols])
    hot = find_hot_keys(df, list(group_cols))
    joined = skew_safe_join(df, renamed, list(group_cols), [f"_g_{c}" for c in group_cols],
                            "inner", hot=hot)
    return joined.drop(*[f"_g_{c}" for c in group_cols])


# ---------------------------------------------------------------- exact curve

def score_counts(df: DataFrame, group_cols: Sequence[str] = ("run_id",),
                 score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives at each distinct score of each group.

    Map-side partial aggregation collapses repeated scores before the shuffle.
    """
    pos = _positive(label)
    return (df.filter(F.col(score).isNotNull())
            .groupBy(*group_cols, F.col(score).alias("threshold"))
            .agg(F.count_if(pos).alias("pos_at"), F.count_if(~pos).alias("neg_at")))


def count_at_most(bounds: Column, x: Column, size_limit: int) -> Column:
    """Number of entries of the ascending array ``bounds`` that are <= x.

    A binary search written as a fixed number of ``aggregate`` steps, so each
    row costs log2(size) comparisons.
    """
    steps = max(1, math.ceil(math.log2(size_limit + 1)) + 1)
    init = F.struct(F.lit(0).alias("lo"), F.size(bounds).alias("hi"))

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.shiftright(lo + hi, 1)
        go_right = F.get(bounds, mid) <= x
        active = lo < hi
        return F.struct(
            F.when(active & go_right, mid + 1).otherwise(lo).alias("lo"),
            F.when(active & ~go_right, mid).otherwise(hi).alias("hi"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step, lambda acc: acc["lo"])


def _running_counts(counts: DataFrame, within: Sequence[str]) -> DataFrame:
    """``counts`` with ``tp`` and ``fp``: sums from the top threshold down, inside each group ``within``."""
    down = Window.partitionBy(*within).orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return counts.withColumns({"tp": F.sum("pos_at").over(down), "fp": F.sum("neg_at").over(down)})


def curve_from_counts(counts: DataFrame, group_cols: Sequence[str] = ("run_id",),
                      buckets: int | None = None) -> DataFrame:
    """Cumulative counts at every distinct threshold of every group.

    ``counts`` has group columns, ``threshold``, ``pos_at`` and ``neg_at`` with
    one row per group and threshold.  Returns those columns plus ``tp`` and
    ``fp`` (rows scoring at least the threshold) and the group totals ``P``
    and ``N``.

    The rows are dealt to ``buckets`` ranges of group and threshold, by default
    as many as the session has shuffle partitions, and written once.  Sums run
    inside each range and start from the totals of the group's ranges before it.
    With ``buckets=1`` each group is summed in one piece, for groups of few
    thresholds.
    """
    g, whole = list(group_cols), Window.partitionBy(*group_cols)
    if buckets == 1:
        curve = _running_counts(counts, g).withColumns({"P": F.sum("pos_at").over(whole), "N": F.sum("neg_at").over(whole)})
    else:
        order = [*[F.col(c) for c in g], F.desc("threshold")]
        ranged = counts.repartitionByRange(*([buckets] if buckets else []), *order)
        ranged = write_table(ranged.withColumn("_range", F.spark_partition_id()),
                             f"{run_folder(counts.sparkSession, 'curves')}/counts")
        # Ranges are in order, so all groups together have at most one row more than groups and ranges.
        sums = ranged.groupBy(*g, "_range").agg(F.sum("pos_at").alias("_pos"), F.sum("neg_at").alias("_neg"))
        before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        starts = sums.select(*g, "_range", F.coalesce(F.sum("_pos").over(before), F.lit(0)).alias("_tp"),
                             F.coalesce(F.sum("_neg").over(before), F.lit(0)).alias("_fp"),
                             F.sum("_pos").over(whole).alias("P"), F.sum("_neg").over(whole).alias("N"))
        curve = _running_counts(ranged, [*g, "_range"]).join(starts, [*g, "_range"]).withColumns(
            {"tp": F.col("tp") + F.col("_tp"), "fp": F.col("fp") + F.col("_fp")})
    return curve.select(*g, "threshold", "pos_at", "neg_at", *[F.col(c).cast("bigint") for c in ("tp", "fp", "P", "N")])


def score_curve(df: DataFrame, group_cols: Sequence[str] = ("run_id",), score: str = "score",
                label: str = "label", buckets: int | None = None) -> DataFrame:
    """The exact curve of a scored table: see ``curve_from_counts``."""
    return curve_from_counts(score_counts(df, group_cols, score, label), group_cols, buckets)


def curve_metrics(curve: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Threshold curve rows: tp, fp, precision_1, recall_1, f1_1 per threshold."""
    tp, fp, p = F.col("tp"), F.col("fp"), F.col("P")
    return curve.select(*group_cols, "threshold", "tp", "fp",
                        ratio(tp, tp + fp).alias("precision_1"),
                        ratio(tp, p).alias("recall_1"),
                        ratio(2 * tp, tp + fp + p).alias("f1_1"))


def threshold_curve(scores: DataFrame, group_cols: Sequence[str] = ("run_id",),
                    score: str = "score", label: str = "label") -> DataFrame:
    return curve_metrics(score_curve(scores, group_cols, score, label), group_cols)


def _roc_term() -> Column:
    tp, fp, P, N = F.col("tp"), F.col("fp"), F.col("P"), F.col("N")
    x, y = ratio(fp, N), ratio(tp, P)
    x0, y0 = ratio(fp - F.col("neg_at"), N), ratio(tp - F.col("pos_at"), P)
    return (x - x0) * (y + y0) / 2


def _pr_term() -> Column:
    tp, fp, P = F.col("tp"), F.col("fp"), F.col("P")
    tp0, fp0 = tp - F.col("pos_at"), fp - F.col("neg_at")
    p = ratio(tp, tp + fp)
    p0 = F.when(tp0 + fp0 == 0, p).otherwise(ratio(tp0, tp0 + fp0))
    return (ratio(tp, P) - ratio(tp0, P)) * (p + p0) / 2


def _best_struct() -> Column:
    tp, fp, P = F.col("tp"), F.col("fp"), F.col("P")
    return F.struct(ratio(2 * tp, tp + fp + P).alias("f1_1"), F.col("threshold"),
                    ratio(tp, tp + fp).alias("precision_1"), ratio(tp, P).alias("recall_1"),
                    tp, fp, P, F.col("N"))


def curve_summary(curve: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """ROC area, PR area and the best-F1 row of each group, in one aggregate.

    ROC: trapezoids from (0, 0) through each threshold's point to (1, 1).  PR:
    trapezoids over recall starting at (0, precision at the top score).  Best:
    highest F1, computed as 2tp / (tp + fp + P) (one rounding of exact counts,
    so equal ratios compare equal), ties to the higher threshold.
    """
    agg = curve.groupBy(*group_cols).agg(
        F.sum(_roc_term()).alias("_roc"), F.sum(_pr_term()).alias("auc_pr"),
        F.max(_best_struct()).alias("_b"))
    n_total, p_total = F.col("_b.N"), F.col("_b.P")
    last = F.when(n_total == 0,
                  (1 + F.when(p_total > 0, F.lit(1.0)).otherwise(F.lit(0.0))) / 2) \
        .otherwise(F.lit(0.0))
    return agg.select(*group_cols, (F.col("_roc") + last).alias("auc"), "auc_pr", "_b.*")


def roc_area(curve: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Trapezoid ROC area from (0, 0) through each threshold's point to (1, 1)."""
    return curve_summary(curve, group_cols).select(*group_cols, "auc")


def pr_area(curve: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Trapezoid area over recall, starting at (0, precision at the top score)."""
    return curve_summary(curve, group_cols).select(*group_cols, "auc_pr")


def best_f1(curve: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """Highest-F1 row per group; equal F1 goes to the higher threshold.

    Columns: group, f1_1, threshold, precision_1, recall_1, tp, fp, P, N.
    """
    return curve_summary(curve, group_cols).drop("auc", "auc_pr")


def report_at_best(best: DataFrame, group_cols: Sequence[str] = ("run_id",),
                   extra: Sequence[str] = ()) -> DataFrame:
    """Confusion counts, class-0 metrics and accuracy at each group's best threshold."""
    tp, fp = F.col("tp"), F.col("fp")
    tn = (F.col("N") - fp)
    fn = (F.col("P") - tp)
    m = class_metrics(tp, fp, tn, fn)
    return best.select(*group_cols, *extra, "threshold", "f1_1", "precision_1", "recall_1",
                       tp.alias("tp"), fp.alias("fp"), tn.cast("bigint").alias("tn"),
                       fn.cast("bigint").alias("fn"),
                       m["precision_0"].alias("precision_0"), m["recall_0"].alias("recall_0"),
                       m["f1_0"].alias("f1_0"),
                       accuracy_of(tp, fp, tn, fn).alias("accuracy"))


def score_report(scores: DataFrame, group_cols: Sequence[str] = ("run_id",),
                 score: str = "score", label: str = "label") -> DataFrame:
    """ROC area, best-F1 threshold and the confusion metrics there, per group."""
    summary = curve_summary(score_curve(scores, group_cols, score, label), group_cols)
    rep = report_at_best(summary.withColumnRenamed("auc", "auc_roc"), group_cols,
                         extra=("auc_roc",))
    cols = ["auc_roc", "threshold", "f1_1", "precision_1", "recall_1", "tp", "fp", "tn", "fn",
            "precision_0", "recall_0", "f1_0", "accuracy"]
    return rep.select(*group_cols, *cols)


def report_at_threshold(scores: DataFrame, threshold: float,
                        group_cols: Sequence[str] = ("run_id",), score: str = "score",
                        label: str = "label") -> DataFrame:
    """The score report's columns at a threshold fixed in advance.

    Use it with a threshold chosen on other pairs, so the confusion metrics
    are not tuned on the rows they describe.
    """
    g = list(group_cols)
    auc = curve_summary(score_curve(scores, g, score, label), g).select(
        *g, F.col("auc").alias("auc_roc"))
    predicted = scores.withColumn("_p", F.when(F.col(score) >= threshold, F.lit(1.0))
                                  .otherwise(F.lit(0.0)))
    c = confusion_counts(predicted, g, label, "_p")
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    m = class_metrics(tp, fp, tn, fn)
    rep = c.select(*g, F.lit(float(threshold)).alias("threshold"), m["f1_1"].alias("f1_1"),
                   m["precision_1"].alias("precision_1"), m["recall_1"].alias("recall_1"),
                   "tp", "fp", "tn", "fn", m["precision_0"].alias("precision_0"),
                   m["recall_0"].alias("recall_0"), m["f1_0"].alias("f1_0"),
                   accuracy_of(tp, fp, tn, fn).alias("accuracy"))
    return auc.join(rep, g, "inner")


def hard_prediction_report(df: DataFrame, group_cols: Sequence[str] = ("run_id",),
                           label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Confusion counts, both classes' metrics, accuracy and both areas with the
    0/1 prediction as the score."""
    g = list(group_cols)
    c = confusion_counts(df, g, label, prediction)
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    m = class_metrics(tp, fp, tn, fn)
    base = c.select(*g, "tp", "fp", "tn", "fn", *[v.alias(k) for k, v in m.items()],
                    accuracy_of(tp, fp, tn, fn).alias("accuracy"))
    curve = score_curve(df, g, prediction, label, buckets=1)
    areas = curve_summary(curve, g).select(*g, F.col("auc").alias("auc_roc"), "auc_pr")
    return base.join(areas, g, "inner")


def apply_threshold(scores: DataFrame, thresholds: DataFrame,
                    group_cols: Sequence[str] = ("run_id",), score: str = "score") -> DataFrame:
    """Add ``predicted`` = 1.0 where score >= the group's threshold, else 0.0."""
    t = thresholds.select(*group_cols, F.col("threshold").alias("_t"))
    joined = attach_per_group(scores, t, group_cols)
    return joined.withColumn("predicted", F.when(F.col(score) >= F.col("_t"), F.lit(1.0))
                             .otherwise(F.lit(0.0))).drop("_t")


# ---------------------------------------------------------------- coarsened curves

def coarse_curve(curve: DataFrame, group_cols: Sequence[str] = ("run_id",),
                 points: int = APPROX_POINTS) -> DataFrame:
    """At most ``points`` exact curve rows per group, evenly spaced in rows.

    A threshold is kept when the rows scoring at least it cross a multiple of
    ceil(n / points); the lowest score is always kept.  Fewer than
    ceil(n / points) rows, ties aside, lie between two kept thresholds.
    """
    n = F.col("P") + F.col("N")
    step = F.ceil(n / F.lit(points)).cast("bigint")
    cum = F.col("tp") + F.col("fp")
    cum0 = cum - F.col("pos_at") - F.col("neg_at")
    keep = (F.floor(cum / step) > F.floor(cum0 / step)) | (cum == n)
    return curve.filter(keep)


def approx_roc_area(scores: DataFrame, group_cols: Sequence[str] = ("run_id",),
                    score: str = "score", label: str = "label",
                    levels: int = APPROX_LEVELS,
                    accuracy: int = APPROX_QUANTILE_ACCURACY) -> DataFrame:
    """ROC area from at most 2 * levels + 1 exact points per group.

    Thresholds are approximate quantiles of the positives' and of the
    negatives' scores plus the lowest score; the exact counts at them come
    from one aggregate over the rows, with no sort of the scores.  Fewer than
    about 1/levels of either class lies between two thresholds, which bounds
    the area error by about 2/levels.  Groups under 1,000 rows use every
    distinct score and are exact.
    """
    g = list(group_cols)
    pos = _positive(label)
    qs = [k / levels for k in range(1, levels + 1)]
    rows = scores.filter(F.col(score).isNotNull()).select(*g, score, label)
    stats = rows.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(score).alias("_min"),
        F.percentile_approx(F.when(pos, F.col(score)), qs, accuracy).alias("_qp"),
        F.percentile_approx(F.when(~pos, F.col(score)), qs, accuracy).alias("_qn"))
    small_groups = stats.filter(F.col("_n") < APPROX_POINTS).select(*g)
    small_local = local_if_small(small_groups)
    exact_sets = (rows.join(F.broadcast(small_local) if small_local is not None
                            else small_groups, g, "left_semi")
                  .groupBy(*g).agg(F.collect_set(score).alias("_all")))
    empty = F.array().cast("array<double>")
    thresholds = (stats.join(exact_sets, g, "left")
                  .select(*g, F.sort_array(F.array_distinct(
                      F.when(F.col("_all").isNotNull(), F.col("_all")).otherwise(
                          F.concat(F.coalesce("_qp", empty), F.coalesce("_qn", empty),
                                   F.array(F.col("_min")))))).alias("_t")))
    position = count_at_most(F.col("_t"), F.col(score), 2 * levels + 1) - 1
    bucketed = attach_per_group(rows, thresholds, g).select(
        *g, label, F.get(F.col("_t"), position).alias("threshold"))
    counts = bucketed.groupBy(*g, "threshold").agg(
        F.count_if(pos).alias("pos_at"), F.count_if(~pos).alias("neg_at"))
    curve = curve_from_counts(counts, g, buckets=1)
    return roc_area(curve, g)
