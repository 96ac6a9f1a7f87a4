"""Metrics on hand-worked scores, against MLlib, and the coarsened curves."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from edgescore.operators import metrics as M

G = ("run_id",)
SCORES = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.6, 1.0), (0.4, 0.0), (0.2, 0.0)]


def scored(spark, rows, run=1):
    return spark.createDataFrame([(run, s, lab) for s, lab in rows],
                                 "run_id long, score double, label double")


def test_threshold_curve_and_report(spark):
    df = scored(spark, SCORES)
    curve = {r.threshold: r for r in M.threshold_curve(df, G).collect()}
    assert (curve[0.8].tp, curve[0.8].fp) == (2, 1)
    assert curve[0.8].precision_1 == pytest.approx(2 / 3)
    assert curve[0.6].f1_1 == pytest.approx(6 / 7)
    assert curve[0.2].f1_1 == pytest.approx(2 / 3)
    rep = M.score_report(df, G).first()
    assert rep.auc_roc == pytest.approx(0.833333, abs=1e-6)
    assert rep.threshold == 0.6 and rep.f1_1 == pytest.approx(6 / 7)
    assert (rep.tp, rep.fp, rep.tn, rep.fn) == (3, 1, 2, 0)
    assert rep.accuracy == pytest.approx(5 / 6)
    assert (rep.precision_0, rep.recall_0, rep.f1_0) == pytest.approx((1.0, 2 / 3, 4 / 5))
    pr = M.pr_area(M.score_curve(df, G), G).first().auc_pr
    assert pr == pytest.approx(0.847222, abs=1e-6)


def test_best_f1_ties_go_to_the_higher_threshold(spark):
    df = scored(spark, [(0.9, 1.0), (0.7, 0.0), (0.5, 0.0), (0.3, 1.0)])
    best = M.best_f1(M.score_curve(df, G), G).first()
    assert best.threshold == 0.9 and best.f1_1 == pytest.approx(2 / 3)


def hard(spark, tp, fp, tn, fn, run=1):
    rows = [(1.0, 1.0)] * tp + [(1.0, 0.0)] * fp + [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fn
    return spark.createDataFrame([(run, p, lab) for p, lab in rows],
                                 "run_id long, prediction double, label double")


def test_hard_prediction_metrics(spark):
    m = M.per_class_metrics(hard(spark, 3, 1, 4, 2), G).first()
    assert (m.precision_1, m.recall_1, m.f1_1) == pytest.approx((3 / 4, 3 / 5, 2 / 3))
    assert (m.precision_0, m.recall_0, m.f1_0) == pytest.approx((2 / 3, 4 / 5, 8 / 11))
    rep = M.hard_prediction_report(hard(spark, 3, 1, 5, 2), G).first()
    assert rep.accuracy == pytest.approx(0.727273, abs=1e-6)
    assert rep.auc_roc == pytest.approx(0.716667, abs=1e-6)
    assert rep.auc_pr == pytest.approx(0.690909, abs=1e-6)
    auc = M.hard_prediction_auc(hard(spark, 3, 1, 5, 2), G).first().auc
    assert auc == pytest.approx(0.716667, abs=1e-6)


def test_one_class_runs(spark):
    pos = scored(spark, [(0.3, 1.0), (0.7, 1.0)], run=1)
    neg = scored(spark, [(0.3, 0.0), (0.7, 0.0)], run=2)
    areas = {r.run_id: r.auc for r in M.roc_area(M.score_curve(pos.union(neg), G), G).collect()}
    assert areas == {1: 1.0, 2: 0.0}
    auc = {r.run_id: r.auc for r in M.hard_prediction_auc(
        hard(spark, 2, 0, 0, 1, run=1).union(hard(spark, 0, 1, 2, 0, run=2)), G).collect()}
    assert auc == {1: 1.0, 2: 0.0}


def random_runs(spark, sizes, seed=11):
    rng = random.Random(seed)
    rows = []
    for run, n in enumerate(sizes, start=1):
        for _ in range(n):
            label = 1.0 if rng.random() < 0.4 else 0.0
            score = round(min(1.0, max(0.0, rng.gauss(0.6 if label else 0.4, 0.2))), 3)
            rows.append((run, score, label))
    return spark.createDataFrame(rows, "run_id long, score double, label double")


def test_areas_match_mllib(spark):
    df = random_runs(spark, [700, 300])
    ours = {r.run_id: (r.auc,) for r in M.roc_area(M.score_curve(df, G), G).collect()}
    ours_pr = {r.run_id: r.auc_pr for r in M.pr_area(M.score_curve(df, G), G).collect()}
    for run in (1, 2):
        part = df.filter(F.col("run_id") == run)
        roc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                            metricName="areaUnderROC", numBins=0).evaluate(part)
        pr = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                           metricName="areaUnderPR", numBins=0).evaluate(part)
        assert ours[run][0] == pytest.approx(roc, abs=1e-9)
        assert ours_pr[run] == pytest.approx(pr, abs=1e-9)


def test_curve_is_the_same_under_any_bucketing(spark):
    df = random_runs(spark, [2000])
    fine = {(r.threshold, r.tp, r.fp) for r in M.score_curve(df, G, buckets=64).collect()}
    coarse = {(r.threshold, r.tp, r.fp) for r in M.score_curve(df, G, buckets=2).collect()}
    assert fine == coarse


def test_approx_roc_area_error_bound(spark):
    df = random_runs(spark, [5000, 400], seed=5)
    exact = {r.run_id: r.auc for r in M.roc_area(M.score_curve(df, G), G).collect()}
    approx = {r.run_id: r.auc for r in M.approx_roc_area(df, G).collect()}
    assert abs(approx[1] - exact[1]) <= 0.005
    assert approx[2] == pytest.approx(exact[2], abs=1e-12)


def test_coarse_curve_points_are_exact_and_spaced(spark):
    df = random_runs(spark, [6000], seed=9)
    curve = M.score_curve(df, G)
    full = {r.threshold: r for r in M.curve_metrics(curve, G).collect()}
    coarse = sorted(M.curve_metrics(M.coarse_curve(curve, G), G).collect(),
                    key=lambda r: -r.threshold)
    assert len(coarse) <= 1000
    assert coarse[-1].threshold == min(full)
    for r in coarse:
        assert (r.tp, r.fp, r.f1_1) == (full[r.threshold].tp, full[r.threshold].fp,
                                        full[r.threshold].f1_1)
    step = -(-6000 // 1000)
    rows = sorted(df.collect(), key=lambda r: -r.score)
    for hi, lo in zip(coarse, coarse[1:]):
        between = sum(1 for r in rows if lo.threshold < r.score < hi.threshold)
        assert between <= step


def test_apply_threshold_law(spark):
    df = random_runs(spark, [500, 500]).withColumn("pair_id", F.monotonically_increasing_id())
    best = M.best_f1(M.score_curve(df, G), G)
    out = M.apply_threshold(df, best, G).collect()
    for run in (1, 2):
        rows = [r for r in out if r.run_id == run]
        low_pos = min(r.score for r in rows if r.predicted == 1.0)
        assert all((r.score >= low_pos) == (r.predicted == 1.0) for r in rows)


def test_report_at_fixed_threshold(spark):
    rep = M.report_at_threshold(scored(spark, SCORES), 0.6, G).first()
    assert (rep.tp, rep.fp, rep.tn, rep.fn) == (3, 1, 2, 0)
    assert rep.auc_roc == pytest.approx(0.833333, abs=1e-6)


def test_curve_with_a_score_holding_a_third_of_rows(spark):
    rng = random.Random(11)
    rows = []
    for run, n in ((1, 1500), (2, 7)):
        for i in range(n):
            s = 0.5 if i % 3 == 0 else round(rng.random(), 2)   # many ties
            rows.append((run, s, float(rng.random() < s)))
    df = spark.createDataFrame(rows, "run_id long, score double, label double")
    got = {(r.run_id, r.threshold, r.tp, r.fp)
           for r in M.score_curve(df, G, buckets=16).collect()}
    want = set()
    for run in (1, 2):
        part = [(s, lab) for r_, s, lab in rows if r_ == run]
        for t in {s for s, _ in part}:
            tp = sum(1 for s, lab in part if s >= t and lab == 1.0)
            fp = sum(1 for s, lab in part if s >= t and lab == 0.0)
            want.add((run, t, tp, fp))
    assert got == want
    roc = {r.run_id: r.auc for r in M.roc_area(M.score_curve(df, G), G).collect()}
    pr = {r.run_id: r.auc_pr for r in M.pr_area(M.score_curve(df, G), G).collect()}
    part = df.filter(F.col("run_id") == 1)
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    assert roc[1] == pytest.approx(ev.evaluate(part), abs=1e-9)
    assert pr[1] == pytest.approx(ev.setMetricName("areaUnderPR").evaluate(part), abs=1e-9)
