"""Physical plans: no Python in the hot path, pruned scans, no run-wide window."""

from __future__ import annotations

import re

import pytest

from edgescore.plans import metric_jobs, pair_jobs, text_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("job", [pair_jobs.training_features, pair_jobs.label_pairs,
                                 metric_jobs.threshold_curve, metric_jobs.score_report,
                                 text_jobs.validate_papers, pair_jobs.validate_pairs])
def test_no_python_evaluation(spark, folder, job):
    plan = plan_of(job(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, folder):
    df = text_jobs.split_authors(spark, folder)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text) or re.findall(
        r"struct<([^>]*)>", text)
    assert any(s.replace(" ", "") == "node_id:string,authors:string" for s in schemas), schemas


def test_curve_windows_are_partitioned(spark, folder):
    plan = plan_of(metric_jobs.threshold_curve(spark, folder))
    specs = re.findall(r"Window \[.*\], \[([^\]]*)\], \[", plan)
    assert specs
    for partition_by in specs:
        assert "run_id" in partition_by
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [
    pair_jobs.training_features, pair_jobs.test_features, pair_jobs.label_pairs,
    pair_jobs.validate_pairs, pair_jobs.most_cited_papers, pair_jobs.feature_means_by_label,
    pair_jobs.pair_coverage_after_sampling, text_jobs.validate_papers, text_jobs.idf_weights,
    metric_jobs.threshold_curve, metric_jobs.score_report, metric_jobs.hard_prediction_report,
    metric_jobs.approx_threshold_curve, metric_jobs.accuracy_at_best_f1])
def test_no_all_pairs_joins_and_only_partial_rows_meet_in_one_task(spark, folder, job):
    """compare_model_runs is left out: it ranks its leaderboard, one row per
    model run, in one window on purpose."""
    plan = plan_of(job(spark, folder))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    # Only partial aggregates (one row per map task) may meet in one task.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "HashAggregate" in child and "partial_" in child, child
