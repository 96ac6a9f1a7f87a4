"""Trees for sparse vectors against Spark ML's own trees."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors

from edgescore.operators import models as MD
from edgescore.operators.trees import TreeModel, _best_splits
from edgescore.operators.tuning import _areas_of_predictions, roc_evaluator

WIDTH = 300


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)

    def row(i):
        slots = {rng.randrange(3, WIDTH): rng.choice([0.7, 1.4, 2.1]) for _ in range(12)}
        slots |= {0: rng.random(), 1: float(rng.randrange(60)), 2: float(rng.randrange(-2, 3))}
        chance = 0.1 + 0.5 * (slots[1] > 20) + 0.3 * (7 in slots or slots[2] < 0)
        return f"s{i}", f"d{i}", float(rng.random() < chance), Vectors.sparse(WIDTH, {k: v for k, v in slots.items() if v})

    return spark.createDataFrame([row(i) for i in range(3000)], ["src_id", "dst_id", "label", "features"]).persist()


def scores(model, rows):
    return {r.src_id: r.score for r in MD.score_pairs(model, rows).collect()}


@pytest.mark.parametrize("depth", [1, 4, 6])
def test_tree_equals_that_of_spark_ml(rows, depth):
    expected = scores(DecisionTreeClassifier(maxDepth=depth, maxBins=32).fit(rows), rows)
    assert scores(MD.decision_tree(depth).fit(rows), rows) == pytest.approx(expected)


@pytest.mark.parametrize("made", [MD.random_forest(5), MD.gradient_boosted_trees()])
def test_ensembles_tell_the_classes_apart_as_well(rows, made):
    area = BinaryClassificationEvaluator(rawPredictionCol="probability")
    expected = area.evaluate(GBTClassifier(maxIter=2, maxDepth=2, subsamplingRate=0.8, seed=1).fit(rows).transform(rows))
    assert area.evaluate(made.fit(rows).transform(rows)) > expected - 0.02


def test_saved_trees_give_the_same_scores(spark, rows, scratch):
    model = MD.random_forest(3, trees=3).fit(rows)
    model.save(f"{scratch}/model")
    assert scores(TreeModel.load(spark, f"{scratch}/model"), rows) == scores(model, rows)


def test_splits_of_many_nodes_are_found_together():
    # Two slots with three and two value ranges; zeros are in the middle range and the first one.
    first, zeros, size = np.array([0, 3, 5]), np.array([1, 0], np.int8), 6
    rng, counts, expected = random.Random(3), [], {}
    for node in range(200):
        rows = [(rng.randrange(3), rng.randrange(2), rng.randrange(2)) for _ in range(rng.randrange(1, 12))]
        for a, b, label in rows:
            counts += [(node * size + cell, 1.0, float(label)) for cell in [size - 1] + [a] * (a != 1) + [3 + b] * (b != 0)]
        gains = {}
        for slot, at in ((0, 0), (0, 1), (1, 0)):
            sides = [[r[2] for r in rows if (r[slot] <= at) == left] for left in (True, False)]
            if all(sides):
                gains[slot, at] = sum(sum(s)**2 / len(s) for s in sides) - sum(r[2] for r in rows)**2 / len(rows)
        best = max(gains, key=lambda k: round(gains[k], 9), default=None)
        expected[node] = best if best and gains[best] > 1e-9 else (-1, 0)
    rng.shuffle(counts)
    found = _best_splits(*map(np.array, zip(*counts)), first, zeros).to_pylist()
    assert {r["node"]: (r["slot"], r["bin"]) for r in found} == expected


def test_areas_counted_in_one_job_equal_those_of_spark_ml(spark):
    tables = [[(0.0, 1.0), (0.0, 0.0), (0.0, 0.0), (1.0, 1.0), (1.0, 0.0)], [(0.0, 1.0), (0.0, 0.0)], [(1.0, 1.0)], [(1.0, 0.0), (0.0, 1.0)]]
    tables = [spark.createDataFrame(rows, "label double, prediction double") for rows in tables]
    assert _areas_of_predictions(tables, "label") == pytest.approx([roc_evaluator().evaluate(t) for t in tables])
