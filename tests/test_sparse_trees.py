"""Tests for tree learners on sparse vectors that are too high-dimensional to densify."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors

from pairscore.learners import (
    BoostedTrees,
    DecisionTree,
    RandomForest,
    SparkMl,
    growing,
)
from tests.test_learners import make_data, make_examples, collect_scores


@pytest.mark.parametrize(
    "learner", [BoostedTrees(), DecisionTree(), RandomForest(max_depth=1)]
)
def test_cache_size_scales_with_nonzeros_not_vector_size(spark, monkeypatch, learner):
    cache_sizes, grow_stage = [], growing._grow_stage

    def spy_grow_stage(binned, *args):
        cache_sizes.append(binned.toArrow().nbytes)
        return grow_stage(binned, *args)

    monkeypatch.setattr(growing, "_grow_stage", spy_grow_stage)
    rows = [
        (n % 2 * 1.0, Vectors.sparse(10_005, {n % 2: 1.0, 5 + n: 2.5}))
        for n in range(200)
    ]
    assert (
        learner.fit(
            spark.createDataFrame(rows, ["label", "features"])
        ).fitted.numFeatures
        == 10_005
    )
    assert max(cache_sizes) < 40 * len(rows)


def test_decision_tree_matches_spark_ml_on_mixed_sign_features(spark, monkeypatch):
    monkeypatch.setattr(growing, "MIN_TASK_ROWS", 400)
    matrix, labels = make_data(1_500, seed=3)
    matrix[:, :5] -= 2
    examples = make_examples(spark, matrix, labels)
    reference = SparkMl(DecisionTreeClassifier(maxDepth=4)).fit(examples)
    model = DecisionTree(4).fit(examples)
    np.testing.assert_allclose(
        collect_scores(model, examples), collect_scores(reference, examples)
    )
    np.testing.assert_allclose(
        *(tree.fitted.featureImportances.toArray() for tree in (model, reference))
    )


def test_single_task_subtree_training_matches_level_wise_training(spark, monkeypatch):
    monkeypatch.setattr(growing, "MIN_TASK_ROWS", 400)
    matrix, labels = make_data(1_500, seed=4)
    matrix[:, 0] += np.random.default_rng(0).normal(0, 0.2, len(matrix))
    examples = make_examples(spark, matrix, labels)
    scores = []
    for subtree_rows in (0, 150):
        monkeypatch.setattr(growing, "SUBTREE_ROWS", subtree_rows)
        scores.append(collect_scores(DecisionTree(max_depth=8).fit(examples), examples))
    assert (scores[0] == scores[1]).all()
