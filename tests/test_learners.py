"""Learner tests on small synthetic datasets, checked against brute-force results and Spark ML."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import classification
from pyspark.ml.linalg import Vectors

from pairscore.learners import (
    LEARNERS,
    BoostedTrees,
    DecisionTree,
    Logistic,
    NaiveBayes,
    Network,
    RandomForest,
    SparkMl,
    lbfgs,
    networks,
    spark_ml,
)
from pairscore.learners.lbfgs import minimize
from pairscore.sources.scratch import materialize

WIDTH = 30
FAST_LEARNERS = {
    **LEARNERS,
    "logistic": Logistic(max_iterations=20),
    "mlp": Network(max_iterations=15),
}
parametrize_learners = pytest.mark.parametrize(
    "learner", FAST_LEARNERS.values(), ids=FAST_LEARNERS
)


def make_data(num_rows, seed):
    """Generate a feature matrix and binary labels.

    Each row has five count features followed by one of 60 sparse text vectors. The label is a noisy function of two
    count features and one text feature.
    """
    text_vectors = np.random.default_rng(0).poisson(0.3, (60, WIDTH - 5)) * 1.5
    rng = np.random.default_rng(seed)
    matrix = np.hstack(
        [rng.poisson(1.5, (num_rows, 5)), text_vectors[rng.integers(60, size=num_rows)]]
    )
    matrix[:3] = 0
    margin = matrix[:, 0] - matrix[:, 3] + 1.5 * matrix[:, 9] - 0.5
    return matrix, (margin + rng.normal(0, 0.7, num_rows) > 0) * 1.0


def make_examples(spark, matrix, labels):
    """Return a materialized DataFrame in which every seventh feature vector is dense and the rest are sparse."""

    def to_vector(index, row):
        return (
            Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0])
            if index % 7
            else Vectors.dense(row)
        )

    rows = [
        (index, float(label), to_vector(index, row))
        for index, (row, label) in enumerate(zip(matrix, labels))
    ]
    return materialize(
        spark.createDataFrame(rows, ["number", "label", "features"]), "test-examples"
    )


def collect_scores(model, examples):
    return np.array(
        [
            score
            for _, score in sorted(
                model.transform(examples).select("number", "score").collect()
            )
        ]
    )


def count_examples_per_tree(spark, model, path):
    """Return the number of training examples for each tree in an ensemble, including duplicates."""
    model.fitted.save(str(path))
    roots = (
        spark.read.parquet(str(path / "data"))
        .filter("nodeData.id = 0")
        .select("nodeData.rawCount")
    )
    return np.array([count for (count,) in roots.collect()])


@pytest.fixture(autouse=True)
def several_tasks(monkeypatch):
    monkeypatch.setattr(networks, "MIN_TASK_ROWS", 100)
    monkeypatch.setattr(spark_ml, "_FEW_TASKS", 8)


@pytest.fixture(scope="module")
def data():
    return make_data(1_500, seed=1)


@pytest.fixture(scope="module")
def train(spark, data):
    return make_examples(spark, *data)


@pytest.fixture(scope="module")
def held_out(spark):
    matrix, labels = make_data(300, seed=2)
    return make_examples(
        spark, np.vstack([matrix, matrix[::-1]]), np.concatenate([labels, labels[::-1]])
    )


@parametrize_learners
@pytest.mark.parametrize("label", [0.0, 1.0])
def test_learner_handles_single_class_and_all_zero_vectors(spark, learner, label):
    examples = make_examples(spark, np.zeros((12, WIDTH)), [label] * 12)
    predictions = learner.fit(examples).transform(examples).collect()
    assert [row.prediction for row in predictions] == [label] * 12
    assert np.isfinite([row.score for row in predictions]).all()


@pytest.mark.parametrize(
    ("learner", "estimator"),
    [
        (NaiveBayes(), lambda: classification.NaiveBayes()),
        (
            Logistic(max_iterations=5),
            lambda: classification.LogisticRegression(maxIter=5),
        ),
        (
            BoostedTrees(trees=3, subsample=1.0),
            lambda: classification.GBTClassifier(maxIter=3, maxDepth=2),
        ),
    ],
    ids=["naive_bayes", "logistic", "boosted_tree"],
)
def test_scores_match_spark_ml(train, held_out, learner, estimator):
    expected = collect_scores(SparkMl(estimator()).fit(train), held_out)
    np.testing.assert_allclose(
        collect_scores(learner.fit(train), held_out), expected, rtol=1e-9
    )


def test_decision_tree_predictions_match_spark_ml(train, held_out):
    expected = collect_scores(
        SparkMl(classification.DecisionTreeClassifier(maxDepth=3)).fit(train), held_out
    )
    assert (
        (collect_scores(DecisionTree(max_depth=3).fit(train), held_out) > 0.5)
        == (expected > 0.5)
    ).all()


@pytest.mark.parametrize(
    "learner", [BoostedTrees(), RandomForest()], ids=["boosted_tree", "random_forest"]
)
def test_ensemble_fits_two_heavily_duplicated_examples(spark, learner):
    examples = make_examples(
        spark, np.repeat([[0.0], [1.0]], 2_000, axis=0), np.repeat([0, 1], 2_000)
    )
    assert (
        learner.fit(examples).transform(examples).filter("prediction != label").count()
        == 0
    )


def test_subsampling_rate_holds_with_heavily_duplicated_example(spark, data, tmp_path):
    indices = np.append(np.arange(1_500), np.full(750, 5))
    examples = make_examples(spark, data[0][indices], data[1][indices])
    for learner, num_trees, fraction in (
        (BoostedTrees(), 2, 0.8),
        (RandomForest(max_depth=1), 20, 1.0),
    ):
        sample_sizes = count_examples_per_tree(
            spark, learner.fit(examples), tmp_path / str(num_trees)
        )
        np.testing.assert_allclose(
            sample_sizes / len(indices), [fraction] * num_trees, atol=0.07
        )


def test_forest_depends_on_seed_but_not_partitioning(train, held_out):
    forest = RandomForest(trees=6, max_depth=3)
    scores = collect_scores(forest.fit(train), held_out)
    assert (
        collect_scores(forest.fit(train.repartition(3, "number")), held_out) == scores
    ).all()
    assert (
        collect_scores(RandomForest(trees=6, max_depth=3, seed=1).fit(train), held_out)
        != scores
    ).any()


def test_forest_ranks_informative_features_highest(train):
    importance = RandomForest().importances(train)["importance"].to_numpy()
    assert importance.sum() == pytest.approx(1)
    assert set(np.argsort(importance)[-3:]) == {0, 3, 9}


def test_lbfgs_minimizes_rosenbrock_function():
    optimizer = minimize(np.array([-1.2, 1.0]), max_iterations=100, tolerance=1e-9)
    x, y = next(optimizer)
    with pytest.raises(StopIteration) as exc_info:
        while True:
            gradient = np.array([2 * (x - 1) - 400 * x * (y - x**2), 200 * (y - x**2)])
            x, y = optimizer.send(((1 - x) ** 2 + 100 * (y - x**2) ** 2, gradient))
    solution, stalled = exc_info.value.value
    np.testing.assert_allclose(solution, [1, 1], atol=1e-6)
    assert not stalled


def test_failed_line_search_warns(train, monkeypatch):
    monkeypatch.setattr(lbfgs, "_MAX_TRIALS", 0)
    with pytest.warns(UserWarning, match=r"shape \(2,\) stalled"):
        Network().fit_shapes(train, [(2,)])


def test_network_gradients_match_finite_differences(monkeypatch, train, data):
    monkeypatch.setattr(networks, "ROWS_PER_SLICE", 25)
    layer_sizes = [(WIDTH, 3, 2), (WIDTH, 2, 4, 3, 2)]
    points = {
        network_id: Network()._random_start(layers)
        for network_id, layers in enumerate(layer_sizes)
    }

    def predict_proba(layers, parameters):
        activations = data[0]
        for weights, bias in networks._unpack_layers(layers, parameters):
            logits = activations @ weights + bias
            activations = 1 / (1 + np.exp(-logits))
        return np.exp(logits[:, 1]) / np.exp(logits).sum(axis=1)

    def log_loss(layers, parameters):
        return -np.log(abs(1 - data[1] - predict_proba(layers, parameters))).mean()

    blocks = networks._build_blocks_by_text(train)
    assert blocks.rdd.getNumPartitions() > 2
    results = networks._compute_losses_and_gradients(blocks, layer_sizes, points)
    for layers, point, (mean_loss, gradient) in zip(
        layer_sizes, points.values(), results.values()
    ):
        steps = 1e-6 * np.eye(len(point))
        numeric_gradient = [
            (log_loss(layers, point + step) - log_loss(layers, point - step)) / 2e-6
            for step in steps
        ]
        assert mean_loss == pytest.approx(log_loss(layers, point), rel=1e-5)
        np.testing.assert_allclose(gradient, numeric_gradient, atol=1e-6)
        np.testing.assert_allclose(
            collect_scores(networks.NetworkModel(layers, point), train),
            predict_proba(layers, point),
        )
