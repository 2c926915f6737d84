"""Memory usage tests for neural network training."""

import tracemalloc

import numpy as np

from pairscore.learners import networks
from pairscore.learners.lbfgs import minimize
from pairscore.tasks import add_product, sparse_matrix
from tests.test_learners import make_data, make_examples


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_suspended_optimizer_does_not_keep_history_in_memory():
    curvature = np.linspace(1, 1_000, 100_000)
    tracemalloc.start()
    try:
        optimizer = minimize(np.ones(len(curvature)), max_iterations=100, tolerance=0)
        point = next(optimizer)
        for _ in range(40):
            point = optimizer.send((point**2 @ curvature / 2, point * curvature))
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 8 * point.nbytes


def test_blocks_deduplicate_text_vectors(spark):
    matrix, labels = make_data(600, seed=1)
    blocks = networks._build_blocks_by_text(make_examples(spark, matrix, labels))
    assert blocks.selectExpr("sum(size(slots))").first()[0] == np.count_nonzero(
        np.unique(matrix[:, 5:], axis=0)
    )


def test_sparse_product_has_bounded_peak_memory():
    rows, columns = np.indices((500, 50)).reshape(2, -1)
    sparse = sparse_matrix(rows, columns, rows * 1.0)
    dense = np.arange(50 * 100.0).reshape(50, 100)
    product = np.zeros((500, 100))
    assert measure_peak_memory(lambda: add_product(product, sparse, dense)) < 2_000_000
    assert np.array_equal(product, np.outer(np.arange(500), dense.sum(axis=0)))


def test_gradient_computation_does_not_leak_shuffles(spark):
    blocks = networks._build_blocks_by_text(
        make_examples(spark, *make_data(60, seed=1))
    ).localCheckpoint()
    layers = (10_005, 4, 2)
    shuffle_ids = (
        spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses().keys()
    )
    ids_before = set(shuffle_ids.mkString(" ").split())
    networks._compute_losses_and_gradients(
        blocks, [layers], {0: networks.Network()._random_start(layers)}
    )
    assert set(shuffle_ids.mkString(" ").split()) <= ids_before
