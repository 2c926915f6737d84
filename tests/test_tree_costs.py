"""Tests that tree split statistics are shuffled compactly and losslessly."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from pairscore.learners.growing import Growth, train_trees
from pairscore.tasks import pack_sorted, unpack_sorted
from tests.costs import bytes_moved


@pytest.mark.parametrize("keys", [[], [5], [-(2**63), -1, 0, 2**63 - 1]])
def test_pack_unpack_round_trip_is_lossless(keys):
    sums = np.random.default_rng(1).normal(size=(len(keys), 3)).T
    unpacked_keys, unpacked_sums = unpack_sorted(
        pack_sorted(np.array(keys, np.int64), sums), float
    )
    assert unpacked_keys.tolist() == keys and np.array_equal(unpacked_sums, sums)


def test_tree_level_shuffles_under_four_bytes_per_bin(spark):
    rng = np.random.default_rng(2)
    num_features = 2_000
    num_values = 10
    rows = [
        (float(n % 2), Vectors.dense(rng.integers(1, num_values + 1, num_features)))
        for n in range(60)
    ]
    train_df = spark.createDataFrame(rows, ["label", "features"])
    with bytes_moved(spark) as root_metrics:
        train_trees(train_df, Growth(0, 32, 1))
    with bytes_moved(spark) as stump_metrics:
        [(nodes, _)] = train_trees(train_df, Growth(1, 32, 1))
    assert (
        len(nodes) == 3
        and stump_metrics["shuffled"] - root_metrics["shuffled"]
        < 4 * num_features * num_values
    )
