"""A Spark ML estimator around ``growing``. It gives Spark ML's own tree models, which score and save as usual."""

import json
import time
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession

from pairscore.concurrency import run_concurrently
from pairscore.functions import vectors
from pairscore.learners.growing import Growth, train_trees
from pairscore.learners.histograms import Bins
from pairscore.sources.scratch import Scratch
from pairscore.tasks import matrix_to_list_array

_NODE_DATA_EXPR = """struct(id, prediction, impurity, impurityStats, rawCount, gain, leftChild, rightChild, struct(
    slot AS featureIndex, if(slot < 0, array(), array(threshold)) AS leftCategoriesOrThreshold, -1 AS numCategories
) AS split) AS nodeData"""


class SparseTreeEstimator(Estimator):
    """Fits a tree, a forest or boosted trees to ``label`` and ``features`` without expanding the vectors."""

    maxDepth = Param(
        Params._dummy(), "maxDepth", "The most splits between a root and a leaf."
    )

    def __init__(self, growth: Growth):
        super().__init__()
        self._growth = growth
        self._setDefault(maxDepth=growth.max_depth)

    def _fit(self, dataset: DataFrame) -> Model:
        growth = self._growth._replace(max_depth=self.getOrDefault(self.maxDepth))
        nodes = pa.concat_tables(
            _build_node_table(*grown, bool(growth.step_size))
            for grown in train_trees(dataset, growth)
        )
        return _to_spark_model(
            dataset.sparkSession, nodes, growth, vectors.width(dataset, "features")
        )


def _build_node_table(nodes: np.ndarray, bins: Bins, is_boosted: bool) -> pa.Table:
    """The nodes as Spark ML describes them. As there, no split stays whose leaves all predict alike."""
    sums = nodes["sums"]
    left = nodes["left"].copy()
    kept = np.ones(len(nodes), bool)
    mean, mean_square = (
        sums[:, power] / np.maximum(sums[:, 0], 1) for power in (1, -1)
    )
    prediction = mean if is_boosted else (mean > 0.5) * 1.0
    while True:
        inner = np.flatnonzero(left >= 0)
        one, other = left[inner], left[inner] + 1
        idle = (
            (left[one] < 0) & (left[other] < 0) & (prediction[one] == prediction[other])
        )
        if not idle.any():
            break
        kept[one[idle]], kept[other[idle]], left[inner[idle]] = False, False, -1

    order = np.flatnonzero(kept)[np.argsort(nodes["tree"][kept], kind="stable")]
    ids = np.zeros(len(nodes), np.int32)
    ids[order] = np.arange(len(order)) - np.searchsorted(
        nodes["tree"][order], nodes["tree"][order]
    )
    # The Gini impurity of 0/1 labels is twice their variance.
    scale = 1 if is_boosted else 2
    is_inner = left >= 0
    columns = {
        "treeID": nodes["tree"].copy(),
        "id": ids,
        "prediction": prediction,
        "impurity": scale * (mean_square - mean**2),
        "impurityStats": matrix_to_list_array(
            sums
            if is_boosted
            else np.column_stack([sums[:, 0] - sums[:, 1], sums[:, 1]])
        ),
        "rawCount": sums[:, 0].astype(np.int64),
        "gain": np.where(is_inner, scale * nodes["gain"], -1),
        "leftChild": np.where(is_inner, ids[left], -1),
        "rightChild": np.where(is_inner, ids[left + 1], -1),
        "slot": np.where(is_inner, bins.slot[nodes["cell"]], -1).astype(np.int32),
        "threshold": bins.upper[nodes["cell"]],
    }
    return pa.table(columns).take(order)


def _to_spark_model(
    spark: SparkSession, nodes: pa.Table, growth: Growth, width: int
) -> Model:
    """Write the nodes in the format of a saved model, and load that."""
    kind = tree_kind = DecisionTreeClassificationModel
    if growth.step_size:
        kind, tree_kind = GBTClassificationModel, DecisionTreeRegressionModel
    elif growth.bagged:
        kind = RandomForestClassificationModel
    settings = {
        "maxDepth": growth.max_depth,
        "maxBins": growth.max_bins,
        "seed": growth.seed,
    }

    def metadata(of: type) -> str:
        own = (
            {"numTrees": growth.trees} if of is RandomForestClassificationModel else {}
        )
        return json.dumps(
            {
                "class": f"{of.__module__.replace('pyspark', 'org.apache.spark')}.{of.__name__}",
                "timestamp": int(1000 * time.time()),
                "sparkVersion": spark.version,
                "uid": f"{of.__name__}_{uuid.uuid4().hex[:12]}",
                "paramMap": {
                    **settings,
                    **own,
                    "impurity": "variance" if growth.step_size else "gini",
                },
                "defaultParamMap": {},
                "numFeatures": width,
                "numClasses": 2,
                "numTrees": growth.trees,
            }
        )

    data = spark.createDataFrame(nodes).selectExpr("treeID", _NODE_DATA_EXPR)
    described = spark.createDataFrame(pa.table({"value": [metadata(kind)]}))
    parts = {"metadata": described, "data": data.select("nodeData.*")}
    if kind is not tree_kind:
        trees = {
            "treeID": np.arange(growth.trees, dtype=np.int32),
            "metadata": [metadata(tree_kind) for _ in range(growth.trees)],
            "weights": [growth.tree_weight(tree) for tree in range(growth.trees)],
        }
        parts |= {"data": data, "treesMetadata": spark.createDataFrame(pa.table(trees))}
    with Scratch(spark, "trees") as scratch:
        path = scratch.new_path()

        def write(name: str) -> None:
            parts[name].coalesce(1).write.save(
                f"{path}/{name}", "text" if name == "metadata" else "parquet"
            )

        run_concurrently(spark, [partial(write, name) for name in parts])
        return kind.load(path)
