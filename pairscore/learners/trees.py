"""Decision trees, random forests and boosted trees, trained on sparse vectors and returned as Spark ML models."""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from pairscore.functions import vectors
from pairscore.learners.growing import Growth
from pairscore.learners.spark_ml import SparkMlModel
from pairscore.learners.tree_models import SparseTreeEstimator


@dataclass(frozen=True)
class TreeLearner(ABC):
    """Base class with the hyperparameters shared by all tree learners."""

    max_depth: int = 5
    max_bins: int = 32
    seed: int = 1234

    @abstractmethod
    def estimator(self) -> Estimator:
        """Return a Spark ML estimator configured with these hyperparameters."""

    def fit(self, train: DataFrame) -> SparkMlModel:
        """Fit a model on the full training set."""
        return SparkMlModel(self.estimator().fit(train))

    def importances(self, train: DataFrame) -> pa.Table:
        """Fit a model and return the number of ``splits`` and the ``importance`` (normalized gain) per ``slot``."""
        num_features = vectors.width(train, "features")
        splits = np.zeros(num_features, np.int64)
        importance = np.zeros(num_features)
        if not train.isEmpty():
            model = self.fit(train).fitted
            np.add.at(
                splits,
                np.array(
                    re.findall(r"If \(feature (\d+)", model.toDebugString), np.int64
                ),
                1,
            )
            importance = model.featureImportances.toArray()
        return pa.table(
            {
                "slot": np.arange(num_features, dtype=np.int32),
                "splits": splits,
                "importance": importance,
            }
        )

    def _grown(self, **params: float) -> Estimator:
        return SparseTreeEstimator(
            Growth(self.max_depth, self.max_bins, self.seed, **params)
        )


@dataclass(frozen=True)
class DecisionTree(TreeLearner):
    """A decision tree using Gini impurity. An example's score is the fraction of positive labels in its leaf."""

    def estimator(self) -> Estimator:
        """Return an estimator that fits a ``DecisionTreeClassificationModel``."""
        return self._grown()


@dataclass(frozen=True)
class RandomForest(TreeLearner):
    """A random forest using Gini impurity. The score is the leaf probability of label 1, averaged over the trees.

    Each tree is trained on its own bootstrap sample and considers ``sqrt(num_features)`` random features per split.
    """

    trees: int = 20

    def estimator(self) -> Estimator:
        """Return an estimator that fits a ``RandomForestClassificationModel``."""
        return self._grown(trees=self.trees, bagged=True)


@dataclass(frozen=True)
class BoostedTrees(TreeLearner):
    """Gradient-boosted trees with logistic loss. Each tree is trained on its own random subsample."""

    max_depth: int = 2
    trees: int = 2
    step_size: float = 0.1
    subsample: float = 0.8

    def estimator(self) -> Estimator:
        """Return an estimator that fits a ``GBTClassificationModel``."""
        if not 0 < self.step_size <= 1:
            raise ValueError(f"The step size must lie in (0, 1], not {self.step_size}.")
        return self._grown(
            trees=self.trees, step_size=self.step_size, subsample=self.subsample
        )
