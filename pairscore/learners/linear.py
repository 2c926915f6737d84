"""Linear classifiers: logistic regression, linear SVM and naive Bayes."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions import vectors
from pairscore.learners.base import BINARY_LABEL_METADATA, with_prediction

# Probabilities below this threshold are reported as 0.
MIN_SCORE = 1e-300
# The solvers launch one job per iteration. With fewer rows per task, startup overhead exceeds compute time.
MIN_TASK_ROWS = 32_768


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A model with margin ``weights . features + bias``, the log odds of label 1 if ``gives_probability`` is set."""

    weights: np.ndarray
    bias: float
    gives_probability: bool = True

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add ``margin``, ``score`` and ``prediction`` columns. Margins still differ when scores saturate at 0 or 1."""
        weights = vectors.double_array(self.weights)
        terms = F.zip_with(
            vectors.slots("features"),
            vectors.values("features"),
            lambda i, value: weights[i] * value,
        )
        with_margin = examples.withColumn(
            "margin", vectors.array_sum(terms) + self.bias
        )
        if self.gives_probability:
            return with_probability(with_margin)
        return with_prediction(with_margin, F.col("margin"), above=0.0)

    def to_table(self) -> pa.Table:
        """Serialize the model to an Arrow table with one row per feature."""
        num_features = len(self.weights)
        return pa.table(
            {
                "weight": self.weights,
                "bias": np.full(num_features, self.bias),
                "gives_probability": np.full(num_features, self.gives_probability),
            }
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "LinearModel":
        """Deserialize a model from the output of ``to_table``."""
        return cls(
            table["weight"].to_numpy(),
            table["bias"][0].as_py(),
            table["gives_probability"][0].as_py(),
        )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with an intercept, fitted by Spark ML."""

    max_iterations: int = 100
    tolerance: float = 1e-6
    regularization: float = 0.0

    def fit(self, train: DataFrame) -> LinearModel:
        """Fit a model on the full training set."""
        solver = LogisticRegression(
            maxIter=self.max_iterations,
            tol=self.tolerance,
            regParam=self.regularization,
        )
        model = solver.fit(_prepare_solver_input(train))
        return LinearModel(model.coefficients.toArray(), model.intercept)


@dataclass(frozen=True)
class LinearSvm:
    """A linear support vector machine on standardized features, fitted by Spark ML. The score is the raw margin."""

    max_iterations: int = 10
    tolerance: float = 1e-4
    regularization: float = 0.1

    def fit(self, train: DataFrame) -> LinearModel:
        """Fit a model on the full training set."""
        solver = LinearSVC(
            maxIter=self.max_iterations,
            tol=self.tolerance,
            regParam=self.regularization,
        )
        model = solver.fit(
            _prepare_solver_input(train).withMetadata("label", BINARY_LABEL_METADATA)
        )
        return LinearModel(
            model.coefficients.toArray(), model.intercept, gives_probability=False
        )


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes, fitted in a single aggregation. Both labels get parameters even if one is absent."""

    smoothing: float = 1.0

    def fit(self, train: DataFrame) -> LinearModel:
        """Fit a model on the full training set."""
        return self.from_sums(*_sum_by_label(train))

    def from_sums(self, counts: np.ndarray, sums: np.ndarray) -> LinearModel:
        """Build a model from per-label example counts and feature sums."""
        log_prior, log_weight = self._log_parameters(counts, sums)
        return LinearModel(
            log_weight[1] - log_weight[0], float(log_prior[1] - log_prior[0])
        )

    def parameters(self, train: DataFrame) -> DataFrame:
        """Fit a model and return ``log_prior`` and ``log_weight`` for every ``label`` and ``slot``."""
        log_prior, log_weight = self._log_parameters(*_sum_by_label(train))
        label, slot = np.indices(log_weight.shape, dtype=np.int32).reshape(2, -1)
        columns = {
            "label": label * 1.0,
            "slot": slot,
            "log_prior": log_prior[label],
            "log_weight": log_weight.ravel(),
        }
        return train.sparkSession.createDataFrame(pa.table(columns))

    def _log_parameters(
        self, counts: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = counts + self.smoothing
        sums = sums + self.smoothing
        return np.log(counts / counts.sum()), np.log(
            sums / sums.sum(axis=1, keepdims=True)
        )


def with_probability(examples: DataFrame) -> DataFrame:
    """Add ``score`` and ``prediction`` columns derived from ``margin``, the log odds of label 1."""
    scored = examples.withColumn("score", 1 / (1 + F.exp(-F.col("margin"))))
    probability = F.col("score")
    return with_prediction(
        scored, F.when(probability < MIN_SCORE, 0.0).otherwise(probability)
    )


def _sum_by_label(train: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(2)
    sums = np.zeros((2, vectors.width(train, "features")))
    label_stats = train.groupBy(F.col("label") == 1).agg(
        F.count("*"), Summarizer.sum(F.col("features"))
    )
    for is_citation, count, feature_sums in label_stats.collect():
        counts[int(is_citation)], sums[int(is_citation)] = count, feature_sums.toArray()
    return counts, sums


def _prepare_solver_input(train: DataFrame) -> DataFrame:
    return train.select("label", "features").coalesce(
        max(1, math.ceil(train.count() / MIN_TASK_ROWS))
    )
