"""Common interfaces and helpers for learners.

Examples have a 0/1 ``label`` and an ML vector ``features``. A learner is an immutable set of hyperparameters
whose ``fit`` returns a model, and a model's ``transform`` adds ``score`` and ``prediction``. Most
learners make several passes over the data, so materialize it first.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metadata for ``label``. Without it, Spark ML infers a single class when all labels are 0.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Model(Protocol):
    """A fitted classifier."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (the positive-class probability or a margin) and the 0/1 ``prediction``."""


class Learner(Protocol):
    """An estimator that fits a classifier."""

    def fit(self, train: DataFrame) -> Model:
        """Fit a model on all rows of a non-empty DataFrame."""


def with_prediction(df: DataFrame, score: Column, above: float = 0.5) -> DataFrame:
    """Add ``score`` and a ``prediction`` that is 1.0 where the score exceeds the threshold ``above``."""
    return df.withColumn("score", score).withColumn(
        "prediction", F.expr(f"double(score > {above}D)")
    )
