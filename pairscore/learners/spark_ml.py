"""Adapters for using Spark ML classifiers as learners."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.learners.base import BINARY_LABEL_METADATA, with_prediction
from pairscore.operators.reports import with_score
from pairscore.operators.sampling import shuffle_deterministically

# Spark ML's trees densify each example to 40 kB, which limits the partition size.
EXAMPLES_PER_TASK = 8_192
# Every task shuffles a histogram of all features for each tree node, so limit the task count for small datasets.
_FEW_TASKS = 4


@dataclass(frozen=True)
class SparkMlModel:
    """Wraps a fitted Spark ML model that outputs a ``probability`` column."""

    fitted: Transformer

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` columns."""
        scored = with_score(self.fitted.transform(examples)).select(
            *examples.columns, "score"
        )
        return with_prediction(scored, F.col("score"))


@dataclass(frozen=True)
class SparkMl:
    """Wraps a Spark ML probabilistic classifier, pipeline or cross-validator that reads ``label`` and ``features``."""

    estimator: Estimator
    examples_per_task: int = EXAMPLES_PER_TASK

    def fit(self, train: DataFrame) -> SparkMlModel:
        """Fit a model on the full training set."""
        with solver_input(train, self.examples_per_task) as examples:
            return SparkMlModel(self.estimator.fit(examples))


@contextmanager
def solver_input(
    train: DataFrame, examples_per_task: int = EXAMPLES_PER_TASK
) -> Iterator[DataFrame]:
    """Yield the ``label`` and ``features`` columns, cached for the duration of the ``with`` block.

    Spark ML's sampling depends on the row order within each partition. That order is made deterministic here, so
    the same examples and seed produce the same model regardless of storage layout.
    """
    size_in_tasks = train.count() / examples_per_task
    num_partitions = math.ceil(
        max(size_in_tasks, min(_FEW_TASKS * size_in_tasks, _FEW_TASKS), 1)
    )
    examples = shuffle_deterministically(
        train.select("label", "features"), num_partitions
    ).persist()
    try:
        yield examples.withMetadata("label", BINARY_LABEL_METADATA)
    finally:
        examples.unpersist()
