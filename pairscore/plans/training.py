"""Train models on materialized examples, score the test set and evaluate the predictions."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.concurrency import run_concurrently
from pairscore.learners import (
    DepthSearch,
    Learner,
    LinearSvm,
    ShapeSearch,
    ValidatedShapeSearch,
)
from pairscore.learners.base import with_prediction
from pairscore.learners.linear import LinearModel
from pairscore.learners.networks import network_scores
from pairscore.operators import reports
from pairscore.operators.reports import (
    SUMMARY_METRICS,
    hard_label_report,
    probabilistic_report,
)
from pairscore.operators.sampling import is_sampled
from pairscore.sources.scratch import Scratch, materialize, write_table
from pairscore.sources.tables import PAIR_KEY

PREDICTION_COLUMNS = (*PAIR_KEY, "label", "score", "prediction")

_DEPTH_COLUMNS = {
    "max_depth": pa.int32(),
    "cv_score": pa.float64(),
    "chosen": pa.bool_(),
}
_ARCHITECTURE_COLUMNS = {
    "hidden_layers": pa.string(),
    "search_order": pa.int32(),
    "chosen": pa.bool_(),
}
_HELD_OUT_COLUMNS = {"held_out_examples": pa.int64(), "held_out_accuracy": pa.float64()}
_ZERO_COUNTS = {"examples": 0, "positives": 0}


class EvaluationResult(NamedTuple):
    """The saved test predictions, with the ``model`` type and a ``margin`` for linear models, and their report."""

    predictions: DataFrame
    report: DataFrame


def predict(learner: Learner, train: DataFrame, test: DataFrame) -> DataFrame:
    """Return ids, label, ``score`` and ``prediction`` for each test example, or no rows if ``train`` is empty."""
    return _fit_and_predict(learner, train, test).select(*PREDICTION_COLUMNS)


def rank_by_margin(learner: Learner, train: DataFrame, test: DataFrame) -> DataFrame:
    """Rank a linear learner's predictions by ``margin``, adding ``place``. Empty unless ``train`` has both labels."""
    if train.select("label").distinct().count() == 2:
        scored = learner.fit(train).transform(test)
    else:
        scored = LinearModel(np.zeros(1), 0.0).transform(test.limit(0))
    predictions = materialize(
        scored.select(*PAIR_KEY, "label", "margin", "score", "prediction"),
        "margins",
        compression="zstd",
    )
    return reports.with_global_rank(predictions, "margin")


def evaluate(
    learner: Learner, train: DataFrame, test: DataFrame, predictions_path: str
) -> EvaluationResult:
    """Fit and evaluate one model. The report has one row, or none if the training or test set is empty.

    Margins are not probabilities, so a support vector machine is evaluated on its predicted labels.
    """
    predictions = _write_predictions(
        _fit_and_predict(learner, train, test), learner, predictions_path
    )
    build_report = (
        hard_label_report if isinstance(learner, LinearSvm) else probabilistic_report
    )
    return EvaluationResult(
        predictions, build_report(predictions, ["model"]).drop("model")
    )


def evaluate_depths(
    search: DepthSearch, train: DataFrame, test: DataFrame, predictions_path: str
) -> EvaluationResult:
    """Cross-validate tree depths. The report has one row per depth, with test metrics only for the ``chosen`` one."""
    cv_scores, best_depth, predictions = {}, None, _empty_predictions(test)
    if not train.isEmpty():
        cv_scores, best_depth, model = search.search(train)
        predictions = model.transform(test)
    predictions = _write_predictions(predictions, search.learner, predictions_path)

    metrics_table = probabilistic_report(predictions, ["model"]).drop("model").toArrow()
    metrics = (metrics_table.to_pylist() or [_ZERO_COUNTS])[0]
    counts = {name: metrics[name] for name in _ZERO_COUNTS}
    rows = [
        {
            "max_depth": depth,
            "cv_score": score,
            "chosen": depth == best_depth,
            **(metrics if depth == best_depth else counts),
        }
        for depth, score in cv_scores.items()
    ]
    return EvaluationResult(
        predictions,
        _build_search_report(
            test.sparkSession, rows, _DEPTH_COLUMNS, metrics_table.schema
        ),
    )


def evaluate_architectures(
    search: ShapeSearch, train: DataFrame, test: DataFrame, predictions_path: str
) -> EvaluationResult:
    """Fit every architecture and write the predictions of the most accurate one, taking the first on ties.

    The report has one row per architecture. The best is selected on the test set, so its metrics are optimistic.
    """
    rows, schema, predictions = _search_architectures(search, train, test, test)
    report = _build_search_report(
        test.sparkSession, rows, _ARCHITECTURE_COLUMNS, schema
    )
    return EvaluationResult(
        _write_predictions(predictions, search.learner, predictions_path), report
    )


def evaluate_architectures_with_holdout(
    search: ValidatedShapeSearch,
    train: DataFrame,
    test: DataFrame,
    predictions_path: str,
) -> EvaluationResult:
    """Select the architecture and threshold on held-out training pairs, then test only that network without refitting.

    The report has one row per architecture, or none if the training, holdout or test set is empty.
    """
    is_held_out = is_sampled(search.held_out, search.seed, *PAIR_KEY)
    validation_rows, schema, predictions = _search_architectures(
        search, train.filter(~is_held_out), train.filter(is_held_out), test
    )
    predictions = _write_predictions(predictions, search.learner, predictions_path)
    rows = []
    for test_metrics in probabilistic_report(predictions, ["model"]).collect():
        for candidate in validation_rows:
            row = {
                name: candidate[name] for name in (*_ARCHITECTURE_COLUMNS, "threshold")
            }
            row |= {
                f"held_out_{name}": candidate[name] for name in ("examples", "accuracy")
            }
            row |= {name: test_metrics[name] for name in _ZERO_COUNTS}
            if candidate["chosen"]:
                threshold_metrics = reports.metrics_at_threshold(
                    predictions, [], candidate["threshold"]
                ).first()
                row |= {"roc_area": test_metrics.roc_area, **threshold_metrics.asDict()}
            rows.append(row)
    return EvaluationResult(
        predictions,
        _build_search_report(
            test.sparkSession, rows, _ARCHITECTURE_COLUMNS | _HELD_OUT_COLUMNS, schema
        ),
    )


def compare_learners(
    learners: Mapping[str, Learner], train: DataFrame, test: DataFrame, output_dir: str
) -> DataFrame:
    """Fit the learners concurrently on the same examples and rank them by F1, then by name.

    Each learner's predictions are written to a table named after it in ``output_dir``.
    """

    def evaluate_learner(name: str) -> pa.Table:
        report = evaluate(learners[name], train, test, f"{output_dir}/{name}").report
        return report.select(F.lit(name).alias("learner"), *SUMMARY_METRICS).toArrow()

    spark = test.sparkSession
    learner_reports = run_concurrently(
        spark, [partial(evaluate_learner, name) for name in learners]
    )
    sort_keys = [("f1_pos", "descending"), ("learner", "ascending")]
    ranked = pa.concat_tables(learner_reports, promote_options="default").sort_by(
        sort_keys
    )
    return spark.createDataFrame(
        ranked.add_column(
            1, "place", pa.array(range(1, ranked.num_rows + 1), pa.int32())
        )
    )


def _search_architectures(
    search: ShapeSearch, train: DataFrame, validation: DataFrame, test: DataFrame
) -> tuple[list[dict], pa.Schema, DataFrame]:
    """Return each architecture's ``validation`` metrics, their schema, and the best model's test predictions."""
    models = [] if train.isEmpty() else search.fit_all(train)
    with Scratch(test.sparkSession, "shape-scores") as scratch:
        exploded_scores = F.posexplode(network_scores(models)).alias("shape", "score")
        scored = scratch.materialize(validation.select("label", exploded_scores))
        metrics_table = (
            probabilistic_report(scored, ["shape"])
            .toArrow()
            .sort_by("shape")
            .drop_columns("shape")
        )

    accuracies = metrics_table["accuracy"].to_pylist()
    best_index = accuracies.index(max(accuracies)) if accuracies else None
    rows = [
        {
            "hidden_layers": "-".join(map(str, hidden_layers)),
            "search_order": i + 1,
            "chosen": i == best_index,
            **metrics,
        }
        for i, (hidden_layers, metrics) in enumerate(
            zip(search.shapes(), metrics_table.to_pylist())
        )
    ]
    return (
        rows,
        metrics_table.schema,
        (
            _empty_predictions(test)
            if best_index is None
            else models[best_index].transform(test)
        ),
    )


def _fit_and_predict(learner: Learner, train: DataFrame, test: DataFrame) -> DataFrame:
    return (
        _empty_predictions(test)
        if train.isEmpty()
        else learner.fit(train).transform(test)
    )


def _write_predictions(
    predictions: DataFrame, learner: Learner, path: str
) -> DataFrame:
    columns = [*PREDICTION_COLUMNS, *{"margin"}.intersection(predictions.columns)]
    return write_table(
        predictions.select(F.lit(type(learner).__name__).alias("model"), *columns), path
    )


def _build_search_report(
    spark: SparkSession,
    rows: list[dict],
    search_columns: dict,
    metrics_schema: pa.Schema,
) -> DataFrame:
    schema = pa.schema(
        {**search_columns, **dict(zip(metrics_schema.names, metrics_schema.types))}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)


def _empty_predictions(test: DataFrame) -> DataFrame:
    return with_prediction(test.limit(0), F.lit(0.0)).select(*PREDICTION_COLUMNS)
