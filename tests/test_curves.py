import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors

from pairscore.operators import joins
from pairscore.operators.curves import (
    compute_coarse_curve,
    compute_exact_curve,
    summarize_curve,
    with_point_metrics,
)
from pairscore.operators.reports import (
    apply_best_threshold,
    hard_label_report,
    probabilistic_report,
    with_score,
)
from pairscore.queries import evaluation
from pairscore.sources.scratch import materialize
from tests.comparing import assert_rows

RUN_KEY = ["run"]


def scores(spark, rows):
    return spark.createDataFrame(
        [(float(score), float(label)) for score, label in rows],
        "score double, label double",
    )


def collect_by_run(df):
    return {row[0]: row for row in df.collect()}


@pytest.fixture(scope="module")
def hard_runs(spark):
    """Build runs that fixed bins handle poorly: saturated scores, a narrow range, many ties, and few positives."""
    rng = np.random.default_rng(5)
    signal = rng.normal(size=30_000)
    label = (signal + rng.normal(size=len(signal)) > 0) * 1.0
    probability = 1 / (1 + np.exp(-signal))
    runs = {
        "crowded": (1 / (1 + np.exp(-150 * signal)), label),
        "narrow": (0.5 + 1e-11 * signal, label),
        "tied": (np.where(abs(signal) < 0.8, 0.5, probability), label),
        "rare": (probability, (abs(signal - 3.2) < 0.15) * 1.0),
        "no_positives": (probability, 0 * label),
    }
    tables = [
        pa.table([[run] * len(signal), *columns], ["run", "score", "label"])
        for run, columns in runs.items()
    ]
    return materialize(spark.createDataFrame(pa.concat_tables(tables)), "test-scores")


def test_tied_scores_form_one_point(spark):
    scored = scores(
        spark,
        [
            (0.9, 1),
            (0.8, 1),
            (0.8, 0),
            (0.6, 1),
            (0.4, 0),
            (0.3, 1),
            (0.2, 0),
            (0.1, 0),
        ],
    )
    assert compute_exact_curve(scored, []).count() == 7
    assert_rows(
        summarize_curve(compute_exact_curve(scored, []), []),
        [(4, 4, 0.78125, 0.79375, 0.3, 4, 2)],
    )
    assert_rows(
        probabilistic_report(scored, []).select("tn", "fn", "f1_pos", "accuracy"),
        [(2, 0, 0.8, 0.75)],
    )


def test_f1_tie_selects_highest_threshold(spark):
    predictions = apply_best_threshold(
        scores(spark, [(0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1)]), []
    )
    assert_rows(
        predictions.select("score", "decision"),
        [(0.9, 1.0), (0.7, 0.0), (0.5, 0.0), (0.3, 0.0)],
    )


def test_hard_label_report_matches_hand_computed_metrics(spark):
    predictions = scores(
        spark, [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    ).toDF("prediction", "label")
    metrics = ["precision_pos", "precision_neg", "recall_neg", "roc_area", "pr_area"]
    assert_rows(
        hard_label_report(predictions, []).select(*metrics),
        [(0.75, 2 / 3, 0.8, 0.7, 0.7)],
    )
    assert hard_label_report(predictions.limit(0), []).isEmpty()


def test_extracts_score_from_ml_vector(spark):
    predictions = spark.createDataFrame(
        [(Vectors.dense(0.25, 0.75),), (None,)], ["probability"]
    )
    assert_rows(with_score(predictions).select("score"), [(0.75,), (None,)])


@pytest.mark.parametrize("run", ["crowded", "narrow", "tied", "rare"])
def test_auc_matches_unbinned_spark_evaluator(hard_runs, run):
    summary = collect_by_run(
        summarize_curve(compute_exact_curve(hard_runs, RUN_KEY), RUN_KEY)
    )[run]
    for area, metric in (
        (summary.roc_area, "areaUnderROC"),
        (summary.pr_area, "areaUnderPR"),
    ):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", metricName=metric, numBins=0
        )
        assert area == pytest.approx(
            evaluator.evaluate(hard_runs.filter(f"run = '{run}'")), abs=1e-12
        )


@pytest.mark.parametrize(
    "broadcast_rows", [joins.MAX_BROADCAST_ROWS, 1], ids=["few runs", "too many runs"]
)
def test_coarse_curve_is_small_subset_of_exact_curve(
    hard_runs, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    coarse = compute_coarse_curve(hard_runs, RUN_KEY)
    exact = compute_exact_curve(hard_runs, RUN_KEY)
    join_keys = ["run", "threshold", "tp", "fp", "positives", "negatives"]
    assert coarse.join(exact, join_keys, "left_anti").isEmpty()
    assert max(row["count"] for row in coarse.groupBy("run").count().collect()) < 1_000

    estimated, expected = (
        collect_by_run(with_point_metrics(summarize_curve(curve, RUN_KEY)))
        for curve in (coarse, exact)
    )
    assert estimated.keys() == expected.keys()
    for run in expected:
        assert estimated[run].roc_area == pytest.approx(
            expected[run].roc_area, abs=0.002
        )
        assert estimated[run].f1_pos == pytest.approx(expected[run].f1_pos, abs=0.005)


@pytest.mark.parametrize("graph", ["medium_graph", "awkward_graph", "empty_graph"])
def test_approximate_queries_stay_within_error_bounds(spark, request, graph):
    folder = request.getfixturevalue(graph)
    expected = collect_by_run(evaluation.probabilistic_report(spark, folder))
    areas = collect_by_run(evaluation.approx_roc_area(spark, folder))
    thresholds = collect_by_run(evaluation.approx_best_threshold(spark, folder))
    assert areas.keys() == thresholds.keys() == expected.keys()
    for run, report in expected.items():
        assert (areas[run].examples, areas[run].positives) == (
            report.examples,
            report.positives,
        )
        assert areas[run].roc_area == pytest.approx(report.roc_area, abs=0.002)
        assert 0 <= report.f1_pos - thresholds[run].f1_pos <= 0.005
