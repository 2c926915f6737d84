"""End-to-end job and non-deterministic model query tests: held-out quality and invariants."""

import math

import pytest

from pairscore import cli
from pairscore.learners import LEARNERS, Network
from pairscore.operators.reports import metrics_at_threshold, probabilistic_report
from pairscore.queries import models
from pairscore.queries.discovery_sql import PAIR_GRAPH_FEATURES_SQL
from pairscore.queries.features_sql import ASSEMBLE_FEATURES_SQL, TEST_EXAMPLES_SQL
from pairscore.queries.jobs_sql import CITATION_JOB_NAIVE_BAYES_SQL
from pairscore.sources.tables import PAIR_KEY
from tests.comparing import assert_rows, assert_same_table, sorted_rows, run_sql


@pytest.fixture(scope="module")
def sizes(medium_graph):
    """Return the expected example counts for the dataset, which are the same for every learner."""
    report = run_sql(CITATION_JOB_NAIVE_BAYES_SQL, medium_graph)
    return report.select(["train_examples", "examples", "positives"]).to_pylist()[0]


def assert_consistent(row):
    assert row.tp + row.fn == row.positives
    assert row.tp + row.fp + row.tn + row.fn == row.examples
    assert row.accuracy == pytest.approx((row.tp + row.tn) / row.examples)


@pytest.mark.parametrize(
    "query",
    [
        models.compare_classifiers,
        models.compare_feature_sets,
        models.logistic_margin_ranking,
    ],
)
def test_empty_input_returns_empty_report(result_on, empty_graph):
    assert result_on(empty_graph).num_rows == 0


@pytest.mark.parametrize(
    "query", [getattr(models, f"{learner}_scores") for learner in LEARNERS]
)
def test_each_edge_case_example_is_scored_once(result_on, awkward_graph, query):
    scored = result_on(awkward_graph)
    expected = run_sql(TEST_EXAMPLES_SQL, awkward_graph)
    assert_same_table(
        scored.select([*PAIR_KEY, "label"]), expected.select([*PAIR_KEY, "label"])
    )
    min_score, threshold, max_score = (
        (-1e300, 0, 1e300) if query is models.linear_svm_scores else (0, 0.5, 1)
    )
    for score, prediction in sorted_rows(scored.select(["score", "prediction"])):
        assert min_score <= score <= max_score and prediction == (score > threshold)


def test_forest_has_no_splits_on_empty_input(spark, empty_graph):
    importances = models.forest_feature_importance(spark, empty_graph)
    assert_rows(importances.groupBy("splits", "importance").count(), [(0, 0.0, 10_005)])


def test_cli_runs_query(spark, small_graph, tmp_path):
    cli.main(
        [
            "query",
            "deliveries.audit_pair_losses",
            small_graph,
            "--output",
            f"{tmp_path}/losses",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/losses").count() == 2
