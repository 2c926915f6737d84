"""Check physical plans for the optimizations that keep queries efficient on large tables."""

import re

import pytest

from pairscore.queries import deliveries, discovery, evaluation, features, text

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def plan_of(spark, small_graph, capsys):
    def get_final_plan(query):
        result = query(spark, small_graph)
        result.collect()
        capsys.readouterr()
        result.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "query",
    [
        deliveries.validate_delivery,
        features.test_examples,
        features.pair_text_cosine,
        evaluation.probabilistic_report,
        evaluation.approx_roc_area,
        discovery.pair_graph_features,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan_of, query):
    assert not re.findall(
        "EvalPython|MapIn|CartesianProduct|NestedLoopJoin|SinglePartition",
        plan_of(query),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<id:string,year:string,journal:string>" in plan_of(
        features.year_gap_and_journal
    )
    report_plan = plan_of(evaluation.hard_label_report)
    assert (
        "ReadSchema: struct<run_name:string,label:double,prediction:double>"
        in report_plan
    )
    assert "PushedFilters: [In(label" in report_plan


def test_papers_are_scanned_and_tokenized_once_for_both_endpoints(plan_of):
    plan = plan_of(features.training_examples)
    assert plan.count("FileScan parquet [id#") == 1
    assert plan.count("lower(") == len(["title", "abstract"])


def test_top_k_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial", plan_of(evaluation.top_citations_per_paper)
    )


def test_sampling_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of(text.sample_papers)
