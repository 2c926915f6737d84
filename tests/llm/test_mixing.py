"""Test data mixing: targets against iterative redistribution, the knapsack against brute force, and full plans."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairscore.llm import mixing, queries
from pairscore.llm.mixing import (
    apply_mix,
    bounded_knapsack,
    compute_capped_targets,
    fit_budget,
    plan_mix,
)
from tests.comparing import sorted_rows
from tests.llm import corpora


def expected_source_budgets(sizes, weights, budget_ratio=1.5, cap=2):
    capped = set()
    while True:
        remaining = budget_ratio * sum(sizes) - sum(cap * sizes[i] for i in capped)
        weight_sum = sum(weight for i, weight in enumerate(weights) if i not in capped)
        targets = [
            cap * size if i in capped else remaining * weights[i] / weight_sum
            for i, size in enumerate(sizes)
        ]
        over_cap = {i for i, target in enumerate(targets) if target > cap * sizes[i]}
        if not over_cap:
            return targets
        capped |= over_cap


def min_budget_error(sizes, budget):
    """Return the minimum absolute difference between the budget and any subset sum of ``sizes``."""
    subset_sums = 1
    for size in sizes:
        subset_sums |= subset_sums << size
    return min(
        abs(total - budget)
        for total, bit in enumerate(reversed(bin(subset_sums)))
        if bit == "1"
    )


def assert_standard_mix(rows, texts):
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(corpora.words(text)) for doc_id, text in texts.items()
    }
    assert len(rows) == len(texts) and all(
        row.taken == row.copies * row.size and row.copies <= 2 for row in rows
    )
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    groups = [[row for row in rows if row.source == source] for source in sources]
    sizes = [sum(row.size for row in group) for group in groups]
    for group, size, target in zip(
        groups,
        sizes,
        expected_source_budgets(sizes, [(3, 1, 2)[i % 3] for i in range(len(sources))]),
    ):
        lengths = [row.size for row in group]
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in group
        )
        assert abs(sum(row.taken for row in group) - round(target)) == min_budget_error(
            lengths, round(target) % size
        )
        assert max(row.copies for row in group) - min(row.copies for row in group) <= 1


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), min_size=1, max_size=8)
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    assert list(
        map(float, compute_capped_targets(sizes, weights, 1.5, 2))
    ) == pytest.approx(expected_source_budgets(sizes, weights))


@given(
    st.dictionaries(st.integers(1, 60), st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 400),
)
@settings(deadline=None)
def test_bounded_knapsack_matches_brute_force_optimum(counts_by_size, target):
    sizes = np.array(list(counts_by_size))
    counts = np.array(list(counts_by_size.values()))
    selected = bounded_knapsack(sizes, counts, target)
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(selected @ sizes - target) == min(
        abs(choice @ sizes - target) for choice in product(*map(range, counts + 1))
    )


def test_large_budget_is_met_exactly_with_equal_sampling_rate_per_length():
    sizes = np.arange(50, 5000)
    counts = 10**12 // sizes**2
    budget = int(sizes @ counts) * 3 // 10 + 1
    selected = fit_budget(sizes, counts, budget)
    assert selected @ sizes == budget
    np.testing.assert_allclose(selected / counts, 0.3, atol=0.001)


def test_every_sample_source_meets_its_target(spark, sample_folder, sample_texts):
    assert_standard_mix(
        queries.source_mix(spark, sample_folder).collect(), sample_texts
    )


def test_plan_is_independent_of_partitioning_with_edge_cases_and_skewed_lengths(
    spark, as_if_large
):
    rng = random.Random(3)
    texts = [
        " ".join(["word"] * rng.choice([30, rng.randrange(90), rng.randrange(90)]))
        for _ in range(600)
    ]
    texts = dict(enumerate(texts + corpora.EDGE_CASE_TEXTS))
    documents_df = corpora.with_conflicting_columns(
        corpora.make_documents(spark, corpora.with_edge_case_ids(texts))
    )
    plan_df = queries.plan_standard_mix(documents_df)
    assert_standard_mix(plan_df.collect(), texts)

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "1")
    assert sorted_rows(
        queries.plan_standard_mix(
            corpora.make_documents(other_session, texts, partitions=1)
        )
    ) == sorted_rows(plan_df)

    mixed_df = apply_mix(documents_df, plan_df)
    assert mixed_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in plan_df.collect()}
    )


def test_seed_controls_sampling_and_unlisted_sources_are_excluded(spark):
    documents_df = corpora.make_documents(spark, dict.fromkeys(range(120), "two words"))
    plans = [
        plan_mix(documents_df, {"big": 1}, 0.125, seed=seed)
        .filter("copies > 0")
        .collect()
        for seed in (1, 2)
    ]
    assert all([row.source for row in plan] == ["big"] * 15 for plan in plans)
    assert {row.doc_id for row in plans[0]} != {row.doc_id for row in plans[1]}


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        plan_mix(corpora.make_documents(spark, dict.fromkeys(range(6), "word")), {})
