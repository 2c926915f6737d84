"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairscore.llm import jaccard_join, queries, shingle_prefixes
from pairscore.llm.jaccard_join import drop_near_duplicates, link_documents
from tests.comparing import assert_rows
from tests.llm import corpora


def brute_force(texts, shingle_size, min_percent):
    def get_shingles(text):
        words = corpora.words(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        return {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        if left_set and 100 * min(len(left_set), len(right_set)) >= min_percent * max(
            len(left_set), len(right_set)
        ):
            overlap = len(left_set & right_set)
            if 100 * overlap >= min_percent * (
                len(left_set) + len(right_set) - overlap
            ):
                degrees[left_id], degrees[right_id] = (
                    degrees[left_id] + 1,
                    degrees[right_id] + 1,
                )
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def make_edge_case_texts():
    """Build texts with borderline near-duplicates, a chain, a large cluster, exact duplicates and a common passage."""
    rng = random.Random(5)
    passage = corpora.generate_words(rng, 60)
    cluster_base = corpora.generate_words(rng, 120)
    chain = [corpora.generate_words(rng, 100)]
    for _ in range(25):
        chain.append(corpora.apply_random_edits(rng, chain[-1], 2))
    originals = [corpora.generate_words(rng, rng.randrange(5, 200)) for _ in range(40)]
    texts = [
        corpora.apply_random_edits(rng, text, rng.randrange(5))
        for text in originals
        for _ in range(3)
    ] + chain
    texts += [
        corpora.apply_random_edits(rng, cluster_base, rng.randrange(4))
        for _ in range(90)
    ] + [originals[0]] * 100
    texts += [
        corpora.generate_words(rng, rng.randrange(30)) + passage for _ in range(80)
    ]
    texts += [
        corpora.generate_words(rng, rng.randrange(4, 14), vocabulary=1)
        for _ in range(40)
    ]
    # Add texts sharing 80 and 79 of a base text's 100 shingles, plus a long text and its near-duplicate.
    base_text = [f"w{i}" for i in range(104)]
    long_text = corpora.generate_words(rng, 30_000)
    texts += [
        base_text,
        base_text[:84],
        base_text[21:],
        long_text,
        corpora.apply_random_edits(rng, long_text, 300),
    ]
    texts = [
        *map(" ".join, texts),
        " ".join(cluster_base).upper(),
        *corpora.EDGE_CASE_TEXTS * 2,
    ]
    return dict(zip(rng.sample(range(-(2**62), 2**62, 2**45), len(texts)), texts))


GROUPS = st.lists(st.frozensets(st.integers(0, 7), min_size=1), min_size=1, max_size=8)


@given(GROUPS, st.none() | GROUPS, st.integers(1, 100))
@settings(deadline=None, max_examples=500)
def test_group_comparison_counts_all_links_and_preserves_connectivity(
    left_sets, right_sets, min_percent
):
    def make_group(ids):
        union, indices = np.unique(
            [shingle for i in ids for shingle in sorted(shingles[i])],
            return_inverse=True,
        )
        return jaccard_join._DocumentGroup(
            ids, ids % 3 + 1, np.array([len(shingles[i]) for i in ids]), union, indices
        )

    shingles = left_sets + (right_sets or [])
    labels, degrees = list(range(len(shingles))), [0] * len(shingles)
    for i, j in combinations(range(len(shingles)), 2):
        is_candidate = not right_sets or i < len(left_sets) <= j
        if is_candidate and 100 * len(shingles[i] & shingles[j]) >= min_percent * len(
            shingles[i] | shingles[j]
        ):
            degrees[i], degrees[j] = degrees[i] + j % 3 + 1, degrees[j] + i % 3 + 1
            merged_labels = labels[i], labels[j]
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]

    left_group = make_group(np.arange(len(left_sets)))
    result = jaccard_join._open(
        left_group,
        (
            make_group(np.arange(len(left_sets), len(shingles)))
            if right_sets
            else left_group
        ),
        min_percent,
    )
    assert result.T.tolist() == [
        [i, labels[i], degrees[i]] for i in range(len(shingles)) if degrees[i]
    ]


def test_sample_corpus_components_match_brute_force(spark, sample_folder, sample_texts):
    assert_rows(
        queries.near_duplicate_components(spark, sample_folder),
        brute_force(sample_texts, 4, 85),
    )


def test_finds_all_links_with_small_groups_and_capped_common_shingles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "GROUP_DOCUMENTS", 8)
    monkeypatch.setattr(shingle_prefixes, "MAX_COMMON_SHINGLES", 230)
    monkeypatch.setattr(shingle_prefixes, "SHINGLES_PER_BUCKET", 10_000)
    texts = make_edge_case_texts()
    documents_df = corpora.with_conflicting_columns(
        corpora.make_documents(spark, corpora.with_edge_case_ids(texts))
    )
    assert_rows(link_documents(documents_df), brute_force(texts, 5, 80))


@pytest.mark.parametrize("group_documents", [2, 8])
def test_components_are_unchanged_when_link_counting_is_disabled(
    spark, as_if_large, monkeypatch, group_documents
):
    monkeypatch.setattr(jaccard_join, "GROUP_DOCUMENTS", group_documents)
    monkeypatch.setattr(jaccard_join, "FEW_GROUPS", 1)
    texts = make_edge_case_texts()
    documents_df = corpora.with_conflicting_columns(
        corpora.make_documents(spark, corpora.with_edge_case_ids(texts))
    )
    assert_rows(
        link_documents(documents_df, count_links=False),
        [row[:3] for row in brute_force(texts, 5, 80)],
    )


def test_dense_cluster_needs_few_comparisons_per_group_and_preserves_outlier_links(
    spark, monkeypatch
):
    rng = random.Random(6)
    comparison_counts = []
    find_links = jaccard_join._links
    original = corpora.generate_words(rng, 200)
    cluster = [[*original, f"ending{i}"] for i in range(800)]
    # The first outlier matches only one document in the cluster; the second matches none.
    bridge = original + corpora.generate_words(rng, 40)
    outliers = [
        bridge + corpora.generate_words(rng, 40),
        original + corpora.generate_words(rng, 49),
    ]
    texts = dict(enumerate(map(" ".join, [*outliers, *cluster, bridge])))

    def count_comparisons(groups, group_pairs_df, min_percent):
        comparison_counts.append(group_pairs_df.filter("group_id != host_id").count())
        return find_links(groups, group_pairs_df, min_percent)

    monkeypatch.setattr(jaccard_join, "GROUP_DOCUMENTS", 8)
    monkeypatch.setattr(jaccard_join, "_links", count_comparisons)
    assert_rows(
        drop_near_duplicates(corpora.make_documents(spark, texts)).select("doc_id"),
        [(0,), (1,)],
    )
    assert sum(comparison_counts) <= 4 * len(cluster) / 8


def test_rejects_invalid_min_percent(spark):
    with pytest.raises(ValueError, match="min_percent"):
        link_documents(spark.range(0), min_percent=0)
