"""Test substring deduplication against a brute-force lookup of all word windows."""

import hashlib
import random

import numpy as np
import pytest

from pairscore.llm import queries, substring_dedup
from pairscore.llm.substring_dedup import (
    find_duplicate_factors,
    factorize_greedily,
    remove_repeated_passages,
)
from tests.comparing import assert_rows
from tests.llm import corpora


def expected_kept_words(texts, window):
    seen, kept_words = set(), {}
    for doc_id in sorted(texts):
        words = corpora.words(texts[doc_id])
        ngrams = [
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        kept_words[doc_id] = [word for i, word in enumerate(words) if i not in removed]
        seen.update(ngrams)
    return kept_words


def make_edge_case_texts(window):
    """Generate passages near the window length, a widely shared passage, spliced sources, and periodic text."""
    rng = random.Random(window)
    common = corpora.generate_words(rng, 2 * window)
    source = corpora.generate_words(rng, 20 * window)
    texts = [
        corpora.generate_words(rng, 9, 3)
        + common[rng.randrange(3) :]
        + corpora.generate_words(rng, 9, 3)
        for _ in range(60)
    ]
    for _ in range(40):
        start = rng.randrange(18 * window)
        length = window + rng.choice([-1, 0, 1, window])
        texts.append(
            corpora.generate_words(rng, rng.randrange(4))
            + source[start : start + length]
        )
    texts += [corpora.apply_random_edits(rng, source, 12) for _ in range(3)] + [
        corpora.generate_words(rng, 3 * window) * 2
    ]
    texts += [[rng.choice("aaaaaaab") for _ in range(6 * window)] for _ in range(20)]
    texts += [["again"] * 9_000, ["again"] * 5_000, [word.upper() for word in common]]
    texts = [
        rng.choice([" ", "\n", "\t "]).join(text) for text in texts
    ] + corpora.EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-(2**62), 2**62, 2**45), len(texts)), texts))


def test_sample_corpus_deduplication_matches_brute_force(
    spark, sample_folder, sample_texts
):
    def make_expected_row(doc_id, kept_words):
        n_words = len(corpora.words(sample_texts[doc_id]))
        return (
            doc_id,
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )

    expected = [
        make_expected_row(*document)
        for document in expected_kept_words(sample_texts, 50).items()
    ]
    assert_rows(queries.deduplicated_texts(spark, sample_folder), expected)


@pytest.mark.parametrize("window", [2, 50])
def test_splitting_skewed_anchors_into_blocks_finds_all_duplicates(
    spark, as_if_large, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "PASSAGES_PER_BLOCK", 7)
    texts = make_edge_case_texts(window)
    documents = corpora.with_conflicting_columns(
        corpora.make_documents(spark, corpora.with_edge_case_ids(texts))
    )
    rows = remove_repeated_passages(documents, window).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id: corpora.words(row.text) for row in rows} == expected_kept_words(
        texts, window
    )
    assert all(
        row.n_words - row.n_removed == len(corpora.words(row.text)) for row in rows
    )


def test_every_factor_references_matching_span_in_earlier_document(spark):
    texts = make_edge_case_texts(10)
    words = {doc_id: corpora.words(text) for doc_id, text in texts.items()}
    factors = find_duplicate_factors(corpora.make_documents(spark, texts), 10).collect()
    assert factors
    for doc_id, start, length, source_id, source_start in factors:
        assert (
            source_id < doc_id and length >= 10 and start + length <= len(words[doc_id])
        )
        assert (
            words[doc_id][start : start + length]
            == words[source_id][source_start : source_start + length]
        )


def test_window_spanning_factor_boundary_matches_another_source():
    words = np.array([1, 2, 3, 4, 3, 4, 5, 1, 2, 3, 4, 5])
    factors = factorize_greedily(
        words, np.array([4, 3, 5]), np.array([7, 8, 9]), np.array([0, 1, 4]), window=3
    )
    assert factors.T.tolist() == [[7, 0, 4], [9, 4, 3]]


def test_preserves_whitespace_in_remaining_text(spark):
    documents = corpora.make_documents(
        spark, {1: "a b c", 2: " Head\n\nline a  b\nc\ttail \n", 3: None}
    )
    expected = [(1, "a b c", 3, 0), (2, " Head\n\nline tail \n", 6, 3), (3, "", 0, 0)]
    assert_rows(remove_repeated_passages(documents, 3), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(corpora.make_documents(spark, {})).collect() == []


def test_windows_around_frequent_phrase_are_not_materialized_individually(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "PASSAGES_PER_BLOCK", 20)
    sizes = []
    original_materialize = substring_dedup.Scratch.materialize

    def materialize_and_record_size(scratch, df):
        sizes.append(
            (materialized := original_materialize(scratch, df)).toArrow().nbytes
        )
        return materialized

    monkeypatch.setattr(
        substring_dedup.Scratch, "materialize", materialize_and_record_size
    )
    rng = random.Random(1)
    phrase = corpora.generate_words(rng, 45)
    texts = {
        n: " ".join([f"a{n}", *phrase, f"b{n % 150}", *phrase, f"c{n}", *phrase])
        for n in range(200)
    }
    rows = remove_repeated_passages(corpora.make_documents(spark, texts)).collect()
    assert {row.doc_id: corpora.words(row.text) for row in rows} == expected_kept_words(
        texts, 50
    )
    assert max(sizes) < 5 * sum(map(len, texts.values()))
