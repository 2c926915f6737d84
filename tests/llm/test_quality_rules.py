"""Test the quality rules against a Python reference, synthetic low-quality text, and the sample labels."""

import random
import re
from collections import Counter

import pytest

from pairscore.llm import queries
from pairscore.llm.quality_rules import QualityRule, apply_quality_rules
from tests.comparing import assert_rows
from tests.llm import corpora

BASE_COUNTS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force(doc_id, text):
    words = corpora.words(text)
    lines = [line for line in (text or "").split("\n") if corpora.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#\U0001d4d0  \n\r", k=rng.randrange(80)))
        for _ in range(200)
    ]
    texts += [
        *corpora.EDGE_CASE_TEXTS,
        "a a a a",
        " ".join(corpora.generate_words(rng, 150_000, vocabulary=60)),
    ]
    rows = corpora.with_edge_case_ids(dict(enumerate(texts)))
    result = apply_quality_rules(
        corpora.with_conflicting_columns(corpora.make_documents(spark, rows))
    )
    assert len(set(result.columns)) == len(result.columns)
    assert_rows(result.select(*BASE_COUNTS), [brute_force(*row) for row in rows])


def test_each_low_quality_pattern_fails_only_its_rule(spark):
    words = corpora.generate_words(random.Random(2), 100)
    lines = [" ".join(words[i : i + 10]) for i in range(0, 100, 10)]
    cases = {
        " ".join(words[:50]): [],
        " ".join(words[:75] + words[:25]): [],
        " ".join(words[:49]): ["length"],
        " ".join(words[:74] + words[:26]): ["repeated_words"],
        " ".join(word * 4 if len(word) > 3 else word for word in words): [
            "word_length"
        ],
        " ".join(f"{word} {word}" if len(word) > 3 else word for word in words): [
            "stutter"
        ],
        " # ".join(words): ["symbols"],
        " ".join(words).upper(): ["capitals"],
        " ".join(f"{word} {i:06d}" for i, word in enumerate(words)): ["digits"],
        " ".join(word for word in words if len(word) > 3): ["stop_words"],
        "\nMore\n".join(lines) + "\nMore" * 5: ["repeated_lines"],
        "- " + "\n- ".join(lines): ["bullet_lines"],
        "...\n".join(lines): ["ellipsis_lines"],
    }
    result = apply_quality_rules(
        corpora.make_documents(spark, dict(enumerate(cases)))
    ).collect()
    assert {row.text: row.failed_rules for row in result} == cases
    assert all(row.kept == (not row.failed_rules) for row in result)


def test_sample_corpus_filtering_matches_quality_labels(
    spark, sample_folder, sample_rows, sample_texts
):
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_folder).collect()
    }
    for doc_id, text in sample_texts.items():
        row = results_by_id[doc_id]
        assert row[:6] == brute_force(doc_id, text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    for label in sample_rows("labels"):
        row = results_by_id[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_filter_runs_in_single_pass_without_udfs_or_shuffles(spark, capsys):
    filtered = apply_quality_rules(corpora.make_documents(spark, {})).filter("kept")
    filtered.explain()
    plan = capsys.readouterr().out
    assert (
        not re.findall("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )
    assert filtered.collect() == []


def test_rejects_rule_with_unknown_metric(spark):
    with pytest.raises(ValueError, match="n_emoji"):
        apply_quality_rules(spark.range(0), [QualityRule("emoji", "n_emoji", most=3)])
