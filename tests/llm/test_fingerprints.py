"""Test MinHash fingerprints against exact Jaccard similarity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pairscore.llm.fingerprints import MinHasher
from tests.llm import corpora


def jaccard(left, right):
    left_set, right_set = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in (left, right)
    )
    return len(left_set & right_set) / len(left_set | right_set)


@pytest.mark.parametrize(
    "hasher", [MinHasher(), MinHasher(bins=512, bits=1)], ids=["four bits", "one bit"]
)
def test_similarity_estimate_is_unbiased_across_text_lengths(spark, hasher):
    rng, pairs = random.Random(6), []
    for length in (8, 40, 1500):
        for _ in range(150):
            words = corpora.generate_words(rng, length)
            prefix_length = rng.randrange(length + 1)
            pairs.append(
                (
                    words,
                    words[:prefix_length]
                    + corpora.generate_words(rng, length - prefix_length),
                )
            )
    rows = [
        (len(left), jaccard(left, right), " ".join(left), " ".join(right))
        for left, right in pairs
    ]
    pairs_df = spark.createDataFrame(
        rows, "length int, exact double, one string, other string"
    )
    similarity = hasher.likeness(hasher.fingerprint("one"), hasher.fingerprint("other"))
    result = pairs_df.select("length", "exact", similarity.alias("estimate")).toPandas()
    assert result.estimate.between(0, 1).all()
    errors = (result.estimate - result.exact).groupby(result.length)
    assert (errors.mean().abs() < 0.02).all() and (errors.std() < 0.05).all()


def test_fingerprint_depends_only_on_document_words(spark):
    hasher = MinHasher()
    rows = corpora.with_edge_case_ids(dict(enumerate(corpora.EDGE_CASE_TEXTS)))
    result = hasher.transform(
        corpora.with_conflicting_columns(corpora.make_documents(spark, rows))
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (
            row.fingerprint
            == hasher.sketch(pa.array([" ".join(corpora.words(row.text))]))[0].tolist()
        )
        assert any(row.fingerprint) == bool(corpora.words(row.text))
    assert hasher.transform(corpora.make_documents(spark, {})).collect() == []


def test_long_text_is_not_truncated():
    rng = random.Random(7)
    prefix = corpora.generate_words(rng, 100_000)
    suffixes = [corpora.generate_words(rng, 20_000) for _ in range(2)]
    left, right = (
        MinHasher(bits=8)
        .sketch(pa.array([" ".join(prefix + suffix) for suffix in suffixes]))
        .view(np.uint8)
    )
    assert (left == right).mean() == pytest.approx(100 / 140, abs=0.08)


def test_rejects_bins_not_aligned_to_64_bit_words():
    with pytest.raises(ValueError, match="64-bit"):
        MinHasher(bins=10)
