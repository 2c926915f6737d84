"""Test the vectorised helpers against Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pairscore.llm.arrays import iter_groups, split_text_batches
from pairscore.llm.words import Words, get_frequent_words, shingle_sets
from tests.llm import corpora

any_texts = st.lists(
    st.none() | st.text("aAbé\U0001d4d0\x00  \t\n\r", max_size=40),
    min_size=1,
    max_size=6,
)


@given(any_texts)
@settings(deadline=None)
def test_word_splitting_hashing_and_removal_match_python_reference(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in corpora.words(text)]
    assert [word.decode() for word in words.spellings().to_pylist()] == expected
    assert words.counts.tolist() == [len(corpora.words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )

    remaining = words.without(
        np.array(["a" in word for word in expected], bool)
    ).to_pylist()
    assert list(map(corpora.words, remaining)) == [
        [w for w in corpora.words(text) if "a" not in w] for text in texts
    ]


@given(any_texts, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_sets_contain_each_distinct_shingle_once(texts, width):
    tokenized = [corpora.words((text or "").replace("A", "a")) for text in texts]
    expected = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    hashes, sizes = shingle_sets(pa.array(texts, pa.string()), width)
    assert sizes.tolist() == list(map(len, expected))
    assert len(set(hashes)) == len(set().union(*expected))


@given(st.lists(st.integers(-2, 2), min_size=1), st.integers(1, 5))
@settings(deadline=None)
def test_groups_stay_intact_across_batch_boundaries(keys, max_bytes):
    batch = pa.record_batch({"key": sorted(keys), "text": ["x"] * len(keys)})
    groups = [
        group["key"].to_pylist()
        for group in iter_groups(
            split_text_batches([batch], max_bytes=max_bytes), "key"
        )
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_frequent_words_are_counted_globally_with_ties_broken_by_code_point(spark):
    documents = corpora.make_documents(
        spark, {1: "b a c", 2: "c é b", 3: "c Z 7 7 7 7", 4: None}
    )
    assert get_frequent_words(documents, 4, "^[^0-9]+$") == ["c", "b", "Z", "a"]
