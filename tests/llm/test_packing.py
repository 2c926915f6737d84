"""Round-trip tests for sequence packing: the chunks must reproduce the tokenizer's token IDs."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pairscore.llm import queries
from pairscore.llm.packing import pack_documents
from pairscore.llm.token_ids import Encoder
from tests.llm import corpora

FRAGMENTS = [
    *" \n\t.,'<|>aZ7é \u0085 　\x1c\U0001f600",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "\n\n",
]


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(Path(tokenizer_file(name)).read_text())

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    @settings(deadline=None, max_examples=200)
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


def test_packing_round_trips_every_row_and_fills_batches(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        " ".join(corpora.generate_words(rng, rng.randrange(150))) for _ in range(80)
    ] + corpora.EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    documents = corpora.with_conflicting_columns(corpora.make_documents(spark, rows))
    path = str(tmp_path / "sequences")
    chunks = pack_documents(
        documents, tokenizer_file(), 1, max_length=64, batch_tokens=256, path=path
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(ids):
            length = min(64, 1 << ((len(ids) - start).bit_length() - 1))
            expected[
                doc_id,
                start,
                length,
                len(ids),
                np.array(ids[start : start + length], "<u4").tobytes(),
            ] += 1
            start += length
    assert (
        Counter(
            (row.doc_id, row.start, row.length, row.doc_tokens, bytes(row.ids))
            for row in chunks
        )
        == expected
    )
    assert len({row.sequence_id for row in chunks}) == len(chunks)

    batches_by_length = defaultdict(Counter)
    for row in chunks:
        batches_by_length[row.length][row.batch] += row.length
    assert all(
        tokens[batch] == 256
        for tokens in batches_by_length.values()
        for batch in range(max(tokens))
    )
    assert {folder.name for folder in Path(path).glob("length=*")} == {
        f"length={length}" for length in batches_by_length
    }


def test_sample_corpus_is_packed_without_padding(spark, sample_folder, sample_texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encodings = tokenizer.encode_batch(
        list(sample_texts.values()), add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(sample_texts, encodings)
    }
    chunks = queries.packed_pieces(spark, sample_folder).collect()
    assert sum(row.length for row in chunks) == sum(map(len, ids.values()))
    for row in chunks:
        assert row.length.bit_count() == 1 and row.length <= 2048 and row.offset == 0
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length].tobytes()
        )


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(spark.range(0), tokenizer_file(), 1, max_length=1000)
