"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled into document vectors.

Each word has a sparse random index vector, and its context vector is the sum of the index vectors of adjacent
words. The sums are integers, so the result is deterministic regardless of how the corpus is partitioned.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pairscore.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    first_occurrences,
    lengths_to_segment_ids,
    sum_segments,
    split_text_batches,
)
from pairscore.llm.words import Words, get_frequent_words, window_hashes

# Number of dedicated rows for the most frequent words, and of hash buckets for out-of-vocabulary words.
VOCABULARY_ROWS = 30_000
HASHED_ROWS = 1 << 18

# Number of +1 or -1 entries per index vector. Each word has separate index vectors for left and right context.
_NONZEROS = 3
_ROWS_PER_BAND = 128
_WORD_BATCH_SIZE = 4096
_MAX_WORD_LENGTH = 64
# Each task flushes its 32-bit partial sums after this many words to avoid overflow.
_WORDS_PER_SUM = 1 << 27


@dataclass(frozen=True, eq=False)
class WordVectors:
    """A vocabulary and its compressed context sums: vocabulary rows first, followed by the hash buckets."""

    vocabulary: pa.Array
    hashed_rows: int
    dimensions: int
    sums: pa.Table

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        words: int = VOCABULARY_ROWS,
        dimensions: int = 64,
        seed: int = 0,
        hashed_rows: int = HASHED_ROWS,
    ) -> "WordVectors":
        """Fit at most ``words + hashed_rows`` vectors on the full ``text`` of every row.

        The ``words`` most frequent words each get their own vector. Every other word is hashed in full into
        one of ``hashed_rows`` buckets, and colliding words share a vector.
        """
        if hashed_rows < 1:
            raise ValueError("Words outside the vocabulary need at least one row.")
        frequent_words = get_frequent_words(
            documents, words, f"(?s)^.{{1,{_MAX_WORD_LENGTH}}}$"
        )
        vocabulary = pa.array(frequent_words, pa.string()).cast(pa.large_binary())
        num_bands = -(-(len(vocabulary) + hashed_rows) // _ROWS_PER_BAND)
        num_rows = num_bands * _ROWS_PER_BAND

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            draws = np.random.default_rng(seed).integers(
                2 * dimensions, size=(2, _NONZEROS, num_rows), dtype=np.int32
            )
            positions, signs = draws // 2, draws % 2 * 2 - 1
            sums = np.zeros(num_rows * dimensions, np.int32)
            words_since_flush = 0
            for chunk in split_text_batches(batches):
                tokens = Words.of(chunk["text"])
                row_ids = _lookup_row_indices(
                    tokens, tokens.hashes(), vocabulary, hashed_rows
                )
                text_ids = lengths_to_segment_ids(tokens.counts)
                left = row_ids[:-1][text_ids[:-1] == text_ids[1:]]
                right = row_ids[1:][text_ids[:-1] == text_ids[1:]]
                for side, (word, neighbour) in enumerate(
                    [(left, right), (right, left)]
                ):
                    for position, sign in zip(positions[side], signs[side]):
                        np.add.at(
                            sums,
                            word * dimensions + position[neighbour],
                            sign[neighbour],
                        )
                if (
                    words_since_flush := words_since_flush + len(row_ids)
                ) >= _WORDS_PER_SUM:
                    yield from _pack_bands(enumerate(sums.reshape(num_bands, -1)))
                    sums[:] = words_since_flush = 0
            yield from _pack_bands(enumerate(sums.reshape(num_bands, -1)))

        schema = "band long, dtype string, sums binary"
        partial_sums = documents.select("text").mapInArrow(compute_partial_sums, schema)
        totals = (
            partial_sums.repartition("band")
            .sortWithinPartitions("band")
            .mapInArrow(_sum_bands, schema)
            .toArrow()
        )
        return cls(vocabulary, hashed_rows, dimensions, totals)

    def __reduce__(self) -> tuple:
        """Omit the cached vectors when pickling for tasks, as the compressed sums are much smaller."""
        return type(self), (
            self.vocabulary,
            self.hashed_rows,
            self.dimensions,
            self.sums,
        )

    @cached_property
    def vectors(self) -> np.ndarray:
        """A unit vector for each row, or a zero vector for rows with no co-occurrences."""
        num_rows = len(self.vocabulary) + self.hashed_rows
        vectors = np.zeros(
            (-(-num_rows // _ROWS_PER_BAND), _ROWS_PER_BAND, self.dimensions),
            np.float32,
        )
        for band, sums in _unpack_bands(self.sums.to_batches()):
            # Square-root damping prevents the most frequent context words from dominating every vector.
            damped = (np.sign(sums) * np.sqrt(np.abs(sums))).reshape(
                -1, self.dimensions
            )
            vectors[band] = damped / np.linalg.norm(damped, axis=1, keepdims=True).clip(
                1
            )
        return vectors.reshape(-1, self.dimensions)[:num_rows]

    @property
    def pooled_width(self) -> int:
        """The number of columns returned by ``pool``."""
        return 2 * self.dimensions + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: the mean word vector in two parts, the bigram repetition rate and the log length.

        The first part covers words that start a bigram's first occurrence in the text, the second those that start
        a repeated bigram. This distinguishes repetitive text from normal prose with the same words.
        """
        tokens = Words.of(texts)
        text_ids = lengths_to_segment_ids(tokens.counts)
        hashes = tokens.hashes()
        bigram_hashes = window_hashes(
            hashes + text_ids.view(np.uint64) * GOLDEN_RATIO_64, 2
        )
        is_repeat = np.zeros(len(text_ids), bool)
        is_repeat[: len(bigram_hashes)] = first_occurrences(bigram_hashes) < np.arange(
            len(bigram_hashes)
        )

        row_ids = _lookup_row_indices(tokens, hashes, self.vocabulary, self.hashed_rows)
        masks = np.stack([~is_repeat, is_repeat]).astype(np.float32)
        sums = np.zeros((len(texts), 2, self.dimensions))
        for total, (text_start, text_end) in zip(
            sums, pairwise(lengths_to_offsets(tokens.counts).tolist())
        ):
            for start in range(text_start, text_end, _WORD_BATCH_SIZE):
                batch_slice = slice(start, min(start + _WORD_BATCH_SIZE, text_end))
                total += masks[:, batch_slice] @ self.vectors.take(
                    row_ids[batch_slice], axis=0
                )
        totals = np.column_stack(
            [sums.reshape(len(texts), -1), sum_segments(is_repeat, tokens.counts)]
        )
        return np.column_stack(
            [totals / tokens.counts.clip(1)[:, None], np.log1p(tokens.counts)]
        )


def _lookup_row_indices(
    words: Words, hashes: np.ndarray, vocabulary: pa.Array, hashed_rows: int
) -> np.ndarray:
    vocab_indices = pc.index_in(words.spellings(), vocabulary).fill_null(-1).to_numpy()
    return np.where(
        vocab_indices >= 0,
        vocab_indices,
        len(vocabulary) + (hashes % hashed_rows).astype(np.int64),
    )


def _sum_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the partial sums in one streaming pass. The input must be sorted by band."""
    by_band = groupby(_unpack_bands(batches), key=lambda item: item[0])
    return _pack_bands(
        (band, sum(sums for _, sums in group)) for band, group in by_band
    )


def _pack_bands(bands: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Downcast non-zero bands to the smallest safe dtype and compress them, as rare words have small, sparse sums."""
    rows = []
    for band, sums in bands:
        if sums.any():
            downcast = sums.astype(np.min_scalar_type(-int(np.abs(sums).max()) - 1))
            rows.append(
                {
                    "band": band,
                    "dtype": downcast.dtype.str,
                    "sums": zlib.compress(downcast.tobytes(), 1),
                }
            )
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _unpack_bands(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        yield row["band"], np.frombuffer(
            zlib.decompress(row["sums"]), row["dtype"]
        ).astype(np.int64)
