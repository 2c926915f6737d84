"""Word splitting as a Spark expression, plus vectorised NumPy splitting and shingling for batches of texts."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_column,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    sum_segments,
    mix64,
    sort_segments,
    split_text_batches,
)
from pairscore.llm.counting import collect_top_k

WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# Larger chunks allow more map-side aggregation before the shuffle.
_COUNTING_CHUNK_BYTES = 8 << 20
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def split_into_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null input yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"{WORD_CHARACTER}+"), 0
    )


class Words(NamedTuple):
    """A tokenised batch of texts: word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has ``counts[t]`` words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts into words. Each text is followed by a space in ``data``."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_bounds = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.fill_null(empty), empty, space)
        )
        is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        starts, ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            starts,
            ends,
            np.diff(np.searchsorted(starts, text_bounds)),
            text_bounds,
        )

    def firsts(self) -> np.ndarray:
        """Return the index of each text's first word."""
        return lengths_to_offsets(self.counts)[:-1]

    def spellings(self) -> pa.Array:
        """Return the UTF-8 bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_column(self.data, offsets).take(2 * np.arange(len(self.starts)))

    def excerpts(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> pa.Array:
        """Return the text of each span, given the index of its first word and its length in words."""
        data = self.data.tobytes()
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + lengths - 1].tolist(),
        )
        return pa.array([data[start:end] for start, end in spans], pa.binary()).view(
            pa.string()
        )

    def without(self, is_removed: np.ndarray) -> pa.Array:
        """Return the texts with the flagged words and their trailing whitespace removed."""
        text_ends = self.text_bounds[1:] - 1
        span_ends = np.minimum(
            np.append(self.starts[1:], len(self.data)),
            np.repeat(text_ends, self.counts),
        )
        boundaries = np.column_stack(
            [self.starts[is_removed], span_ends[is_removed]]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(self.data)),
        )
        keep_mask[text_ends] = False
        sizes = (
            np.diff(self.text_bounds)
            - 1
            - sum_segments((span_ends - self.starts) * is_removed, self.counts)
        )
        return binary_column(self.data[keep_mask], lengths_to_offsets(sizes)).cast(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64) * GOLDEN_RATIO_64

        long_word_indices = np.flatnonzero(sizes > 8)
        extra_block_counts = (sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_block_counts)
        offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
        )
        hashes[long_word_indices] += sum_segments(
            mix64(blocks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
            extra_block_counts,
        )
        return mix64(hashes)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two subwindows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` words, indexed by start position."""
    return sliding_reduce(
        word_hashes, width, lambda left, right: mix64(left * GOLDEN_RATIO_64 + right)
    )


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes and the shingle count per text.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = Words.of(texts)
    offsets = lengths_to_offsets(words.counts + width - 1)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return (
        window_hashes(padded_hashes, width)[concat_ranges(offsets[:-1], counts)],
        counts,
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``shingles`` on ASCII-lowercased texts, then sort and deduplicate each text's hashes."""
    hashes, counts = shingles(pc.ascii_lower(texts), width)
    sort_segments(hashes, counts)
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[lengths_to_offsets(counts)[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], sum_segments(is_first_occurrence, counts)


def get_frequent_words(
    documents: DataFrame, top_k: int, pattern: str | None = None
) -> list[str]:
    """Return the ``top_k`` most frequent words, optionally filtered by ``pattern``. Ties are broken by code point."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, max_bytes=_COUNTING_CHUNK_BYTES):
            unique_words, counts = (
                Words.of(chunk["text"]).spellings().value_counts().flatten()
            )
            yield pa.record_batch(
                {"word": unique_words.cast(pa.string()), "uses": counts}
            )

    partial_counts = documents.select("text").mapInArrow(
        count_words, "word string, uses long"
    )
    filtered_counts = (
        partial_counts.filter(F.col("word").rlike(pattern))
        if pattern
        else partial_counts
    )
    return collect_top_k(filtered_counts, "word", top_k)["word"].to_pylist()
