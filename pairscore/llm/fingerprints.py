"""Compact MinHash document fingerprints for estimating the Jaccard similarity of word shingles.

One-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017),
stored as b-bit values (Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_segment_ids,
    mix64,
    split_text_batches,
)
from pairscore.llm.words import shingles
from pairscore.tasks import matrix_to_list_array

_EMPTY_BIN = np.uint32(2**32 - 1)
# Target number of empty-bin probes per densification iteration.
_PROBE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints of ``bins`` values of ``bits`` bits each, packed into longs (128 bytes by default).

    Fingerprints are comparable only if they were computed with the same settings.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill whole 64-bit words."
            )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``fingerprint`` column, computed from ``text`` without a shuffle."""
        return documents.withColumn("fingerprint", self.fingerprint("text"))

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of a whole text as an array of longs. Equal word sequences get equal fingerprints.

        A text shorter than a shingle is treated as one shingle. Null, empty and blank texts get all zeros.
        """

        @F.arrow_udf("array<long>")
        def minhash(texts: pa.Array) -> pa.Array:
            chunks = split_text_batches([pa.record_batch({"text": texts})])
            return matrix_to_list_array(
                np.concatenate([self.sketch(chunk["text"]) for chunk in chunks])
            )

        return minhash(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, correcting for random collisions of the b-bit values."""
        low_bit_mask = (
            np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
            .view(np.int64)
            .item()
        )

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            diff_bits = any_diff = left_word.bitwiseXOR(right_word)
            for shift in range(1, self.bits):
                any_diff = any_diff.bitwiseOR(F.shiftrightunsigned(diff_bits, shift))
            return F.bit_count(any_diff.bitwiseAND(low_bit_mask))

        n_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        return F.greatest(
            1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits)), F.lit(0.0)
        )

    def sketch(self, texts: pa.Array) -> np.ndarray:
        """Return one row of packed longs per text. Each shingle is hashed once; the upper 32 bits select its bin."""
        hashes, counts = shingles(texts, self.shingle_words)
        hashes = mix64(hashes + np.uint64(self.seed))
        flat_idx = lengths_to_segment_ids(counts) * self.bins + (
            (hashes >> 32) * np.uint64(self.bins) >> 32
        ).view(np.int64)
        minima = np.full((len(texts), self.bins), _EMPTY_BIN)
        np.minimum.at(minima.ravel(), flat_idx, hashes.astype(np.uint32) >> 1)
        minima[counts == 0] = 0

        # Rehash with the bin index, or bins filled from the same shingle would have correlated collisions.
        low_bits = mix64(
            densify(minima) + np.arange(self.bins, dtype=np.uint64) * GOLDEN_RATIO_64
        ) & (2**self.bits - 1)
        low_bits[counts == 0] = 0
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return (
            (low_bits.reshape(len(texts), -1, len(shifts)) << shifts)
            .sum(axis=2)
            .view(np.int64)
        )


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in a probe sequence that depends only on the bin index.

    All texts use the same probe sequences, so a filled bin has the same collision probability as any other.
    """
    filled = minima.copy()
    n_bins = np.uint64(minima.shape[1])
    rows, empty_bins = np.nonzero(minima == _EMPTY_BIN)
    n_attempts = 0
    while len(rows):
        n_probes = min(n_attempts + 1, max(1, _PROBE_BATCH_SIZE // len(rows)))
        attempt_ids = np.arange(
            n_attempts + 1, n_attempts + 1 + n_probes, dtype=np.uint64
        )
        probes = (
            mix64(empty_bins.astype(np.uint64)[:, None] + attempt_ids * GOLDEN_RATIO_64)
            >> 32
        ) * n_bins >> 32
        candidates = minima[rows[:, None], probes.view(np.int64)]
        fills = candidates[
            np.arange(len(rows)), (candidates != _EMPTY_BIN).argmax(axis=1)
        ]
        filled[rows, empty_bins] = fills
        rows = rows[fills == _EMPTY_BIN]
        empty_bins = empty_bins[fills == _EMPTY_BIN]
        n_attempts = n_attempts + n_probes
    return filled
