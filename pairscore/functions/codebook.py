"""Lossless dictionary encoding of sparse vectors, using about two bytes per entry."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.tasks import SparseRows

# Codes are two bytes, with one reserved as an escape code for entries not in the codebook.
MAX_ENTRIES = (1 << 16) - 1


class Codebook(NamedTuple):
    """The most frequent entries of ``slots`` and ``weights``, stored as sorted complex numbers ``slot + weight * 1j``.

    A term weight is a small count times a per-slot factor, so a few distinct entries cover nearly all vectors.
    Entries missing from the codebook are stored as literals.
    """

    entries: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame) -> "Codebook":
        """Build the codebook from entry frequencies across all rows."""
        counts_df = (
            rows.select(F.inline(F.arrays_zip("slots", "weights")))
            .groupBy("slots", "weights")
            .count()
        )
        top_entries = (
            counts_df.orderBy(F.desc("count"), "slots", "weights")
            .limit(MAX_ENTRIES)
            .toArrow()
        )
        return cls(
            np.sort(
                top_entries["slots"].to_numpy() + top_entries["weights"].to_numpy() * 1j
            )
        )

    def encode(self) -> Column:
        """Encode each row's vector as a struct of dictionary ``codes`` and literal entries (``spelled``)."""
        lookup = np.append(self.entries, np.inf)

        @F.arrow_udf("struct<codes: array<smallint>, spelled: array<double>>")
        def encode_batch(slots: pa.Array, weights: pa.Array) -> pa.Array:
            rows = SparseRows.from_arrow(slots, weights)
            entries = rows.slots + rows.values * 1j
            offsets = np.r_[0, np.cumsum(rows.lengths)]
            indices = np.searchsorted(lookup[:-1], entries)
            is_rare = lookup[indices] != entries
            codes = pa.ListArray.from_arrays(
                offsets, np.where(is_rare, len(lookup) - 1, indices).astype(np.int16)
            )
            literals = pa.ListArray.from_arrays(
                2 * np.r_[0, np.cumsum(is_rare)][offsets], entries[is_rare].view(float)
            )
            return pa.StructArray.from_arrays([codes, literals], ["codes", "spelled"])

        return encode_batch("slots", "weights")

    def decode(self, encoded: pa.StructArray) -> SparseRows:
        """Decode a batch of vectors produced by ``encode``."""
        codes, literals = encoded.flatten()
        indices = codes.flatten().to_numpy().view(np.uint16)
        entries = np.empty(len(indices), complex)
        is_rare = indices == len(self.entries)
        entries[~is_rare], entries[is_rare] = self.entries[
            indices[~is_rare]
        ], literals.flatten().to_numpy().view(complex)
        return SparseRows(
            np.diff(codes.offsets.to_numpy()),
            entries.real.astype(np.int32),
            entries.imag,
        )
