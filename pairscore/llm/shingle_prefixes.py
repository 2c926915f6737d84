"""Prefix filtering: use each document's rarest shingles to select the relevant rows of the token-group matrix.

Fix a global shingle order. A set of n shingles with similarity at least t to another set has at most (1 - t) n
shingles that the other lacks, so their prefixes (the first (1 - t) n + 1 shingles of each) must overlap. This
holds for any order. With rare shingles first, most prefixes contain no shingle found in any other document.

The order is defined by each shingle's rank, a long made up of its log frequency followed by bits of its hash.
Shingles that collide on those bits are treated as equal, which can add candidates but never drops any.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.llm.arrays import (
    lengths_to_offsets,
    iter_groups,
    list_column,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
    runs,
    mix64,
    sort_segments,
    split_text_batches,
)
from pairscore.llm.counting import collect_top_k
from pairscore.llm.words import shingle_sets
from pairscore.operators.joins import shuffle_partitions

# Bit offset of the frequency class within a rank.
CLASS_SHIFT = 56
# The most common shingles are sent to every task (at most 4 MB), so they are never used as shuffle keys.
MAX_COMMON_SHINGLES = 1 << 18
# The remaining shingles are counted in buckets of about this many occurrences.
SHINGLES_PER_BUCKET = 1 << 21

# A shingle is a candidate for the common list if it occurs in at least this many documents of one chunk.
_CHUNK_FREQUENCY_THRESHOLD = 4
_FIRST_COMMON_CLASS = 64
_CHUNK_BYTES = 4 << 20
_PREFILTER_SHIFT = 42
# Shingles are shuffled as arrays with one run per document; one row per shingle would be several times larger.
_BUCKET_SCHEMA_TEMPLATE = (
    "bucket int, doc_ids array<long>, lengths array<int>, values array<{}>"
)


@dataclass(frozen=True, eq=False)
class ShingleOrder:
    """A global shingle order: shingle width, minimum similarity percent, and sorted common hashes with their ranks."""

    width: int
    percent: int
    common: np.ndarray
    common_ranks: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, width: int, min_percent: int) -> "ShingleOrder":
        """Build the order from the common shingles in ``texts``, collected once so retried tasks use the same order."""

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_text_batches(batches, max_bytes=_CHUNK_BYTES):
                hashes = np.sort(shingle_sets(chunk["text"], width)[0])
                starts, doc_freqs = runs(hashes)
                is_common = doc_freqs >= _CHUNK_FREQUENCY_THRESHOLD
                yield pa.record_batch(
                    {
                        "shingle": hashes[starts[is_common]].view(np.int64),
                        "uses": doc_freqs[is_common],
                    }
                )

        partial_counts = texts.select("text").mapInArrow(
            count_shingles, "shingle long, uses long"
        )
        top_shingles = collect_top_k(partial_counts, "shingle", MAX_COMMON_SHINGLES)
        hashes = top_shingles["shingle"].to_numpy()
        doc_freqs = top_shingles["uses"].to_numpy()
        ranks = (
            _FIRST_COMMON_CLASS + _frequency_class(doc_freqs)
        ) << CLASS_SHIFT | hashes & ((1 << CLASS_SHIFT) - 1)
        order = np.argsort(hashes.view(np.uint64))
        return cls(width, min_percent, hashes[order].view(np.uint64), ranks[order])

    def describe(self, texts: DataFrame) -> DataFrame:
        """Compute each document's ``n_shingles``, 128-bit shingle set ``digest``, and inputs to ``shared_prefixes``."""

        def summarize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_text_batches(batches):
                hashes, sizes = shingle_sets(chunk["text"], self.width)
                is_common, ranks = self._look_up(hashes)
                n_common = sum_segments(is_common, sizes)
                suffix_lengths = np.maximum(-(-sizes * self.percent // 100) - 1, 0)
                n_common_in_prefix = np.maximum(n_common - suffix_lengths, 0)
                sort_segments(ranks, n_common)
                digests = np.column_stack(
                    [sum_segments(hashes, sizes), sum_segments(mix64(hashes), sizes)]
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_shingles": sizes,
                        "digest": pa.array(
                            [digest.tobytes() for digest in digests], pa.binary()
                        ),
                        "rare_beyond_prefix": np.maximum(suffix_lengths - n_common, 0),
                        "common_prefix": list_column(
                            ranks[
                                concat_ranges(
                                    lengths_to_offsets(n_common)[:-1],
                                    n_common_in_prefix,
                                )
                            ],
                            n_common_in_prefix,
                        ),
                    }
                )

        schema = "doc_id long, n_shingles long, digest binary, rare_beyond_prefix long, common_prefix array<long>"
        return texts.select("doc_id", "text").mapInArrow(summarize_batches, schema)

    def shared_prefixes(self, texts: DataFrame, doc_stats: DataFrame) -> DataFrame:
        """Add ``prefix``, the sorted prefix ranks that may occur in other documents, and drop rows where it is empty.

        ``doc_stats`` must be the materialized output of ``describe`` for exactly these texts.
        """
        n_shingles = doc_stats.agg(F.sum("n_shingles")).first()[0] or 0
        buckets = max(
            math.ceil(n_shingles / SHINGLES_PER_BUCKET),
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        n_partitions = max(buckets // 4, shuffle_partitions(texts.sparkSession))

        def partition_by_bucket(df: DataFrame) -> DataFrame:
            return df.repartitionById(n_partitions, "bucket").sortWithinPartitions(
                "bucket"
            )

        by_shingle = partition_by_bucket(self._postings(texts, buckets))
        by_document = partition_by_bucket(
            by_shingle.mapInArrow(
                partial(_rank_shared_shingles, buckets=buckets),
                _BUCKET_SCHEMA_TEMPLATE.format("long"),
            )
        )
        shared_ranks = by_document.mapInArrow(
            _gather_ranks, "doc_id long, shared array<long>"
        )

        rare_prefix = "slice(shared, 1, greatest(size(shared) - rare_beyond_prefix, 0))"
        prefix = F.expr(f"concat(coalesce({rare_prefix}, array()), common_prefix)")
        with_prefix = doc_stats.join(shared_ranks, "doc_id", "left").withColumn(
            "prefix", prefix
        )
        return with_prefix.filter("size(prefix) > 0").drop(
            "shared", "rare_beyond_prefix", "common_prefix"
        )

    def _postings(self, texts: DataFrame, buckets: int) -> DataFrame:
        """Build postings from the low 32 bits of each rare shingle's hash, bucketed by the high bits."""

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_text_batches(batches, max_bytes=_CHUNK_BYTES):
                hashes, sizes = shingle_sets(chunk["text"], self.width)
                is_rare = ~self._look_up(hashes)[0]
                hashes = hashes[is_rare]
                row_idx = lengths_to_segment_ids(sizes)[is_rare]
                bucket_row_keys = ((hashes >> 32) * np.uint64(buckets) >> 32).view(
                    np.int64
                ) * len(chunk) + row_idx
                starts, lengths = runs(bucket_row_keys)
                bucket, row_idx = np.divmod(bucket_row_keys[starts], len(chunk))
                yield _pack_buckets(
                    bucket,
                    chunk["doc_id"].take(row_idx),
                    lengths,
                    hashes.astype(np.int32),
                )

        return texts.select("doc_id", "text").mapInArrow(
            build_postings, _BUCKET_SCHEMA_TEMPLATE.format("int")
        )

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the common shingles, and their ranks."""
        is_common = self._sieve[(hashes >> _PREFILTER_SHIFT).view(np.int64)]
        candidates = hashes[is_common]
        indices = np.searchsorted(self.common, candidates, side="right") - 1
        is_match = self.common[indices] == candidates
        is_common[np.flatnonzero(is_common)] = is_match
        return is_common, self.common_ranks[indices[is_match]]

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A prefilter on the leading bits of the common hashes, which lets most other shingles skip binary search."""
        prefilter = np.zeros(1 << (64 - _PREFILTER_SHIFT), bool)
        prefilter[self.common >> _PREFILTER_SHIFT] = True
        return prefilter


def _pack_buckets(
    bucket: np.ndarray, doc_ids: pa.Array, lengths: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack runs of values, each keyed by bucket and document, into one row per bucket."""
    order = np.argsort(bucket)
    starts, counts = runs(bucket[order])
    values = values[concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])]
    return pa.record_batch(
        {
            "bucket": bucket[order[starts]].astype(np.int32),
            "doc_ids": list_column(doc_ids.take(order), counts),
            "lengths": list_column(lengths[order].astype(np.int32), counts),
            "values": list_column(values, sum_segments(lengths[order], counts)),
        }
    )


def _rank_shared_shingles(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count the shingles in each bucket and emit the ranks of those seen more than once, rebucketed by document."""
    for postings in iter_groups(batches, "bucket"):
        hashes = (
            postings["values"].flatten().to_numpy().view(np.uint32).astype(np.int64)
        )
        sorted_keys = np.sort(hashes << 31 | np.arange(len(hashes)))
        doc_freqs = runs(sorted_keys >> 31)[1]
        freq_classes = np.empty(len(hashes), np.int8)
        freq_classes[sorted_keys & (2**31 - 1)] = np.repeat(
            _frequency_class(doc_freqs).astype(np.int8), doc_freqs
        )

        is_shared = freq_classes > 0
        ranks = (
            freq_classes[is_shared].astype(np.int64) << CLASS_SHIFT | hashes[is_shared]
        )
        ranks |= postings["bucket"][0].as_py() % 2 ** (CLASS_SHIFT - 32) << 32
        counts = sum_segments(is_shared, postings["lengths"].flatten().to_numpy())
        doc_ids = postings["doc_ids"].flatten().filter(counts > 0)
        doc_buckets = (
            mix64(doc_ids.to_numpy().view(np.uint64)) % np.uint64(buckets)
        ).view(np.int64)
        yield _pack_buckets(doc_buckets, doc_ids, counts[counts > 0], ranks)


def _gather_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket_rows in iter_groups(batches, "bucket"):
        doc_ids, lengths, ranks = (
            bucket_rows[name].flatten().to_numpy()
            for name in ("doc_ids", "lengths", "values")
        )
        order = np.argsort(doc_ids)
        starts, counts = runs(doc_ids[order])
        ranks = ranks[concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])]
        rank_counts = sum_segments(lengths[order], counts)
        sort_segments(ranks, rank_counts)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[order[starts]],
                "shared": list_column(ranks, rank_counts),
            }
        )


def _frequency_class(doc_freqs: np.ndarray) -> np.ndarray:
    """Return ``ceil(log2(n))`` for each document frequency: 0 for 1, 1 for 2, 2 for 3 or 4, and so on."""
    return np.frexp(doc_freqs - 1)[1].astype(np.int64)
