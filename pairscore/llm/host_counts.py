"""Host-wide page counts per substring, for hosts that are split across multiple shards.

Most substrings occur in only one shard, so counting takes two passes. In the first, each shard emits the hash
prefixes of all its substrings and receives those that another shard also emitted. In the second, it emits only
those substrings, as 64-bit hashes with page counts, and receives the host totals that exceed its local counts.
Equal substrings have equal prefixes, so the first pass has no false negatives. Counts are aggregated in buckets
the size of a few shards.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.llm.arrays import (
    lengths_to_offsets,
    iter_groups,
    lengths_to_segment_ids,
    sum_segments,
    runs,
    mix64,
)
from pairscore.llm.words import Words, window_hashes
from pairscore.operators.joins import shuffle_partitions
from pairscore.sources.scratch import Scratch, materialize_and_release, released
from pairscore.tasks import pack_sorted, run_starts, unpack_sorted

# Sentinel hash for the empty substring, which occurs on every page with a block. Its total is the host's page count.
ALL_PAGES_HASH = np.zeros(1, np.int64)

# Base hash prefix length for the first pass. One bit is added each time the host's shard count doubles.
_LEADING_BITS = 21
_SHARDS_PER_BUCKET = 8
_SHARD_COUNTS_SCHEMA = "shard long, counts binary"
_BUCKET_COUNTS_SCHEMA = f"bucket long, {_SHARD_COUNTS_SCHEMA}"


def compute_host_totals(pages: DataFrame, min_tokens: int) -> DataFrame:
    """Return rows of ``shard`` and packed ``counts``: host totals for substrings that other shards contribute to.

    ``pages`` is a materialized table, bucketed and sorted by ``shard``. It has a unique ``row`` id, the ``host``,
    the host's number of ``shards`` (null for one), the page's ``stream``, and ``visible``, a hash of the stream.
    Duplicate streams are counted once.
    """
    spark = pages.sparkSession
    sharded_df = pages.filter("shards > 1")
    if sharded_df.isEmpty():
        return spark.createDataFrame([], _SHARD_COUNTS_SCHEMA)

    def aggregate_by_bucket(df: DataFrame) -> DataFrame:
        partitioned_df = df.repartition(
            shuffle_partitions(spark), "bucket"
        ).sortWithinPartitions("bucket")
        return partitioned_df.mapInArrow(_aggregate_bucket_counts, _SHARD_COUNTS_SCHEMA)

    def emit_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard that spans batches is emitted one slice at a time, which only adds harmless false positives.
        for shard in (
            batch.slice(*run)
            for batch in batches
            for run in zip(*runs(batch["shard"].to_numpy()))
        ):
            prefixes = np.sort(
                _leading_bits(
                    _hash_substrings(shard, min_tokens)[0], _get_hash_prefix_bits(shard)
                )
            )
            prefixes = prefixes[run_starts(prefixes)]
            yield _pack_bucket_counts(
                shard, prefixes, np.ones_like(prefixes), _get_hash_prefix_bits(shard)
            )

    def count_shared(shard: pa.Table, metadata: pa.Table) -> pa.Table:
        return pa.table(
            _pack_bucket_counts(shard, *_count_pages(shard, metadata, min_tokens), 64)
        )

    with Scratch(spark, "shared-substrings") as scratch:
        streams_df = sharded_df.select("host", "shards", "shard", "row", "stream")
        with released(
            aggregate_by_bucket(
                streams_df.mapInArrow(emit_prefixes, _BUCKET_COUNTS_SCHEMA)
            )
        ) as prefixes_df:
            shared_prefixes_df = scratch.materialize(prefixes_df)
        first_rows_df = sharded_df.groupBy("host", "visible").agg(
            F.min("row").alias("row")
        )
        duplicates_df = scratch.materialize(
            sharded_df.join(first_rows_df, "row", "left_anti").selectExpr(
                "shard", "row AS copy"
            )
        )
        metadata_df = shared_prefixes_df.unionByName(
            duplicates_df, allowMissingColumns=True
        )
        counts_df = (
            streams_df.groupBy("shard")
            .cogroup(metadata_df.groupBy("shard"))
            .applyInArrow(count_shared, _BUCKET_COUNTS_SCHEMA)
        )
        return materialize_and_release(aggregate_by_bucket(counts_df), "totals")


def pack_stream(blocks: Sequence[str]) -> bytes:
    """Serialize a page's blocks into a compressed token ``stream`` with one line per block."""
    return zlib.compress("\n".join(blocks).encode())


def read_streams(streams: Sequence[bytes]) -> tuple[Words, np.ndarray]:
    """Decompress the streams and return the tokens of all blocks and the block count of each stream."""
    pages = [zlib.decompress(stream).splitlines() for stream in streams]
    blocks = pa.array([block for page in pages for block in page], pa.large_binary())
    return Words.of(blocks.view(pa.large_string())), np.array(
        [len(page) for page in pages]
    )


def lookup_totals(hashes: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Look up each hash in a shard's rows from ``compute_host_totals``; 0 means the local count is already complete."""
    packed = totals["counts"].drop_null()
    if not len(packed):
        return np.zeros(len(hashes), np.int64)
    keys, page_counts, _ = _unpack_count_rows(packed)
    return (
        pa.array(page_counts)
        .take(pc.index_in(hashes.view(np.int64), pa.array(keys)))
        .fill_null(0)
        .to_numpy()
    )


def _hash_substrings(
    shard: pa.RecordBatch | pa.Table, min_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and page index of every substring, plus ``ALL_PAGES_HASH`` for each non-empty page."""
    words, blocks_per_page = read_streams(shard["stream"].to_pylist())
    page_idx = np.repeat(lengths_to_segment_ids(blocks_per_page), words.counts)
    non_empty = np.flatnonzero(blocks_per_page)
    hashes = window_hashes(words.hashes(), min_tokens).view(np.int64)
    starts = np.flatnonzero(page_idx[: len(hashes)] == page_idx[min_tokens - 1 :])
    return np.append(hashes[starts], ALL_PAGES_HASH.repeat(len(non_empty))), np.append(
        page_idx[starts], non_empty
    )


def _get_hash_prefix_bits(shard: pa.RecordBatch | pa.Table) -> int:
    return _LEADING_BITS + shard["shards"][0].as_py().bit_length()


def _leading_bits(hashes: np.ndarray, bits: int, hash_width: int = 64) -> np.ndarray:
    return (hashes.view(np.uint64) >> (hash_width - bits)).view(np.int64)


def _count_pages(
    shard: pa.Table, metadata: pa.Table, min_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes that may occur in other shards, with their local page counts.

    Duplicate pages contribute 0, but their hashes are still emitted because those pages need the totals.
    """
    hashes, page_idx = _hash_substrings(shard, min_tokens)
    shared_idx = np.flatnonzero(
        lookup_totals(_leading_bits(hashes, _get_hash_prefix_bits(shard)), metadata)
    )
    order = shared_idx[np.argsort(hashes[shared_idx].view(np.uint64), kind="stable")]
    hashes, page_idx = hashes[order], page_idx[order]
    is_counted = ~np.isin(
        shard["row"].to_numpy(), metadata["copy"].drop_null().to_numpy()
    )[page_idx]
    is_counted[1:] &= (hashes[1:] != hashes[:-1]) | (page_idx[1:] != page_idx[:-1])
    starts, lengths = runs(hashes)
    return hashes[starts], sum_segments(is_counted, lengths)


def _pack_bucket_counts(
    shard: pa.RecordBatch | pa.Table, hashes: np.ndarray, counts: np.ndarray, bits: int
) -> pa.RecordBatch:
    """Pack sorted ``bits``-bit hashes and their counts into one row per bucket.

    Each bucket covers a contiguous hash range, which keeps the deltas small.
    """
    host, n_shards, shard_id = (
        shard[name][0].as_py() for name in ("host", "shards", "shard")
    )
    buckets = (
        _leading_bits(hashes, _LEADING_BITS, bits) * -(-n_shards // _SHARDS_PER_BUCKET)
        >> _LEADING_BITS
    )
    starts, lengths = runs(buckets)
    packed = [
        pack_sorted(hashes[start:end], counts[None, start:end])
        for start, end in zip(starts, starts + lengths)
    ]
    keys = mix64(buckets[starts].view(np.uint64)).view(np.int64) ^ host
    columns = {
        "bucket": keys,
        "shard": np.full(len(keys), shard_id),
        "counts": pa.array(packed, pa.binary()),
    }
    return pa.record_batch(columns)


def _unpack_count_rows(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows into concatenated hashes, concatenated counts and row offsets."""
    hashes, counts = zip(*(unpack_sorted(row, np.int64) for row in packed.to_pylist()))
    return (
        np.concatenate(hashes),
        np.hstack(counts)[0],
        lengths_to_offsets(np.array([len(row) for row in hashes])),
    )


def _aggregate_bucket_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bucket in iter_groups(batches, "bucket"):
        hashes, counts, offsets = _unpack_count_rows(bucket["counts"])
        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, counts).astype(np.int64)[codes]
        shared_idx = np.flatnonzero(totals > counts.clip(1))
        idx_by_shard = np.split(shared_idx, np.searchsorted(shared_idx, offsets[1:-1]))
        packed = [
            pack_sorted(hashes[idx], totals[None, idx]) if len(idx) else None
            for idx in idx_by_shard
        ]
        yield pa.record_batch(
            {"shard": bucket["shard"], "counts": pa.array(packed, pa.binary())}
        ).drop_null()
