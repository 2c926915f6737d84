"""Substring deduplication using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

Each document is greedily factorized against a reference made up of all earlier documents, and its long factors
are duplicates. The reference is too large for one task, so it is partitioned into blocks by content: each window
of words is assigned to a block by its anchor (minimizer), the n-gram in it with the smallest hash. Identical
windows have the same anchor. A passage, a run of consecutive windows sharing an anchor, therefore only needs to
be parsed against that anchor's block, as no other block can yield a long factor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.llm.arrays import (
    lengths_to_offsets,
    intervals_to_mask,
    iter_groups,
    first_occurrences,
    list_column,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
    runs,
    split_text_batches,
    align_batches_to_groups,
)
from pairscore.llm.documents import join_sparse, deduplicate_by_id
from pairscore.llm.words import Words, sliding_reduce, window_hashes
from pairscore.operators.joins import salted_join
from pairscore.sources.scratch import Scratch, materialize

# An anchor with more passages than this is salted across multiple blocks.
PASSAGES_PER_BLOCK = 1024
# Unmatched windows from an anchor's blocks are compared in pools, each the size of this many blocks.
BLOCKS_PER_POOL = 8

_PASSAGE_SCHEMA = (
    "block long, anchor long, blocks long, doc_id long, start long, text string"
)
_FACTOR_SCHEMA = (
    "doc_id long, start long, length long, source_id long, source_start long"
)
_UNMATCHED_COLUMNS = ("pool", "contents", "doc_ids", "starts")
_PARSE_SCHEMA = f"{_FACTOR_SCHEMA}, pool long, contents array<long>, doc_ids array<long>, starts array<int>"


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, and repeats within a document are ignored. Each word is
    removed with its trailing whitespace; all other text is preserved. Words, and the windows around a very
    frequent anchor, are compared by 64-bit hash.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` and ``n_removed`` for each document kept by
    ``deduplicate_by_id``. Null texts are returned as empty strings.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    factors_by_doc = find_duplicate_factors(texts, min_words).groupBy("doc_id")
    spans = materialize(
        factors_by_doc.agg(F.collect_list(F.struct("start", "length")).alias("spans")),
        "spans",
    )
    schema = "doc_id long, text string, n_words long, n_removed long"
    return join_sparse(texts, spans, "doc_id", "left").mapInArrow(
        lambda batches: map(_remove_duplicate_spans, split_text_batches(batches)),
        schema,
    )


def find_duplicate_factors(texts: DataFrame, min_words: int = 50) -> DataFrame:
    """Find factors of at least ``min_words`` words that together cover exactly the duplicate windows.

    In each row, the ``length`` words at ``start`` in ``doc_id`` match those at ``source_start`` in the earlier
    document ``source_id``. Document ids in ``texts`` must be unique.
    """
    if min_words < 1:
        raise ValueError("A window needs at least one word.")
    texts = texts.select("doc_id", "text")
    with Scratch(texts.sparkSession, "factors") as scratch:
        passage_spans = scratch.materialize(_find_passage_spans(texts, min_words))
        passages = _extract_passages(
            texts, scratch.materialize(_assign_blocks(passage_spans))
        )
        parsed = scratch.materialize(_factorize_blocks(passages, min_words))
        # For salted anchors, a window with no match in its own block may still match one in another block.
        cross_block_factors = _match_remaining_windows(
            parsed.filter("pool IS NOT NULL").select(*_UNMATCHED_COLUMNS), min_words
        )
        return materialize(
            parsed.filter("pool IS NULL")
            .drop(*_UNMATCHED_COLUMNS)
            .union(cross_block_factors),
            "factors",
        )


def _find_passage_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``anchor``, ``start`` and ``length`` of each passage. Passages are shorter than two windows."""
    anchor_words = max(1, window // 3)

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            words = Words.of(chunk["text"])
            anchors = sliding_reduce(
                window_hashes(words.hashes(), anchor_words),
                window - anchor_words + 1,
                np.minimum,
            )
            window_counts = np.maximum(words.counts - window + 1, 0)
            anchors = anchors[concat_ranges(words.firsts(), window_counts)]
            starts = concat_ranges(0, window_counts)
            passage_offsets = np.flatnonzero(
                (concat_ranges(0, runs(anchors)[1]) % window == 0) | (starts == 0)
            )
            yield pa.record_batch(
                {
                    "anchor": anchors[passage_offsets].view(np.int64),
                    "doc_id": chunk["doc_id"].take(
                        lengths_to_segment_ids(window_counts)[passage_offsets]
                    ),
                    "start": starts[passage_offsets].astype(np.int32),
                    "length": (
                        np.diff(passage_offsets, append=len(anchors)) + window - 1
                    ).astype(np.int32),
                }
            )

    return texts.mapInArrow(
        find_spans, "anchor long, doc_id long, start int, length int"
    )


def _assign_blocks(passage_spans: DataFrame) -> DataFrame:
    """Assign a block to each passage whose anchor occurs in multiple documents, and group them by document."""
    anchor_stats = passage_spans.groupBy("anchor").agg(
        F.expr("min(doc_id) < max(doc_id) AS shared"),
        F.expr(f"ceil(count(*) / {PASSAGES_PER_BLOCK}) AS blocks"),
    )
    shared_spans = salted_join(
        passage_spans, anchor_stats.filter("shared").drop("shared"), ["anchor"]
    )
    block_expr = "xxhash64(anchor, pmod(xxhash64(doc_id, start), blocks)) AS block"
    anchor_expr = "if(blocks > 1, anchor, 0) AS anchor"
    passages = F.expr(
        f"collect_list(struct({block_expr}, {anchor_expr}, blocks, start, length)) AS passages"
    )
    return shared_spans.repartition("doc_id").groupBy("doc_id").agg(passages)


def _extract_passages(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    return join_sparse(texts, assignments, "doc_id").mapInArrow(
        lambda batches: map(_slice_passages, split_text_batches(batches)),
        _PASSAGE_SCHEMA,
    )


def _slice_passages(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words, (row_idx, passages) = Words.of(chunk["text"]), _flatten_lists(
        chunk["passages"]
    )
    start, length = (
        passages.field(name).to_numpy().astype(np.int64) for name in ("start", "length")
    )
    return pa.record_batch(
        {
            "block": passages.field("block"),
            "anchor": passages.field("anchor"),
            "blocks": passages.field("blocks"),
            "doc_id": chunk["doc_id"].take(row_idx),
            "start": start,
            "text": words.excerpts(words.firsts()[row_idx] + start, length),
        }
    )


def _factorize_blocks(passages: DataFrame, window: int) -> DataFrame:
    def factorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(split_text_batches(batches), "block"):
            yield from _factorize_passages(batch.sort_by("doc_id"), window).to_batches()

    sorted_passages = passages.repartition("block").sortWithinPartitions(
        "block", "doc_id", "start"
    )
    return sorted_passages.mapInArrow(factorize_batches, _PARSE_SCHEMA)


def _match_remaining_windows(unmatched: DataFrame, window: int) -> DataFrame:
    """Return a factor for each unmatched window that duplicates one from an earlier document in the same pool."""

    def match_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in iter_groups(batches, "pool"):
            content_hashes, doc_id, start = (
                pool[name].flatten().to_numpy() for name in _UNMATCHED_COLUMNS[1:]
            )
            first_idx = first_occurrences(content_hashes)
            duplicate_idx = np.flatnonzero(np.bincount(first_idx)[first_idx] > 1)
            duplicate_idx = duplicate_idx[
                np.lexsort((start[duplicate_idx], doc_id[duplicate_idx]))
            ]
            doc_id = doc_id[duplicate_idx]
            start = start[duplicate_idx].astype(np.int64)
            source_idx = first_occurrences(content_hashes[duplicate_idx])
            factors = {
                "doc_id": doc_id,
                "start": start,
                "length": np.full(len(start), window),
                "source_id": doc_id[source_idx],
                "source_start": start[source_idx],
            }
            yield pa.record_batch(factors).filter(doc_id[source_idx] < doc_id)

    return (
        unmatched.repartition("pool")
        .sortWithinPartitions("pool")
        .mapInArrow(match_windows, _FACTOR_SCHEMA)
    )


def _factorize_passages(passages: pa.RecordBatch, window: int) -> pa.Table:
    """Factorize passages, which must be sorted by ``doc_id``, against those of earlier documents.

    Returns one row per factor, plus one row per ``pool`` with the unmatched windows of multi-block anchors.
    These windows are emitted as hashes because their overlapping text would repeat each word ``window`` times.
    """
    words = Words.of(passages["text"])
    passage_idx = lengths_to_segment_ids(words.counts)
    doc_id = passages["doc_id"].to_numpy()[passage_idx]
    word_hashes = words.hashes()
    positions = concat_ranges(passages["start"].to_numpy(), words.counts)

    # Index the reference by mapping each window to its first occurrence.
    window_starts = concat_ranges(words.firsts(), words.counts - window + 1)
    content_hashes = window_hashes(word_hashes, window)[window_starts]
    source_starts = window_starts[first_occurrences(content_hashes)]
    is_duplicate = doc_id[source_starts] < doc_id[window_starts]
    start, source, length = factorize_greedily(
        word_hashes,
        words.counts,
        window_starts[is_duplicate],
        source_starts[is_duplicate],
        window,
    )
    factors = {
        "doc_id": doc_id[start],
        "start": positions[start],
        "length": length,
        "source_id": doc_id[source],
        "source_start": positions[source],
    }

    n_blocks = passages["blocks"].to_numpy()[passage_idx[window_starts]]
    is_unresolved = ~is_duplicate & (n_blocks > 1)
    window_starts = window_starts[is_unresolved]
    content_hashes = content_hashes[is_unresolved].view(np.int64)
    n_pools = (n_blocks[is_unresolved] - 1) // BLOCKS_PER_POOL + 1
    pool_ids = (
        passages["anchor"].to_numpy()[passage_idx[window_starts]]
        + content_hashes % n_pools
    )
    order = np.argsort(pool_ids, kind="stable")
    pool_offsets, pool_sizes = runs(pool_ids[order])
    unmatched = {
        "pool": pool_ids[order[pool_offsets]],
        "contents": list_column(content_hashes[order], pool_sizes),
        "doc_ids": list_column(doc_id[window_starts[order]], pool_sizes),
        "starts": list_column(
            positions[window_starts[order]].astype(np.int32), pool_sizes
        ),
    }
    return pa.concat_tables(
        [pa.table(factors), pa.table(unmatched)], promote_options="default"
    )


def factorize_greedily(
    words: np.ndarray,
    lengths: np.ndarray,
    match_starts: np.ndarray,
    source_starts: np.ndarray,
    window: int,
) -> np.ndarray:
    """Run a vectorized parse of concatenated passages and return the start, source and length of each long factor.

    ``match_starts`` holds the ascending positions found in the index, and ``source_starts`` their positions in the
    reference. Each passage's next match is extended word by word until it differs from the reference. Parsing then
    resumes at the first window that crosses the factor's end, because that window may match elsewhere in the reference.
    """
    offsets = lengths_to_offsets(lengths)
    words_remaining = np.repeat(offsets[1:], lengths) - np.arange(len(words))
    cursors = offsets[:-1]
    ends = offsets[1:]
    match_starts = np.append(match_starts, len(words))
    factors = [np.empty((3, 0), np.int64)]
    while True:
        match_idx = np.searchsorted(match_starts, cursors)
        match_idx, ends = (
            match_idx[match_starts[match_idx] < ends],
            ends[match_starts[match_idx] < ends],
        )
        if not len(match_idx):
            return np.hstack(factors)
        start = match_starts[match_idx]
        source = source_starts[match_idx]
        max_length = np.minimum(words_remaining[start], words_remaining[source])
        step = concat_ranges(0, max_length)
        is_equal = (
            words[np.repeat(start, max_length) + step]
            == words[np.repeat(source, max_length) + step]
        )
        length = np.minimum(
            max_length,
            np.minimum.reduceat(
                np.where(is_equal, len(words), step),
                lengths_to_offsets(max_length)[:-1],
            ),
        )
        factors.append(np.stack([start, source, length])[:, length >= window])
        cursors = start + np.maximum(length - window + 1, 1)


def _remove_duplicate_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words, (row_idx, spans) = Words.of(chunk["text"]), _flatten_lists(chunk["spans"])
    span_starts = words.firsts()[row_idx] + spans.field("start").to_numpy()
    is_removed = intervals_to_mask(
        span_starts, span_starts + spans.field("length").to_numpy(), len(words.starts)
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text": (
                words.without(is_removed)
                if len(row_idx)
                else chunk["text"].fill_null("")
            ),
            "n_words": words.counts,
            "n_removed": sum_segments(is_removed, words.counts),
        }
    )


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array, returning the parent row indices and the elements."""
    return (
        lengths_to_segment_ids(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )
