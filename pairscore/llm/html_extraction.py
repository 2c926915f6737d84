"""Extract the main text of web pages by removing content repeated across pages of the same host.

The token streams of a host's pages are concatenated into a suffix array. Adjacent suffixes with a long common
prefix indicate a repeated substring, and the number of distinct pages they come from is its page frequency.
Blocks covered by substrings more frequent than the page's article are boilerplate; unique text is kept.
Markup heuristics handle what repetition cannot, such as reader comments and the menu on a single-page host.
Large hosts get one suffix array per shard, and page frequencies are summed across shards.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.llm.arrays import (
    lengths_to_offsets,
    iter_groups,
    first_occurrences,
    lengths_to_segment_ids,
    runs,
)
from pairscore.llm.host_counts import (
    ALL_PAGES_HASH,
    compute_host_totals,
    pack_stream,
    read_streams,
    lookup_totals,
)
from pairscore.llm.html_blocks import HEADING_TAGS, TextBlock, ParsedPage, parse_page
from pairscore.llm.urls import extract_host
from pairscore.llm.words import sliding_reduce, window_hashes
from pairscore.operators.joins import lookup_join, shuffle_partitions
from pairscore.sources.scratch import materialize_in_buckets
from pairscore.sources.tables import repartition_small_scan

# Hosts with more HTML than this are hash-partitioned into shards, which bounds task memory without affecting results.
SHARD_BYTES = 1 << 20
# Approximate minimum number of pages per shard, regardless of page size.
MIN_SHARD_PAGES = 32

# A block whose markup differs from the article's paragraphs is inserted boilerplate once it is on this many pages
# of a host. Subheadings, quotations, lists, tables and code are exempt, as they naturally differ from paragraphs.
_INSERT_PAGES = 3
# Articles quote each other and share stock phrases, so their remaining text is boilerplate only if it meets both
# thresholds: (minimum page count, minimum fraction of pages). They are lower for text with non-paragraph markup.
_NON_PARAGRAPH_TEMPLATE_THRESHOLDS = (3, 0.5)
_PARAGRAPH_TEMPLATE_THRESHOLDS = (5, 0.8)
# Text in a container that starts within this many blocks of the headline has its weight multiplied by the bonus.
_MAX_HEADLINE_DISTANCE = 3
_HEADLINE_BONUS = 8


def extract_main_text(pages: DataFrame, min_tokens: int = 6) -> DataFrame:
    """Extract each page's article as newline-separated blocks in document order, with whitespace collapsed.

    ``min_tokens`` is the minimum length of a repeated substring. A block's tokens are its words plus two markup tokens.

    Returns one row per input row with ``page_id``, ``url``, ``text``, ``n_chars``, ``n_blocks`` (visible blocks) and
    ``n_repeated_blocks`` (dropped blocks that also occur on other pages). Null or empty ``html`` yields empty text.
    Pages with the same visible text are counted once, and pages without a parsable host are grouped as one host.
    """
    pages_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        F.xxhash64(extract_host("url")).alias("host"),
    )
    capped_bytes = F.least(
        F.coalesce(F.octet_length("html"), F.lit(0)) + 256,
        F.lit(SHARD_BYTES // MIN_SHARD_PAGES),
    )
    large_hosts_df = (
        pages_df.groupBy("host")
        .agg(F.ceil(F.sum(capped_bytes) / SHARD_BYTES).alias("shards"))
        .filter("shards > 1")
    )
    joined_df = lookup_join(pages_df, large_hosts_df, ["host"], "left")

    def parse_half(half: int) -> DataFrame:
        half_df = repartition_small_scan(
            joined_df.filter(
                f"pmod(if(shards IS NULL, host, hash(page_id, url)), 2) = {half}"
            )
        )
        # Salt with the partition id to spread identical rows. Unlike a random salt, it is stable across task retries.
        shard_expr = f"pmod(shiftright(xxhash64(page_id, url), 1) + spark_partition_id(), (shards + {half}) DIV 2)"
        parsed_schema = "page_id long, url string, host long, shards long, shard long, stream binary, layout binary"
        serialized_df = half_df.selectExpr(
            "*", f"xxhash64(host, 2 * {shard_expr} + {half}) AS shard"
        ).mapInArrow(_parse_pages, parsed_schema)
        return serialized_df.selectExpr(
            "*",
            "xxhash64(stream) AS visible",
            f"2 * monotonically_increasing_id() + {half} AS row",
        )

    # This is the only shuffle of the parsed pages. Counts from other shards are later shuffled to these buckets.
    n_buckets = shuffle_partitions(pages.sparkSession)
    parsed_df = materialize_in_buckets(
        [parse_half(0), parse_half(1)], "parsed-pages", "shard", n_buckets
    )

    def extract(shard: pa.Table, totals: pa.Table) -> pa.Table:
        streams = shard["stream"].to_pylist()
        layouts = shard["layout"].to_pylist()
        page_freqs, n_pages = _compute_block_page_frequencies(
            streams, totals, min_tokens
        )
        rows = [
            _summarize_page(_deserialize_page(*page), page_freqs[page[0]], n_pages)
            for page in zip(streams, layouts)
        ]
        return pa.table(
            [shard["page_id"], shard["url"], *map(pa.array, zip(*rows))], output_columns
        )

    output_columns = [
        "page_id",
        "url",
        "text",
        "n_chars",
        "n_blocks",
        "n_repeated_blocks",
    ]
    schema = "page_id long, url string, text string, n_chars long, n_blocks long, n_repeated_blocks long"
    pages_by_shard = parsed_df.select(
        "shard", "page_id", "url", "stream", "layout"
    ).groupBy("shard")
    return pages_by_shard.cogroup(
        compute_host_totals(parsed_df, min_tokens).groupBy("shard")
    ).applyInArrow(extract, schema)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a non-negative token array by their first ``depth`` tokens, using prefix doubling.

    Returns the start offsets in sorted order and a rank for each. Suffixes share a rank if those tokens match.
    """
    ranks, prefix_len = tokens + 1, 1
    while True:
        step = min(prefix_len, depth - prefix_len)
        rank_pairs = ranks << 32
        rank_pairs[: max(len(ranks) - step, 0)] |= ranks[step:]
        order = np.argsort(rank_pairs)
        sorted_ranks = np.cumsum(np.diff(rank_pairs[order], prepend=-1) != 0)
        prefix_len += step
        if prefix_len == depth:
            return order, sorted_ranks
        ranks[order] = sorted_ranks


def compute_token_page_frequencies(
    tokens: np.ndarray,
    page_idx: np.ndarray,
    min_tokens: int,
    totals: np.ndarray | None = None,
) -> np.ndarray:
    """Return, per token, the highest page frequency of any covering substring of ``min_tokens`` or more (minimum 1).

    A longer substring is never more frequent than its parts, so only those of exactly that length are checked.
    ``totals`` holds the host-wide frequencies, by start offset, of substrings that also occur outside these pages.
    """
    order, ranks = build_suffix_array(tokens, min_tokens)
    within_page = (
        page_idx[order]
        == np.append(page_idx, np.full(min_tokens, -1))[order + min_tokens - 1]
    )
    order = order[within_page]
    ranks = ranks[within_page]
    rank_page_pairs = np.sort(ranks << 32 | page_idx[order])
    freq_by_rank = np.bincount(rank_page_pairs[runs(rank_page_pairs)[0]] >> 32)

    freq_by_start = np.ones(min_tokens - 1 + len(tokens), np.int64)
    freq_by_start[order + min_tokens - 1] = np.maximum(
        freq_by_rank[ranks], 0 if totals is None else totals[order]
    )
    return sliding_reduce(freq_by_start, min_tokens, np.maximum)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        streams, layouts = zip(
            *(_serialize_page(parse_page(html.as_py())) for html in batch["html"])
        )
        keys = batch.select(["page_id", "url", "host", "shards", "shard"])
        yield keys.append_column("stream", pa.array(streams)).append_column(
            "layout", pa.array(layouts)
        )


def _serialize_page(page: ParsedPage) -> tuple[bytes, bytes]:
    """Serialize a page into its token stream and a JSON layout holding everything except the text."""
    stream = pack_stream(
        [f"<{block.container} <{block.path} {block.text}" for block in page.blocks]
    )
    extents = [
        (container, extent.start, extent.stop)
        for container, extent in page.extents.items()
    ]
    return stream, json.dumps([[block[1:] for block in page.blocks], extents]).encode()


def _deserialize_page(stream: bytes, layout: bytes) -> ParsedPage:
    texts = (
        line.split(b" ", 2)[2].decode() for line in zlib.decompress(stream).splitlines()
    )
    block_fields, extents = json.loads(layout)
    blocks = [
        TextBlock(text, *fields)
        for text, fields in zip(texts, block_fields, strict=True)
    ]
    return ParsedPage(
        blocks, {container: range(start, stop) for container, start, stop in extents}
    )


def _compute_block_page_frequencies(
    streams: Sequence[bytes], totals: pa.Table, min_tokens: int
) -> tuple[dict[bytes, list[int]], int]:
    """Return the page frequencies of each stream's blocks, and the host's distinct page count.

    A block's page frequency is the median over its words.
    """
    unique_streams = list(dict.fromkeys(streams))
    words, blocks_per_page = read_streams(unique_streams)
    block_idx = lengths_to_segment_ids(words.counts)
    hashes = words.hashes()

    lookup_hashes = np.append(
        ALL_PAGES_HASH, window_hashes(hashes, min_tokens).view(np.int64)
    )
    (n_host_pages,), host_freqs = np.split(lookup_totals(lookup_hashes, totals), [1])
    page_freqs = compute_token_page_frequencies(
        first_occurrences(hashes),
        lengths_to_segment_ids(blocks_per_page)[block_idx],
        min_tokens,
        host_freqs,
    )
    page_freqs[words.firsts()] = page_freqs[words.firsts() + 1] = 0
    medians = (
        np.sort(block_idx << 32 | page_freqs)[words.firsts() + (words.counts + 1) // 2]
        & 0xFFFFFFFF
    )
    medians_by_page = (
        part.tolist()
        for part in np.split(medians, lengths_to_offsets(blocks_per_page)[1:-1])
    )
    return dict(zip(unique_streams, medians_by_page)), int(
        max(np.count_nonzero(blocks_per_page), n_host_pages)
    )


def _summarize_page(
    page: ParsedPage, page_freqs: list[int], n_pages: int
) -> tuple[str, int, int, int]:
    selected_idx = _select_article_blocks(page, page_freqs, n_pages)
    text = "\n".join(page.blocks[i].text for i in selected_idx)
    n_repeated = sum(freq > 1 for freq in page_freqs) - sum(
        page_freqs[i] > 1 for i in selected_idx
    )
    return text, len(text), len(page.blocks), n_repeated


def _select_article_blocks(
    page: ParsedPage, page_freqs: list[int], n_pages: int
) -> list[int]:
    """Return the indexes of the blocks that make up the article."""
    blocks = {i: block for i, block in enumerate(page.blocks) if not block.is_furniture}
    priorities = {
        i: (bool(block.article), block.in_main)
        for i, block in blocks.items()
        if not block.is_link
    }
    max_priority = max(priorities.values(), default=None)
    weights = {
        i: len(blocks[i].text) / page_freqs[i] ** 2
        for i, priority in priorities.items()
        if priority == max_priority
    }
    if not weights:
        return []

    # The article's own page frequency is the baseline: if it was published twice, a frequency of two counts as unique.
    body_idx = _find_body_blocks(page, page_freqs, weights)
    has_article_markup = max_priority[0]
    article_freq = _weighted_mode(
        {i: page_freqs[i] for i in weights if i in body_idx}, weights
    )
    content_paths = {blocks[i].path for i in weights if page_freqs[i] <= article_freq}
    # The article's paragraphs are not inserted boilerplate, even if a few other pages carry the same article.
    prose_idx = [i for i in weights if i in body_idx and not blocks[i].in_structure]
    prose_idx = [i for i in prose_idx if blocks[i].tag == "p"] or prose_idx
    lengths = {i: len(blocks[i].text) for i in prose_idx}
    paragraph_paths = content_paths | (
        {_weighted_mode({i: blocks[i].path for i in prose_idx}, lengths)}
        if prose_idx
        else set()
    )

    def is_template(freq: int, thresholds: tuple[int, float]) -> bool:
        return freq >= max(thresholds[0], thresholds[1] * n_pages)

    def is_content(block: TextBlock, freq: int) -> bool:
        if (
            block.is_link
            and block.tag not in HEADING_TAGS
            and not (block.tag == "p" and block.path in content_paths)
        ):
            return False
        if freq <= article_freq:
            return True
        if block.tag == "h1" or (block.path in content_paths and block.tag != "div"):
            return not is_template(
                freq,
                (
                    _PARAGRAPH_TEMPLATE_THRESHOLDS
                    if has_article_markup
                    else _NON_PARAGRAPH_TEMPLATE_THRESHOLDS
                ),
            )
        if (
            freq >= _INSERT_PAGES
            and block.path not in paragraph_paths
            and not block.in_structure
        ):
            return False
        return has_article_markup and not is_template(
            freq, _NON_PARAGRAPH_TEMPLATE_THRESHOLDS
        )

    if not has_article_markup and is_template(
        article_freq, _PARAGRAPH_TEMPLATE_THRESHOLDS
    ):
        return []
    return [
        i
        for i, block in blocks.items()
        if i in body_idx and is_content(block, page_freqs[i])
    ]


def _find_body_blocks(
    page: ParsedPage, page_freqs: list[int], weights: dict[int, float]
) -> set[int]:
    """Return the block indexes of the highest-weighted article element (or container, if none) and its headline."""
    blocks = page.blocks
    h1_idx = [
        i
        for i, block in enumerate(blocks)
        if block.tag == "h1" and not block.is_furniture
    ]
    headline_idx = min(
        h1_idx, key=lambda i: (i not in weights, page_freqs[i]), default=None
    )
    if headline_idx is not None and page_freqs[headline_idx] > _weighted_mode(
        {i: page_freqs[i] for i in weights}, weights
    ):
        headline_idx = None

    def follows_headline(block: TextBlock) -> bool:
        extent = page.extents[block.container]
        return (
            headline_idx is not None
            and extent.start - _MAX_HEADLINE_DISTANCE < headline_idx < extent.stop
            and block.tag != "h1"
        )

    boosted_weights = {
        i: weight * (_HEADLINE_BONUS if follows_headline(blocks[i]) else 1)
        for i, weight in weights.items()
    }
    if article := _weighted_mode(
        {i: blocks[i].article for i in weights}, boosted_weights
    ):
        return {
            i
            for i, block in enumerate(blocks)
            if block.article == article or i == headline_idx
        }
    extent = page.extents[
        _weighted_mode({i: blocks[i].container for i in weights}, boosted_weights)
    ]
    return set(
        range(
            extent.start if headline_idx is None else min(extent.start, headline_idx),
            extent.stop,
        )
    )


def _weighted_mode(values: dict[int, int], weights: dict[int, float]) -> int:
    """Return the value with the highest total block weight, breaking ties by first occurrence."""
    totals: Counter = Counter()
    for i, value in values.items():
        totals[value] += weights[i]
    return max(totals, key=totals.get)
