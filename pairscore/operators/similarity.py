"""Approximate similarity search over paper abstracts, without an all-pairs comparison.

Both searches use weighted MinHash: each hash samples one of an abstract's buckets, favouring those
with higher weights, so that similar abstracts tend to get the same hash. The hashes are only used
to generate candidates. Every returned cosine similarity is exact; for ids with multiple rows it is
the maximum over all pairs of their rows.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.concurrency import run_concurrently
from pairscore.functions import vectors
from pairscore.functions.codebook import Codebook
from pairscore.functions.text import has_words, sql_string
from pairscore.operators.joins import grid_join, salted_join, shuffle_partitions
from pairscore.operators.pairs import attach_endpoints, papers_named_by
from pairscore.operators.ranking import top_per_group
from pairscore.operators.sampling import range_partition_deterministically
from pairscore.sources.scratch import Scratch, materialize
from pairscore.sources.tables import PAIR_KEY
from pairscore.tasks import (
    SparseRows,
    add_product,
    matrix_to_list_array,
    run_starts,
    sparse_matrix,
    uniform,
)

# Sort orders per pass of the neighbour search, and MinHash values in each sort key.
_NUM_SORT_ORDERS = 8
_HASHES_PER_SORT_ORDER = 4
# The block size doubles each pass until the cosine matrix takes 32 MB. Later passes only change the sort orders.
_LARGEST_BLOCK = 2_048
# The search fails after this many consecutive passes at the maximum block size without improvement.
_FRUITLESS_PASSES = 8
# Number of probe papers whose exact neighbours are computed to estimate search quality.
_NUM_PROBES = 128
# Cosines are rounded to remove floating-point noise, so that duplicate abstracts tie.
_DIGITS = 12
_COSINE_SCHEMA = "src_id string, dst_id string, cosine double"


def similar_pairs(
    prepared_papers: DataFrame, threshold: float = 0.97, recall: float = 0.97
) -> DataFrame:
    """Return the unordered id pairs (``id_a`` < ``id_b``) whose ``cosine`` is at least ``threshold``.

    Each such pair is found with probability at least ``recall``, and in practice nearly always.
    Identical abstracts are deduplicated before the search, and their pairs are always found.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    with Scratch(prepared_papers.sparkSession, "similar") as scratch:
        digest = (
            "concat_ws('-', hex(xxhash64(slots, values)), hex(xxhash64(values, slots)))"
        )
        abstracts = scratch.materialize(
            _unit_vectors(_weights(prepared_papers)).selectExpr(
                "*", f"{digest} AS text"
            )
        )
        distinct_texts = abstracts.select("text", "slots", "values").dropDuplicates(
            ["text"]
        )
        # Use a compact surrogate key, since a text's id is repeated for every band and collision.
        texts_with_ids = distinct_texts.withColumn(
            "id", F.monotonically_increasing_id()
        )
        texts = scratch.materialize(
            _with_lsh_bands(texts_with_ids, abstracts.count(), threshold, recall)
        )

        text_bands = texts.selectExpr("explode(bands) AS band", "id")
        shared_bands = scratch.materialize(
            text_bands.groupBy("band").count().filter("count > 1").select("band")
        )
        colliding_texts = scratch.materialize(
            salted_join(text_bands, shared_bands, ["band"], "left_semi")
        )
        collisions = grid_join(
            colliding_texts.toDF("band", "src_id"),
            colliding_texts.toDF("band", "dst_id"),
            ["band"],
        )
        candidates = scratch.materialize(
            collisions.filter("src_id < dst_id").select(*PAIR_KEY).distinct()
        )

        paper_texts = salted_join(
            abstracts.selectExpr("text", "id AS owner"),
            texts.select("text", "id"),
            ["text"],
        )
        text_to_paper = scratch.materialize(paper_texts.select("id", "owner"))
        duplicate_pairs = (
            text_to_paper.groupBy("id")
            .count()
            .filter("count > 1")
            .selectExpr("id", "id", "1D")
        )
        candidates = scratch.materialize(
            _prune_by_cosine_bound(candidates, texts, threshold)
        )
        matches = scratch.materialize(
            _compute_pair_cosines(candidates, texts)
            .filter(F.col("cosine") >= threshold)
            .union(duplicate_pairs)
        )
        text_to_paper = scratch.materialize(
            papers_named_by(matches, text_to_paper).distinct()
        )
        with_source = salted_join(
            text_to_paper.toDF("src_id", "one"), matches, ["src_id"]
        ).drop("src_id")
        paper_pairs = grid_join(
            with_source, text_to_paper.toDF("dst_id", "other"), ["dst_id"]
        ).filter("one != other")
        grouped_pairs = paper_pairs.groupBy(
            F.expr("least(one, other) AS id_a"), F.expr("greatest(one, other) AS id_b")
        )
        return materialize(
            grouped_pairs.agg(F.expr("max(cosine) AS cosine")), "similar-pairs"
        )


def nearest_neighbours(
    prepared_papers: DataFrame, keep: int = 10, quality: float = 0.95, block: int = 256
) -> DataFrame:
    """Return up to ``keep`` approximate nearest neighbours per ``id`` with ``cosine`` above 0, ranked by ``place``.

    Sorting by a few MinHash values places similar abstracts close together. The sorted table is split into
    blocks of ``block`` rows, which avoids skew from large buckets or groups of duplicates, and rows are compared
    within each block. Passes repeat with new sort orders and larger blocks until the cosine sum for the probe
    papers reaches ``quality`` times that of their exact neighbours, which are computed by a full scan.
    The number of passes is unbounded. A ``RuntimeError`` is raised if they stop improving below that target.
    The result is deterministic for the same papers and number of shuffle partitions.
    """
    with Scratch(prepared_papers.sparkSession, "neighbours") as scratch:
        weights = scratch.materialize(_weights(prepared_papers), compression="zstd")
        abstracts = _unit_vectors(weights)
        duplicate_ids = abstracts.groupBy("id").count().filter("count > 1")
        duplicate_counts, neighbours = run_concurrently(
            prepared_papers.sparkSession,
            [
                partial(scratch.materialize, duplicate_ids),
                partial(_search_neighbours, weights, keep, quality, block, scratch),
            ],
        )
        # Recompute cosines for pairs with a duplicate id, since a block may have held only some of that id's rows.
        pairs_with_counts = attach_endpoints(
            neighbours.select(*PAIR_KEY), duplicate_counts, how="left"
        )
        pairs_to_rescore = scratch.materialize(
            pairs_with_counts.filter(
                "coalesce(count_from, count_to) IS NOT NULL"
            ).select(*PAIR_KEY)
        )
        rescored = (
            _compute_pair_cosines(pairs_to_rescore, abstracts)
            .groupBy(*PAIR_KEY)
            .max("cosine")
        )
        reranked = _top_k_per_source(
            neighbours.drop("place").union(rescored).repartition("src_id"), keep
        )
        return materialize(
            reranked.selectExpr(
                "src_id AS id", "dst_id AS neighbour_id", "place", "cosine"
            ),
            "neighbours",
        )


def _search_neighbours(
    weights: DataFrame, keep: int, quality: float, block: int, scratch: Scratch
) -> DataFrame:
    abstracts = _unit_vectors(weights)
    codebook = Codebook.fit(weights)
    encoded = _unit_vectors(
        weights.withColumn("coded", codebook.encode()), "coded", "length"
    )
    probes = _sample_probes(abstracts)
    is_probe = (
        f"src_id IN ({', '.join(['NULL', *map(sql_string, probes['id'].to_pylist())])})"
    )

    def run_pass(seed: int, previous: DataFrame | None = None) -> DataFrame:
        min_hashes = _weighted_min_hashes(
            _NUM_SORT_ORDERS * _HASHES_PER_SORT_ORDER, power=3, seed=seed
        )
        # Sorting counts and samples its input first, so cache the hashes to avoid recomputing them.
        hashed = encoded.withColumn("picks", min_hashes).persist()
        candidates = _compare_in_blocks(
            hashed, codebook, keep, min(block << seed, _LARGEST_BLOCK), seed
        )
        try:
            return scratch.materialize(
                _top_k_per_source(
                    (
                        candidates
                        if previous is None
                        else candidates.union(previous.drop("place"))
                    ),
                    keep,
                )
            )
        finally:
            hashed.unpersist()

    compute_exact_sum = partial(
        _cosine_sum,
        _top_k_per_source(_compare_with_probes(abstracts, probes, keep), keep),
    )
    exact_sum, neighbours = run_concurrently(
        abstracts.sparkSession, [compute_exact_sum, partial(run_pass, 0)]
    )
    num_passes = 1
    stalled_passes = 0
    current_sum = _cosine_sum(neighbours.filter(is_probe))
    while current_sum < quality * exact_sum and not math.isclose(
        current_sum, exact_sum
    ):
        if stalled_passes == _FRUITLESS_PASSES:
            raise RuntimeError(
                f"After {num_passes} passes the neighbours reach {current_sum / exact_sum:.1%} of the best."
            )
        neighbours = run_pass(num_passes, neighbours)
        previous_sum = current_sum
        current_sum = _cosine_sum(neighbours.filter(is_probe))
        stalled_passes = (
            stalled_passes + 1
            if math.isclose(current_sum, previous_sum)
            and block << num_passes >= _LARGEST_BLOCK
            else 0
        )
        num_passes += 1
    return neighbours


def _sample_probes(abstracts: DataFrame) -> pa.Table:
    """Collect the rows with the lowest hashes, finding the cutoff first so each task does not send a full sample."""
    row_hash = F.xxhash64("id", "values")
    (cutoff,) = (
        abstracts.select(row_hash.alias("rank"))
        .orderBy("rank")
        .limit(_NUM_PROBES)
        .agg(F.max("rank"))
        .first()
    )
    rows = (
        abstracts.filter(row_hash <= F.lit(cutoff))
        .orderBy(row_hash)
        .limit(_NUM_PROBES)
        .collect()
    )
    schema = pa.schema(
        {
            "id": pa.string(),
            "slots": pa.list_(pa.int32()),
            "values": pa.list_(pa.float64()),
        }
    )
    return pa.Table.from_pylist([row.asDict() for row in rows], schema)


def _weights(prepared_papers: DataFrame) -> DataFrame:
    """Return ``id``, ``slots``, ``weights`` and ``length`` for every abstract with words and a non-zero norm."""
    norm = F.when(has_words("abstract_tokens"), vectors.length("tf_idf"))
    # The generator blocks predicate pushdown, which would preprocess every paper a second time.
    with_norm = prepared_papers.filter("id IS NOT NULL").select(
        "id", "tf_idf", F.explode(F.array(norm)).alias("length")
    )
    unpacked = with_norm.withColumns(
        {"slots": vectors.slots("tf_idf"), "weights": vectors.values("tf_idf")}
    )
    return unpacked.filter("length > 0").select("id", "slots", "weights", "length")


def _unit_vectors(weights: DataFrame, *keep: str) -> DataFrame:
    """Return ``id``, ``slots``, the L2-normalised weights as ``values``, and the columns in ``keep``."""
    return weights.selectExpr(
        "id", "slots", "transform(weights, weight -> weight / length) AS values", *keep
    )


def _prune_by_cosine_bound(
    pairs: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Drop pairs that cannot reach the threshold, using a 256-bit bitmap of one text's slots instead of its vector.

    The cosine is bounded above by the norm of one unit vector restricted to the slots of the other.
    """
    bitmap_word = "aggregate(slots, 0L, (bits, slot) -> if(slot DIV 64 % 4 = at, bits | shiftleft(1L, slot), bits))"
    bitmaps = texts.selectExpr(
        "id", f"transform(sequence(0, 3), at -> {bitmap_word}) AS map"
    )
    joined = attach_endpoints(pairs, bitmaps, texts.select("id", "slots", "values"))
    in_bitmap = "getbit(map_from[int(slot DIV 64 % 4)], slot % 64)"
    squares = (
        f"zip_with(slots_to, values_to, (slot, value) -> {in_bitmap} * value * value)"
    )
    return joined.filter(
        vectors.array_sum(F.expr(squares)) >= threshold**2 - 1e-9
    ).select(*PAIR_KEY)


def _compute_pair_cosines(pairs: DataFrame, unit_vectors: DataFrame) -> DataFrame:
    """For materialized pairs, compute the ``cosine`` of every combination of the two ids' distinct vectors.

    An id may appear in many pairs and also have many vectors, so both joins salt both sides.
    """
    referenced_vectors = (
        papers_named_by(pairs, unit_vectors)
        .selectExpr("id", "slots", "values")
        .distinct()
    )
    # Salts are derived from scalar columns, so add a hash that distinguishes vectors with the same id.
    weights = referenced_vectors.selectExpr(
        "id", "xxhash64(slots, values)", "map_from_arrays(slots, values)"
    )
    with_source = grid_join(
        pairs, weights.toDF("src_id", "text_from", "weights_from"), ["src_id"]
    )
    joined = grid_join(
        with_source, weights.toDF("dst_id", "text_to", "weights_to"), ["dst_id"]
    )
    return joined.select(
        *PAIR_KEY,
        F.round(vectors.dot("weights_from", "weights_to"), _DIGITS).alias("cosine"),
    )


def _weighted_min_hashes(num_hashes: int, power: int, seed: int) -> Column:
    """Sample ``num_hashes`` slots per row, each with probability proportional to its value raised to ``power``."""

    def compute_signatures(slots: pa.Array, values: pa.Array) -> pa.Array:
        rows = SparseRows.from_arrow(slots, values)
        row_offsets = np.cumsum(rows.lengths) - rows.lengths
        all_slots = np.arange(rows.slots.max() + 1)
        inverse_rates = (1 / np.maximum(rows.values**power, 1e-30)).astype(np.float32)
        signatures = np.empty((len(row_offsets), num_hashes), np.int32)
        for hash_index in range(num_hashes):
            exponential_draws = (
                -np.log1p(-uniform(all_slots, seed, hash_index)).astype(np.float32)[
                    rows.slots
                ]
                * inverse_rates
            )
            # Positive floats sort like their bit patterns, so the minimum holds the slot with the smallest draw.
            packed = (
                exponential_draws.view(np.int32).astype(np.int64) << 32 | rows.slots
            )
            signatures[:, hash_index] = (
                np.minimum.reduceat(packed, row_offsets) & 0xFFFFFFFF
            )
        return matrix_to_list_array(signatures)

    return F.arrow_udf(compute_signatures, "array<int>")("slots", "values")


def _with_lsh_bands(
    texts: DataFrame, approx_count: int, threshold: float, recall: float
) -> DataFrame:
    """Add ``bands``, LSH keys such that two texts at the threshold share one with probability at least ``recall``.

    Their squared weights are distributions at most ``distance`` apart, which gives a lower bound on the
    probability of a hash collision. Hashes per band grow with the number of texts to keep false positives rare.
    """
    distance = math.sqrt(1 - threshold**2)
    band_size = max(3, round(math.log10(approx_count + 1)))
    collision_prob = ((1 - distance) / (1 + distance)) ** band_size
    num_bands = (
        math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)) if distance else 1
    )
    band_keys = f"transform(sequence(0, {num_bands - 1}), band -> xxhash64(band, slice(picks, band * {band_size} + 1, {band_size})))"
    hashed = texts.withColumn(
        "picks", _weighted_min_hashes(num_bands * band_size, power=2, seed=0)
    )
    return hashed.selectExpr(*texts.columns, f"{band_keys} AS bands")


def _compare_in_blocks(
    hashed: DataFrame, codebook: Codebook, keep: int, block: int, seed: int
) -> DataFrame:
    """Find each row's nearest neighbours within its block, for each sort order derived from ``picks``.

    Every sort order shuffles all vectors, so they are shuffled encoded (``coded``) and then normalised by ``length``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, block)
            for batch in batches
            for start in range(0, len(batch), block)
        ):
            rows = codebook.decode(chunk["coded"])
            rows = rows._replace(
                values=rows.values / np.repeat(chunk["length"].to_numpy(), rows.lengths)
            )
            is_shared = np.bincount(rows.slots) > 1
            entry_mask = is_shared[rows.slots]
            dense = np.zeros((len(chunk), is_shared.sum()))
            dense[
                rows.row_of_entry()[entry_mask],
                np.cumsum(is_shared)[rows.slots[entry_mask]] - 1,
            ] = rows.values[entry_mask]
            yield _top_k_from_matrix(chunk["id"], chunk["id"], dense @ dense.T, keep)

    hash_exprs = (
        f"picks[ordering * {_HASHES_PER_SORT_ORDER} + {i}]"
        for i in range(_HASHES_PER_SORT_ORDER)
    )
    key_parts = (
        f"lpad(hex({expr}), 8, '0')"
        for expr in (f"{next(hash_exprs)} * {_NUM_SORT_ORDERS} + ordering", *hash_exprs)
    )
    sort_key = f"concat({', '.join(key_parts)}, hex(xxhash64({seed}, ordering, id, values))) AS key"
    replicated = hashed.selectExpr(
        "*", f"explode(sequence(0, {_NUM_SORT_ORDERS - 1})) AS ordering"
    )
    keyed = replicated.selectExpr("id", "coded", "length", sort_key)
    ordered = range_partition_deterministically(
        keyed, "key", shuffle_partitions(hashed.sparkSession)
    )
    return ordered.drop("key").mapInArrow(compare, _COSINE_SCHEMA)


def _compare_with_probes(
    abstracts: DataFrame, probes: pa.Table, keep: int
) -> DataFrame:
    """Scan all abstracts and return each probe's nearest neighbours within every batch."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, slots, values = (column.combine_chunks() for column in probes.columns)
        probe_rows = SparseRows.from_arrow(slots, values)
        for batch in batches:
            rows = SparseRows.from_arrow(batch["slots"], batch["values"])
            dense = np.zeros(
                (max(probe_rows.slots.max(), rows.slots.max()) + 1, len(ids))
            )
            dense[probe_rows.slots, probe_rows.row_of_entry()] = probe_rows.values
            sparse = sparse_matrix(rows.row_of_entry(), rows.slots, rows.values)
            yield _top_k_from_matrix(
                ids,
                batch["id"],
                add_product(np.zeros((len(batch), len(ids))), sparse, dense).T,
                keep,
            )

    return abstracts.mapInArrow(compare, _COSINE_SCHEMA)


def _top_k_from_matrix(
    ids: pa.Array, candidate_ids: pa.Array, cosines: np.ndarray, keep: int
) -> pa.RecordBatch:
    """Return the top ``keep`` distinct neighbours for each row of a cosine matrix, excluding self-matches."""
    encoded_ids = candidate_ids.dictionary_encode()
    candidate_ids = encoded_ids.dictionary
    codes = encoded_ids.indices.to_numpy()
    if len(candidate_ids) < len(codes):
        order = np.argsort(codes)
        cosines = np.maximum.reduceat(
            cosines[:, order], run_starts(codes[order]), axis=1
        )
    self_indices = pc.index_in(ids, candidate_ids).fill_null(-1).to_numpy()
    cosines[self_indices >= 0, self_indices[self_indices >= 0]] = 0
    top_indices = np.argpartition(-cosines, min(keep, len(candidate_ids)) - 1, axis=1)[
        :, :keep
    ]
    top_cosines = np.take_along_axis(cosines, top_indices, axis=1).round(_DIGITS)
    positive_indices = np.nonzero(top_cosines > 0)
    return pa.record_batch(
        [
            ids.take(positive_indices[0]),
            candidate_ids.take(top_indices[positive_indices]),
            top_cosines[positive_indices],
        ],
        [*PAIR_KEY, "cosine"],
    )


def _top_k_per_source(candidates: DataFrame, keep: int) -> DataFrame:
    deduplicated = candidates.groupBy(*PAIR_KEY).agg(F.expr("max(cosine) AS cosine"))
    return top_per_group(deduplicated, ["src_id"], "cosine", "dst_id", keep)


def _cosine_sum(neighbours: DataFrame) -> float:
    return neighbours.agg(F.sum("cosine")).first()[0] or 0.0
