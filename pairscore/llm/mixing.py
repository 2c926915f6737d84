"""Mix sources to target weights, using subset sum to fit whole documents to each source's word budget."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairscore.llm.arrays import split_text_batches
from pairscore.llm.documents import join_numeric_lookup, deduplicate_by_id
from pairscore.llm.words import Words
from pairscore.operators.joins import shuffle_partitions
from pairscore.sources.scratch import Scratch, materialize

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Each source gets a weight and the resulting table is broadcast, so higher-cardinality columns are rejected.
MAX_SOURCES = 500_000
# Number of words in a budget to reserve for the knapsack solver, tried in order until the fit is exact.
_RESERVE_SIZES = (1 << 11, 1 << 14, 1 << 17, 1 << 20)
_RANDOM_KEY_RANGE = 1 << 40


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A document's ``size`` is its word count. A budget of ``total_share`` times the total word count is split
    across sources by weight. Each ``target`` is capped at ``max_repeats`` times its ``source_size``, and the
    excess is redistributed. ``weights`` is either a mapping from ``source`` to weight (0 if missing) or a
    function that returns the weights for the list of all sources, sorted by code point with null last.

    Each source is repeated in full as many times as fits its target. For the remainder, ``fit_budget`` sets how
    many documents of each size get an extra copy, and a seeded hash of the id selects them.

    Returns one row per document after ``deduplicate_by_id``: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``, ``copies`` and ``taken`` (total words across copies). Null is a separate source. Documents with no
    words are included only in full passes over their source. The result is independent of partitioning.
    """
    if total_share < 0 or max_repeats < 1:
        raise ValueError(
            "total_share must not be negative, and max_repeats must be at least 1."
        )
    with Scratch(documents.sparkSession, "mix") as scratch:
        doc_sizes = scratch.materialize(
            _compute_document_sizes(
                deduplicate_by_id(documents.select("doc_id", "text", "source"))
            )
        )
        budgets = F.broadcast(
            _compute_source_budgets(doc_sizes, weights, total_share, max_repeats)
        )
        doc_sizes = doc_sizes.join(budgets, F.col("source").eqNullSafe(F.col("name")))

        size_histograms = (
            doc_sizes.groupBy("source_id", "rest", "size").count().groupBy("source_id")
        )
        quotas = size_histograms.applyInArrow(
            lambda sizes: _compute_quotas(sizes, seed),
            "source_id long, size long, quota long",
        )
        copies = F.col("passes") + F.col("chosen").cast("long")
        plan = _sample_by_quota(doc_sizes, quotas, seed).withColumn("copies", copies)
        columns = (
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            "size * copies AS taken",
        )
        return materialize(plan.selectExpr(*columns), "mix")


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document's row, unchanged, as many times as the plan's ``copies`` specifies."""
    docs_with_copies = join_numeric_lookup(
        deduplicate_by_id(documents).select("doc_id", F.struct("*").alias("row")),
        plan.filter("copies > 0").select("doc_id", "copies"),
        "doc_id",
    )
    return docs_with_copies.select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total_share: float, max_repeats: int
) -> list[Fraction]:
    """Allocate the word budget by weight in exact arithmetic, starting with the sources that hit their cap first."""
    if len(weights) != len(sizes) or min(weights, default=0) < 0:
        raise ValueError("Every source needs a weight that is not negative.")
    weights, targets = [Fraction(weight) for weight in weights], [Fraction(0)] * len(
        sizes
    )
    remaining_words = Fraction(total_share) * sum(sizes)
    remaining_weight = sum(weights)
    for source in sorted(
        np.flatnonzero(weights), key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            remaining_words * weights[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive size to select, up to ``counts``, to get closest to the budget.

    All of the budget except a reserve is allocated proportionally, which preserves the source's length
    distribution and keeps the knapsack table small regardless of source size. The knapsack fills the remainder.
    """
    candidates = []
    for reserve in _RESERVE_SIZES:
        base_counts = _allocate_proportionally(sizes, counts, max(budget - reserve, 0))
        candidates.append(
            base_counts
            + bounded_knapsack(
                sizes, counts - base_counts, budget - int(base_counts @ sizes), seed
            )
        )
        if candidates[-1] @ sizes == budget or reserve >= budget:
            break
    return min(candidates, key=lambda allocation: abs(allocation @ sizes - budget))


def bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, target: int, seed: int = 0
) -> np.ndarray:
    """Return the item counts, up to ``counts``, whose total size is closest to the target. Ties go to the lower total.

    Items of each size are split into bundles of 1, 2, 4, ..., which can sum to any count. The DP table records the
    bundle that first reached each total. Totals above twice the target are worse than selecting nothing.
    """
    bundles = []
    for size_index, max_count in enumerate(
        np.minimum(counts, 2 * target // sizes).tolist()
    ):
        for power in range(max_count.bit_length()):
            bundles.append((size_index, min(1 << power, max_count - (1 << power) + 1)))

    reachable = np.arange(2 * target + 1) == 0
    backpointers = np.zeros(2 * target + 1, np.int32)
    for bundle_index in np.random.default_rng(seed).permutation(len(bundles)):
        size_index, num_items = bundles[bundle_index]
        bundle_size = sizes[size_index] * num_items
        new_totals = bundle_size + np.flatnonzero(
            reachable[:-bundle_size] & ~reachable[bundle_size:]
        )
        reachable[new_totals], backpointers[new_totals] = True, bundle_index
        if reachable[target]:
            break

    totals = np.flatnonzero(reachable)
    allocation = np.zeros(len(sizes), np.int64)
    total = totals[np.argmin(np.abs(totals - target))]
    while total:
        size_index, num_items = bundles[backpointers[total]]
        allocation[size_index] += num_items
        total -= sizes[size_index] * num_items
    return allocation


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate documents proportionally within the budget, carrying rounding remainders to the next smaller size."""
    allocation = np.zeros(len(sizes), np.int64)
    total_words = int(sizes @ counts)
    cumulative_words = 0
    allocated_words = 0
    for size_index in np.argsort(-sizes):
        size = int(sizes[size_index])
        count = int(counts[size_index])
        cumulative_words += size * count
        allocation[size_index] = min(
            count, (cumulative_words * budget // total_words - allocated_words) // size
        )
        allocated_words += size * int(allocation[size_index])
    return allocation


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            yield chunk.drop_columns("text").append_column(
                "size", pa.array(Words.of(chunk["text"]).counts)
            )

    texts = documents.select("doc_id", F.col("source").cast("string"), "text")
    return texts.mapInArrow(count_words, "doc_id long, source string, size long")


def _compute_source_budgets(
    doc_sizes: DataFrame, weights: Weights, total_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target, split into full ``passes`` and a remainder in words (``rest``)."""
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix may have at most {MAX_SOURCES} sources.")
    totals.sort(key=lambda row: (row.source is None, row.source))
    names = [name for name, _ in totals]
    sizes = [size for _, size in totals]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(sizes, source_weights, total_share, max_repeats)
    splits = [divmod(round(target), size or 1) for target, size in zip(targets, sizes)]
    passes, remainders = np.array(splits, np.int64).reshape(-1, 2).T
    budgets = {
        "source_id": np.arange(len(names)),
        "name": pa.array(names, pa.string()),
        "source_size": np.array(sizes, np.int64),
        "target": np.array(targets, float),
        "passes": passes,
        "rest": remainders,
    }
    return doc_sizes.sparkSession.createDataFrame(pa.table(budgets))


def _compute_quotas(size_histogram: pa.Table, seed: int) -> pa.Table:
    """Compute per-size quotas for one source. A source of n words has fewer than sqrt(2n) distinct sizes."""
    size_histogram = size_histogram.sort_by("size")
    sizes = size_histogram["size"].to_numpy()
    counts = size_histogram["count"].to_numpy()
    quotas = np.zeros(len(sizes), np.int64)
    has_words = sizes > 0
    quotas[has_words] = fit_budget(
        sizes[has_words], counts[has_words], size_histogram["rest"][0].as_py(), seed
    )
    return pa.table(
        {"source_id": size_histogram["source_id"], "size": sizes, "quota": quotas}
    )


def _sample_by_quota(doc_sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Flag as ``chosen`` the ``quota`` documents with the lowest random keys for each source and size.

    Keys are split into range buckets that are ranked separately, so no task sorts all documents of a common size.
    """
    stratum_keys = ["source_id", "size"]
    bucket_keys = ["source_id", "size", "band"]
    keyed_docs = doc_sizes.withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_RANDOM_KEY_RANGE))
    )
    keyed_docs = keyed_docs.withColumn(
        "band",
        F.expr(
            f"draw * {4 * shuffle_partitions(doc_sizes.sparkSession)} DIV {_RANDOM_KEY_RANGE}"
        ),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy(*stratum_keys).orderBy("band")
    ) - F.col("count")
    bucket_counts = keyed_docs.groupBy(*bucket_keys).count().join(quotas, stratum_keys)
    bucket_quotas = bucket_counts.select(
        *bucket_keys, (F.col("quota") - bucket_offset).alias("quota")
    )
    rank = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw", "doc_id")
    )
    return keyed_docs.join(
        bucket_quotas.repartition(*bucket_keys), bucket_keys
    ).withColumn("chosen", rank <= F.col("quota"))
