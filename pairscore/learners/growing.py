"""Train decision trees on high-dimensional sparse vectors, with one Spark aggregation per level.

Spark ML's trainer stores every example densely, taking 40 kB for 10,005 features. Here the cached examples
stay sparse. Each task builds histograms by node and bin, the histograms are shuffled by node and feature,
and only the best splits are collected to the driver. For deep trees, the examples of each small node are
then grouped, and a single task trains that subtree locally with the same split criterion.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions import vectors
from pairscore.learners.histograms import (
    CHUNK_ROWS,
    Bins,
    Histogram,
    NodeRouter,
    Splits,
    aggregate_histograms,
    find_best_splits,
)
from pairscore.operators.sampling import is_sampled, with_sampling_keys
from pairscore.tasks import (
    SparseRows,
    broadcast,
    matrix_to_list_array,
    pack_sorted,
    run_starts,
    uniform,
    unpack_sorted,
)

# As in Spark ML, bin boundaries come from a sample of about this size. All examples are still binned and counted.
BINNING_SAMPLE_SIZE = 10_000
# A subtree with at most this many examples is trained in a single task, if that saves enough passes.
SUBTREE_ROWS = 65_536
# Each task shuffles one histogram per level, so prefer large partitions once all cores are in use.
MIN_TASK_ROWS = 16_384
_FULL_TASK_ROWS = 524_288
_TOP_LEVELS = 3
_MAX_KEYS_PER_FLUSH = 1 << 21
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


class Growth(NamedTuple):
    """Hyperparameters for a random forest if ``bagged``, boosted trees if ``step_size`` is set, or a single tree."""

    max_depth: int
    max_bins: int
    seed: int
    trees: int = 1
    bagged: bool = False
    step_size: float | None = None
    subsample: float = 1.0

    def tree_weight(self, tree_id: int) -> float:
        """Return the weight applied to a tree's output."""
        return self.step_size if self.step_size and tree_id else 1.0


class _ExampleChunk(NamedTuple):
    """A chunk of examples with their sparse entries, per-tree sample weights and target powers (from the 0th)."""

    batch: pa.RecordBatch
    owners: np.ndarray
    cells: np.ndarray
    weights: np.ndarray
    powers: np.ndarray


class _TrainingStage(NamedTuple):
    """Trees trained together: a whole forest, or the next boosted tree after the ``earlier`` ones."""

    growth: Growth
    bins: Bins
    earlier: tuple[np.ndarray, ...]

    def chunks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_ExampleChunk]:
        routers = [NodeRouter(nodes, self.bins) for nodes in self.earlier]
        for batch in (
            source.slice(i, CHUNK_ROWS)
            for source in batches
            for i in range(0, len(source), CHUNK_ROWS)
        ):
            entries = self.bins.unpack(batch["cells"])
            label = batch["label"].to_numpy()
            rows = np.arange(len(batch))
            powers = [np.ones(len(batch)), label]
            if self.growth.step_size:
                sign, margin = 2 * label - 1, 0
                for tree_id, (nodes, router) in enumerate(zip(self.earlier, routers)):
                    sums = nodes["sums"][router.leaves(*entries, rows, 0 * rows)]
                    margin += self.growth.tree_weight(tree_id) * sums[:, 1] / sums[:, 0]
                target = (
                    4 * sign / (1 + np.exp(2 * sign * margin)) if self.earlier else sign
                )
                powers[1:] = target, target**2
            yield _ExampleChunk(batch, *entries, self._weights(batch), np.stack(powers))

    def counts(
        self, chunks: Iterable[_ExampleChunk], nodes: np.ndarray, frontier: np.ndarray
    ) -> Iterator[Histogram]:
        """Yield one histogram count per tree and candidate feature entry, indexing nodes by position in ``frontier``.

        Forests subsample features: each level permutes them, and each node takes a random wraparound window of those.
        """
        router = NodeRouter(nodes, self.bins)
        frontier_index = np.full(len(nodes), -1)
        num_features = len(self.bins.zero)
        frontier_index[frontier] = np.arange(len(frontier))
        paths = nodes["path"][frontier]
        seed = self.growth.seed
        num_cells = len(self.bins.slot)
        feature_rank = np.argsort(
            uniform(np.arange(num_features), seed, 1, int(paths[0]).bit_length())
        )[self.bins.slot]
        window_start = (
            uniform(paths + (nodes["tree"][frontier].astype(np.int64) << 32), seed, 2)
            * num_features
        ).astype(int)
        window_size = math.ceil(math.sqrt(num_features))
        for _, entry_rows, cells, weights, powers in chunks:
            rows, trees = np.nonzero(weights)
            node = frontier_index[router.leaves(entry_rows, cells, rows, trees)]
            rows, trees, node = (column[node >= 0] for column in (rows, trees, node))
            if self.growth.bagged and self.growth.trees > 1:
                keys = (
                    entry_rows * 2 * num_features + feature_rank[cells]
                ) * num_cells + cells
                wrapped_keys = (
                    keys[feature_rank[cells] < window_size] + num_features * num_cells
                )
                keys, cells = np.divmod(np.sort(np.r_[keys, wrapped_keys]), num_cells)
                start, end = (
                    np.searchsorted(
                        keys, rows * 2 * num_features + window_start[node] + offset
                    )
                    for offset in (0, window_size)
                )
            else:
                row_offsets = np.searchsorted(entry_rows, np.arange(len(weights) + 1))
                start = row_offsets[rows]
                end = row_offsets[rows + 1]
            sizes = end - start
            entry_indices = np.arange(sizes.sum()) + np.repeat(
                end - np.cumsum(sizes), sizes
            )
            sums = np.repeat(powers.take(rows, 1) * weights[rows, trees], sizes, axis=1)
            yield np.repeat(node * num_cells, sizes) + cells[entry_indices], sums

    def _weights(self, batch: pa.RecordBatch) -> np.ndarray:
        config = self.growth
        if config.bagged:
            draws = [
                uniform(batch["key"].to_numpy(), config.seed, 3, tree_id)
                for tree_id in range(config.trees)
            ]
            return np.searchsorted(_POISSON_CDF, np.column_stack(draws))
        if config.subsample < 1:
            return (
                uniform(batch["key"].to_numpy(), config.seed, 3, len(self.earlier))[
                    :, None
                ]
                < config.subsample
            )
        return np.ones((len(batch), 1))


def train_trees(train: DataFrame, config: Growth) -> list[tuple[np.ndarray, Bins]]:
    """Train on all examples. Return one ``(nodes, bins)`` pair for a tree or forest, or one per boosted tree."""
    if not (
        0 <= config.max_depth <= 30
        and config.max_bins >= 2
        and config.trees >= 1
        and 0 < config.subsample <= 1
    ):
        raise ValueError(
            f"Trees need a depth of 0 to 30, two bins or more and a share in (0, 1], not {config}."
        )
    num_rows, num_distinct = train.select(
        F.count("*"), F.approx_count_distinct(F.xxhash64("features"))
    ).first()
    if not num_rows:
        raise ValueError("There are no examples to learn from.")
    bins = _fit_bins(train, min(BINNING_SAMPLE_SIZE / num_distinct, 1), config)

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = bins.pack(SparseRows.from_arrow(batch["slots"], batch["values"]))
            yield pa.record_batch({"label": batch["label"], "cells": cells})

    entries_df = train.select(
        F.col("label").cast("double"),
        vectors.slots("features"),
        vectors.values("features"),
    )
    binned_df = entries_df.toDF("label", "slots", "values").mapInArrow(
        bin_features, "label double, cells binary"
    )
    if config.bagged or config.subsample < 1:
        binned_df = with_sampling_keys(binned_df)
    num_cores = train.sparkSession.sparkContext.defaultParallelism
    num_tasks = math.ceil(
        max(min(num_rows / MIN_TASK_ROWS, num_cores), num_rows / _FULL_TASK_ROWS)
    )
    binned_df, trained_trees = binned_df.coalesce(num_tasks).persist(), ()
    try:
        for _ in range(config.trees if config.step_size else 1):
            trained_trees += (
                _grow_stage(
                    binned_df, num_tasks, _TrainingStage(config, bins, trained_trees)
                ),
            )
    finally:
        binned_df.unpersist()
    return [(nodes, bins) for nodes in trained_trees]


def _fit_bins(train: DataFrame, fraction: float, config: Growth) -> Bins:
    sample_df = train.filter(is_sampled(fraction, config.seed, "features"))
    # Add a sentinel slot to every example so that the same aggregation also counts the examples.
    entries = F.array_append(
        vectors.entries("features"), F.expr("named_struct('slot', -1, 'value', 1D)")
    )
    counts = (
        sample_df.select(F.inline(entries))
        .filter("value != 0")
        .groupBy("slot", "value")
        .count()
        .toArrow()
    )
    counts = counts.sort_by("slot")
    return Bins.from_counts(
        counts[1:],
        counts["count"][0].as_py(),
        vectors.width(train, "features"),
        config.max_bins,
    )


def _grow_stage(
    binned_df: DataFrame, num_tasks: int, stage: _TrainingStage
) -> np.ndarray:
    def should_train_locally(nodes: np.ndarray, level: int) -> np.ndarray:
        # Grouping would duplicate a forest's examples once per tree, while its histograms cover only a few features.
        is_eligible = (
            not stage.growth.bagged
            and _TOP_LEVELS <= level <= stage.growth.max_depth - _TOP_LEVELS
        )
        return is_eligible & (nodes["sums"][:, 0] <= SUBTREE_ROWS)

    find_splits = partial(_find_splits, binned_df, num_tasks, stage)
    nodes, deferred = _split_levels(
        _init_root_nodes(binned_df, stage),
        stage.growth.max_depth,
        find_splits,
        should_train_locally,
    )
    return (
        _grow_subtrees(binned_df, num_tasks, stage, nodes, deferred)
        if deferred
        else nodes
    )


def _init_root_nodes(binned_df: DataFrame, stage: _TrainingStage) -> np.ndarray:
    shape = stage.growth.trees if stage.growth.bagged else 1, (
        3 if stage.growth.step_size else 2
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            ((chunk.powers @ chunk.weights).T for chunk in stage.chunks(batches)),
            np.zeros(shape),
        )
        yield pa.record_batch({"sum": sums.ravel()})

    # After a leading 1, the bits of a path encode the left/right branches taken from the root.
    fields = [
        ("tree", "i4"),
        ("path", "i8"),
        ("left", "i4"),
        ("cell", "i4"),
        ("gain", "f8"),
        ("sums", "f8", shape[1]),
    ]
    roots = np.zeros(shape[0], fields)
    roots["tree"], roots["path"], roots["left"] = (
        np.arange(shape[0]) + len(stage.earlier),
        1,
        -1,
    )
    roots["sums"] = (
        binned_df.mapInArrow(sum_partition, "sum double")
        .toArrow()["sum"]
        .to_numpy()
        .reshape(-1, *shape)
        .sum(axis=0)
    )
    return roots


def _split_levels(
    nodes: np.ndarray,
    max_depth: int,
    find_splits: Callable[[np.ndarray, np.ndarray], Splits],
    should_defer: Callable[[np.ndarray, int], np.ndarray] | None = None,
) -> tuple[np.ndarray, list[int]]:
    """Split nodes breadth-first, starting from one level. Return the node table and the indices of deferred nodes."""
    frontier, deferred = np.arange(len(nodes)), []
    for level in range(int(nodes["path"][0]).bit_length() - 1, max_depth):
        sums = nodes["sums"][frontier]
        frontier = frontier[sums[:, 0] * sums[:, -1] > sums[:, 1] ** 2]
        if should_defer:
            is_deferred = should_defer(nodes[frontier], level)
            frontier, deferred = (
                frontier[~is_deferred],
                deferred + frontier[is_deferred].tolist(),
            )
        if not len(frontier):
            break
        splits = find_splits(nodes, frontier)
        parents = frontier[splits.node]
        frontier = len(nodes) + np.arange(2 * len(splits.node))
        children = np.repeat(nodes[parents], 2)
        children["path"] = 2 * children["path"] + np.arange(len(children)) % 2
        children["sums"][0::2] = splits.left
        children["sums"][1::2] -= splits.left
        nodes = np.concatenate([nodes, children])
        nodes["left"][parents], nodes["cell"][parents], nodes["gain"][parents] = (
            frontier[::2],
            splits.cell,
            splits.gain,
        )
    return nodes, deferred


def _find_splits(
    binned_df: DataFrame,
    num_tasks: int,
    stage: _TrainingStage,
    nodes: np.ndarray,
    frontier: np.ndarray,
) -> Splits:
    """Find the best splits in one pass over the data. With few nodes, each node's features span several tasks."""
    tasks_per_node = math.ceil(num_tasks / len(frontier))
    num_stats = nodes["sums"].shape[1]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stage, nodes, frontier = broadcast_state.value
        for keys, sums in aggregate_histograms(
            stage.counts(stage.chunks(batches), nodes, frontier), _MAX_KEYS_PER_FLUSH
        ):
            node, cell = np.divmod(keys, len(stage.bins.slot))
            task_ids = (
                (node * tasks_per_node + stage.bins.slot[cell] % tasks_per_node)
                % num_tasks
            ).astype(np.int32)
            order = np.argsort(task_ids, kind="stable")
            for indices in np.split(order, run_starts(task_ids[order])[1:]):
                yield pa.record_batch(
                    {
                        "task": task_ids[indices[:1]],
                        "counts": [pack_sorted(keys[indices], sums[:, indices])],
                    }
                )

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stage, nodes, frontier = broadcast_state.value
        histograms = (
            unpack_sorted(packed.as_py(), float)
            for batch in batches
            for packed in batch["counts"]
        )
        splits = find_best_splits(histograms, nodes["sums"][frontier], stage.bins)
        yield pa.record_batch(
            {**splits._asdict(), "left": matrix_to_list_array(splits.left)}
        )

    with broadcast(binned_df.sparkSession, (stage, nodes, frontier)) as broadcast_state:
        histograms_df = binned_df.mapInArrow(
            build_histograms, "task int, counts binary"
        )
        schema = "node long, cell long, gain double, left array<double>"
        *split_columns, left_sums = (
            histograms_df.repartitionById(num_tasks, "task")
            .mapInArrow(select_splits, schema)
            .toArrow()
            .columns
        )
    left_sums = left_sums.combine_chunks().flatten().to_numpy().reshape(-1, num_stats)
    return Splits(*(column.to_numpy() for column in split_columns), left_sums).best()


def _grow_subtrees(
    binned_df: DataFrame,
    num_tasks: int,
    stage: _TrainingStage,
    nodes: np.ndarray,
    deferred: list[int],
) -> np.ndarray:
    """Group examples by the ``deferred`` leaves of one tree and train each subtree locally to full depth."""

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = NodeRouter(nodes, stage.bins)
        for batch, entry_rows, cells, weights, _ in stage.chunks(batches):
            rows, trees = np.nonzero(weights)
            leaf = router.leaves(entry_rows, cells, rows, trees)
            is_deferred = np.isin(leaf, deferred)
            yield batch.take(rows[is_deferred]).append_column(
                "leaf", pa.array(leaf[is_deferred])
            )

    def train_subtree(examples: pa.Table) -> pa.Table:
        leaf = examples["leaf"][0].as_py()
        chunks = list(stage.chunks(examples.to_batches()))

        def find_local_splits(subtree: np.ndarray, frontier: np.ndarray) -> Splits:
            return find_best_splits(
                stage.counts(chunks, subtree, frontier),
                subtree["sums"][frontier],
                stage.bins,
            )

        subtree, _ = _split_levels(
            nodes[[leaf]], stage.growth.max_depth, find_local_splits
        )
        return pa.table({"leaf": [leaf], "subtree": [subtree.tobytes()]})

    assigned_df = binned_df.mapInArrow(
        assign_leaves, binned_df.withColumn("leaf", F.lit(None).cast("long")).schema
    )
    subtrees_df = (
        assigned_df.repartition(2 * num_tasks, "leaf")
        .groupBy("leaf")
        .applyInArrow(train_subtree, "leaf long, subtree binary")
    )
    node_arrays = [nodes.copy()]
    num_nodes = len(nodes)
    for leaf, packed in sorted(subtrees_df.collect()):
        subtree = np.frombuffer(packed, nodes.dtype).copy()
        subtree["left"][subtree["left"] >= 0] += num_nodes - 1
        node_arrays[0][leaf] = subtree[0]
        node_arrays.append(subtree[1:])
        num_nodes += len(subtree) - 1
    return np.concatenate(node_arrays)
