"""Per-partition helpers for ``growing``: bin features, aggregate histograms and evaluate candidate splits.

Only entries outside the zero bin are stored. That bin's statistics are derived from the node totals, so the cost
of an example scales with its number of entries rather than the size of its feature vector.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pairscore.tasks import SparseRows, run_starts

CHUNK_ROWS = 4_096
# Partial histograms are merged once roughly this many entries are buffered.
_MAX_PENDING_COUNTS = 1 << 20
# A smaller difference between the left and right mean targets is treated as rounding error.
_MIN_SPLIT_CONTRAST = 1e-9

# Keys ``node * num_cells + cell``, each with a column of sums: weights, weighted targets and optionally their squares.
Histogram = tuple[np.ndarray, np.ndarray]


class Bins(NamedTuple):
    """Bins of all slots, indexed globally as cells: each cell's slot and upper bound, and each slot's zero cell."""

    slot: np.ndarray
    upper: np.ndarray
    zero: np.ndarray

    @classmethod
    def from_counts(
        cls, value_counts: pa.Table, num_rows: int, num_features: int, max_bins: int
    ) -> "Bins":
        """Build approximately equal-frequency bins from the ``count`` of each ``slot`` and non-zero ``value``."""
        slot, value, count = (
            value_counts[name].to_numpy() for name in ("slot", "value", "count")
        )
        zero_counts = num_rows - np.bincount(slot, count, num_features)
        has_zero = np.flatnonzero(zero_counts)
        slot = np.r_[slot, has_zero]
        value = np.r_[value, 0.0 * has_zero]
        count = np.r_[count, zero_counts[has_zero]]
        order = np.lexsort((value, slot))
        steps = np.arange(1, max_bins)
        bounds = []
        for idx in np.split(
            order, np.searchsorted(slot[order], np.arange(1, num_features))
        ):
            thresholds = (value[idx[:-1]] + value[idx[1:]]) / 2
            if len(idx) > max_bins:
                ranks = np.searchsorted(
                    np.cumsum(count[idx[:-1]]) + count[idx[1:]] / 2,
                    steps * num_rows / max_bins,
                )
                selected = np.maximum.accumulate(ranks - steps) + steps
                thresholds = thresholds[
                    np.unique(np.minimum(selected, len(thresholds) - 1))
                ]
            bounds.append([*thresholds.tolist(), math.inf])
        slot = np.repeat(np.arange(num_features), list(map(len, bounds)))
        upper = np.concatenate(bounds)
        return cls(
            slot,
            upper,
            run_starts(slot) + np.bincount(slot[upper < 0], minlength=num_features),
        )

    def pack(self, rows: SparseRows) -> pa.Array:
        """Bin each row and encode its cell indices as a binary column, omitting zero bins."""
        first_cells = run_starts(self.slot)
        num_bins = np.diff(first_cells, append=len(self.slot))
        cells = first_cells[rows.slots]
        last_cells = (first_cells + num_bins - 1)[rows.slots]
        for power in reversed(range(int(num_bins.max() - 1).bit_length())):
            cells += (
                rows.values > self.upper[np.minimum(cells + (2**power - 1), last_cells)]
            ) * 2**power
        nonzero = cells != self.zero[rows.slots]
        cells = cells[nonzero].astype(np.min_scalar_type(len(self.slot)))
        offsets = (
            np.r_[0, np.cumsum(nonzero)][np.r_[0, np.cumsum(rows.lengths)]]
            * cells.itemsize
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(rows.lengths),
            [None, pa.py_buffer(offsets), pa.py_buffer(cells)],
        )

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and cell index of every entry in a packed column."""
        dtype = np.min_scalar_type(len(self.slot))
        packed = packed.cast(pa.binary())
        _, offset_buffer, data = packed.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int32, len(packed) + 1, 4 * packed.offset
        )
        cells = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return np.repeat(
            np.arange(len(packed)), np.diff(offsets) // dtype.itemsize
        ), cells.astype(np.int64)


class Splits(NamedTuple):
    """Candidate node splits: the last ``cell`` routed left, the variance reduction, and the left child's sums."""

    node: np.ndarray
    cell: np.ndarray
    gain: np.ndarray
    left: np.ndarray

    def best(self) -> "Splits":
        """Return the split with the highest positive gain for each node, breaking ties by lowest cell."""
        max_gain = np.zeros(self.node.max(initial=0) + 1)
        np.maximum.at(max_gain, self.node, self.gain)
        tied = np.flatnonzero((self.gain == max_gain[self.node]) & (self.gain > 0))
        tied = tied[np.lexsort((self.cell[tied], self.node[tied]))]
        return Splits(*(column[tied[run_starts(self.node[tied])]] for column in self))


class NodeRouter:
    """Routes chunks of binned examples through a node table in which each right child is at index ``left + 1``."""

    def __init__(self, nodes: np.ndarray, bins: Bins):
        self._left = nodes["left"].astype(np.int64)
        split_slots = np.unique(bins.slot[nodes["cell"][self._left >= 0]])
        column = np.zeros(len(bins.zero), np.int64)
        column[split_slots] = np.arange(1, len(split_slots) + 1)
        offset = np.arange(len(bins.slot)) - bins.zero[bins.slot]
        self._column = column[bins.slot]
        self._height = offset.astype(np.min_scalar_type(-abs(offset).max() - 1))
        self._tested, self._limit = (
            self._column[nodes["cell"]],
            self._height[nodes["cell"]],
        )
        self._columns = len(split_slots) + 1
        self._table = np.zeros(CHUNK_ROWS * self._columns, self._height.dtype)

    def leaves(
        self,
        entry_rows: np.ndarray,
        cells: np.ndarray,
        rows: np.ndarray,
        roots: np.ndarray,
    ) -> np.ndarray:
        """Return the leaf each row reaches from its root, given the row and cell of every entry in the chunk."""
        positions = entry_rows * self._columns + self._column[cells]
        leaf_ids = roots.copy()
        self._table[positions] = self._height[cells]
        active = np.flatnonzero(self._left[leaf_ids] >= 0)
        node = leaf_ids[active]
        row_start = rows[active] * self._columns
        while len(active):
            node = self._left[node] + (
                self._table[row_start + self._tested[node]] > self._limit[node]
            )
            leaf_ids[active], is_internal = node, self._left[node] >= 0
            active = active[is_internal]
            node = node[is_internal]
            row_start = row_start[is_internal]
        self._table[positions] = 0
        return leaf_ids


def aggregate_histograms(
    histograms: Iterable[Histogram], max_keys: float = math.inf
) -> Iterator[Histogram]:
    """Yield sums per key in ascending key order, flushing whenever the merged histogram exceeds ``max_keys``."""
    pending = []
    size = 0
    merge_threshold = _MAX_PENDING_COUNTS
    for histogram in histograms:
        pending.append(histogram)
        size += len(histogram[0])
        if size > merge_threshold:
            pending = [_merge_histograms(pending)]
            size = len(pending[0][0])
            if size > max_keys:
                yield pending.pop()
                size = 0
            merge_threshold = max(2 * size, size + _MAX_PENDING_COUNTS)
    if size:
        yield _merge_histograms(pending)


def find_best_splits(
    histograms: Iterable[Histogram], totals: np.ndarray, bins: Bins
) -> Splits:
    """Return each node's best split among the slots in ``histograms``, which must hold all counts for those slots."""
    keys, sums = next(aggregate_histograms(histograms), (np.empty(0, np.int64), None))
    if not len(keys):
        return Splits(keys, keys, np.empty(0), totals[:0])
    node, cell = np.divmod(keys, len(bins.slot))
    zero = bins.zero[bins.slot[cell]]
    starts = run_starts(keys - cell + zero)
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
    zero_sums = totals.T[:, node[starts]] - np.add.reduceat(sums, starts, axis=1)
    cumsum = np.cumsum(sums, axis=1)
    cell_prefix = (
        cumsum
        - (cumsum[:, starts] - sums[:, starts]).take(group, 1)
        + (cell > zero) * zero_sums.take(group, 1)
    )
    zero_prefix = np.add.reduceat(sums * (cell < zero), starts, axis=1) + zero_sums

    node = np.r_[node, node[starts]]
    cell = np.r_[cell, zero[starts]]
    left = np.hstack([cell_prefix, zero_prefix])
    right = totals.T.take(node, 1) - left
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gain = (
        (abs(mean_diff) > _MIN_SPLIT_CONTRAST)
        * mean_diff**2
        * (left[0] * right[0])
        / (left[0] + right[0]) ** 2
    )
    return Splits(node, cell, gain, left.T).best()


def _merge_histograms(histograms: list[Histogram]) -> Histogram:
    keys, sums = (np.concatenate(parts, axis=-1) for parts in zip(*histograms))
    if keys.max() < 4 * len(keys):
        used_keys = np.flatnonzero(weights := np.bincount(keys, sums[0]))
        return used_keys, np.stack(
            [
                weights[used_keys],
                *(np.bincount(keys, stat)[used_keys] for stat in sums[1:]),
            ]
        )
    order = np.argsort(keys)
    starts = run_starts(keys := keys[order])
    return keys[starts], np.add.reduceat(sums.take(order, 1), starts, axis=1)
