"""Helpers for NumPy code that runs inside Spark tasks, on one Arrow batch at a time."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Approximate bytes of dense rows gathered per chunk of a matrix product, sized to fit in the CPU cache.
_GATHERED_BYTES = 1 << 19


class SparseRows(NamedTuple):
    """A batch of sparse vectors, stored as per-row entry counts plus indices and values in row-major order."""

    lengths: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, slots: pa.Array, values: pa.Array) -> "SparseRows":
        """Create a view over the list columns produced by ``vectors.slots`` and ``vectors.values``."""
        return cls(
            np.diff(slots.offsets.to_numpy()),
            slots.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def row_of_entry(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.diff(sorted_values, prepend=sorted_values[:1] - 1))


def label_connected_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component. ``edges`` has shape (2, num_edges)."""
    labels = np.arange(num_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        edges = labels[edges]
    return labels


def sparse_matrix(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Group COO entries into blocks of equal-length rows, so NumPy can multiply each block in one call."""
    row_lengths = np.bincount(rows)[rows]
    # Downcast the sort keys: NumPy sorts keys of up to 16 bits in linear time.
    order = np.lexsort(
        [
            key.astype(np.min_scalar_type(key.max(initial=0)))
            for key in (rows, row_lengths)
        ]
    )
    blocks = [
        part.reshape(-1, row_lengths[part[0]])
        for part in np.split(order, run_starts(row_lengths[order]))[1:]
    ]
    return [
        (rows[block[:, 0]], columns[block].astype(np.int32), values[block][:, None, :])
        for block in blocks
    ]


def add_product(
    target: np.ndarray, sparse: list[tuple[np.ndarray, ...]], dense: np.ndarray
) -> np.ndarray:
    """Add the product of a ``sparse_matrix`` and a dense matrix to ``target`` in place, and return ``target``."""
    dense = np.ascontiguousarray(dense)
    for rows, columns, values in sparse:
        chunk_size = _GATHERED_BYTES // max(columns.shape[1] * dense[:1].nbytes, 1) + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            target[rows[chunk]] += (values[chunk] @ dense.take(columns[chunk], axis=0))[
                :, 0
            ]
    return target


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def pack_sorted(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Losslessly compress ascending keys and their 8-byte ``values`` (one column per key).

    Keys are delta-encoded and bytes are grouped by significance, so small numbers take about one byte each.
    """
    matrix = np.empty((1 + len(values), len(keys)), np.int64)
    matrix[0], matrix[1:] = np.diff(keys, prepend=0), values.view(np.int64)
    byte_planes = (
        matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1).tobytes()
    )
    return np.int32(matrix.shape).tobytes() + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def unpack_sorted(packed: bytes, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_sorted`` into keys and values, reading the values as ``dtype``."""
    height, width = np.frombuffer(packed, np.int32, 2).tolist()
    byte_planes = np.frombuffer(
        pa.decompress(packed[8:], 8 * height * width, "zstd"), np.uint8
    ).reshape(height, 8, width)
    matrix = (
        byte_planes.transpose(0, 2, 1).flatten().view(np.int64).reshape(height, width)
    )
    return np.cumsum(matrix[0]), matrix[1:].view(dtype)


def uniform(keys: np.ndarray, *seed: int) -> np.ndarray:
    """Hash each integer key to a uniform value in [0, 1) that depends only on the key and the seed.

    This keeps sampling deterministic across task retries and independent of partitioning.
    """
    offset, *multipliers = np.random.SeedSequence(
        [part % 2**64 for part in seed]
    ).generate_state(4, np.uint64)
    hashes = keys.astype(np.uint64) + offset
    for multiplier in multipliers:
        hashes = (hashes ^ (hashes >> 32)) * (multiplier | 1)
    return (hashes >> 11) / 2.0**53


@contextmanager
def broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast plain tuples, lists or arrays, and destroy the broadcast variable when the ``with`` block exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()
