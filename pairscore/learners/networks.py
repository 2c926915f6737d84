"""Fully connected networks with sigmoid hidden layers and two softmax outputs.

Spark ML's multilayer perceptron densifies every example to 80 kB of mostly zeros and trains one architecture at a
time, which is too slow for a million examples or a search over dozens of architectures. Here the first layer reads
only non-zero entries, and each pass over the data computes the gradients of all architectures. The amount of data
broadcast and collected per pass depends only on the architectures, not on the number of examples.
"""

import math
import warnings
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pairscore.functions import vectors
from pairscore.learners.base import with_prediction
from pairscore.learners.lbfgs import minimize
from pairscore.operators.features import PAIR_FEATURES
from pairscore.operators.joins import ROWS_PER_SLICE, lookup_join
from pairscore.operators.sampling import shuffle_deterministically
from pairscore.sources.scratch import released
from pairscore.tasks import (
    SparseRows,
    add_product,
    broadcast,
    matrix_to_list_array,
    sparse_matrix,
)

# Each task emits the gradients of all networks on every pass, so it needs this many rows to justify the overhead.
MIN_TASK_ROWS = 6_000

_FIRST_TEXT_SLOT = len(PAIR_FEATURES)
_VALUES_PER_CHUNK = 1 << 16
_ROWS_PER_TILE = 128
_CHUNK_SCHEMA = "piece int, examples long, numbers binary"
_BLOCK_SCHEMA = """labels array<float>, pair array<float>, text_of array<int>,
    lengths array<int>, slots array<int>, values array<float>"""


class _Layer(NamedTuple):
    weights: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True, eq=False)
class NetworkModel:
    """A fitted network: the layer sizes, and a flat array of weights and biases in layer order."""

    sizes: tuple[int, ...]
    parameters: np.ndarray

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` columns."""
        return with_prediction(examples, network_scores([self])[0])

    def to_table(self) -> pa.Table:
        """Serialize the model to a single-row Arrow table."""
        return pa.table({"sizes": [self.sizes], "parameters": [self.parameters]})

    @classmethod
    def from_table(cls, table: pa.Table) -> "NetworkModel":
        """Deserialize a model from the output of ``to_table``."""
        return cls(
            tuple(table["sizes"][0].as_py()), table["parameters"][0].values.to_numpy()
        )


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron trained with L-BFGS on cross-entropy loss."""

    hidden_layers: tuple[int, ...] = (4,)
    max_iterations: int = 100
    tolerance: float = 1e-6
    seed: int = 1234

    def fit(self, train: DataFrame) -> NetworkModel:
        """Fit a model on the full training set."""
        return self.fit_shapes(train, [self.hidden_layers])[0]

    def fit_shapes(
        self, train: DataFrame, shapes: Sequence[tuple[int, ...]]
    ) -> list[NetworkModel]:
        """Fit an independent network for each tuple of hidden layer sizes, sharing passes over the data.

        If a network's line search fails, keep its best weights so far and emit a warning with its shape.
        """
        sizes = [(vectors.width(train, "features"), *hidden, 2) for hidden in shapes]
        optimizers = [
            minimize(self._random_start(layers), self.max_iterations, self.tolerance)
            for layers in sizes
        ]
        pending = {
            network: next(optimizer) for network, optimizer in enumerate(optimizers)
        }
        fitted = {}
        examples = _build_blocks_by_text(train).persist()
        try:
            while pending:
                for network, loss_and_gradient in _compute_losses_and_gradients(
                    examples, sizes, pending
                ).items():
                    try:
                        pending[network] = optimizers[network].send(loss_and_gradient)
                    except StopIteration as stop:
                        fitted[network], stalled = stop.value
                        del pending[network]
                        if stalled:
                            warnings.warn(
                                f"The fit of shape {shapes[network]} stalled early.",
                                stacklevel=2,
                            )
        finally:
            examples.unpersist()
        return [
            NetworkModel(layers, fitted[network])
            for network, layers in enumerate(sizes)
        ]

    def _random_start(self, sizes: tuple[int, ...]) -> np.ndarray:
        uniform = np.random.default_rng(self.seed).uniform
        layers = [
            uniform(-2.4, 2.4, (inputs + 1) * units) / math.sqrt(inputs)
            for inputs, units in pairwise(sizes)
        ]
        return np.concatenate(layers).astype(np.float32)


def network_scores(models: Sequence[NetworkModel]) -> Column:
    """Score ``features`` and return an array column with each model's probability of label 1."""

    @F.arrow_udf("array<double>")
    def scores(slots: pa.Array, values: pa.Array) -> pa.Array:
        rows = SparseRows.from_arrow(slots, values)
        inputs = sparse_matrix(rows.row_of_entry(), rows.slots, rows.values)
        probabilities = np.empty((len(slots), len(models)))
        for column, model in enumerate(models):
            first_layer, *later_layers = _unpack_layers(
                model.sizes, model.parameters.astype(float)
            )
            logits = add_product(
                np.tile(first_layer.bias, (len(slots), 1)), inputs, first_layer.weights
            )
            for weights, bias in later_layers:
                # Avoid matmul, whose floating-point rounding depends on a row's position in the batch.
                logits = (
                    sum(
                        activation[:, None] * row
                        for activation, row in zip(_sigmoid(logits).T, weights)
                    )
                    + bias
                )
            probabilities[:, column] = np.exp(
                -np.logaddexp(0, logits[:, 0] - logits[:, 1])
            )
        return matrix_to_list_array(probabilities)

    return scores(vectors.slots("features"), vectors.values("features"))


def _build_blocks_by_text(train: DataFrame) -> DataFrame:
    """Build deterministically ordered blocks of labels, pair features and text weights, at most one partition per core.

    All examples that cite a paper share its text weights. They are co-located and each block deduplicates its texts,
    so most of the work in a pass is done per paper rather than per pair.
    """
    entries = train.select("label", vectors.entries("features").alias("entries"))
    pair_sql = ", ".join(
        f"ifnull(map_from_entries(head)[{slot}], 0)" for slot in range(_FIRST_TEXT_SLOT)
    )
    features = entries.selectExpr(
        "float(label)",
        f"filter(entries, entry -> entry.slot < {_FIRST_TEXT_SLOT}) AS head",
        f"filter(entries, entry -> entry.slot >= {_FIRST_TEXT_SLOT} AND entry.value != 0) AS tail",
    ).selectExpr(
        "label",
        f"cast(array({pair_sql}) AS array<float>) AS pair",
        "xxhash64(tail) AS text",
        "tail.slot AS slots",
        "cast(tail.value AS array<float>) AS values",
    )
    hot_keys = features.groupBy("text").count().filter(f"count > {ROWS_PER_SLICE}")
    salted_key = F.expr(
        f"xxhash64(text, pmod(xxhash64(label, pair), count DIV {ROWS_PER_SLICE} + 1))"
    )
    salted = (
        lookup_join(features, hot_keys, ["text"], "left")
        .withColumn("lot", salted_key)
        .drop("count")
    )
    num_partitions = min(
        train.sparkSession.sparkContext.defaultParallelism,
        max(1, train.count() // MIN_TASK_ROWS),
    )
    ordered = shuffle_deterministically(salted, num_partitions, together="lot").drop(
        "lot"
    )
    return ordered.mapInArrow(
        lambda batches: map(_encode_block, batches), _BLOCK_SCHEMA
    )


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    _, unique_rows, text_ids = np.unique(
        batch["text"], return_index=True, return_inverse=True
    )
    texts = SparseRows.from_arrow(
        batch["slots"].take(unique_rows), batch["values"].take(unique_rows)
    )
    columns = {
        "labels": batch["label"],
        "pair": batch["pair"].flatten(),
        "text_of": text_ids.astype(np.int32),
    }
    columns |= texts._asdict()
    return pa.record_batch(
        {
            name: matrix_to_list_array(np.asarray(column)[None])
            for name, column in columns.items()
        }
    )


def _compute_losses_and_gradients(
    examples: DataFrame, sizes: list[tuple[int, ...]], points: dict[int, np.ndarray]
) -> dict[int, tuple[float, np.ndarray]]:
    """Compute each network's mean loss and gradient at its given point in a single pass over the data.

    Partition sums are split into chunks and reduced by chunk on the executors, so the driver collects only one copy.
    The shuffle files are released immediately so that they do not accumulate over hundreds of passes.
    """
    with broadcast(examples.sparkSession, points) as bc_points:
        sums = examples.mapInArrow(
            lambda batches: _compute_partition_sums(batches, sizes, bc_points.value),
            _CHUNK_SCHEMA,
        )
        num_chunks = math.ceil(
            sum(len(point) + 1 for point in points.values()) / _VALUES_PER_CHUNK
        )
        num_partitions = min(
            num_chunks, examples.sparkSession.sparkContext.defaultParallelism
        )
        with released(
            sums.repartitionById(num_partitions, "piece").mapInArrow(
                _average_chunks, _CHUNK_SCHEMA
            )
        ) as means:
            chunks = sorted(means.collect())
    losses, *gradients = _drain_chunks(
        chunks, [len(points), *map(len, points.values())]
    )
    return dict(zip(points, zip(losses.tolist(), gradients)))


def _drain_chunks(chunks: list[Row], lengths: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield arrays of the given lengths, consuming ``chunks`` in place to avoid holding two full copies in memory."""
    buffer = np.empty(0, np.float32)
    for length in lengths:
        while len(buffer) < length:
            buffer = np.concatenate(
                [buffer, np.frombuffer(chunks.pop(0).numbers, np.float32)]
            )
        yield buffer[:length].copy()
        buffer = buffer[length:]


def _average_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, counts = {}, Counter()
    for batch in batches:
        for chunk_id, count, data in zip(
            batch["piece"].to_pylist(), batch["examples"].to_pylist(), batch["numbers"]
        ):
            # Accumulate float32 values in float64 so that the total does not depend on summation order.
            sums[chunk_id] = np.add(
                sums.get(chunk_id, 0),
                np.frombuffer(data.as_buffer(), np.float32),
                dtype=float,
            )
            counts[chunk_id] += count
    for chunk_id, total in sums.items():
        yield _encode_chunk(
            chunk_id, counts[chunk_id], (total / counts[chunk_id]).astype(np.float32)
        )


def _encode_chunk(piece: int, examples: int, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "piece": np.int32([piece]),
            "examples": [examples],
            "numbers": [numbers.tobytes()],
        }
    )


def _compute_partition_sums(
    batches: Iterator[pa.RecordBatch],
    sizes: list[tuple[int, ...]],
    points: dict[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield the networks' summed losses, then their gradients, in chunks. First layers are stacked into one matrix."""
    gradients = [np.zeros_like(point) for point in points.values()]
    layers = [
        _unpack_layers(sizes[network], point) for network, point in points.items()
    ]
    layer_grads = [
        _unpack_layers(sizes[network], gradient)
        for network, gradient in zip(points, gradients)
    ]
    unit_slices = [
        slice(*span)
        for span in pairwise(np.cumsum([0, *(sizes[network][1] for network in points)]))
    ]
    first_weights = np.hstack([network[0].weights for network in layers])
    first_grad = np.zeros_like(first_weights)
    losses = np.zeros(len(points))
    num_examples = 0

    for block in (block for batch in batches for block in zip(*batch.columns)):
        labels, pair_features, text_ids, *texts = (
            column.values.to_numpy() for column in block
        )
        pair_features = pair_features.reshape(len(labels), -1)
        texts = SparseRows(*texts)
        text_sums = np.zeros((len(texts.lengths), first_weights.shape[1]), np.float32)
        add_product(
            text_sums,
            sparse_matrix(texts.row_of_entry(), texts.slots, texts.values),
            first_weights,
        )
        deltas = np.empty((len(labels), first_weights.shape[1]), np.float32)
        for network, units in enumerate(unit_slices):
            weighted_inputs = text_sums[:, units].take(text_ids, axis=0)
            weighted_inputs += pair_features @ first_weights[:_FIRST_TEXT_SLOT, units]
            loss, deltas[:, units] = _backpropagate(
                weighted_inputs, labels, layers[network], layer_grads[network]
            )
            losses[network] += loss
        text_sums[:] = 0
        add_product(
            text_sums,
            sparse_matrix(text_ids, np.arange(len(labels)), np.ones_like(labels)),
            deltas,
        )
        add_product(
            first_grad,
            sparse_matrix(texts.slots, texts.row_of_entry(), texts.values),
            text_sums,
        )
        first_grad[:_FIRST_TEXT_SLOT] += pair_features.T @ deltas
        num_examples += len(labels)

    for grads, units in zip(layer_grads, unit_slices):
        grads[0].weights[:] = first_grad[:, units]
    sums = np.concatenate([losses, *gradients], dtype=np.float32)
    for chunk_id, start in enumerate(range(0, len(sums), _VALUES_PER_CHUNK)):
        yield _encode_chunk(
            chunk_id, num_examples, sums[start : start + _VALUES_PER_CHUNK]
        )


def _backpropagate(
    weighted_inputs: np.ndarray,
    labels: np.ndarray,
    layers: list[_Layer],
    grads: list[_Layer],
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient with respect to the first layer's weighted inputs, accumulating ``grads``."""
    logits = _add_bias(weighted_inputs, layers[0].bias)
    activations = []
    for weights, bias in layers[1:]:
        activations.append(_sigmoid(logits))
        logits = _add_bias(activations[-1] @ weights, bias)
    log_odds = logits[:, 1] - logits[:, 0]
    residual = _sigmoid(log_odds.copy()) - labels
    delta = np.column_stack([-residual, residual])
    ones = np.ones_like(labels)
    for activation, layer, grad in zip(
        reversed(activations), reversed(layers), reversed(grads)
    ):
        grad.weights[:] += activation.T @ delta
        grad.bias[:] += ones @ delta
        delta = delta @ layer.weights.T
        delta *= activation
        delta *= np.subtract(1, activation, out=activation)
    grads[0].bias[:] += ones @ delta
    return np.logaddexp(0, (1 - 2 * labels) * log_odds).sum(dtype=float), delta


def _unpack_layers(sizes: tuple[int, ...], parameters: np.ndarray) -> list[_Layer]:
    """Return each layer's weights and bias as views into the flat parameter array."""
    ends = np.cumsum([(inputs + 1) * units for inputs, units in pairwise(sizes)])
    matrices = [
        part.reshape(-1, units)
        for part, units in zip(np.split(parameters, ends[:-1]), sizes[1:])
    ]
    return [_Layer(matrix[:-1], matrix[-1]) for matrix in matrices]


def _add_bias(values: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Add the bias in place. Rows are processed in tiles because NumPy broadcasting is slow over short rows."""
    tiled_rows = len(values) - len(values) % _ROWS_PER_TILE
    values[:tiled_rows].reshape(-1, _ROWS_PER_TILE * len(bias))[:] += np.tile(
        bias, _ROWS_PER_TILE
    )
    values[tiled_rows:] += bias
    return values


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
