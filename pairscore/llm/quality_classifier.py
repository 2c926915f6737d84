"""A quality classifier: pooled word vectors, a two-layer network, and temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.llm.arrays import split_text_batches
from pairscore.llm.word_vectors import HASHED_ROWS, VOCABULARY_ROWS, WordVectors
from pairscore.operators.sampling import is_sampled
from pairscore.tasks import matrix_to_list_array

# Every nth example is held out from training to calibrate the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)
_BATCH_SIZE = 256
_TRAINING_STEPS = 1500
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.001
# Clip standardized inputs to this magnitude so that a single outlier feature cannot dominate the score.
_INPUT_LIMIT = 8
# Lower bound on the feature scale, so that standardization does not amplify noise in low-variance features.
_MIN_SCALE = 0.05


@dataclass(frozen=True, eq=False)
class Network:
    """An MLP with standardized inputs, one ReLU hidden layer, and an output logit divided by ``temperature``."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, units: int, seed: int
    ) -> "Network":
        """Minimize cross-entropy with Adam. If either class is missing, the model predicts the smoothed class prior."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        hidden = rng.normal(0, num_features**-0.5, (num_features + 1, units))
        output = np.append(
            np.zeros(units),
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)),
        )
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(num_features), np.ones(num_features), hidden, output)

        network = cls(
            features.mean(axis=0),
            np.hypot(features.std(axis=0), _MIN_SCALE),
            hidden,
            output,
        )
        inputs = network._inputs(features)
        moments = [np.zeros((2, *weights.shape)) for weights in (hidden, output)]
        for step in range(1, _TRAINING_STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            activations = _add_bias_column(
                np.maximum(inputs[batch_indices] @ hidden, 0)
            )
            logit_grad = (
                _sigmoid(activations @ output) - labels[batch_indices]
            ) / _BATCH_SIZE
            grads = (
                inputs[batch_indices].T
                @ (np.outer(logit_grad, output[:-1]) * (activations[:, :-1] > 0)),
                logit_grad @ activations,
            )
            for weights, grad, (first_moment, second_moment) in zip(
                (hidden, output), grads, moments
            ):
                grad[:-1] += _WEIGHT_DECAY * weights[:-1]
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
                weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * update
        return network

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return the network with its temperature fitted to held-out examples.

        Labels are smoothed to avoid overconfidence on small samples.
        """
        if not len(labels) or not self.output[:-1].any():
            return self
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        logits = self._logits(features) / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self._logits(features) / self.temperature)

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return _add_bias_column(
            ((features - self.mean) / self.scale).clip(-_INPUT_LIMIT, _INPUT_LIMIT)
        )

    def _logits(self, features: np.ndarray) -> np.ndarray:
        # Avoid matmul, whose floating-point rounding depends on a row's position in the batch.
        activations = np.maximum(
            np.einsum("ri,iu->ru", self._inputs(features), self.hidden), 0
        )
        return (_add_bias_column(activations) * self.output).sum(axis=1)


@dataclass(frozen=True)
class QualityClassifier:
    """A calibrated network on top of word vectors trained on the full corpus."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        units: int = 32,
        seed: int = 0,
        words: int = VOCABULARY_ROWS,
        hashed_rows: int = HASHED_ROWS,
    ) -> "QualityClassifier":
        """Train the word vectors on all texts and the network on at most ``max_examples`` labeled documents.

        ``labels`` has columns ``doc_id`` and ``label``. Examples are sampled by id hash, and only their pooled
        vectors are collected. Labels other than 0 and 1 are ignored, as are ids with conflicting labels or no
        matching document. For duplicate ids, the maximum text is used. With no examples, every score is 0.5.
        The ``words`` most frequent words each get a vector; all others are hashed into ``hashed_rows`` extra vectors.
        """
        vectors = WordVectors.fit(documents, words, seed=seed, hashed_rows=hashed_rows)
        mean_labels = (
            labels.filter("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
        )
        valid_labels = mean_labels.filter("label IN (0, 1)").join(
            documents.select("doc_id").distinct(), "doc_id"
        )
        # Downsample to a small multiple of the sample size first, so each partition does not emit a full top-k.
        downsampled = valid_labels.filter(
            is_sampled(
                min(1, (2 * max_examples + 100) / max(valid_labels.count(), 1)),
                seed,
                "doc_id",
            )
        )
        keyed_labels = downsampled.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        sample = keyed_labels.orderBy("draw", "doc_id").limit(max_examples)
        texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        texts = texts.groupBy("draw", "doc_id", "label").agg(
            F.max("text").alias("text")
        )

        examples = (
            texts.select(
                "draw", "label", _pooled_embedding_column(vectors).alias("features")
            )
            .toArrow()
            .sort_by("draw")
        )
        targets = examples["label"].to_numpy()
        features = (
            pc.list_flatten(examples["features"])
            .to_numpy()
            .reshape(len(targets), vectors.pooled_width)
        )
        is_holdout = np.arange(1, len(targets) + 1) % _CALIBRATION_STRIDE == 0
        network = Network.fit(features[~is_holdout], targets[~is_holdout], units, seed)
        return cls(
            vectors, network.calibrated(features[is_holdout], targets[is_holdout])
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1, using only the full ``text`` and no shuffle.

        Every row is scored. Identical texts get identical scores, and null is treated as an empty string.
        """

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(_pool_in_chunks(self.vectors, texts))
            )

        return documents.withColumn("score", predict_quality("text"))


def _pooled_embedding_column(vectors: WordVectors) -> Column:
    @F.arrow_udf("array<float>")
    def embed_texts(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(_pool_in_chunks(vectors, texts).astype(np.float32))

    return embed_texts("text")


def _pool_in_chunks(vectors: WordVectors, texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [
            vectors.pool(chunk["text"])
            for chunk in split_text_batches([pa.record_batch({"text": texts})])
        ]
    )


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
