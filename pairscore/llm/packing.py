"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into sequences according to the binary representation of its length. Sequences of equal
length form a bucket, from which batches with a fixed token count can be sampled without padding or
cross-document attention.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairscore.llm.arrays import binary_column, lengths_to_offsets, split_text_batches
from pairscore.llm.documents import join_numeric_lookup
from pairscore.llm.token_ids import ID_BYTES, Encoder
from pairscore.sources.scratch import materialize, new_scratch_path, write_table

_ENCODING_CHUNK_BYTES = 2 << 20
_PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, run long, place_in_run long, length long"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_length: int = 2048,
    batch_tokens: int = 1 << 19,
    path: str | None = None,
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``eos_token_id``, and split it into sequences, longest first.

    Returns one row per sequence: a unique ``sequence_id``, ``doc_id``, ``start`` (the offset within the document's
    ``doc_tokens`` tokens), ``length`` (a power of two up to ``max_length``) and ``ids`` (little-endian unsigned
    32-bit integers). Sequences of each length are numbered in input order, and each ``batch`` of that length
    contains exactly ``batch_tokens`` tokens, except for the last.

    Token ids are written once, partitioned by length, to the new directory ``path`` or by default under the shared
    directory. ``tokenizer_file`` is a ``tokenizers`` JSON file that is needed only on the submitting machine.

    Rows are packed independently, so a document repeated by a mix is packed once per copy, and null ids stay
    null. A null or empty text yields one sequence containing ``eos_token_id``. Other columns are ignored.
    """
    if (
        max_length < 1
        or max_length & (max_length - 1)
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it."
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    buckets = max_length.bit_length()

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        bucket_counts = np.zeros(buckets, np.int64)
        for chunk in split_text_batches(batches, max_bytes=_ENCODING_CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            token_ids, token_counts = encoder.encode(chunk["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_token_id)
            token_counts = token_counts + 1
            doc_indices, bucket_ids = split_into_powers_of_two(token_counts, buckets)
            token_offsets = lengths_to_offsets(1 << bucket_ids)
            run_positions = np.empty(len(doc_indices), np.int64)
            for bucket_id, num_sequences in enumerate(
                np.bincount(bucket_ids, minlength=buckets)
            ):
                run_positions[bucket_ids == bucket_id] = bucket_counts[
                    bucket_id
                ] + np.arange(num_sequences)
                bucket_counts[bucket_id] += num_sequences
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": token_offsets[:-1]
                    - lengths_to_offsets(token_counts)[doc_indices],
                    "doc_tokens": token_counts[doc_indices],
                    "ids": binary_column(
                        token_ids.view(np.uint8), ID_BYTES * token_offsets
                    ).cast(pa.binary()),
                    "run": TaskContext.get().partitionId() * buckets + bucket_ids,
                    "place_in_run": run_positions,
                    "length": 1 << bucket_ids,
                }
            )
        # The worker process outlives the task, so release unused Arrow memory.
        pa.default_memory_pool().release_unused()

    sequences = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )
    path = path or new_scratch_path(documents.sparkSession, "sequences")
    return _with_bucket_position(
        write_table(sequences, path, ["length"], compression="zstd")
    ).select(
        (F.col("place") * buckets + F.col("run") % buckets).alias("sequence_id"),
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        F.expr(f"place * length DIV {batch_tokens}").alias("batch"),
        "ids",
    )


def split_into_powers_of_two(
    lengths: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in order, each sequence's index into ``lengths`` and its base-2 exponent (less than ``buckets``)."""
    exponents = np.arange(buckets)[::-1]
    sequence_counts = lengths[:, None] >> exponents
    sequence_counts[:, 1:] &= 1
    row, column = np.divmod(
        np.repeat(np.arange(sequence_counts.size), sequence_counts.ravel()), buckets
    )
    return row, exponents[column]


def _with_bucket_position(sequences: DataFrame) -> DataFrame:
    """Add ``place``, each sequence's position in its bucket.

    A run is one task's output for one bucket. Only the run sizes are shuffled.
    """
    run_sizes = sequences.groupBy("length", "run").count()
    run_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("run")
    ) - F.col("count")
    offsets = materialize(
        run_sizes.select("run", run_offset.alias("before")), "sequence-offsets"
    )
    return join_numeric_lookup(sequences, offsets, "run").withColumn(
        "place", F.col("before") + F.col("place_in_run")
    )
