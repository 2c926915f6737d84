"""Deterministic sampling, and deterministic partitioning for reproducible per-partition processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Defaults for a cheap trial run on a fixed 10% sample of the papers.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 12345

_HASH_RANGE = 1 << 40
# Duplicates of a row are distributed in chunks of this size.
_COPIES_PER_CHUNK = 512
# Approximate number of keys sampled per partition to estimate range boundaries.
_KEYS_PER_RANGE = 64


def is_sampled(fraction: float, seed: int, *columns: Column | str) -> Column:
    """Return a predicate that is true with probability ``fraction``, based on a hash of the columns and seed.

    Unlike ``DataFrame.sample``, it is independent of partitioning, so the sample is stable across clusters
    and task retries. Rows with equal values in ``columns`` are included or excluded together.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie from 0 to 1, not {fraction}.")
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(_HASH_RANGE)) < int(
        fraction * _HASH_RANGE
    )


def sample_rows(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample each row of any DataFrame independently. Distinguishing duplicate rows requires a shuffle."""
    return (
        _explode_chunks(_chunk_duplicates(df))
        .filter(is_sampled(fraction, seed, *df.columns, "_copy"))
        .select(*df.columns)
    )


def sample_parquet_rows(
    scan: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample a Parquet scan without a shuffle, distinguishing duplicates by file name and row index."""
    row_position = F.struct("_metadata.file_name", "_metadata.row_index")
    return scan.filter(is_sampled(fraction, seed, *scan.columns, row_position))


def with_sampling_keys(df: DataFrame) -> DataFrame:
    """Add ``key``, a hash for sampling each row independently, including duplicates, regardless of partitioning."""
    return _explode_chunks(_chunk_duplicates(df)).select(
        *df.columns, F.xxhash64(*df.columns, "_copy").alias("key")
    )


def shuffle_deterministically(
    df: DataFrame, num_partitions: int, together: str | None = None
) -> DataFrame:
    """Partition and order rows pseudo-randomly by content alone, spreading duplicates across partitions.

    Rows with the same value in the ``together`` column are kept adjacent. That column must not be skewed.
    """
    row_hash = F.xxhash64(*df.columns)
    partitioned = _chunk_duplicates(df).repartition(
        num_partitions, together or row_hash, "_lot"
    )
    return _explode_chunks(
        partitioned.sortWithinPartitions(together or row_hash, row_hash, "_lot")
    ).select(*df.columns)


def range_partition_deterministically(
    df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Range partition and sort rows by a hexadecimal ``key``, into partitions of about equal size.

    ``repartitionByRange`` samples different boundaries on each run; these depend only on the keys. Rows with
    the same key share a partition. The input is read three times.
    """
    fraction = min(_KEYS_PER_RANGE * num_partitions / max(df.count(), 1), 1)
    sampled_keys = (
        df.select(key).filter(is_sampled(fraction, SAMPLE_SEED, key)).distinct()
    )
    sorted_keys = sorted(sampled_keys.toArrow()[key].to_pylist()) or [""]
    bounds = F.split(
        F.lit(
            ",".join(
                sorted_keys[len(sorted_keys) * i // num_partitions]
                for i in range(num_partitions)
            )
        ),
        ",",
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step) <= F.col(key), index + step
        ).otherwise(index)

    step_sizes = F.lit(
        [1 << power for power in reversed(range(num_partitions.bit_length()))]
    )
    with_range = df.withColumn(
        "_range", F.aggregate(step_sizes, F.lit(0), binary_search_step)
    )
    return (
        with_range.repartitionById(num_partitions, "_range")
        .sortWithinPartitions(key)
        .drop("_range")
    )


def _chunk_duplicates(df: DataFrame) -> DataFrame:
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return row_counts.selectExpr(
        "*", f"explode(sequence(0, _copies - 1, {_COPIES_PER_CHUNK})) AS _lot"
    )


def _explode_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.selectExpr(
        "*",
        f"explode(sequence(_lot, least(_lot + {_COPIES_PER_CHUNK}, _copies) - 1)) AS _copy",
    )
