"""Equi-joins that keep partitions balanced when join keys are skewed.

Inputs are read more than once, so they must be deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from pairscore.sources.scratch import materialize

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_SLICE = 1_000
# Caps the broadcast list of salted keys. Any key beyond the cap has under 1/20,000 of the rows.
MAX_SALTED_KEYS = 20_000
# Size limits for broadcasting a computed lookup table.
MAX_BROADCAST_ROWS = 10_000
MAX_BROADCAST_BYTES = 64 << 20


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's ``autoBroadcastJoinThreshold``.

    Spark estimates every array as one element, so this is always false for arrays and other non-atomic types.
    """
    if len(_get_atomic_columns(df)) < len(df.columns):
        return False
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Return ``rows.join(lookup, on, how)``, salting the skewed keys of ``rows`` to spread them across tasks.

    Rows with a skewed key are split into salt buckets, and only that key's ``lookup`` rows are replicated,
    once per bucket. A small enough ``lookup`` is broadcast instead. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``. Key frequencies are computed from ``keys_of``, if given: a cheaper
    DataFrame with about the same key distribution as ``rows``.

    Both sides come directly from a shuffle, so adaptive query execution can still split a key that is skewed
    in ``lookup``. If such keys are common, use ``grid_join``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows."
        )
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    salted, replicated = _slice(
        rows, lookup, on, rows if keys_of is None else keys_of, "_slice"
    )
    return salted.join(replicated.hint("merge"), [*on, "_slice"], how).drop("_slice")


def with_unique_match(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    name: str,
    value: Column,
    keys_of: DataFrame,
) -> DataFrame:
    """Add column ``name`` with the ``value`` of the matching ``lookup`` row, or null if several rows match.

    Rows with no match in ``lookup`` are dropped.
    Both sides are salted and shuffled exactly as in a ``salted_join`` with the same ``keys_of``.
    """
    salted, replicated = _slice(rows, lookup, [key], keys_of, "_slice")
    window = Window.partitionBy(key, "_slice").orderBy(key)
    with_adjacent = replicated.withColumns(
        {"_before": F.lag(key).over(window), "_after": F.lead(key).over(window)}
    )
    deduplicated = with_adjacent.filter("_before IS NULL").select(
        key, "_slice", F.when(F.isnull("_after"), value).alias(name)
    )
    return salted.join(deduplicated.hint("merge"), [key, "_slice"]).drop("_slice")


def with_membership_flag(rows: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: 1 if at least one row of ``members`` matches on all of its columns, else 0.

    Members are deduplicated after salting so that the deduplication and the join share one shuffle.
    """
    can_broadcast = fits_broadcast(members)
    if not can_broadcast:
        rows, members = _slice(rows, members, members.columns, rows, "_slice")
    flagged = (
        members.distinct()
        .withColumn(name, F.lit(1))
        .hint("broadcast" if can_broadcast else "merge")
    )
    return (
        rows.join(flagged, members.columns, "left")
        .drop("_slice")
        .withColumn(name, F.coalesce(name, F.lit(0)))
    )


def grid_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, making the output larger than the input.

    Both sides of a skewed key are salted, and each pair of salt buckets is joined in its own grid cell.
    Cells are repartitioned explicitly because Spark sizes tasks by their input and would coalesce them.
    """
    salted_left, replicated_right = _slice(left, right, on, left, "_row")
    grid_right, grid_left = _slice(replicated_right, salted_left, on, right, "_column")
    join_keys = [*on, "_row", "_column"]
    num_partitions = shuffle_partitions(left.sparkSession)
    joined = grid_left.repartition(num_partitions, *join_keys).join(
        grid_right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("_row", "_column")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join with a computed lookup table, falling back to a salted join if it is unusually large.

    ``lookup`` is materialized here, so every task and retry sees the same rows. If ``on`` is empty,
    ``lookup`` is treated as a single row whose values are added to every row as literals.
    """
    head = lookup.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if not on:
        lookup_row = (head.to_pylist() or [{}])[0]
        return rows.withColumns(
            {
                name: F.lit(lookup_row.get(name)).cast(dtype)
                for name, dtype in lookup.dtypes
            }
        )
    if head.num_rows <= MAX_BROADCAST_ROWS and head.nbytes <= MAX_BROADCAST_BYTES:
        return rows.join(
            F.broadcast(rows.sparkSession.createDataFrame(head, lookup.schema)),
            list(on),
            how,
        )
    return salted_join(rows, materialize(lookup, "lookup"), on, how)


def _slice(
    to_salt: DataFrame,
    to_replicate: DataFrame,
    on: Sequence[str],
    keys_of: DataFrame,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Add salt column ``name``: ``to_salt`` rows get one of their key's salts, ``to_replicate`` rows get each one."""
    if any(
        to_salt.schema[column].dataType != to_replicate.schema[column].dataType
        for column in on
    ):
        raise TypeError(
            f"{', '.join(on)} must have the same types on both sides, or equal keys would hash apart."
        )
    key_hash = f"xxhash64({', '.join(on)})"
    skewed_keys = F.broadcast(
        _find_skewed_keys(keys_of.selectExpr(f"{key_hash} AS _key"))
    )
    join_condition = F.expr(f"{key_hash} = _key")

    # The partition id spreads duplicate rows across buckets. Unlike a random salt, it is stable across task retries.
    hash_cols = ", ".join(_get_atomic_columns(to_salt))
    row_salt = f"coalesce((pmod(hash({hash_cols}), _slices) + spark_partition_id()) % _slices, 0)"
    all_salts = "explode(sequence(0, coalesce(_slices - 1, 0)))"
    return tuple(
        df.join(skewed_keys, join_condition, "left").selectExpr(
            "* EXCEPT (_key, _slices)", f"{salt_expr} AS {name}"
        )
        for df, salt_expr in ((to_salt, row_salt), (to_replicate, all_salts))
    )


def _find_skewed_keys(keys: DataFrame) -> DataFrame:
    """Return the most frequent key hashes and the number of salt buckets for each."""
    max_buckets = 8 * shuffle_partitions(keys.sparkSession)
    return (
        keys.groupBy("_key")
        .count()
        .filter(f"count > {ROWS_PER_SLICE}")
        .orderBy(F.expr("-count"), "_key")
        .limit(MAX_SALTED_KEYS)
        .selectExpr(
            "_key",
            f"int(least(ceil(count / {ROWS_PER_SLICE}), {max_buckets})) AS _slices",
        )
    )


def _get_atomic_columns(df: DataFrame) -> list[str]:
    return [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
