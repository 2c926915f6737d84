"""Document deduplication by id, and joins that attach results to documents while shuffling minimal text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pairscore.operators.joins import salted_join

# Broadcast a materialized numeric table if it has at most this many values (rows x columns): 16 MB.
MAX_BROADCAST_NUMBERS = 2_000_000


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Cast ``doc_id`` to long, drop null ids and keep one row per id.

    Among duplicates, the row whose text sorts last is kept, with ties broken by a hash of the whole row.
    The initial check for duplicates reads only the id column.
    """
    valid_df = documents.withColumn("doc_id", F.col("doc_id").cast("long")).filter(
        "doc_id IS NOT NULL"
    )
    if not valid_df.groupBy("doc_id").count().filter("count > 1").count():
        return valid_df
    row = F.struct("*")
    deduped_df = valid_df.groupBy("doc_id").agg(
        F.max_by(row, F.struct("text", F.xxhash64(F.to_json(row)))).alias("row")
    )
    return deduped_df.select("row.*")


def join_numeric_lookup(
    rows: DataFrame, numbers: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join with a materialized numeric lookup table, broadcasting it if small. Assumes the join key is not skewed."""
    return rows.join(
        F.broadcast(numbers) if _fits_broadcast(numbers) else numbers, key, how
    )


def join_sparse(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join wide rows with a materialized ``lookup_df`` that matches only some of them.

    If the lookup keys are small enough to broadcast, unmatched rows skip the shuffle. If the join key is not
    unique in ``rows``, pass ``keys_of`` as for ``salted_join``.
    """

    def join(left: DataFrame, how: str) -> DataFrame:
        return (
            left.join(lookup_df, key, how)
            if keys_of is None
            else salted_join(left, lookup_df, [key], how, keys_of)
        )

    keys_df = lookup_df.select(key)
    if not _fits_broadcast(keys_df):
        return join(rows, how)
    matched_df = join(rows.join(F.broadcast(keys_df), key, "left_semi"), "inner")
    if how == "inner":
        return matched_df
    return matched_df.unionByName(
        rows.join(F.broadcast(keys_df), key, "left_anti"), allowMissingColumns=True
    )


def _fits_broadcast(df: DataFrame) -> bool:
    all_numeric = all(isinstance(field.dataType, NumericType) for field in df.schema)
    return all_numeric and df.count() * len(df.columns) <= MAX_BROADCAST_NUMBERS
