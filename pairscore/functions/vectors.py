"""Expressions over Spark ML vector columns that read only the stored entries, without densifying."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHORT_VECTOR_THRESHOLD = 100


def width(df: DataFrame, vector_col: str) -> int:
    """Return the dimension of a vector column from its metadata, falling back to the first row."""
    num_attrs = df.schema[vector_col].metadata.get("ml_attr", {}).get("num_attrs")
    return num_attrs or df.select(vector_col).first()[0].size


def slots(vector_col: str) -> Column:
    """Return the indices of the stored entries in ascending order, or all indices for a dense vector."""
    vector_struct = F.unwrap_udt(vector_col)
    return F.coalesce(
        vector_struct["indices"],
        F.sequence(F.lit(0), F.size(vector_struct["values"]) - 1),
    )


def values(vector_col: str) -> Column:
    """Return the stored values, in the same order as ``slots``."""
    return F.unwrap_udt(vector_col)["values"]


def entries(vector_col: str) -> Column:
    """Return the stored entries as an array of ``(slot, value)`` structs."""
    return F.arrays_zip(
        slots(vector_col).alias("slot"), values(vector_col).alias("value")
    )


def double_array(numbers: Iterable[float]) -> Column:
    """Build a constant array of doubles, sent to the JVM as one string to avoid a call per element."""
    return F.split(
        F.lit(",".join(repr(float(number)) for number in numbers)), ","
    ).cast("array<double>")


def array_sum(array_col: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def value_sum(vector_col: str) -> Column:
    """Sum the vector's values."""
    return array_sum(values(vector_col))


def length(vector_col: str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(values(vector_col), F.lit(0.0), lambda acc, x: acc + x * x)
    )


def as_map(vector_col: str) -> Column:
    """Return the stored entries as a map from index to value."""
    return F.map_from_arrays(slots(vector_col), values(vector_col))


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two vectors in the format returned by ``as_map``.

    Map lookups are linear scans, which is fastest for short vectors. Long vectors use the hash-based ``map_zip_with``.
    """
    lookup_sql = f"transform(array_intersect(map_keys({left}), map_keys({right})), at -> {left}[at] * {right}[at])"
    zip_sql = f"map_values(map_zip_with({left}, {right}, (at, one, other) -> coalesce(one * other, 0)))"
    products_sql = f"if(least(size({left}), size({right})) <= {_SHORT_VECTOR_THRESHOLD}, {lookup_sql}, {zip_sql})"
    return F.expr(f"aggregate({products_sql}, 0D, (total, product) -> total + product)")
