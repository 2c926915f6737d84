"""Intermediate tables in the shared directory configured by ``spark.checkpoint.dir``.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pairscore.sources.folders import Folder

# Adjacent examples repeat entire vectors, which compress better and faster without dictionary encoding.
REPEATED_VECTOR_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/{_unique_name(prefix)}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write the rows as Parquet to a path that must not exist, and return the written table."""
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Materialize the rows to a scratch table, which is retained because lazy results still need to read it."""
    return write_table(rows, new_scratch_path(rows.sparkSession, prefix), **options)


def materialize_and_release(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize the rows and clean up their shuffle files immediately instead of at garbage collection."""
    with released(rows) as df:
        return materialize(df, prefix)


def materialize_in_buckets(
    dfs: Sequence[DataFrame], prefix: str, key: str, buckets: int
) -> DataFrame:
    """Write all DataFrames to one bucketed, sorted table, so that grouping by ``key`` needs no shuffle.

    They are written sequentially, so only one DataFrame's shuffle files are on disk alongside the table.
    """
    spark = dfs[0].sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    for index, df in enumerate(dfs):
        options = (
            {"mode": "append"} if index else {"path": new_scratch_path(spark, prefix)}
        )
        with released(df.repartition(buckets, key)) as repartitioned:
            repartitioned.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
                table_name, "parquet", compression="zstd", **options
            )
    bucketed = spark.table(table_name)
    # The table is external, so dropping it removes only the catalog entry and keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


@contextmanager
def released(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows and clean up their shuffle dependencies when the ``with`` block completes."""
    spark = rows.sparkSession
    java_rdd = rows._jdf.rdd()
    yield DataFrame(
        spark._jsparkSession.createDataFrame(java_rdd, rows._jdf.schema()), spark
    )
    java_rdd.cleanShuffleDependencies(True)


class Scratch:
    """Context manager for temporary tables that are deleted on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._shared = Folder(spark, _get_scratch_root(spark))
        self._name = _unique_name(prefix)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._shared.delete(self._name)

    def new_path(self) -> str:
        """Return a unique path in this context's scratch directory."""
        return self._shared.child(f"{self._name}/{_unique_name('table')}")

    def materialize(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize the rows to a temporary table and return it."""
        return write_table(rows, self.new_path(), **options)


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pairscore-"))
    return sc.getCheckpointDir()
