"""Predefined queries over a directory of Parquet tables.

Each takes a SparkSession and the directory path, and returns a DataFrame. Queries that write data
use a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB
SQL, which the tests use as a reference.
"""
