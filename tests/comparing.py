"""Helpers for comparing query results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.graphs import COLUMNS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in COLUMNS:
            path = Path(data_dir) / f"{table_name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(conn.sql(sql))


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, in a sort order that is insensitive to floating-point rounding error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_rows(
    actual: DataFrame | pa.Table, expected: list[tuple], tolerance: float = 1e-8
) -> None:
    actual = sorted_rows(actual)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert all(
            _is_close(*pair, tolerance) for pair in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, sorted_rows(expected))


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, [float(f"{value:.6g}") for value in floats], floats


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
