"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same dataset."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BLOB": "binary",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in `folder` registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(files, hive_partitioning=False).create_view(path.stem)
    return connection


def _sort_key(row: tuple) -> list[str]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats + [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row!r:.600}, wanted {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query `sql`."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert (
            result.dtypes == expected_dtypes
        ), f"got {result.dtypes}, wanted {expected_dtypes}"
        assert_same_rows(result.collect(), expected.fetchall())
