"""Order-insensitive comparison of query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected_rows)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB over the Parquet tables in `data_dir` and return Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        result = connection.sql(sql)
        spark_types = [
            _to_spark_type(str(duckdb_type).lower()) for duckdb_type in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def _to_spark_type(duckdb_type: str) -> str:
    """Map a DuckDB type name to Spark's. DuckDB sums counts as hugeint; Spark keeps bigint."""
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    type_mapping = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
    return type_mapping.get(duckdb_type, duckdb_type.replace("hugeint", "bigint"))


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
