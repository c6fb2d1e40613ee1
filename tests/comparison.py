"""Helpers for comparing Spark results with expected rows and reference SQL queries."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cartload.sources.schemas import COLUMNS
from cartload.sql_twins import get_reference_sql

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each export in ``source_dir``."""
    connection = duckdb.connect()
    for table in COLUMNS:
        path = Path(source_dir, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"


def assert_matches_reference_sql(result: DataFrame, query_name: str, source_dir: str):
    """Assert that ``result`` has the same columns, types and rows as the named reference query."""
    with connect(source_dir) as connection:
        reference = connection.sql(get_reference_sql(query_name))
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in reference.types]
        expected_columns = list(zip(reference.columns, types, strict=True))
        assert (
            result.dtypes == expected_columns
        ), f"{result.dtypes} is not {expected_columns}"
        assert_same_rows(result, reference.fetchall())


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        rounded = [
            repr(round(value, 4) + 0.0) for value in row if isinstance(value, float)
        ]
        return exact, rounded, [value is None for value in row], repr(row)

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
