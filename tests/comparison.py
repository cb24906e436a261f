"""Assertion helpers for comparing Spark results with DuckDB queries or expected rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from plugbook.sources import datasets


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in `data_dir`."""
    connection = duckdb.connect()
    for dataset in datasets.ALL_DATASETS:
        path = Path(dataset.path(data_dir))
        if path.exists():
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {dataset.name} AS SELECT * FROM read_parquet('{parquet_glob}')"
            )
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `result_df` has the same schema and rows as the DuckDB `query`, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_to_rows(actual), _to_rows(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    if len(actual) == len(expected) and all(map(_rows_are_close, actual, expected)):
        return
    actual_counts = Counter(map(repr, actual))
    expected_counts = Counter(map(repr, expected))
    raise AssertionError(
        f"unexpected: {list(actual_counts - expected_counts)[:5]}\nmissing: {list(expected_counts - actual_counts)[:5]}"
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _rows_are_close(first: tuple, second: tuple) -> bool:
    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    return first == second or (
        len(first) == len(second) and all(map(values_match, first, second))
    )
