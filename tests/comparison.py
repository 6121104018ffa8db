"""Assertion helpers that compare job output with a reference SQL query or expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from trialmill.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each registry table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: Iterable, expected: Iterable, in_order: bool = False
) -> None:
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not in_order:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, query: str, data_dir: str, in_order: bool = False
) -> None:
    expected = connect(data_dir).sql(query)
    types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} != {types}"
    assert_same_rows(result.collect(), expected.fetchall(), in_order)


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> list:
    return [
        (value is None, f"{value:.6e}" if isinstance(value, float) else str(value))
        for value in row
    ]
