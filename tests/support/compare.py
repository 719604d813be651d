"""Helpers for comparing query results regardless of row order."""

from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from crawlsieve.sources.tables import INPUT_SCHEMAS, table_path

Result = DataFrame | pa.Table


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_dicts(result: Result) -> list[dict]:
    """Collect rows as dicts, converting timestamps to UTC."""
    rows = _as_table(result).to_pylist()
    return [{name: _to_utc(value) for name, value in row.items()} for row in rows]


def assert_same_rows(actual: Result, expected: Result | Iterable) -> None:
    """Assert that rows and their duplicate counts match, ignoring order.

    Expected rows may be tuples or dicts.
    """
    actual = _as_table(actual)
    if isinstance(expected, Result):
        expected = _as_table(expected)
        assert actual.column_names == expected.column_names
        expected = expected.to_pylist()
    actual_rows = _sort_rows(collect_dicts(actual))
    expected_rows = _sort_rows(expected)
    assert [_mask_floats(row) for row in actual_rows] == [
        _mask_floats(row) for row in expected_rows
    ]
    assert _extract_floats(actual_rows) == pytest.approx(
        _extract_floats(expected_rows), rel=1e-9, abs=1e-12
    )


def _as_table(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else _to_utc(value)
    )


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _extract_floats(rows: list[tuple]) -> list[float]:
    return [value for row in rows for value in row if isinstance(value, float)]


def _sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(
        map(_normalize_value, rows),
        key=lambda row: (repr(_mask_floats(row)), _extract_floats([row])),
    )
