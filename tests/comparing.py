"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lotpulse.queries.registry import expand_sql_placeholders
from lotpulse.schemas import TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(expand_sql_placeholders(sql)))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that a table contains exactly the expected rows, in any order."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        rows_match = actual_row == expected_row or all(
            _values_equal(*pair) for pair in pairs
        )
        assert rows_match, f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches the columns, types and rows of a reference SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field) for field in actual.schema] == [
        _normalize_type(field) for field in expected.schema
    ]
    assert_rows_equal(_to_naive_utc(actual), to_tuples(_to_naive_utc(expected)))


def _to_naive_utc(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC, which Python converts and compares much faster."""
    fields = (
        (
            field.with_type(pa.timestamp("us"))
            if _normalize_type(field) == "timestamp"
            else field
        )
        for field in table.schema
    )
    return table.cast(pa.schema(fields))


def _normalize_type(field: pa.Field) -> str:
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Build a sort key from the non-float fields, using rounded floats only as tiebreakers."""
    exact_fields = [
        (i, value) for i, value in enumerate(row) if not isinstance(value, float | None)
    ]
    float_fields = [
        (i, f"{value + 0.0:.6e}")
        for i, value in enumerate(row)
        if isinstance(value, float)
    ]
    return exact_fields, float_fields
