"""Helpers for comparing Spark results with DuckDB results over the same tables."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from forgelens.catalog import with_shared_views
from forgelens.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement that may reference the shared views and return its rows."""
    return run_sql(data_dir, with_shared_views(statement))[1]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC regardless of session or system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = (
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sort_rows(zip(*values))


def sort_rows(rows) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(
        rows,
        key=lambda row: [(value is not None, _to_comparable(value)) for value in row],
    )


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result."""
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_rows_equal(collect_sorted_rows(df), expected)


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 7)
    return repr(value) if isinstance(value, (dict, list)) else value


def _values_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
