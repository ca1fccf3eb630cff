"""Helpers for order-insensitive row comparison and for querying tables independently of Spark."""

import math

import duckdb

from tests.support.tables import TABLE_SCHEMAS


def query(data_dir, sql):
    """Return a DuckDB relation for `sql`, with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection.sql(sql)


def collect_rows(df):
    """Collect a DataFrame as a list of plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, comparing floats within `tolerance`. Either side may be a DataFrame."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_tuples(rows):
    return collect_rows(rows) if hasattr(rows, "toArrow") else map(tuple, rows)


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row):
    return [
        (2, 0) if value is None else (1, 0) if value != value else (0, value)
        for value in row
    ]
