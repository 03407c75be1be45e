"""Helpers for comparing results as multisets of rows."""

import math
from pathlib import Path

import duckdb


def rows_of(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    return sorted(
        to_tuples((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def run_sql(query, data_dir):
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(expected)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row):
    non_float_key = [
        (
            (True, value)
            if value is not None and not isinstance(value, float)
            else (False,)
        )
        for value in row
    ]
    return non_float_key, [f"{value:.6e}" for value in row if isinstance(value, float)]
