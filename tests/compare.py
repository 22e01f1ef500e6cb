"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from pathlib import Path

import duckdb

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "FLOAT": "float",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "FLOAT[]": "array<float>",
    "DOUBLE[]": "array<double>",
}


def connect(data_dir):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = str(path / "*.parquet" if path.is_dir() else path)
        connection.read_parquet(files).create_view(path.stem)
    return connection


def assert_matches_sql(df, sql, data_dir):
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [DUCKDB_TYPES[str(dtype)] for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert rows match in any order, including duplicates. Floats are compared to nine digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        pair for pair in zip(actual, expected, strict=True) if not _values_match(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def index_by_key(df, key="node_id"):
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def column_by_key(df, column, key="node_id"):
    return {key_value: row[column] for key_value, row in index_by_key(df, key).items()}


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, (float, list))]
    return exact, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(actual, expected):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected
