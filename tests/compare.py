"""Helpers for comparing tables regardless of row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cartilha.sources.inputs import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def stored_rows(folder: Path, columns: list[str] | None = None) -> list[tuple]:
    """Read the rows of a directory's Parquet files in storage order."""
    tables = [
        pq.read_table(file, columns=columns)
        for file in sorted(folder.glob("*.parquet"))
    ]
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(type_), str(type_).lower()) for type_ in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual = _normalize_and_sort_rows(actual)
    expected = _normalize_and_sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_and_sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    normalized = [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]
    return sorted(normalized, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(None if isinstance(value, float) else [value]) for value in row
    ]
    return non_float_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
