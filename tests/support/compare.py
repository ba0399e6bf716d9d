"""Assertion helpers for comparing results with expected rows and DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.rows import ALL_TABLES, values
from tiffin.schema import Table
from tiffin.sources.tables import Tables

Result = DataFrame | pa.Table


def collect_rows(result: Result) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: Sequence) -> list:
    """Build a sort key with floats last, so rounding error does not affect row order."""
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, 0 if value is None else value) for value in floats_last
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected


def assert_rows_equal(
    result: Result, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    actual = collect_rows(result)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_tables_equal(tables: Tables, expected: Mapping[Table, list[dict]]) -> None:
    """Assert that each table in `expected` contains exactly the given records."""
    for table, records in expected.items():
        assert_rows_equal(tables.read(table), values(table, records))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(
    result: Result, query: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    expected = expected.select(actual.column_names)
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_rows_equal(actual, collect_rows(expected), ordered)
