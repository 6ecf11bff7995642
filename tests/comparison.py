"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
import sys
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa


def get_reference_sql(query: Callable) -> str | None:
    """Return the ``<QUERY_NAME>_SQL`` constant from the query's module, or None if it is not defined."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point rounding errors do not determine the row order."""
    exact_key = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_key = [
        (1, str(value)) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_key, float_key, [value is None for value in row]


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-8
        )
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to about nine significant digits."""
    actual, expected = sorted(map(tuple, actual), key=_sort_key), sorted(
        map(tuple, expected), key=_sort_key
    )
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if not all(map(_same, *pair)) or len(pair[0]) != len(pair[1])
    ]
    assert not mismatches, f"{len(mismatches)} rows differ; first: {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_same_rows(table_to_rows(actual), table_to_rows(expected))
