"""Helpers for comparing Spark results with DuckDB query results and plain Python values."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

TABLES = "phone_relations", "accounts", "flagged_phones", "review_lines", "call_records"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the raw tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the raw tables in ``data_dir`` and return its rows."""
    return run_sql(sql, data_dir)[1]


def plain(value: Any) -> Any:
    """Convert Spark or DuckDB rows, structs and arrays to nested tuples."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return value


def _sort_key(value: Any) -> tuple:
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if value is None:
        return (0,)
    return 1, round(value, 7) if isinstance(value, float) else value


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Convert rows to plain tuples and sort them, nulls first."""
    return sorted(map(plain, rows), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted plain tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first, found and expected: {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match a DuckDB query over the same tables."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
