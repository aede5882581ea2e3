"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from stallwise.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def read_export_lines(export_dir: str) -> list[str]:
    """Read the lines of an export's part files in filename order."""
    parts = sorted(Path(export_dir.removeprefix("file:")).glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match a SQL query over the same tables."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in floats]


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-9)
    return type(one) is type(other) and one == other
