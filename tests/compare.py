"""Helpers for comparing Spark results with expected rows and with the queries' SQL definitions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.queries.definitions import build_sql

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(data)
            if isinstance(data, DataFrame)
            else sorted(data, key=_row_sort_key)
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan before adaptive query execution modifies it."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the source tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for table in (*tables.SOURCE_TABLES, tables.ACTION_NOTICES):
        if table.name in statement:
            connection.sql(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{Path(data_dir, table.name)}.parquet'"
            )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> int:
    """Assert that the DataFrame matches the SQL definition of ``name`` and return the row count."""
    columns, rows = run_sql(build_sql(name), data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)
    return len(rows)


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(
            one, other, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return one == other


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by non-numeric values first, so that floating-point error cannot misalign the compared rows."""
    non_numeric_key = [
        "" if isinstance(value, (int, float)) else str(value) for value in row
    ]
    numeric_values = (value for value in row if isinstance(value, (int, float)))
    return non_numeric_key, [
        float(f"{value:.7g}") if isinstance(value, float) else value
        for value in numeric_values
    ]
