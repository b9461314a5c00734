"""Order-insensitive comparison of Spark results with expected rows or reference SQL."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kerbflow.definitions import build_sql


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    if isinstance(expected, DataFrame):
        expected = expected.collect()
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def get_reference_rows(query_name: str, data_dir: str) -> list[tuple]:
    return run_sql(build_sql(query_name), data_dir)[1]


def assert_matches_reference_sql(
    actual: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that `actual` has the same columns and rows as the reference SQL for `query_name`."""
    expected_columns, expected_rows = run_sql(build_sql(query_name), data_dir)
    assert actual.columns == expected_columns
    assert_rows_equal(actual, expected_rows)
