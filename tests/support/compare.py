"""Helpers for comparing results and running reference SQL on Parquet tables with DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from parcelclock.sources import SCHEMAS
from parcelclock.specs import inline_dependencies, get_spec_sql


def to_sorted_rows(result: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, optionally selecting columns from a DataFrame."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).collect()
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows match in any order, including duplicates, with a float tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and type(got) is type(wanted)


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = folder / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(folder: Path, query: str) -> list[tuple]:
    """Run a query and return its rows. The query may reference named SQL specs as tables."""
    with connect_duckdb(folder) as connection:
        return connection.execute(inline_dependencies(query)).fetchall()


def assert_matches_spec(df: DataFrame, spec_name: str, folder: Path):
    """Assert that the DataFrame has the same columns and rows as the named SQL spec."""
    assert_matches_sql(df, get_spec_sql(spec_name), folder)


def assert_matches_sql(df: DataFrame, query: str, folder: Path):
    """Assert that the DataFrame's columns and rows match a query on the folder's tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.execute(query)
        assert df.columns == [column[0] for column in expected.description]
        assert_same_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final plan if the DataFrame has been collected)."""
    return df._jdf.queryExecution().executedPlan().toString()
