"""Helpers for comparing Spark results with the reference SQL definitions, run in DuckDB on the same files."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.definitions import load_sql_definitions
from tillhouse.sources.tables import SCHEMAS

DEFINITIONS = load_sql_definitions()

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        if (path := Path(data_dir) / f"{name}.parquet").exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return connection


def run_query(
    data_dir: Path | str, sql: str, dependencies: Sequence[str] = ()
) -> list[tuple]:
    """Register the SQL definitions named in ``dependencies`` as views, then run the query and return its rows."""
    with connect_duckdb(data_dir) as connection:
        for name in dependencies:
            connection.execute(f"CREATE VIEW {name} AS {DEFINITIONS[name]}")
        return connection.sql(sql).fetchall()


def assert_matches_sql(
    actual_df: DataFrame, data_dir: Path | str, sql: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL query's result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types)), (
            actual_df.dtypes,
            expected.columns,
            types,
        )
        assert_same_rows(actual_df.collect(), expected.fetchall(), ordered)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates. Only floats are compared with a tolerance."""
    actual, expected = (
        list(rows) if ordered else sorted(rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{tuple(got)} != {tuple(wanted)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: Sequence) -> list:
    exact_key = [
        (False, 0) if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    return [exact_key, [value for value in row if isinstance(value, float)]]


def values(df: DataFrame, *exprs: str) -> list:
    """Collect the given SQL expressions as sorted tuples, or as scalars for a single expression."""
    rows = sorted(map(tuple, df.selectExpr(*exprs).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(exprs) == 1 else rows
