"""Small helpers for reshaping and combining DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions.dates import CALENDAR_START, CALENDAR_END, date_key_between
from tillhouse.schema import Table
from tillhouse.sources.literals import calendar


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def conform_to_schema(
    df: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the table's columns from ``df`` in schema order, followed by the ``keep`` columns.

    A missing column takes its default, or null if it is nullable. Otherwise ``ValueError`` is raised.
    """
    input_columns, select_exprs = set(df.columns), []
    for column in table.attributes:
        if (
            column.name not in input_columns
            and column.default is None
            and not column.nullable
        ):
            raise ValueError(f"{table.name} needs a value for {column.name}")
        value = (
            column.name if column.name in input_columns else column.default or "NULL"
        )
        select_exprs.append(f"CAST({value} AS {column.type}) AS {column.name}")
    return df.selectExpr(*select_exprs, *keep)


def join_calendar(
    facts: DataFrame, first: date = CALENDAR_START, last: date = CALENDAR_END
) -> DataFrame:
    """Keep rows whose ``date_key`` is a valid calendar date from ``first`` to ``last``, and add ``full_date``.

    The calendar has a fixed 4,018 rows, so it is broadcast. The key range is also pushed down to the Parquet scan.
    """
    first = max(first, CALENDAR_START)
    last = min(last, CALENDAR_END)
    dates = calendar(facts.sparkSession, first, last).selectExpr(
        "date_key", "full_date"
    )
    return facts.where(date_key_between("date_key", first, last)).join(
        broadcast(dates), "date_key"
    )


def unpivot_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Unpivot each row into one row per attribute, with its name in ``attribute`` and its value in ``segment``."""
    structs = ", ".join(
        f"named_struct('attribute', '{name}', 'segment', {name})" for name in attributes
    )
    return df.selectExpr("*", f"inline(array({structs}))")


def date_spine(df: DataFrame, column: str, interval_unit: str) -> DataFrame:
    """Generate one row per DAY or MONTH from the minimum to the maximum date in ``column``."""
    dates = df.selectExpr(
        f"sequence(min({column}), max({column}), INTERVAL 1 {interval_unit}) AS dates"
    )
    return dates.selectExpr(f"explode(dates) AS {column}")
