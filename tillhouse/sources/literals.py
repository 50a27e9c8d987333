"""Builders for literal DataFrames and generated dimensions."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.dates import CALENDAR_START, CALENDAR_END, to_date_key
from tillhouse.schema import STANDARD_CHANNELS


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{ddl}>>)) LIMIT 0")


def literal_table(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it requires no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def calendar(
    spark: SparkSession, first: date = CALENDAR_START, last: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension for an inclusive range. ``week`` is the ISO week; ``year`` is not the ISO year."""
    return spark.sql(f"""
        SELECT {to_date_key("full_date")} AS date_key,
               full_date,
               smallint(year(full_date)) AS year,
               smallint(quarter(full_date)) AS quarter,
               smallint(month(full_date)) AS month,
               date_format(full_date, 'MMMM') AS month_name,
               smallint(weekofyear(full_date)) AS week,
               smallint(day(full_date)) AS day,
               date_format(full_date, 'EEEE') AS day_name,
               weekday(full_date) >= 5 AS is_weekend
        FROM (SELECT DATE '{first}' + int(id) AS full_date FROM range(0, {(last - first).days + 1}, 1, 1))
    """)


def standard_channels(spark: SparkSession) -> DataFrame:
    """Build the seed rows for the channel dimension, with ids starting at 1."""
    rows = ", ".join(
        f"({channel_id}L, '{name}')"
        for channel_id, name in enumerate(STANDARD_CHANNELS, start=1)
    )
    return spark.sql(f"SELECT inline(array({rows})) AS (channel_id, channel_name)")
