"""Intermediate tables for multi-step jobs, written to shared storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillhouse.operators.joins import salted_join
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.scratch import materialize, transient_folder

# With a few fixed-width columns, a hash table of this many rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 250_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A folder of its own under ``spark.checkpoint.dir`` that lasts as long as a ``with`` block."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = transient_folder(spark)
        self._numbers = count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        HadoopFileSystem(self.spark, self._folder).release(self._folder)

    def new_folder(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that stays readable until the ``with`` block exits."""
        folder = self.new_folder()
        with dropping_shuffles(self.spark):
            df.write.parquet(folder, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(folder)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that stays readable until the application ends."""
        with dropping_shuffles(self.spark):
            return materialize(df)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up a write's shuffle files as soon as it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def is_broadcastable(num_rows: int) -> bool:
    """Return whether a table of ``num_rows`` fixed-width rows is small enough to broadcast."""
    return num_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast fixed-width ``df`` to avoid a shuffle if ``max_rows``, an upper bound on its row count, is small."""
    return broadcast(df) if is_broadcastable(max_rows) else df


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, max_rows: int, how: str = "inner"
) -> DataFrame:
    """Join a fixed-width lookup table on its first column. Broadcast it if small; otherwise salt the hot keys."""
    key = lookup.columns[0]
    return (
        df.join(broadcast(lookup), key, how)
        if is_broadcastable(max_rows)
        else salted_join(df, lookup, key, how)
    )


def choose_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return a group count that keeps groups within ``group_size``, making them up to 8x smaller to use all cores."""
    return max(
        ceil(total_size / group_size),
        min(
            ceil(8 * total_size / group_size), 4 * spark.sparkContext.defaultParallelism
        ),
        1,
    )
