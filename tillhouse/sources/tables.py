"""A common interface for reading tables by name from any supported source."""

import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Union

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import FEEDS
from tillhouse.schema import DIM_DATE, WAREHOUSE_TABLES
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.literals import calendar
from tillhouse.sources.store import Folder, TableStore, may_overlap_date_range

SCHEMAS = {
    "landing_files": "file_name string, feed string, arrived_at timestamp_ntz, csv_text string",
    **{feed.table: feed.ddl for feed in FEEDS},
    **{table.name: table.ddl for table in WAREHOUSE_TABLES.values()},
}

Source = Union[
    Folder, TableStore, Mapping[str, DataFrame], "Tables", Sequence["Source"]
]


class MissingTable(LookupError):
    """Raised when a required table is missing from the source."""


@dataclass(frozen=True)
class _ResolvedTable:
    rows: DataFrame
    folders: list[str] | None = None


_TableResolver = Callable[[str], _ResolvedTable | None]


class Tables:
    """Looks up tables by name. Each table is resolved once, so every read sees the same snapshot."""

    def __init__(self, spark: SparkSession, resolvers: list[_TableResolver]):
        self.spark = spark
        self._finders = resolvers
        self._opened: dict[str, _ResolvedTable | None] = {}

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        table = self._find(name)
        if table:
            return table.rows
        if name == DIM_DATE.name:
            return calendar(self.spark)
        raise MissingTable(f"The source has no table {name}")

    def folders(self, name: str) -> list[str] | None:
        """Return the table's data folders, or None if it is missing or exists only as a DataFrame."""
        table = self._find(name)
        return table.folders if table else None

    def around(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Read a fact table, pruning month partitions outside the date range. Callers must still filter the rows."""
        df, folders = self[name], self.folders(name) or []
        matching_folders = [
            folder
            for folder in folders
            if may_overlap_date_range(folder, start_date, end_date)
        ]
        return (
            df
            if matching_folders == folders
            else self.spark.read.schema(df.schema).parquet(*matching_folders)
        )

    def copy_into(
        self, store: TableStore, name: str, new_name: str | None = None
    ) -> None:
        """Copy a table into ``store``: as a shallow copy if it is file-backed, otherwise by writing its rows."""
        df, folders = self[name], self.folders(name)
        if folders is None:
            store.replace(new_name or name, df)
        else:
            store.link(new_name or name, folders, ", ".join(map(" ".join, df.dtypes)))

    def _find(self, name: str) -> _ResolvedTable | None:
        if name not in self._opened:
            self._opened[name] = next(
                filter(None, (resolve(name) for resolve in self._finders)), None
            )
        return self._opened[name]


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a table source, which can be any of the following:

    * a folder containing ``<table>.parquet`` files or folders, read with the declared schemas;
    * a :class:`TableStore`, or its folder, at its current release;
    * a mapping from table names to DataFrames;
    * a list of sources, where each table is read from the first source that contains it.

    The date dimension is generated if the source has no ``dim_date``.
    """
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return Tables(
            spark,
            [lambda name: _ResolvedTable(source[name]) if name in source else None],
        )
    if isinstance(source, TableStore):
        return Tables(spark, [_make_store_resolver(source)])
    if isinstance(source, str | os.PathLike):
        store = TableStore(spark, source)
        return Tables(
            spark,
            [_make_store_resolver(store), _make_folder_resolver(spark, store.root)],
        )
    return Tables(
        spark, [open_tables(spark, child_source)._find for child_source in source]
    )


def _make_store_resolver(store: TableStore) -> _TableResolver:
    return lambda name: (
        _ResolvedTable(store.read(name), store.folders(name)) if name in store else None
    )


def _make_folder_resolver(spark: SparkSession, folder: str) -> _TableResolver:
    fs = HadoopFileSystem(spark, folder)

    def resolve(name: str) -> _ResolvedTable | None:
        path = f"{folder}/{name}.parquet"
        if name not in SCHEMAS or not fs.exists(path):
            return None
        return _ResolvedTable(spark.read.schema(SCHEMAS[name]).parquet(path), [path])

    return resolve
