"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A numbered JSON manifest in ``_releases`` lists the folders that make up
each table, and readers use the latest manifest. A commit therefore creates a single small file: if a job
fails before that, the previous release remains current, and nothing is ever overwritten.

    <root>/_releases/00000002.json
    <root>/fact_sales/write=<id>/part-*.parquet
    <root>/sales_star/write=<id>/sale_month=2024-05/part-*.parquet
"""

import json
import logging
import os
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.literals import empty_table
from tillhouse.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

Folder = str | os.PathLike

_MONTH = "month_key"


class ConcurrentPublish(RuntimeError):
    """Raised when another job published to the same store first. Rerun the failed job."""


@dataclass
class StoredTable:
    """A table's manifest entry. Folders are relative to the store root, unless they link to external data."""

    ddl: str
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None


class TableStore:
    """A snapshot of the latest release under ``root``, plus the changes made through this instance.

    Changes are visible to other readers only after :meth:`publish`. If ``root`` is omitted, the store uses a new
    folder under ``spark.checkpoint.dir``. A store supports a single writer and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, root: Folder | None = None):
        location = new_scratch_path(spark) if root is None else os.fspath(root)
        self.spark = spark
        self._files = HadoopFileSystem(spark, location)
        self.root = self._files.absolute(location)
        self.release = self._latest_release()
        manifest = (
            json.loads(self._files.read_text(self._manifest(self.release)))
            if self.release
            else {}
        )
        self._tables = {
            name: StoredTable(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        self.properties: dict[str, Any] = manifest.get("properties", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the table's data folders, oldest first, for tools that read Parquet directly."""
        return [self._resolve(folder) for folder in self._tables[name].folders]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the table. Later writes don't affect the returned DataFrame."""
        return self._read(name, self._tables[name].folders)

    def read_newest(self, name: str) -> DataFrame:
        """Read only the rows most recently added to the table."""
        folders = self._tables[name].folders
        write_dirs = [folder.partition(f"/{_MONTH}=")[0] for folder in folders]
        return self._read(
            name,
            [
                folder
                for folder, write_dir in zip(folders, write_dirs)
                if write_dir == write_dirs[-1]
            ],
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table with ``df`` and return the written rows."""
        self._tables[name] = self._write(name, df, partition_by)
        return self.read(name)

    def replace_noting(
        self, name: str, df: DataFrame, metadata_column: str
    ) -> DataFrame:
        """Replace the table with ``df``, excluding ``metadata_column``. Return the written rows, including it."""
        written_df = self.replace(name, df)
        self._tables[name].ddl = ", ".join(_column_ddl(df.drop(metadata_column)))
        return written_df

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``df`` without modifying existing files, and return the newly written rows.

        Supports additive schema evolution: new columns are null in existing rows.
        """
        existing_folders = self._compatible_folders(name, df, partition_by)
        added = self._write(name, df, partition_by)
        self._tables[name] = StoredTable(
            added.ddl, existing_folders + added.folders, partition_by
        )
        return self._read(name, added.folders)

    def append_by_month(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`append`, but partition by the month of ``date_key`` so readers can prune other months.

        The month is not part of the table schema, so these folders can coexist with unpartitioned ones.
        """
        existing_folders = self._compatible_folders(name, df, None)
        folder = _new_folder(name)
        df.selectExpr("*", f"date_key DIV 100 AS {_MONTH}").write.parquet(
            self._resolve(folder), partitionBy=_MONTH
        )
        new_folders = [
            f"{folder}/{month}"
            for month in self._files.names(self._resolve(folder), f"{_MONTH}=*")
        ]
        self._tables[name] = StoredTable(
            ", ".join(_column_ddl(df)), existing_folders + new_folders
        )
        return self._read(name, new_folders)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str, values: Iterable
    ) -> None:
        """Replace the partitions matching ``values`` with ``df``, leaving all other partitions' files in place."""
        replaced_partitions = {f"{partition_by}={value}" for value in values}
        existing_folders = self._compatible_folders(name, df, partition_by)
        retained_folders = [
            folder
            for folder in existing_folders
            if folder.rpartition("/")[2] not in replaced_partitions
        ]
        added = self._write(name, df, partition_by)
        self._tables[name] = StoredTable(
            added.ddl, retained_folders + added.folders, partition_by
        )

    def compact(self, name: str) -> None:
        """Compact a table into well-sized files. A shallow copy becomes a deep copy."""
        df = self.read(name)
        partition_by = self._tables[name].partition_by
        if any(f"/{_MONTH}=" in folder for folder in self._tables[name].folders):
            self.drop(name)
            rebalanced_df = df.selectExpr("*", f"date_key DIV 100 AS {_MONTH}").hint(
                "rebalance", _MONTH
            )
            self.append_by_month(name, rebalanced_df.drop(_MONTH))
        else:
            self.replace(
                name, df if partition_by else df.hint("rebalance"), partition_by
            )

    def unused_folders(self) -> list[str]:
        """List the current tables' unreferenced folders, left by earlier releases and failed runs.

        The store never deletes them. They are safe to remove once no job is writing, or reading an older release.
        """
        unused = []
        for name, table in sorted(self._tables.items()):
            used = {"/".join(folder.split("/")[:2]) for folder in table.folders}
            write_dirs = (
                self._files.names(self._resolve(name))
                if self._files.exists(self._resolve(name))
                else []
            )
            unused += [
                self._resolve(f"{name}/{write_dir}")
                for write_dir in write_dirs
                if f"{name}/{write_dir}" not in used
            ]
        return unused

    def link(self, name: str, folders: list[str], ddl: str) -> None:
        """Register a table as a shallow copy of external Parquet data, which is never modified."""
        self._tables[name] = StoredTable(ddl, list(folders))

    def drop(self, *names: str) -> None:
        """Drop these tables from the next release without deleting their files."""
        for name in names:
            self._tables.pop(name, None)

    def start_over(self) -> None:
        """Clear all tables and properties, so the next release contains only subsequent writes."""
        self._tables, self.properties = {}, {}

    def publish(self) -> None:
        """Atomically commit all pending changes as a new release."""
        tables = {name: asdict(table) for name, table in sorted(self._tables.items())}
        manifest = json.dumps(
            {"tables": tables, "properties": self.properties}, indent=1
        )
        try:
            self._files.create_text(self._manifest(self.release + 1), manifest)
        except FileExistsError as error:
            raise ConcurrentPublish(
                f"{self.root} has changed since release {self.release}"
            ) from error
        self.release += 1
        log.info(
            "Published release %d of %s: %s", self.release, self.root, ", ".join(tables)
        )

    def _manifest(self, release: int) -> str:
        return f"{self.root}/_releases/{release:08d}.json"

    def _latest_release(self) -> int:
        """Find the latest release. Numbers are contiguous, so an exponential search avoids listing all manifests."""
        latest, step = 0, 1
        while step:
            if self._files.exists(self._manifest(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _resolve(self, folder: str) -> str:
        return (
            folder
            if ":/" in folder or folder.startswith("/")
            else f"{self.root}/{folder}"
        )

    def _compatible_folders(
        self, name: str, df: DataFrame, partition_by: str | None
    ) -> list[str]:
        if name not in self:
            return []
        table = self._tables[name]
        if table.partition_by != partition_by or not set(table.ddl.split(", ")) <= set(
            _column_ddl(df)
        ):
            raise ValueError(
                f"The rows don't fit {name} ({table.ddl}; partitioned by {table.partition_by})"
            )
        return table.folders

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> StoredTable:
        folder = _new_folder(name)
        path = self._resolve(folder)
        ddl = ", ".join(_column_ddl(df))
        if partition_by is None:
            df.write.parquet(path)
            return StoredTable(ddl, [folder])
        # Rebalancing coalesces small partitions into a few files and splits large ones across tasks.
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
        partitions = self._files.names(path, f"{partition_by}=*")
        return StoredTable(
            ddl, [f"{folder}/{partition}" for partition in partitions], partition_by
        )

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        table = self._tables[name]
        if not folders:
            return empty_table(self.spark, table.ddl)
        reader = self.spark.read.schema(table.ddl)
        paths = map(self._resolve, folders)
        if table.partition_by is None:
            return reader.parquet(*paths)
        columns = [column.split()[0] for column in table.ddl.split(", ")]
        return (
            reader.option("basePath", self._resolve(name))
            .parquet(*paths)
            .selectExpr(*columns)
        )


def may_overlap_date_range(folder: str, start_date: date, end_date: date) -> bool:
    """Return False only for a :meth:`TableStore.append_by_month` partition outside the inclusive date range."""
    month = folder.rpartition("/")[2].removeprefix(f"{_MONTH}=")
    is_monthly = f"/{_MONTH}=" in folder and month.isdigit()
    return not is_monthly or (start_date.year, start_date.month) <= divmod(
        int(month), 100
    ) <= (end_date.year, end_date.month)


def _new_folder(name: str) -> str:
    return f"{name}/write=w{uuid4().hex}"


def _column_ddl(df: DataFrame) -> list[str]:
    return [f"{name} {data_type}" for name, data_type in df.dtypes]
