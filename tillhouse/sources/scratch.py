"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import HadoopFileSystem

_scoped_temp_folders: ContextVar[list[str]] = ContextVar("transient folders")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, for jobs without an explicit target."""
    return f"{get_scratch_root(spark)}/tillhouse-{uuid4().hex}"


def transient_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder on shared storage that is deleted on application exit."""
    parent = get_scratch_root(spark)
    folder = HadoopFileSystem(spark, parent).transient_folder(parent)
    _scoped_temp_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary folders this thread created within the block. Intended for long-running jobs."""
    temp_folders: list[str] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            HadoopFileSystem(spark, folder).release(folder)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back.

    This truncates lineage like a checkpoint, but also enables column pruning and accurate size statistics
    for join planning. Filters on ``partition_by`` benefit from partition pruning. The files are retained
    until the application exits.
    """
    spark = df.sparkSession
    folder = f"{transient_folder(spark)}/rows"
    df.write.parquet(folder, partitionBy=partition_by)
    materialized = spark.read.schema(df.schema).parquet(folder)
    return materialized.select(*df.columns) if partition_by else materialized
