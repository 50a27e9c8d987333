"""Shared fixtures: a Spark session and the sample, edge-case and empty datasets."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import awkward_tables
from tests.builders import write_tables
from tillhouse import build_session
from tillhouse.concurrency import run_concurrently


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs many short queries, which are fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples: Path) -> Path:
    return samples / "sf0.001"


@pytest.fixture(scope="session")
def medium(samples: Path) -> Path:
    return samples / "sf0.01"


@pytest.fixture(scope="session")
def large(samples: Path) -> Path:
    return samples / "sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write edge-case tables with ties, duplicates, invalid keys and boundary values for every rule."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write all tables with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def on_all_tables(
    spark: SparkSession, medium: Path, awkward: Path, empty: Path
) -> Callable:
    """Return a function that runs a check on the sample, edge-case and empty datasets, concurrently to save time."""

    def run(check: Callable[[Path], None]) -> None:
        def check_with_context(data_dir: Path) -> None:
            try:
                check(data_dir)
            except Exception as error:
                error.add_note(f"On the tables in {data_dir}")
                raise

        run_concurrently(
            spark,
            [
                partial(check_with_context, data_dir)
                for data_dir in (medium, awkward, empty)
            ],
        )

    return run


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def writes(monkeypatch: pytest.MonkeyPatch) -> list:
    """Capture the ``QueryExecution`` of every DataFrame written to Parquet."""
    executions = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        executions.append(writer._df._jdf.queryExecution())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return executions
