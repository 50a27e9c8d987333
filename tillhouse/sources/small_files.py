"""Scan large numbers of small files without creating excessive tasks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast


def scan_small_files(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read_fn`` with file listing and partitioning settings tuned for small files.

    By default, Spark lists each input path in a separate task and estimates the cost of opening a file at 4 MB.
    A scan retains the config of the session that created it, so a dedicated session is used. The caller's settings
    take precedence and are not modified, and the result is bound to the caller's session.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        **spark.conf.getAll,
    }
    session = spark.newSession()
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    # A join inherits its left side's session, so cross join from a one-row, zero-column DataFrame to rebind the scan.
    return broadcast(spark.sql("VALUES 0").select()).crossJoin(read_fn(session))
