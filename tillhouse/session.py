"""Spark session builder with default settings tuned for these jobs.

Job results do not depend on these settings, so any session can be used.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Micro-batches are cached; this lets adaptive query execution resize their partitions too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # One load compiles several hundred classes, and the next batch needs the same ones.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site costs a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
