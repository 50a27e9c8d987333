"""Helpers for reading corpus tables and selecting the ``doc_id`` and ``text`` columns that every operator uses."""

from pyspark.sql import DataFrame, SparkSession

# Treat null text as empty and replace invalid UTF-8 with U+FFFD.
TEXT_EXPR = "make_valid_utf8(coalesce(CAST(text AS string), ''))"
DIGEST_EXPR = f"unhex(sha2({TEXT_EXPR}, 256))"

# Spark's defaults suit narrow rows. A batch of 10,000 documents would exhaust a Python worker's memory.
ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet`` from any file system that Spark supports."""
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def configure_arrow_batches(spark: SparkSession) -> None:
    """Apply :data:`ARROW_BATCH_CONFIG` without overriding existing session settings. Does not affect results."""
    for key, value in ARROW_BATCH_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid name collisions with intermediate columns."""
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", f"{TEXT_EXPR} AS text")
