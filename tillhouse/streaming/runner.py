"""Read feeds as streams and apply each micro-batch to a table store exactly once."""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import Feed
from tillhouse.sources.files import MAX_FILE_AGE
from tillhouse.sources.scratch import short_lived
from tillhouse.sources.store import Folder, TableStore


class CheckpointMismatch(RuntimeError):
    """Raised when the target was written with a different checkpoint, so its batch IDs are not comparable."""


def small_state_session(spark: SparkSession, partitions: int = 4) -> SparkSession:
    """Create a session for reading the streams of jobs whose state is only a few thousand running totals.

    Spark opens a state store per shuffle partition and checkpoints each one after every batch. With a
    cluster's usual partition count, that overhead would far exceed the cost of processing the data.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    return session


def stream_feed(
    spark: SparkSession, folder: Folder, feed: Feed, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a feed's staged rows from Parquet files as they arrive in ``folder``."""
    reader = spark.readStream.schema(feed.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", MAX_FILE_AGE).parquet(os.fspath(folder))


def start_streaming_job(
    stream_df: DataFrame,
    target: Folder,
    name: str,
    apply_batch: Callable[[TableStore, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch, storing the checkpoint under ``target``.

    Spark replays the last batch after a crash. The batch ID is committed in the same release as the
    batch's changes, so an already committed batch is detected and skipped.
    """
    root = TableStore(stream_df.sparkSession, target).root

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, root)
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress = store.properties.setdefault("streams", {}).setdefault(
            name, {"query": query_id, "batch": -1}
        )
        if progress["query"] != query_id:
            raise CheckpointMismatch(
                f"The checkpoint of {name} in {root} is not the one that filled it"
            )
        if batch_id <= progress["batch"]:
            # Stateful operators save their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_df.persist()
        try:
            with short_lived(batch_df.sparkSession):
                apply_batch(store, batch_df)
        finally:
            batch_df.unpersist()
        progress["batch"] = batch_id
        store.publish()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{root}/_checkpoints/{name}"
    )
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()


def make_latest_totals_reducer(
    keys: Sequence[str], count_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a reducer that keeps each key's latest running totals: the row with the highest ``count_column``."""

    def get_latest_totals(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(expr(f"max_by(struct(*), {count_column}) AS totals"))
            .selectExpr("totals.*")
        )

    return get_latest_totals
