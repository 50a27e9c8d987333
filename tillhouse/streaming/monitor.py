"""Streaming data quality monitoring for all feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import AB_TEST, SALES, Feed
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import merge_into
from tillhouse.operators.validation import with_validity
from tillhouse.sources.store import Folder, TableStore
from tillhouse.streaming.runner import make_latest_totals_reducer, start_streaming_job

FEED_QUALITY = "feed_quality"

MAX_INVALID_PERCENT = 5
LATE_AFTER_DAYS = 7

# Event date column for each feed. Churn rows are snapshots with no event date, so they are never late.
_EVENT_DATE_COLUMNS = {SALES: "order_date", AB_TEST: "conversion_date"}


def start_quality_monitor(
    feeds: Mapping[Feed, DataFrame], target: Folder, every: str | None = None
) -> StreamingQuery:
    """Count total, invalid and late rows per feed and load date, marking days above ``MAX_INVALID_PERCENT`` as FAIL."""
    keys = ["table_name", "load_date"]
    grouped_rows = union_all(
        _validate_feed(staged_df, feed) for feed, staged_df in feeds.items()
    ).groupBy(*keys)
    counts_df = grouped_rows.agg(
        expr("count(*) AS total_rows"),
        expr("count_if(NOT valid) AS invalid_rows"),
        expr(
            f"count_if(valid AND datediff(load_date, event_day) > {LATE_AFTER_DAYS}) AS late_rows"
        ),
    )
    quality_df = counts_df.selectExpr(
        "*",
        f"IF(100 * invalid_rows > {MAX_INVALID_PERCENT} * total_rows, 'FAIL', 'PASS') AS status",
        "year(load_date) AS load_year",
    )

    def upsert(store: TableStore, updates_df: DataFrame) -> None:
        merge_into(
            store,
            FEED_QUALITY,
            updates_df,
            "load_year",
            make_latest_totals_reducer(keys, "total_rows"),
        )

    return start_streaming_job(quality_df, target, FEED_QUALITY, upsert, every)


def feed_quality(spark: SparkSession, target: Folder) -> DataFrame:
    """Read the table maintained by :func:`start_quality_monitor`."""
    return TableStore(spark, target).read(FEED_QUALITY).drop("load_year")


def _validate_feed(staged_df: DataFrame, feed: Feed) -> DataFrame:
    return with_validity(staged_df, feed).selectExpr(
        f"'{feed.table}' AS table_name",
        "date(loaded_at) AS load_date",
        "valid",
        f"{_EVENT_DATE_COLUMNS.get(feed, 'date(NULL)')} AS event_day",
    )
