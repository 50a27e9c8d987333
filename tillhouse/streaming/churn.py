"""Maintain each customer's latest churn state from profile updates that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import CHURN
from tillhouse.operators.profiles import merge_versions, get_latest_versions
from tillhouse.operators.validation import get_invalid_rows, cast_feed_columns
from tillhouse.sources.store import Folder, TableStore
from tillhouse.streaming.runner import start_streaming_job

CHURN_STATE = "churn_state"
_OUTPUT_COLUMNS = (
    "membership_status",
    "churn_flag",
    "churn_date",
    "total_spend",
    "engagement_score",
)


def start_churn_upsert(
    churn: DataFrame, target: Folder, every: str | None = None, compact_every: int = 100
) -> StreamingQuery:
    """Append each batch's latest profiles and quarantine invalid rows.

    Each batch writes only the customers it contains. A customer's versions are merged on read, and
    compacted once ``compact_every`` batches have accumulated. The table retains the latest row's raw
    strings, so a conflicting record is detected even if it arrives much later.
    """

    def upsert(store: TableStore, staged_df: DataFrame) -> None:
        run_concurrently(
            store.spark,
            [
                lambda: store.append(CHURN_STATE, get_latest_versions(staged_df)),
                lambda: store.append(
                    CHURN.quarantine, get_invalid_rows(staged_df, CHURN)
                ),
            ],
        )
        if len(store.folders(CHURN_STATE)) >= compact_every:
            store.replace(CHURN_STATE, merge_versions(store.read(CHURN_STATE)))

    return start_streaming_job(churn, target, CHURN_STATE, upsert, every)


def churn_state(spark: SparkSession, target: Folder) -> DataFrame:
    """Read the typed state from :func:`start_churn_upsert`. Attributes are null while ``conflict`` is true."""
    profiles_df = cast_feed_columns(
        merge_versions(TableStore(spark, target).read(CHURN_STATE)), CHURN
    )
    output_exprs = (
        f"IF(conflict, NULL, {column}) AS {column}" for column in _OUTPUT_COLUMNS
    )
    return profiles_df.selectExpr("customer_id", "loaded_at", "conflict", *output_exprs)
