"""Streaming sales jobs: file ingestion, deduplication and daily revenue aggregation."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import SALES
from tillhouse.functions.dates import in_calendar, to_date_key
from tillhouse.functions.text import hash_columns, parse
from tillhouse.operators.joins import anti_join_history
from tillhouse.operators.merge import merge_into, partition_values, read_partitions
from tillhouse.operators.validation import get_invalid_rows, get_valid_rows
from tillhouse.plans.staging import refuse
from tillhouse.sources.csv_files import parse_stream_batch, stream_lines
from tillhouse.sources.literals import empty_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Folder, TableStore
from tillhouse.streaming.runner import make_latest_totals_reducer, start_streaming_job

INGESTED_SALES = "ingested_sales"
DISTINCT_SALES = "distinct_sales"
DAILY_REVENUE = "daily_channel_revenue"


def start_sales_ingestion(
    spark: SparkSession,
    folder: Folder,
    target: Folder,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Watch ``folder`` for sales CSV files, cast their valid records and append them exactly once.

    Rejected and incomplete files are listed in ``refused_sales_files``; invalid records go to ``quarantine_sales``.
    Without ``every``, the job processes the files present at startup and scans for incomplete files only once.
    """
    scan_path = os.fspath(folder)

    def ingest(store: TableStore, lines_df: DataFrame) -> None:
        nonlocal scan_path
        records_df = materialize(parse_stream_batch(lines_df, SALES))
        rejected_df = refuse(store, scan_path, SALES, records_df).where(
            "faulty_records > 0"
        )
        if not every:
            scan_path = None
        # A batch has at most `files_per_batch` files, which bounds the broadcast size.
        accepted_df = records_df.join(
            broadcast(rejected_df), "file_name", "anti"
        ).selectExpr("file_name", *SALES.columns)
        run_concurrently(
            store.spark,
            [
                lambda: store.append(INGESTED_SALES, _parse_sales(accepted_df)),
                lambda: store.append(
                    SALES.quarantine, get_invalid_rows(accepted_df, SALES)
                ),
            ],
        )

    return start_streaming_job(
        stream_lines(spark, os.fspath(folder), files_per_batch),
        target,
        INGESTED_SALES,
        ingest,
        every,
    )


def ingested_sales(spark: SparkSession, target: Folder) -> DataFrame:
    """Read the table written by :func:`start_sales_ingestion`. It is empty until the first file arrives."""
    store = TableStore(spark, target)
    if INGESTED_SALES in store:
        return store.read(INGESTED_SALES)
    return _parse_sales(empty_table(spark, f"file_name string, {SALES.text_ddl}"))


def _parse_sales(records_df: DataFrame) -> DataFrame:
    return get_valid_rows(records_df, SALES).selectExpr(
        "file_name",
        "order_id",
        "customer_id",
        "product_id",
        "product_name",
        "channel",
        f"{to_date_key('order_date')} AS date_key",
        "quantity",
        "revenue",
        "cost AS cogs",
        "gross_profit",
    )


def start_sales_deduplication(
    sales: DataFrame, target: Folder, every: str | None = None
) -> StreamingQuery:
    """Deduplicate sales, appending the first occurrence of each record. Corrections count as distinct records.

    Duplicates may arrive years apart, so batches are checked against the output table to avoid unbounded state.
    Duplicates share an order date, so each batch is compared only with the row hashes in its month partitions.
    """
    order_date_expr = parse("order_date", "date")
    records_df = sales.selectExpr(
        *(f"{parse(column, 'string')} AS {column}" for column in SALES.columns),
        f"{hash_columns(SALES.columns)} AS digest",
        f"IF({in_calendar(order_date_expr)}, left(trim(order_date), 7), 'unknown') AS order_month",
    )

    def append_new_records(store: TableStore, batch_df: DataFrame) -> None:
        months = partition_values(batch_df, "order_month")
        existing_df = read_partitions(
            store, DISTINCT_SALES, batch_df, "order_month", months
        )
        new_df = anti_join_history(batch_df.distinct(), existing_df, ["digest"])
        store.append(DISTINCT_SALES, new_df, partition_by="order_month")

    return start_streaming_job(
        records_df, target, DISTINCT_SALES, append_new_records, every
    )


def distinct_sales(spark: SparkSession, target: Folder) -> DataFrame:
    """Read the deduplicated records written by :func:`start_sales_deduplication`."""
    return TableStore(spark, target).read(DISTINCT_SALES).selectExpr(*SALES.columns)


def start_daily_channel_revenue(
    sales: DataFrame, target: Folder, every: str | None = None
) -> StreamingQuery:
    """Aggregate revenue per order date and channel, updating past days when rows arrive late.

    The state has one row per calendar day and channel, so it stays small without a watermark.
    """
    keys = ["order_date", "channel"]
    grouped_sales = get_valid_rows(sales, SALES).groupBy(*keys)
    totals_df = grouped_sales.agg(
        expr("count(*) AS sales_count"),
        expr("sum(revenue) AS total_revenue"),
        expr("sum(gross_profit) AS total_profit"),
        expr("max(loaded_at) AS last_loaded_at"),
        expr("year(order_date) AS order_year"),
    )

    def upsert(store: TableStore, updates_df: DataFrame) -> None:
        merge_into(
            store,
            DAILY_REVENUE,
            updates_df,
            "order_year",
            make_latest_totals_reducer(keys, "sales_count"),
        )

    return start_streaming_job(totals_df, target, DAILY_REVENUE, upsert, every)


def daily_channel_revenue(spark: SparkSession, target: Folder) -> DataFrame:
    """Read the summary table maintained by :func:`start_daily_channel_revenue`."""
    return TableStore(spark, target).read(DAILY_REVENUE).drop("order_year")
