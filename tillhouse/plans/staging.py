"""Ingest CSV files from the landing folder into the three staging tables."""

import os
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import FEEDS, Feed
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_dimension
from tillhouse.quality.staging import staging_preview
from tillhouse.sources.csv_files import (
    list_file_paths,
    read_records,
    find_rejected_files,
    skipped_files,
)
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.literals import empty_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Folder, TableStore


def stage_csv_files(
    spark: SparkSession,
    landing: Folder,
    target: Folder | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Load the files in ``<landing>/sales``, ``churn`` and ``ab_test`` as strings, overwriting the staging tables.

    A file is rejected entirely if any record has the wrong field count or a field that is too long. Rejected
    files are left in place and logged with the reason in ``refused_<feed>_files``, as are incomplete uploads.
    Rows are timestamped with their file's ``arrived_at`` from ``arrivals`` (feed, file_name, arrived_at),
    falling back to its modification time. ``staging_preview`` holds three sample rows from each table.

    Returns row, null and character counts per staged column, to reconcile with the sender's control totals.
    """
    landing, store = _require_landing_folder(spark, landing), TableStore(spark, target)

    def stage_feed(feed: Feed) -> None:
        store.drop(feed.table, feed.refusals, _file_log_name(feed))
        _append_files(store, f"{landing}/{feed.name}", feed, arrivals)

    run_concurrently(spark, [partial(stage_feed, feed) for feed in FEEDS])
    store.replace("staging_preview", staging_preview(spark, store))
    store.publish()
    return union_all(_control_totals(store.read(feed.table), feed) for feed in FEEDS)


def stage_new_files(
    store: TableStore, landing: Folder, arrivals: DataFrame | None = None
) -> None:
    """Append new files to staging and publish. Files whose records were already staged or rejected are not read."""
    spark, landing = store.spark, _require_landing_folder(store.spark, landing)

    def stage_feed(feed: Feed) -> None:
        folder = f"{landing}/{feed.name}"
        log_table = _file_log_name(feed)
        all_files = list_file_paths(spark, folder)
        has_logged_files = log_table in store and not store.read(log_table).isEmpty()
        new_files = (
            all_files.join(store.read(log_table), "file_path", "anti")
            if has_logged_files
            else all_files
        )
        # Safe to collect: these paths are a subset of the file listing, which Spark already holds on the driver.
        paths = [row.file_path for row in new_files.collect()]
        if paths or feed.table not in store:
            _append_files(
                store, folder, feed, arrivals, paths if has_logged_files else None
            )

    run_concurrently(spark, [partial(stage_feed, feed) for feed in FEEDS])
    store.publish()


def refuse(
    store: TableStore, folder: str | None, feed: Feed, records: DataFrame
) -> DataFrame:
    """Log files with malformed ``records`` as rejected, plus any unlogged incomplete uploads in ``folder``, if given."""
    rejected = find_rejected_files(records)
    if folder is not None:
        skipped = skipped_files(store.spark, folder)
        if feed.refusals in store and not skipped.isEmpty():
            skipped = skipped.join(store.read(feed.refusals), "file_path", "anti")
        rejected = rejected.unionByName(skipped)
    return store.append(feed.refusals, rejected)


def _require_landing_folder(spark: SparkSession, landing: Folder) -> str:
    landing = os.fspath(landing)
    if not HadoopFileSystem(spark, landing).exists(landing):
        raise FileNotFoundError(landing)
    return landing


def _file_log_name(feed: Feed) -> str:
    return f"staged_{feed.name}_files"


def _append_files(
    store: TableStore,
    folder: str,
    feed: Feed,
    arrivals: DataFrame | None,
    only: Collection[str] | None = None,
) -> None:
    # Materialize so the CSV is parsed once. The rejection and file logs then read only file names and flags.
    records = materialize(read_records(store.spark, folder, feed, only=only))
    log_files = partial(
        store.append, _file_log_name(feed), records.select("file_path").distinct()
    )
    rejected, _ = run_concurrently(
        store.spark, [partial(refuse, store, folder, feed, records), log_files]
    )
    if arrivals is None:
        arrivals = empty_table(
            store.spark, "feed string, file_name string, arrived_at timestamp_ntz"
        )
    arrival_times = arrivals.where(f"feed = '{feed.name}'").selectExpr(
        "file_name", "arrived_at"
    )
    file_events = arrival_times.unionByName(
        rejected.selectExpr("file_name", "true AS refused"), allowMissingColumns=True
    )
    file_metadata = file_events.groupBy("file_name").agg(
        expr("max(arrived_at) AS arrived_at"), expr("any(refused) AS refused")
    )
    accepted = join_dimension(records, file_metadata, "file_name", "left").where(
        "refused IS NULL"
    )
    store.append(
        feed.table,
        accepted.selectExpr(
            *feed.columns, "coalesce(arrived_at, modified_at) AS loaded_at"
        ),
    )


def _control_totals(staged: DataFrame, feed: Feed) -> DataFrame:
    totals = ", ".join(
        f"""('{column}' AS column_name, count(*) AS row_count, count_if({column} IS NULL) AS null_count,
             coalesce(sum(length({column})), 0) AS total_chars)"""
        for column in feed.columns
    )
    return staged.selectExpr(f"array({totals}) AS totals").selectExpr(
        f"'{feed.table}' AS table_name", "inline(totals)"
    )
