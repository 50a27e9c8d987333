"""Resumable backfill of staged sales in monthly batches.

A batch is one calendar month of ``loaded_at``. Its dimension rows, facts, quarantined rows and
``load_log`` entry are published in one atomic release. Writes from an interrupted batch are not published:
readers never see them, and the next run reprocesses the batch. Late-arriving deliveries for a month that
is already loaded form an additional batch for that month.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import SALES
from tillhouse.functions.numbers import to_money, total
from tillhouse.operators.deliveries import log_rows, new_rows, with_row_hash
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import partition_values
from tillhouse.operators.validation import ScreenedBatch, screen
from tillhouse.plans.loader import WarehouseLoader
from tillhouse.schema import DIM_CHANNEL, DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from tillhouse.sources.literals import empty_table
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

LOAD_LOG = "load_log"
_LOG_DDL = """batch_month date, staged_rows bigint, rejected_rows bigint, new_customers bigint, new_products bigint,
              new_channels bigint, fact_rows_after bigint, revenue_after decimal(22,2)"""


@dataclass(frozen=True)
class BackfillProgress:
    """Progress reported after a batch's dimensions are written, and again after the batch is ``published``."""

    month: date
    position: int
    batches: int
    published: bool


def backfill_steps(
    spark: SparkSession, source: Source, target: Folder
) -> Iterator[BackfillProgress]:
    """Load pending deliveries, oldest month first, and yield progress. The caller may stop at any step."""
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    loader = WarehouseLoader(store)
    loader.start_from(tables, [DIM_CUSTOMER, DIM_PRODUCT, DIM_CHANNEL, FACT_SALES])
    backlog = new_rows(store, FACT_SALES.name, tables[SALES.table])
    if backlog is None:
        return
    # Parse the backlog once and partition it by month, so that each batch reads only its own files.
    backlog_with_month = with_row_hash(backlog).selectExpr(
        "*", "trunc(date(loaded_at), 'MM') AS batch_month"
    )
    pending = screen(backlog_with_month, SALES, partition_by="batch_month")
    months = sorted(partition_values(backlog_with_month, "batch_month"))
    # Aggregate the existing facts once per run; each batch then updates the totals incrementally.
    initial_totals = store.read("fact_sales").selectExpr(
        "count(*) AS fact_rows_after", f"{total('revenue')} AS revenue_after"
    )
    totals = initial_totals.first()

    for batch_index, month in enumerate(months):
        batch = pending.where(f"batch_month = DATE '{month}'")
        written = _write_dimensions(loader, batch.valid)
        yield BackfillProgress(month, batch_index, len(months), published=False)

        written |= _write_facts(loader, batch)
        totals = store.append(
            LOAD_LOG, _build_log_entry(month, written, totals)
        ).first()
        store.publish()
        yield BackfillProgress(month, batch_index, len(months), published=True)


def backfill_sales(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Load all pending months of staged sales and return the full load log."""
    root = TableStore(spark, target).root
    for step in backfill_steps(spark, source, root):
        log.info("Backfill of %s: %s", root, step)
    return _read_load_log(TableStore(spark, root))


def resume_interrupted_load(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Simulate a failure between the middle batch's dimension and fact writes, then resume the backfill.

    The second run recovers its state from the target folder alone. The returned log matches an uninterrupted run's.
    """
    root = TableStore(spark, target).root
    for step in backfill_steps(spark, source, root):
        if step.position == step.batches // 2 and not step.published:
            break
    return backfill_sales(spark, source, root)


def _read_load_log(store: TableStore) -> DataFrame:
    return (
        store.read(LOAD_LOG)
        if LOAD_LOG in store
        else empty_table(store.spark, _LOG_DDL)
    )


def _write_dimensions(
    loader: WarehouseLoader, sales: DataFrame
) -> dict[str, DataFrame]:
    steps = {
        "customer": lambda: loader.add_placeholder_customers(sales),
        "product": lambda: loader.add_products(sales),
        "channel": lambda: loader.add_channels(sales),
    }
    return dict(zip(steps, run_concurrently(loader.store.spark, steps.values())))


def _write_facts(loader: WarehouseLoader, batch: ScreenedBatch) -> dict[str, DataFrame]:
    hashes = union_all(
        df.select("loaded_at", "row_hash") for df in (batch.valid, batch.invalid)
    )
    steps = [
        lambda: loader.append_sales(batch.valid),
        lambda: loader.quarantine_sales(batch.invalid.drop("row_hash", "batch_month")),
        lambda: log_rows(loader.store, FACT_SALES.name, hashes),
    ]
    facts, rejects, _ = run_concurrently(loader.store.spark, steps)
    return {"fact": facts, "reject": rejects}


def _build_log_entry(
    month: date, written: dict[str, DataFrame], previous_totals: Row
) -> DataFrame:
    tagged_rows = union_all(
        df.selectExpr(
            f"'{kind}' AS kind", "revenue" if kind == "fact" else "NULL AS revenue"
        )
        for kind, df in written.items()
    )
    return tagged_rows.selectExpr(
        f"DATE '{month}' AS batch_month",
        "count_if(kind IN ('fact', 'reject')) AS staged_rows",
        "count_if(kind = 'reject') AS rejected_rows",
        "count_if(kind = 'customer') AS new_customers",
        "count_if(kind = 'product') AS new_products",
        "count_if(kind = 'channel') AS new_channels",
        f"count_if(kind = 'fact') + {previous_totals.fact_rows_after} AS fact_rows_after",
        f"{to_money(total('revenue') + f' + {previous_totals.revenue_after}')} AS revenue_after",
    )
