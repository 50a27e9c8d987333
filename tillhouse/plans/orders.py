"""Upsert sales by order id, so that resent and corrected orders don't double-count revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import SALES
from tillhouse.functions.text import is_missing
from tillhouse.operators.deliveries import register_new_rows
from tillhouse.operators.merge import merge_into
from tillhouse.operators.validation import (
    screen,
    to_quarantine_rows,
    get_valid_raw_rows,
)
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, open_tables

ORDERS = "current_orders"

# Versions of an order are compared on these columns in sequence, and the greatest is kept. The columns
# cover the whole row, so the result is deterministic regardless of batching or arrival order.
_PRECEDENCE = (
    "loaded_at",
    "revenue",
    "quantity",
    "order_date",
    "customer_id",
    "product_id",
)
_MONTH = "trunc(order_date, 'MM') AS order_month"


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order. Partial aggregation reduces duplicates before the shuffle."""
    orders = versions.groupBy("order_id").agg(
        expr(f"max(struct({', '.join(_PRECEDENCE)})) AS winner")
    )
    return orders.selectExpr("order_id", "winner.*").selectExpr("*", _MONTH)


def merge_sales_by_order_id(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Merge one batch of staged sales into ``current_orders`` and return that table.

    The table is partitioned by order month, and only the partitions that gain or lose a version are rewritten.
    Invalid rows and rows without an order id are quarantined. Replaying a batch is a no-op.
    """
    store = TableStore(spark, target)
    staged = register_new_rows(store, ORDERS, open_tables(spark, source)[SALES.table])
    if staged is not None:
        sales = screen(staged, SALES)
        versions = sales.valid.where("order_id IS NOT NULL").selectExpr(
            "order_id", *_PRECEDENCE, _MONTH
        )
        missing_id_rows = get_valid_raw_rows(
            staged.where(is_missing("order_id")), SALES
        )
        rejected = sales.invalid.unionByName(
            to_quarantine_rows(missing_id_rows, staged.columns, "'no_order_id'")
        )
        run_concurrently(
            spark,
            [
                lambda: merge_into(
                    store,
                    ORDERS,
                    versions,
                    "order_month",
                    current_versions,
                    moving_key="order_id",
                ),
                lambda: store.append(SALES.quarantine, rejected),
            ],
        )
        store.publish()
    return store.read(ORDERS).selectExpr(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "revenue",
        "loaded_at",
    )
