"""Load all three feeds into the star schema, as a full rebuild or an incremental load.

Dimensions are written before the facts that reference them. Primary key, not-null and foreign key constraints
are validated against the written files before all tables are published in a single release.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import AB_TEST, CHURN, SALES
from tillhouse.functions.numbers import total
from tillhouse.operators.deliveries import log_rows, new_rows, with_row_hash
from tillhouse.operators.dimensions import (
    buyers,
    build_placeholder_customers,
    upsert_customers,
)
from tillhouse.operators.facts import upsert_churn
from tillhouse.operators.frames import union_all
from tillhouse.operators.profiles import get_latest_versions, get_usable_profiles
from tillhouse.operators.validation import screen, get_valid_rows
from tillhouse.plans.loader import DIMENSIONS_COMPLETE, WarehouseLoader
from tillhouse.quality.checks import integrity_checks, enforce_checks
from tillhouse.schema import AMOUNT_COLUMNS, DIM_DATE, MONEY_TOTAL, WAREHOUSE_TABLES
from tillhouse.sources.literals import empty_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, Tables, open_tables

_FACT_TABLE_BY_FEED = {
    SALES: "fact_sales",
    CHURN: "fact_churn",
    AB_TEST: "fact_ab_test",
}
_UPSERT_TABLES = ("dim_customer", "fact_churn")
_DIMENSION_SOURCE_COLUMNS = (
    "customer_id",
    "order_date",
    "region",
    "channel",
    "product_id",
    "category",
    "product_name",
)


def rebuild_warehouse(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Rebuild the five dimensions and three fact tables from staging only, overwriting ``target``.

    Returns the row count and total amount of each table, computed from the written files.
    """
    staging = open_tables(spark, source)
    store = TableStore(spark, target)
    store.start_over()
    WarehouseLoader(store).start_from(open_tables(spark, {}), WAREHOUSE_TABLES.values())
    _load_batch(store, staging)
    return _summarize_tables({name: store.read(name) for name in WAREHOUSE_TABLES})


def incremental_warehouse_load(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Merge the staged batch into the warehouse: upsert customers and churn, and append to the other tables.

    Tables missing from ``target`` are initialized as shallow copies of those in ``source``. Previously loaded
    rows are not appended again, but still contribute to profiles and purchase dates. Returns load metrics
    per table, including inserted and updated row counts.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    WarehouseLoader(store).start_from(tables, WAREHOUSE_TABLES.values())
    before = {
        name: store.read(name) for name in WAREHOUSE_TABLES if name != DIM_DATE.name
    }
    profiles = _load_batch(store, tables)

    counts_before = _summarize_tables(before).selectExpr(
        "table_name", "row_count AS rows_before"
    )
    updates = union_all(
        before[name]
        .join(profiles, "customer_id", "semi")
        .selectExpr(f"'{name}' AS table_name")
        for name in _UPSERT_TABLES
    )
    update_counts = updates.groupBy("table_name").agg(expr("count(*) AS updated"))
    metrics = _summarize_tables({name: store.read(name) for name in before}).join(
        counts_before, "table_name"
    )
    return metrics.join(update_counts, "table_name", "left").selectExpr(
        "table_name",
        "rows_before",
        "row_count - rows_before AS inserted",
        "coalesce(updated, 0) AS updated",
        "row_count AS rows_after",
        "total_amount",
    )


def _summarize_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"CAST({total(AMOUNT_COLUMNS[name]) if name in AMOUNT_COLUMNS else 'NULL'} AS {MONEY_TOTAL}) AS total_amount",
        )
        for name, df in tables.items()
    )


def _load_batch(store: TableStore, staging: Tables) -> DataFrame:
    """Write, validate and publish one batch. Returns the applied profiles.

    Dimensions and profiles are derived from the full batch. The delivery log only determines which rows are appended.
    """
    spark = store.spark
    loader = WarehouseLoader(store)
    staged = {feed: staging[feed.table] for feed in _FACT_TABLE_BY_FEED}
    deltas = run_concurrently(
        spark,
        [
            partial(new_rows, store, table, staged[feed])
            for feed, table in _FACT_TABLE_BY_FEED.items()
        ],
    )
    unprocessed = {
        feed: empty_table(spark, feed.ddl) if df is None else df
        for feed, df in zip(_FACT_TABLE_BY_FEED, deltas)
    }
    if all(df is None for df in deltas) and store.properties.get(DIMENSIONS_COMPLETE):
        return get_usable_profiles(get_latest_versions(unprocessed[CHURN]))

    def materialize_all_sales() -> DataFrame | None:
        """Materialize the dimension source columns of all valid staged sales, or return None if every sale is new."""
        if unprocessed[SALES] is staged[SALES]:
            return None
        return materialize(
            get_valid_rows(staged[SALES], SALES).select(
                *_DIMENSION_SOURCE_COLUMNS, "loaded_at"
            )
        )

    # Each of these results feeds several tables, so materialize them after parsing.
    parse_steps = [
        partial(screen, unprocessed[SALES], SALES),
        lambda: materialize(get_latest_versions(staged[CHURN])),
    ]
    log_steps = [
        partial(log_rows, store, table, with_row_hash(unprocessed[feed]))
        for feed, table in _FACT_TABLE_BY_FEED.items()
    ]
    all_sales, new_sales, latest_versions, *_ = run_concurrently(
        spark, [materialize_all_sales, *parse_steps, *log_steps]
    )
    sales = new_sales.valid if all_sales is None else all_sales

    def load_sales() -> dict[str, DataFrame]:
        steps = [
            partial(loader.add_channels, sales),
            partial(loader.quarantine_sales, new_sales.invalid),
        ]
        run_concurrently(spark, [*steps, partial(loader.add_products, sales)])
        return {"fact_sales": loader.append_sales(new_sales.valid)}

    def get_applied_profiles() -> DataFrame:
        return get_usable_profiles(latest_versions).join(
            store.read("dim_customer"), "customer_id", "semi"
        )

    def load_customers() -> dict[str, DataFrame]:
        _merge_customers(
            store, get_usable_profiles(latest_versions), materialize(buyers(sales))
        )
        steps = {
            "fact_ab_test": lambda: loader.load_exposures(unprocessed[AB_TEST]),
            "fact_churn": lambda: _merge_churn(store, get_applied_profiles()),
            CHURN.quarantine: lambda: loader.quarantine_churn(
                unprocessed[CHURN], latest_versions, store.read("dim_customer")
            ),
        }
        return dict(zip(steps, run_concurrently(spark, steps.values())))

    written = run_concurrently(spark, [load_customers, load_sales])

    # Validate full dimensions but only this batch's facts, so invalid facts from earlier loads don't block it.
    checks = [
        check
        for table in WAREHOUSE_TABLES.values()
        for check in integrity_checks(table)
    ]
    enforce_checks(open_tables(spark, [*written, store]), checks)
    store.properties[DIMENSIONS_COMPLETE] = True
    store.publish()
    return get_applied_profiles()


def _merge_customers(
    store: TableStore, profiles: DataFrame, buyer_summary: DataFrame
) -> None:
    existing = store.read("dim_customer")
    merged = upsert_customers(existing, profiles, buyer_summary).drop("action")
    store.replace(
        "dim_customer",
        merged.unionByName(
            build_placeholder_customers(buyer_summary, existing, profiles)
        ),
    )


def _merge_churn(store: TableStore, profiles: DataFrame) -> DataFrame:
    """Upsert ``profiles`` into the churn fact table and return the upserted rows."""
    merged = store.replace(
        "fact_churn", upsert_churn(store.read("fact_churn"), profiles).drop("action")
    )
    return merged.join(profiles, "customer_id", "semi")
