"""Load individual warehouse tables.

``source`` is read-only. It supplies the staged batch and the existing warehouse tables that ``target``
doesn't contain yet. All of these loads are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import AB_TEST, CHURN, SALES
from tillhouse.operators.deliveries import (
    log_rows,
    new_rows,
    register_new_rows,
    with_row_hash,
)
from tillhouse.operators.dimensions import (
    buyers,
    summarize_sold_products,
    upsert_customers,
)
from tillhouse.operators.facts import upsert_churn
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.profiles import get_latest_versions, get_usable_profiles
from tillhouse.operators.validation import screen, get_valid_rows
from tillhouse.plans.loader import DIMENSIONS_COMPLETE, WarehouseLoader
from tillhouse.schema import WAREHOUSE_TABLES
from tillhouse.sources.literals import standard_channels
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, Tables, open_tables


def _initialize_load(
    spark: SparkSession, source: Source, target: Folder | None, *table_names: str
) -> tuple[Tables, TableStore, WarehouseLoader]:
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    loader = WarehouseLoader(store)
    loader.start_from(tables, [WAREHOUSE_TABLES[name] for name in table_names])
    return tables, store, loader


def _mark_new(dimension: DataFrame, inserted: DataFrame, key: str) -> DataFrame:
    return dimension.join(
        inserted.selectExpr(key, "true AS is_new"), key, "left"
    ).fillna(False, "is_new")


def _with_staged_row_counts(dimension: DataFrame, staged_keys: DataFrame) -> DataFrame:
    counts = staged_keys.groupBy(*staged_keys.columns).agg(
        expr("count(*) AS staged_rows")
    )
    return dimension.join(counts, staged_keys.columns, "left").fillna(0, "staged_rows")


def upsert_dim_customer(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Upsert customers from their latest staged profiles, overwriting existing attributes (SCD Type 1).

    Returns the merged dimension with the ``action`` taken on each customer.
    """
    tables, store, loader = _initialize_load(spark, source, target, "dim_customer")
    staged = tables[CHURN.table]
    latest_versions = materialize(get_latest_versions(staged))
    sales = get_valid_rows(tables[SALES.table], SALES)
    merged = upsert_customers(
        store.read("dim_customer"), get_usable_profiles(latest_versions), buyers(sales)
    )
    customers = store.replace_noting("dim_customer", merged, "action")
    unprocessed = register_new_rows(store, CHURN.quarantine, staged)
    if unprocessed is not None:
        loader.quarantine_churn(unprocessed, latest_versions, customers)
    store.publish()
    return customers.drop("created_at", "updated_at")


def infer_sales_only_customers(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Insert and return placeholder customers for buyers missing from both the warehouse and the churn feed."""
    tables, store, loader = _initialize_load(spark, source, target, "dim_customer")
    profiles = get_usable_profiles(get_latest_versions(tables[CHURN.table]))
    inserted = loader.add_placeholder_customers(
        get_valid_rows(tables[SALES.table], SALES), profiles
    )
    store.publish()
    return inserted.drop("customer_name", "created_at", "updated_at")


def load_dim_product(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Insert new products from staged sales. Existing products are never updated.

    Returns every product with an ``is_new`` flag and its number of attribute variants in the batch.
    """
    tables, store, loader = _initialize_load(spark, source, target, "dim_product")
    sales = get_valid_rows(tables[SALES.table], SALES)
    inserted = loader.add_products(sales)
    store.publish()
    variants = summarize_sold_products(sales).selectExpr(
        "product_id", "variants AS staged_variants"
    )
    products = _mark_new(
        store.read("dim_product").drop("created_at"), inserted, "product_id"
    )
    return products.join(variants, "product_id", "left").fillna(0, "staged_variants")


def load_dim_channel(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Insert any missing standard or staged channels. Existing IDs never change.

    Returns every channel with an ``is_new`` flag and its staged sales count.
    """
    tables, store, loader = _initialize_load(spark, source, target, "dim_channel")
    staged_keys = get_valid_rows(tables[SALES.table], SALES).selectExpr("channel")
    inserted = loader.add_channels(
        staged_keys.union(standard_channels(spark).selectExpr("channel_name"))
    )
    store.publish()
    return _with_staged_row_counts(
        _mark_new(store.read("dim_channel"), inserted, "channel_id"),
        staged_keys.toDF("channel_name"),
    )


def load_dim_experiment(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Insert newly staged experiments with new surrogate keys.

    Returns every experiment with an ``is_new`` flag and its staged exposure count.
    """
    tables, store, loader = _initialize_load(spark, source, target, "dim_experiment")
    staged_keys = get_valid_rows(tables[AB_TEST.table], AB_TEST).selectExpr(
        "experiment_name"
    )
    inserted = loader.add_experiments(staged_keys)
    store.publish()
    return _with_staged_row_counts(
        _mark_new(store.read("dim_experiment"), inserted, "experiment_id"), staged_keys
    )


def load_fact_sales(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Insert missing channels, then append all valid staged sales. Returns the appended fact rows."""
    tables, store, loader = _initialize_load(
        spark, source, target, "dim_channel", "fact_sales"
    )
    staged = new_rows(store, "fact_sales", tables[SALES.table])
    if staged is not None:
        steps = [
            lambda: screen(staged, SALES),
            lambda: log_rows(store, "fact_sales", with_row_hash(staged)),
        ]
        sales, _ = run_concurrently(spark, steps)
        run_concurrently(
            spark,
            [
                lambda: loader.add_channels(sales.valid),
                lambda: loader.quarantine_sales(sales.invalid),
            ],
        )
        inserted = loader.append_sales(sales.valid)
        store.properties[DIMENSIONS_COMPLETE] = False
        store.publish()
    else:
        inserted = store.read("fact_sales").limit(0)
    keys = [
        "sale_id",
        "order_id",
        "customer_id",
        "product_id",
        "date_key",
        "channel_id",
        "channel_name",
    ]
    enriched = join_dimension(inserted, store.read("dim_channel"), "channel_id")
    return enriched.selectExpr(*keys, "quantity", "revenue", "cogs", "gross_profit")


def upsert_fact_churn(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Upsert each customer's latest staged state into the churn fact table.

    Returns the merged fact table with the ``action`` taken on each customer.
    """
    tables, store, loader = _initialize_load(spark, source, target, "fact_churn")
    staged = tables[CHURN.table]
    latest_versions = materialize(get_latest_versions(staged))
    merged = upsert_churn(
        store.read("fact_churn"), get_usable_profiles(latest_versions)
    )
    written = store.replace_noting("fact_churn", merged, "action")
    unprocessed = register_new_rows(store, CHURN.quarantine, staged)
    if unprocessed is not None:
        loader.quarantine_churn(unprocessed, latest_versions, customers=None)
    store.publish()
    return written


def load_fact_ab_test(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Insert missing experiments, then append the valid exposures of known customers.

    Invalid rows and rows for unknown users are quarantined, and ``rejected_exposure_counts`` records their
    counts per delivery and reason. Returns the appended fact rows.
    """
    tables, store, loader = _initialize_load(
        spark, source, target, "dim_customer", "dim_experiment", "fact_ab_test"
    )
    staged = register_new_rows(store, "fact_ab_test", tables[AB_TEST.table])
    if staged is not None:
        inserted = loader.load_exposures(staged)
        rejected = store.read_newest(AB_TEST.quarantine).groupBy("loaded_at", "reason")
        store.append(
            "rejected_exposure_counts", rejected.agg(expr("count(*) AS exposures"))
        )
        store.publish()
    else:
        inserted = store.read("fact_ab_test").limit(0)
    keys = ["ab_test_id", "user_id", "experiment_id", "experiment_name"]
    enriched = join_dimension(
        inserted, store.read("dim_experiment").drop("description"), "experiment_id"
    )
    return enriched.selectExpr(*keys, "group_name", "converted", "date_key", "revenue")
