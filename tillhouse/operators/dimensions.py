"""Build new and updated dimension rows from validated, typed sales and customer profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.frames import conform_to_schema
from tillhouse.operators.identity import get_max_id, with_surrogate_keys
from tillhouse.operators.merge import upsert
from tillhouse.schema import DIM_CUSTOMER, DIM_PRODUCT, Table

_OVERWRITE_COLUMNS = (
    "region",
    "income_band",
    "membership_status",
    "last_purchase_date",
    "is_churned",
    "updated_at",
)


def buyers(sales: DataFrame) -> DataFrame:
    """Return each customer's first and last sale dates and the region of their first sale."""
    return sales.groupBy("customer_id").agg(
        expr("min(order_date) AS first_sale"),
        expr("max(order_date) AS last_sale"),
        expr("min(struct(order_date, region)).region AS first_region"),
    )


def upsert_customers(
    customers: DataFrame, profiles: DataFrame, buyer_summary: DataFrame
) -> DataFrame:
    """Upsert profiles into the customer dimension and return it with the ``action`` taken on each row.

    A profile overwrites the attributes but never the name, first-seen date or creation time. A new
    customer's first-seen date is that of their earliest sale, falling back to their last reported order;
    new customers with neither are dropped. ``buyer_summary`` is the output of :func:`buyers` for the batch.
    """
    changes = profiles.join(buyer_summary, "customer_id", "left").selectExpr(
        "*",
        "coalesce(first_sale, last_order_date) AS first_seen_date",
        "last_sale AS last_purchase_date",
        "churn_flag AS is_churned",
    )
    merged = upsert(
        customers,
        conform_to_schema(changes, DIM_CUSTOMER),
        DIM_CUSTOMER.key,
        _OVERWRITE_COLUMNS,
    )
    return merged.where("action <> 'inserted' OR first_seen_date IS NOT NULL")


def build_placeholder_customers(
    buyer_summary: DataFrame, *customer_tables: DataFrame
) -> DataFrame:
    """Build placeholder rows for the :func:`buyers` missing from all ``customer_tables``, so their sales can load."""
    unmatched_buyers = buyer_summary
    for table in customer_tables:
        unmatched_buyers = unmatched_buyers.join(
            table.select("customer_id"), "customer_id", "anti"
        )
    placeholders = unmatched_buyers.selectExpr(
        "customer_id",
        "first_region AS region",
        "'Unknown' AS income_band",
        "'Standard' AS membership_status",
        "first_sale AS first_seen_date",
        "last_sale AS last_purchase_date",
    )
    return conform_to_schema(placeholders, DIM_CUSTOMER)


def summarize_sold_products(sales: DataFrame) -> DataFrame:
    """Return each product's earliest loaded category and name, and its number of distinct category/name variants."""
    variants = sales.groupBy("product_id", "category", "product_name").agg(
        expr("min(loaded_at) AS loaded_at")
    )
    products = variants.groupBy("product_id").agg(
        expr("min(struct(loaded_at, category, product_name)) AS earliest"),
        expr("count(*) AS variants"),
    )
    return products.selectExpr(
        "product_id", "earliest.category", "earliest.product_name", "variants"
    )


def build_new_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Build dimension rows for sold products that are missing from ``products``."""
    return conform_to_schema(
        summarize_sold_products(sales).join(products, "product_id", "anti"), DIM_PRODUCT
    )


def build_new_members(
    dimension: DataFrame, table: Table, names: DataFrame
) -> DataFrame:
    """Build rows with new surrogate keys for values of the single-column ``names`` missing from ``dimension``."""
    (name_column,) = names.columns
    missing = (
        names.distinct()
        .join(dimension, name_column, "anti")
        .sortWithinPartitions(name_column)
    )
    return conform_to_schema(
        with_surrogate_keys(missing, table.key, get_max_id(dimension, table.key)), table
    )
