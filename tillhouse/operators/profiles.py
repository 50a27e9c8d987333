"""Resolve each customer's current profile from a churn feed with duplicate and conflicting rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.feeds import CHURN
from tillhouse.functions.text import parse
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.validation import (
    get_invalid_rows,
    to_quarantine_rows,
    cast_feed_columns,
    get_valid_raw_rows,
)

_ATTRIBUTES = ", ".join(column for column in CHURN.columns if column != "customer_id")


def get_latest_versions(staged: DataFrame) -> DataFrame:
    """Return the most recently loaded valid row for each customer, with feed columns as strings.

    ``conflict`` flags customers whose rows differ at the latest ``loaded_at``; they have no usable profile.
    """
    versions = get_valid_raw_rows(staged, CHURN).selectExpr(
        *(f"{parse(column, 'string')} AS {column}" for column in CHURN.columns),
        "loaded_at",
        "false AS conflict",
    )
    return merge_versions(versions)


def merge_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate a union of :func:`get_latest_versions` results to one row per customer.

    The rows at the latest timestamp agree if and only if their min equals their max. Both support partial
    aggregation, so a customer with many rows is reduced before the shuffle. Merging batches is idempotent
    and order-independent.
    """
    age_expr = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - loaded_at"
    bounds = versions.groupBy("customer_id").agg(
        expr(
            f"max(struct(loaded_at, conflict, struct({_ATTRIBUTES}) AS text)) AS high"
        ),
        expr(f"min(struct({age_expr} AS age, struct({_ATTRIBUTES}) AS text)) AS low"),
    )
    return bounds.selectExpr(
        "customer_id",
        "high.text.*",
        "high.loaded_at",
        "high.conflict OR high.text <> low.text AS conflict",
    )


def get_usable_profiles(versions: DataFrame) -> DataFrame:
    """Return typed profiles for customers whose latest rows don't conflict."""
    return cast_feed_columns(versions.where("NOT conflict").drop("conflict"), CHURN)


def get_rejected_churn_rows(
    staged: DataFrame, versions: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Return the staged rows that are not loaded into the warehouse, with a rejection reason.

    A row is ``invalid``, ``superseded`` by a later row, ``conflicting`` with another row with the same
    timestamp, or ``undatable``: its customer is missing from ``customers`` because it has no first-seen date.
    """
    latest = versions.selectExpr("customer_id", "loaded_at AS newest", "conflict")
    if customers is None:
        latest = latest.selectExpr("*", "true AS admitted")
    else:
        latest = latest.join(
            customers.selectExpr("customer_id", "true AS admitted"),
            "customer_id",
            "left",
        )
    reason = """CASE WHEN loaded_at < newest THEN 'superseded'
                     WHEN conflict THEN 'conflicting'
                     WHEN admitted IS NULL THEN 'undatable' END"""
    classified = to_quarantine_rows(
        join_dimension(get_valid_raw_rows(staged, CHURN), latest, "customer_id"),
        staged.columns,
        reason,
    )
    return get_invalid_rows(staged, CHURN).unionByName(
        classified.where("reason IS NOT NULL")
    )
