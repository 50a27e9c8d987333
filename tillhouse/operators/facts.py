"""Build fact rows from validated, typed feed rows and the dimensions they reference."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.feeds import AB_TEST
from tillhouse.functions.dates import to_date_key
from tillhouse.operators.frames import conform_to_schema
from tillhouse.operators.identity import with_surrogate_keys
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.merge import upsert
from tillhouse.operators.validation import (
    ScreenedBatch,
    raw_column_exprs,
    parse_and_materialize,
    to_quarantine_rows,
)
from tillhouse.schema import FACT_AB_TEST, FACT_CHURN, FACT_SALES


def ids_by_name(dimension: DataFrame, name_column: str, id_column: str) -> DataFrame:
    """Return the lowest id per name, so that duplicate names can't fan out fact rows in a join."""
    return dimension.groupBy(name_column).agg(expr(f"min({id_column}) AS {id_column}"))


def build_sales_facts(
    sales: DataFrame, channels: DataFrame, max_id: int | None
) -> DataFrame:
    """Build one fact row per sale, with surrogate keys greater than ``max_id``.

    ``order_id`` is kept in addition to the fact columns so that a sale can be traced to its order. Each
    partition is sorted by date, which lets date filters skip whole row groups of the written files.
    """
    renamed = sales.selectExpr(
        "order_id",
        "customer_id",
        "product_id",
        f"{to_date_key('order_date')} AS date_key",
        "channel AS channel_name",
        "quantity",
        "revenue",
        "cost AS cogs",
        "gross_profit",
    )
    facts = join_dimension(
        renamed, ids_by_name(channels, "channel_name", "channel_id"), "channel_name"
    )
    keyed_facts = with_surrogate_keys(
        facts.sortWithinPartitions("date_key"), FACT_SALES.key, max_id
    )
    return conform_to_schema(keyed_facts, FACT_SALES, keep=["order_id"])


def validate_exposures(staged: DataFrame, customers: DataFrame) -> ScreenedBatch:
    """Parse exposures and look up their users in one pass. Valid rows flag whether the user is ``known``.

    Both invalid rows and rows with an unknown user are returned for quarantine.
    """
    flagged = join_dimension(
        staged,
        user_ids(customers).distinct().selectExpr("*", "true AS known"),
        "user_id",
        "left",
    )
    parsed = parse_and_materialize(flagged, AB_TEST, keep_text="known IS NULL")
    reason = "IF(failed_columns > '', 'invalid', 'unknown_user')"
    failed_columns = "nullif(failed_columns, '')"
    return ScreenedBatch(
        valid=parsed.where("failed_columns = ''").selectExpr(*staged.columns, "known"),
        invalid=to_quarantine_rows(
            parsed.where("as_staged IS NOT NULL"),
            raw_column_exprs(staged, AB_TEST),
            reason,
            failed_columns,
        ),
    )


def build_exposure_facts(
    exposures: DataFrame, experiments: DataFrame, max_id: int | None
) -> DataFrame:
    """Build one fact row per exposure of a ``known`` customer, with surrogate keys greater than ``max_id``.

    Missing revenue defaults to 0.
    """
    known_exposures = exposures.where("known").selectExpr(
        "user_id",
        "experiment_name",
        "ab_group AS group_name",
        "converted",
        f"{to_date_key('conversion_date')} AS date_key",
        "coalesce(revenue, 0) AS revenue",
    )
    facts = join_dimension(
        known_exposures,
        ids_by_name(experiments, "experiment_name", "experiment_id"),
        "experiment_name",
    )
    keyed_facts = with_surrogate_keys(
        facts.sortWithinPartitions("experiment_id"), FACT_AB_TEST.key, max_id
    )
    return conform_to_schema(keyed_facts, FACT_AB_TEST)


def user_ids(customers: DataFrame) -> DataFrame:
    """Select ``customer_id`` as ``user_id``, the join key used by experiments."""
    return customers.selectExpr("customer_id AS user_id")


def upsert_churn(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Upsert profiles into the churn fact table and return it with the ``action`` taken on each row.

    Every column in the feed is overwritten, even with null. Satisfaction and income are not in the feed
    and keep their stored values.
    """
    changes = profiles.selectExpr("*", f"{to_date_key('churn_date')} AS date_key")
    overwrite_columns = [
        column for column in FACT_CHURN.columns if column in changes.columns
    ]
    return upsert(
        facts, conform_to_schema(changes, FACT_CHURN), FACT_CHURN.key, overwrite_columns
    )
