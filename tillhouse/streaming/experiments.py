"""Streaming A/B test jobs: a live scoreboard, and conversion matching against the sales stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import AB_TEST, SALES
from tillhouse.functions.numbers import ratio, total
from tillhouse.operators.facts import user_ids
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import semi_join_history, anti_join_history
from tillhouse.operators.merge import partition_values, read_partitions
from tillhouse.operators.validation import get_valid_rows
from tillhouse.sources.store import Folder, TableStore
from tillhouse.streaming.runner import start_streaming_job

SCOREBOARD = "experiment_scoreboard"
ARM_USERS = "arm_users"
MATCHES = "conversion_matches"
CUSTOMER_DAYS = "customer_daily_sales"

# A sale matches a conversion if it occurs at most this many days after it.
MATCH_WINDOW_DAYS = 7

_ARM_KEYS = ["experiment_name", "group_name"]
# Experiment names may contain arbitrary characters, so partition by their hash.
_EXPERIMENT_PARTITION_EXPR = "xxhash64(experiment_name) AS experiment"
_CONVERSION_KEYS = ["user_id", "experiment_name", "conversion_date", "month"]


def start_experiment_scoreboard(
    exposures: DataFrame, customers: DataFrame, target: Folder, every: str | None = None
) -> StreamingQuery:
    """Maintain exposures, exact distinct users, conversions and revenue per arm, for known ``customers``.

    ``arm_users`` is an append-only table of users already counted, partitioned by experiment. Each micro-batch reads
    only its experiments' partitions and incrementally adds its metrics and first-time users to the scoreboard.
    """

    def update_scoreboard(store: TableStore, batch: DataFrame) -> None:
        user_metrics = batch.groupBy(*_ARM_KEYS, "user_id").agg(
            expr("count(*) AS exposures"),
            expr("count_if(converted) AS conversions"),
            expr("sum(revenue) AS total_revenue"),
        )
        customer_metrics = semi_join_history(
            user_metrics, user_ids(customers), ["user_id"]
        )
        users = customer_metrics.selectExpr(
            *_ARM_KEYS, "user_id", _EXPERIMENT_PARTITION_EXPR
        )
        affected_partitions = partition_values(
            batch.selectExpr(_EXPERIMENT_PARTITION_EXPR), "experiment"
        )
        existing_users = read_partitions(
            store, ARM_USERS, users, "experiment", affected_partitions
        )
        new_users = store.append(
            ARM_USERS,
            anti_join_history(users, existing_users, users.columns),
            partition_by="experiment",
        )

        metrics = customer_metrics.unionByName(
            new_users.selectExpr(*_ARM_KEYS, "1L AS test_users"),
            allowMissingColumns=True,
        )
        if SCOREBOARD in store:
            metrics = metrics.unionByName(
                store.read(SCOREBOARD), allowMissingColumns=True
            )
        scoreboard = metrics.groupBy(*_ARM_KEYS).agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("exposures", "test_users", "conversions")
            ),
            expr(f"{ratio('sum(conversions)', 'sum(test_users)')} AS conversion_rate"),
            expr(f"{total('total_revenue')} AS total_revenue"),
        )
        store.replace(SCOREBOARD, scoreboard)

    valid_exposures = get_valid_rows(exposures, AB_TEST)
    events = valid_exposures.selectExpr(
        "user_id", "experiment_name", "ab_group AS group_name", "converted", "revenue"
    )
    return start_streaming_job(events, target, SCOREBOARD, update_scoreboard, every)


def experiment_scoreboard(spark: SparkSession, target: Folder) -> DataFrame:
    """Read the table maintained by :func:`start_experiment_scoreboard`."""
    return TableStore(spark, target).read(SCOREBOARD)


def start_conversion_matching(
    exposures: DataFrame, sales: DataFrame, target: Folder, every: str | None = None
) -> StreamingQuery:
    """Match each reported conversion to the customer's sales on that day and the following seven days.

    Either side may arrive arbitrarily late, which rules out a stream-stream outer join. Sales are instead
    appended as totals per customer and day. Each micro-batch joins its new sales to the stored conversions and
    its new conversions to all sales, within the affected month partitions.
    """
    conversions = get_valid_rows(exposures, AB_TEST).where(
        "converted AND conversion_date IS NOT NULL"
    )
    events = conversions.selectExpr(
        "user_id", "conversion_date AS day", "experiment_name"
    ).unionByName(
        get_valid_rows(sales, SALES).selectExpr(
            "customer_id AS user_id", "order_date AS day", "revenue"
        ),
        allowMissingColumns=True,
    )
    return start_streaming_job(
        events.selectExpr("*", "trunc(day, 'MM') AS month"),
        target,
        MATCHES,
        _match_batch,
        every,
    )


def conversion_matches(spark: SparkSession, target: Folder) -> DataFrame:
    """Read the table maintained by :func:`start_conversion_matching`."""
    return TableStore(spark, target).read(MATCHES).drop("month")


def _match_batch(store: TableStore, events: DataFrame) -> None:
    grouped_sales = events.where("experiment_name IS NULL").groupBy(
        "user_id", "day", "month"
    )
    daily_sales = grouped_sales.agg(
        expr("count(*) AS sales"), expr("sum(revenue) AS revenue")
    )
    new_sales = store.append(CUSTOMER_DAYS, daily_sales, partition_by="month")

    # A sale can also match conversions from earlier days, which may fall in the previous month.
    months_expr = f"array(month, IF(experiment_name IS NULL, trunc(date_sub(day, {MATCH_WINDOW_DAYS}), 'MM'), month))"
    affected_months = partition_values(
        events.selectExpr(f"explode({months_expr}) AS affected"), "affected"
    )
    next_months = [
        (month + timedelta(days=31)).replace(day=1) for month in affected_months
    ]
    all_sales = read_partitions(
        store,
        CUSTOMER_DAYS,
        daily_sales,
        "month",
        sorted({*affected_months, *next_months}),
    )

    conversion_events = events.where("experiment_name IS NOT NULL").withColumnRenamed(
        "day", "conversion_date"
    )
    unmatched_defaults = [
        "0L AS matched_sales",
        "0 AS matched_revenue",
        "date(NULL) AS first_sale_date",
    ]
    conversions = conversion_events.selectExpr(
        *_CONVERSION_KEYS, *unmatched_defaults
    ).distinct()
    existing_conversions = read_partitions(
        store, MATCHES, conversions, "month", affected_months
    )
    new_conversions = anti_join_history(
        conversions, existing_conversions, _CONVERSION_KEYS
    )

    partial_totals = union_all(
        [
            existing_conversions,
            _matches(existing_conversions, new_sales),
            new_conversions,
            _matches(new_conversions, all_sales),
        ]
    )
    totals = partial_totals.groupBy(*_CONVERSION_KEYS).agg(
        expr("sum(matched_sales) AS matched_sales"),
        expr(f"{total('matched_revenue')} AS matched_revenue"),
        expr("min(first_sale_date) AS first_sale_date"),
    )
    store.replace_partitions(MATCHES, totals, "month", affected_months)


def _matches(conversions: DataFrame, sales: DataFrame) -> DataFrame:
    """Join on user and day, so a conversion matches at most eight days' sales totals even for a high-volume account."""
    window_days_expr = f"explode(sequence(conversion_date, conversion_date + {MATCH_WINDOW_DAYS})) AS day"
    matched = conversions.selectExpr(*_CONVERSION_KEYS, window_days_expr).join(
        sales.drop("month"), ["user_id", "day"]
    )
    return matched.selectExpr(
        *_CONVERSION_KEYS,
        "sales AS matched_sales",
        "revenue AS matched_revenue",
        "day AS first_sale_date",
    )
