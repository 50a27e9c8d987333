"""Scheduled warehouse refresh: stage new files, merge them, run quality checks and refresh the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.measures import join_summaries, summarize
from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import FEEDS
from tillhouse.functions.numbers import to_money
from tillhouse.plans.dashboard import refresh_dashboard_model
from tillhouse.plans.staging import stage_new_files
from tillhouse.plans.warehouse_load import incremental_warehouse_load
from tillhouse.quality.warehouse import warehouse_quality_report
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import Source, Tables, open_tables

RUN_FIGURES = "run_figures"
RUN_CHECKS = "run_checks"


def scheduled_refresh_run(
    spark: SparkSession,
    landing: Folder,
    target: Folder,
    seed_tables: Source = (),
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Run one incremental refresh of ``target`` and return the stored metrics of all runs so far.

    The first run is initialized from any staging and warehouse tables in ``seed_tables``. Every run appends new
    files from ``landing`` to staging, then merges staging into the warehouse. ``target`` has a store for each step
    (``staging``, ``warehouse``, ``quality`` and ``dashboard``), plus ``runs`` for per-run metrics and check results.
    A failed check doesn't abort the run, and an interrupted run is completed by the next one.
    """
    root = TableStore(spark, target).root
    seed_tables = open_tables(spark, seed_tables)
    staging = TableStore(spark, f"{root}/staging")
    for feed in FEEDS:
        if feed.table not in staging and feed.table in seed_tables:
            seed_tables.copy_into(staging, feed.table)
    stage_new_files(staging, landing, arrivals)
    incremental_warehouse_load(spark, [staging, seed_tables], f"{root}/warehouse")

    warehouse = open_tables(spark, f"{root}/warehouse")
    run_store = TableStore(spark, f"{root}/runs")

    def append_run_results(name: str, df: DataFrame) -> None:
        run_store.append(name, df.selectExpr(f"{run_store.release + 1} AS run", "*"))

    steps = [
        lambda: append_run_results(
            RUN_CHECKS, warehouse_quality_report(spark, warehouse, f"{root}/quality")
        ),
        lambda: refresh_dashboard_model(spark, warehouse, f"{root}/dashboard"),
        lambda: append_run_results(RUN_FIGURES, _summarize_warehouse(warehouse)),
    ]
    run_concurrently(spark, steps)
    run_store.publish()
    return run_store.read(RUN_FIGURES)


def _summarize_warehouse(warehouse: Tables) -> DataFrame:
    """Aggregate warehouse counts and revenue by membership status, which is null for facts of unknown customers."""
    group_cols = ["membership_status"]
    count_cols = [
        "total_customers",
        "churned_customers",
        "num_sales",
        "exposures",
        "conversions",
    ]
    customer_counts = (
        warehouse["dim_customer"]
        .groupBy(*group_cols)
        .agg(expr("count(*) AS known_customers"))
    )
    fact_metrics = summarize(
        warehouse.spark,
        warehouse,
        [*count_cols, "revenue", "churned_revenue"],
        group_cols,
    )
    metrics = join_summaries([customer_counts, fact_metrics], group_cols).fillna(
        0, ["known_customers", *count_cols]
    )
    return metrics.selectExpr(
        *group_cols,
        "known_customers",
        "total_customers",
        "churned_customers",
        "num_sales",
        f"{to_money('revenue')} AS total_revenue",
        f"{to_money('churned_revenue')} AS churned_revenue",
        "exposures",
        "conversions",
    )
