"""Everything from one entry point: delivered files in, checked warehouse and reports out."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.churn import churn_by_region
from tillhouse.analytics.experiments import ab_conversion_revenue
from tillhouse.analytics.revenue import channel_revenue, monthly_revenue
from tillhouse.operators.frames import union_all
from tillhouse.plans.staging import stage_csv_files
from tillhouse.plans.warehouse_load import rebuild_warehouse
from tillhouse.quality.warehouse import warehouse_quality_report
from tillhouse.sources.store import Folder, TableStore
from tillhouse.sources.tables import open_tables

_REPORTS = (channel_revenue, monthly_revenue, churn_by_region, ab_conversion_revenue)


def files_to_reports_run(
    spark: SparkSession,
    landing: Folder,
    target: Folder | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Stage the landed files, build a fresh warehouse, check it and publish four reports.

    Each step publishes its own store under ``target``: ``staging``, ``warehouse``, ``quality`` and
    ``reports``. A step that fails raises and leaves its own and all later stores as they were. Quality
    findings are reported but don't stop the run. Returns the four reports stacked in one overview.
    """
    root = TableStore(spark, target).root
    stage_csv_files(spark, landing, f"{root}/staging", arrivals)
    rebuild_warehouse(spark, f"{root}/staging", f"{root}/warehouse")
    warehouse = open_tables(spark, f"{root}/warehouse")
    warehouse_quality_report(spark, warehouse, f"{root}/quality")

    reports = TableStore(spark, f"{root}/reports")
    reports.replace_all(
        {report.__name__: report(spark, warehouse) for report in _REPORTS}
    )
    reports.publish()
    return _summarize_reports(reports)


def _summarize_reports(reports: TableStore) -> DataFrame:
    def lines(
        name: str,
        title: str,
        label: str,
        count: str,
        flagged="NULL",
        revenue="total_revenue",
        profit="NULL",
    ):
        return reports.read(name).selectExpr(
            f"'{title}' AS report",
            f"{label} AS label",
            f"{count} AS row_count",
            f"{flagged} AS flagged",
            f"{revenue} AS total_revenue",
            f"{profit} AS total_profit",
        )

    month = "format_string('%04d-%02d', year, month)"
    arm = "experiment_name || '/' || group_name"
    return union_all(
        [
            lines("channel_revenue", "channel", "channel_name", "num_sales"),
            lines(
                "monthly_revenue",
                "month",
                month,
                "num_orders",
                profit="total_gross_profit",
            ),
            lines(
                "churn_by_region",
                "region",
                "region",
                "total_customers",
                flagged="churned",
                revenue="NULL",
            ),
            lines(
                "ab_conversion_revenue",
                "experiment",
                arm,
                "participants",
                flagged="conversions",
            ),
        ]
    )
