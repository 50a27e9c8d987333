from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests import builders as make
from tests.comparison import DEFINITIONS, run_query, assert_same_rows, values
from tillhouse import TableStore
from tillhouse.plans.dashboard import refresh_dashboard_model
from tillhouse.plans.publishing import (
    export_sales_star,
    publish_analytics_reports,
    restate_monthly_revenue,
)


def test_published_reports_are_sorted_and_overwrite_previous_output(
    spark, small, awkward, tmp_path
):
    for source in (small, awkward):
        publish_analytics_reports(spark, source, tmp_path)
    store = TableStore(spark, tmp_path)
    assert store.table_names == [
        "ab_conversion",
        "churn_by_membership",
        "monthly_channel_revenue",
        "top_products",
    ]
    for name in store.table_names:
        (table_uri,) = store.folders(name)
        files = sorted(Path(urlparse(table_uri).path).glob("*.parquet"))
        rows = [
            tuple(row.values())
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert_same_rows(rows, run_query(awkward, DEFINITIONS[name]), ordered=True)


def test_sales_export_partitions_by_month_and_drops_stale_partitions(spark, tmp_path):
    for run, date_keys in enumerate([[20230505], [20240105, 20240230]]):
        sales = [make.sale(key, date_key=key) for key in date_keys]
        export_sales_star(
            spark,
            make.write_tables(tmp_path / str(run), fact_sales=sales),
            tmp_path / "extract",
        )
    partitions = TableStore(spark, tmp_path / "extract").folders("sales_star")
    assert [Path(partition).name for partition in partitions] == [
        "sale_month=2024-01",
        "sale_month=unknown",
    ]


def test_restatement_is_idempotent_and_rewrites_only_months_with_new_sales(
    spark, tmp_path
):
    history = [make.sale(1, date_key=20240105), make.sale(2, date_key=20240205)]
    target = tmp_path / "summary"
    restate_monthly_revenue(
        spark, make.write_tables(tmp_path / "history", fact_sales=history), target
    )
    january_partition, february_partition = TableStore(spark, target).folders(
        "monthly_summary"
    )

    late_batch_dir = make.write_tables(
        tmp_path / "late", stg_sales=[make.staged_sale(order_date="2024-02-29")]
    )
    for status in ("restated", "unchanged"):
        months = values(
            restate_monthly_revenue(spark, late_batch_dir, target),
            "sale_month",
            "revenue_after",
            "status",
        )
        assert months == [
            (date(2024, 1, 1), 10, "unchanged"),
            (date(2024, 2, 1), 20, status),
        ]
    partitions = TableStore(spark, target).folders("monthly_summary")
    assert january_partition in partitions and february_partition not in partitions
