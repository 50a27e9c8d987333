"""Tests that the scheduled refresh loads incrementally. All files are synthetic."""

import os
from datetime import UTC, datetime

from tests import builders as make
from tests.comparison import values
from tillhouse import TableStore
from tillhouse.feeds import CHURN, SALES
from tillhouse.plans.refresh import scheduled_refresh_run

NOON = datetime(2025, 1, 10, 12)


def deliver(landing, feed, file_name, *rows):
    path = landing / feed.name / file_name
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(
            [
                "header",
                *(",".join(row[column] for column in feed.columns) for row in rows),
            ]
        )
    )
    os.utime(path, (0, NOON.replace(tzinfo=UTC).timestamp()))


def test_refresh_loads_each_file_once_and_is_noop_without_new_files(spark, tmp_path):
    initial_source = make.write_tables(
        tmp_path / "start",
        fact_sales=[make.sale(1, customer_id="stranger")],
        stg_sales=[make.staged_sale(loaded_at=NOON)],
        stg_ab_test=[
            make.staged_exposure(converted="1"),
            make.staged_exposure(user_id="C2"),
        ],
    )
    landing = tmp_path / "landing"
    target = tmp_path / "target"
    landing.mkdir()
    scheduled_refresh_run(spark, landing, target, initial_source)

    deliver(
        landing,
        SALES,
        "same again +%.csv",
        make.staged_sale(),
        make.staged_sale(customer_id="C2"),
    )
    deliver(landing, SALES, "broken.csv", make.staged_sale(region="one,too many"))
    deliver(landing, CHURN, "profile.csv", make.staged_profile(churn_flag="1"))
    scheduled_refresh_run(spark, landing, target)
    metrics = scheduled_refresh_run(spark, landing, target)

    unknown = (None, 0, 0, 0, 1, 10, 0, 0, 0)
    merged = [
        unknown,
        ("Premium", 1, 1, 1, 2, 20, 20, 1, 1),
        ("Standard", 1, 0, 0, 1, 10, 0, 0, 0),
    ]
    runs = [[unknown, ("Standard", 1, 0, 0, 1, 10, 0, 1, 1)], merged, merged]
    assert values(metrics, *metrics.columns) == [
        (run, *row) for run, rows in enumerate(runs, start=1) for row in rows
    ]
    assert values(
        TableStore(spark, target / "staging").read(SALES.refusals), "file_name"
    ) == ["broken.csv"]
    checks = TableStore(spark, target / "runs").read("run_checks")
    assert (
        values(checks.where("check_name = 'fact_sales: orphan customer_id'"), "status")
        == ["FAIL"] * 3
    )
    assert TableStore(spark, target / "dashboard").read("fact_sales").count() == 4
