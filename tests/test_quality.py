"""Tests for data quality job outputs and for issues not covered by the sample tables."""

import json
from datetime import date, timedelta

from tests import builders as make
from tests.comparison import run_query, assert_same_rows, values
from tillhouse import TableStore, open_tables
from tillhouse.feeds import SALES
from tillhouse.plans.repair import repair_warehouse
from tillhouse.quality import reconciliation, staging, timeliness
from tillhouse.schema import FACTS


def build_valid_tables():
    return {
        "dim_customer": [make.customer("C1"), make.customer("C2")],
        "dim_product": [make.product()],
        "dim_channel": [
            {"channel_id": key, "channel_name": name}
            for key, name in enumerate("abc", start=1)
        ],
        "dim_experiment": [{"experiment_id": 1, "experiment_name": "banner"}],
        "fact_sales": [make.sale(1)],
        "fact_churn": [make.churn_fact("C1"), make.churn_fact("C2", churn_flag=True)],
        "fact_ab_test": [make.exposure(1), make.exposure(2, group_name="treatment")],
    }


def test_facts_have_at_most_one_foreign_key_per_dimension():
    assert all(
        len(set(fact.foreign_keys.values())) == len(fact.foreign_keys) for fact in FACTS
    )


def test_load_constraints_accept_valid_batch_and_reject_invalid_batch(spark, tmp_path):
    for name, order_id, allowed in [("clean", "O1", True), ("flawed", "O" * 21, False)]:
        batch = make.write_tables(
            tmp_path / name, stg_sales=[make.staged_sale(order_id=order_id)]
        )
        staging.enforce_load_constraints(spark, batch, tmp_path / "gate")
        assert set(
            values(
                TableStore(spark, tmp_path / "gate/report").read("violations"),
                "load_allowed",
            )
        ) == {allowed}
        assert values(
            TableStore(spark, tmp_path / "gate/admitted").read("stg_sales"), "order_id"
        ) == ["O1"]


def test_quarantined_and_valid_rows_cover_all_staged_rows(spark, awkward, tmp_path):
    staging.quarantine_staged_sales(spark, awkward, tmp_path)
    store = TableStore(spark, tmp_path)
    columns = ", ".join([*SALES.columns, "loaded_at", "failed_columns"])
    rejected = run_query(
        awkward,
        f"SELECT {columns} FROM screened_sales WHERE failed_columns <> ''",
        ["screened_sales"],
    )
    accepted = run_query(
        awkward, "SELECT * EXCLUDE (unit_price) FROM valid_sales", ["valid_sales"]
    )
    assert_same_rows(store.read("quarantine_sales").drop("reason").collect(), rejected)
    assert_same_rows(store.read("valid_sales").drop("unit_price").collect(), accepted)
    assert [(len(rejected) + len(accepted),)] == run_query(
        awkward, "SELECT count(*) FROM stg_sales"
    )


def test_staging_preview_returns_source_rows_up_to_limit(spark, tmp_path):
    source = make.write_tables(
        tmp_path,
        stg_sales=[make.staged_sale(cost=None)] * 5,
        stg_churn=[make.staged_profile()],
    )
    preview = values(staging.staging_preview(spark, source), "table_name", "record")
    assert [name for name, _ in preview] == ["stg_churn", *["stg_sales"] * 3]
    assert json.loads(preview[-1][1]) | {"loaded_at": make.JANUARY} == make.staged_sale(
        cost=None
    )


def test_sales_with_different_order_ids_are_not_duplicates(spark, tmp_path):
    sales = open_tables(
        spark, make.write_tables(tmp_path, fact_sales=[make.sale(n) for n in range(6)])
    )["fact_sales"]
    with_order_ids = sales.selectExpr(
        "*", "array('A', 'B', 'B', NULL, NULL, NULL)[int(sale_id)] AS order_id"
    )
    duplicates = reconciliation.repeated_sales(spark, {"fact_sales": with_order_ids})
    assert values(
        duplicates, "first_sale_id", "order_id", "copies", "surplus_revenue", "finding"
    ) == [
        (1, "B", 2, 10, "confirmed"),
        (3, None, 3, 20, "suspected"),
    ]


def test_churn_reconciliation_reports_each_mismatched_customer(spark, tmp_path):
    dim_states = {
        "agreed": True,
        "calm": False,
        "left": False,
        "returned": True,
        "unreported": True,
    }
    fact_states = {"agreed": True, "left": True, "returned": False, "stranger": False}
    source = make.write_tables(
        tmp_path,
        dim_customer=[
            make.customer(name, is_churned=state) for name, state in dim_states.items()
        ],
        fact_churn=[
            make.churn_fact(name, churn_flag=state)
            for name, state in fact_states.items()
        ],
    )
    assert values(
        reconciliation.churn_state_reconciliation(spark, source),
        "customer_id",
        "finding",
    ) == [
        ("left", "churned_in_fact_only"),
        ("returned", "churned_in_dimension_only"),
        ("stranger", "not_in_dimension"),
        ("unreported", "not_in_fact"),
    ]


def test_flags_missing_high_volume_and_trailing_missing_days(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(60)]
    daily_counts = dict.fromkeys(days, 30) | {
        date(2024, 1, 20): 0,
        date(2024, 2, 2): 60,
    }
    date_keys = [
        int(f"{day:%Y%m%d}")
        for day, row_count in daily_counts.items()
        for _ in range(row_count)
    ]
    source = make.write_tables(
        tmp_path,
        fact_sales=[make.sale(n, date_key=key) for n, key in enumerate(date_keys)],
    )
    assert values(
        timeliness.unusual_sales_days(spark, source, date(2024, 3, 11)),
        "full_date",
        "finding",
    ) == [
        (date(2024, 1, 20), "missing"),
        (date(2024, 2, 2), "high"),
        *((date(2024, 3, day), "missing") for day in range(1, 11)),
    ]


def test_repair_records_quarantine_reasons_and_is_idempotent(spark, tmp_path):
    tables = build_valid_tables()
    tables["dim_customer"] += [
        make.customer("gold", membership_status="Gold"),
        make.customer("far", region="x" * 51),
    ]
    tables["dim_channel"] += [{"channel_id": 4, "channel_name": "b"}]
    tables["fact_sales"] += [make.sale(2, customer_id="new")]
    tables["fact_sales"] += [make.sale(3, customer_id="lost", channel_id=4, quantity=0)]
    tables["fact_churn"] += [
        make.churn_fact("new", churn_date=date(2024, 1, 1)),
        make.churn_fact("far"),
    ]
    tables["fact_ab_test"] += [
        make.exposure(3, user_id="new", experiment_id=None),
        make.exposure(4, user_id="lost"),
    ]
    repair_warehouse(
        spark, make.write_tables(tmp_path / "broken", **tables), tmp_path / "sound"
    )

    store = TableStore(spark, tmp_path / "sound")
    assert values(
        store.read("dim_customer"), "customer_id", "region", "membership_status"
    )[2:] == [
        ("gold", "North", "Standard"),
        ("new", "Unknown", "Standard"),
    ]
    assert {
        name: values(store.read(f"quarantine_{name}"), "reasons") for name in tables
    } == {
        "dim_customer": ["region too long"],
        "dim_product": [],
        "dim_channel": ["duplicate channel_name"] * 2,
        "dim_experiment": [],
        "fact_sales": ["orphan channel_id; quantity not permitted"],
        "fact_churn": ["churn_date set but churn_flag=false", "orphan customer_id"],
        "fact_ab_test": ["orphan user_id"],
    }
    rerun_summary = repair_warehouse(spark, tmp_path / "sound", tmp_path / "again")
    assert set(values(rerun_summary, "corrected", "inserted", "quarantined")) == {
        (0, 0, 0)
    }
