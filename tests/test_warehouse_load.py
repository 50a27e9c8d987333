"""Tests for warehouse loads: stored values, incremental batches and atomic publishing."""

import shutil
from datetime import date
from decimal import Decimal

import pytest

from tests import builders as make
from tests.comparison import values
from tillhouse import TableStore
from tillhouse.plans.loader import WarehouseLoader
from tillhouse.plans.table_loads import load_fact_sales
from tillhouse.plans.warehouse_load import incremental_warehouse_load, rebuild_warehouse
from tillhouse.quality.checks import ConstraintViolation
from tillhouse.schema import WAREHOUSE_TABLES


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    staging = make.write_tables(
        tmp_path_factory.mktemp("first"),
        stg_sales=[
            *[make.staged_sale()] * 2,
            make.staged_sale(
                customer_id="C2",
                channel="kiosk",
                order_date=" 2025-01-02",
                revenue="1.005",
                cost="",
            ),
            make.staged_sale(customer_id="never", revenue="-1"),
        ],
        stg_churn=[
            make.staged_profile(churn_flag="1", churn_date="2025-01-10"),
            make.staged_profile(customer_id="C3"),
            make.staged_profile(customer_id="undated", last_order_date=None),
        ],
        stg_ab_test=[
            make.staged_exposure(user_id="C2", converted="true"),
            make.staged_exposure(user_id="undated"),
        ],
    )
    target = tmp_path_factory.mktemp("warehouse")
    rebuild_warehouse(spark, staging, target)
    return target


@pytest.fixture
def warehouse(built, tmp_path):
    return shutil.copytree(built, tmp_path / "warehouse")


@pytest.fixture
def next_batch(tmp_path):
    return make.write_tables(
        tmp_path / "next",
        stg_sales=[
            make.staged_sale(
                product_id="P2",
                channel="app",
                order_date="2025-03-01",
                loaded_at=make.MARCH,
            )
        ],
        stg_churn=[make.staged_profile(region="West", loaded_at=make.MARCH)],
    )


def test_rebuild_matches_schema_and_loads_or_quarantines_every_row(spark, built):
    store = TableStore(spark, built)
    for name, table in WAREHOUSE_TABLES.items():
        expected_dtypes = [(column.name, column.type) for column in table.attributes]
        assert store.read(name).dtypes[: len(expected_dtypes)] == expected_dtypes
    attributes = [
        "customer_id",
        "region",
        "income_band",
        "first_seen_date",
        "last_purchase_date",
        "is_churned",
    ]
    assert values(store.read("dim_customer"), *attributes) == [
        ("C1", "South", "High", date(2025, 1, 9), date(2025, 1, 9), True),
        ("C2", "North", "Unknown", date(2025, 1, 2), date(2025, 1, 2), False),
        ("C3", "South", "High", date(2024, 12, 1), None, False),
    ]
    assert dict(store.read("dim_channel").collect()) == {
        1: "online",
        2: "store",
        3: "mobile",
        4: "kiosk",
    }
    assert values(
        store.read("fact_sales"), "date_key", "channel_id", "revenue", "cogs"
    ) == [
        (20250102, 4, Decimal("1.01"), None),
        *[(20250109, 1, 10, 6)] * 2,
    ]
    assert values(store.read("fact_churn"), "customer_id", "date_key") == [
        ("C1", 20250110),
        ("C3", None),
    ]
    exposures = values(
        store.read("fact_ab_test"), "user_id", "experiment_id", "converted", "revenue"
    )
    assert exposures == [("C2", 1, False, 0)]
    reasons = [
        values(store.read(f"quarantine_{feed}"), "reason")
        for feed in ("sales", "churn", "ab_test")
    ]
    assert reasons == [["invalid"], ["undatable"], ["unknown_user"]]


def test_incremental_load_merges_batch_idempotently(spark, warehouse, next_batch):
    original_folders = TableStore(spark, warehouse).folders("fact_sales")
    changes = incremental_warehouse_load(spark, next_batch, warehouse).where(
        "inserted + updated > 0"
    )
    assert values(changes, "table_name", "inserted", "updated") == [
        ("dim_channel", 1, 0),
        ("dim_customer", 0, 1),
        ("dim_product", 1, 0),
        ("fact_churn", 0, 1),
        ("fact_sales", 1, 0),
    ]
    store = TableStore(spark, warehouse)
    assert store.folders("fact_sales")[:-1] == original_folders
    assert values(store.read("fact_sales"), "sale_id", "channel_id") == [
        (1, 4),
        (2, 1),
        (3, 1),
        (4, 5),
    ]
    customer = store.read("dim_customer").where("customer_id = 'C1'").first()
    assert (customer.first_seen_date, customer.last_purchase_date) == (
        date(2025, 1, 9),
        date(2025, 3, 1),
    )
    assert (
        customer.region == "West"
        and customer.created_at < customer.updated_at
        and not customer.is_churned
    )

    assert set(
        values(
            incremental_warehouse_load(spark, next_batch, warehouse),
            "inserted",
            "updated",
        )
    ) == {(0, 0)}
    assert TableStore(spark, warehouse).release == store.release


def test_late_arriving_stale_profile_is_superseded_by_newer_profile_in_batch(
    spark, tmp_path
):
    newer = make.staged_profile(region="West", churn_flag="1", loaded_at=make.MARCH)
    older = make.staged_profile()
    for name, profiles in (("first", [newer]), ("second", [newer, older])):
        batch = make.write_tables(
            tmp_path / name, stg_sales=[make.staged_sale()], stg_churn=profiles
        )
        incremental_warehouse_load(spark, batch, tmp_path / "warehouse")
    store = TableStore(spark, tmp_path / "warehouse")
    customers = values(
        store.read("dim_customer"), "region", "is_churned", "last_purchase_date"
    )
    assert customers == [("West", True, date(2025, 1, 9))]
    assert (
        values(store.read("fact_churn"), "churn_flag") == [True]
        and store.read("fact_sales").count() == 1
    )
    assert values(store.read("quarantine_churn"), "reason") == ["superseded"]


def test_rebuild_is_atomic(spark, warehouse, next_batch, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(WarehouseLoader, "add_products", lambda loader, sales: None)
        with pytest.raises(
            ConstraintViolation, match=r"fact_sales: orphan product_id \(1\)"
        ):
            rebuild_warehouse(spark, next_batch, warehouse)
    assert values(TableStore(spark, warehouse).read("dim_customer"), "customer_id") == [
        "C1",
        "C2",
        "C3",
    ]

    rebuild_warehouse(spark, next_batch, warehouse)
    store = TableStore(spark, warehouse)
    assert values(store.read("dim_customer"), "customer_id") == ["C1"]
    assert values(store.read("fact_sales"), "product_id") == ["P2"]
