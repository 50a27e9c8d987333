"""Builders for synthetic test rows. Each returns a typical row whose fields a test can override."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.tables import SCHEMAS

DEFAULT_TIMESTAMP = datetime(2021, 1, 1)
JANUARY, FEBRUARY, MARCH = (
    datetime(2025, month, 10, 8, 30, 0, 123456) for month in (1, 2, 3)
)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema. Missing fields are written as null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write a full set of tables. Omitted tables are written with no rows."""
    for name in SCHEMAS.keys() - {"dim_date"}:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def staged_sale(**overrides) -> dict:
    return {
        "order_id": "O1",
        "customer_id": "C1",
        "product_id": "P1",
        "channel": "online",
        "order_date": "2025-01-09",
        "category": "Pantry",
        "product_name": "Tea",
        "region": "North",
        "quantity": "2",
        "unit_price": "5.00",
        "revenue": "10.00",
        "cost": "6.00",
        "gross_profit": "4.00",
        "loaded_at": JANUARY,
    } | overrides


def staged_profile(**overrides) -> dict:
    return {
        "customer_id": "C1",
        "region": "South",
        "income_band": "High",
        "membership_status": "Premium",
        "total_spend": "120.00",
        "num_orders": "3",
        "last_order_date": "2024-12-01",
        "days_since_last_order": "40",
        "engagement_score": "61.5",
        "churn_flag": "0",
        "churn_date": "",
        "loaded_at": JANUARY,
    } | overrides


def staged_exposure(**overrides) -> dict:
    return {
        "user_id": "C1",
        "experiment_name": "banner",
        "ab_group": "control",
        "converted": "0",
        "conversion_date": "",
        "revenue": "",
        "page_views": "3",
        "time_on_site_secs": "40",
        "loaded_at": JANUARY,
    } | overrides


def customer(customer_id: str = "C1", **overrides) -> dict:
    return {
        "customer_id": customer_id,
        "region": "North",
        "income_band": "Low",
        "membership_status": "Standard",
        "first_seen_date": date(2021, 1, 1),
        "is_churned": False,
        "created_at": DEFAULT_TIMESTAMP,
        "updated_at": DEFAULT_TIMESTAMP,
    } | overrides


def product(product_id: str = "P1", **overrides) -> dict:
    return {
        "product_id": product_id,
        "category": "Pantry",
        "product_name": "Tea",
        "created_at": DEFAULT_TIMESTAMP,
    } | overrides


def sale(sale_id: int, **overrides) -> dict:
    return {
        "sale_id": sale_id,
        "customer_id": "C1",
        "product_id": "P1",
        "date_key": 20240105,
        "channel_id": 1,
        "quantity": 1,
        "revenue": Decimal("10.00"),
        "gross_profit": Decimal("4.00"),
    } | overrides


def churn_fact(customer_id: str = "C1", **overrides) -> dict:
    return {
        "customer_id": customer_id,
        "churn_flag": False,
        "total_spend": Decimal("10.00"),
        "num_orders": 1,
    } | overrides


def exposure(ab_test_id: int, **overrides) -> dict:
    row = {
        "ab_test_id": ab_test_id,
        "user_id": "C1",
        "experiment_id": 1,
        "group_name": "control",
        "converted": False,
    }
    return row | overrides
