import pytest

from tests import builders as make
from tests.comparison import values
from tillhouse import TableStore
from tillhouse.plans.orders import merge_sales_by_order_id

BATCHES = {
    "early": [
        make.staged_sale(order_id="corrected", revenue="99", order_date="2024-01-09"),
        make.staged_sale(order_id="tied", revenue="9"),
        make.staged_sale(order_id="spoilt", revenue="3"),
        make.staged_sale(order_id=""),
    ],
    "late": [
        make.staged_sale(order_id="corrected", revenue="1", loaded_at=make.MARCH),
        make.staged_sale(order_id="tied", revenue="10"),
        make.staged_sale(order_id="spoilt", revenue="free", loaded_at=make.MARCH),
    ],
}


@pytest.mark.parametrize(
    "order", [("early", "late", "early"), ("late", "early", "late")]
)
def test_merge_is_idempotent_and_independent_of_batch_order(spark, tmp_path, order):
    for batch_name in order:
        batch_dir = make.write_tables(
            tmp_path / batch_name, stg_sales=BATCHES[batch_name]
        )
        orders_df = merge_sales_by_order_id(spark, batch_dir, tmp_path / "orders")
    assert values(orders_df, "order_id", "revenue") == [
        ("corrected", 1),
        ("spoilt", 3),
        ("tied", 10),
    ]
    store = TableStore(spark, tmp_path / "orders")
    assert store.release == 2
    assert values(store.read("quarantine_sales"), "reason") == [
        "invalid",
        "no_order_id",
    ]


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    def merge_batch(batch_name, *rows):
        merge_sales_by_order_id(
            spark,
            make.write_tables(tmp_path / batch_name, stg_sales=list(rows)),
            tmp_path / "orders",
        )
        return TableStore(spark, tmp_path / "orders").folders("current_orders")

    closed_order = make.staged_sale(order_id="closed", order_date="2023-05-01")
    closed_partition_before, _ = merge_batch(
        "first", closed_order, make.staged_sale(order_date="2024-01-09")
    )
    closed_partition_after, new_partition = merge_batch(
        "second", make.staged_sale(order_date="2025-01-09", loaded_at=make.MARCH)
    )
    assert closed_partition_after == closed_partition_before and new_partition.endswith(
        "order_month=2025-01-01"
    )
