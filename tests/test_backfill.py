from datetime import date, datetime

from tests import builders as make
from tests.comparison import values
from tillhouse import TableStore
from tillhouse.plans.backfill import backfill_sales, backfill_steps
from tillhouse.plans.table_loads import load_fact_sales

STAGED_SALES = [
    make.staged_sale(),
    make.staged_sale(quantity="many"),
    make.staged_sale(customer_id="C2", channel="app", loaded_at=make.MARCH),
    make.staged_sale(revenue="", loaded_at=make.MARCH),
]


def test_interrupted_backfill_hides_uncommitted_batch_and_resumes_from_stored_state(
    spark, tmp_path
):
    source = make.write_tables(
        tmp_path / "source", stg_sales=STAGED_SALES, fact_sales=[make.sale(7)]
    )
    target = tmp_path / "target"
    for step in backfill_steps(spark, source, target):
        if step.month == date(2025, 3, 1):
            break
    interrupted_store = TableStore(spark, target)
    assert not step.published
    assert values(interrupted_store.read("dim_customer"), "customer_id") == ["C1"]
    assert values(interrupted_store.read("fact_sales"), "sale_id") == [7, 8]

    assert sorted(map(tuple, backfill_sales(spark, source, target).collect())) == [
        (date(2025, 1, 1), 2, 1, 1, 1, 1, 2, 20),
        (date(2025, 3, 1), 2, 1, 1, 0, 1, 3, 30),
    ]
    resumed_store = TableStore(spark, target)
    assert resumed_store.folders("fact_sales")[:-1] == interrupted_store.folders(
        "fact_sales"
    )
    assert values(resumed_store.read("fact_sales"), "sale_id") == [7, 8, 9]
    assert values(resumed_store.read("quarantine_sales"), "failed_columns") == [
        "quantity",
        "revenue",
    ]
    assert list(backfill_steps(spark, source, target)) == []

    late_sale = make.staged_sale(loaded_at=datetime(2025, 1, 31))
    updated_source = make.write_tables(
        tmp_path / "grown", stg_sales=[*STAGED_SALES, late_sale]
    )
    assert values(load_fact_sales(spark, updated_source, target), "sale_id") == [10]
    assert list(backfill_steps(spark, updated_source, target)) == []
