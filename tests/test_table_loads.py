"""Tests for single-table loads: surrogate keys, stored and quarantined rows, and idempotency."""

from datetime import date

import pytest

from tests import builders as make
from tests.comparison import (
    DEFINITIONS,
    run_query,
    assert_matches_sql,
    assert_same_rows,
    values,
)
from tillhouse import TableStore, open_tables
from tillhouse.analytics.measures import Selection, apply_selection
from tillhouse.plans import table_loads
from tillhouse.plans.publishing import restate_monthly_revenue


@pytest.mark.parametrize(
    ("load", "definition", "member", "fact", "fact_id"),
    [
        (table_loads.load_dim_channel, "loaded_channels", "channel", None, None),
        (
            table_loads.load_dim_experiment,
            "loaded_experiments",
            "experiment",
            None,
            None,
        ),
        (
            table_loads.load_fact_sales,
            "appended_sales",
            "channel",
            "fact_sales",
            "sale_id",
        ),
        (
            table_loads.load_fact_ab_test,
            "appended_exposures",
            "experiment",
            "fact_ab_test",
            "ab_test_id",
        ),
    ],
)
def test_load_matches_sql_and_assigns_unique_keys(
    spark, on_all_tables, load, definition, member, fact, fact_id
):
    def check_load(folder):
        result, key = load(spark, folder), f"{member}_id"
        members = set(values(result, key, f"{member}_name"))
        assert len(members) == len(dict(members)) == len({name for _, name in members})
        assert None not in dict(members)

        ((max_key,),) = run_query(
            folder, f"SELECT coalesce(max({key}), 0) FROM dim_{member}"
        )
        columns = [
            f"IF({key} > {max_key}, NULL, {key}) AS {key}" if name == key else name
            for name in result.columns
        ]
        comparable = result.selectExpr(
            *(column for column in columns if column != fact_id)
        )
        assert_matches_sql(comparable, folder, DEFINITIONS[definition])
        if fact:
            ((max_fact_id,),) = run_query(
                folder, f"SELECT coalesce(max({fact_id}), 0) FROM {fact}"
            )
            new_ids = values(result, fact_id)
            assert len(set(new_ids)) == len(new_ids) and all(
                new_id > max_fact_id for new_id in new_ids
            )

    on_all_tables(check_load)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return make.write_tables(
        tmp_path_factory.mktemp("source"),
        dim_customer=[make.customer("C1"), make.customer("quiet")],
        dim_product=[make.product("P1", product_name="Stored name")],
        fact_sales=[make.sale(41)],
        fact_ab_test=[make.exposure(41)],
        stg_sales=[
            make.staged_sale(),
            make.staged_sale(customer_id="C2", product_id="P2"),
            make.staged_sale(quantity="0"),
        ],
        stg_churn=[
            make.staged_profile(),
            make.staged_profile(loaded_at=make.MARCH),
            make.staged_profile(customer_id="new"),
            make.staged_profile(customer_id="undated", last_order_date=""),
            make.staged_profile(customer_id="wrong", income_band="Rich"),
            *(
                make.staged_profile(customer_id="torn", churn_flag=flag)
                for flag in "01"
            ),
        ],
        stg_ab_test=[
            make.staged_exposure(),
            make.staged_exposure(user_id="visitor"),
            make.staged_exposure(ab_group="B"),
        ],
    )


def run_and_assert_idempotent(spark, load, source, target):
    """Run the load twice, assert it is idempotent and leaves the source unchanged, and return the store."""
    source_files = {path: path.read_bytes() for path in source.iterdir()}
    snapshots = []
    for _ in range(2):
        load(spark, source, target)
        store = TableStore(spark, target)
        snapshots.append(
            [
                store.read(name).drop("updated_at").collect()
                for name in store.table_names
            ]
        )
    for first, second in zip(*snapshots, strict=True):
        assert_same_rows(second, first)
    assert {path: path.read_bytes() for path in source.iterdir()} == source_files
    return store


def test_customer_upsert_timestamps_changed_rows_and_records_quarantine_reasons(
    spark, source, tmp_path
):
    store = run_and_assert_idempotent(
        spark, table_loads.upsert_dim_customer, source, tmp_path
    )
    customers = values(
        store.read("dim_customer"),
        "customer_id",
        "year(created_at) > 2021",
        "year(updated_at) > 2021",
    )
    assert customers == [
        ("C1", False, True),
        ("new", True, True),
        ("quiet", False, False),
    ]
    assert values(
        store.read("quarantine_churn"), "customer_id", "reason", "failed_columns"
    ) == [
        ("C1", "superseded", None),
        ("torn", "conflicting", None),
        ("torn", "conflicting", None),
        ("undated", "undatable", None),
        ("wrong", "invalid", "income_band"),
    ]


def test_inferred_customers_are_inserted_without_changing_existing_rows(
    spark, source, tmp_path
):
    store = run_and_assert_idempotent(
        spark, table_loads.infer_sales_only_customers, source, tmp_path
    )
    customers = values(store.read("dim_customer"), "customer_id", "income_band")
    assert customers == [("C1", "Low"), ("C2", "Unknown"), ("quiet", "Low")]


def test_product_load_sets_created_at_only_for_new_products(spark, source, tmp_path):
    store = run_and_assert_idempotent(
        spark, table_loads.load_dim_product, source, tmp_path
    )
    products = values(
        store.read("dim_product"),
        "product_id",
        "product_name",
        "year(created_at) > 2021",
    )
    assert products == [("P1", "Stored name", False), ("P2", "Tea", True)]


def test_dimension_surrogate_keys_are_stable(spark, source, tmp_path):
    channels = run_and_assert_idempotent(
        spark, table_loads.load_dim_channel, source, tmp_path / "channels"
    ).read("dim_channel")
    assert values(channels, "channel_name") == ["mobile", "online", "store"]
    experiments = run_and_assert_idempotent(
        spark, table_loads.load_dim_experiment, source, tmp_path / "tests"
    ).read("dim_experiment")
    assert values(experiments, "experiment_id", "experiment_name") == [(1, "banner")]


def test_sales_are_appended_once_and_later_batches_get_higher_ids(
    spark, source, tmp_path
):
    store = run_and_assert_idempotent(
        spark, table_loads.load_fact_sales, source, tmp_path / "store"
    )
    assert values(store.read("fact_sales"), "sale_id", "order_id") == [
        (41, None),
        (42, "O1"),
        (43, "O1"),
    ]
    assert values(store.read("quarantine_sales"), "quantity", "failed_columns") == [
        ("0", "quantity")
    ]

    for name, quantity, expected_ids in [
        ("all invalid", "none", []),
        ("next", "5", [44]),
    ]:
        batch = make.write_tables(
            tmp_path / name, stg_sales=[make.staged_sale(quantity=quantity)]
        )
        assert (
            values(
                table_loads.load_fact_sales(spark, batch, tmp_path / "store"), "sale_id"
            )
            == expected_ids
        )


def test_churn_upsert_does_not_require_dimension_row(spark, source, tmp_path):
    store = run_and_assert_idempotent(
        spark, table_loads.upsert_fact_churn, source, tmp_path
    )
    assert values(store.read("fact_churn"), "customer_id") == ["C1", "new", "undated"]
    assert values(store.read("quarantine_churn"), "reason") == [
        "conflicting",
        "conflicting",
        "invalid",
        "superseded",
    ]


def test_unknown_user_exposures_are_counted_and_quarantined(spark, source, tmp_path):
    store = run_and_assert_idempotent(
        spark, table_loads.load_fact_ab_test, source, tmp_path
    )
    assert values(store.read("fact_ab_test"), "ab_test_id", "revenue") == [
        (41, None),
        (42, 0),
    ]
    rejected = store.read("quarantine_ab_test")
    counts = store.read("rejected_exposure_counts")
    assert values(rejected, "user_id", "reason") == [
        ("C1", "invalid"),
        ("visitor", "unknown_user"),
    ]
    assert values(counts, "reason", "exposures") == [
        ("invalid", 1),
        ("unknown_user", 1),
    ]


def test_new_target_or_overlapping_batch_does_not_duplicate_sales(spark, tmp_path):
    def write_batch(orders):
        return make.write_tables(
            tmp_path / orders,
            stg_sales=[make.staged_sale(order_id=order) for order in orders],
        )

    first = tmp_path / "first"
    second = tmp_path / "second"
    table_loads.load_fact_sales(spark, write_batch("AB"), first)
    assert (
        table_loads.load_fact_sales(spark, [first, write_batch("AB")], second).collect()
        == []
    )
    assert values(
        table_loads.load_fact_sales(spark, [first, write_batch("ABBC")], second),
        "order_id",
    ) == ["B", "C"]
    assert values(TableStore(spark, second).read("fact_sales"), "order_id") == list(
        "ABBC"
    )
    restated = restate_monthly_revenue(
        spark, [second, write_batch("ABBCD")], tmp_path / "summary"
    )
    assert values(restated, "orders_before", "orders_added") == [(4, 1)]


def test_date_range_selection_prunes_month_partitions(spark, tmp_path):
    sales = [make.staged_sale(order_date=f"2025-0{month}-09") for month in (1, 2, 3)]
    staged = open_tables(
        spark, make.write_tables(tmp_path / "staged", stg_sales=sales)
    )["stg_sales"]
    table_loads.load_fact_sales(spark, {"stg_sales": staged}, tmp_path / "store")
    store = TableStore(spark, tmp_path / "store")
    february = Selection(first_day=date(2025, 2, 1), last_day=date(2025, 2, 28))
    for _ in range(2):
        selected = apply_selection(spark, store, february)["fact_sales"]
        assert len(selected.inputFiles()) == 1 and values(selected, "date_key") == [
            20250209
        ]
        store.compact("fact_sales")
    assert (
        apply_selection(spark, store, Selection(first_day=date(2026, 1, 1)))[
            "fact_sales"
        ].collect()
        == []
    )
