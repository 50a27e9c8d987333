from tests import builders as make
from tests.comparison import values
from tillhouse import TableStore
from tillhouse.operators.deliveries import register_new_rows
from tillhouse.sources.literals import literal_table


def test_ingests_only_deliveries_with_new_timestamp_or_content(spark, tmp_path):
    def ingest(*rows, publish=True):
        store = TableStore(spark, tmp_path)
        new_rows_df = register_new_rows(
            store,
            "orders",
            literal_table(spark, rows, "order_id string, loaded_at timestamp_ntz"),
        )
        if publish:
            store.publish()
        return None if new_rows_df is None else values(new_rows_df, "order_id")

    first = ("A", make.JANUARY)
    second = ("B", make.MARCH)
    same_timestamp = ("C", make.JANUARY)
    assert ingest(first, first) == ["A", "A"]
    assert ingest(first, first) is None
    assert ingest(first, second, first, publish=False) == ["B"]
    assert ingest(first, second, first) == ["B"]
    assert ingest(second, same_timestamp) == ["C"]
    assert ingest(first, first, second, same_timestamp) is None
    assert ingest(same_timestamp) is None
    assert ingest(
        first, first, first, same_timestamp, ("D", make.JANUARY), ("E", make.FEBRUARY)
    ) == ["A", "D", "E"]
