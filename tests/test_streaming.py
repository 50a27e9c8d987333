"""Tests for streaming jobs with late, duplicate and out-of-order data across restarts."""

import shutil
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests import builders as make
from tests.comparison import assert_same_rows, values
from tillhouse import TableStore
from tillhouse.feeds import AB_TEST, CHURN, FEEDS, SALES
from tillhouse.streaming import churn, experiments, monitor, sales
from tillhouse.streaming.runner import start_streaming_job, stream_feed


class Inbox:
    """File stream source with one directory per feed and one file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()
        for feed in FEEDS:
            (folder / feed.name).mkdir(parents=True)

    def deliver(self, feed, *rows):
        make.write_table(
            self.folder / feed.name / f"{next(self.numbers)}.parquet",
            feed.table,
            list(rows),
        )

    def stream(self, feed):
        return stream_feed(self.spark, self.folder / feed.name, feed, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


def copy_orders(inbox, target):
    start_streaming_job(
        inbox.stream(SALES),
        target,
        "copy",
        lambda store, batch: store.append("copy", batch),
    ).awaitTermination()


def run_with_publish_failure(monkeypatch, run_job, published):
    original_publish = TableStore.publish

    def failing_publish(store):
        if published:
            original_publish(store)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableStore, "publish", failing_publish)
        run_job()


@pytest.mark.parametrize("published", [False, True])
def test_rows_are_written_exactly_once_after_publish_failure(
    spark, inbox, target, monkeypatch, published
):
    for order_id in "AB":
        inbox.deliver(SALES, make.staged_sale(order_id=order_id))
    run_with_publish_failure(monkeypatch, lambda: copy_orders(inbox, target), published)
    copy_orders(inbox, target)
    assert values(TableStore(spark, target).read("copy"), "order_id") == ["A", "B"]


def test_rejects_target_with_missing_checkpoint(inbox, target, tmp_path):
    inbox.deliver(SALES, make.staged_sale())
    copy_orders(inbox, target)
    restored = shutil.copytree(
        target, tmp_path / "restored", ignore=shutil.ignore_patterns("_checkpoints")
    )
    with pytest.raises(StreamingQueryException, match="CheckpointMismatch"):
        copy_orders(inbox, restored)


def test_ingests_files_once_and_quarantines_invalid_input(spark, inbox, target):
    def write_csv(file_name, *rows):
        lines = [
            SALES.columns,
            *([row[column] for column in SALES.columns] for row in rows),
        ]
        (inbox.folder / "sales" / file_name).write_text(
            "\r\n".join(map(",".join, lines))
        )

    def run_job():
        sales.start_sales_ingestion(
            spark, inbox.folder / "sales", target
        ).awaitTermination()

    write_csv(
        "first.csv", make.staged_sale(cost=""), make.staged_sale(order_date="soon")
    )
    write_csv("broken.csv", make.staged_sale(), make.staged_sale(region="one,too many"))
    run_job()
    write_csv("again.csv", make.staged_sale(cost=""))
    run_job()
    ingested = values(
        sales.ingested_sales(spark, target), "file_name", "date_key", "revenue", "cogs"
    )
    assert ingested == [
        ("again.csv", 20250109, 10, None),
        ("first.csv", 20250109, 10, None),
    ]
    store = TableStore(spark, target)
    assert values(store.read("refused_sales_files"), "file_name", "reason") == [
        ("broken.csv", "wrong_field_count")
    ]
    assert values(store.read("quarantine_sales"), "file_name", "failed_columns") == [
        ("first.csv", "order_date")
    ]


def test_deduplication_persists_across_restarts_and_keeps_corrections(
    spark, inbox, target
):
    undated = make.staged_sale(order_date="?")
    for rows in (
        [make.staged_sale(cost=""), make.staged_sale(cost=""), undated],
        [
            make.staged_sale(cost=None, loaded_at=datetime(2029, 1, 1)),
            make.staged_sale(cost="6 "),
            undated,
        ],
    ):
        inbox.deliver(SALES, *rows)
        sales.start_sales_deduplication(inbox.stream(SALES), target).awaitTermination()
    records = values(sales.distinct_sales(spark, target), "order_date", "cost")
    assert records == [("2025-01-09", None), ("2025-01-09", "6 "), ("?", "6.00")]


def test_late_sales_update_daily_revenue_after_crash_recovery(
    spark, inbox, target, monkeypatch
):
    def run_job():
        sales.start_daily_channel_revenue(
            inbox.stream(SALES), target
        ).awaitTermination()

    inbox.deliver(
        SALES,
        make.staged_sale(order_date="2020-01-01"),
        make.staged_sale(order_date="2030-12-31"),
    )
    run_with_publish_failure(monkeypatch, run_job, published=True)
    inbox.deliver(
        SALES, make.staged_sale(order_date="2020-01-01", loaded_at=make.MARCH)
    )
    run_job()
    assert_same_rows(
        sales.daily_channel_revenue(spark, target).collect(),
        [
            (date(2020, 1, 1), "online", 2, 20, 8, make.MARCH),
            (date(2030, 12, 31), "online", 1, 10, 4, make.JANUARY),
        ],
    )


def test_churn_state_ignores_stale_rows_and_tracks_conflicts_across_batches(
    spark, inbox, target
):
    def make_profile(customer_id, spend, loaded_at=make.FEBRUARY):
        return make.staged_profile(
            customer_id=customer_id, total_spend=spend, loaded_at=loaded_at
        )

    conflicts = [
        make_profile(customer_id, spend)
        for customer_id in ("healed", "stuck")
        for spend in "12"
    ]
    for rows in (
        [make_profile("stale", "1"), make_profile("torn", "1"), *conflicts],
        [
            make_profile("stale", "2", make.JANUARY),
            make_profile("torn", "2"),
            make_profile("stuck", "2"),
        ],
        [
            make_profile("stale", "lots", make.MARCH),
            make_profile("healed", "3", make.MARCH),
        ],
    ):
        inbox.deliver(CHURN, *rows)
        churn.start_churn_upsert(
            inbox.stream(CHURN), target, compact_every=3
        ).awaitTermination()
    state = values(
        churn.churn_state(spark, target), "customer_id", "conflict", "total_spend"
    )
    assert state == [
        ("healed", False, 3),
        ("stale", False, 1),
        ("stuck", True, None),
        ("torn", True, None),
    ]
    assert values(
        TableStore(spark, target).read("quarantine_churn"), "total_spend"
    ) == ["lots"]


def test_churn_batch_does_not_rewrite_existing_state_files(spark, inbox, target):
    folders = []
    for loaded_at in (make.JANUARY, make.MARCH):
        inbox.deliver(
            CHURN,
            *(
                make.staged_profile(customer_id=f"C{n}", loaded_at=loaded_at)
                for n in range(100)
            ),
        )
        churn.start_churn_upsert(inbox.stream(CHURN), target).awaitTermination()
        folders.append(TableStore(spark, target).folders(churn.CHURN_STATE))
    assert folders[1][:-1] == folders[0]
    assert values(churn.churn_state(spark, target), "loaded_at") == [make.MARCH] * 100


def test_scoreboard_scans_only_experiments_in_current_batch(spark, inbox, target):
    customers = spark.sql("SELECT 'C1' AS customer_id")
    for name in ("ended", "running"):
        # Corrupt the ended experiment's files so that the batch fails if it reads any of them.
        for file in target.glob(f"{experiments.ARM_USERS}/**/*.parquet"):
            file.write_bytes(b"not Parquet")
        inbox.deliver(AB_TEST, make.staged_exposure(experiment_name=name))
        experiments.start_experiment_scoreboard(
            inbox.stream(AB_TEST), customers, target
        ).awaitTermination()
    assert values(experiments.experiment_scoreboard(spark, target), "test_users") == [
        1,
        1,
    ]


def test_scoreboard_counts_distinct_users_across_batches(spark, inbox, target):
    customers = spark.sql("SELECT explode(array('C1', 'C2')) AS customer_id")
    for users in (["C1", "C1", "visitor"], ["C1", "C2"]):
        inbox.deliver(
            AB_TEST,
            *(
                make.staged_exposure(user_id=user, converted="1", revenue="0.245")
                for user in users
            ),
        )
        experiments.start_experiment_scoreboard(
            inbox.stream(AB_TEST), customers, target
        ).awaitTermination()
    assert experiments.experiment_scoreboard(spark, target).collect() == [
        ("banner", "control", 4, 2, 4, 2.0, 1)
    ]


def test_conversions_match_sales_across_month_boundary_in_any_arrival_order(
    spark, inbox, target
):
    def make_conversion(user_id):
        return make.staged_exposure(
            user_id=user_id, converted="1", conversion_date="2025-01-30"
        )

    def make_sales(user_id):
        return [
            make.staged_sale(customer_id=user_id, order_date=f"2025-02-0{day}")
            for day in (6, 6, 7)
        ]

    for feed, rows in [
        (
            AB_TEST,
            [
                make_conversion("early"),
                make_conversion("none"),
                make_conversion("none"),
            ],
        ),
        (SALES, [*make_sales("early"), *make_sales("late")]),
        (AB_TEST, [make_conversion("late"), make_conversion("none")]),
    ]:
        inbox.deliver(feed, *rows)
        experiments.start_conversion_matching(
            inbox.stream(AB_TEST), inbox.stream(SALES), target
        ).awaitTermination()
        matches = values(
            experiments.conversion_matches(spark, target),
            "user_id",
            "matched_sales",
            "first_sale_date",
        )
        assert feed is AB_TEST or matches == [
            ("early", 2, date(2025, 2, 6)),
            ("none", 0, None),
        ]
    assert matches == [
        ("early", 2, date(2025, 2, 6)),
        ("late", 2, date(2025, 2, 6)),
        ("none", 0, None),
    ]


def test_daily_quality_check_fails_only_above_five_percent_invalid(
    spark, inbox, target
):
    def run_monitor():
        monitor.start_quality_monitor(
            {feed: inbox.stream(feed) for feed in FEEDS}, target
        ).awaitTermination()
        return monitor.feed_quality(spark, target).collect()

    late_sale, on_time_sale = (
        make.staged_sale(order_date=day) for day in ("2025-01-02", "2025-01-03")
    )
    inbox.deliver(SALES, late_sale, late_sale | {"quantity": ""}, *[on_time_sale] * 17)
    assert run_monitor() == [("stg_sales", date(2025, 1, 10), 19, 1, 1, "FAIL")]
    inbox.deliver(SALES, on_time_sale)
    assert run_monitor() == [("stg_sales", date(2025, 1, 10), 20, 1, 1, "PASS")]
