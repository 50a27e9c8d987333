"""Test CSV auditing and staging against Python's CSV parser. All input files are synthetic."""

import gzip
import os
import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests import builders as make
from tests.comparison import assert_same_rows, values
from tests.csv_model import (
    csv_text,
    parse_data_records,
    count_malformed_records,
    expected_staged_rows,
)
from tillhouse import TableStore
from tillhouse.feeds import AB_TEST, FEEDS, SALES
from tillhouse.plans.staging import stage_csv_files, stage_new_files
from tillhouse.quality.staging import landing_file_audit
from tillhouse.sources.csv_files import (
    count_parse_errors,
    read_records,
    find_rejected_files,
)
from tillhouse.sources.literals import literal_table
from tillhouse.streaming.sales import ingested_sales, start_sales_ingestion

CHARACTERS = [
    "a",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "#",
    "é",
    "😀",
    "\t",
    "'",
    "\0",
]


@pytest.fixture(scope="module")
def untidy_files():
    rng, files = random.Random(5), []
    for index in range(90):
        feed = FEEDS[index % 3]
        field_counts = rng.choices(
            [len(feed.fields)] * 20 + [2, len(feed.fields) + 1], k=rng.randint(0, 5)
        )
        records = [
            [
                "".join(rng.choices(CHARACTERS, k=rng.randint(0, 4)))
                for _ in range(count)
            ]
            for count in field_counts
        ]
        if records and index % 5 == 0:
            records[0][0] = "😀" * rng.choice([20, 21, 50_000])
        text = csv_text(feed, records, rng) if index else ""
        name = f"f {index}+%41.csv"
        files.append(
            {
                "file_name": name,
                "feed": feed.name,
                "arrived_at": make.MARCH,
                "csv_text": text,
            }
        )
    return files


def write_landing_files(landing_dir, files):
    for file in files:
        (landing_dir / file["feed"]).mkdir(parents=True, exist_ok=True)
        (landing_dir / file["feed"] / file["file_name"]).write_bytes(
            file["csv_text"].encode()
        )
    return landing_dir


def expected_audit_rows(files):
    feeds = {feed.name: feed for feed in FEEDS}
    rows = []
    for file in (file for file in files if file["feed"] in feeds):
        records = parse_data_records(file["csv_text"])
        error_counts = count_malformed_records(feeds[file["feed"]], records)
        duplicates = [
            other
            for other in files
            if (other["feed"], other["csv_text"]) == (file["feed"], file["csv_text"])
        ]
        original = min(
            duplicates, key=lambda other: (other["arrived_at"], other["file_name"])
        )
        status = (
            "empty" if not records else "refused" if any(error_counts) else "accepted"
        )
        duplicate_of = None if original is file else original["file_name"]
        rows.append(
            (
                file["file_name"],
                file["feed"],
                len(records),
                *error_counts,
                status,
                duplicate_of,
            )
        )
    return rows


def test_audit_reports_record_counts_parse_errors_and_duplicate_files(
    spark, on_all_tables, untidy_files, tmp_path
):
    def check(data_dir):
        files = pq.read_table(data_dir / "landing_files.parquet").to_pylist()
        assert_same_rows(
            landing_file_audit(spark, data_dir).collect(), expected_audit_rows(files)
        )

    on_all_tables(check)
    check(make.write_tables(tmp_path, landing_files=untidy_files))


def test_staging_preserves_raw_text_and_rejects_entire_malformed_files(
    spark, untidy_files, tmp_path
):
    arrival_rows = [
        (file["feed"], file["file_name"], file["arrived_at"]) for file in untidy_files
    ]
    arrivals_df = literal_table(
        spark, arrival_rows, "feed string, file_name string, arrived_at timestamp_ntz"
    )
    stage_csv_files(
        spark,
        write_landing_files(tmp_path / "landing", untidy_files),
        tmp_path / "staging",
        arrivals_df,
    )

    store = TableStore(spark, tmp_path / "staging")
    for feed in FEEDS:
        expected = [
            [row[column] for column in [*feed.columns, "loaded_at"]]
            for row in expected_staged_rows(feed, untidy_files)
        ]
        assert_same_rows(store.read(feed.table).collect(), expected)
        expected_rejections = [
            (
                name,
                ",".join(
                    ["wrong_field_count"] * bool(wrong_field_count)
                    + ["too_long"] * bool(too_long)
                ),
            )
            for name, feed_name, _, wrong_field_count, too_long, status, _ in expected_audit_rows(
                untidy_files
            )
            if feed_name == feed.name and status == "refused"
        ]
        assert expected_rejections and values(
            store.read(feed.refusals), "file_name", "reason"
        ) == sorted(expected_rejections)
    assert values(store.read("staging_preview"), "table_name") == sorted(
        [feed.table for feed in FEEDS] * 3
    )


def test_staging_overwrites_existing_rows_and_falls_back_to_file_mtime(spark, tmp_path):
    for feed in (SALES, AB_TEST):
        text = csv_text(feed, [["x"] * len(feed.fields)], random.Random(1))
        landing_dir = write_landing_files(
            tmp_path / feed.name,
            [{"feed": feed.name, "file_name": "only.csv", "csv_text": text}],
        )
        os.utime(
            landing_dir / feed.name / "only.csv",
            (0, datetime(2025, 7, 1, 12, tzinfo=UTC).timestamp()),
        )
        totals_df = stage_csv_files(spark, landing_dir, tmp_path / "staging")

    assert set(values(totals_df, "table_name", "row_count", "total_chars")) == {
        ("stg_sales", 0, 0),
        ("stg_churn", 0, 0),
        ("stg_ab_test", 1, 1),
    }
    staged_df = TableStore(spark, tmp_path / "staging").read("stg_ab_test")
    assert values(staged_df, "loaded_at") == [datetime(2025, 7, 1, 12)]


@pytest.fixture
def tiny_blocks(spark):
    """Split file scans into about 40 partitions, which gives fewer than two records each for this test data."""
    settings = {
        "spark.sql.files.minPartitionNum": 40,
        "spark.sql.files.openCostInBytes": 1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_split_read_matches_whole_file_read(spark, untidy_files, tiny_blocks, tmp_path):
    multiline_csv = (
        "\ufeff\r\n"
        + '"a\n\nheader",b\n'
        + 'u,"'
        + "line\n\n" * 16
        + '",c,d,e,f,g,"x\ny"\r\n'
    )
    files = [
        *untidy_files[:45],
        {"feed": AB_TEST.name, "file_name": "tall.csv", "csv_text": multiline_csv},
    ]
    feed_dir = str(
        write_landing_files(
            tmp_path, [file for file in files if len(file["csv_text"]) < 2000]
        )
        / AB_TEST.name
    )
    whole_file_rows, split_rows = (
        [
            (
                (row.file_name, "malformed")
                if row.wrong_field_count
                else (row.file_name, "sound", *row)
            )
            for row in read_records(
                spark, feed_dir, AB_TEST, large_file_bytes=threshold
            ).collect()
        ]
        for threshold in (10**9, 100)
    )
    assert any("line\n\n" * 16 in row for row in whole_file_rows) and any(
        "malformed" in row for row in whole_file_rows
    )
    assert_same_rows(split_rows, whole_file_rows)


def test_large_file_with_unclosed_quote_is_rejected_without_buffering_remaining_lines(
    spark, tmp_path
):
    (tmp_path / "runaway.csv").write_text(
        'header\na,b,c,d,e,f,g,"h\n' + "a,b,c,d,e,f,g,h\n" * 5000
    )
    records_df = read_records(spark, str(tmp_path), AB_TEST, large_file_bytes=100)
    assert values(find_rejected_files(records_df), "file_name", "reason") == [
        ("runaway.csv", "wrong_field_count")
    ]
    assert values(records_df, "time_on_site_secs") == [None]


def test_all_readers_agree_on_unescaped_quotes_carriage_returns_and_oversized_records(
    spark, tiny_blocks, tmp_path
):
    def make_file(name, *row_overrides):
        rows = [make.staged_sale(**overrides) for overrides in ({}, *row_overrides, {})]
        lines = [
            "header",
            *(",".join(row[column] for column in SALES.columns) for row in rows),
        ]
        return {
            "file_name": name,
            "feed": SALES.name,
            "arrived_at": make.MARCH,
            "csv_text": "\r\n".join(lines),
        }

    unescaped_quote = {"product_name": '27" screen'}
    files = [
        make_file("one quote", unescaped_quote),
        make_file("two quotes", unescaped_quote, {}, unescaped_quote),
        make_file("after the quote", {"product_name": '"a\nb"c"d'}),
        make_file("leading return", {"order_id": "\rO2"}),
        make_file("quoted return", {"gross_profit": '"4\r"'}),
        make_file("wide", {"region": "," * 21_000}),
        make_file("tall", {"region": '"' + "x,\n" * 2000 + '"'}),
        make_file("unclosed", {"gross_profit": '"4'}),
    ]
    expected = [
        ("after the quote", 3, 0, 0),
        ("leading return", 3, 0, 0),
        ("one quote", 3, 0, 0),
        ("quoted return", 3, 0, 0),
        ("tall", 3, 0, 1),
        ("two quotes", 5, 0, 0),
        ("unclosed", 2, 1, 0),
        ("wide", 3, 1, 0),
    ]
    audit_columns = ["file_name", "records", "wrong_field_count", "too_long"]
    audit_df = landing_file_audit(
        spark, make.write_tables(tmp_path / "table", landing_files=files)
    )
    assert values(audit_df, *audit_columns) == expected

    feed_dir = str(write_landing_files(tmp_path, files) / SALES.name)
    for threshold in (10**9, 1):
        records_df = read_records(spark, feed_dir, SALES, large_file_bytes=threshold)
        assert (
            values(count_parse_errors(records_df, "file_name"), *audit_columns)
            == expected
        )
        valid_df = records_df.where("NOT (wrong_field_count OR too_long)")
        assert set(values(valid_df, "order_id", "product_name", "gross_profit")) == {
            *(("O1", name, "4.00") for name in ("Tea", '27" screen', 'a\nbc"d')),
            ("\rO2", "Tea", "4.00"),
            ("O1", "Tea", "4\r"),
        }

    start_sales_ingestion(spark, feed_dir, tmp_path / "live").awaitTermination()
    streaming_store = TableStore(spark, tmp_path / "live")
    assert values(streaming_store.read(SALES.refusals), "file_name") == [
        "tall",
        "unclosed",
        "wide",
    ]
    assert values(streaming_store.read(SALES.quarantine), "gross_profit") == ["4\r"]
    assert ingested_sales(spark, tmp_path / "live").count() == 16


def test_incremental_staging_skips_files_from_previous_full_load(spark, tmp_path):
    def make_file(name):
        return {
            "feed": AB_TEST.name,
            "file_name": f"{name} +%.csv",
            "csv_text": f"header\n{name},b,c,d,e,f,g,h",
        }

    stage_csv_files(
        spark,
        write_landing_files(tmp_path / "landing", [make_file("first")]),
        tmp_path / "staging",
    )
    store = TableStore(spark, tmp_path / "staging")
    stage_new_files(
        store, write_landing_files(tmp_path / "landing", [make_file("second")])
    )
    assert values(store.read(AB_TEST.table), "user_id") == ["first", "second"]


def test_incomplete_uploads_are_listed_with_rejected_files(spark, tmp_path):
    names = [".hidden.csv", "_upload.csv"]
    landing_dir = write_landing_files(
        tmp_path / "landing",
        [{"feed": "sales", "file_name": name, "csv_text": "h\nx"} for name in names],
    )
    stage_csv_files(spark, landing_dir, tmp_path / "staging")
    rejected_df = TableStore(spark, tmp_path / "staging").read(SALES.refusals)
    assert values(rejected_df, "file_name", "reason") == [
        (name, "unfinished") for name in names
    ]


def test_compressed_file_is_never_split(spark, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b'header\n"a\nb",b,c,d,e,f,g,h\n')
    )
    assert values(
        read_records(spark, str(tmp_path), AB_TEST, large_file_bytes=1), "user_id"
    ) == ["a\nb"]


def test_missing_landing_directory_raises_instead_of_truncating_staging(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        stage_csv_files(spark, tmp_path / "nowhere", tmp_path / "staging")
