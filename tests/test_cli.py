"""End-to-end CLI tests, from CSV ingestion to reports."""

import json

import pytest

from tests import builders as make
from tests.comparison import values
from tillhouse import TableStore
from tillhouse.catalog import JOBS
from tillhouse.cli import main
from tillhouse.feeds import AB_TEST, CHURN, SALES
from tillhouse.plans import end_to_end


def run_cli(tmp_path, *args):
    output_dir = tmp_path / f"output{len(list(tmp_path.iterdir()))}"
    main([*map(str, args), "--output", str(output_dir), "--format", "json"])
    return [
        json.loads(line)
        for file in sorted(output_dir.glob("*.json"))
        for line in file.read_text().splitlines()
    ]


@pytest.fixture
def landing(tmp_path):
    rows_by_feed = {
        SALES: [
            make.staged_sale(),
            make.staged_sale(customer_id="C2", channel="store"),
            make.staged_sale(quantity="0"),
        ],
        CHURN: [
            make.staged_profile(churn_flag="1"),
            make.staged_profile(customer_id="C2", churn_date="2025-01-01"),
        ],
        AB_TEST: [make.staged_exposure(converted="1", revenue="2.50")],
    }
    for feed, rows in rows_by_feed.items():
        lines = [
            feed.columns,
            *([row[column] for column in feed.columns] for row in rows),
        ]
        (tmp_path / "landing" / feed.name).mkdir(parents=True)
        (tmp_path / "landing" / feed.name / "day1.csv").write_text(
            "\n".join(map(",".join, lines))
        )
    return tmp_path / "landing"


def test_failed_step_aborts_pipeline(spark, landing, tmp_path, monkeypatch):
    def raise_disk_full(*args):
        raise OSError("disk full")

    monkeypatch.setattr(end_to_end, "rebuild_warehouse", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        run_cli(tmp_path, "all", landing, tmp_path / "out")
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["staging"]


def test_stream_processes_input_files_and_output_table_can_be_compacted(
    spark, tmp_path, capsys
):
    make.write_table(
        tmp_path / "inbox/sales/1.parquet", SALES.table, [make.staged_sale()] * 2
    )
    main(["stream", "order_dedup", str(tmp_path / "inbox"), str(tmp_path / "out")])
    main(["store", str(tmp_path / "out"), "--compact", "distinct_sales"])
    summary = json.loads(capsys.readouterr().out)
    assert (summary["release"], list(summary["tables"]), len(summary["unused"])) == (
        2,
        ["distinct_sales"],
        1,
    )
    assert values(
        TableStore(spark, tmp_path / "out").read("distinct_sales"), "order_id"
    ) == ["O1"]


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        ("sales_files", "ingested_sales", 2),
        ("daily_revenue", "daily_channel_revenue", 1),
        ("churn_upsert", "churn_state", 1),
        ("scoreboard", "experiment_scoreboard", 1),
        ("conversion_match", "conversion_matches", 1),
        ("quality_monitor", "feed_quality", 3),
    ],
)
def test_streaming_job_writes_expected_row_count(
    spark, awkward, landing, tmp_path, job, table, rows
):
    conversion = make.staged_exposure(converted="1", conversion_date="2025-01-09")
    for feed, row in [
        (SALES, make.staged_sale()),
        (CHURN, make.staged_profile()),
        (AB_TEST, conversion),
    ]:
        make.write_table(
            tmp_path / "inbox" / feed.name / "1.parquet", feed.table, [row]
        )
    input_dir = landing if job == "sales_files" else tmp_path / "inbox"
    main(
        ["stream", job, str(input_dir), str(tmp_path / "out"), "--source", str(awkward)]
    )
    assert TableStore(spark, tmp_path / "out").read(table).count() == rows


def test_list_command_prints_all_jobs(capsys):
    main(["list"])
    assert set(capsys.readouterr().out.split()) >= JOBS.keys()


@pytest.mark.parametrize(
    ("mistake", "advice"),
    [(["--set", "size=3"], "it has: count"), (["--target", "x"], "use --output")],
)
def test_invalid_arguments_fail_fast_with_usage_hint(capsys, mistake, advice):
    with pytest.raises(SystemExit):
        main(["run", "top_products", "--source", "anywhere", *mistake])
    assert advice in capsys.readouterr().err
