"""Small-file micro-batches have low overhead regardless of the input directory's file count. All files are synthetic."""

import gzip

from tests import builders as make
from tests.comparison import values
from tillhouse import TableStore
from tillhouse.feeds import SALES
from tillhouse.plans import staging
from tillhouse.sources import csv_files
from tillhouse.streaming.sales import ingested_sales, start_sales_ingestion

CSV_RECORD = (
    ",".join(
        make.staged_sale(product_name='"a\r\n\nb"')[column] for column in SALES.columns
    )
    + "\r\n"
)


def create_inbox(input_dir, num_files):
    input_dir.mkdir()
    for index in range(num_files):
        (input_dir / f"{index}.csv").write_bytes(
            f"\ufeff\nheader\n{CSV_RECORD}".encode()
        )
    return input_dir


def test_small_files_share_tasks_and_skip_large_file_parsing(
    spark, monkeypatch, tmp_path
):
    num_files = 40 + spark.sparkContext.defaultParallelism
    monkeypatch.delattr(csv_files, "record_texts")
    query = start_sales_ingestion(
        spark, create_inbox(tmp_path / "inbox", num_files), tmp_path / "live"
    )
    assert spark.streams.get(query.id) is not None
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(query.runId)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        < num_files
    )
    assert (
        values(ingested_sales(spark, tmp_path / "live"), "product_name")
        == ["a\r\n\nb"] * num_files
    )


def test_batch_can_mix_small_large_and_compressed_files(spark, tmp_path):
    input_dir = create_inbox(tmp_path / "inbox", 1)
    large_row_count = csv_files.SMALL_FILE_BYTES // len(CSV_RECORD) + 1
    (input_dir / "large.csv").write_bytes(
        f"header\n{CSV_RECORD * large_row_count}".encode()
    )
    (input_dir / "packed.csv.gz").write_bytes(
        gzip.compress(f"header\n{CSV_RECORD * 2}".encode())
    )
    start_sales_ingestion(spark, input_dir, tmp_path / "live").awaitTermination()
    counts_df = (
        ingested_sales(spark, tmp_path / "live")
        .groupBy("file_name", "product_name")
        .count()
    )
    expected_counts = {"0.csv": 1, "large.csv": large_row_count, "packed.csv.gz": 2}
    assert values(counts_df, *counts_df.columns) == [
        (name, "a\r\n\nb", count) for name, count in expected_counts.items()
    ]


def test_backlog_is_scanned_for_incomplete_uploads_once_per_stream_start(
    spark, monkeypatch, tmp_path
):
    input_dir = create_inbox(tmp_path / "inbox", 2)
    scanned_dirs = []

    def spy_skipped_files(session, folder):
        scanned_dirs.append(folder)
        return csv_files.skipped_files(session, folder)

    monkeypatch.setattr(staging, "skipped_files", spy_skipped_files)
    for run_number in (1, 2):
        for name in (f"_{run_number}.csv", f"more{run_number}.csv"):
            (input_dir / name).write_bytes(f"header\n{CSV_RECORD}".encode())
        start_sales_ingestion(
            spark, input_dir, tmp_path / "live", files_per_batch=2
        ).awaitTermination()
        assert len(scanned_dirs) == run_number
    rejected_df = TableStore(spark, tmp_path / "live").read(SALES.refusals)
    assert values(rejected_df, "file_name", "reason") == [
        ("_1.csv", "unfinished"),
        ("_2.csv", "unfinished"),
    ]
    assert ingested_sales(spark, tmp_path / "live").count() == 4
