"""Tests that loads parse each input once and batches scan only their own files. All rows are synthetic."""

import random
import re

from tests import builders as make
from tests.csv_model import csv_text
from tillhouse.feeds import SALES
from tillhouse.plans.backfill import backfill_sales
from tillhouse.plans.staging import stage_csv_files
from tillhouse.plans.warehouse_load import rebuild_warehouse


def extract_file_scans(writes, file_format):
    return [
        scan
        for write in writes
        for scan in re.findall(
            f"FileScan {file_format} .*", write.sparkPlan().toString()
        )
    ]


def test_landing_files_are_scanned_once(spark, writes, tmp_path):
    folder = tmp_path / "landing" / SALES.name
    folder.mkdir(parents=True)
    (folder / "only.csv").write_text(
        csv_text(SALES, [["x"] * len(SALES.fields)], random.Random(1))
    )
    stage_csv_files(spark, folder.parent, tmp_path / "staging")
    assert sum("(1 paths)" in scan for scan in extract_file_scans(writes, "text")) == 1


def test_rebuild_parses_sales_and_exposures_once(spark, writes, tmp_path):
    staged = {
        "stg_sales": [make.staged_sale()],
        "stg_ab_test": [make.staged_exposure()],
    }
    rebuild_warehouse(
        spark, make.write_tables(tmp_path / "source", **staged), tmp_path / "target"
    )
    plans = "".join(write.analyzed().toString() for write in writes)
    assert (
        plans.count("AS typed_order_date#")
        == plans.count("AS typed_conversion_date#")
        == 1
    )


def test_backfill_prunes_partitions_by_batch_month(spark, writes, tmp_path):
    staged = [make.staged_sale(), make.staged_sale(loaded_at=make.MARCH)]
    backfill_sales(
        spark,
        make.write_tables(tmp_path / "source", stg_sales=staged),
        tmp_path / "target",
    )
    scans = [
        scan for scan in extract_file_scans(writes, "parquet") if "batch_month" in scan
    ]
    assert scans and all(
        re.search(r"PartitionFilters: [^]]*batch_month#\d+ = 2025", scan)
        for scan in scans
    )
