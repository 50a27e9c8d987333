import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import values
from tillhouse import TableStore, open_tables
from tillhouse.sources.scratch import materialize, get_scratch_root
from tillhouse.sources.store import ConcurrentPublish
from tillhouse.sources.tables import MissingTable


def numbers(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", "int(id DIV 10) AS decade"
    )


def test_changes_are_visible_only_after_publish_and_readers_keep_their_snapshot(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    store.replace("numbers", numbers(spark, 0, 2))
    assert "numbers" not in TableStore(spark, tmp_path)
    store.publish()
    reader = open_tables(spark, tmp_path)

    store.append("numbers", numbers(spark, 2, 3).selectExpr("*", "'new' AS note"))
    store.publish()
    assert values(reader["numbers"], "id") == [0, 1]
    assert values(open_tables(spark, tmp_path)["numbers"], "id", "note") == [
        (0, None),
        (1, None),
        (2, "new"),
    ]


def test_concurrent_publish_rejects_second_writer(spark, tmp_path):
    first = TableStore(spark, tmp_path)
    second = TableStore(spark, tmp_path)
    first.properties["writer"], second.properties["writer"] = "first", "second"
    first.publish()
    with pytest.raises(ConcurrentPublish):
        second.publish()
    assert TableStore(spark, tmp_path).properties == {"writer": "first"}


def test_store_opens_latest_release(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for release in range(10):
        assert TableStore(spark, tmp_path).release == release
        store.publish()


def test_replace_partitions_preserves_other_partitions_and_store_is_relocatable(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path / "a store")
    store.replace("numbers", numbers(spark, 8, 12), partition_by="decade")
    original_folders = store.folders("numbers")
    store.replace_partitions("numbers", numbers(spark, 19, 21), "decade", [1, 2])
    store.publish()
    assert set(original_folders) & set(store.folders("numbers")) == {
        original_folders[0]
    }

    copy = TableStore(spark, shutil.copytree(tmp_path / "a store", tmp_path / "copy"))
    assert all("/copy/" in folder for folder in copy.folders("numbers"))
    assert values(copy.read("numbers"), "id", "decade") == [
        (8, 0),
        (9, 0),
        (19, 1),
        (20, 2),
    ]


def test_compaction_materializes_shallow_copy_and_reports_unused_folders(
    spark, tmp_path
):
    numbers(spark, 0, 2).write.parquet(str(tmp_path / "elsewhere"))
    store = TableStore(spark, tmp_path / "store")
    store.link("numbers", [str(tmp_path / "elsewhere")], "id bigint, decade int")
    assert store.unused_folders() == []
    store.append("numbers", numbers(spark, 2, 3))
    _, appended_folder = store.folders("numbers")

    store.compact("numbers")
    (folder,) = store.folders("numbers")
    assert folder.startswith(store.root) and store.unused_folders() == [appended_folder]
    assert values(store.read("numbers"), "id") == [0, 1, 2]


def test_append_rejects_incompatible_schema(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.link("numbers", [], "id bigint, decade int")
    with pytest.raises(ValueError, match="don't fit"):
        store.append(
            "numbers", numbers(spark, 0, 1).selectExpr("string(id) AS id", "decade")
        )


def test_table_resolves_from_first_matching_source(spark, small):
    tables = open_tables(spark, [{"dim_channel": numbers(spark, 0, 1)}, small])
    assert tables["dim_channel"].columns == ["id", "decade"]
    assert tables["fact_sales"].columns[0] == "sale_id"
    with pytest.raises(MissingTable, match="no table fact_returns"):
        tables["fact_returns"]


def test_materialize_writes_under_scratch_root(spark):
    (file,) = materialize(numbers(spark, 0, 3)).inputFiles()
    assert get_scratch_root(spark).removeprefix("file:") in file


def test_local_mode_defaults_to_stable_local_scratch_root():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert Path(get_scratch_root(session)).is_dir() and get_scratch_root(
        session
    ) == get_scratch_root(session)


def test_cluster_scratch_root_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_scratch_root(session) == "hdfs:///shared"
