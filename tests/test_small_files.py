"""Tests that scheduled runs avoid unnecessary per-file and per-row overhead. All data is synthetic."""

from tests.comparison import assert_same_rows, values
from tillhouse.analytics.measures import summarize
from tillhouse.feeds import AB_TEST
from tillhouse.operators import joins
from tillhouse.sources.csv_files import list_file_paths, read_records
from tillhouse.sources.small_files import scan_small_files


def deliver(folder, names):
    for name in names:
        (folder / name).write_text("header\na,b,c,d,e,f,g,h")


def test_selected_files_share_partitions_without_embedding_paths_in_plan(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    names = [f"{index:05d}.csv" for index in range(100 * cores)]
    deliver(tmp_path, names)
    selected_paths = values(list_file_paths(spark, str(tmp_path)), "file_path")[1:]
    records = read_records(spark, str(tmp_path), AB_TEST, only=selected_paths)
    assert records._jdf.queryExecution().optimizedPlan().toString().count(".csv") == 0
    assert records.rdd.getNumPartitions() <= cores + 1
    assert values(records, "file_name") == names[1:]


def test_selected_paths_are_not_treated_as_glob_patterns(spark, tmp_path):
    folder, names = tmp_path / "drop é +%41", [
        "*.csv",
        "?.csv",
        "[a].csv",
        "{a,b}.csv",
        "\\a.csv",
        "%61 +#é.csv",
    ]
    folder.mkdir()
    deliver(folder, names)
    selected_paths = values(list_file_paths(spark, str(folder)), "file_path")
    deliver(folder, ["a.csv"])
    for threshold in (10**9, 1):
        records = read_records(
            spark, str(folder), AB_TEST, large_file_bytes=threshold, only=selected_paths
        )
        assert values(records, "file_name") == sorted(names)


def test_scan_inherits_session_config_without_modifying_it(spark):
    session = spark.newSession()
    open_cost_key = "spark.sql.files.openCostInBytes"
    session.conf.set(open_cost_key, "7")
    original_conf = session.conf.getAll
    df = scan_small_files(
        session,
        lambda scan_session: scan_session.range(
            int(scan_session.conf.get(open_cost_key))
        ),
    )
    assert df.sparkSession is session and session.conf.getAll == original_conf
    assert values(df, *df.columns) == list(range(7))


def test_exposures_are_aggregated_before_customer_join(
    spark, no_broadcasts, monkeypatch, awkward
):
    measures = ["exposures", "conversions"]
    group_by = ["membership_status", "group_name"]
    expected = (
        summarize(spark, awkward, [*measures, "test_users"], group_by)
        .drop("test_users")
        .collect()
    )
    monkeypatch.delattr(joins, "salted_join")
    assert expected
    assert_same_rows(summarize(spark, awkward, measures, group_by).collect(), expected)
