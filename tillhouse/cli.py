"""Command-line interface. Run ``python -m tillhouse --help`` for usage."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.adhoc import run_sql
from tillhouse.analytics.measures import MEASURES, Selection, apply_selection, summarize
from tillhouse.catalog import JOBS, JOBS_BY_CATEGORY
from tillhouse.feeds import AB_TEST, CHURN, FEEDS, SALES, Feed
from tillhouse.plans.database_import import import_database_tables
from tillhouse.plans.end_to_end import files_to_reports_run
from tillhouse.plans.refresh import scheduled_refresh_run
from tillhouse.plans.staging import stage_csv_files
from tillhouse.quality.checks import ConstraintViolation
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.store import ConcurrentPublish, TableStore
from tillhouse.sources.tables import MissingTable, open_tables
from tillhouse.streaming import churn, experiments, monitor, sales
from tillhouse.streaming.runner import small_state_session, stream_feed

_SETTING_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_STREAMS = (
    "sales_files",
    "order_dedup",
    "daily_revenue",
    "churn_upsert",
    "scoreboard",
    "conversion_match",
    "quality_monitor",
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    if options.command == "run":
        try:
            options.settings = _parse_job_settings(
                JOBS[options.job], options.set, options.target
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result = options.action(build_session(), options)
    except (MissingTable, ConstraintViolation, ConcurrentPublish) as error:
        sys.exit(f"tillhouse: {error}")
    if result is not None:
        _output_result(result, options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.options(**(_CSV_OPTIONS if options.format == "csv" else {})).save(
            options.output, options.format
        )
    else:
        result.show(options.show, truncate=False)
    if options.fail_if and not result.where(options.fail_if).isEmpty():
        sys.exit(f"tillhouse: the result has rows where {options.fail_if}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Load, check and analyse a retail warehouse."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and reports that 'run' accepts")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--output",
            help="write the whole result to this new folder instead of printing",
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        subparser.add_argument(
            "--fail-if",
            metavar="CONDITION",
            help="exit with status 1 if any result row meets it",
        )
        return subparser

    source_kwargs = {
        "action": "append",
        "metavar": "FOLDER",
        "help": "a folder of tables; repeat it to combine several",
    }

    run = add_command(
        "run",
        lambda spark, o: JOBS[o.job](spark, o.source, **o.settings),
        "run one job or report",
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--source", required=True, **source_kwargs)
    run.add_argument("--target", help="the store that the job publishes to")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as as_of=2025-06-01",
    )

    for name, job, help_text in [
        ("stage", stage_csv_files, "load landed CSV files into staging tables"),
        (
            "all",
            files_to_reports_run,
            "go from landed CSV files to a fresh, checked warehouse and its reports",
        ),
    ]:
        ingest = add_command(
            name, lambda spark, o: o.job(spark, o.landing, o.target), help_text
        )
        ingest.set_defaults(job=job)
        ingest.add_argument("landing", help="a folder with sales/, churn/ and ab_test/")
        ingest.add_argument("target")

    refresh = add_command(
        "refresh",
        _refresh,
        "stage new files, merge them, check the result and refresh the dashboard",
    )
    refresh.add_argument("landing", help="a folder with sales/, churn/ and ab_test/")
    refresh.add_argument("target")
    refresh.add_argument("--source", default=[], **source_kwargs)

    measure = add_command(
        "measure", _measure, "compute dashboard measures for any grouping and selection"
    )
    measure.add_argument(
        "measures",
        nargs="+",
        choices=[name for measures in MEASURES.values() for name in measures],
    )
    measure.add_argument("--source", required=True, **source_kwargs)
    measure.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    for slicer in fields(Selection):
        slicer_kwargs = (
            {"type": _SETTING_PARSERS[slicer.type]}
            if slicer.type in _SETTING_PARSERS
            else {"nargs": "+"}
        )
        measure.add_argument(f"--{slicer.name.replace('_', '-')}", **slicer_kwargs)

    sql = add_command(
        "sql",
        lambda spark, o: run_sql(spark, o.source, o.query),
        "run Spark SQL over any stored tables",
    )
    sql.add_argument("query")
    sql.add_argument("--source", required=True, **source_kwargs)

    import_db = add_command(
        "import-database",
        _import_database,
        "copy the warehouse out of a relational database",
    )
    import_db.add_argument("url", help="a JDBC URL")
    import_db.add_argument("target")
    import_db.add_argument("--schema")
    import_db.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    )

    stream = commands.add_parser(
        "stream", help="keep a table current as deliveries arrive"
    )
    stream.set_defaults(action=_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "inbox",
        help="a folder with sales/, churn/ and ab_test/: CSV for sales_files, else Parquet",
    )
    stream.add_argument("target")
    stream.add_argument("--source", default=[], **source_kwargs)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    store = commands.add_parser(
        "store",
        help="show where a store's tables are and which folders it no longer uses",
    )
    store.set_defaults(action=_describe_store)
    store.add_argument("store")
    store.add_argument(
        "--compact",
        nargs="+",
        default=[],
        metavar="TABLE",
        help="first rewrite these in large files",
    )
    return parser


def _list_jobs() -> None:
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(category)
        for job in jobs:
            print(
                f"  {job.__name__:32} {job.__doc__.splitlines()[0].replace('``', '')}"
            )


def _parse_job_settings(
    job: Callable, assignments: Sequence[str], target: str | None
) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    type_hints = {name: parameter.annotation for name, parameter in parameters.items()}
    parsers = {
        name: _SETTING_PARSERS[hint]
        for name, hint in type_hints.items()
        if hint in _SETTING_PARSERS
    }
    if target and "target" not in parameters:
        raise ValueError(
            f"{job.__name__} publishes nothing; use --output to save its result"
        )
    settings = {"target": target} if target else {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in parsers:
            raise ValueError(
                f"{job.__name__} has no setting {name}; it has: {', '.join(parsers) or 'none'}"
            )
        settings[name] = parsers[name](value)
    return settings


def _measure(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    selection = Selection(
        **{slicer.name: getattr(options, slicer.name) for slicer in fields(Selection)}
    )
    return summarize(
        spark,
        apply_selection(spark, options.source, selection),
        options.measures,
        options.by,
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return scheduled_refresh_run(spark, options.landing, options.target, options.source)


def _import_database(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return import_database_tables(
        spark, Database(options.url, options.schema, properties), options.target
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.job in ("daily_revenue", "quality_monitor"):
        spark = small_state_session(spark)

    def read_stream(feed: Feed) -> DataFrame:
        return stream_feed(spark, f"{options.inbox}/{feed.name}", feed)

    match options.job:
        case "sales_files":
            start_query = partial(
                sales.start_sales_ingestion, spark, f"{options.inbox}/{SALES.name}"
            )
        case "order_dedup":
            start_query = partial(sales.start_sales_deduplication, read_stream(SALES))
        case "daily_revenue":
            start_query = partial(sales.start_daily_channel_revenue, read_stream(SALES))
        case "churn_upsert":
            start_query = partial(churn.start_churn_upsert, read_stream(CHURN))
        case "scoreboard":
            customers = open_tables(spark, options.source)["dim_customer"]
            start_query = partial(
                experiments.start_experiment_scoreboard, read_stream(AB_TEST), customers
            )
        case "conversion_match":
            start_query = partial(
                experiments.start_conversion_matching,
                read_stream(AB_TEST),
                read_stream(SALES),
            )
        case "quality_monitor":
            start_query = partial(
                monitor.start_quality_monitor,
                {feed: read_stream(feed) for feed in FEEDS},
            )
    start_query(options.target, options.every).awaitTermination()


def _describe_store(spark: SparkSession, options: argparse.Namespace) -> None:
    store = TableStore(spark, options.store)
    for name in options.compact:
        store.compact(name)
    if options.compact:
        store.publish()
    tables = {name: store.folders(name) for name in store.table_names}
    print(
        json.dumps(
            {
                "release": store.release,
                "tables": tables,
                "unused": store.unused_folders(),
            },
            indent=2,
        )
    )
