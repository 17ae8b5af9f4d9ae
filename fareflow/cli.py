"""Clean fare-card taps, publish daily reports and analyse travel."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fareflow.catalog import get_all_queries
from fareflow.jobs.adoption import ExternalTable, adopt_staging
from fareflow.jobs.archive import Archive
from fareflow.jobs.daily import run_daily_refresh
from fareflow.jobs.incremental import TapStore, merge_deliveries, refresh_reports
from fareflow.jobs.ingest import InputFiles, ingest
from fareflow.jobs.maintenance import (
    backfill,
    open_route_archive_table,
    open_route_upsert_table,
    upsert_report,
)
from fareflow.jobs.publish import publish
from fareflow.jobs.record import RunRecord
from fareflow.jobs.repair import recover_bus_file
from fareflow.jobs.runs import JobRun
from fareflow.jobs.settlement import settle_operators, open_statement_table
from fareflow.jobs.star_schema import Warehouse, load_delivery
from fareflow.jobs.transform import transform
from fareflow.jobs.vetting import DRIFT_THRESHOLD, validate_delivery
from fareflow.plans.lookups import get_dated_assignments, find_invalid_assignments
from fareflow.plans.reports import summarize_routes, with_measures
from fareflow.plans.taps import read_taps
from fareflow.schemas import ASSIGNMENTS, BUS, FEEDS, HALTE, ROUTES
from fareflow.scratch import Scratch
from fareflow.session import tune_shuffle_partitions, get_spark_session
from fareflow.sources.csv import write_csv
from fareflow.sources.files import get_total_bytes
from fareflow.sources.jdbc import Database
from fareflow.sources.published import ReportFolder, format_run_label
from fareflow.sources.quarantine import set_aside
from fareflow.sources.spelling import ParseOptions
from fareflow.sources.tables import TableFolder
from fareflow.streaming.ingest import IngestStream
from fareflow.streaming.taps import CleanTaps
from fareflow.streaming.totals import (
    CardAndFareReports,
    CardBalances,
    RouteReport,
    ShelterCrowding,
)
from fareflow.streaming.trips import ShelterTrips

log = logging.getLogger(__name__)

STREAMS = {
    "clean_taps": CleanTaps,
    "card_and_fare_reports": CardAndFareReports,
    "route_report": RouteReport,
    "shelter_crowding": ShelterCrowding,
    "card_balances": CardBalances,
    "pair_trips": ShelterTrips,
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


OPTIONS = {
    "input": dict(required=True, help="folder with the five CSV inputs"),
    "prefix": dict(default="", help="what the input files' names start with"),
    "null-token": dict(
        action="append", default=[], help="a further spelling of a missing value"
    ),
    "false-word": dict(
        action="append", default=[], help="a further spelling of false, such as F"
    ),
    "time-format": dict(
        help="Spark pattern of tap times that are not yyyy-MM-dd HH:mm:ss"
    ),
    "date-format": dict(help="Spark pattern of assignment dates that are not M/d/yyyy"),
    "staging": dict(required=True, help="folder or JDBC URL of the staging tables"),
    "lookups": dict(
        help="folder or JDBC URL of the lookup tables, if not with the taps"
    ),
    "bus-table": dict(
        required=True, help="name of the other system's table of bus taps"
    ),
    "bus-order": dict(
        required=True, nargs="+", help="its columns that say which copy is first"
    ),
    "shelter-table": dict(
        required=True, help="name of the other system's table of shelter taps"
    ),
    "shelter-order": dict(required=True, nargs="+", help="likewise for that table"),
    "limit": dict(
        type=float,
        default=DRIFT_THRESHOLD,
        help="the largest distance that is no drift",
    ),
    "reports": dict(required=True, help="folder of the computed reports"),
    "csv": dict(required=True, help="folder of the published CSV outputs"),
    "tables": dict(
        required=True, help="folder or JDBC URL of the published report tables"
    ),
    "replace": dict(
        action="store_true", help="keep only this run in the report tables"
    ),
    "quarantine": dict(help="folder for rejected rows; without it, they stop the job"),
    "jdbc-options": dict(
        type=Path, help="JSON file of JDBC options, such as user and password"
    ),
    "run-log": dict(
        required=True, help="folder in which runs record their finished stages"
    ),
    "run-time": dict(
        type=datetime.fromisoformat, help="names the run; repeat it to resume"
    ),
    "retries": dict(
        type=int, default=JobRun.retries, help="further attempts at a failed stage"
    ),
    "retry-delay": dict(
        type=_parse_seconds, default=JobRun.retry_delay, help="seconds between attempts"
    ),
    "stop-after": dict(help="the last stage to run"),
    "data": dict(
        required=True, help="folder of Parquet tables, such as the staging folder"
    ),
    "store": dict(required=True, help="folder of the stored first copies of all taps"),
    "archive": dict(required=True, help="folder of the tables that are stored by date"),
    "target": dict(required=True, help="folder of the stored result"),
    "first": dict(
        required=True, type=date.fromisoformat, help="first date of the range"
    ),
    "last": dict(required=True, type=date.fromisoformat, help="last date of the range"),
    "file": dict(required=True, help="a damaged bus tap file, or a folder of them"),
    "landing": dict(required=True, help="folder in which new files appear"),
    "every": dict(
        type=_parse_seconds,
        help="seconds between batches; without it, catch up and stop",
    ),
    "batch-files": dict(type=int, help="the most tap files per feed in one batch"),
    "state-partitions": dict(
        type=int, help="tasks that share the known ids; fixed at first start"
    ),
    "output": dict(help="where to write the result; without it, show the first rows"),
}
_CSV_FORMAT_OPTIONS = ("null-token", "false-word", "time-format", "date-format")
_INPUT_OPTIONS = ("input", "prefix", *_CSV_FORMAT_OPTIONS)
_EXTERNAL_TABLE_OPTIONS = ("bus-table", "bus-order", "shelter-table", "shelter-order")
_PUBLISH_OPTIONS = ("csv", "tables", "replace")
_STREAM_OPTIONS = ("landing", "target", "every", "batch-files", "state-partitions")
_RUN_OPTIONS = (
    "run-log",
    "run-time",
    "retries",
    "retry-delay",
    "quarantine",
    "jdbc-options",
)


def _create_run(spark: SparkSession, args: Namespace) -> JobRun:
    return JobRun(
        spark,
        args.run_log,
        args.run_time or datetime.now(),
        args.retries,
        args.retry_delay,
    )


def _create_input_files(spark: SparkSession, args: Namespace) -> InputFiles:
    parse_options = ParseOptions(
        args.null_token, args.false_word, args.time_format, args.date_format
    )
    return InputFiles(spark, args.input, args.prefix, parse_options)


def _open_store(
    spark: SparkSession, args: Namespace, location: str, folder_type: type = TableFolder
):
    if not location.startswith("jdbc:"):
        return folder_type(spark, location)
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Database(spark, location, options)


def _output_result(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(truncate=False)
    elif output_path.endswith(".csv"):
        write_csv(df, output_path)
    else:
        df.write.parquet(output_path)


def _read_validated_assignments(
    read_table: Callable[[str], DataFrame], args: Namespace
) -> DataFrame:
    raw_df = read_table(ASSIGNMENTS)
    invalid_df = find_invalid_assignments(raw_df)
    if count := set_aside(
        invalid_df, ASSIGNMENTS, args.quarantine, shown=raw_df.columns
    ):
        log.warning(
            "%d assignments with an unreadable date are in %s", count, args.quarantine
        )
    return get_dated_assignments(raw_df, strict=False)


def _read_route_lookups(
    read_table: Callable[[str], DataFrame], args: Namespace
) -> list[DataFrame]:
    return [_read_validated_assignments(read_table, args), read_table(ROUTES)]


def _build_route_report(spark: SparkSession, args: Namespace) -> DataFrame:
    lookups = _read_route_lookups(TableFolder(spark, args.data).read, args)
    return summarize_routes(with_measures(read_taps(spark, args.data, BUS)), *lookups)


def run_daily(spark: SparkSession, args: Namespace) -> dict:
    """Ingest, transform and publish in a single resumable run."""
    return run_daily_refresh(
        _create_run(spark, args),
        _create_input_files(spark, args),
        staging=_open_store(spark, args, args.staging),
        csv_dir=args.csv,
        tables=_open_store(spark, args, args.tables, ReportFolder),
        quarantine_dir=args.quarantine,
        replace=args.replace,
        stop_after=args.stop_after,
    )


def run_ingest(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite the staging tables with the parsed CSV inputs."""
    staging = _open_store(spark, args, args.staging)
    stage = partial(ingest, _create_input_files(spark, args), staging, args.quarantine)
    return _create_run(spark, args).execute({"ingest": stage})


def run_transform(spark: SparkSession, args: Namespace) -> dict:
    """Build the three reports from the staging tables."""
    staging = _open_store(spark, args, args.staging)
    lookups = _open_store(spark, args, args.lookups or args.staging)
    stage = partial(
        transform, staging, lookups, TableFolder(spark, args.reports), args.quarantine
    )
    return _create_run(spark, args).execute({"transform": stage})


def run_adopt(spark: SparkSession, args: Namespace) -> dict:
    """Build the three reports from tap tables populated by an external system."""
    tables = {
        BUS: ExternalTable(args.bus_table, args.bus_order),
        HALTE: ExternalTable(args.shelter_table, args.shelter_order),
    }
    source = _open_store(spark, args, args.staging)
    results = TableFolder(spark, args.reports)
    lookups = _open_store(spark, args, args.lookups or args.staging)
    stage = partial(adopt_staging, source, tables, lookups, results, args.quarantine)
    return _create_run(spark, args).execute({"transform": stage})


def run_publish(spark: SparkSession, args: Namespace) -> dict:
    """Write computed reports to their CSV outputs and tables."""
    results = TableFolder(spark, args.reports)
    tables = _open_store(spark, args, args.tables, ReportFolder)
    return publish(
        _create_run(spark, args),
        results,
        args.csv,
        tables,
        args.quarantine,
        args.replace,
    )


def run_record(spark: SparkSession, args: Namespace) -> None:
    """Show the daily run history, most recent first."""
    history_df = RunRecord(spark, args.run_log).read()
    _output_result(
        history_df.orderBy(history_df.run_no.desc(), "position", "stage"), args.output
    )


def run_vet(spark: SparkSession, args: Namespace) -> dict:
    """Check a delivery for drift against the stored taps, and release or block each feed."""
    with Scratch(spark) as scratch:
        deliveries = _create_input_files(spark, args).deliveries(scratch)
        staging = _open_store(spark, args, args.staging)
        return validate_delivery(
            deliveries, staging, args.target, args.limit, args.quarantine
        )


def run_load(spark: SparkSession, args: Namespace) -> dict:
    """Load a delivery into the warehouse's tap fact and dimension tables."""
    with Scratch(spark) as scratch:
        deliveries = _create_input_files(spark, args).deliveries(scratch)
        return load_delivery(Warehouse(spark, args.target), deliveries, args.quarantine)


def run_settle(spark: SparkSession, args: Namespace) -> dict:
    """Allocate journey fares to operators and write daily settlement statements."""
    return settle_operators(
        read_taps(spark, args.data), open_statement_table(spark, args.target)
    )


def run_increment(spark: SparkSession, args: Namespace) -> dict:
    """Merge delivered taps into the store and rebuild the reports for the affected dates."""
    run = _create_run(spark, args)
    inputs = _create_input_files(spark, args)
    store = TapStore(spark, args.store)

    def merge() -> dict:
        with Scratch(spark) as scratch:
            run_quarantine_dir = (
                args.quarantine and f"{args.quarantine}/{format_run_label(run.time)}"
            )
            return merge_deliveries(
                store, inputs.deliveries(scratch), run_quarantine_dir
            )

    def refresh() -> dict:
        lookups = _read_route_lookups(inputs.text, args)
        dates = refresh_reports(store, *lookups, Archive(spark, args.archive))
        return {"reports": {"rewritten": sorted(map(str, dates))}}

    return run.execute({"merge": merge, "refresh": refresh})


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive clean taps and reports, partitioned by date."""
    tables = TableFolder(spark, args.data)
    Archive(spark, args.archive).rebuild(
        tables, *_read_route_lookups(tables.read, args)
    )


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range in a date-partitioned route report."""
    table = open_route_archive_table(spark, args.target)
    backfill(table, _build_route_report(spark, args), args.first, args.last)


def run_upsert(spark: SparkSession, args: Namespace) -> dict:
    """Recompute the route report and upsert it into a table with one row per key."""
    table = open_route_upsert_table(spark, args.target)
    report_df = _build_route_report(spark, args)
    with Scratch(spark) as scratch:
        return dict(
            upsert_report(table, report_df, scratch).groupBy("action").count().collect()
        )


def run_recover(spark: SparkSession, args: Namespace) -> dict:
    """Recover parseable taps from a corrupt bus file and quarantine its malformed lines."""
    recovered = TableFolder(spark, args.target)
    quarantine = TableFolder(spark, args.quarantine or f"{args.target}/quarantine")
    return recover_bus_file(spark, args.file, recovered, quarantine)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a stream."""
    if args.name == "ingest":
        streams = [IngestStream(spark, args.target, feed) for feed in FEEDS]
        active_queries = [stream.start(args.landing, args.every) for stream in streams]
    else:
        lookups = []
        if STREAMS[args.name] is RouteReport:
            lookups = _read_route_lookups(
                _open_store(spark, args, args.lookups or args.landing).read, args
            )
        stream = STREAMS[args.name](spark, args.target, *lookups)
        active_queries = [
            stream.start(
                args.landing, args.every, args.batch_files, args.state_partitions
            )
        ]
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query. Output is written as CSV if the path ends in .csv, otherwise as Parquet."""
    query = get_all_queries()[args.name]
    if getattr(query, "uses_assignments", False):
        _read_validated_assignments(TableFolder(spark, args.data).read, args)
    _output_result(query(spark, args.data), args.output)


COMMANDS = {
    "daily": (
        run_daily,
        *_INPUT_OPTIONS,
        "staging",
        *_PUBLISH_OPTIONS,
        *_RUN_OPTIONS,
        "stop-after",
    ),
    "ingest": (run_ingest, *_INPUT_OPTIONS, "staging", *_RUN_OPTIONS),
    "transform": (run_transform, "staging", "lookups", "reports", *_RUN_OPTIONS),
    "publish": (run_publish, "reports", *_PUBLISH_OPTIONS, *_RUN_OPTIONS),
    "adopt": (
        run_adopt,
        "staging",
        *_EXTERNAL_TABLE_OPTIONS,
        "lookups",
        "reports",
        *_RUN_OPTIONS,
    ),
    "record": (run_record, "run-log", "output"),
    "vet": (
        run_vet,
        *_INPUT_OPTIONS,
        "staging",
        "target",
        "limit",
        "quarantine",
        "jdbc-options",
    ),
    "load": (run_load, *_INPUT_OPTIONS, "target", "quarantine"),
    "settle": (run_settle, "data", "target"),
    "increment": (run_increment, *_INPUT_OPTIONS, "store", "archive", *_RUN_OPTIONS),
    "archive": (run_archive, "data", "archive", "quarantine"),
    "backfill": (run_backfill, "data", "target", "first", "last", "quarantine"),
    "upsert": (run_upsert, "data", "target", "quarantine"),
    "recover": (run_recover, "file", "target", "quarantine"),
    "stream": (run_stream, *_STREAM_OPTIONS, "lookups", "quarantine", "jdbc-options"),
    "query": (run_query, "data", "output", "quarantine"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(prog="fareflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for name, (action, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    subparsers.choices["stream"].add_argument("name", choices=["ingest", *STREAMS])
    subparsers.choices["query"].add_argument(
        "name", choices=get_all_queries(), metavar="NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its metrics as JSON."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_spark_session()
    source = next(
        (vars(args)[name] for name in ("input", "data", "staging") if name in args),
        None,
    )
    if source and not source.startswith("jdbc:"):
        tune_shuffle_partitions(spark, get_total_bytes(spark, source))
    metrics = args.action(spark, args)
    if metrics is not None:
        print(json.dumps(metrics, indent=2))
