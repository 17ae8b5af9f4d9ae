"""Publish job: write each report to CSV and to a table with audit columns."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from fareflow.functions.limits import satisfies_limits
from fareflow.jobs.runs import Metrics, JobRun, Stage, create_demo_run
from fareflow.operators.combine import count_rows_by_label
from fareflow.plans.lookups import read_assignments, uses_assignments
from fareflow.plans.reports import (
    build_reports,
    report_by_card_type,
    report_by_fare,
    report_by_route,
    union_reports,
    pre_aggregate_taps,
)
from fareflow.plans.taps import read_taps
from fareflow.schemas import BY_CARD_TYPE, BY_FARE, BY_ROUTE, REPORTS, ROUTES, Report
from fareflow.scratch import Scratch, materialize
from fareflow.session import run_concurrently
from fareflow.sources.csv import read_report_csv, write_report_csv
from fareflow.sources.published import ReportFolder, ReportStore, with_audit_columns
from fareflow.sources.quarantine import quarantine_rows
from fareflow.sources.tables import TableFolder, TableStore, conform_to_schema

# Demo runs use two fixed timestamps so that their results are comparable.
DEMO_RUN_TIMES = (datetime(2026, 4, 6, 7), datetime(2026, 4, 7, 7))


def split_by_limits(report: Report, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those within the table's column limits and those that violate them.

    Valid rows are cast to the table's schema. Values are never truncated.
    """
    is_valid = satisfies_limits(report.schema.names)
    return conform_to_schema(df.filter(is_valid), report.narrow_schema), df.filter(
        ~is_valid
    )


def export_reports(
    spark: SparkSession, read: Callable[[str], DataFrame], csv_dir: str
) -> None:
    """Overwrite each report's CSV output. CSV has no column limits, so all rows are exported."""
    run_concurrently(
        spark,
        lambda report: write_report_csv(report, read(report.name), csv_dir),
        REPORTS,
    )


def build_publish_stages(
    run: JobRun,
    results: TableStore,
    csv_dir: str,
    tables: ReportStore,
    quarantine_dir: str | None = None,
    overwrite: bool = False,
) -> dict[str, Stage]:
    """Build the ``publish`` stages. Tables cannot commit together, so each gets its own stage."""
    read_result = cache(results.read)

    @cache
    def split_report(report: Report) -> dict[str, DataFrame]:
        return dict(
            zip(
                ("stored", "set_aside"),
                split_by_limits(report, read_result(report.name)),
            )
        )

    @cache
    def count_rows() -> dict[tuple[Report, str], int]:
        return count_rows_by_label(
            {(r, label): df for r in REPORTS for label, df in split_report(r).items()}
        )

    def validate_report(report: Report) -> None:
        quarantine_rows(
            split_report(report)["set_aside"],
            report.table,
            quarantine_dir,
            shown=report.keys,
        )

    def check_limits() -> Metrics:
        run_concurrently(run.spark, validate_report, REPORTS)
        return {
            report.name: {"set_aside": count_rows()[report, "set_aside"]}
            for report in REPORTS
        }

    def export_csv() -> Metrics:
        export_reports(run.spark, read_result, csv_dir)
        row_counts = {
            r.name: count_rows()[r, "stored"] + count_rows()[r, "set_aside"]
            for r in REPORTS
        }
        return {name: {"exported": count} for name, count in row_counts.items()}

    def write_report(report: Report) -> Metrics:
        tables.add_report(report, split_report(report)["stored"], run.time, overwrite)
        return {report.name: {"stored": count_rows()[report, "stored"]}}

    return {
        "check_limits": check_limits,
        "export": export_csv,
        **{f"store_{report.name}": partial(write_report, report) for report in REPORTS},
    }


def publish(
    run: JobRun,
    results: TableStore,
    csv_dir: str,
    tables: ReportStore,
    quarantine_dir: str | None = None,
    overwrite: bool = False,
) -> dict[str, Metrics]:
    """Overwrite the CSV outputs and append the reports to their tables with the run timestamp.

    Without a quarantine, a row that violates its table's limits fails the job before any write.
    With ``overwrite``, the tables keep only this run instead of a copy of the history per run.
    """
    return run.execute(
        build_publish_stages(run, results, csv_dir, tables, quarantine_dir, overwrite)
    )


def read_published(tables: ReportStore) -> DataFrame:
    """Read and union the three published tables."""
    reports_df = union_reports(
        {report: tables.read_report(report) for report in REPORTS}
    )
    return reports_df.select("id", *reports_df.drop("id").columns)


def _build_demo_reports(spark: SparkSession, data_dir: str) -> TableStore:
    """Build the three reports from ``data_dir`` and write them to a scratch directory."""
    assignments_df = read_assignments(spark, data_dir)
    routes_df = TableFolder(spark, data_dir).read(ROUTES)
    results = TableFolder(spark, Scratch(spark).path("reports"))
    with Scratch(spark) as scratch:
        aggregated_df = scratch.materialize(
            pre_aggregate_taps(read_taps(spark, data_dir))
        )
        report_dfs = build_reports(aggregated_df, assignments_df, routes_df)
        run_concurrently(
            spark,
            lambda report: results.replace(report.name, report_dfs[report]),
            REPORTS,
        )
    return results


@uses_assignments
def job_publish(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = DEMO_RUN_TIMES
) -> DataFrame:
    """Publish the same reports at each of ``run_times`` and return the published rows."""
    results = _build_demo_reports(spark, data_dir)
    scratch = Scratch(spark)
    tables = ReportFolder(spark, scratch.path("tables"))
    for run in (create_demo_run(spark, run_time) for run_time in run_times):
        publish(run, results, scratch.path("csv"), tables, f"{run.folder}/quarantine")
    return read_published(tables)


@uses_assignments
def sink_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three reports to CSV and read them back with each row's position."""
    csv_dir = Scratch(spark).path("csv")
    export_reports(spark, _build_demo_reports(spark, data_dir).read, csv_dir)
    return union_reports(
        run_concurrently(
            spark, lambda report: read_report_csv(spark, report, csv_dir), REPORTS
        )
    )


def conform_report_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card-type report rows within the table's limits, cast to its schema."""
    return split_by_limits(BY_CARD_TYPE, report_by_card_type(spark, data_dir))[0]


@uses_assignments
def add_audit_columns(
    spark: SparkSession, data_dir: str, run_time: datetime = DEMO_RUN_TIMES[0]
) -> DataFrame:
    """Return the route report with the ``id`` and ``created_at`` that a first run would assign."""
    return with_audit_columns(BY_ROUTE, report_by_route(spark, data_dir), run_time)


def sink_table_append(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = DEMO_RUN_TIMES
) -> DataFrame:
    """Append the fare report at each of ``run_times`` and return the table without ids."""
    valid_df = materialize(split_by_limits(BY_FARE, report_by_fare(spark, data_dir))[0])
    tables = ReportFolder(spark, Scratch(spark).path("tables"))
    for run_time in run_times:
        tables.add_report(BY_FARE, valid_df, run_time)
    return tables.read_report(BY_FARE).drop("id")
