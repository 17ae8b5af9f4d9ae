"""Transform job: build the three daily reports from the staged feeds and lookups."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import partial, reduce
from operator import call, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareflow.jobs.runs import Metrics, create_demo_run
from fareflow.operators.combine import union_all
from fareflow.plans.lookups import (
    get_dated_assignments,
    find_invalid_assignments,
    uses_assignments,
)
from fareflow.plans.quality import (
    first_spellings,
    pre_aggregate_with_profile,
    get_vehicle_spellings,
)
from fareflow.plans.reports import build_reports, union_reports
from fareflow.plans.taps import is_feed, union_by_feed
from fareflow.schemas import ASSIGNMENTS, BUS, FEEDS, REPORTS, ROUTES, Feed, Report
from fareflow.scratch import Scratch
from fareflow.session import run_concurrently
from fareflow.sources.quarantine import set_aside
from fareflow.sources.tables import TableFolder, TableStore

VEHICLES = "vehicles"


def transform(
    staging: TableStore,
    lookups: TableStore,
    results: TableStore,
    quarantine_dir: str | None = None,
) -> Metrics:
    """Run ``transform_feeds`` on the two tap tables in ``staging``."""
    staged = {feed: staging.read(feed.table) for feed in FEEDS}
    return transform_feeds(staged, lookups, results, quarantine_dir)


def transform_feeds(
    staged: Mapping[Feed, DataFrame],
    lookups: TableStore,
    results: TableStore,
    quarantine_dir: str | None = None,
) -> Metrics:
    """Overwrite the three reports in ``results`` and return the run's data quality metrics.

    Taps are read, deduplicated and pre-aggregated once, then reused for all reports and metrics.
    Without a quarantine, an invalid assignment date fails the job before the taps are processed.
    """
    assignments_df = lookups.read(ASSIGNMENTS)
    routes_df = lookups.read(ROUTES)
    invalid_df = find_invalid_assignments(assignments_df)
    rejected_count = set_aside(
        invalid_df, ASSIGNMENTS, quarantine_dir, shown=assignments_df.columns
    )
    spark = routes_df.sparkSession

    with Scratch(spark) as scratch:
        profiled = scratch.materialize(pre_aggregate_with_profile(staged))
        dated_assignments_df = get_dated_assignments(assignments_df, strict=False)
        report_dfs = build_reports(
            profiled.filter("successful"), dated_assignments_df, routes_df
        )

        def write_report(report: Report) -> Metrics:
            results.replace(report.name, report_dfs[report])
            return {report.name: {"report": results.read(report.name).count()}}

        tasks = [partial(write_report, report) for report in REPORTS]
        tasks += [
            partial(_collect_feed_metrics, staged, profiled),
            partial(_collect_spelling_metrics, profiled),
        ]
        task_metrics = run_concurrently(spark, call, tasks).values()
    return reduce(or_, task_metrics, {ASSIGNMENTS: {"set_aside": rejected_count}})


def _collect_feed_metrics(
    staged: Mapping[Feed, DataFrame], profiled: DataFrame
) -> Metrics:
    """Collect row and null counts from totals grouped by feed, success flag and null pattern."""
    inputs_df = union_by_feed(staged).select("feed", lit(1).alias("taps"))
    totals_df = (
        union_all([inputs_df, profiled])
        .groupBy("feed", "successful", "missing")
        .sum("taps")
    )
    row_counts = defaultdict(Counter)
    null_counts = defaultdict(Counter)
    for feed_name, successful, null_columns, tap_count in totals_df.collect():
        row_counts[feed_name][successful] += tap_count
        null_counts[feed_name].update(
            dict.fromkeys((null_columns or "").split(), tap_count)
        )

    def build_metrics(feed_name: str) -> dict:
        input_count, success_count, failure_count = (
            row_counts[feed_name][flag] for flag in (None, True, False)
        )
        return {
            "input": input_count,
            "duplicates": input_count - success_count - failure_count,
            "deduplicated": success_count + failure_count,
            "successful": success_count,
            "nulls": dict(null_counts[feed_name]),
        }

    return {feed.table: build_metrics(feed.name) for feed in FEEDS}


def _collect_spelling_metrics(profiled: DataFrame) -> Metrics:
    spellings_df = first_spellings(get_vehicle_spellings(profiled.filter(is_feed(BUS))))
    return {
        VEHICLES: {"first_spellings": [row.asDict() for row in spellings_df.collect()]}
    }


@uses_assignments
def job_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job once and return the union of the three daily reports."""
    run = create_demo_run(spark)
    tables = TableFolder(spark, data_dir)
    results = TableFolder(spark, f"{run.folder}/reports")
    stage = partial(transform, tables, tables, results, f"{run.folder}/quarantine")
    run.execute({"transform": stage})
    return union_reports({report: results.read(report.name) for report in REPORTS})
