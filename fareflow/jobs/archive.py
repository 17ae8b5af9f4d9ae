"""Archive clean taps and reports, partitioned by service date for efficient date range reads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from fareflow.operators.combine import union_with_label
from fareflow.plans.lookups import read_assignments, uses_assignments
from fareflow.plans.reports import build_reports, pre_aggregate_taps
from fareflow.plans.taps import clean_feed, with_derived_columns, union_by_feed
from fareflow.schemas import FEEDS, REPORTS, ROUTES, Feed, Report
from fareflow.scratch import Scratch
from fareflow.session import run_concurrently
from fareflow.sources.dated import DatePartitionedTable
from fareflow.sources.tables import TableFolder, TableStore


@dataclass(frozen=True)
class Archive:
    """A directory of five date-partitioned tables.

    Use ``archive.taps(BUS).fetch(first, last)`` to read a date range.
    """

    spark: SparkSession
    root: str

    def taps(self, feed: Feed) -> DatePartitionedTable:
        """Return the table of a feed's clean taps, including those with a null date."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/{feed.name}", feed.clean_schema
        )

    def report(self, report: Report) -> DatePartitionedTable:
        """Return the table for a daily report."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/{report.name}", report.schema
        )

    def rebuild(
        self, staging: TableStore, assignments: DataFrame, routes: DataFrame
    ) -> None:
        """Overwrite all five tables, building the reports from the archived clean taps."""

        def archive_taps(feed: Feed) -> DataFrame:
            self.taps(feed).replace(clean_feed(feed, staging.read(feed.table)))
            return self.taps(feed).read()

        taps_df = with_derived_columns(
            union_by_feed(run_concurrently(self.spark, archive_taps, FEEDS))
        )
        with Scratch(self.spark) as scratch:
            report_dfs = build_reports(
                scratch.materialize(pre_aggregate_taps(taps_df)), assignments, routes
            )
            run_concurrently(
                self.spark,
                lambda report: self.report(report).replace(report_dfs[report]),
                REPORTS,
            )

    def inventory(self) -> DataFrame:
        """Return the row count and total revenue per dataset and date."""
        datasets = {feed.name: self.taps(feed).read() for feed in FEEDS}
        datasets |= {report.name: self.report(report).read() for report in REPORTS}
        total_amount = F.sum(coalesce("fare_int", "total_amount")).alias("total_amount")
        grouped = union_with_label("dataset", datasets).groupBy("dataset", "tanggal")
        return grouped.agg(count("*").alias("row_count"), total_amount)


@uses_assignments
def sink_date_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive clean taps and reports, and return row counts and revenue per dataset and date."""
    archive = Archive(spark, Scratch(spark).path("archive"))
    tables = TableFolder(spark, data_dir)
    archive.rebuild(tables, read_assignments(spark, data_dir), tables.read(ROUTES))
    return archive.inventory()
