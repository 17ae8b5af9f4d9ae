"""Incremental loading: merge each delivery into the tap store and rebuild only affected dates."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when

from fareflow.functions.clock import service_date
from fareflow.jobs.archive import Archive
from fareflow.jobs.runs import Metrics
from fareflow.operators.dedup import keep_first, filter_new_rows
from fareflow.plans.deliveries import Delivery, read_deliveries, quarantine_invalid_rows
from fareflow.plans.lookups import read_assignments, uses_assignments
from fareflow.plans.reports import build_reports, union_reports, pre_aggregate_taps
from fareflow.plans.taps import (
    TIME_COLUMN,
    with_derived_columns,
    is_successful,
    union_by_feed,
)
from fareflow.schemas import (
    DATE,
    FEEDS,
    REPORTS,
    ROUTES,
    Feed,
    Report,
    concat_schemas,
    layout,
)
from fareflow.scratch import Scratch
from fareflow.session import run_concurrently
from fareflow.sources import files
from fareflow.sources.batches import AppendTable
from fareflow.sources.dated import collect_distinct_dates
from fareflow.sources.tables import read_table

LINES_PER_BATCH = 2**43


@dataclass(frozen=True)
class TapStore:
    """Append-only store of the first occurrence of each tap id, per feed.

    Failed taps are retained so that later duplicates are still dropped. Rows are immutable. Each
    file is sorted by date, which needs no shuffle and enables Parquet data skipping by date.
    """

    spark: SparkSession
    root: str

    def table(self, feed: Feed) -> AppendTable:
        """Return a feed's tap table. Each merge that finds new ids appends one batch."""
        schema = concat_schemas(feed.table_schema, layout(tanggal=DATE))
        return AppendTable(self.spark, f"{self.root}/{feed.table}", schema)

    def read(self) -> DataFrame:
        """Return the union of the stored taps from both feeds."""
        return union_by_feed({feed: self.table(feed).read() for feed in FEEDS})

    def taps(self) -> DataFrame:
        """Return successful taps with derived columns, ready for downstream plans.

        The store is already deduplicated, so no shuffle is needed. Line numbers restart with each
        delivery, so the batch id is packed into the upper bits of ``line_no``. This orders a feed's
        taps as if all deliveries were one file.
        """
        line_no = col("line_no")
        global_line_no = when(
            line_no.between(0, LINES_PER_BATCH - 1),
            col("batch") * LINES_PER_BATCH + line_no,
        )
        global_line_no = global_line_no.otherwise(
            raise_error(lit("A stored line_no is out of range"))
        )
        return with_derived_columns(self.read().filter(is_successful())).withColumn(
            "line_no", global_line_no
        )

    def merge(self, feed: Feed, parsed_df: DataFrame) -> int:
        """Insert the first row for each id not yet in the store, and return the inserted count."""
        table = self.table(feed)
        batch_id = table.next_batch()
        dated_df = parsed_df.withColumn("tanggal", service_date(col(TIME_COLUMN)))
        new_df = keep_first(dated_df, ["uuid"], "line_no")
        with Scratch(self.spark) as scratch:
            if batch_id > 0:
                new_df = filter_new_rows(
                    scratch.materialize(new_df), table.read(), ["uuid"], scratch
                )
                if new_df.isEmpty():
                    return 0
            table.append(new_df.sortWithinPartitions("tanggal"), batch_id)
        return table.read([batch_id]).count()


def merge_deliveries(
    store: TapStore,
    deliveries: Mapping[Feed, Delivery],
    quarantine_dir: str | None = None,
) -> Metrics:
    """Merge each feed's valid rows into the store.

    Without ``quarantine_dir``, a malformed row fails the job before any feed is merged.
    """
    rejected_counts = quarantine_invalid_rows(deliveries, quarantine_dir)

    def merge_feed(feed: Feed) -> dict[str, int]:
        inserted_count = store.merge(feed, deliveries[feed].readable)
        return {"inserted": inserted_count, "set_aside": rejected_counts[feed]}

    metrics_by_feed = run_concurrently(store.spark, merge_feed, deliveries)
    return {feed.table: metrics for feed, metrics in metrics_by_feed.items()}


def refresh_reports(
    store: TapStore, assignments: DataFrame, routes: DataFrame, archive: Archive
) -> set[date]:
    """Rebuild the archived reports for the dates of newly merged taps, and return those dates.

    A marker file records each processed batch. Markers are written last, so an interrupted refresh
    is completed by the next one. A late-arriving tap triggers a rebuild of its entire date
    partition, so ``assignments`` must cover the full tap history.
    """
    spark = store.spark

    def get_marker_path(feed: Feed, batch_id: int) -> str:
        return f"{archive.root}/_reflected/{feed.name}-{batch_id}.json"

    pending_batches = {
        feed: [
            n
            for n in store.table(feed).batches()
            if not files.exists(spark, get_marker_path(feed, n))
        ]
        for feed in FEEDS
    }
    pending_df = union_by_feed(
        {feed: store.table(feed).read(pending_batches[feed]) for feed in FEEDS}
    )
    affected_dates = collect_distinct_dates(pending_df.filter(is_successful()))
    if affected_dates:
        taps_df = store.taps().filter(col("tanggal").isin(list(affected_dates)))
        with Scratch(spark) as scratch:
            report_dfs = build_reports(
                scratch.materialize(pre_aggregate_taps(taps_df)), assignments, routes
            )

            def overwrite_partitions(report: Report) -> None:
                archive.report(report).replace_dates(report_dfs[report], affected_dates)

            run_concurrently(spark, overwrite_partitions, REPORTS)
    for feed, batch_ids in pending_batches.items():
        for batch_id in batch_ids:
            files.write_note(
                spark,
                get_marker_path(feed, batch_id),
                {"dates": sorted(map(str, affected_dates))},
            )
    return affected_dates


def _create_demo_store(spark: SparkSession, data_dir: str) -> TapStore:
    store = TapStore(spark, Scratch(spark).path("taps"))
    run_concurrently(
        spark,
        lambda feed: store.merge(feed, read_table(spark, data_dir, feed.table)),
        FEEDS,
    )
    return store


def _merge_demo_delivery(store: TapStore, data_dir: str, times: int = 1) -> None:
    with Scratch(store.spark) as scratch:
        deliveries = read_deliveries(store.spark, data_dir, scratch)
        for _ in range(times):
            merge_deliveries(store, deliveries, f"{store.root}/quarantine")


def merge_tap_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a delivery into the staged taps twice to show idempotency, and return stored taps."""
    store = _create_demo_store(spark, data_dir)
    _merge_demo_delivery(store, data_dir, times=2)
    origin = when(col("batch") == 0, "staged").otherwise("delivery").alias("origin")
    return store.read().select(
        "feed", origin, "line_no", "uuid", TIME_COLUMN, "fare_int", "status_var"
    )


@uses_assignments
def refresh_changed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived reports after a delivery, flagging rows in rewritten date partitions."""
    store = _create_demo_store(spark, data_dir)
    archive = Archive(spark, Scratch(spark).path("archive"))
    lookups = read_assignments(spark, data_dir), read_table(spark, data_dir, ROUTES)
    refresh_reports(store, *lookups, archive)
    _merge_demo_delivery(store, data_dir)
    is_rewritten = col("tanggal").isin(list(refresh_reports(store, *lookups, archive)))
    reports_df = union_reports(
        {report: archive.report(report).read() for report in REPORTS}
    )
    return reports_df.withColumn("rewritten", is_rewritten)
