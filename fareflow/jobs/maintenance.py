"""Maintenance jobs for the stored route report: compaction, upsert and backfill."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fareflow.operators.combine import join_null_safe
from fareflow.plans.lookups import uses_assignments
from fareflow.plans.report_log import get_latest_versions
from fareflow.plans.reports import report_by_route
from fareflow.schemas import (
    BY_ROUTE,
    LONG,
    REPORT_LOG,
    TIMESTAMP,
    concat_schemas,
    layout,
)
from fareflow.scratch import Scratch
from fareflow.sources.batches import UpsertTable
from fareflow.sources.dated import DatePartitionedTable
from fareflow.sources.tables import read_table

DEMO_BACKFILL_RANGE = (date(2026, 2, 25), date(2026, 3, 31))


def compact_log(log_df: DataFrame, path: str) -> DataFrame:
    """Write the latest version of each key to a new table at ``path`` and return that table."""
    latest_df = get_latest_versions(log_df)
    latest_df.write.parquet(path)
    return log_df.sparkSession.read.schema(latest_df.schema).parquet(path)


def compact_report_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the route report log, to which every run appends the full history."""
    return compact_log(
        read_table(spark, data_dir, REPORT_LOG), Scratch(spark).path("compacted")
    )


def open_route_upsert_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open a route report table with one row per business key."""
    return UpsertTable(spark, path, BY_ROUTE.schema, BY_ROUTE.keys)


def upsert_report(
    table: UpsertTable, updates_df: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Upsert a report and return all table rows, labeled "inserted", "updated" or "kept".

    Readers see the previous version of the table until the upsert completes.
    """
    updates_df = (scratch or Scratch(table.spark)).materialize(updates_df)
    batch_id = table.next_batch()
    table.upsert(updates_df, batch_id)
    merged_df = table.read(before=batch_id + 1)
    for flag, df in {
        "was_stored": table.read(before=batch_id),
        "is_fresh": updates_df,
    }.items():
        flagged_keys_df = df.select(*table.keys, lit(True).alias(flag))
        merged_df = join_null_safe(merged_df, flagged_keys_df, table.keys, "left")
    change_type = when(col("was_stored"), "updated").otherwise("inserted")
    action = when(col("is_fresh"), change_type).otherwise("kept")
    return merged_df.select(*table.schema.names, action.alias("action"))


@uses_assignments
def upsert_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new route report into the log's latest records by business key."""
    table = open_route_upsert_table(spark, Scratch(spark).path("routes"))
    table.upsert(
        get_latest_versions(read_table(spark, data_dir, REPORT_LOG)), table.next_batch()
    )
    return upsert_report(table, report_by_route(spark, data_dir))


def open_route_archive_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    """Open the route report archived under ``root``. Rows from the log keep their audit columns."""
    schema = concat_schemas(BY_ROUTE.schema, layout(id=LONG, created_at=TIMESTAMP))
    return DatePartitionedTable(spark, f"{root}/{BY_ROUTE.name}", schema)


def backfill(
    table: DatePartitionedTable, report_df: DataFrame, start: date, end: date
) -> None:
    """Overwrite the partitions from ``start`` to ``end``, inclusive, with ``report_df``.

    Rerun if interrupted. Build ``report_df`` from the full feed, because the first occurrence of
    a tap id may fall outside the range.
    """
    if start > end:
        raise ValueError(f"The range from {start} to {end} is empty")
    null_columns = {
        name: lit(None) for name in table.schema.names if name not in report_df.columns
    }
    dates = [start + timedelta(days) for days in range((end - start).days + 1)]
    table.replace_dates(report_df.withColumns(null_columns), dates)


@uses_assignments
def backfill_route_report(
    spark: SparkSession, data_dir: str, dates: tuple[date, date] = DEMO_BACKFILL_RANGE
) -> DataFrame:
    """Return the route report log with a date range backfilled. Other rows keep their ids."""
    table = open_route_archive_table(spark, Scratch(spark).path("routes"))
    table.replace(read_table(spark, data_dir, REPORT_LOG))
    backfill(table, report_by_route(spark, data_dir), *dates)
    return table.read().select(col("id").alias("old_id"), *BY_ROUTE.schema.names)
