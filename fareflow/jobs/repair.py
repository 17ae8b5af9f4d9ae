"""Quarantine corrupt input for repair and recover the valid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareflow.operators.combine import union_with_label
from fareflow.plans.deliveries import (
    classify_lines,
    has_invalid_field,
    cast_lines,
    find_invalid_fields,
)
from fareflow.plans.taps import TIME_COLUMN
from fareflow.schemas import BUS, BUS_LINES, FEEDS, Feed
from fareflow.scratch import Scratch
from fareflow.session import run_concurrently
from fareflow.sources.lines import read_lines
from fareflow.sources.tables import TableFolder, TableStore, read_table


def quarantine_delivery(
    feed: Feed, delivery_df: DataFrame, quarantine: TableStore
) -> DataFrame:
    """Quarantine a delivery's invalid rows unchanged and return their invalid fields."""
    quarantine.replace(
        feed.delivery, delivery_df.filter(has_invalid_field(feed.fields))
    )
    return find_invalid_fields(quarantine.read(feed.delivery), feed.fields)


def quarantine_bad_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine both deliveries' invalid rows and return the fields that would fail ingestion."""
    quarantine = TableFolder(spark, Scratch(spark).path("quarantine"))

    def quarantine_feed(feed: Feed) -> DataFrame:
        return quarantine_delivery(
            feed, read_table(spark, data_dir, feed.delivery), quarantine
        )

    invalid_fields = run_concurrently(spark, quarantine_feed, FEEDS)
    return union_with_label(
        "feed", {feed.name: df for feed, df in invalid_fields.items()}
    )


def recover_bus_lines(
    lines_df: DataFrame,
    recovered: TableStore,
    quarantine: TableStore,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Store the valid taps from a corrupt bus file and quarantine its invalid lines.

    Returns every line with its parse status in ``verdict``.
    """
    scratch = scratch or Scratch(lines_df.sparkSession)
    classified_df = cast_lines(scratch.materialize(classify_lines(lines_df, BUS)), BUS)
    recovered.replace(BUS.table, classified_df.filter(col("verdict") == "ok"))
    is_invalid = col("verdict").isin("malformed", "unreadable")
    quarantine.replace(BUS_LINES, classified_df.filter(is_invalid))
    return classified_df


def recover_bus_file(
    spark: SparkSession, path: str, recovered: TableStore, quarantine: TableStore
) -> dict[str, int]:
    """Run ``recover_bus_lines`` on a file or directory and return line counts by parse status."""
    with Scratch(spark) as scratch:
        lines_df = read_lines(spark, path, scratch)
        classified_df = recover_bus_lines(lines_df, recovered, quarantine, scratch)
        return dict(classified_df.groupBy("verdict").count().collect())


def recover_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a corrupt bus file and return each line's status and, if valid, its main fields."""
    scratch = Scratch(spark)
    stores = [
        TableFolder(spark, scratch.path(name)) for name in ("recovered", "quarantine")
    ]
    classified_df = recover_bus_lines(read_table(spark, data_dir, BUS_LINES), *stores)
    columns = (
        "uuid",
        TIME_COLUMN,
        "no_body_var",
        "fare_int",
        "transcode_txt",
        "gate_in_boo",
    )
    return classified_df.select("line_no", "verdict", *columns)
