"""The daily job's individual steps, for tracing a reported value back to its source rows.

Each query applies one rule with the same function that the job uses, and shows its effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareflow.operators.numbering import number_rows
from fareflow.plans.attribution import join_assignments, join_routes
from fareflow.plans.deliveries import cast_fields
from fareflow.plans.lookups import (
    VEHICLE_DAY_KEYS,
    parse_assignments,
    read_assignments,
    uses_assignments,
)
from fareflow.plans.reports import report_by_route, with_measures, drop_null_keys
from fareflow.plans.taps import (
    CARD_COLUMN,
    DEFAULTS,
    TIME_COLUMN,
    with_derived_columns,
    fill_defaults,
    deduplicate_taps,
    read_staged_taps,
    read_taps,
    union_by_feed,
    with_standardized_vehicle,
)
from fareflow.schemas import ASSIGNMENTS, BUS, BY_CARD_TYPE, BY_ROUTE, FEEDS, ROUTES
from fareflow.sources.tables import read_table

_TAP_KEYS = ("feed", "line_no")


def _read_typed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_by_feed = {feed: read_table(spark, data_dir, feed.delivery) for feed in FEEDS}
    return union_by_feed(
        {feed: cast_fields(df, feed.fields) for feed, df in raw_by_feed.items()}
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both timestamps of each delivered row; missing or unparseable values become null."""
    return _read_typed_deliveries(spark, data_dir).select(
        *_TAP_KEYS, TIME_COLUMN, "insert_on_dtm"
    )


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast both flags of each delivered row to boolean."""
    return _read_typed_deliveries(spark, data_dir).select(
        *_TAP_KEYS, "gate_in_boo", "free_service_boo"
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both staged tap tables, without filtering or cleaning."""
    return read_staged_taps(spark, data_dir)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row for each tap id in each feed, regardless of status."""
    return deduplicate_taps(read_staged_taps(spark, data_dir)).select(
        *_TAP_KEYS, "uuid", TIME_COLUMN, "status_var"
    )


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rows that pass the status filter."""
    return read_taps(spark, data_dir).select(
        *_TAP_KEYS, "uuid", TIME_COLUMN, "status_var"
    )


def standardize_vehicle_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized vehicle id of each staged bus row."""
    return with_derived_columns(read_staged_taps(spark, data_dir, BUS)).select(
        "line_no", "vehicle_id"
    )


def keep_original_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and standardized vehicle number of each staged bus row."""
    bus_taps = with_standardized_vehicle(read_table(spark, data_dir, BUS.table))
    return bus_taps.select("line_no", "no_body_var_original", "no_body_var")


def fill_missing_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``DEFAULTS`` columns of each staged row, with nulls filled."""
    filled_by_feed = {
        feed: fill_defaults(read_table(spark, data_dir, feed.table)) for feed in FEEDS
    }
    return union_by_feed(filled_by_feed).select(*_TAP_KEYS, *DEFAULTS)


def derive_service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the service date under which each staged row would be reported."""
    return with_derived_columns(read_staged_taps(spark, data_dir)).select(
        *_TAP_KEYS, TIME_COLUMN, "tanggal"
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the accepted taps of both feeds; an id present in both appears twice."""
    return read_taps(spark, data_dir).select(
        *_TAP_KEYS, "uuid", "tanggal", "place", CARD_COLUMN, "fare"
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each accepted tap onto the report key and measure columns."""
    columns = (
        "tanggal",
        "card_type",
        "tarif",
        "gate_in_boo",
        "jumlah_pelanggan",
        "total_amount",
    )
    return with_measures(read_taps(spark, data_dir)).select(*_TAP_KEYS, *columns)


def drop_null_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted taps in the card-type report: those with no null grouping key."""
    taps = drop_null_keys(read_taps(spark, data_dir), BY_CARD_TYPE)
    return taps.select(*_TAP_KEYS, *BY_CARD_TYPE.keys)


def parse_assignment_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of each assignment; missing or unparseable values become null."""
    raw_assignments = read_table(spark, data_dir, ASSIGNMENTS)
    return parse_assignments(raw_assignments, strict=False).drop("vehicle_id")


@uses_assignments
def join_daily_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join accepted bus taps to assignments by vehicle and date; a tap repeats per match."""
    taps = read_taps(spark, data_dir, BUS).select("line_no", *VEHICLE_DAY_KEYS)
    return join_assignments(taps, read_assignments(spark, data_dir))


@uses_assignments
def join_route_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the output of ``join_daily_assignment`` to the route dimension."""
    return join_routes(
        join_daily_assignment(spark, data_dir), read_table(spark, data_dir, ROUTES)
    )


@uses_assignments
def filter_matched_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ``join_route_dimension`` that matched a route."""
    return join_route_dimension(spark, data_dir).filter(col("route_code").isNotNull())


@uses_assignments
def sort_by_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route report with each row's ``position`` in the published sort order."""
    return number_rows(report_by_route(spark, data_dir), BY_ROUTE.keys, "position")
