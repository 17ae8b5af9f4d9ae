"""Clean staged rows into accepted taps.

A tap is accepted if it is the first occurrence of its id in its feed and was successful.
Deduplication runs before the status filter, so a failed first occurrence excludes a later success.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fareflow.functions.clock import service_date
from fareflow.functions.geo import is_valid_position
from fareflow.functions.vehicles import standard_vehicle_id
from fareflow.operators.combine import union_with_label
from fareflow.operators.dedup import keep_first
from fareflow.schemas import BUS, FEEDS, HALTE, Feed
from fareflow.sources.tables import read_table

SUCCESS_STATUS = "S"
UNKNOWN = "UNKNOWN"

# Fill values for nulls. Columns that are not listed stay null.
DEFAULTS = {
    "shelter_name_var": UNKNOWN,
    "card_type_var": UNKNOWN,
    "balance_before_int": 0,
    "fare_int": 0,
    "balance_after_int": 0,
    "gate_in_boo": True,
    "free_service_boo": True,
}

CARD_COLUMN = "card_number_var"
TIME_COLUMN = "waktu_transaksi"

# Sort order of a card's taps. On timestamp ties, bus taps sort before shelter taps.
TAP_ORDER = (TIME_COLUMN, "feed", "line_no")


def union_by_feed(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the given feeds, adding a ``feed`` label and null columns for any missing feed."""
    unioned = union_with_label("feed", {feed.name: df for feed, df in feed_dfs.items()})
    missing_feeds = [feed for feed in FEEDS if feed not in feed_dfs]
    columns = [
        name
        for feed in missing_feeds
        for name in (feed.site_column, feed.reader_column)
    ]
    return unioned.withColumns(dict.fromkeys(columns, lit(None).cast("string")))


def is_feed(feed: Feed) -> Column:
    """Check whether a row of the unioned feeds comes from ``feed``."""
    return col("feed") == feed.name


def deduplicate_taps(taps: DataFrame) -> DataFrame:
    """Keep the first row by ``line_no`` per feed and ``uuid``, treating null ids as equal."""
    return keep_first(taps, ["uuid", "feed"], "line_no")


def is_successful() -> Column:
    """Check for an exact match on the success status; the result is never null."""
    return col("status_var").eqNullSafe(SUCCESS_STATUS)


def column_or_default(name: str) -> Column:
    """Return a tap column with nulls replaced by its default."""
    return coalesce(name, lit(DEFAULTS[name]))


def fill_defaults(taps: DataFrame) -> DataFrame:
    """Fill nulls in every column that has a default."""
    return taps.withColumns(
        {name: column_or_default(name) for name in DEFAULTS if name in taps.columns}
    )


def with_standardized_vehicle(taps: DataFrame) -> DataFrame:
    """Standardize ``no_body_var`` and keep its raw value as ``no_body_var_original``."""
    raw_vehicle_id = col("no_body_var")
    return taps.withColumns(
        {
            "no_body_var_original": raw_vehicle_id,
            "no_body_var": standard_vehicle_id(raw_vehicle_id),
        }
    )


def clean_feed(feed: Feed, staged_taps: DataFrame) -> DataFrame:
    """Return one feed's accepted taps in its own schema, with defaults filled and ``tanggal``."""
    taps = fill_defaults(
        keep_first(staged_taps, ["uuid"], "line_no").filter(is_successful())
    )
    if feed == BUS:
        taps = with_standardized_vehicle(taps)
    return taps.withColumn("tanggal", service_date(col(TIME_COLUMN)))


def with_derived_columns(taps: DataFrame) -> DataFrame:
    """Add the derived columns shared by reports and analyses; Spark prunes any that are unused.

    They are ``tanggal``, ``fare``, ``card_type``, ``vehicle_id``, ``shelter_name``, ``place``
    (the vehicle or the shelter), ``latitude`` and ``longitude``. The two flags get defaults. All
    other raw columns keep their nulls, so that audits can tell "missing" from zero. An existing
    ``tanggal`` is reused, so that filters on it are pushed down to the file scan.
    """
    day = (
        col("tanggal") if "tanggal" in taps.columns else service_date(col(TIME_COLUMN))
    )
    vehicle_id = standard_vehicle_id(col("no_body_var"))
    return taps.withColumns(
        {
            "gate_in_boo": column_or_default("gate_in_boo"),
            "free_service_boo": column_or_default("free_service_boo"),
            "tanggal": day,
            "fare": column_or_default("fare_int"),
            "card_type": column_or_default("card_type_var"),
            "vehicle_id": vehicle_id,
            "shelter_name": col("shelter_name_var"),
            "place": coalesce("shelter_name_var", vehicle_id),
            "latitude": col("p_latitude_flo"),
            "longitude": col("p_longitude_flo"),
        }
    )


def get_accepted_taps(staged_taps: DataFrame) -> DataFrame:
    """Return accepted taps with derived columns. This is the ``taps`` input of the other plans."""
    return with_derived_columns(deduplicate_taps(staged_taps).filter(is_successful()))


def filter_rider_taps(taps: DataFrame) -> DataFrame:
    """Keep taps with a non-null card number and timestamp, as card histories require both."""
    return taps.filter(col(CARD_COLUMN).isNotNull() & col(TIME_COLUMN).isNotNull())


def filter_geolocated_taps(taps: DataFrame) -> DataFrame:
    """Keep taps with valid coordinates."""
    return taps.filter(is_valid_position(col("latitude"), col("longitude")))


def read_staged_taps(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    """Read the staged rows of the given feeds (both by default)."""
    return union_by_feed(
        {feed: read_table(spark, data_dir, feed.table) for feed in feeds or FEEDS}
    )


def read_taps(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    """Read the accepted taps of the given feeds (both by default)."""
    return get_accepted_taps(read_staged_taps(spark, data_dir, *feeds))


def clean_bus_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful, deduplicated bus taps with a standardized vehicle id and service date."""
    return clean_feed(BUS, read_table(spark, data_dir, BUS.table))


def clean_shelter_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful, deduplicated shelter taps with defaults filled and a service date."""
    return clean_feed(HALTE, read_table(spark, data_dir, HALTE.table))
