"""Feed health checks: upload lag, clock faults, failure rates, gaps and misspelt shelter names."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    lower,
    struct,
    trim,
    when,
)

from fareflow.functions.clock import service_date, week_start, whole_seconds_between
from fareflow.operators.fuzzy import join_by_edit_distance
from fareflow.operators.quantiles import exact_percentiles
from fareflow.plans.lookups import get_distinct_shelters
from fareflow.plans.taps import (
    TIME_COLUMN,
    UNKNOWN,
    with_derived_columns,
    deduplicate_taps,
    is_successful,
    read_staged_taps,
    read_taps,
)
from fareflow.schemas import CORRIDORS, HALTE
from fareflow.scratch import materialize
from fareflow.sources.tables import read_table

# The daily run starts at 07:00 on the day after the service date.
NEXT_RUN_OFFSET = timedelta(days=1, hours=7)
FIRST_SERVICE_HOUR, LAST_SERVICE_HOUR = 5, 21
MIN_GAP_DURATION = timedelta(hours=3)
MAX_EDIT_DISTANCE = 2
# A tap cannot be ingested before its event time, and no reader stays offline for a month.
CLOCK_TOLERANCE = timedelta(minutes=5)
MAX_OFFLINE_DURATION = timedelta(days=30)


def summarize_upload_lags(taps: DataFrame) -> DataFrame:
    """Compute exact percentiles of tap-to-ingestion lag in seconds, per feed and date."""
    ingested_at = col("insert_on_dtm")
    lag = whole_seconds_between(col(TIME_COLUMN), ingested_at)
    deadline = col("tanggal").cast("timestamp_ntz") + NEXT_RUN_OFFSET
    lags = taps.dropna(subset=[TIME_COLUMN, "insert_on_dtm"]).select(
        "feed",
        "tanggal",
        lag.alias("lag"),
        (lag < 0).cast("int").alias("clock_ahead"),
        (ingested_at > deadline).cast("int").alias("missed_run"),
    )
    keys = ["feed", "tanggal"]
    counters = ["clock_ahead", "missed_run"]
    percentiles = {"median_lag": 50, "p95_lag": 95, "max_lag": 100}
    profile = exact_percentiles(
        lags, keys, "lag", percentiles, band_width=3600, sums=counters
    )
    return profile.select(*keys, col("count").alias("taps"), *percentiles, *counters)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile upload lag and count late-arriving taps that miss the next morning's run."""
    return summarize_upload_lags(read_taps(spark, data_dir))


def _reader_columns() -> list[Column]:
    """Return ``feed``, ``site`` (operator or shelter) and ``reader`` (vehicle or gate)."""
    return [
        col("feed"),
        coalesce("armada_id_var", "shelter_name_var", lit(UNKNOWN)).alias("site"),
        coalesce("vehicle_id", "terminal_name_var", lit(UNKNOWN)).alias("reader"),
    ]


def is_clock_reset() -> Column:
    """Check whether a tap's upload lag exceeds ``MAX_OFFLINE_DURATION``; never null."""
    return (col("insert_on_dtm") - col(TIME_COLUMN) > MAX_OFFLINE_DURATION).eqNullSafe(
        True
    )


def detect_clock_faults(taps: DataFrame) -> DataFrame:
    """Aggregate taps with implausible timestamps by reader, ingestion date and ``fault``."""
    ingested_at = col("insert_on_dtm")
    lag = ingested_at - col(TIME_COLUMN)
    fault = when(lag < -CLOCK_TOLERANCE, "fast").when(is_clock_reset(), "reset")
    return (
        taps.filter(fault.isNotNull())
        .groupBy(
            *_reader_columns(),
            service_date(ingested_at).alias("stored_on"),
            fault.alias("fault")
        )
        .agg(count("*").alias("taps"), F.sum("fare").alias("total_amount"))
    )


def reader_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readers whose clock runs fast or was reset, and the revenue that may be misdated."""
    return detect_clock_faults(read_taps(spark, data_dir))


def compute_failure_rates(staged_taps: DataFrame) -> DataFrame:
    """Compute each reader's weekly failure rate after deduplication, with the feed-wide rate."""
    reader_stats = (
        with_derived_columns(deduplicate_taps(staged_taps))
        .filter(col("tanggal").isNotNull())
        .groupBy(*_reader_columns(), week_start(col("tanggal")).alias("week_start"))
        .agg(count("*").alias("attempts"), count_if(~is_successful()).alias("failures"))
    )
    reader_stats = materialize(
        reader_stats.withColumn("failure_rate", col("failures") / col("attempts"))
    )
    feed_rate = (F.sum("failures") / F.sum("attempts")).alias("feed_rate")
    feed_stats = reader_stats.groupBy("feed", "week_start").agg(feed_rate)
    return reader_stats.join(feed_stats, ["feed", "week_start"]).select(
        *reader_stats.columns, "feed_rate"
    )


def reader_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly tap failure rate per card reader, to find readers that need repair."""
    return compute_failure_rates(read_staged_taps(spark, data_dir))


def find_daytime_gaps(shelter_taps: DataFrame) -> DataFrame:
    """Find gaps of at least three hours between a shelter's taps during a day's service hours.

    Taps of any status count. Such a gap cannot fit within a clock hour, so each hour is
    pre-aggregated to its first and last tap.
    """
    hourly_bounds = (
        shelter_taps.filter(col("shelter_name_var").isNotNull())
        .filter(hour(TIME_COLUMN).between(FIRST_SERVICE_HOUR, LAST_SERVICE_HOUR))
        .groupBy(
            col("shelter_name_var").alias("shelter_name"),
            service_date(col(TIME_COLUMN)).alias("tanggal"),
            hour(TIME_COLUMN).alias("hour"),
        )
        .agg(
            F.min(TIME_COLUMN).alias("silent_until"),
            F.max(TIME_COLUMN).alias("last_tap"),
        )
    )
    day_window = Window.partitionBy("shelter_name", "tanggal").orderBy("hour")
    previous_tap_time = F.lag("last_tap").over(day_window)
    return (
        hourly_bounds.select(
            "shelter_name", previous_tap_time.alias("silent_from"), "silent_until"
        )
        .withColumn(
            "seconds", whole_seconds_between(col("silent_from"), col("silent_until"))
        )
        .filter(col("seconds") >= MIN_GAP_DURATION.total_seconds())
    )


def shelter_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report long daytime gaps in a shelter's taps, which suggest outages or lost uploads."""
    return find_daytime_gaps(read_table(spark, data_dir, HALTE.table))


def suggest_shelter_names(shelter_taps: DataFrame, corridors: DataFrame) -> DataFrame:
    """Return the tap count and closest fuzzy match for each name missing from the lookup.

    Matching ignores case and leading or trailing spaces.
    """
    known_names = get_distinct_shelters(corridors)
    name_counts = (
        shelter_taps.dropna(subset="shelter_name").groupBy("shelter_name").count()
    )
    unmatched = materialize(
        name_counts.join(known_names, "shelter_name", "anti").toDF("raw_name", "taps")
    )
    candidates = join_by_edit_distance(
        unmatched.select("raw_name", trim(lower("raw_name")).alias("typed")),
        known_names.withColumn("meant", trim(lower("shelter_name"))),
        "typed",
        "meant",
        MAX_EDIT_DISTANCE,
    )
    best_match = F.min(
        struct("distance", col("shelter_name").alias("matched_name"))
    ).alias("best")
    suggestions = unmatched.join(
        candidates.groupBy("raw_name").agg(best_match), "raw_name", "left"
    )
    return suggestions.select("raw_name", "taps", "best.matched_name", "best.distance")


def match_shelter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for shelter names missing from the corridor lookup."""
    corridors = read_table(spark, data_dir, CORRIDORS)
    return suggest_shelter_names(read_taps(spark, data_dir, HALTE), corridors)
