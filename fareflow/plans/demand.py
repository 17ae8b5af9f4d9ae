"""Demand over time: busiest shelters, peak hours, route trends and vehicle load."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    date_add,
    desc,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    unix_date,
    when,
)

from fareflow.functions.clock import service_date
from fareflow.operators.intervals import compute_peak_overlap
from fareflow.plans.histories import read_card_taps
from fareflow.plans.lookups import uses_assignments
from fareflow.plans.reports import report_by_route
from fareflow.plans.taps import TIME_COLUMN, read_taps
from fareflow.plans.trips import complete_trips
from fareflow.schemas import BUS, HALTE
from fareflow.scratch import materialize

PEAK_WINDOW = timedelta(minutes=60)
BASELINE_WEEKS = 4
ANOMALY_MIN_PERCENT = 25
ANOMALY_MIN_DEVIATIONS = 4


def filter_shelter_entries(shelter_taps: DataFrame) -> DataFrame:
    """Return entry taps with a non-null timestamp and shelter name."""
    return shelter_taps.filter("gate_in_boo").dropna(
        subset=[TIME_COLUMN, "shelter_name"]
    )


def count_daily_entries(shelter_taps: DataFrame) -> DataFrame:
    """Count ``entries`` per date and shelter."""
    grouped = filter_shelter_entries(shelter_taps).groupBy("tanggal", "shelter_name")
    return grouped.agg(F.count("*").alias("entries"))


def find_busiest_shelters(shelter_taps: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's ``top_n`` shelters by entries, with their share of the daily total."""
    counts = count_daily_entries(shelter_taps)
    totals = counts.groupBy("tanggal").agg(F.sum("entries").alias("all_entries"))
    rank_window = Window.partitionBy("tanggal").orderBy(desc("entries"), "shelter_name")
    share = (col("entries") / col("all_entries")).alias("share")
    return (
        counts.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .join(totals, "tanggal")
        .select("tanggal", "position", "shelter_name", "entries", share)
    )


def top_shelters_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest shelters of each day, with their share of that day's entries."""
    return find_busiest_shelters(read_taps(spark, data_dir, HALTE))


def _with_weekday_baseline(
    counts: DataFrame, covered_dates: DataFrame, *keys: str
) -> DataFrame:
    """Return ``entries`` per date and key, with a same-weekday baseline from previous weeks.

    ``usual`` is the median, which is robust to a single outlier day. ``scatter`` is the median
    absolute deviation, scaled to a standard deviation. A missing count on a date in
    ``covered_dates`` is treated as 0.
    """

    def explode_week_offsets(df: DataFrame, min_offset: int) -> DataFrame:
        week_offsets = explode(sequence(lit(min_offset), lit(BASELINE_WEEKS)))
        shifted_date = date_add("tanggal", 7 * col("ago"))
        return df.withColumn("ago", week_offsets).withColumn("tanggal", shifted_date)

    def median(values: Column) -> Column:
        sorted_values = sort_array(values)
        last_index = col("weeks") - 1
        return (
            sorted_values[floor(last_index / 2)] + sorted_values[ceil(last_index / 2)]
        ) / 2

    history = (
        explode_week_offsets(covered_dates, 1)
        .join(covered_dates, "tanggal")
        .groupBy("tanggal")
    )
    is_current = col("ago") == 0
    entries = col("entries")
    zero_padding = array_repeat(lit(0), col("weeks") - size("earlier"))
    abs_deviations = transform("earlier", lambda count: F.abs(count - col("usual")))
    return (
        explode_week_offsets(counts, 0)
        .groupBy("tanggal", *keys)
        .agg(
            F.sum(when(is_current, entries).otherwise(0)).alias("entries"),
            collect_list(when(~is_current, entries)).alias("earlier"),
        )
        .join(history.agg(F.count("*").cast("int").alias("weeks")), "tanggal")
        .withColumn("earlier", concat("earlier", zero_padding))
        .withColumn("usual", median(col("earlier")))
        .withColumn("scatter", 1.4826 * median(abs_deviations))
    )


def detect_demand_anomalies(daily_counts: DataFrame) -> DataFrame:
    """Find shelter-days that differ by at least 25% from their weekday baseline, ``usual``.

    ``daily_counts`` is the output of ``count_daily_entries``. The change must also be statistically
    significant: ``deviation`` is a z-score based on the larger of Poisson noise and the dispersion
    of previous weeks. Low-volume shelters rarely reach significance on their own, so they also
    qualify if the whole network passes both tests in the same direction. ``cause`` is "network"
    (e.g. a holiday) when it does, and "shelter" (e.g. an event or outage) otherwise.
    """
    entries = col("entries")
    baseline = col("usual")
    variance = greatest((entries + baseline) / 2, col("scatter") ** 2) * (
        1 + 1 / col("weeks")
    )
    change = try_divide(entries, baseline) - 1
    z_score = try_divide(entries - baseline, sqrt(variance))
    is_large = F.abs(entries - baseline) * 100 >= baseline * ANOMALY_MIN_PERCENT
    is_significant = F.round(F.abs(z_score), 9) >= ANOMALY_MIN_DEVIATIONS

    totals = daily_counts.groupBy("tanggal").agg(F.sum("entries").alias("entries"))
    covered_dates = totals.select("tanggal")
    network_changes = _with_weekday_baseline(totals, covered_dates).select(
        "tanggal",
        change.alias("network_change"),
        (is_large & is_significant).alias("network_moved"),
    )
    is_network_wide = col("network_moved") & (
        col("network_change") * (entries - baseline) > 0
    )
    cause = when(is_network_wide, "network").otherwise("shelter").alias("cause")
    measures = change.alias("change"), z_score.alias("deviation"), "network_change"
    return (
        _with_weekday_baseline(daily_counts, covered_dates, "shelter_name")
        .join(network_changes, "tanggal")
        .filter(is_large & (is_significant | is_network_wide))
        .select("tanggal", "shelter_name", "entries", "usual", *measures, cause)
    )


def unusual_shelter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with unusually high or low shelter demand, such as events, holidays or outages."""
    return detect_demand_anomalies(
        materialize(count_daily_entries(read_taps(spark, data_dir, HALTE)))
    )


def find_peak_hours(shelter_taps: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window starting at an entry, per shelter and date.

    An entry falls in every window that starts in the 60 minutes up to its timestamp, so the peak
    window starts where the most of those intervals overlap.
    """
    earliest_start = col(TIME_COLUMN) - (PEAK_WINDOW - timedelta(microseconds=1))
    keys = ["shelter_name", "tanggal"]
    peaks = compute_peak_overlap(
        filter_shelter_entries(shelter_taps),
        keys,
        earliest_start,
        col(TIME_COLUMN),
        "ends",
    )
    rename_map = {"spans": "entries", "peak_at": "peak_start", "peak": "peak_entries"}
    return peaks.select(*keys, *rename_map).withColumnsRenamed(rename_map)


def shelter_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shelter's busiest 60 minutes per day, for gate and staffing capacity planning."""
    return find_peak_hours(read_taps(spark, data_dir, HALTE))


def compute_boarding_trends(route_report: DataFrame) -> DataFrame:
    """Compute daily boardings per route, a 7-calendar-day rolling mean and weekly growth."""
    route_keys = ["route_code", "route_name"]
    route_window = Window.partitionBy(*route_keys).orderBy(unix_date("tanggal"))
    boardings = col("jumlah_pelanggan")
    trends = route_report.filter("gate_in_boo").select(
        "tanggal",
        *route_keys,
        boardings.alias("boardings"),
        (F.sum(boardings).over(route_window.rangeBetween(-6, 0)) / 7).alias("mean_7d"),
        F.sum(boardings).over(route_window.rangeBetween(-7, -7)).alias("week_before"),
    )
    return trends.withColumn("growth", try_divide("boardings", "week_before") - 1)


@uses_assignments
def route_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily boardings per route with a 7-day rolling mean and week-over-week growth."""
    return compute_boarding_trends(report_by_route(spark, data_dir))


def compute_peak_loads(bus_taps: DataFrame) -> DataFrame:
    """Count total and peak concurrent trips per vehicle and entry date."""
    trips = complete_trips(bus_taps).filter(col("origin") == col("destination"))
    entry_time = col("entry_time")
    exit_time = col("exit_time")
    trips = trips.withColumns(
        {"vehicle_id": col("origin"), "tanggal": service_date(entry_time)}
    )
    peaks = compute_peak_overlap(
        trips, ["vehicle_id", "tanggal"], entry_time, exit_time, "starts"
    )
    return peaks.withColumnsRenamed(
        {"spans": "trips", "peak": "peak_load", "peak_at": "peak_time"}
    )


def vehicle_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus's daily peak passenger load, to detect crowding."""
    return compute_peak_loads(read_card_taps(spark, data_dir, BUS))
