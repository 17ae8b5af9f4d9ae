"""Forecast next week's hourly entries per shelter.

The baseline is the network's hourly weekday and weekend profile, scaled to each shelter's volume.
A gamma-Poisson estimate shrinks the shelter's own hourly history towards that baseline, with the
prior strength estimated from the variance between shelters.
All earlier taps are used with time-decay weights, except those from readers with a reset clock.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    hour,
    lit,
    sequence,
)

from fareflow.functions.clock import is_weekend
from fareflow.plans.demand import filter_shelter_entries
from fareflow.plans.feed_health import is_clock_reset
from fareflow.plans.lookups import get_distinct_shelters
from fareflow.plans.taps import TIME_COLUMN, read_taps
from fareflow.schemas import CORRIDORS, HALTE
from fareflow.scratch import materialize
from fareflow.sources.tables import read_table

FORECAST_START = date(2026, 3, 30)
HORIZON_DAYS = 7
# A day this old has a quarter of the most recent day's weight. Weights never decay to zero.
DECAY_DAYS = 120

_SLOT_KEY = ["weekend", "hour"]


def _explode_hours(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", explode(sequence(lit(0), lit(23))))


def hourly_entries(shelter_taps: DataFrame, shelters: DataFrame) -> DataFrame:
    """Count ``entries`` per shelter, date and ``hour``; ``well_timed`` excludes clock resets."""
    entries = filter_shelter_entries(shelter_taps).withColumn("hour", hour(TIME_COLUMN))
    counts = entries.groupBy("shelter_name", "tanggal", "hour").agg(
        count("*").alias("entries"), count_if(~is_clock_reset()).alias("well_timed")
    )
    return counts.join(shelters, "shelter_name", "semi")


def fit_hourly_rates(counts: DataFrame, start: date) -> DataFrame:
    """Estimate a ``rate`` per shelter, day type and hour from the entries before ``start``."""
    age = datediff(lit(start), "tanggal") - 1
    weight = (DECAY_DAYS / (DECAY_DAYS + age)) ** 2
    history = counts.filter((age >= 0) & (col("well_timed") > 0)).withColumns(
        {"weekend": is_weekend(col("tanggal")), "entries": col("well_timed") * weight}
    )
    dates = history.select("weekend", "tanggal").distinct()
    weighted_days = dates.groupBy("weekend").agg(F.sum(weight).alias("days"))
    network_profile = history.groupBy(*_SLOT_KEY).agg(
        F.sum("entries").alias("everywhere")
    )
    shelter_totals = history.groupBy("shelter_name").agg(F.sum("entries").alias("size"))
    shelter_profiles = history.groupBy("shelter_name", *_SLOT_KEY).agg(
        F.sum("entries").alias("seen"), F.sum(col("entries") * weight).alias("chance")
    )

    share = col("everywhere") / F.sum("everywhere").over(
        Window.partitionBy("shelter_name")
    )
    slots = materialize(
        _explode_hours(
            shelter_totals.withColumn("weekend", explode(lit([False, True])))
        )
        .join(network_profile.join(weighted_days, "weekend"), _SLOT_KEY)
        .join(shelter_profiles, ["shelter_name", *_SLOT_KEY], "left")
        .fillna(0, ["seen", "chance"])
        .withColumn("expected", col("size") * share)
    )

    observed = col("seen")
    expected = col("expected")
    excess_variance = F.sum((observed - expected) ** 2 - col("chance")) / F.sum(
        expected**2
    )
    dispersion = max(slots.agg(excess_variance).first()[0] or 0.0, 0.0)
    rate = (
        expected
        * (1 + dispersion * observed)
        / (1 + dispersion * expected)
        / col("days")
    )
    return slots.select("shelter_name", *_SLOT_KEY, rate.alias("rate"))


def forecast_week(
    shelter_taps: DataFrame, corridors: DataFrame, start: date
) -> DataFrame:
    """Return actual and forecast hourly entries per listed shelter for the week from ``start``."""
    shelters = get_distinct_shelters(corridors)
    counts = materialize(hourly_entries(shelter_taps, shelters))
    forecast_dates = lit([start + timedelta(day) for day in range(HORIZON_DAYS)])
    hour_start = col("tanggal").cast("timestamp_ntz") + col("hour") * timedelta(hours=1)
    return (
        _explode_hours(shelters.withColumn("tanggal", explode(forecast_dates)))
        .withColumn("weekend", is_weekend(col("tanggal")))
        .join(counts, ["shelter_name", "tanggal", "hour"], "left")
        .join(fit_hourly_rates(counts, start), ["shelter_name", *_SLOT_KEY], "left")
        .select("shelter_name", hour_start, "entries", "rate")
        .toDF("shelter_name", "hour_start", "actual", "forecast")
        .fillna(0)
    )


def forecast_hourly_entries(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly entries at every shelter, for staffing and dispatch."""
    corridors = read_table(spark, data_dir, CORRIDORS)
    return forecast_week(read_taps(spark, data_dir, HALTE), corridors, start)
