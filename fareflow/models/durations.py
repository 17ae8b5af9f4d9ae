"""Predict the travel time between two shelters for a given departure time.

Log duration is the sum of three terms, each fitted to the residuals of the previous ones: a linear
regression on log distance, an hourly congestion correction, and a shelter-pair correction. The
corrections are medians, which are robust to spurious trips caused by missing taps and shared
cards. Unseen pairs are predicted from distance and hour alone.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    regr_intercept,
    regr_slope,
)

from fareflow.functions.clock import is_weekend, timestamp_ntz_literal, service_date
from fareflow.functions.geo import haversine_km
from fareflow.plans.histories import read_card_taps
from fareflow.plans.taps import filter_geolocated_taps
from fareflow.plans.trips import MAX_TRIP_DURATION, network_trips
from fareflow.schemas import CORRIDORS, HALTE
from fareflow.scratch import materialize
from fareflow.sources.tables import read_table

TRAINING_CUTOFF = date(2026, 3, 30)

# Maps each correction's grouping keys to the trip count at which its shrinkage factor is 0.5.
_CORRECTIONS = {("weekend", "hour"): 10, ("one_end", "other_end"): 0.5}


def _median(value: Column | str) -> Column:
    return percentile_approx(value, 0.5, 1000)


def _with_features(trips: DataFrame, shelters: DataFrame) -> DataFrame:
    """Add the model's feature columns. Both directions of a shelter pair share the same key."""
    coordinates = [col(name) for name in ("lat_a", "lon_a", "lat_b", "lon_b")]
    return (
        trips.join(shelters.toDF("origin", "lat_a", "lon_a"), "origin", "left")
        .join(shelters.toDF("destination", "lat_b", "lon_b"), "destination", "left")
        .select(
            *trips.columns,
            log(haversine_km(*coordinates) + 0.1).alias("log_km"),
            least("origin", "destination").alias("one_end"),
            greatest("origin", "destination").alias("other_end"),
            is_weekend(service_date(col("entry_time"))).alias("weekend"),
            hour("entry_time").alias("hour"),
        )
    )


@dataclass(frozen=True)
class DurationModel:
    """Shelter positions, the fitted distance regression, and a lookup table per correction."""

    shelters: DataFrame
    by_distance: Column
    corrections: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit the model on ``network_trips`` output that includes the entry coordinates."""
        position = [_median(axis).alias(axis) for axis in ("latitude", "longitude")]
        shelters = materialize(
            filter_geolocated_taps(trips).groupBy("origin").agg(*position)
        )
        log_time = log1p("seconds")
        coefficients = regr_intercept(log_time, "log_km"), regr_slope(
            log_time, "log_km"
        )
        stats = _with_features(trips, shelters).agg(*coefficients, _median(log_time))
        intercept, slope, median_log_time = stats.first()
        linear_estimate = lit(intercept) + col("log_km") * lit(slope)
        model = cls(shelters, coalesce(linear_estimate, lit(median_log_time or 0.0)))
        for keys, prior_count in _CORRECTIONS.items():
            shrinkage = count("*") / (count("*") + prior_count)
            shift = (shrinkage * _median(log_time - col("estimate"))).alias("shift")
            correction = materialize(model._estimate(trips).groupBy(*keys).agg(shift))
            model = cls(shelters, model.by_distance, (*model.corrections, correction))
        return model

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to rows with ``origin``, ``destination`` and ``entry_time``."""
        seconds = expm1(greatest("estimate", lit(0.0)))
        capped = least(seconds, lit(MAX_TRIP_DURATION.total_seconds()))
        return self._estimate(trips).select(
            *trips.columns, capped.alias("predicted_seconds")
        )

    def _estimate(self, trips: DataFrame) -> DataFrame:
        df = _with_features(trips, self.shelters).withColumn(
            "estimate", self.by_distance
        )
        for correction in self.corrections:
            join_keys = correction.drop("shift").columns
            df = df.join(correction, join_keys, "left").fillna(0, "shift")
            df = df.withColumn("estimate", col("estimate") + col("shift")).drop("shift")
        return df


def backtest_durations(trips: DataFrame, training_cutoff: date) -> DataFrame:
    """Fit on trips that end before the cutoff, and predict those that start on or after it."""
    trips = materialize(trips)
    cutoff = timestamp_ntz_literal(training_cutoff)
    model = DurationModel.fit(trips.filter(col("exit_time") < cutoff))
    return model.predict(trips.filter(col("entry_time") >= cutoff)).select(
        col("entry_line_no").alias("line_no"),
        "entry_time",
        "origin",
        "destination",
        col("seconds").alias("actual_seconds"),
        "predicted_seconds",
    )


def predict_trip_duration(
    spark: SparkSession, data_dir: str, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual travel times between shelters."""
    corridors = read_table(spark, data_dir, CORRIDORS)
    taps = read_card_taps(spark, data_dir, HALTE)
    trips = network_trips(taps, corridors, "latitude", "longitude")
    return backtest_durations(trips, training_cutoff)
