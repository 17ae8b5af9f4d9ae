"""Peak overlap of time intervals."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from fareflow.functions.clock import time_slot

BUCKET_DURATION = timedelta(minutes=10)


def compute_peak_overlap(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    measured_at: Literal["starts", "ends"],
) -> DataFrame:
    """Compute the interval count (``spans``), maximum overlap (``peak``) and ``peak_at`` per key.

    Intervals include both endpoints. ``peak_at`` is the earliest start or end, depending on
    ``measured_at``, at which the peak occurs. Uses a sweep line instead of a self-join: each time
    bucket is swept independently, then offset by the number of intervals still open from earlier
    buckets.
    """

    def make_event(timestamp: Column, starts: int, ends: int) -> Column:
        return struct(
            timestamp.alias("at"), lit(starts).alias("starts"), lit(ends).alias("ends")
        )

    def find_earliest_peak(overlap: Column, timestamp: Column) -> Column:
        return F.min(
            when(
                timestamp.isNotNull(),
                struct((-overlap).alias("depth"), timestamp.alias("at")),
            )
        )

    event_counts = (
        intervals.select(
            *keys, inline(array(make_event(start, 1, 0), make_event(end, 0, 1)))
        )
        .groupBy(*keys, "at")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .withColumn("slice", time_slot(col("at"), BUCKET_DURATION))
    )

    net_change = col("starts") - col("ends")
    bucket_window = Window.partitionBy(*keys, "slice").orderBy("at")
    measurement_time = when(col(measured_at) > 0, col("at"))
    bucket_stats = (
        event_counts.withColumn(
            "level", F.sum(net_change).over(bucket_window) + col("ends")
        )
        .groupBy(*keys, "slice")
        .agg(
            F.sum("starts").alias("spans"),
            F.sum(net_change).alias("change"),
            find_earliest_peak(col("level"), measurement_time).alias("best"),
        )
    )

    bucket_offset = F.sum("change").over(
        Window.partitionBy(*keys).orderBy("slice")
    ) - col("change")
    return (
        bucket_stats.withColumn("level", bucket_offset - col("best.depth"))
        .groupBy(*keys)
        .agg(
            F.sum("spans").alias("spans"),
            find_earliest_peak(col("level"), col("best.at")).alias("best"),
        )
        .withColumns({"peak": -col("best.depth"), "peak_at": col("best.at")})
        .drop("best")
    )
