"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from fareflow.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band_width: float,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute ``count``, the totals of the ``sums`` columns and each named percentile per key.

    Uses the nearest-rank method: percentile p of n values has ascending rank ceil(n * p / 100).
    Value counts are aggregated into bands of ``band_width``, and only bands containing a target
    rank are sorted. No task processes more than a key's bands or one band's distinct values.
    Keys and values must not be null.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    histogram = materialize(
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"), *sum_exprs)
        .withColumn("_band", floor(col(value_col) / band_width))
    )

    key_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("_rows").over(key_window.orderBy("_band"))
    bands = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"), *sum_exprs)
        .select(
            *keys,
            "_band",
            (cumulative_count - col("_rows")).alias("_before"),
            cumulative_count.alias("_through"),
            F.sum("_rows").over(key_window).alias("count"),
            *[F.sum(name).over(key_window).alias(name) for name in sums],
        )
    )

    def reaches_percentile(rank_col: str, percentile: int):
        return col(rank_col) * 100 >= col("count") * percentile

    band_filters = [
        reaches_percentile("_through", p) & ~reaches_percentile("_before", p)
        for p in percentiles.values()
    ]
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        histogram.drop(*sums)
        .join(bands.filter(reduce(or_, band_filters)), [*keys, "_band"])
        .withColumn("_place", col("_before") + F.sum("_rows").over(band_window))
        .groupBy(*keys, "count", *sums)
        .agg(
            *[
                F.min(when(reaches_percentile("_place", p), col(value_col))).alias(name)
                for name, p in percentiles.items()
            ]
        )
    )
