"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    xxhash64,
)

from fareflow.functions.clock import week_start
from fareflow.plans.lookups import get_shelter_corridor_pairs
from fareflow.plans.taps import (
    CARD_COLUMN,
    column_or_default,
    read_taps,
    filter_rider_taps,
)
from fareflow.schemas import CORRIDORS, HALTE
from fareflow.scratch import Scratch, materialize
from fareflow.sources.tables import read_table

# 2**14 registers or samples per distinct-count sketch give a standard error of 0.8%.
SKETCH_LG_K = 14
# A quantile sketch of this size has a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 2048
BALANCE_PERCENTILES = (5, 25, 50, 75, 95, 99)
# Tracking this many cards bounds each count's error at 0.035% of the taps. A 0.45% threshold
# then finds every card with at least 0.5% and none below 0.4%.
MAX_TRACKED_CARDS = 10_000
HEAVY_HITTER_THRESHOLD = 0.0045
MERGE_SALT_BUCKETS = 256


def _merge_salt() -> Column:
    """Return a salt for two-stage aggregation, so no single task merges every task's sketch."""
    return spark_partition_id() % MERGE_SALT_BUCKETS


def build_daily_rider_sketches(shelter_taps: DataFrame) -> DataFrame:
    """Count ``taps`` and build a HyperLogLog sketch of ``riders`` per shelter and date.

    Card numbers are hashed first because the sketch would ignore empty strings.
    """
    rider_sketch = hll_sketch_agg(xxhash64(CARD_COLUMN), SKETCH_LG_K).alias("riders")
    shelter = column_or_default("shelter_name_var").alias("shelter_name")
    grouped = filter_rider_taps(shelter_taps).groupBy(shelter, "tanggal")
    return grouped.agg(count("*").alias("taps"), rider_sketch)


def estimate_riders_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into tap counts and estimated cards per shelter and day/week/month."""
    day = col("tanggal")
    period_starts = {"day": day, "week": week_start(day), "month": trunc(day, "month")}
    periods = [
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    estimated_cards = hll_sketch_estimate(hll_union_agg("riders"))
    return (
        sketches.select("shelter_name", "taps", "riders", inline(array(*periods)))
        .groupBy("shelter_name", "period", "period_start")
        .agg(F.sum("taps").alias("taps"), estimated_cards.alias("cards"))
    )


def approx_distinct_riders(
    spark: SparkSession, data_dir: str, summary_path: str | None = None
) -> DataFrame:
    """Estimate distinct cards per shelter by day, week and month from persisted daily sketches.

    The sketches are written to a new table at ``summary_path``, by default a scratch directory.
    """
    summary_path = summary_path or Scratch(spark).path("daily_riders")
    build_daily_rider_sketches(read_taps(spark, data_dir, HALTE)).write.parquet(
        summary_path
    )
    return estimate_riders_per_period(spark.read.parquet(summary_path))


def estimate_corridor_overlap(
    shelter_taps: DataFrame, corridors: DataFrame
) -> DataFrame:
    """Estimate the card union and intersection sizes for each pair of corridors with riders.

    This avoids a self-join on cards. Each corridor is reduced to one theta sketch, and only the
    corridors, bounded by the lookup table size, are paired: one pair per output row.
    """
    sketches = materialize(
        shelter_taps.filter(col(CARD_COLUMN).isNotNull())
        .groupBy("shelter_name", _merge_salt())
        .agg(theta_sketch_agg(xxhash64(CARD_COLUMN), SKETCH_LG_K).alias("riders"))
        .join(get_shelter_corridor_pairs(corridors), "shelter_name")
        .groupBy("corridor_code")
        .agg(theta_union_agg("riders", SKETCH_LG_K).alias("riders"))
    )
    preceding_window = Window.orderBy("corridor_code").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pairs = sketches.select(
        col("corridor_code").alias("corridor_b"),
        collect_list("corridor_code").over(preceding_window).alias("earlier"),
    ).select(explode("earlier").alias("corridor_a"), "corridor_b")
    union_size = theta_sketch_estimate(theta_union("riders_a", "riders_b", SKETCH_LG_K))
    intersection_size = theta_sketch_estimate(
        theta_intersection("riders_a", "riders_b")
    )
    return (
        pairs.join(sketches.toDF("corridor_a", "riders_a"), "corridor_a")
        .join(sketches.toDF("corridor_b", "riders_b"), "corridor_b")
        .select("corridor_a", "corridor_b", union_size, intersection_size)
        .toDF("corridor_a", "corridor_b", "either_cards", "shared_cards")
        .withColumn("shared_cards", least("shared_cards", "either_cards"))
    )


def approx_corridor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of riders shared by each pair of corridors."""
    corridors = read_table(spark, data_dir, CORRIDORS)
    return estimate_corridor_overlap(read_taps(spark, data_dir, HALTE), corridors)


def estimate_balance_percentiles(taps: DataFrame) -> DataFrame:
    """Estimate entry balance percentiles per card type. Each estimate is an observed balance."""
    sketch = kll_sketch_agg_bigint("balance_before_int", QUANTILE_SKETCH_SIZE)
    ranks = lit([percentile / 100 for percentile in BALANCE_PERCENTILES])
    balances = kll_sketch_get_quantile_bigint(kll_merge_agg_bigint("sketch"), ranks)
    by_percentile = explode(map_from_arrays(lit(list(BALANCE_PERCENTILES)), "balances"))
    return (
        taps.filter(col("gate_in_boo") & col("balance_before_int").isNotNull())
        .groupBy("card_type", _merge_salt())
        .agg(count("*").alias("entries"), sketch.alias("sketch"))
        .groupBy("card_type")
        .agg(F.sum("entries").alias("entries"), balances.alias("balances"))
        .select("card_type", "entries", by_percentile.alias("percentile", "balance"))
        .select("card_type", "percentile", "entries", "balance")
    )


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of card balances at entry, per card type."""
    return estimate_balance_percentiles(read_taps(spark, data_dir))


def find_heavy_hitters(taps: DataFrame) -> DataFrame:
    """Find each feed's heavy-hitter cards with a top-k sketch, without grouping by card."""
    sketch = expr(f"approx_top_k_accumulate({CARD_COLUMN}, {MAX_TRACKED_CARDS})")
    top_cards = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {MAX_TRACKED_CARDS})"
    )
    return (
        taps.filter(col(CARD_COLUMN).isNotNull())
        .groupBy("feed", _merge_salt())
        .agg(count("*").alias("taps"), sketch.alias("sketch"))
        .groupBy("feed")
        .agg(F.sum("taps").alias("feed_taps"), top_cards.alias("leaders"))
        .select(
            "feed", "feed_taps", inline("leaders").alias(CARD_COLUMN, "estimated_taps")
        )
        .filter(col("estimated_taps") >= HEAVY_HITTER_THRESHOLD * col("feed_taps"))
        .select("feed", CARD_COLUMN, "feed_taps", "estimated_taps")
    )


def heavy_hitter_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with an outsized share of a feed's taps, which inflate the customer counts."""
    return find_heavy_hitters(read_taps(spark, data_dir))
