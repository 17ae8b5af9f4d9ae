"""Card-level rider analytics: profiles, activity and retention.

Taps are first reduced to card-days or card-weeks, so the size of each card's window partition is
bounded by the date range, regardless of how often the card taps.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fareflow.functions.clock import week_start
from fareflow.operators.sequences import date_streak_id
from fareflow.plans.taps import (
    CARD_COLUMN,
    TIME_COLUMN,
    UNKNOWN,
    is_feed,
    read_taps,
    filter_rider_taps,
)
from fareflow.schemas import BUS

ACTIVITY_WINDOW_DAYS = (1, 7, 28)
PANEL_BUCKETS = 1_000_000


def profile_cards(taps: DataFrame) -> DataFrame:
    """Aggregate taps into one profile per card.

    A profile holds the first and last tap, tap counts, active days, longest streak, total spend
    and most frequent card type.
    """
    daily_totals = (
        filter_rider_taps(taps)
        .groupBy(CARD_COLUMN, "tanggal", "card_type_var")
        .agg(
            F.min(TIME_COLUMN).alias("first_tap"),
            F.max(TIME_COLUMN).alias("last_tap"),
            count("*").alias("taps"),
            count_if(is_feed(BUS)).alias("bus_taps"),
            F.sum("fare").alias("total_amount"),
        )
    )
    with_streaks = daily_totals.withColumn(
        "streak", date_streak_id([CARD_COLUMN], "tanggal")
    ).withColumns(
        {
            "streak_start": F.min("tanggal").over(
                Window.partitionBy(CARD_COLUMN, "streak")
            ),
            "rarity": -F.sum("taps").over(
                Window.partitionBy(CARD_COLUMN, "card_type_var")
            ),
        }
    )
    type_sort_key = when(
        col("card_type_var").isNotNull(), struct("rarity", "card_type_var")
    )
    return with_streaks.groupBy(CARD_COLUMN).agg(
        F.min("first_tap").alias("first_tap"),
        F.max("last_tap").alias("last_tap"),
        F.sum("taps").alias("taps"),
        F.sum("bus_taps").alias("bus_taps"),
        # The streak id is the date minus its rank, so the max difference counts distinct dates.
        F.max(datediff("tanggal", "streak")).cast("long").alias("active_days"),
        F.max(datediff("tanggal", "streak_start") + 1)
        .cast("long")
        .alias("longest_streak"),
        F.sum("total_amount").alias("total_amount"),
        coalesce(F.min(type_sort_key)["card_type_var"], lit(UNKNOWN)).alias(
            "card_type"
        ),
    )


def card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each card's active period, travel frequency and spend."""
    return profile_cards(read_taps(spark, data_dir))


def count_active_cards(taps: DataFrame) -> DataFrame:
    """Count new cards, and exact distinct cards over trailing windows, for each date with taps.

    Within a window, a card is counted on its first active date: the one whose previous active
    date falls before the window start. Card-days are therefore counted by date and gap since the
    previous activity, and only these counts, not individual cards, are exploded over later dates.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    previous_date = lag("tanggal").over(
        Window.partitionBy(CARD_COLUMN).orderBy("tanggal")
    )
    activity_counts = (
        filter_rider_taps(taps)
        .select(CARD_COLUMN, "tanggal")
        .distinct()
        .withColumn("last_visit", previous_date)
        .groupBy(
            "tanggal",
            col("last_visit").isNull().alias("is_new"),
            least(datediff("tanggal", "last_visit"), lit(max_window_days)).alias(
                "absence"
            ),
        )
        .count()
    )
    age = col("age")

    def count_cards_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    window_counts = [
        count_cards_if((age < days) & (age + col("absence") >= days)).alias(
            f"cards_{days}d"
        )
        for days in ACTIVITY_WINDOW_DAYS
    ]
    return (
        activity_counts.withColumn(
            "age", explode(sequence(lit(0), lit(max_window_days - 1)))
        )
        .groupBy(date_add("tanggal", age).alias("tanggal"))
        .agg(
            count_cards_if((age == 0) & col("is_new")).alias("new_cards"),
            *window_counts,
        )
        .filter(col("cards_1d") > 0)
    )


def active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active cards over 1, 7 and 28 days; the daily reports count taps instead."""
    return count_active_cards(read_taps(spark, data_dir))


def compute_cohort_retention(taps: DataFrame) -> DataFrame:
    """Compute active cards and retention rate by cohort (week of first use) and week offset."""
    cohort_week = F.min("week").over(Window.partitionBy(CARD_COLUMN))
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        filter_rider_taps(taps)
        .select(CARD_COLUMN, week_start(col("tanggal")).alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("cards"))
        .withColumn(
            "cohort_size", F.max("cards").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("cards") / col("cohort_size"))
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for cohorts of cards first seen in the same week."""
    return compute_cohort_retention(read_taps(spark, data_dir))


def sample_by_card(taps: DataFrame, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Return all taps for a ``fraction`` of cards, hashing the card number for a stable sample."""
    bucket = pmod(xxhash64(lit(seed), CARD_COLUMN), PANEL_BUCKETS)
    sampled_taps = taps.filter(
        col(CARD_COLUMN).isNotNull() & (bucket < fraction * PANEL_BUCKETS)
    )
    fare = col("fare").alias("fare_int")
    return sampled_taps.select(
        "feed", "line_no", CARD_COLUMN, TIME_COLUMN, fare, "gate_in_boo"
    )


def sample_card_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all taps for a deterministic 10% sample of cards, for travel studies."""
    return sample_by_card(read_taps(spark, data_dir))
