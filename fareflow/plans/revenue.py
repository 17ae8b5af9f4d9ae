"""Revenue protection and settlement."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    trunc,
    when,
)

from fareflow.functions.clock import whole_seconds_between
from fareflow.functions.geo import haversine_km
from fareflow.plans.histories import with_adjacent_card_taps, read_card_taps
from fareflow.plans.taps import (
    CARD_COLUMN,
    TIME_COLUMN,
    filter_geolocated_taps,
    read_taps,
)

REPEAT_CHARGE_WINDOW = timedelta(seconds=60)
POSITION_TOLERANCE_KM = 2
MAX_SPEED_KMH = 100


def wrong_deductions(taps: DataFrame) -> DataFrame:
    """Return taps whose balance deduction differs from the fare, skipping null amounts."""
    deducted = col("balance_before_int") - col("balance_after_int")
    return (
        taps.select(
            "feed", "line_no", CARD_COLUMN, "fare_int", deducted.alias("deducted")
        )
        .withColumn("difference", col("deducted") - col("fare_int"))
        .filter(col("difference") != 0)
    )


def balance_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful taps whose balance deduction does not match the fare."""
    return wrong_deductions(read_taps(spark, data_dir))


def find_balance_discrepancies(taps: DataFrame) -> DataFrame:
    """Return taps whose opening balance differs from the card's previous closing balance."""
    history = with_adjacent_card_taps(taps, previous=["balance_after_int"])
    change = col("balance_before_int") - col("previous.balance_after_int")
    kind = when(change > 0, "top_up").otherwise("loss")
    return history.filter(change != 0).select(
        "feed",
        "line_no",
        CARD_COLUMN,
        TIME_COLUMN,
        change.alias("balance_change"),
        kind.alias("kind"),
    )


def card_balance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer top-ups and unexplained losses from balance changes between a card's taps."""
    return find_balance_discrepancies(read_card_taps(spark, data_dir))


def find_repeated_charges(taps: DataFrame) -> DataFrame:
    """Return paid entries within a minute of the card's previous paid entry at the same place."""
    paid_entries = taps.filter(col("gate_in_boo") & (col("fare") > 0))
    entries_with_place = paid_entries.filter(
        coalesce("shelter_name_var", "no_body_var").isNotNull()
    )
    history = with_adjacent_card_taps(
        entries_with_place, "feed", "place", previous=[TIME_COLUMN, "line_no"]
    )
    return history.filter(
        col(TIME_COLUMN) - col("previous")[TIME_COLUMN] <= REPEAT_CHARGE_WINDOW
    ).select(
        "feed",
        "line_no",
        col("previous.line_no").alias("previous_line_no"),
        CARD_COLUMN,
        "place",
        TIME_COLUMN,
        col("fare").alias("refund"),
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges to refund: cards charged again within a minute at the same shelter or bus."""
    return find_repeated_charges(read_card_taps(spark, data_dir))


def movement_since_previous() -> dict[str, Column]:
    """Return the distance (``km``) and elapsed ``seconds`` since the ``previous`` tap struct."""
    current_position = col("latitude"), col("longitude")
    return {
        "km": haversine_km(
            col("previous.latitude"), col("previous.longitude"), *current_position
        ),
        "seconds": whole_seconds_between(
            col("previous")[TIME_COLUMN], col(TIME_COLUMN)
        ),
    }


def exceeds_max_speed() -> Column:
    """Check whether ``km`` in ``seconds`` exceeds both the position tolerance and max speed."""
    km = col("km")
    return (km > POSITION_TOLERANCE_KM) & (km > col("seconds") * MAX_SPEED_KMH / 3600)


def impossible_moves(taps: DataFrame) -> DataFrame:
    """Return taps that imply an impossible speed since the card's previous geolocated tap."""
    history = with_adjacent_card_taps(
        filter_geolocated_taps(taps), previous=[TIME_COLUMN, "latitude", "longitude"]
    )
    anomalies = history.withColumns(movement_since_previous()).filter(
        exceeds_max_speed()
    )
    return anomalies.select(
        "feed", "line_no", CARD_COLUMN, TIME_COLUMN, "km", "seconds"
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel between consecutive taps, a sign of cloned or shared cards."""
    return impossible_moves(read_card_taps(spark, data_dir))


def compute_settlement(taps: DataFrame) -> DataFrame:
    """Roll up settlement totals by month, feed and card type; ``depth`` 0 is the grand total.

    Taps are pre-aggregated by card, so the rollup expands per-card rows instead of every tap.
    """
    rollup_keys = ["month_start", "feed", "card_type"]
    card_totals = (
        taps.filter(col("tanggal").isNotNull())
        .withColumn("month_start", trunc("tanggal", "month"))
        .groupBy(*rollup_keys, CARD_COLUMN)
        .agg(
            count("*").alias("taps"),
            count_if(col("gate_in_boo") & col("free_service_boo")).alias(
                "free_entries"
            ),
            F.sum("fare").alias("total_amount"),
        )
    )
    totals = card_totals.rollup(*rollup_keys).agg(
        (len(rollup_keys) - bit_count(grouping_id())).alias("depth"),
        count_distinct(CARD_COLUMN).alias("cards"),
        *[F.sum(name).alias(name) for name in ("taps", "free_entries", "total_amount")],
    )
    return totals.select(
        "depth", *rollup_keys, "taps", "free_entries", "cards", "total_amount"
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly settlement totals by feed and card type, with subtotals."""
    return compute_settlement(read_taps(spark, data_dir))
