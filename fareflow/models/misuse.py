"""Rank cards for fraud review by anomaly score.

Each misuse signal is an event count per card, with a baseline rate estimated from all cards. A
card's score sums the Poisson log-likelihood ratios of the counts that exceed their baseline. Heavy
users are therefore not flagged for a single glitch, and every score can be broken down by signal.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from fareflow.functions.clock import service_date
from fareflow.functions.geo import is_valid_position
from fareflow.operators.numbering import number_rows
from fareflow.plans.histories import with_adjacent_card_taps, read_card_taps
from fareflow.plans.revenue import exceeds_max_speed, movement_since_previous
from fareflow.plans.taps import CARD_COLUMN, TIME_COLUMN
from fareflow.scratch import materialize

PASSBACK_SECONDS = 300

# Maps each signal to its exposure column, the denominator of its rate.
MISUSE_SIGNALS = {
    "impossible_moves": "taps",
    "balance_losses": "taps",
    "balance_gains": "taps",
    "wrong_deductions": "taps",
    "passbacks": "taps",
    "taps": "active_days",
}


def count_misuse_signals(taps: DataFrame) -> DataFrame:
    """Count taps, active days and occurrences of each misuse signal per card."""
    lag_cols = [
        TIME_COLUMN,
        "latitude",
        "longitude",
        "balance_after_int",
        "gate_in_boo",
        "place",
    ]
    history = with_adjacent_card_taps(taps, previous=lag_cols)
    previous = col("previous")
    has_position = is_valid_position(col("latitude"), col("longitude"))
    has_previous_position = is_valid_position(
        previous["latitude"], previous["longitude"]
    )
    balance_delta = col("balance_before_int") - previous["balance_after_int"]
    deducted = col("balance_before_int") - col("balance_after_int")
    same_place = previous["place"] == col("place")
    is_reentry = previous["gate_in_boo"] & col("gate_in_boo") & same_place
    events = {
        "active_days": ~service_date(previous[TIME_COLUMN]).eqNullSafe(col("tanggal")),
        "impossible_moves": has_position & has_previous_position & exceeds_max_speed(),
        "balance_losses": balance_delta < 0,
        "balance_gains": balance_delta > 0,
        "wrong_deductions": deducted != col("fare_int"),
        "passbacks": is_reentry & (col("seconds") <= PASSBACK_SECONDS),
    }
    return (
        history.withColumns(movement_since_previous())
        .groupBy(CARD_COLUMN)
        .agg(
            count("*").alias("taps"),
            *[count_if(condition).alias(name) for name, condition in events.items()],
        )
    )


def _anomaly_score(observed: Column, expected: Column) -> Column:
    log_likelihood_ratio = observed * log(try_divide(observed, expected)) - (
        observed - expected
    )
    return when(observed > expected, log_likelihood_ratio).otherwise(0.0)


def rank_by_anomaly_score(cards: DataFrame) -> DataFrame:
    """Add ``score``, its top contributing signal (``main_sign``), and ``rank`` by descending score.

    Baseline rates weight all cards equally, so that a single shared card cannot dominate them.
    """
    cards = materialize(cards)
    rates = cards.agg(
        *[
            avg(col(signal) / col(exposure))
            for signal, exposure in MISUSE_SIGNALS.items()
        ]
    ).first()
    signal_scores = {
        signal: _anomaly_score(col(signal), col(exposure) * (rate or 0.0))
        for (signal, exposure), rate in zip(MISUSE_SIGNALS.items(), rates)
    }
    score_structs = [
        struct(signal_scores[signal].alias("part"), lit(signal).alias("sign"))
        for signal in MISUSE_SIGNALS
    ]
    scored = cards.withColumn(
        "score", F.round(sum(signal_scores.values()), 6)
    ).withColumn("main_sign", when(col("score") > 0, greatest(*score_structs)["sign"]))
    return number_rows(scored, [desc("score"), CARD_COLUMN], "rank")


def score_card_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cards by how anomalous their travel and balances are."""
    return rank_by_anomaly_score(count_misuse_signals(read_card_taps(spark, data_dir)))
