"""Predict the lapse (churn) risk of recently active cards.

A logistic regression is trained on the latest two-week period with a known outcome. Features come
from the two weeks before that period, and the label is whether the card had no taps during it.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_and,
    call_function,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from fareflow.functions.clock import is_weekend
from fareflow.plans.taps import CARD_COLUMN, read_taps, filter_rider_taps
from fareflow.scratch import materialize

SCORING_DATE = date(2026, 3, 23)
ACTIVITY_WINDOW_DAYS = 14


def build_card_snapshots(taps: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build features (``signs``) and a label per ``cutoff`` and card active in the prior two weeks.

    Only the label, ``lapsed``, uses taps on or after the cutoff.
    """
    days_ago = datediff("cutoff", "tanggal")
    is_past = days_ago > 0
    day_bit = when(is_past, call_function("shiftleft", lit(1), days_ago - 1))
    cards = (
        filter_rider_taps(taps)
        .withColumn("cutoff", explode(lit(cutoffs)))
        .filter(days_ago.between(1 - ACTIVITY_WINDOW_DAYS, ACTIVITY_WINDOW_DAYS))
        .groupBy("cutoff", CARD_COLUMN)
        .agg(
            count_if(is_past).alias("recent_taps"),
            bool_and(is_past).alias("lapsed"),
            F.min(when(is_past, days_ago - 1)).alias("idle"),
            F.max(days_ago).alias("known_for"),
            bit_or(day_bit).alias("days"),
            count_if(is_past & is_weekend(col("tanggal"))).alias("weekend_taps"),
        )
        .filter(col("recent_taps") > 0)
    )
    active_days = bit_count("days")
    idle_days = col("idle")
    missed_days = idle_days * active_days / (col("known_for") - idle_days + 1)
    features = array(
        idle_days,
        log1p(missed_days),
        log(active_days),
        bit_count(col("days") % 2**7),
        log("recent_taps"),
        col("weekend_taps") / col("recent_taps"),
    )
    return cards.select(
        "cutoff", CARD_COLUMN, "recent_taps", "lapsed", features.alias("signs")
    )


def score_lapse(taps: DataFrame, scoring_date: date) -> DataFrame:
    """Score the two-week lapse ``risk`` of cards active in the 14 days before ``scoring_date``."""
    training_cutoff = scoring_date - timedelta(ACTIVITY_WINDOW_DAYS)
    snapshots = materialize(
        build_card_snapshots(taps, [training_cutoff, scoring_date])
    ).withColumns(
        {
            "features": array_to_vector(col("signs")),
            "label": col("lapsed").cast("double"),
        }
    )
    training, scored = (
        snapshots.filter(col("cutoff") == day)
        for day in (training_cutoff, scoring_date)
    )
    card_count, lapse_count = training.agg(count("*"), count_if("lapsed")).first()
    if 0 < lapse_count < card_count:
        scored = (
            LogisticRegression(regParam=0.01, tol=1e-4).fit(training).transform(scored)
        )
        risk = vector_to_array(col("probability"))[1]
    else:
        risk = lit((lapse_count + 1) / (card_count + 2))
    return scored.select(CARD_COLUMN, "recent_taps", "lapsed", risk.alias("risk"))


def predict_card_lapse(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Score recently active cards by the risk that they stop travelling for two weeks."""
    return score_lapse(read_taps(spark, data_dir), scoring_date)
