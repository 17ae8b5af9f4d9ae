"""Ordered tap history per card, with skew handling.

Most cards have few taps and need only a single window. A hot key, such as a shared staff card or a
default card number, may account for a third of all taps, even with identical timestamps if a clock
is frozen. Only these hot cards are split into buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, struct

from fareflow.functions.clock import time_slot
from fareflow.operators.combine import union_all
from fareflow.operators.sequences import BUCKET_DURATION, hot_values, with_lag_lead
from fareflow.plans.taps import (
    CARD_COLUMN,
    TAP_ORDER,
    TIME_COLUMN,
    get_accepted_taps,
    read_staged_taps,
    filter_rider_taps,
)
from fareflow.schemas import Feed

LINE_BLOCK_BITS = 13

_HOT_CARD_COLUMN = "is_busy_card"


def _flag_hot_cards(taps: DataFrame, sample_source: DataFrame) -> DataFrame:
    hot_cards = hot_values(sample_source, CARD_COLUMN)
    return taps.select(
        "*",
        col(CARD_COLUMN)
        .isin(hot_cards)
        .alias(_HOT_CARD_COLUMN, metadata={"cards": len(hot_cards)}),
    )


def read_card_taps(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    """Read accepted taps and flag hot cards, which are cheapest to detect before deduplication."""
    staged_taps = read_staged_taps(spark, data_dir, *feeds)
    return _flag_hot_cards(get_accepted_taps(staged_taps), staged_taps)


def with_hot_card_flag(taps: DataFrame, *sources: DataFrame) -> DataFrame:
    """Flag hot cards by sampling the upstream ``sources``, without evaluating ``taps``."""
    return _flag_hot_cards(taps, union_all(df.select(CARD_COLUMN) for df in sources))


def with_adjacent_card_taps(taps: DataFrame, *extra_keys: str, **kwargs) -> DataFrame:
    """Apply ``with_lag_lead`` to taps partitioned by card and ``extra_keys``.

    Taps without a card or timestamp are dropped. Input not already flagged by ``read_card_taps``
    or ``with_hot_card_flag`` is first sampled for hot cards.
    """
    flagged_taps = filter_rider_taps(
        taps if _HOT_CARD_COLUMN in taps.columns else _flag_hot_cards(taps, taps)
    )
    keys = [CARD_COLUMN, *extra_keys]
    if flagged_taps.schema[_HOT_CARD_COLUMN].metadata.get("cards") == 0:
        return with_lag_lead(flagged_taps, keys, TAP_ORDER, slices=[], **kwargs)
    line_block = shiftright("line_no", LINE_BLOCK_BITS).alias("lines")
    buckets = [
        struct(TIME_COLUMN, "feed", line_block),
        time_slot(col(TIME_COLUMN), BUCKET_DURATION),
    ]
    return with_lag_lead(
        flagged_taps,
        keys,
        TAP_ORDER,
        slices=buckets,
        hot=col(_HOT_CARD_COLUMN),
        **kwargs
    )
