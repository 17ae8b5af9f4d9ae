"""Tests that approximate and sampled results stay within their documented error bounds."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, when

from fareflow.plans import sketches
from fareflow.plans.riders import sample_by_card, sample_card_panel
from fareflow.plans.taps import CARD_COLUMN, read_taps
from fareflow.schemas import CORRIDORS, HALTE, LOOKUPS
from fareflow.sources.tables import read_table
from tests.builders import frame
from tests.compare import rows

LARGE_ROW_COUNT = 300_000


@pytest.fixture(scope="module")
def many_taps(spark):
    """Enough taps to saturate every sketch. Card n uses shelter n % 2; half the cards use both."""
    return spark.range(LARGE_ROW_COUNT).selectExpr(
        "'bus' AS feed",
        f"cast(id % {LARGE_ROW_COUNT * 2 // 3} AS string) AS {CARD_COLUMN}",
        f"cast((id + id div {LARGE_ROW_COUNT * 2 // 3}) % 2 AS string) AS shelter_name",
        "shelter_name AS shelter_name_var",
        f"date_add(date'2026-03-02', cast(id * 6 div {LARGE_ROW_COUNT} AS int)) AS tanggal",
        "cast(tanggal AS timestamp_ntz) AS waktu_transaksi",
        "true AS gate_in_boo",
        "'Pass' AS card_type",
        f"{2**60} + id AS balance_before_int",
        "id AS line_no",
        "0 AS fare",
    )


def test_distinct_riders_per_period(spark, awkward_dir):
    cards_by_key = defaultdict(list)
    for shelter, day, card in rows(
        read_taps(spark, awkward_dir, HALTE), "place", "tanggal", CARD_COLUMN
    ):
        if day is not None and card is not None:
            week_start = day - timedelta(day.weekday())
            period_starts = {
                "day": day,
                "week": week_start,
                "month": day.replace(day=1),
            }
            for period in period_starts.items():
                cards_by_key["UNKNOWN" if shelter is None else shelter, *period].append(
                    card
                )
    expected = [
        (*key, len(cards), len(set(cards)))
        for key, cards in sorted(cards_by_key.items())
    ]
    assert rows(sketches.approx_distinct_riders(spark, awkward_dir)) == expected


def test_saturated_daily_sketches_are_compact_and_mergeable(many_taps):
    daily_df = sketches.build_daily_rider_sketches(many_taps)
    assert daily_df.agg(F.max(length("riders"))).first()[0] < 20_000
    weekly = rows(
        sketches.estimate_riders_per_period(daily_df).filter("period = 'week'"), "cards"
    )
    assert [cards for (cards,) in weekly] == pytest.approx(
        [LARGE_ROW_COUNT / 2] * 2, rel=0.05
    )


def test_corridor_overlap(spark, awkward_dir):
    taps = rows(
        read_taps(spark, awkward_dir, HALTE).dropna(subset=["place", CARD_COLUMN]),
        "place",
        CARD_COLUMN,
    )
    riders = defaultdict(set)
    for name, code, _ in rows(read_table(spark, awkward_dir, CORRIDORS)):
        riders[code] |= {card for shelter, card in taps if shelter == name}
    codes = sorted(code for code, cards in riders.items() if code is not None and cards)
    assert rows(sketches.approx_corridor_overlap(spark, awkward_dir)) == [
        (a, b, len(riders[a] | riders[b]), len(riders[a] & riders[b]))
        for a, b in combinations(codes, 2)
    ]


def test_corridor_overlap_with_saturated_sketches(spark, many_taps):
    corridors = frame(spark, LOOKUPS[CORRIDORS], [("0", 1, None), ("1", 2, None)])
    [(_, _, union_size, intersection_size)] = rows(
        sketches.estimate_corridor_overlap(many_taps, corridors)
    )
    assert [union_size, intersection_size] == pytest.approx(
        [LARGE_ROW_COUNT * 2 / 3, LARGE_ROW_COUNT / 3],
        abs=0.05 * LARGE_ROW_COUNT * 2 / 3,
    )


def assert_percentiles_within_tolerance(taps) -> None:
    balances_by_type = defaultdict(list)
    entry_taps = taps.filter("gate_in_boo AND balance_before_int IS NOT NULL")
    for card_type, balance in rows(
        entry_taps.select("card_type", "balance_before_int")
    ):
        balances_by_type[card_type].append(balance)
    actual = rows(sketches.estimate_balance_percentiles(taps))
    assert len(actual) == len(balances_by_type) * len(sketches.BALANCE_PERCENTILES)
    for card_type, percentile, entry_count, balance in actual:
        balances = balances_by_type[card_type]
        min_rank = bisect.bisect_left(balances, balance) + 1
        max_rank = bisect.bisect_right(balances, balance)
        tolerance = 0.005 * entry_count + 1
        assert entry_count == len(balances) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= entry_count * percentile / 100
            <= max_rank + tolerance
        )


def test_balance_percentiles_are_observed_values_within_rank_error(
    spark, awkward_dir, many_taps
):
    assert_percentiles_within_tolerance(read_taps(spark, awkward_dir))
    assert_percentiles_within_tolerance(many_taps)


def assert_heavy_hitters_found(taps) -> None:
    counts = Counter(rows(taps.select("feed", CARD_COLUMN).dropna()))
    totals = Counter(feed for feed, _ in counts.elements())
    actual = {
        (feed, card): rest
        for feed, card, *rest in rows(sketches.find_heavy_hitters(taps))
    }
    assert {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    } <= set(actual)
    for key, (total, estimate) in actual.items():
        assert total == totals[key[0]] and counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.001 * total


def test_heavy_hitters_above_and_below_threshold(spark, awkward_dir, many_taps):
    assert_heavy_hitters_found(read_taps(spark, awkward_dir))
    bucket = col("line_no") % 10_000
    injected_card = when(bucket < 50, "just in").when(bucket < 89, "just out")
    injected_card = injected_card.when(bucket < 3400, "hot")
    assert_heavy_hitters_found(
        many_taps.withColumn(CARD_COLUMN, coalesce(injected_card, CARD_COLUMN))
    )


def test_card_sample_is_ten_percent_and_independent_of_other_cards(many_taps):
    sampled_cards = {
        card for (card,) in rows(sample_by_card(many_taps).select(CARD_COLUMN))
    }
    card_count = LARGE_ROW_COUNT * 2 // 3
    assert abs(len(sampled_cards) - card_count / 10) <= 1.5 * math.sqrt(card_count) + 1
    subset_sample = {
        card
        for (card,) in rows(
            sample_by_card(many_taps.filter("line_no < 500")), CARD_COLUMN
        )
    }
    assert subset_sample == {card for card in sampled_cards if int(card) < 500}


def test_panel_includes_all_taps_for_sampled_cards(spark, medium_dir):
    panel = rows(sample_card_panel(spark, medium_dir))
    sampled_cards = {row[2] for row in panel}
    columns = "feed", "line_no", CARD_COLUMN, "waktu_transaksi", "fare", "gate_in_boo"
    assert sampled_cards and None not in sampled_cards
    all_taps = rows(read_taps(spark, medium_dir), *columns)
    assert panel == [row for row in all_taps if row[2] in sampled_cards]
