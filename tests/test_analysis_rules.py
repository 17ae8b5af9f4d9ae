"""Boundary tests for the analysis business rules, with hand-computed expected results."""

from datetime import date, timedelta

import numpy as np
import pytest

from fareflow.plans.demand import detect_demand_anomalies
from fareflow.plans.feed_health import summarize_upload_lags, detect_clock_faults
from fareflow.plans.fleet import infer_missing_routes
from fareflow.plans.lookups import get_dated_assignments
from fareflow.plans.revenue import compute_settlement
from fareflow.plans.riders import compute_cohort_retention
from fareflow.plans.trips import build_journeys, count_transfers, infer_destinations
from fareflow.schemas import ASSIGNMENTS, LOOKUPS
from tests.builders import DAY, accepted, at, frame, tap
from tests.compare import rows

ONE_MICROSECOND = timedelta(microseconds=1)


def assignments(spark, *records):
    return get_dated_assignments(frame(spark, LOOKUPS[ASSIGNMENTS], records))


def test_journey_allows_gap_of_45_minutes_before_entry_and_3_hours_before_exit(spark):
    halte_taps = [
        tap(1, time=at("06:00")),
        tap(2, time=at("09:00"), entry=False, fare=0),
        tap(3, time=at("10:30") + ONE_MICROSECOND, fare=None),
        tap(4, time=at("13:30") + 2 * ONE_MICROSECOND, entry=False, fare=-100),
    ]
    journeys_df = build_journeys(
        accepted(spark, [tap(1, time=at("09:45"), fare=500)], halte_taps)
    )
    assert rows(journeys_df) == [
        ("0001", 1, at("06:00"), at("09:45"), 3, 1, 1, 4000),
        ("0001", 2, *[at("10:30") + ONE_MICROSECOND] * 2, 1, 0, 1, 0),
        ("0001", 3, *[at("13:30") + 2 * ONE_MICROSECOND] * 2, 1, 0, 0, -100),
    ]


def test_journey_breaks_timestamp_ties_by_bus_feed_then_lowest_line(spark):
    at_ten = {"time": at("10:00")}
    halte_taps = [tap(n, card=card) for n, card in enumerate("abc")]
    halte_taps += [tap(3, card="a", **at_ten), tap(4, card="b", entry=False, **at_ten)]
    halte_taps += [
        tap(2**62, card="c", **at_ten),
        tap(-(2**62), card="c", entry=False, **at_ten),
    ]
    bus_taps = [tap(2**62, card="a", entry=False, **at_ten), tap(9, card="b", **at_ten)]
    actual = rows(
        build_journeys(accepted(spark, bus_taps, halte_taps)), "card_number_var", "taps"
    )
    assert actual == [("a", 3), ("b", 1), ("b", 2), ("c", 3)]


def test_transfer_requires_feed_change_within_45_minutes(spark):
    bus_taps = [tap(n, card=card, entry=False) for n, card in enumerate("abcd")]
    bus_taps += [tap(5, card="d", time=at("08:01")), tap(6, card="e", time=at("08:10"))]
    halte_taps = [
        tap(1, card="a", time=at("08:45")),
        tap(2, card="b", time=at("08:45") + ONE_MICROSECOND),
        tap(3, card="c", time=at("08:15")),
        tap(4, card="e", entry=False),
    ]
    assignments_df = assignments(spark, ("3/2/2026", "AB1", "7"))
    assert rows(
        count_transfers(accepted(spark, bus_taps, halte_taps), assignments_df)
    ) == [
        ("7", "Quay", "to_bus", 1, 600.0),
        ("7", "Quay", "to_shelter", 2, 1800.0),
    ]


def test_infers_missing_exit_from_next_entry_or_first_entry_of_day(spark):
    halte_taps = [
        tap(1, time=at("06:00"), shelter="Home"),
        tap(2, time=at("09:00"), shelter="Work", entry=False),
        tap(3, time=at("12:00"), shelter="Work"),
        tap(4, time=at("15:00") + ONE_MICROSECOND, shelter="Late", entry=False),
        tap(5, time=at("23:59:59"), shelter="Shop"),
        tap(6, time=at("00:00", DAY + timedelta(1)), shelter="Park"),
    ]
    assert rows(infer_destinations(accepted(spark, halte=halte_taps))) == [
        (3, "0001", "Work", "Shop", "next_entry"),
        (5, "0001", "Shop", "Home", "first_entry"),
        (6, "0001", "Park", None, "unresolved"),
    ]


def test_retention_weeks_begin_on_monday(spark):
    monday = DAY + timedelta(7)
    times = [
        at("00:00", monday) - ONE_MICROSECOND,
        at("00:00", monday),
        at("08:00", DAY + timedelta(21)),
    ]
    taps = [tap(n, card="a", time=time) for n, time in enumerate(times)]
    taps += [
        tap(3, card="b"),
        tap(4, card="b"),
        tap(5, card="c", time=times[1]),
        tap(6, card=None),
    ]
    assert rows(compute_cohort_retention(accepted(spark, taps))) == [
        (DAY, 0, 2, 2, 1.0),
        (DAY, 1, 1, 2, 0.5),
        (DAY, 3, 1, 2, 0.5),
        (monday, 0, 1, 1, 1.0),
    ]


def test_tap_inserted_exactly_at_7am_cutoff_is_not_late(spark):
    cutoff = at("07:00", DAY + timedelta(1))
    insert_times = [
        at("08:00") - ONE_MICROSECOND,
        at("08:00"),
        cutoff,
        cutoff + ONE_MICROSECOND,
        None,
    ]
    taps = accepted(
        spark, [tap(n, insert_on_dtm=time) for n, time in enumerate(insert_times)]
    )
    assert rows(summarize_upload_lags(taps)) == [
        ("bus", DAY, 4, 0, 82_800, 82_800, 1, 1)
    ]


def test_assignment_is_forward_filled_for_up_to_seven_days(spark):
    days_by_bus = {
        "AB1": ["2/23"],
        "AB2": ["2/22", "3/3"],
        "AB3": ["2/27", "3/1"],
        "AB4": ["3/2"],
    }
    assignment_records = [
        (f"{day}/2026", bus, day) for bus in days_by_bus for day in days_by_bus[bus]
    ]
    taps = accepted(spark, [tap(n, vehicle=bus) for n, bus in enumerate(days_by_bus)])
    routes_df = infer_missing_routes(taps, assignments(spark, *assignment_records))
    assert rows(routes_df, "vehicle_id", "source_date", "route_code") == [
        ("AB-001", date(2026, 2, 23), "2/23"),
        ("AB-002", None, None),
        ("AB-003", date(2026, 3, 1), "3/1"),
    ]


def test_settlement_rollup_counts_distinct_cards_at_every_level(spark):
    march, april = date(2026, 3, 1), date(2026, 4, 1)
    bus_taps = [
        tap(1, time=at("00:00", april) - ONE_MICROSECOND, free_service_boo=False),
        tap(2, time=None),
    ]
    halte_taps = [tap(1, time=at("00:00", april), card_type=None, fare=-500)]
    assert rows(compute_settlement(accepted(spark, bus_taps, halte_taps))) == [
        (0, None, None, None, 2, 1, 1, 3000),
        (1, march, None, None, 1, 0, 1, 3500),
        (1, april, None, None, 1, 1, 1, -500),
        (2, march, "bus", None, 1, 0, 1, 3500),
        (2, april, "halte", None, 1, 1, 1, -500),
        (3, march, "bus", "Pass", 1, 0, 1, 3500),
        (3, april, "halte", "UNKNOWN", 1, 1, 1, -500),
    ]


def test_flags_clock_skew_over_five_minutes_ahead_or_thirty_days_behind(spark):
    upper_bound = at("08:05")
    lower_bound = at("08:00", DAY - timedelta(30))
    times = [
        upper_bound,
        upper_bound + ONE_MICROSECOND,
        lower_bound,
        lower_bound - ONE_MICROSECOND,
    ]
    taps = [
        tap(n, time=time, fare=n, insert_on_dtm=at("08:00"))
        for n, time in enumerate(times)
    ]
    assert rows(detect_clock_faults(accepted(spark, taps))) == [
        ("bus", "UNKNOWN", "AB-001", DAY, "fast", 1, 1),
        ("bus", "UNKNOWN", "AB-001", DAY, "reset", 1, 3),
    ]


@pytest.mark.parametrize("volume", [1, 1000])
def test_demand_anomalies_are_independent_of_volume(spark, volume):
    rng = np.random.default_rng(5)
    baselines = {"Arena": 100, "Depot": 60, "Lane": 6} | {
        f"Stop {n}": 80 for n in range(9)
    }
    holiday, event, outage = (DAY + timedelta(days) for days in (24, 26, 29))
    anomaly_factors = {(holiday, name): 0.5 for name in baselines} | {
        (event, "Arena"): 2,
        (outage, "Depot"): 0,
    }
    counts = [
        (
            day,
            name,
            round(
                volume
                * baseline
                * anomaly_factors.get((day, name), 1)
                * rng.uniform(0.95, 1.05)
            ),
        )
        for day in (DAY + timedelta(days) for days in range(42))
        for name, baseline in baselines.items()
    ]
    entries_df = frame(spark, "tanggal date, shelter_name string, entries long", counts)
    anomalies_df = detect_demand_anomalies(entries_df.filter("entries > 0"))
    assert rows(anomalies_df, "tanggal", "shelter_name", "cause") == [
        (day, name, "network" if day == holiday else "shelter")
        for day, name in sorted(anomaly_factors)
    ]
