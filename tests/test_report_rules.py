"""Tests for the daily report business rules, with one minimal case per rule."""

from datetime import timedelta

import pytest

from fareflow.plans.attribution import attribute_taps, reconcile_revenue
from fareflow.plans.lookups import get_dated_assignments
from fareflow.plans.reports import summarize, summarize_routes, with_measures
from fareflow.schemas import ASSIGNMENTS, BY_CARD_TYPE, BY_FARE, LOOKUPS, ROUTES
from tests.builders import DAY, accepted, at, frame, tap
from tests.compare import rows

TODAY, YESTERDAY = "3/2/2026", "3/1/2026"


def lookups(spark, assignments, routes=(("1", "One"), ("2", "Two"))):
    assignments_df = get_dated_assignments(
        frame(spark, LOOKUPS[ASSIGNMENTS], assignments)
    )
    return assignments_df, frame(spark, LOOKUPS[ROUTES], routes)


def route_report(spark, bus_taps, *lookup_rows):
    taps = with_measures(accepted(spark, bus_taps, halte=[tap(1)]))
    report = summarize_routes(taps, *lookups(spark, *lookup_rows))
    return rows(report, "route_code", "route_name", "jumlah_pelanggan", "total_amount")


def test_deduplication_orders_by_line_number_not_timestamp(spark):
    duplicates = [
        tap(2, uuid="x", time=at("07:00")),
        tap(1, uuid="x", time=at("09:00")),
    ]
    assert rows(accepted(spark, duplicates), "line_no") == [(1,)]


def test_deduplication_runs_before_status_filter(spark):
    assert rows(accepted(spark, [tap(1, uuid="x", status="F"), tap(2, uuid="x")])) == []


def test_success_status_requires_exact_match(spark):
    taps = [
        tap(n, status=status) for n, status in enumerate(["S", "s", "S ", "P", None])
    ]
    assert rows(accepted(spark, taps), "line_no") == [(0,)]


def test_ids_are_not_deduplicated_across_feeds(spark):
    assert rows(accepted(spark, [tap(1)], [tap(1)]), "feed") == [("bus",), ("halte",)]


def test_customer_count_is_number_of_taps_with_non_null_card(spark):
    taps = with_measures(accepted(spark, [tap(1), tap(2), tap(3, card=None)]))
    assert rows(summarize(taps, BY_CARD_TYPE)) == [(DAY, "Pass", True, 2, 10500)]


def test_null_grouping_keys_are_filled_with_defaults(spark):
    records = [
        tap(1, fare=None, card_type=None, entry=None),
        tap(2, fare=0, card_type="UNKNOWN"),
    ]
    taps = with_measures(accepted(spark, records))
    assert rows(summarize(taps, BY_CARD_TYPE)) == [(DAY, "UNKNOWN", True, 2, 0)]
    assert rows(summarize(taps, BY_FARE)) == [(DAY, 0, True, 2, 0)]


def test_null_timestamp_taps_are_accepted_but_excluded_from_reports(spark):
    taps = with_measures(accepted(spark, [tap(1, time=None)]))
    assert taps.count() == 1
    assert rows(summarize(taps, BY_FARE)) == []


def test_date_rolls_over_at_midnight(spark):
    day_end = at("23:59:59.999999")
    taps = accepted(
        spark, [tap(1, time=day_end), tap(2, time=day_end + timedelta(microseconds=1))]
    )
    assert rows(taps, "tanggal") == [(DAY,), (DAY + timedelta(1),)]


def test_duplicate_lookup_keys_fan_out_taps(spark):
    assignments = [(TODAY, "AB1_A", "1"), (TODAY, "AB1_B", "1"), (TODAY, "ab 001", "2")]
    routes = [("1", "One"), ("1", "One"), ("2", "Two")]
    actual = route_report(spark, [tap(1)], assignments, routes)
    assert actual == [("1", "One", 4, 14000), ("2", "Two", 1, 3500)]


def test_null_vehicle_taps_match_null_vehicle_assignments(spark):
    actual = route_report(spark, [tap(1, vehicle=None)], [(TODAY, None, "1")])
    assert actual == [("1", "One", 1, 3500)]


def test_four_digit_vehicle_ids_do_not_collide(spark):
    assignments = [(TODAY, "QZV4590", "1"), (TODAY, "QZV4591", "2")]
    assert route_report(spark, [tap(1, vehicle="qzv 4591")], assignments) == [
        ("2", "Two", 1, 3500)
    ]


def test_assignments_are_not_forward_filled(spark):
    assert route_report(spark, [tap(1)], [(YESTERDAY, "AB1", "1")]) == []


def test_unparseable_assignment_date_raises_by_default(spark):
    assert route_report(spark, [tap(1)], [(None, "AB1", "1")]) == []
    with pytest.raises(Exception, match="Unreadable assignment date: pending"):
        route_report(spark, [tap(1)], [(TODAY, "AB1", "1"), ("pending", "ZZ9", None)])


def test_every_unrouted_tap_has_a_reason_and_revenue_reconciles(spark):
    bus_taps = [tap(n, vehicle=f"AB{n}", fare=10**n) for n in range(4)]
    assignments = [(TODAY, "AB1", "9"), (TODAY, "AB2", "2"), *[(TODAY, "AB3", "1")] * 2]
    lookup_dfs = lookups(spark, assignments, [("1", "One"), ("2", None)])
    outcomes = rows(
        attribute_taps(accepted(spark, bus_taps), *lookup_dfs), "line_no", "outcome"
    )
    reasons = ["no_assignment", "unknown_route", "unnamed_route", "routed", "routed"]
    assert outcomes == list(zip([0, 1, 2, 3, 3], reasons))
    reconciled_df = reconcile_revenue(
        accepted(spark, bus_taps, [tap(1, fare=50_000)]), *lookup_dfs
    )
    assert rows(reconciled_df) == [(DAY, 51_111, 50_000, 111, 1000, 2000)]
