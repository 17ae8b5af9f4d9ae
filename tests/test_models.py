"""Test model accuracy on held-out data and check for data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from fareflow.models import durations, forecast, lapse, misuse, segments, vehicle_routes
from fareflow.models.bus_runs import reconstruct_bus_runs, reconstruct_runs
from fareflow.plans.lookups import get_dated_assignments, read_assignments
from fareflow.plans.taps import CARD_COLUMN, read_taps
from fareflow.plans.trips import network_trips
from fareflow.schemas import ASSIGNMENTS, BUS, CORRIDORS, HALTE, LOOKUPS, ROUTES
from fareflow.sources.tables import read_table
from tests.builders import DAY, accepted, at, frame, tap
from tests.compare import rows, get_sql_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def any_dir(request) -> str:
    """Return the realistic or edge-case data directory; both must produce well-formed results."""
    return request.getfixturevalue(request.param)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(rows(df), columns=df.columns)


def test_forecast_beats_seasonal_naive_baseline(spark, any_dir):
    result = to_pandas(forecast.forecast_hourly_entries(spark, any_dir))
    counts = {
        (name, hour): count
        for name, hour, count in get_sql_rows("hourly_entries", any_dir)
    }
    keys = list(zip(result.shelter_name, result.hour_start))
    assert len(set(keys)) == len(keys) == 168 * result.shelter_name.nunique()
    assert list(result.actual) == [counts.get(key, 0) for key in keys]
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    if result.actual.sum() >= 500:
        last_week = [counts.get((name, hour - timedelta(7)), 0) for name, hour in keys]
        squared_error = ((result.actual - result.forecast) ** 2).sum()
        assert squared_error <= 0.7 * ((result.actual - last_week) ** 2).sum()
        assert squared_error < (result.actual**2).sum()


def test_forecast_has_no_leakage_from_forecast_week(spark, small_dir):
    taps_df = read_taps(spark, small_dir, HALTE)
    corridors_df = read_table(spark, small_dir, CORRIDORS)
    start = forecast.FORECAST_START
    full, truncated = (
        to_pandas(forecast.forecast_week(input_df, corridors_df, start)).forecast
        for input_df in (taps_df, taps_df.where(col("tanggal") < start))
    )
    assert full.sum() > 0 and np.allclose(full, truncated)


def test_forecast_uses_old_taps_but_excludes_clock_resets(spark):
    old, recent, reset = (at("08:00", DAY - timedelta(days)) for days in (364, 7, 9555))
    taps = [tap(n, time=old, shelter="Old", insert_on_dtm=old) for n in range(40)]
    taps += [tap(n, time=recent, shelter="Recent") for n in range(40, 80)]
    taps += [tap(80, time=reset, shelter="Reset", insert_on_dtm=recent)]
    corridors_df = frame(
        spark, LOOKUPS[CORRIDORS], [(name,) for name in ("Old", "Recent", "Reset")]
    )
    forecast_df = forecast.forecast_week(accepted(spark, halte=taps), corridors_df, DAY)
    totals = dict(rows(forecast_df.groupBy("shelter_name").sum("forecast")))
    assert totals["Recent"] > totals["Old"] > 5 and totals["Reset"] == 0


def test_segments_are_compact_and_assign_cards_to_nearest_centroid(spark, any_dir):
    result = to_pandas(segments.segment_riders(spark, any_dir))
    features = result.iloc[:, 1:5]
    assert np.allclose(
        features, [row[1:] for row in get_sql_rows("travel_habits", any_dir)]
    )
    assert set(result.segment) == set(range(5))
    centroids = features.groupby(result.segment).mean().to_numpy()
    sq_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.45 * ((features - features.mean()) ** 2).sum().sum()
    )


def test_cards_with_identical_features_share_a_segment(spark):
    taps_df = accepted(spark, [tap(n, card=f"card {n % 3}") for n in range(14)])
    assert rows(
        segments.assign_segments(segments.travel_habits(taps_df)), "segment"
    ) == [(0,), (0,)]


def test_lapse_risk_meets_auc_threshold(spark, any_dir):
    result = to_pandas(lapse.predict_card_lapse(spark, any_dir))
    expected = get_sql_rows("card_lapses", any_dir)
    assert list(zip(result[CARD_COLUMN], result.recent_taps, result.lapsed)) == expected
    assert result.risk.between(0, 1).all()
    n_lapsed = result.lapsed.sum()
    n_retained = (~result.lapsed).sum()
    if min(n_lapsed, n_retained) >= 50:
        u_statistic = (
            result.risk.rank()[result.lapsed].sum() - n_lapsed * (n_lapsed + 1) / 2
        )
        assert u_statistic / (n_lapsed * n_retained) >= 0.7


def test_lapse_risk_has_no_leakage_from_prediction_window(spark, medium_dir):
    taps_df = read_taps(spark, medium_dir)
    scoring_date = lapse.SCORING_DATE
    full, truncated = (
        to_pandas(lapse.score_lapse(input_df, scoring_date)).risk
        for input_df in (taps_df, taps_df.where(col("tanggal") < scoring_date))
    )
    assert np.allclose(full, truncated, atol=1e-6)


def test_route_classifier_is_accurate_on_held_out_days(spark, any_dir):
    result = to_pandas(vehicle_routes.infer_vehicle_routes(spark, any_dir))
    expected = get_sql_rows("located_vehicle_days", any_dir)
    assert (
        list(zip(result.tanggal, result.vehicle_id, result.assigned_route)) == expected
    )
    is_held_out = result.tanggal >= vehicle_routes.TRAINING_ENDS
    training_routes = set(result.assigned_route[~is_held_out].dropna())
    assert set(result.predicted_route) <= training_routes
    held_out = result[is_held_out & result.assigned_route.isin(training_routes)]
    assert (
        len(held_out) < 50
        or (held_out.assigned_route == held_out.predicted_route).mean() >= 0.9
    )


def test_route_classifier_has_no_leakage_from_held_out_assignments(spark, small_dir):
    taps_df = read_taps(spark, small_dir, BUS)
    assignments_df = read_assignments(spark, small_dir)
    cutoff = vehicle_routes.TRAINING_ENDS
    full, truncated = (
        rows(
            vehicle_routes.classify_vehicle_days(taps_df, input_df, cutoff).drop(
                "assigned_route"
            )
        )
        for input_df in (assignments_df, assignments_df.where(col("tanggal") < cutoff))
    )
    assert full == truncated
    untrained_df = vehicle_routes.classify_vehicle_days(
        taps_df, assignments_df, date(2001, 1, 1)
    )
    assert set(rows(untrained_df, "predicted_route")) == {(None,)}


def test_route_classifier_ignores_unseen_cells_and_falls_back_to_most_common_route(
    spark,
):
    stops = {"AB 1": [1], "AB 2": [1], "AB 3": [2], "AB 4": [2, 8, 9], "AB 5": [8, 9]}
    visits = [(vehicle, stop) for vehicle in stops for stop in stops[vehicle]]
    taps = [
        tap(line_no, vehicle=vehicle, lat=1.0, lon=stop / 100)
        for line_no, (vehicle, stop) in enumerate(visits)
    ]
    assignments = [
        ("3/2/2026", "AB1", "A"),
        ("3/2/2026", "AB2", "A"),
        ("3/2/2026", "AB3", "B"),
    ]
    assignments_df = get_dated_assignments(
        frame(spark, LOOKUPS[ASSIGNMENTS], assignments)
    )
    cutoff = DAY + timedelta(1)
    result_df = vehicle_routes.classify_vehicle_days(
        accepted(spark, taps), assignments_df, cutoff
    )
    assert list(to_pandas(result_df).predicted_route) == ["A", "A", "B", "B", "A"]
    assert (
        rows(
            vehicle_routes.classify_vehicle_days(
                accepted(spark), assignments_df, cutoff
            )
        )
        == []
    )


def test_predicted_durations_beat_median_baseline(spark, any_dir):
    result_df = durations.predict_trip_duration(spark, any_dir)
    assert rows(result_df.drop("predicted_seconds")) == get_sql_rows(
        "held_out_trips", any_dir
    )
    result = to_pandas(result_df)
    assert result.predicted_seconds.between(0, 10_800).all()
    if len(result) >= 300:
        trips = get_sql_rows("network_trips", any_dir, "exit_time", "seconds")
        median = np.median(
            [secs for end, secs in trips if end.date() < durations.TRAINING_CUTOFF]
        )
        mae = (result.actual_seconds - result.predicted_seconds).abs().mean()
        assert mae <= 0.5 * (result.actual_seconds - median).abs().mean()


def test_predicted_durations_have_no_leakage_from_trip_outcomes(spark, small_dir):
    corridors_df = read_table(spark, small_dir, CORRIDORS)
    trips_df = network_trips(
        read_taps(spark, small_dir, HALTE), corridors_df, "latitude", "longitude"
    )
    is_train = col("exit_time").cast("date") < durations.TRAINING_CUTOFF
    outcome_cols = ("seconds", "latitude")
    masked_df = trips_df.withColumns(
        {name: when(is_train, col(name)) for name in outcome_cols}
    )
    full, masked = (
        to_pandas(
            durations.backtest_durations(df, durations.TRAINING_CUTOFF)
        ).predicted_seconds
        for df in (trips_df, masked_df)
    )
    assert np.allclose(full, masked)


def build_commuter_taps(
    card: str, first_line: int, lat: float = -6.2, balance: int = 10**6
) -> list[dict]:
    """Build two paid entry taps per day for ten days, with a consistent running balance."""
    times = [
        at(time, DAY + timedelta(day))
        for day in range(10)
        for time in ("08:00", "17:00")
    ]
    return [
        tap(
            first_line + n,
            card=card,
            time=time,
            lat=lat,
            lon=106.8,
            shelter=f"stop at {lat}",
        )
        | {
            "balance_before_int": balance - 3500 * n,
            "balance_after_int": balance - 3500 * (n + 1),
        }
        for n, time in enumerate(times)
    ]


def test_cloned_and_tampered_cards_rank_highest_with_expected_signal(spark):
    normal = [
        row for n in range(40) for row in build_commuter_taps(f"card {n:02}", 100 * n)
    ]
    cloned = build_commuter_taps("clone", 5000) + build_commuter_taps(
        "clone", 5100, lat=-6.5, balance=500_000
    )
    tampered = [
        row | {"fare_int": 7000} for row in build_commuter_taps("tampered", 5200)
    ]
    signals_df = misuse.count_misuse_signals(
        accepted(spark, halte=normal + cloned + tampered)
    )
    ranked = rows(
        misuse.rank_by_anomaly_score(signals_df),
        "rank",
        CARD_COLUMN,
        "main_sign",
        "score",
    )
    assert ranked[0][:3] == (1, "clone", "impossible_moves")
    assert ranked[1][:3] == (2, "tampered", "wrong_deductions")
    assert [(row[0], *row[2:]) for row in ranked[2:]] == [
        (n, None, 0.0) for n in range(3, 43)
    ]


def test_every_card_has_unique_rank_and_finite_score(spark, awkward_dir):
    profile_cols = CARD_COLUMN, "taps", "active_days"
    ranked = rows(
        misuse.score_card_misuse(spark, awkward_dir), "rank", "score", *profile_cols
    )
    cards = get_sql_rows("card_profiles", awkward_dir, *profile_cols)
    assert sorted(row[2:] for row in ranked) == cards
    assert [row[0] for row in ranked] == list(range(1, len(cards) + 1))
    scores = [row[1] for row in ranked]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))


# A U-shaped route whose terminals are closer together than any pair of consecutive stops.
U_SHAPED_ROUTE = [
    (-6.2002 + lat_offset, 106.8002 + lon_offset)
    for lat_offset, lon_offset in [
        (0, 0),
        (0.01, 0),
        (0.02, 0.002),
        (0.01, 0.008),
        (0, 0.005),
    ]
]


def build_timetable_taps() -> list[dict]:
    """Build taps for two shuttling buses: 10 min headway, 4 min between stops, 6 min layover."""
    taps = []
    for bus in (0, 1):
        for run in range(4):
            for step, (lat, lon) in enumerate(U_SHAPED_ROUTE[:: -1 if run % 2 else 1]):
                time = at("06:00") + timedelta(minutes=10 * bus + 22 * run + 4 * step)
                n_riders = 0 if (bus, run, step) == (1, 2, 0) else 2
                for rider in range(n_riders):
                    fields = {
                        "time": time + timedelta(seconds=5 * rider),
                        "entry": rider == 0,
                    }
                    taps.append(
                        tap(len(taps), vehicle=f"AB{bus}", lat=lat, lon=lon, **fields)
                    )
    return [
        *taps,
        tap(900, lat=-7.0, lon=106.0),
        tap(901, lat=0.0, lon=0.0),
        tap(902, time=None),
    ]


def test_reconstructs_stop_order_runs_and_headways_of_known_timetable(spark):
    assignments_df = frame(
        spark, LOOKUPS[ASSIGNMENTS], [("3/2/2026", f"AB{n}", "U") for n in (0, 1, 1)]
    )
    routes_df = frame(spark, LOOKUPS[ROUTES], [("U", "Loop"), ("U", None)])
    lookups = get_dated_assignments(assignments_df), routes_df
    unassigned = tap(903, vehicle="XY1", lat=-7.0, lon=106.0)
    result_df = reconstruct_runs(
        accepted(spark, [*build_timetable_taps(), unassigned]), *lookups
    )
    reasons = rows(result_df.where("outcome != 'visit'"), "outcome", "boardings")
    assert reasons == [
        ("no_position", 1),
        ("no_route", 1),
        ("no_time", 1),
        ("off_route", 1),
    ]
    visits = result_df.where("outcome = 'visit'").toArrow()
    assert len(visits) == 39 and set(rows(visits, "boardings", "alightings")) == {
        (1, 1)
    }
    stops = sorted(set(rows(visits, "stop_no", "latitude", "longitude")))
    assert np.allclose([stop[1:] for stop in stops], U_SHAPED_ROUTE)
    runs = set(
        rows(
            visits,
            "vehicle_id",
            "run_no",
            "direction",
            "departed_at",
            "headway_seconds",
        )
    )
    assert runs == {
        (
            f"AB-00{bus}",
            run + 1,
            "inbound" if run % 2 else "outbound",
            at("06:00") + timedelta(minutes=10 * bus + 22 * run),
            600 if bus else 2040 if run > 1 else None,
        )
        for bus in (0, 1)
        for run in range(4)
    }


def test_reconstructs_curved_route_with_gps_noise_and_low_ridership_stop(spark):
    rng = np.random.default_rng(2)
    low_ridership_stop = 13
    taps = []
    angles = np.linspace(0, 1.5 * math.pi, 20)
    stop_coords = np.column_stack(
        [-6.2 - 0.02 * np.cos(angles), 106.8 + 0.02 * np.sin(angles)]
    )
    for bus, run, step in np.ndindex(10, 12, 20):
        stop = 19 - step if run % 2 else step
        n_riders = (
            int(run == 3 and bus < 5) if stop == low_ridership_stop else rng.poisson(2)
        )
        scheduled_time = at("05:00") + timedelta(minutes=5 * bus + 50 * run + 2 * step)
        time = scheduled_time + timedelta(seconds=rng.normal(0, 8))
        for _ in range(n_riders):
            is_outlier = stop != low_ridership_stop and rng.random() < 0.03
            lat, lon = stop_coords[stop] + rng.normal(
                0, 0.05 if is_outlier else 0.0002, 2
            )
            taps.append(tap(len(taps), vehicle=f"AB{bus}", time=time, lat=lat, lon=lon))
    assignments_df = frame(
        spark, LOOKUPS[ASSIGNMENTS], [("3/2/2026", f"AB{n}", "C") for n in range(10)]
    )
    lookups = get_dated_assignments(assignments_df), frame(spark, LOOKUPS[ROUTES], [])
    result = to_pandas(reconstruct_runs(accepted(spark, taps), *lookups))

    visits = result[result.outcome == "visit"]
    stops = (
        visits[["stop_no", "latitude", "longitude"]]
        .drop_duplicates()
        .sort_values("stop_no")
    )
    assert np.allclose(
        stops[["latitude", "longitude"]], stop_coords, rtol=0, atol=0.0004
    )
    assert visits.groupby(["vehicle_id", "run_no"]).ngroups == 10 * 12
    assert result.boardings.sum() == len(taps) > 500 * 5
    assert visits.boardings.sum() > 0.96 * len(taps)


def test_stop_sequence_is_monotonic_within_each_run(spark, any_dir):
    visits = to_pandas(reconstruct_bus_runs(spark, any_dir)).sort_values("arrived_at")
    assert (visits.outcome == "visit").any()
    assert (visits.boardings + visits.alightings).sum() == read_taps(
        spark, any_dir, BUS
    ).count()
    for (*_, direction), run in visits.groupby(
        ["tanggal", "vehicle_id", "run_no", "direction"]
    ):
        assert list(run.stop_no) == sorted(
            set(run.stop_no), reverse=direction == "inbound"
        )
