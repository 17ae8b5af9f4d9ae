"""Test operators against brute-force reference results on random data skewed by one hot key."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    first,
    lag,
    lit,
    shiftright,
    struct,
)

from fareflow.operators.combine import join_null_safe
from fareflow.operators.dedup import count_duplicates, keep_first
from fareflow.operators.fuzzy import join_by_edit_distance
from fareflow.operators.intervals import compute_peak_overlap
from fareflow.operators.numbering import number_rows
from fareflow.operators.quantiles import exact_percentiles
from fareflow.operators.sequences import with_lag_lead
from fareflow.operators.spatial import with_connected_area, with_nearest_site
from tests.builders import at, frame
from tests.compare import rows
from tests.graph_checks import find_connected_components

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture
def events(chance):
    """Return (key, time, sequence number) rows with tied timestamps and many rows per minute."""
    keys = ["hot"] * 5 + list("abcdefghij")
    times = [
        at("23:30") + timedelta(seconds=chance.randrange(0, 5400, 15))
        for _ in range(900)
    ]
    singleton_row = ("one", times[0], -1)
    return [
        *[(chance.choice(keys), time, n) for n, time in enumerate(times)],
        singleton_row,
    ]


def build_events_df(spark, events):
    return frame(spark, "key string, time timestamp_ntz, n long", events)


def group_by_key(records) -> dict:
    groups = defaultdict(list)
    for key, *values in sorted(records):
        groups[key].append(tuple(values))
    return groups


def test_keep_first_treats_null_keys_as_equal(spark):
    df = frame(
        spark, "id string, n int", [("a", 3), ("a", 2), ("A", 9), (None, 5), (None, 4)]
    )
    assert rows(keep_first(df, ["id"], "n")) == [(None, 4), ("A", 9), ("a", 2)]
    assert rows(count_duplicates(df, ["id"])) == [(5, 3, 2)]


def test_null_safe_join_matches_null_keys(spark):
    left_df = frame(spark, "k string, a int", [(None, 1), ("", 2), ("x", 3)])
    right_df = frame(spark, "k string, b int", [(None, 7), (None, 8), ("x", 9)])
    expected = [(None, 1, 7), (None, 1, 8), ("", 2, None), ("x", 3, 9)]
    assert rows(join_null_safe(left_df, right_df, ["k"], "left")) == expected
    assert rows(join_null_safe(left_df, right_df, ["k"], "anti")) == [("", 2)]


@pytest.mark.parametrize("only_hot", [False, True])
@pytest.mark.parametrize("wrap", [False, True])
def test_with_lag_lead_matches_native_window_functions(spark, events, wrap, only_hot):
    df = build_events_df(
        spark, [*events, (None, at("01:00"), 1), (None, at("05:00"), 2)]
    )
    order_cols = ["time", "n"]
    options = {"previous": ["n"], "following": ["n"], "wrap": wrap}
    if only_hot:
        slices = [
            struct("time", shiftright("n", 6)),
            expr("struct(date(time), hour(time))"),
        ]
        options |= {"slices": slices, "hot": col("key").eqNullSafe("hot")}
    result_df = with_lag_lead(df, ["key"], order_cols, **options)
    window = Window.partitionBy("key").orderBy(*order_cols)
    lead = coalesce(
        F.lead("n").over(window), first("n").over(window) if wrap else lit(None)
    )
    expected_df = df.select(
        "key", "n", lag("n").over(window).alias("a"), lead.alias("b")
    )
    lag_lead_cols = col("previous.n").alias("a"), col("following.n").alias("b")
    assert rows(result_df.select("key", "n", *lag_lead_cols)) == rows(expected_df)


def test_rows_are_numbered_without_gaps_across_partitions(spark, events):
    numbered_df = number_rows(
        build_events_df(spark, events), ["key", desc("n")], "place"
    )
    sorted_events = sorted(events, key=lambda event: (event[0], -event[2]))
    assert rows(numbered_df, "place", "n") == [
        (i, n) for i, (*_, n) in enumerate(sorted_events, 1)
    ]


@pytest.mark.parametrize("band_width", [1, 40, 10**6])
def test_percentiles_are_exact_for_any_band_width(spark, events, chance, band_width):
    records = [
        (key, chance.choice([0, chance.randrange(-300, 300)]), 2) for key, *_ in events
    ]
    df = frame(spark, "key string, value long, two int", records)
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    result_df = exact_percentiles(
        df, ["key"], "value", percentiles, band_width, sums=["two"]
    )
    assert rows(result_df) == [
        (
            key,
            len(group),
            2 * len(group),
            *[
                group[math.ceil(len(group) * p / 100) - 1][0]
                for p in percentiles.values()
            ],
        )
        for key, group in group_by_key(records).items()
    ]


@pytest.mark.parametrize("measured_at", ["starts", "ends"])
def test_peak_overlap_matches_brute_force_count_at_endpoints(
    spark, events, chance, measured_at
):
    durations = [timedelta(seconds=seconds) for seconds in (0, 15, 300, 1500)]
    intervals = [
        (key, time, time + chance.choice(durations)) for key, time, _ in events
    ]
    df = frame(spark, "key string, a timestamp_ntz, b timestamp_ntz", intervals)
    expected = []
    for key, group in group_by_key(intervals).items():
        endpoints = sorted(interval[measured_at == "ends"] for interval in group)
        overlaps = [
            sum(start <= endpoint <= end for start, end in group)
            for endpoint in endpoints
        ]
        expected.append(
            (key, len(group), max(overlaps), endpoints[overlaps.index(max(overlaps))])
        )
    assert (
        rows(compute_peak_overlap(df, ["key"], col("a"), col("b"), measured_at))
        == expected
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_returns_all_matching_pairs(spark, chance, max_edits):
    words = sorted(
        {"".join(chance.choices("ab🚌", k=chance.randrange(10))) for _ in range(200)}
    )
    words_df = frame(spark, "a string", [(word,) for word in words])
    pairs = [(a, b, edit_distance(a, b)) for a, b in product(words, words)]
    result_df = join_by_edit_distance(words_df, words_df.toDF("b"), "a", "b", max_edits)
    assert rows(result_df) == [pair for pair in pairs if pair[2] <= max_edits]


def great_circle_distance_metres(a: tuple, b: tuple) -> float:
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
    )


def test_nearest_site_handles_pole_and_antimeridian(spark, chance):
    def sample_position():
        uniform = chance.uniform
        antimeridian = (
            uniform(-0.01, 0.01),
            chance.choice([-1, 1]) * uniform(179.99, 180),
        )
        city = (uniform(-6.02, -6), uniform(106, 106.02))
        pole = (uniform(89.99, 90), uniform(-180, 180))
        return chance.choice([city, pole, antimeridian])

    sites = [(f"site {n:02}", *sample_position()) for n in range(18)]
    sites.append(("twin", *sites[0][1:]))
    points = [(n, *sample_position()) for n in range(400)]
    position_schema = "latitude double, longitude double"
    result_df = with_nearest_site(
        frame(spark, f"n int, {position_schema}", points),
        frame(spark, f"site string, {position_schema}", sites),
        max_metres=500,
    )
    assert result_df.count() == len(points)
    for _, *point, site, metres in rows(result_df):
        distance, name = min(
            (great_circle_distance_metres(point, coords), name)
            for name, *coords in sites
        )
        expected = (name, pytest.approx(distance)) if distance <= 500 else (None, None)
        assert (site, metres) == expected


def test_connected_areas_group_cells_sharing_an_edge_or_corner(spark, chance):
    cells = [
        cell for cell in product(range(-12, 12), repeat=2) if chance.random() < 0.35
    ]
    adjacent = [(a, b) for a, b in product(cells, cells) if math.dist(a, b) < 1.5]
    areas = with_connected_area(
        frame(spark, "cell_y long, cell_x long", cells)
    ).collect()
    assert {(y, x): tuple(area) for y, x, area in areas} == find_connected_components(
        cells, adjacent
    )
