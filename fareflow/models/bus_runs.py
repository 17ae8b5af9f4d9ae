"""Reconstruct bus operations from taps alone: stops, stop order, individual runs and headways.

1. Detect a route's stops as local peaks in tap density.
2. Sessionize a bus's taps at each stop into visits.
3. Estimate travel times between stops from consecutive visits, and order stops by travel time from
   one terminal. Unlike sorting along an axis, this works for routes that double back.
4. Group visits into runs that move in one direction at a plausible speed.
5. Extrapolate each run back to its terminal to get its departure time, then derive headways.

A bus is observed only where a rider taps. Empty runs are missed, so headways are biased upwards.
"""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fareflow.functions.clock import time_slot, whole_seconds_between
from fareflow.functions.geo import grid_cell, haversine_km, is_valid_position
from fareflow.models.stop_order import estimate_stop_offsets
from fareflow.operators.combine import union_all
from fareflow.plans.lookups import (
    VEHICLE_DAY_KEYS,
    read_assignments,
    get_unambiguous_routes,
    uses_assignments,
)
from fareflow.plans.revenue import MAX_SPEED_KMH, exceeds_max_speed
from fareflow.plans.taps import TIME_COLUMN, read_taps
from fareflow.schemas import BUS, ROUTES
from fareflow.scratch import Scratch, materialize
from fareflow.sources.tables import read_table

# Cells are about 55 metres wide. A stop's core is a 3x3 block of cells, and the stop is assigned
# the taps of all cells within its radius.
CELLS_PER_DEGREE = 2000
STOP_RADIUS_CELLS = 3
MIN_STOP_TAPS = 3
MAX_DWELL = timedelta(minutes=2)
# A run continues if the travel time is at most this multiple of the typical time, plus MAX_DWELL.
MAX_TRAVEL_TIME_RATIO = 1.75
# A lower average speed implies a layover or a turnaround between the two stops.
MIN_SPEED_KMH = 7

_CELL_KEY = ["route_code", "cell_y", "cell_x"]
_SHIFT_KEY = ["route_code", *VEHICLE_DAY_KEYS]
_RUN_KEY = [*_SHIFT_KEY, "run_no"]
_STOP_ORDER_SCHEMA = pa.schema(
    {"route_code": pa.string(), "stop": pa.int64(), "stop_no": pa.int32()}
    | dict.fromkeys(["offset", "span"], pa.int64())
)


def _explode_neighbour_cells(cells: DataFrame) -> DataFrame:
    """Replicate each row to every cell within the stop radius, adding the squared ``distance``."""
    offsets = explode(sequence(lit(-STOP_RADIUS_CELLS), lit(STOP_RADIUS_CELLS)))
    north, east = col("north"), col("east")
    neighbour_cell = {"cell_y": col("cell_y") + north, "cell_x": col("cell_x") + east}
    exploded = cells.withColumn("north", offsets).withColumn("east", offsets)
    return exploded.withColumns(
        {**neighbour_cell, "distance": north * north + east * east}
    )


def find_stops(routed_taps: DataFrame, scratch: Scratch) -> DataFrame:
    """Detect stops and map each route cell in range to the nearest ``stop`` and its position.

    A stop's core must hold at least half of the taps within its radius (a uniform distribution
    gives a fifth) and be the densest core in that radius. The threshold is local and relative, so
    it detects low-volume stops next to busy ones and rejects noise at any data volume.
    """
    axes = ("latitude", "longitude")
    cells = routed_taps.groupBy(*_CELL_KEY).agg(
        count("*").alias("taps"), *[F.sum(axis).alias(axis) for axis in axes]
    )

    def sum_over_core(name: str) -> Column:
        return F.sum(when(col("distance") <= 2, col(name)))

    centroid = [
        F.round(sum_over_core(axis) / sum_over_core("taps"), 6).alias(axis)
        for axis in axes
    ]
    cores = scratch.materialize(
        _explode_neighbour_cells(cells)
        .groupBy(*_CELL_KEY)
        .agg(
            sum_over_core("taps").alias("core"),
            F.sum("taps").alias("around"),
            *centroid
        )
        .where((col("core") >= MIN_STOP_TAPS) & (2 * col("core") >= col("around")))
        .withColumn("stop", col("cell_y") * 2**32 + col("cell_x"))
    )
    densest = max_by("stop", struct("core", "stop")).alias("stop")
    stops = cores.join(
        _explode_neighbour_cells(cores).groupBy(*_CELL_KEY).agg(densest),
        [*_CELL_KEY, "stop"],
    )
    nearest = F.min(struct("distance", "stop", *axes)).alias("nearest")
    return (
        _explode_neighbour_cells(stops)
        .groupBy(*_CELL_KEY)
        .agg(nearest)
        .select(*_CELL_KEY, "nearest.*")
    )


def _tap_counts() -> list[Column]:
    is_entry = col("gate_in_boo")
    return [
        count_if(is_entry).alias("boardings"),
        count_if(~is_entry).alias("alightings"),
    ]


def find_visits(stop_taps: DataFrame) -> DataFrame:
    """Sessionize taps into one row per stop visit, pre-aggregating by ``MAX_DWELL`` time slot."""
    stop_cols = ["stop", "latitude", "longitude"]
    slots = stop_taps.groupBy(
        *_SHIFT_KEY, *stop_cols, time_slot(col(TIME_COLUMN), MAX_DWELL)
    ).agg(
        F.min(TIME_COLUMN).alias("arrived_at"),
        F.max(TIME_COLUMN).alias("left_at"),
        *_tap_counts()
    )
    window = Window.partitionBy(*_SHIFT_KEY).orderBy("arrived_at", "stop")
    gap = col("arrived_at") - lag("left_at").over(window)
    is_same_visit = (lag("stop").over(window) == col("stop")) & (gap <= MAX_DWELL)
    return (
        slots.withColumn("arrives", when(is_same_visit, 0).otherwise(1))
        .withColumn("visit_no", F.sum("arrives").over(window))
        .groupBy(*_SHIFT_KEY, "visit_no", *stop_cols)
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.max("left_at").alias("left_at"),
            F.sum("boardings").alias("boardings"),
            F.sum("alightings").alias("alightings"),
        )
    )


def _with_last_move(visits: DataFrame) -> DataFrame:
    """Add the bus's previous visit as ``last``, and the ``km`` and ``seconds`` since that visit."""
    window = Window.partitionBy(*_SHIFT_KEY).orderBy("visit_no")
    previous = col("last")
    seconds = whole_seconds_between(previous["arrived_at"], col("arrived_at"))
    km = haversine_km(
        previous["latitude"], previous["longitude"], col("latitude"), col("longitude")
    )
    with_previous = visits.withColumn("last", lag(struct(*visits.columns)).over(window))
    return with_previous.withColumns({"km": km, "seconds": seconds})


def flag_outlier_visits(visits: DataFrame) -> DataFrame:
    """Add ``outcome``: "stray" for a single-tap visit implying an impossible speed, else "visit".

    An incorrect position may coincide with another stop, which would split the bus's run in two.
    """
    window = Window.partitionBy(*_SHIFT_KEY).orderBy("visit_no")
    is_unreachable = col("too_fast") | lead("too_fast").over(window)
    is_outlier = is_unreachable & (col("boardings") + col("alightings") == 1)
    outcome = when(is_outlier, "stray").otherwise("visit").alias("outcome")
    moves = _with_last_move(visits).withColumn("too_fast", exceeds_max_speed())
    return moves.select(*visits.columns, outcome)


def estimate_driving_times(visits: DataFrame) -> DataFrame:
    """Return median seconds (``length``) and ``trips`` per undirected pair of consecutive stops."""
    previous = col("last")
    seconds = col("seconds")
    return (
        _with_last_move(visits)
        .where(
            try_divide(col("km") * 3600, seconds).between(MIN_SPEED_KMH, MAX_SPEED_KMH)
        )
        .groupBy(
            "route_code",
            least(previous["stop"], "stop").alias("src"),
            greatest(previous["stop"], "stop").alias("dst"),
        )
        .agg(percentile_approx(seconds, 0.5).alias("length"), count("*").alias("trips"))
    )


def order_stops(hops: DataFrame) -> DataFrame:
    """Return each stop's ``stop_no``, its typical ``offset`` in seconds, and its route's ``span``.

    Each task receives one row per connected stop pair of a route, regardless of tap volume.
    Stops with no observed connection to the rest of the route are omitted.
    """

    def order_route_stops(route_hops: pa.Table) -> pa.Table:
        route_code = route_hops["route_code"][0].as_py()
        columns = (
            route_hops[name].to_pylist() for name in ("src", "dst", "length", "trips")
        )
        offsets = estimate_stop_offsets(sorted(zip(*columns)))
        span = offsets[-1][0]
        rows = [
            (route_code, stop, n, offset, span)
            for n, (offset, stop) in enumerate(offsets, 1)
        ]
        return pa.table(list(zip(*rows)), schema=_STOP_ORDER_SCHEMA)

    return hops.groupBy("route_code").applyInArrow(
        order_route_stops, from_arrow_schema(_STOP_ORDER_SCHEMA)
    )


def split_runs(ordered_visits: DataFrame) -> DataFrame:
    """Add ``run_no`` within each vehicle-day, and the run's ``direction`` if it can be inferred."""
    window = Window.partitionBy(*_SHIFT_KEY).orderBy("visit_no")
    offset_delta = col("offset") - lag("offset").over(window)
    elapsed = whole_seconds_between(lag("left_at").over(window), col("arrived_at"))
    is_plausible = (
        elapsed
        <= F.abs(offset_delta) * MAX_TRAVEL_TIME_RATIO + MAX_DWELL.total_seconds()
    )
    heading = when(is_plausible & (offset_delta > 0), "outbound").when(
        is_plausible & (offset_delta < 0), "inbound"
    )
    heading_changed = col("heading") != lag("heading").over(window)
    is_run_start = col("heading").isNull() | heading_changed.eqNullSafe(True)
    observed_direction = F.max(when(~col("opens"), col("heading"))).over(
        Window.partitionBy(*_RUN_KEY)
    )
    # A bus observed only at a terminal is departing if it has boardings, and arriving otherwise.
    at_start = col("offset") == 0
    at_end = col("offset") == col("span")
    implied_direction = when(at_start == (col("boardings") > 0), "outbound").otherwise(
        "inbound"
    )
    direction = coalesce(observed_direction, when(at_start | at_end, implied_direction))
    return (
        ordered_visits.withColumn("heading", heading)
        .withColumn("opens", is_run_start)
        .withColumn("run_no", count_if("opens").over(window))
        .withColumn("direction", direction)
        .drop("heading", "opens")
    )


def find_departures(runs: DataFrame) -> DataFrame:
    """Estimate the terminal departure time and headway of each run with a known direction."""
    inbound_offset = col("span") - col("offset")
    elapsed = when(col("direction") == "outbound", col("offset")).otherwise(
        inbound_offset
    )
    departed_at = col("arrived_at") - elapsed * timedelta(seconds=1)
    window = Window.partitionBy("route_code", "tanggal", "direction")
    previous_departure = lag("departed_at").over(
        window.orderBy("departed_at", "vehicle_id", "run_no")
    )
    return (
        runs.dropna(subset="direction")
        .groupBy(*_RUN_KEY, "direction")
        .agg(min_by(departed_at, "visit_no").alias("departed_at"))
        .withColumn(
            "headway_seconds",
            whole_seconds_between(previous_departure, col("departed_at")),
        )
        .drop("direction")
    )


def reconstruct_runs(
    bus_taps: DataFrame, assignments: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return one row per stop visit, with the stop's sequence number and the bus's run.

    These rows have the ``outcome`` "visit", or "stray" if they belong to no run. Unmatched taps are
    aggregated by vehicle-day and reason: "no_time", "no_position", "no_route" (missing or ambiguous
    route assignment) or "off_route" (no stop in range). Boardings and alightings therefore sum to
    the total tap count.
    """
    position = col("latitude"), col("longitude")
    has_position = is_valid_position(*position).eqNullSafe(True)
    cell = grid_cell(*(when(has_position, axis) for axis in position), CELLS_PER_DEGREE)
    outcome = (
        when(isnull(TIME_COLUMN), "no_time")
        .when(isnull("cell_y"), "no_position")
        .when(isnull("route_code"), "no_route")
        .otherwise("off_route")
    )
    with Scratch(bus_taps.sparkSession) as scratch:
        routed_taps = bus_taps.join(
            get_unambiguous_routes(assignments), VEHICLE_DAY_KEYS, "left"
        )
        routed_taps = scratch.materialize(
            routed_taps.select(
                *_SHIFT_KEY, TIME_COLUMN, "gate_in_boo", *position, *cell
            )
        )
        stops = scratch.materialize(
            find_stops(routed_taps.dropna(subset=_CELL_KEY), scratch)
        )
        with_stops = routed_taps.drop("latitude", "longitude").join(
            stops, _CELL_KEY, "left"
        )
        flagged = scratch.materialize(
            flag_outlier_visits(find_visits(with_stops.dropna(subset="stop")))
        )
        visits, outliers = (
            flagged.where(col("outcome") == kind) for kind in ("visit", "stray")
        )
        stop_order = scratch.materialize(order_stops(estimate_driving_times(visits)))
        runs = materialize(
            split_runs(visits.join(stop_order, ["route_code", "stop"], "left"))
        )
        unmatched = with_stops.where(isnull("stop")).groupBy(
            *_SHIFT_KEY, outcome.alias("outcome")
        )
        unmatched = materialize(union_all([unmatched.agg(*_tap_counts()), outliers]))
    shift_cols = ["route_code", "route_name", *VEHICLE_DAY_KEYS, "outcome"]
    run_cols = ["run_no", "direction", "departed_at", "headway_seconds"]
    stop_cols = ["stop_no", "latitude", "longitude"]
    visit_cols = ["arrived_at", "left_at", "boardings", "alightings"]
    with_departures = runs.join(find_departures(runs), _RUN_KEY, "left")
    route_names = routes.groupBy("route_code").agg(
        F.min("route_name").alias("route_name")
    )
    result = union_all([with_departures, unmatched]).join(
        route_names, "route_code", "left"
    )
    return result.select(*shift_cols, *run_cols, *stop_cols, *visit_cols)


@uses_assignments
def reconstruct_bus_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each route's stop order, individual runs and headways."""
    taps = read_taps(spark, data_dir, BUS)
    routes = read_table(spark, data_dir, ROUTES)
    return reconstruct_runs(taps, read_assignments(spark, data_dir), routes)
