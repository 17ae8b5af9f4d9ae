"""Reconstruct trips, journeys and transfers from each card's taps.

A trip is an entry directly followed by an exit of the same card, in the same feed, at most three
hours later. A journey is a session of taps across both feeds, ended by an inactivity gap.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, min_by, struct, when

from fareflow.functions.clock import (
    exact_seconds_between,
    time_slot,
    whole_seconds_between,
)
from fareflow.plans.histories import with_adjacent_card_taps, read_card_taps
from fareflow.plans.lookups import (
    VEHICLE_DAY_KEYS,
    distinct_routes,
    get_distinct_shelters,
    read_assignments,
    uses_assignments,
)
from fareflow.plans.taps import (
    CARD_COLUMN,
    TIME_COLUMN,
    is_feed,
    read_taps,
    filter_rider_taps,
)
from fareflow.schemas import BUS, CORRIDORS, HALTE
from fareflow.sources.tables import read_table

MAX_TRIP_DURATION = timedelta(hours=3)
MAX_TRANSFER_GAP = timedelta(minutes=45)

# Columns required to pair entries with exits.
PAIRING_COLUMNS = ("feed", "line_no", CARD_COLUMN, TIME_COLUMN, "gate_in_boo", "place")

_WITHIN_FEED_ORDER = (TIME_COLUMN, "line_no")


def is_trip(first_tap: Column, second_tap: Column) -> Column:
    """Check whether two adjacent taps, as structs with timestamp and direction, form a trip."""
    within_limit = second_tap[TIME_COLUMN] - first_tap[TIME_COLUMN] <= MAX_TRIP_DURATION
    return (
        first_tap["gate_in_boo"] & ~second_tap["gate_in_boo"] & within_limit
    ).eqNullSafe(True)


def is_trip_start() -> Column:
    """Check whether a row of ``with_next_tap`` is the entry of a trip."""
    return is_trip(struct(TIME_COLUMN, "gate_in_boo"), col("following"))


def with_next_tap(taps: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a ``following`` struct: the card's next tap in the feed, including ``extra_columns``."""
    columns = ["line_no", TIME_COLUMN, "gate_in_boo", "place", *extra_columns]
    return with_adjacent_card_taps(taps, "feed", following=columns)


def trip_columns() -> list[Column]:
    """Return the columns that project a row of ``with_next_tap`` onto the trip schema."""
    return [
        col("line_no").alias("entry_line_no"),
        col("following.line_no").alias("exit_line_no"),
        col(CARD_COLUMN),
        col(TIME_COLUMN).alias("entry_time"),
        col("following")[TIME_COLUMN].alias("exit_time"),
        col("place").alias("origin"),
        col("following.place").alias("destination"),
    ]


def complete_trips(taps: DataFrame, *entry_columns: str) -> DataFrame:
    """Return complete trips with their duration in whole ``seconds`` and any ``entry_columns``."""
    entries = with_next_tap(taps).filter(is_trip_start())
    trips = entries.select(*trip_columns(), *entry_columns)
    return trips.withColumn(
        "seconds", whole_seconds_between(col("entry_time"), col("exit_time"))
    )


def pair_taps(taps: DataFrame) -> DataFrame:
    """Pair entries with exits, labeling each row "complete", "no_exit" or "no_entry".

    Every tap with a card number and a timestamp appears in exactly one row.
    """
    tap_columns = [TIME_COLUMN, "gate_in_boo", "place", "fare"]
    history = with_adjacent_card_taps(
        taps, "feed", previous=[TIME_COLUMN, "gate_in_boo"], following=tap_columns
    )
    current_tap = struct(*tap_columns)
    is_entry = col("gate_in_boo")
    entry_tap = when(is_entry, current_tap)
    exit_tap = when(is_trip_start(), col("following")).when(~is_entry, current_tap)
    outcome = (
        when(is_trip_start(), "complete")
        .when(is_entry, "no_exit")
        .otherwise("no_entry")
    )
    exit_fare = when(is_trip_start(), col("following.fare")).otherwise(0)
    return history.filter(~is_trip(col("previous"), current_tap)).select(
        "feed",
        "line_no",
        CARD_COLUMN,
        outcome.alias("outcome"),
        entry_tap[TIME_COLUMN].alias("entry_time"),
        entry_tap["place"].alias("entry_place"),
        exit_tap[TIME_COLUMN].alias("exit_time"),
        exit_tap["place"].alias("exit_place"),
        (col("fare") + exit_fare).alias("amount"),
    )


def pair_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each card's entries with its exits, keeping unmatched taps."""
    return pair_taps(read_card_taps(spark, data_dir))


def network_trips(
    shelter_taps: DataFrame, corridors: DataFrame, *entry_columns: str
) -> DataFrame:
    """Return trips between two different shelters that are both in the corridor lookup."""
    known_shelters = get_distinct_shelters(corridors).toDF("listed")
    trips = complete_trips(shelter_taps, *entry_columns).filter(
        col("origin") != col("destination")
    )
    for endpoint in ("origin", "destination"):
        trips = trips.join(known_shelters, col(endpoint) == col("listed"), "semi")
    return trips


def summarize_flows(trips: DataFrame) -> DataFrame:
    """Compute trips, distinct cards and exact median ``seconds`` per origin-destination pair.

    Grouping sets aggregate by card and by duration in one pass. Each window partition then holds
    one row per distinct duration plus one for the card count, regardless of trip volume.
    """
    od_keys = ["origin", "destination"]
    trips_per_duration = F.sum(when(col("seconds").isNotNull(), col("count")))
    histogram = (
        trips.groupingSets(
            [[*od_keys, "seconds"], [*od_keys, CARD_COLUMN]],
            *od_keys,
            "seconds",
            CARD_COLUMN,
        )
        .count()
        .groupBy(*od_keys, "seconds")
        .agg(trips_per_duration.alias("trips"), count(CARD_COLUMN).alias("cards"))
    )
    od_window = Window.partitionBy(*od_keys)
    in_upper_half = 2 * F.sum("trips").over(od_window.orderBy("seconds")) >= F.sum(
        "trips"
    ).over(od_window)
    return (
        histogram.withColumn("upper_half", when(in_upper_half, col("seconds")))
        .groupBy(*od_keys)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("cards").alias("cards"),
            F.min("upper_half").alias("median_seconds"),
        )
    )


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shelter origin-destination matrix: trips, cards and median travel time."""
    corridors = read_table(spark, data_dir, CORRIDORS)
    return summarize_flows(
        network_trips(read_card_taps(spark, data_dir, HALTE), corridors)
    )


def journey_slot() -> Column:
    """Return a tap's 45-minute ``slot``. A card's taps in one slot always share a journey."""
    return time_slot(col(TIME_COLUMN), MAX_TRANSFER_GAP).alias("slot")


def sessionize_slots(taps: DataFrame, /, **measures: Column) -> DataFrame:
    """Compute ``journey_no``, ``started_at``, ``ended_at`` and ``measures`` per card and slot.

    A new journey starts at an entry more than 45 minutes after the previous tap, or an exit more
    than three hours after it. Taps are pre-aggregated by slot, so a card's window partition holds
    at most 32 rows per day.
    """
    slots = (
        filter_rider_taps(taps)
        .groupBy(journey_slot(), CARD_COLUMN)
        .agg(
            min_by("gate_in_boo", _slot_sort_key()).alias("begins_with_entry"),
            F.min(TIME_COLUMN).alias("started_at"),
            F.max(TIME_COLUMN).alias("ended_at"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
    )
    card_window = Window.partitionBy(CARD_COLUMN).orderBy("slot")
    gap = col("started_at") - lag("ended_at").over(card_window)
    max_gap = when(col("begins_with_entry"), MAX_TRANSFER_GAP).otherwise(
        MAX_TRIP_DURATION
    )
    flagged_slots = slots.withColumn("opens", when(gap <= max_gap, 0).otherwise(1))
    return flagged_slots.withColumn("journey_no", F.sum("opens").over(card_window))


def _slot_sort_key() -> Column:
    """Pack time of day, feed and ``line_no`` into one number to avoid sort-based aggregation."""
    since_midnight = exact_seconds_between(
        col(TIME_COLUMN).cast("date"), col(TIME_COLUMN)
    )
    time_feed_key = (since_midnight * 2_000_000).cast("long") + is_feed(HALTE).cast(
        "long"
    )
    return time_feed_key.cast("decimal(12,0)") * lit(Decimal(2**64)) + col("line_no")


def build_journeys(taps: DataFrame) -> DataFrame:
    """Sessionize taps into one row per journey, numbered sequentially per card."""
    is_entry = col("gate_in_boo")
    measures = {
        "taps": count("*"),
        "bus_boardings": count_if(is_entry & is_feed(BUS)),
        "shelter_boardings": count_if(is_entry & is_feed(HALTE)),
        "amount": F.sum("fare"),
    }
    journeys = sessionize_slots(taps, **measures).groupBy(CARD_COLUMN, "journey_no")
    return journeys.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in measures],
    )


def link_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link bus and shelter taps into journeys, with the total fare paid for each."""
    return build_journeys(read_taps(spark, data_dir))


def count_transfers(taps: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the transfer count and mean wait per route, shelter and direction.

    A transfer is an exit followed by an entry in the other feed within ``MAX_TRANSFER_GAP``.
    """
    tap_columns = [TIME_COLUMN, "feed", "gate_in_boo", "place"]
    history = with_adjacent_card_taps(taps, previous=tap_columns)
    prev_tap = col("previous")
    current_tap = struct(*tap_columns)
    changes_feed = (
        ~prev_tap["gate_in_boo"]
        & col("gate_in_boo")
        & (prev_tap["feed"] != col("feed"))
    )
    to_bus = is_feed(BUS)
    bus_tap = when(to_bus, current_tap).otherwise(prev_tap)
    transfers = (
        history.filter(
            changes_feed
            & (col(TIME_COLUMN) - prev_tap[TIME_COLUMN] <= MAX_TRANSFER_GAP)
        )
        .groupBy(
            bus_tap[TIME_COLUMN].cast("date").alias("tanggal"),
            bus_tap["place"].alias("vehicle_id"),
            when(to_bus, prev_tap["place"])
            .otherwise(col("place"))
            .alias("shelter_name"),
            when(to_bus, "to_bus").otherwise("to_shelter").alias("direction"),
        )
        .agg(
            count("*").alias("transfers"),
            F.sum(exact_seconds_between(prev_tap[TIME_COLUMN], col(TIME_COLUMN))).alias(
                "waited"
            ),
        )
    )
    mean_wait = F.sum("waited").cast("double") / F.sum("transfers")
    return (
        transfers.dropna(subset="shelter_name")
        .join(distinct_routes(assignments), VEHICLE_DAY_KEYS)
        .groupBy("route_code", "shelter_name", "direction")
        .agg(
            F.sum("transfers").alias("transfers"), mean_wait.alias("mean_wait_seconds")
        )
    )


@uses_assignments
def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers and mean waits between bus routes and shelters, to plan connections."""
    return count_transfers(
        read_card_taps(spark, data_dir), read_assignments(spark, data_dir)
    )


def infer_destinations(shelter_taps: DataFrame) -> DataFrame:
    """Infer each unpaired entry's destination from the card's next, or else first, entry that day.

    Riders usually start a trip where the previous one ended, and end the day where they began it.
    """
    entries = (
        with_next_tap(shelter_taps)
        .withColumn("paired", is_trip_start())
        .filter("gate_in_boo")
    )
    history = with_adjacent_card_taps(
        entries, "tanggal", following=[*_WITHIN_FEED_ORDER, "place"], wrap=True
    )
    candidate = col("following")
    is_later = candidate > struct(*_WITHIN_FEED_ORDER, "place")
    is_resolved = candidate["place"] != col("place")
    basis = when(is_resolved & is_later, "next_entry").when(is_resolved, "first_entry")
    return history.filter(~col("paired")).select(
        "line_no",
        CARD_COLUMN,
        col("place").alias("origin"),
        when(is_resolved, candidate["place"]).alias("destination"),
        basis.otherwise("unresolved").alias("basis"),
    )


def infer_missing_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely exit shelter for riders who did not tap out."""
    return infer_destinations(read_card_taps(spark, data_dir, HALTE))
