"""Infer a bus's route from the locations of its taps.

Uses naive Bayes over grid cells. Each route is modelled by the fraction of its vehicle-days that
visit each cell, and each vehicle-day is classified as the most likely route given its cells.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    inline_outer,
    lit,
    log,
    log1p,
    pmod,
    struct,
)

from fareflow.functions.geo import grid_cell
from fareflow.plans.lookups import (
    VEHICLE_DAY_KEYS,
    read_assignments,
    get_unambiguous_routes,
    uses_assignments,
)
from fareflow.plans.taps import TIME_COLUMN, filter_geolocated_taps, read_taps
from fareflow.schemas import BUS
from fareflow.scratch import materialize

TRAINING_ENDS = date(2026, 3, 23)
# Cells are about 220 metres wide: larger than position noise, smaller than the stop spacing.
CELLS_PER_DEGREE = 500
# Probability that an outlier position falls in a cell off the vehicle's route.
OUTLIER_PROBABILITY = 0.01
# Approximate number of (visited cell, route) matches aggregated per task; bounds task memory.
MATCHES_PER_TASK = 1_000_000

_CELL_KEYS = ["cell_y", "cell_x"]
_LABELLED_DAY_KEYS = [*VEHICLE_DAY_KEYS, "assigned_route"]


def get_visited_cells(bus_taps: DataFrame) -> DataFrame:
    """Return the distinct grid cells in which each vehicle recorded a tap on each date."""
    cell = grid_cell(col("latitude"), col("longitude"), CELLS_PER_DEGREE)
    geolocated_taps = filter_geolocated_taps(bus_taps).dropna(
        subset=[TIME_COLUMN, "no_body_var"]
    )
    return geolocated_taps.select(*VEHICLE_DAY_KEYS, *cell).distinct()


def fit_route_cells(labelled_cells: DataFrame) -> DataFrame:
    """Compute the ``evidence`` weight per ``route_code`` and cell, with the route's ``days``."""
    route_days = labelled_cells.groupBy("route_code").agg(
        count_distinct(*VEHICLE_DAY_KEYS).alias("days")
    )
    # Smooth with one extra day so a route seen only once does not get cell probabilities of 1.
    probability = col("count") / (col("days") + 1)
    return (
        labelled_cells.groupBy("route_code", *_CELL_KEYS)
        .count()
        .join(route_days, "route_code")
        .select(
            "route_code",
            *_CELL_KEYS,
            "days",
            log1p(probability / OUTLIER_PROBABILITY).alias("evidence"),
        )
    )


def _estimate_num_partitions(cells: DataFrame, model: DataFrame) -> int:
    """Estimate the partition count without generating the matches; at least one per core."""
    routes_per_visit = cells.join(
        model.groupBy(*_CELL_KEYS).count(), _CELL_KEYS, "left"
    )
    num_matches = routes_per_visit.agg(F.sum(coalesce("count", lit(1)))).first()[0] or 0
    return max(
        num_matches // MATCHES_PER_TASK + 1,
        cells.sparkSession.sparkContext.defaultParallelism,
    )


def _predict_routes(cells: DataFrame, model: DataFrame) -> DataFrame:
    """Return the most likely ``route_code`` per vehicle-day, or null if all its cells are unseen.

    Outlier positions and incorrect assignments keep adding routes to busy cells, so matches far
    outnumber visits. To avoid shuffling the matches, each task receives a batch of complete
    vehicle-days and one route list per cell, then explodes and aggregates them locally.
    """
    num_partitions = _estimate_num_partitions(cells, model)
    batch = pmod(F.hash(*VEHICLE_DAY_KEYS), num_partitions).alias("batch")
    visits = cells.groupBy(*_CELL_KEYS, batch).agg(
        collect_list(struct(*_LABELLED_DAY_KEYS)).alias("touches")
    )
    route = struct("route_code", "days", "evidence")
    routes = model.groupBy(*_CELL_KEYS).agg(collect_list(route).alias("routes"))
    # Including the batch in the grouping keys lets Spark reuse the partitioning without a shuffle.
    return (
        visits.join(routes, _CELL_KEYS, "left")
        .repartitionById(num_partitions, "batch")
        .select("batch", inline("touches"), "routes")
        .select("batch", *_LABELLED_DAY_KEYS, inline_outer("routes"))
        .groupBy(*_LABELLED_DAY_KEYS, "batch", "route_code")
        .agg((F.sum("evidence") + log(F.max("days"))).alias("score"))
        .groupBy(*_LABELLED_DAY_KEYS, "batch")
        .agg(F.max(struct("score", "route_code")).alias("best"))
        .select(*_LABELLED_DAY_KEYS, "best.route_code")
    )


def classify_vehicle_days(
    bus_taps: DataFrame, assignments: DataFrame, training_ends: date
) -> DataFrame:
    """Return each geolocated vehicle-day's predicted route and unambiguous assigned route, if any.

    The model is trained only on assignments before ``training_ends``. A vehicle-day whose cells
    are all unseen falls back to the most common route.
    """
    cells = materialize(
        get_visited_cells(bus_taps).join(
            get_unambiguous_routes(assignments), VEHICLE_DAY_KEYS, "left"
        )
    )
    training_cells = cells.filter(
        col("route_code").isNotNull() & (col("tanggal") < training_ends)
    )
    model = materialize(fit_route_cells(training_cells))
    most_common_route = model.agg(
        F.max(struct("days", "route_code"))["route_code"]
    ).scalar()
    predictions = _predict_routes(
        cells.withColumnRenamed("route_code", "assigned_route"), model
    )
    return predictions.select(
        *_LABELLED_DAY_KEYS,
        coalesce("route_code", most_common_route).alias("predicted_route"),
    )


@uses_assignments
def infer_vehicle_routes(
    spark: SparkSession, data_dir: str, training_ends: date = TRAINING_ENDS
) -> DataFrame:
    """Infer routes from tap positions so that buses without an assignment can be attributed."""
    taps = read_taps(spark, data_dir, BUS)
    return classify_vehicle_days(taps, read_assignments(spark, data_dir), training_ends)
