"""Locations inferred from tap coordinates, since no lookup table provides them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fareflow.functions.geo import grid_cell
from fareflow.operators.quantiles import exact_percentiles
from fareflow.operators.spatial import with_connected_area, with_nearest_site
from fareflow.plans.lookups import get_distinct_shelters
from fareflow.plans.taps import filter_geolocated_taps, read_taps
from fareflow.schemas import BUS, CORRIDORS, HALTE
from fareflow.scratch import Scratch
from fareflow.sources.tables import read_table

MAX_WALKING_METRES = 500

# Hotspot cells are about 22 metres wide. A dense cell has at least two boardings and at least
# 1/20,000 of the total, which caps the number of dense cells at 20,000.
CELLS_PER_DEGREE = 5000
MIN_BOARDINGS = 2
DENSITY_THRESHOLD_DIVISOR = 20_000


def locate_shelters(shelter_taps: DataFrame, corridors: DataFrame) -> DataFrame:
    """Estimate each known shelter's ``latitude`` and ``longitude`` from its taps.

    Uses the median, which is robust to outliers.
    """
    axes = ["latitude", "longitude"]
    geolocated_taps = filter_geolocated_taps(shelter_taps).join(
        get_distinct_shelters(corridors), "shelter_name", "semi"
    )
    coordinates = geolocated_taps.unpivot("shelter_name", axes, "axis", "degrees")
    keys = ["shelter_name", "axis"]
    medians = exact_percentiles(
        coordinates, keys, "degrees", {"median": 50}, band_width=1e-4
    )
    pivot_exprs = [
        F.max(when(col("axis") == axis, col("median"))).alias(axis) for axis in axes
    ]
    return medians.groupBy("shelter_name").agg(*pivot_exprs)


def match_nearest_shelters(
    bus_taps: DataFrame, shelter_locations: DataFrame
) -> DataFrame:
    """Match each geolocated bus tap to the nearest shelter within walking distance, if any."""
    points = filter_geolocated_taps(bus_taps).select("line_no", "latitude", "longitude")
    sites = shelter_locations.withColumnRenamed("shelter_name", "site")
    nearest = with_nearest_site(points, sites, MAX_WALKING_METRES)
    return nearest.select("line_no", col("site").alias("shelter_name"), "metres")


def nearest_shelter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest shelter within walking distance of each on-board tap."""
    corridors = read_table(spark, data_dir, CORRIDORS)
    shelter_locations = locate_shelters(read_taps(spark, data_dir, HALTE), corridors)
    return match_nearest_shelters(read_taps(spark, data_dir, BUS), shelter_locations)


def find_hotspots(bus_taps: DataFrame) -> DataFrame:
    """Return each dense grid cell with its boarding count and connected component (hotspot)."""
    cell_cols = grid_cell(col("latitude"), col("longitude"), CELLS_PER_DEGREE)
    entries = filter_geolocated_taps(bus_taps).filter("gate_in_boo")
    with Scratch(bus_taps.sparkSession) as scratch:
        cell_counts = scratch.materialize(
            entries.groupBy(*cell_cols).agg(count("*").alias("boardings"))
        )
        boardings = col("boardings")
        total = cell_counts.agg(F.sum("boardings")).scalar()
        is_dense = (boardings >= MIN_BOARDINGS) & (
            boardings * DENSITY_THRESHOLD_DIVISOR >= total
        )
        areas = with_connected_area(cell_counts.filter(is_dense))
    return areas.select(
        "cell_y",
        "cell_x",
        "boardings",
        col("area.cell_y").alias("hotspot_y"),
        col("area.cell_x").alias("hotspot_x"),
        F.sum("boardings").over(Window.partitionBy("area")).alias("hotspot_boardings"),
    )


def boarding_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer kerbside bus stops, which are not in any lookup, from dense clusters of boardings."""
    return find_hotspots(read_taps(spark, data_dir, BUS))
