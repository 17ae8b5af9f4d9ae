"""Graph analysis of the shelter network. ``flows`` is the origin-destination matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from fareflow.operators.communities import refine_communities
from fareflow.operators.fitting import fit_margins
from fareflow.operators.graphs import symmetrize_edges, page_rank, shortest_paths
from fareflow.plans.lookups import get_shelter_corridor_pairs
from fareflow.plans.taps import read_taps
from fareflow.plans.trips import (
    PAIRING_COLUMNS,
    network_trips,
    od_matrix,
    summarize_flows,
)
from fareflow.schemas import CORRIDORS, HALTE
from fareflow.scratch import Scratch, materialize
from fareflow.sources.tables import read_table

FITTING_ITERATIONS = 20


def _build_edges(flows: DataFrame, measure_col: str, output_col: str) -> DataFrame:
    return materialize(
        flows.select("origin", "destination", measure_col).toDF(
            "src", "dst", output_col
        )
    )


def rank_shelters(flows: DataFrame) -> DataFrame:
    """Compute each shelter's arrival count and trip-weighted PageRank."""
    edges = _build_edges(flows, "trips", "weight")
    arrivals = edges.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    ranked = page_rank(edges).join(arrivals, "node", "left").fillna(0, "arrivals")
    return ranked.select(col("node").alias("shelter_name"), "arrivals", "score")


def shelter_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score shelters by their centrality in the passenger flow network."""
    return rank_shelters(od_matrix(spark, data_dir))


def find_fastest_connections(flows: DataFrame) -> DataFrame:
    """Compute shortest-path and direct times per reachable shelter pair, from median trip times."""
    edges = _build_edges(flows, "median_seconds", "length")
    direct_times = edges.withColumnRenamed("length", "direct_seconds")
    paths = shortest_paths(edges).join(direct_times, ["src", "dst"], "left")
    return paths.withColumnsRenamed(
        {"src": "origin", "dst": "destination", "length": "seconds"}
    )


def shortest_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel times between shelters, including pairs with no direct trips."""
    return find_fastest_connections(od_matrix(spark, data_dir))


def scale_to_gate_counts(flows: DataFrame, shelter_taps: DataFrame) -> DataFrame:
    """Scale observed trips to each shelter's gate counts by iterative proportional fitting.

    Entries are fitted after exits, so the entry totals match exactly.
    """
    is_entry = col("gate_in_boo")
    count_exprs = count_if(is_entry).alias("entries"), count_if(~is_entry).alias(
        "exits"
    )
    gate_counts = materialize(shelter_taps.groupBy("place").agg(*count_exprs))
    seed_matrix = (
        flows.select("origin", "destination", "trips")
        .join(gate_counts.select(col("place").alias("origin"), "entries"), "origin")
        .join(
            gate_counts.select(col("place").alias("destination"), "exits"),
            "destination",
        )
        .withColumn("expanded_trips", col("trips").cast("double"))
    )
    margins = {"destination": "exits", "origin": "entries"}
    fitted = fit_margins(seed_matrix, "expanded_trips", margins, FITTING_ITERATIONS)
    return fitted.select("origin", "destination", "trips", "expanded_trips")


def expand_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the origin-destination matrix up to the gate counts to compensate for missing taps."""
    with Scratch(spark) as scratch:
        taps = scratch.materialize(
            read_taps(spark, data_dir, HALTE).select(*PAIRING_COLUMNS)
        )
        trips = network_trips(taps, read_table(spark, data_dir, CORRIDORS))
        return scale_to_gate_counts(summarize_flows(trips), taps)


def assign_shelter_zones(flows: DataFrame, corridors: DataFrame) -> DataFrame:
    """Return each shelter's trip ends and zone, using community detection seeded by corridor."""
    edges = _build_edges(flows, "trips", "weight")
    shelters = symmetrize_edges(edges).groupBy(col("src").alias("node"))
    shelters = shelters.agg(F.sum("weight").alias("trip_ends"))
    corridors_by_shelter = get_shelter_corridor_pairs(corridors).groupBy(
        col("shelter_name").alias("node")
    )
    seed_communities = corridors_by_shelter.agg(
        F.min("corridor_code").alias("community")
    )
    zones = refine_communities(edges, shelters.join(seed_communities, "node", "left"))
    return shelters.join(zones, "node").select(
        col("node").alias("shelter_name"), "trip_ends", col("community").alias("zone")
    )


def travel_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shelters into zones with high internal passenger flow, as a basis for zonal fares."""
    return assign_shelter_zones(
        od_matrix(spark, data_dir), read_table(spark, data_dir, CORRIDORS)
    )
