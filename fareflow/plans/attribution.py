"""Attribute bus taps to routes using each vehicle's daily route assignment.

Lookup tables are used as is: a vehicle-day with two assignments counts each tap twice, and taps
with a null vehicle number match assignments with a null vehicle number.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fareflow.operators.combine import join_null_safe
from fareflow.plans.lookups import VEHICLE_DAY_KEYS, read_assignments, uses_assignments
from fareflow.plans.taps import is_feed, read_taps
from fareflow.schemas import BUS, ROUTES
from fareflow.sources.tables import read_table


def join_assignments(
    bus_taps: DataFrame, assignments: DataFrame, how: str = "left"
) -> DataFrame:
    """Join taps to assignments on vehicle and date, producing one row per null-safe match."""
    return join_null_safe(bus_taps, assignments, VEHICLE_DAY_KEYS, how)


def join_routes(assignments: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``route_code`` and ``route_name``; both are null if the route is not in ``routes``."""
    return assignments.join(routes, col("rute_realisasi") == col("route_code"), "left")


def filter_reportable_assignments(
    assignments: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the assignments included in reports: those matching a known, named route."""
    return join_routes(assignments, routes).filter(col("route_name").isNotNull())


def attribute_taps(
    bus_taps: DataFrame, assignments: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return every dated tap with its route, or an ``outcome`` explaining why it has none."""
    lookup = join_routes(assignments, routes).withColumn("assigned", lit(True))
    outcome = (
        when(col("assigned").isNull(), "no_assignment")
        .when(col("route_code").isNull(), "unknown_route")
        .when(col("route_name").isNull(), "unnamed_route")
        .otherwise("routed")
    )
    return join_assignments(bus_taps.filter(col("tanggal").isNotNull()), lookup).select(
        "line_no",
        *VEHICLE_DAY_KEYS,
        "rute_realisasi",
        "route_name",
        outcome.alias("outcome"),
        "fare"
    )


@uses_assignments
def attribute_bus_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute bus taps to routes, with a reason for each tap the route report excludes."""
    routes = read_table(spark, data_dir, ROUTES)
    taps = read_taps(spark, data_dir, BUS)
    return attribute_taps(taps, read_assignments(spark, data_dir), routes)


def reconcile_revenue(
    taps: DataFrame, assignments: DataFrame, routes: DataFrame
) -> DataFrame:
    """Reconcile revenue per date: total - shelter - unrouted + repeated = route report revenue."""
    revenue = (
        taps.filter(col("tanggal").isNotNull())
        .groupBy("feed", *VEHICLE_DAY_KEYS)
        .agg(F.sum("fare").alias("fare"))
    )
    assignment_counts = (
        filter_reportable_assignments(assignments, routes)
        .groupBy(*VEHICLE_DAY_KEYS)
        .count()
    )
    is_bus = is_feed(BUS)
    num_matches = coalesce("count", lit(0))

    def sum_fares(condition: Column, factor: Column | int = 1) -> Column:
        return F.sum(when(condition, col("fare") * factor).otherwise(0))

    return (
        join_assignments(revenue, assignment_counts)
        .groupBy("tanggal")
        .agg(
            F.sum("fare").alias("total_amount"),
            sum_fares(~is_bus).alias("shelter_amount"),
            sum_fares(is_bus & (num_matches == 0)).alias("unrouted_amount"),
            sum_fares(is_bus & (num_matches > 1), num_matches - 1).alias(
                "repeated_amount"
            ),
            sum_fares(is_bus, num_matches).alias("route_amount"),
        )
    )


@uses_assignments
def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily difference between route report revenue and total revenue."""
    routes = read_table(spark, data_dir, ROUTES)
    return reconcile_revenue(
        read_taps(spark, data_dir), read_assignments(spark, data_dir), routes
    )
