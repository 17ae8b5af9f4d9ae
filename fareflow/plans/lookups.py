"""Lookup tables shared by the other plans: dated assignments, routes and known shelters."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from fareflow.functions.parsing import parse_month_first_date
from fareflow.functions.vehicles import standard_vehicle_id
from fareflow.schemas import ASSIGNMENTS
from fareflow.sources.tables import read_table

VEHICLE_DAY_KEYS = ["tanggal", "vehicle_id"]


def parse_assignments(raw_df: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``tanggal`` and the standardized ``vehicle_id`` to every assignment row.

    A non-null date that cannot be parsed fails the query, because its taps would silently lose
    their route. With ``strict=False`` it becomes null, the same as a missing date.
    """
    raw_date = col("tanggal_realisasi")
    parsed_date = parse_month_first_date(raw_date)
    if strict:
        error_message = concat(lit("Unreadable assignment date: "), raw_date)
        parsed_date = coalesce(
            parsed_date, when(raw_date.isNotNull(), raise_error(error_message))
        )
    vehicle_id = standard_vehicle_id(col("bus_body_no"))
    return raw_df.withColumns({"tanggal": parsed_date, "vehicle_id": vehicle_id})


def find_invalid_assignments(raw_df: DataFrame) -> DataFrame:
    """Return raw rows whose date is non-null but cannot be parsed."""
    raw_date = col("tanggal_realisasi")
    return raw_df.filter(
        raw_date.isNotNull() & parse_month_first_date(raw_date).isNull()
    )


def get_dated_assignments(raw_df: DataFrame, strict: bool = True) -> DataFrame:
    """Select ``tanggal``, ``vehicle_id`` and ``rute_realisasi`` of dated rows; keep duplicates."""
    parsed = parse_assignments(raw_df, strict).filter(col("tanggal").isNotNull())
    return parsed.select(*VEHICLE_DAY_KEYS, "rute_realisasi")


def distinct_routes(assignments: DataFrame) -> DataFrame:
    """Return the distinct ``route_code`` values per vehicle-day, dropping rows with nulls."""
    renamed = assignments.withColumnRenamed("rute_realisasi", "route_code")
    return renamed.dropna().distinct()


def get_unambiguous_routes(assignments: DataFrame) -> DataFrame:
    """Return the ``route_code`` of each vehicle-day that has exactly one distinct route."""
    grouped = assignments.dropna().groupBy(*VEHICLE_DAY_KEYS)
    route = col("rute_realisasi")
    route_bounds = grouped.agg(
        F.min(route).alias("route_code"), F.max(route).alias("to")
    )
    return route_bounds.filter(col("route_code") == col("to")).drop("to")


def get_distinct_shelters(corridors: DataFrame) -> DataFrame:
    """Return the distinct ``shelter_name`` values in the corridor lookup."""
    return (
        corridors.select(col("shelter_name_var").alias("shelter_name"))
        .dropna()
        .distinct()
    )


def get_shelter_corridor_pairs(corridors: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``shelter_name`` and ``corridor_code``."""
    pairs = corridors.select(
        col("shelter_name_var").alias("shelter_name"), "corridor_code"
    )
    return pairs.dropna().distinct()


def read_assignments(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read dated assignments. Unparseable dates are dropped, or fail the query if ``strict``."""
    return get_dated_assignments(read_table(spark, data_dir, ASSIGNMENTS), strict)


def uses_assignments(query: Callable) -> Callable:
    """Mark a query that drops unparseable assignments, so that callers can check for them."""
    query.uses_assignments = True
    return query
