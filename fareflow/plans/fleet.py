"""Fleet queries: route assignments, reconciliation against taps, and productivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from fareflow.functions.clock import week_start
from fareflow.operators.combine import join_null_safe
from fareflow.operators.sequences import date_streak_id
from fareflow.plans.lookups import (
    VEHICLE_DAY_KEYS,
    distinct_routes,
    read_assignments,
    uses_assignments,
)
from fareflow.plans.taps import TIME_COLUMN, UNKNOWN, read_taps
from fareflow.schemas import BUS
from fareflow.scratch import materialize

CARRY_FORWARD_DAYS = 7


def _filter_attributable_taps(bus_taps: DataFrame) -> DataFrame:
    return bus_taps.dropna(subset=[TIME_COLUMN, "no_body_var"])


def _aggregate_vehicle_days(bus_taps: DataFrame) -> DataFrame:
    grouped = bus_taps.groupBy(*VEHICLE_DAY_KEYS)
    return grouped.agg(count("*").alias("taps"), F.sum("fare").alias("total_amount"))


def compute_assignment_periods(assignments: DataFrame) -> DataFrame:
    """Collapse consecutive assignment dates into date ranges per vehicle and route."""
    keys = ["vehicle_id", "route_code"]
    return (
        distinct_routes(assignments)
        .withColumn("spell", date_streak_id(keys, "tanggal"))
        .groupBy(*keys, "spell")
        .agg(
            F.min("tanggal").alias("valid_from"),
            F.max("tanggal").alias("valid_to"),
            count("*").cast("int").alias("days"),
        )
        .drop("spell")
    )


@uses_assignments
def vehicle_route_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's route assignment history as date ranges."""
    return compute_assignment_periods(read_assignments(spark, data_dir))


def find_duplicate_assignments(
    bus_taps: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Find vehicle-days with multiple assignment rows and compute the overcounted revenue."""
    duplicates = (
        assignments.groupBy(*VEHICLE_DAY_KEYS)
        .agg(
            count("*").alias("assignments"),
            count_distinct("rute_realisasi").alias("distinct_routes"),
        )
        .filter(col("assignments") > 1)
    )
    return (
        join_null_safe(
            duplicates, _aggregate_vehicle_days(bus_taps), VEHICLE_DAY_KEYS, "left"
        )
        .fillna(0, ["taps", "total_amount"])
        .withColumn("surplus_amount", col("total_amount") * (col("assignments") - 1))
        .drop("total_amount")
    )


@uses_assignments
def assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vehicle-days whose multiple assignments inflate taps and revenue by join fan-out."""
    return find_duplicate_assignments(
        read_taps(spark, data_dir, BUS), read_assignments(spark, data_dir)
    )


def reconcile_assignments(bus_taps: DataFrame, assignments: DataFrame) -> DataFrame:
    """Classify each vehicle-day as "matched", "unassigned" or "idle", for dates that have taps."""
    actual = materialize(_aggregate_vehicle_days(_filter_attributable_taps(bus_taps)))
    planned = (
        assignments.dropna(subset="vehicle_id")
        .join(actual.select("tanggal").distinct(), "tanggal", "semi")
        .select(*VEHICLE_DAY_KEYS, lit(True).alias("assigned"))
        .distinct()
    )
    coverage = (
        when(col("taps").isNull(), "idle")
        .when(col("assigned"), "matched")
        .otherwise("unassigned")
    )
    return (
        actual.join(planned, VEHICLE_DAY_KEYS, "full")
        .select(*VEHICLE_DAY_KEYS, coverage.alias("coverage"), "taps", "total_amount")
        .fillna(0)
    )


@uses_assignments
def assignment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which buses ran unassigned and which assigned buses recorded no taps."""
    taps = read_taps(spark, data_dir, BUS)
    return reconcile_assignments(taps, read_assignments(spark, data_dir))


def infer_missing_routes(bus_taps: DataFrame, assignments: DataFrame) -> DataFrame:
    """Forward-fill unassigned vehicle-days that have taps with the vehicle's latest route.

    The lookback is only a week, so this as-of join runs as an equi-join on each preceding date.
    """
    unassigned = _aggregate_vehicle_days(_filter_attributable_taps(bus_taps)).join(
        assignments, VEHICLE_DAY_KEYS, "anti"
    )
    lookback_dates = sequence(
        date_sub("tanggal", CARRY_FORWARD_DAYS), date_sub("tanggal", 1)
    )
    known_routes = (
        assignments.dropna()
        .groupBy(col("tanggal").alias("source_date"), "vehicle_id")
        .agg(F.min("rute_realisasi").alias("route_code"))
    )
    candidate = when(col("route_code").isNotNull(), struct("source_date", "route_code"))
    return (
        unassigned.withColumn("source_date", explode(lookback_dates))
        .join(known_routes, ["source_date", "vehicle_id"], "left")
        .groupBy(*unassigned.columns)
        .agg(F.max(candidate).alias("latest"))
        .select(*unassigned.columns, "latest.*")
    )


@uses_assignments
def carry_forward_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a route for each unassigned vehicle-day from the vehicle's recent assignments."""
    return infer_missing_routes(
        read_taps(spark, data_dir, BUS), read_assignments(spark, data_dir)
    )


def summarize_operator_weeks(bus_taps: DataFrame) -> DataFrame:
    """Aggregate vehicles, vehicle-days, boardings and revenue per operator and week."""
    active_day_count = bit_count(bit_or(expr("shiftleft(1, weekday(tanggal))")))
    vehicle_weeks = (
        _filter_attributable_taps(bus_taps)
        .groupBy(
            coalesce("armada_id_var", lit(UNKNOWN)).alias("fleet_id"),
            week_start(col("tanggal")).alias("week_start"),
            "vehicle_id",
        )
        .agg(
            active_day_count.alias("vehicle_days"),
            count_if("gate_in_boo").alias("boardings"),
            F.sum("fare").alias("total_amount"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("vehicle_days", "boardings", "total_amount")
    ]
    return (
        vehicle_weeks.groupBy("fleet_id", "week_start")
        .agg(count("*").alias("vehicles"), *sum_exprs)
        .withColumn("boardings_per_vehicle_day", col("boardings") / col("vehicle_days"))
    )


def fleet_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly vehicles in service, boardings and revenue per fleet operator."""
    return summarize_operator_weeks(read_taps(spark, data_dir, BUS))
