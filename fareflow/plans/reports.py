"""The daily reports: customers and revenue by card type, route, fare and corridor.

"Customers" (``jumlah_pelanggan``) counts taps with a card number, not distinct cards. Both
measures are therefore additive, so a report can be built from taps or any finer-grained aggregate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fareflow.operators.combine import union_with_label
from fareflow.plans.attribution import filter_reportable_assignments, join_assignments
from fareflow.plans.lookups import (
    VEHICLE_DAY_KEYS,
    read_assignments,
    get_shelter_corridor_pairs,
    uses_assignments,
)
from fareflow.plans.taps import CARD_COLUMN, is_feed, read_taps
from fareflow.schemas import (
    BUS,
    BY_CARD_TYPE,
    BY_FARE,
    BY_ROUTE,
    CORRIDORS,
    HALTE,
    MEASURES,
    ROUTES,
    Report,
)
from fareflow.sources.tables import read_table

PRE_AGGREGATION_KEYS = (
    "feed",
    "tanggal",
    "gate_in_boo",
    "card_type",
    "tarif",
    "vehicle_id",
)


def with_measures(taps: DataFrame) -> DataFrame:
    """Add the per-tap report measures, and the fare as the grouping key ``tarif``."""
    customer_count = col(CARD_COLUMN).isNotNull().cast("long")
    fare = col("fare")
    return taps.withColumns(
        {"tarif": fare, "jumlah_pelanggan": customer_count, "total_amount": fare}
    )


def sum_measures() -> list[Column]:
    """Return a sum expression for each report measure."""
    return [F.sum(name).alias(name) for name in MEASURES]


def pre_aggregate_taps(
    taps: DataFrame, *extra_keys: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Sum the measures and count ``taps`` at the coarsest grain that supports all reports."""
    grouped = with_measures(taps).groupBy(*PRE_AGGREGATION_KEYS, *extra_keys)
    return grouped.agg(*sum_measures(), count("*").alias("taps"), *also)


def drop_null_keys(df: DataFrame, report: Report) -> DataFrame:
    """Drop rows with a null in any grouping key of ``report``, which has no null groups."""
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in report.keys))


def summarize(measures_df: DataFrame, report: Report) -> DataFrame:
    """Sum the measures by the grouping keys of ``report``."""
    return (
        drop_null_keys(measures_df, report).groupBy(*report.keys).agg(*sum_measures())
    )


def summarize_routes(
    measures_df: DataFrame, assignments: DataFrame, routes: DataFrame
) -> DataFrame:
    """Build the route report, pre-aggregating by vehicle-day to avoid joining individual taps."""
    bus_measures = measures_df.filter(is_feed(BUS))
    daily_totals = bus_measures.groupBy(*VEHICLE_DAY_KEYS, "gate_in_boo").agg(
        *sum_measures()
    )
    return summarize(
        join_assignments(
            daily_totals, filter_reportable_assignments(assignments, routes), "inner"
        ),
        BY_ROUTE,
    )


def build_reports(
    pre_aggregated: DataFrame, assignments: DataFrame, routes: DataFrame
) -> dict[Report, DataFrame]:
    """Build the three daily reports. Each reads ``pre_aggregated``, so materialize it first."""
    return {
        BY_CARD_TYPE: summarize(pre_aggregated, BY_CARD_TYPE),
        BY_ROUTE: summarize_routes(pre_aggregated, assignments, routes),
        BY_FARE: summarize(pre_aggregated, BY_FARE),
    }


def union_reports(reports: Mapping[Report, DataFrame]) -> DataFrame:
    """Union reports, labeled by ``report``, with the grouping value as a string ``group_key``."""

    def align_schema(report: Report, df: DataFrame) -> DataFrame:
        group_column = report.groups.names[0]
        route_name = (
            col("route_name") if report == BY_ROUTE else lit(None).cast("string")
        )
        common_columns = [
            col(group_column).cast("string").alias("group_key"),
            route_name.alias("route_name"),
        ]
        columns = [column for column in df.columns if column != "route_name"]
        group_index = columns.index(group_column)
        return df.select(
            *columns[:group_index], *common_columns, *columns[group_index + 1 :]
        )

    aligned_reports = {
        report.name: align_schema(report, df) for report, df in reports.items()
    }
    return union_with_label("report", aligned_reports)


def report_by_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily customers and revenue by card type and gate direction, across both feeds."""
    return summarize(with_measures(read_taps(spark, data_dir)), BY_CARD_TYPE)


def report_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily customers and revenue by fare and gate direction, across both feeds."""
    return summarize(with_measures(read_taps(spark, data_dir)), BY_FARE)


@uses_assignments
def report_by_route(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report daily customers and revenue by route and gate direction, for bus taps with a route.

    An assignment with an unparseable date is skipped or, if ``strict``, fails the query.
    """
    assignments = read_assignments(spark, data_dir, strict)
    measures_df = with_measures(read_taps(spark, data_dir, BUS))
    return summarize_routes(
        measures_df, assignments, read_table(spark, data_dir, ROUTES)
    )


def summarize_corridors(shelter_taps: DataFrame, corridors: DataFrame) -> DataFrame:
    """Build the corridor report.

    A tap counts once for each corridor of its shelter, or under a null corridor if none matches.
    """
    daily_totals = (
        with_measures(shelter_taps.filter(col("tanggal").isNotNull()))
        .groupBy("tanggal", "shelter_name", "gate_in_boo")
        .agg(*sum_measures())
    )
    corridor_names = corridors.groupBy("corridor_code").agg(
        F.min("corridor_name").alias("corridor_name")
    )
    shelter_corridors = get_shelter_corridor_pairs(corridors).join(
        corridor_names, "corridor_code"
    )
    return (
        daily_totals.join(shelter_corridors, "shelter_name", "left")
        .groupBy("tanggal", "corridor_code", "corridor_name", "gate_in_boo")
        .agg(*sum_measures())
    )


def report_by_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily customers and revenue by corridor, the shelter version of the route report."""
    corridors = read_table(spark, data_dir, CORRIDORS)
    return summarize_corridors(read_taps(spark, data_dir, HALTE), corridors)
