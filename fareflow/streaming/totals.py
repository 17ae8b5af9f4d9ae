"""Running totals: the daily reports, shelter crowding and card balances.

Each micro-batch is aggregated independently and merged into the stored rows for the affected keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, window

from fareflow.functions.clock import service_date
from fareflow.plans.reports import (
    union_reports,
    summarize,
    summarize_routes,
    sum_measures,
    with_measures,
)
from fareflow.plans.taps import (
    CARD_COLUMN,
    TAP_ORDER,
    TIME_COLUMN,
    column_or_default,
    filter_rider_taps,
)
from fareflow.schemas import (
    BUS,
    BY_CARD_TYPE,
    BY_FARE,
    BY_ROUTE,
    DATE,
    HALTE,
    LONG,
    TEXT,
    TIMESTAMP,
    Report,
    layout,
)
from fareflow.sources.batches import UpsertTable
from fareflow.streaming.taps import TapStream

CROWDING_WINDOW = timedelta(minutes=15)
CROWDING_SLIDE = timedelta(minutes=5)


def _get_report_table(spark: SparkSession, root: str, report: Report) -> UpsertTable:
    return UpsertTable(spark, f"{root}/{report.name}", report.schema, report.keys)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


class CardAndFareReports(TapStream):
    """Maintains the card-type and fare reports for both feeds. Late taps update their own date."""

    columns = ("tanggal", "card_type", "fare", "gate_in_boo", CARD_COLUMN)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.tables = {
            r: _get_report_table(spark, root, r) for r in (BY_CARD_TYPE, BY_FARE)
        }

    def absorb(self, taps_df: DataFrame, batch: int) -> None:
        for report, table in self.tables.items():
            table.accumulate(
                summarize(with_measures(taps_df), report), batch, sum_measures()
            )

    def read(self) -> DataFrame:
        reports = {report: table.read() for report, table in self.tables.items()}
        return union_reports(reports).drop("route_name")


class RouteReport(TapStream):
    """Maintains the route report.

    A tap is attributed to a route on arrival, so its vehicle's assignment must already exist.
    """

    feeds = (BUS,)
    columns = ("feed", "tanggal", "vehicle_id", "fare", "gate_in_boo", CARD_COLUMN)

    def __init__(
        self, spark: SparkSession, root: str, assignments: DataFrame, routes: DataFrame
    ):
        super().__init__(spark, root)
        self.assignments = assignments
        self.routes = routes
        self.table = _get_report_table(spark, root, BY_ROUTE)

    def absorb(self, taps_df: DataFrame, batch: int) -> None:
        increments_df = summarize_routes(
            with_measures(taps_df), self.assignments, self.routes
        )
        self.table.accumulate(increments_df, batch, sum_measures())

    def read(self) -> DataFrame:
        return self.table.read()


class ShelterCrowding(TapStream):
    """Counts entries and exits per shelter in 15-minute windows that slide every 5 minutes."""

    feeds = (HALTE,)
    columns = ("shelter_name_var", TIME_COLUMN, "gate_in_boo")
    schema = layout(
        tanggal=DATE,
        shelter_name=TEXT,
        window_start=TIMESTAMP,
        entries=LONG,
        exits=LONG,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        keys = ["tanggal", "shelter_name", "window_start"]
        self.table = UpsertTable(spark, f"{root}/windows", self.schema, keys)

    def absorb(self, taps_df: DataFrame, batch: int) -> None:
        durations = [
            f"{duration.total_seconds()} seconds"
            for duration in (CROWDING_WINDOW, CROWDING_SLIDE)
        ]
        is_entry = col("gate_in_boo")
        increments_df = (
            taps_df.groupBy(
                column_or_default("shelter_name_var").alias("shelter_name"),
                window(TIME_COLUMN, *durations),
            )
            .agg(
                count_if(is_entry).alias("entries"), count_if(~is_entry).alias("exits")
            )
            .withColumn("window_start", col("window.start"))
            .withColumn("tanggal", service_date(col("window_start")))
            .drop("window")
        )
        self.table.accumulate(increments_df, batch, _sum_columns("entries", "exits"))

    def read(self) -> DataFrame:
        return self.table.read().drop("tanggal")


class CardBalances(TapStream):
    """Tracks each card's total spending and its balance after the latest tap by event time."""

    columns = (CARD_COLUMN, *TAP_ORDER, "balance_after_int", "fare")
    schema = layout(
        card_number_var=TEXT,
        latest=layout(
            waktu_transaksi=TIMESTAMP, feed=TEXT, line_no=LONG, balance_after_int=LONG
        ),
        taps=LONG,
        total_amount=LONG,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = UpsertTable(spark, f"{root}/cards", self.schema, [CARD_COLUMN])

    def absorb(self, taps_df: DataFrame, batch: int) -> None:
        per_tap_df = filter_rider_taps(
            taps_df.dropna(subset="balance_after_int")
        ).select(
            CARD_COLUMN,
            struct(*TAP_ORDER, "balance_after_int").alias("latest"),
            lit(1).alias("taps"),
            col("fare").alias("total_amount"),
        )
        agg_exprs = [
            F.max("latest").alias("latest"),
            *_sum_columns("taps", "total_amount"),
        ]
        self.table.accumulate(
            per_tap_df.groupBy(CARD_COLUMN).agg(*agg_exprs), batch, agg_exprs
        )

    def read(self) -> DataFrame:
        latest = col("latest")
        latest_columns = latest[TIME_COLUMN].alias("last_tap"), latest[
            "balance_after_int"
        ].alias("balance")
        return self.table.read().select(
            CARD_COLUMN, *latest_columns, "taps", "total_amount"
        )
