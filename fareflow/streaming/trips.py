"""Incremental matching of shelter trips from taps that may arrive out of order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when

from fareflow.functions.clock import time_slot
from fareflow.plans.histories import with_hot_card_flag
from fareflow.plans.taps import CARD_COLUMN, TIME_COLUMN, filter_rider_taps
from fareflow.plans.trips import (
    MAX_TRIP_DURATION,
    is_trip_start,
    trip_columns,
    with_next_tap,
)
from fareflow.schemas import (
    DATE,
    BOOLEAN,
    HALTE,
    LONG,
    TEXT,
    TIMESTAMP,
    concat_schemas,
    layout,
)
from fareflow.sources.batches import UpsertTable
from fareflow.sources.dated import collect_distinct_dates
from fareflow.sources.files import exists
from fareflow.sources.tables import create_empty_dataframe
from fareflow.streaming.taps import TapStream

_TAP_SCHEMA = layout(
    feed=TEXT,
    line_no=LONG,
    card_number_var=TEXT,
    waktu_transaksi=TIMESTAMP,
    tanggal=DATE,
    gate_in_boo=BOOLEAN,
    place=TEXT,
)
_STORED_TAP_SCHEMA = concat_schemas(_TAP_SCHEMA, layout(batch=LONG))
_TRIP_SCHEMA = layout(
    entry_line_no=LONG,
    exit_line_no=LONG,
    card_number_var=TEXT,
    entry_time=TIMESTAMP,
    exit_time=TIMESTAMP,
    origin=TEXT,
    destination=TEXT,
)


class ShelterTrips(TapStream):
    """Maintains completed shelter trips. A late tap can complete, update or retract a trip.

    A tap only affects entries on the same card in the preceding three hours. Each micro-batch
    therefore recomputes pairs from its own taps and the stored taps close in time, and no card
    history is held in streaming state. Stored taps are partitioned by date, so a batch reads only
    its own and adjacent dates, however long the stream has run.
    """

    feeds = (HALTE,)
    columns = tuple(_TAP_SCHEMA.names)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._history = f"{root}/taps"
        self.table = UpsertTable(
            spark, f"{root}/trips", _TRIP_SCHEMA, ["entry_line_no"]
        )

    def absorb(self, taps_df: DataFrame, batch: int) -> None:
        new_df = filter_rider_taps(taps_df).withColumn("batch", lit(batch))
        if not (dates := collect_distinct_dates(new_df)):
            return
        stored_days = {
            day
            for day in _include_adjacent_days(dates)
            if exists(self.spark, self._folder(day))
        }
        writer = new_df.hint("rebalance", "tanggal").write.partitionBy(
            "tanggal", "batch"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._history
        )
        paired_df = with_next_tap(self._around(new_df, stored_days, batch), "batch")
        is_new = col("batch") == batch
        next_is_new = col("following.batch") == batch
        within_max_duration = (
            col("following")[TIME_COLUMN] - col(TIME_COLUMN) <= MAX_TRIP_DURATION
        )
        is_affected = when(is_new, is_trip_start()).otherwise(
            next_is_new & within_max_duration
        )
        changes_df = paired_df.filter(col("gate_in_boo") & is_affected)
        changes_df = changes_df.select(
            *trip_columns(), is_trip_start().alias("is_trip")
        )
        self.table.upsert(changes_df, batch, withdraw=~col("is_trip"))

    def read(self) -> DataFrame:
        return self.table.read()

    def _around(
        self, new_df: DataFrame, stored_days: set[date], batch: int
    ) -> DataFrame:
        """Return the new taps plus at least all stored taps on their cards within three hours."""
        history_df = self._stored(stored_days).filter(col("batch") < batch)
        candidates_df = new_df.filter(
            col("tanggal").isin(sorted(_include_adjacent_days(stored_days)))
        )
        slot = time_slot(col(TIME_COLUMN), MAX_TRIP_DURATION)
        join_keys_df = candidates_df.select(
            CARD_COLUMN, explode(sequence(slot - 1, slot + 1)).alias("slot")
        )
        matched_df = history_df.withColumn("slot", slot).join(
            join_keys_df.distinct(), [CARD_COLUMN, "slot"], "semi"
        )
        # A union runs in its left side's session, and AQE is disabled in the streaming session.
        return with_hot_card_flag(
            matched_df.drop("slot").unionByName(new_df), history_df, new_df
        )

    def _stored(self, days: set[date]) -> DataFrame:
        if not days:
            return create_empty_dataframe(self.spark, _STORED_TAP_SCHEMA)
        reader = self.spark.read.schema(_STORED_TAP_SCHEMA).option(
            "basePath", self._history
        )
        return reader.parquet(*map(self._folder, sorted(days)))

    def _folder(self, day: date) -> str:
        return f"{self._history}/tanggal={day}"


def _include_adjacent_days(days: set[date]) -> set[date]:
    return {day + timedelta(offset) for day in days for offset in (-1, 0, 1)}
