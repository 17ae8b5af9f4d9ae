"""Streaming tap deduplication and the base class for tables updated from incoming taps."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from fareflow.operators.combine import union_all
from fareflow.plans.taps import (
    CARD_COLUMN,
    TIME_COLUMN,
    UNKNOWN,
    with_derived_columns,
    is_feed,
    is_successful,
    union_by_feed,
)
from fareflow.schemas import (
    DATE,
    FEEDS,
    BOOLEAN,
    HALTE,
    LONG,
    TEXT,
    TIMESTAMP,
    Feed,
    layout,
)
from fareflow.sources.batches import AppendTable
from fareflow.streaming.runner import start_foreach_batch, state_settings

_DEDUP_KEYS = ("uuid", "feed")


def read_tap_stream(
    spark: SparkSession,
    landing_dir: str,
    feeds: Sequence[Feed],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each feed's typed Parquet files from ``<landing_dir>/<table>`` and union the feeds."""

    def read_feed(feed: Feed) -> DataFrame:
        reader = spark.readStream.schema(feed.table_schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{landing_dir}/{feed.table}")

    return union_by_feed({feed: read_feed(feed) for feed in feeds})


def with_occurrence_counts(taps_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union each micro-batch's rows with running counts of their ids, if seen more than once.

    ``dropDuplicates`` would keep an arbitrary row within a batch and send all rows for an id to
    one task. A running count is partially aggregated before the shuffle, and its state is one
    number per id.
    """
    counts_df = (
        taps_df.groupBy(*_DEDUP_KEYS)
        .agg(count("*").alias("seen"))
        .filter(col("seen") > 1)
    )
    tap = when(is_successful(), struct(*columns)).alias("tap")
    return union_all(
        [with_derived_columns(taps_df).select(*_DEDUP_KEYS, "line_no", tap), counts_df]
    )


def newly_accepted(batch: DataFrame) -> DataFrame:
    """Return the first occurrence of each new id, provided that tap was successful.

    ``batch`` is a micro-batch from ``with_occurrence_counts``. An id is new if all its occurrences
    so far are in this batch. An id without a running count has occurred only once.
    """
    is_new = (count("line_no") == coalesce(F.max("seen"), lit(1))).alias("is_new")
    deduplicated_df = batch.groupBy(*_DEDUP_KEYS).agg(
        is_new, min_by("tap", "line_no").alias("tap")
    )
    return deduplicated_df.filter(col("is_new") & col("tap").isNotNull()).select(
        "tap.*"
    )


class TapStream(ABC):
    """Base class for streams that incrementally update a result under ``root`` from incoming taps.

    A subclass declares the ``feeds`` it reads and the source or derived ``columns`` it needs, and
    receives each accepted tap exactly once. Deduplication keeps the row from the earliest batch,
    breaking ties by lowest ``line_no``. Ids are never evicted from state, so they are stored in
    RocksDB unless the session configures another state store. For ``single_pass``, see
    ``start_foreach_batch``.
    """

    feeds: Sequence[Feed] = FEEDS
    columns: Sequence[str]
    single_pass: bool = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def start(
        self,
        landing_dir: str,
        interval: timedelta | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process the available files and stop.

        ``state_partitions`` cannot be changed after the first run. It defaults to the session's
        number of shuffle partitions.
        """
        taps_df = read_tap_stream(self.spark, landing_dir, self.feeds, files_per_batch)
        counted_df = with_occurrence_counts(taps_df, self.columns)
        checkpoint_dir = f"{self.root}/_checkpoint"
        with state_settings(self.spark, state_partitions):
            return start_foreach_batch(
                counted_df,
                self.absorb,
                checkpoint_dir,
                interval,
                newly_accepted,
                self.single_pass,
            )

    @abstractmethod
    def absorb(self, taps_df: DataFrame, batch: int) -> None:
        """Apply a micro-batch's accepted taps to the stored result. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""


class CleanTaps(TapStream):
    """Maintains a single table of deduplicated, successful taps from both feeds."""

    columns = (
        *_DEDUP_KEYS,
        "line_no",
        TIME_COLUMN,
        "tanggal",
        "place",
        CARD_COLUMN,
        "card_type",
        "fare",
        "gate_in_boo",
    )
    single_pass = True
    schema = layout(
        feed=TEXT,
        line_no=LONG,
        uuid=TEXT,
        waktu_transaksi=TIMESTAMP,
        tanggal=DATE,
        place=TEXT,
        card_number_var=TEXT,
        card_type_var=TEXT,
        fare_int=LONG,
        gate_in_boo=BOOLEAN,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = AppendTable(spark, f"{root}/taps", self.schema)

    def absorb(self, taps_df: DataFrame, batch: int) -> None:
        if self.table.is_finished(batch):
            # The batch is already written, but must be consumed to commit the streaming state.
            taps_df.count()
            return
        place = coalesce("place", when(is_feed(HALTE), UNKNOWN))
        renames = {"card_type": "card_type_var", "fare": "fare_int"}
        self.table.append(
            taps_df.withColumn("place", place).withColumnsRenamed(renames), batch
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")
