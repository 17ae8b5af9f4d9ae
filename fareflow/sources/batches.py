"""Parquet tables written incrementally in numbered batches.

Each batch is a ``batch=<id>`` directory and is committed once Spark writes its ``_SUCCESS`` marker.
Partial writes are therefore invisible and replaying a committed batch is a no-op, which gives
streams and retried jobs exactly-once writes. A table supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from fareflow.operators.combine import join_null_safe
from fareflow.operators.dedup import keep_first
from fareflow.schemas import BOOLEAN, LONG, concat_schemas, layout
from fareflow.scratch import Scratch
from fareflow.sources import files
from fareflow.sources.dated import collect_distinct_dates
from fareflow.sources.tables import conform_to_schema, create_empty_dataframe


@dataclass(frozen=True)
class AppendTable:
    """An append-only table."""

    spark: SparkSession
    path: str
    schema: StructType

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_ids = (
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def is_finished(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed ones, including the ``batch`` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        schema = concat_schemas(self.schema, layout(batch=LONG))
        if not batch_ids:
            return create_empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).select(*schema.names)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as a batch, unless that batch is already committed."""
        if not self.is_finished(batch_id):
            self.rewrite(df, batch_id)

    def rewrite(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as a batch, overwriting any existing data in that batch."""
        writer = conform_to_schema(df, self.schema).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key. Key comparison is null-safe.

    Each batch writes only changed rows, and reads return the latest row per key. After
    ``compact_after`` batches, the table is compacted into a key-sorted snapshot for later reads.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    compact_after: int = 20

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return self._log("changes").next_batch()

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` a batch or for keys in ``matching``."""
        snapshot_ids, change_ids = self._live_batches(before)
        snapshot_df, changes_df = self._log("snapshots").read(snapshot_ids), self._log(
            "changes"
        ).read(change_ids)
        if matching is not None:
            snapshot_df, changes_df = (
                self._by_keys(df, matching, "semi") for df in (snapshot_df, changes_df)
            )
        latest_df = keep_first(changes_df, self.keys, desc("batch")).filter(
            ~col("withdrawn")
        )
        return (
            self._by_keys(snapshot_df, changes_df, "anti")
            .union(latest_df)
            .select(*self.schema.names)
        )

    def upsert(
        self, df: DataFrame, batch_id: int, withdraw: Column | None = None
    ) -> None:
        """Upsert ``df``, which must be unique by key; delete keys where ``withdraw`` is true."""
        is_deleted = lit(False) if withdraw is None else withdraw
        self._log("changes").append(df.withColumn("withdrawn", is_deleted), batch_id)
        if len(self._live_batches(batch_id + 1)[1]) >= self.compact_after:
            snapshot_df = self.read(before=batch_id + 1).withColumn(
                "withdrawn", lit(False)
            )
            self._log("snapshots").append(snapshot_df.orderBy(*self.keys), batch_id)

    def accumulate(
        self, increments_df: DataFrame, batch_id: int, agg_exprs: Sequence[Column]
    ) -> None:
        """Merge ``increments_df`` into the existing rows by key, aggregating with ``agg_exprs``.

        The increments are materialized first so Spark can tell if they are small enough to
        broadcast, which avoids shuffling the table. If the first key is ``tanggal``, only the
        increments' dates are read.
        """
        with Scratch(self.spark) as scratch:
            increments_df = scratch.materialize(increments_df)
            existing_df = self.read(before=batch_id, matching=increments_df)
            if self.keys[0] == "tanggal":
                date_col = col("tanggal")
                existing_df = existing_df.filter(
                    date_col.isin(list(collect_distinct_dates(increments_df)))
                    | date_col.isNull()
                )
            self.upsert(
                existing_df.unionByName(increments_df)
                .groupBy(*self.keys)
                .agg(*agg_exprs),
                batch_id,
            )

    def _log(self, name: str) -> AppendTable:
        schema = concat_schemas(self.schema, layout(withdrawn=BOOLEAN))
        return AppendTable(self.spark, f"{self.path}/{name}", schema)

    def _live_batches(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._log("snapshots").batches(before)[-1:]
        change_ids = self._log("changes").batches(before)
        return snapshot_ids, [
            batch_id
            for batch_id in change_ids
            if batch_id > max(snapshot_ids, default=-1)
        ]

    def _by_keys(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(left_df, right_df.select(*self.keys), self.keys, how)
