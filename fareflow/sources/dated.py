"""Parquet tables partitioned by service date."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fareflow.scratch import Scratch
from fareflow.sources import files
from fareflow.sources.tables import conform_to_schema, create_empty_dataframe


def date_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    """Return a date-partitioned writer, rebalanced to avoid small files and split skewed dates."""
    return df.hint("rebalance", "tanggal").write.partitionBy("tanggal")


def collect_distinct_dates(df: DataFrame) -> set[date]:
    """Collect the distinct non-null dates in ``df``. Low cardinality keeps the result small."""
    return {row.tanggal for row in df.select("tanggal").dropna().distinct().collect()}


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by ``tanggal``, with a default partition for null dates."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        if not files.exists(self.spark, self.path):
            return create_empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def fetch(self, start_date: date, end_date: date) -> DataFrame:
        """Read rows from ``start_date`` to ``end_date`` inclusive, pruning other partitions."""
        return self.read().filter(col("tanggal").between(start_date, end_date))

    def stored_dates(self) -> set[date]:
        """Return the dates that have a partition directory."""
        partition_dirs = files.glob_paths(self.spark, f"{self.path}/tanggal=????-??-??")
        return {date.fromisoformat(path.rpartition("=")[2]) for path in partition_dirs}

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._overwrite(df, "static")

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for ``dates`` from ``df``, leaving other partitions untouched.

        Partitions with no new rows are emptied. If interrupted, retry the call.
        """
        with Scratch(self.spark) as scratch:
            replacement_df = scratch.materialize(
                df.filter(col("tanggal").isin(list(dates)))
            )
            self._overwrite(replacement_df, "dynamic")
            empty_df = create_empty_dataframe(self.spark, self.schema).drop("tanggal")
            for day in self.stored_dates().intersection(dates) - collect_distinct_dates(
                replacement_df
            ):
                empty_df.write.mode("overwrite").parquet(f"{self.path}/tanggal={day}")

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = date_partitioned_writer(conform_to_schema(df, self.schema)).mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(self.path)
