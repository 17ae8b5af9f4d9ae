"""Output tables that store published reports across runs."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from fareflow.functions.clock import timestamp_ntz_literal
from fareflow.schemas import TEXT, Report, concat_schemas, layout
from fareflow.sources import files
from fareflow.sources.tables import conform_to_schema


def format_run_label(run_time: datetime) -> str:
    """Format a run timestamp as a filename-safe label that sorts chronologically."""
    return run_time.isoformat().replace("-", "").replace(":", "")


def with_audit_columns(
    report: Report, df: DataFrame, run_time: datetime, last_id: int = 0
) -> DataFrame:
    """Add ``created_at`` and an ``id`` greater than ``last_id`` that increases in key order.

    As with a database sequence, IDs have gaps: each task numbers its own range of keys.
    """
    return df.orderBy(*report.keys).select(
        (monotonically_increasing_id() + (last_id + 1)).alias("id"),
        "*",
        timestamp_ntz_literal(run_time).alias("created_at"),
    )


class ReportStore(Protocol):
    """A storage backend for published report tables: a directory or a database."""

    def read_report(self, report: Report) -> DataFrame:
        """Read all published rows of a report, including ``id`` and ``created_at``."""

    def add_report(
        self, report: Report, df: DataFrame, run_time: datetime, replace: bool = False
    ) -> None:
        """Append a run's rows, creating the table if it does not exist.

        Writes are idempotent per ``run_time``. With ``replace``, earlier runs' rows are deleted.
        """


@dataclass(frozen=True)
class ReportFolder:
    """A report store backed by plain Parquet, with one partition per run."""

    spark: SparkSession
    root: str

    def read_report(self, report: Report) -> DataFrame:
        return self._runs(report).drop("run")

    def add_report(
        self, report: Report, df: DataFrame, run_time: datetime, replace: bool = False
    ) -> None:
        run_label = format_run_label(run_time)
        last_id = 0
        if not replace and files.exists(self.spark, self._path(report)):
            other_runs_df = self._runs(report).filter(col("run") != run_label)
            last_id = other_runs_df.agg(F.max("id")).first()[0] or 0
        output_df = conform_to_schema(
            with_audit_columns(report, df, run_time, last_id), report.table_schema
        )
        writer = (
            output_df.withColumn("run", lit(run_label))
            .write.partitionBy("run")
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "static" if replace else "dynamic")
        writer.parquet(self._path(report))

    def _runs(self, report: Report) -> DataFrame:
        schema = concat_schemas(report.table_schema, layout(run=TEXT))
        return self.spark.read.schema(schema).parquet(self._path(report))

    def _path(self, report: Report) -> str:
        return f"{self.root}/{report.table}"
