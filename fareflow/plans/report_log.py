"""Append-only log of the published route report. Every run appends all of its dates again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, shiftright, struct

from fareflow.operators.sequences import with_lag_lead
from fareflow.schemas import BY_ROUTE, MEASURES, REPORT_LOG, Report
from fareflow.sources.tables import read_table

# Each key's rows are compared in buckets of 2**16 consecutive ids.
ID_BUCKET_BITS = 16


def get_latest_versions(report_log: DataFrame, report: Report = BY_ROUTE) -> DataFrame:
    """Return the row with the highest ``id`` for each key, with a count of its ``versions``."""
    latest = max_by(struct(*MEASURES, "id", "created_at"), "id").alias("latest")
    latest_by_key = report_log.groupBy(*report.keys).agg(
        latest, count("*").alias("versions")
    )
    return latest_by_key.select(*report.keys, "latest.*", "versions")


def find_restatements(report_log: DataFrame, report: Report = BY_ROUTE) -> DataFrame:
    """Return rows whose measures differ from their key's previous version, with the deltas."""
    history = with_lag_lead(
        report_log.withColumn("figures", struct(*MEASURES)),
        report.keys,
        ["id"],
        previous=["id", "figures"],
        slices=[shiftright("id", ID_BUCKET_BITS)],
    )
    current = col("figures")
    previous = col("previous.figures")
    count_change, amount_change = (
        current[name].cast("long") - previous[name] for name in MEASURES
    )
    return history.filter(current != previous).select(
        "id",
        col("previous.id").alias("previous_id"),
        "created_at",
        *report.keys,
        count_change.alias("count_change"),
        amount_change.alias("amount_change"),
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report published measures that were changed by a later run."""
    return find_restatements(read_table(spark, data_dir, REPORT_LOG))
