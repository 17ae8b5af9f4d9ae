"""Drift detection: hold back deliveries whose value distributions differ from the stored taps.

A changed fare table, a renamed status or a wrong time zone passes every format check but still
corrupts the reports. These problems show up as a shift in value frequencies.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    hour,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from fareflow.jobs.runs import Metrics
from fareflow.operators.combine import summarize_groups, union_all
from fareflow.plans.deliveries import Delivery, read_deliveries, quarantine_invalid_rows
from fareflow.plans.taps import TIME_COLUMN, column_or_default
from fareflow.schemas import FEEDS, Feed
from fareflow.scratch import Scratch
from fareflow.session import run_concurrently
from fareflow.sources.tables import TableFolder, TableStore

DRIFT_THRESHOLD = 0.1

_COLUMN_KEY = ["feed", "column_name"]
_COUNT_COLUMNS = [
    "stored_rows",
    "delivered_rows",
    "stored_nulls",
    "delivered_nulls",
    "new_values",
]


def _monitored_columns(feed: Feed) -> dict[str, Column]:
    """Return the expression to compare for each column. Timestamps are compared by hour of day."""
    raw_columns = ("card_type_var", "fare_int", "status_var", feed.site_column)
    flags = {
        name: column_or_default(name) for name in ("gate_in_boo", "free_service_boo")
    }
    return {
        **{name: col(name) for name in raw_columns},
        **flags,
        TIME_COLUMN: hour(TIME_COLUMN),
    }


def count_values(
    feed: Feed, stored_df: DataFrame, delivered_df: DataFrame
) -> DataFrame:
    """Count the ``stored`` and ``delivered`` rows per monitored column and ``value``."""
    value_exprs = [
        expr.cast("string").alias(name)
        for name, expr in _monitored_columns(feed).items()
    ]
    sources = {False: stored_df, True: delivered_df}
    combined_df = union_all(
        df.select(lit(is_new).alias("new"), *value_exprs)
        for is_new, df in sources.items()
    )
    return (
        combined_df.unpivot("new", None, "column_name", "value")
        .groupBy(lit(feed.name).alias("feed"), "column_name", "value")
        .agg(count_if(~col("new")).alias("stored"), count_if("new").alias("delivered"))
    )


def measure_drift(counts_df: DataFrame, threshold: float) -> DataFrame:
    """Compute the counts, ``distance`` and ``drifted`` flag per feed and monitored column.

    ``distance`` is the total variation distance, from 0 to 1: the fraction of rows that would
    have to change for the distributions to match. It is summed as integers so that rounding error
    cannot push a column over the threshold. If either side is empty, the distance is null and the
    column is flagged as drifted.
    """
    stored = col("stored")
    delivered = col("delivered")
    is_null = isnull("value")
    totals_df = summarize_groups(
        counts_df,
        _COLUMN_KEY,
        F.sum(stored).alias("stored_rows"),
        F.sum(delivered).alias("delivered_rows"),
        F.sum(when(is_null, stored)).alias("stored_nulls"),
        F.sum(when(is_null, delivered)).alias("delivered_nulls"),
        count_if(~is_null & (stored == 0)).alias("new_values"),
    )
    stored_total, delivered_total = (
        col(name).cast("decimal(18)") for name in _COUNT_COLUMNS[:2]
    )
    abs_diff_sum = F.sum(
        F.abs(stored * delivered_total - delivered * stored_total)
    ).cast("double")
    distance = try_divide(
        abs_diff_sum, 2 * (stored_total * delivered_total).cast("double")
    )
    grouped = counts_df.join(totals_df, _COLUMN_KEY).groupBy(
        *_COLUMN_KEY, *_COUNT_COLUMNS
    )
    keys = [
        struct(lit(feed.name), lit(name))
        for feed in FEEDS
        for name in _monitored_columns(feed)
    ]
    columns_df = (
        counts_df.sparkSession.range(1).select(inline(array(*keys))).toDF(*_COLUMN_KEY)
    )
    drift_df = columns_df.join(
        grouped.agg(distance.alias("distance")), _COLUMN_KEY, "left"
    )
    has_drifted = isnull("distance") | (col("distance") > threshold)
    return drift_df.fillna(0, _COUNT_COLUMNS).withColumn("drifted", has_drifted)


def validate_delivery(
    deliveries: Mapping[Feed, Delivery],
    baseline: TableStore,
    output_dir: str,
    threshold: float = DRIFT_THRESHOLD,
    quarantine_dir: str | None = None,
) -> Metrics:
    """Check each feed for drift and write it to ``released`` or ``held`` under ``output_dir``.

    Drift results are written alongside, to ``findings.parquet``. A feed is held if any column has
    drifted. Its table in the other directory is truncated so that no stale output remains.
    Without a quarantine, an invalid row fails the job.
    """
    rejected_counts = quarantine_invalid_rows(deliveries, quarantine_dir)
    valid_dfs = {feed: deliveries[feed].readable for feed in FEEDS}
    counts_df = union_all(
        count_values(feed, baseline.read(feed.table), valid_dfs[feed]) for feed in FEEDS
    )
    spark = counts_df.sparkSession
    with Scratch(spark) as scratch:
        drift_df = measure_drift(scratch.materialize(counts_df), threshold)
        drift_df.write.mode("overwrite").parquet(f"{output_dir}/findings.parquet")
    drifted_rows = (
        read_findings(spark, output_dir)
        .filter("drifted")
        .select(*_COLUMN_KEY)
        .collect()
    )

    def write_feed(feed: Feed) -> dict:
        drifted_columns = sorted(
            row.column_name for row in drifted_rows if row.feed == feed.name
        )
        status, other_status = (
            ("held", "released") if drifted_columns else ("released", "held")
        )
        TableFolder(spark, f"{output_dir}/{other_status}").replace(
            feed.table, valid_dfs[feed].limit(0)
        )
        TableFolder(spark, f"{output_dir}/{status}").replace(
            feed.table, valid_dfs[feed]
        )
        return {
            "verdict": status,
            "drifted": drifted_columns,
            "set_aside": rejected_counts[feed],
        }

    return {
        feed.table: metrics
        for feed, metrics in run_concurrently(spark, write_feed, FEEDS).items()
    }


def read_findings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the drift results most recently written to ``output_dir``."""
    return spark.read.parquet(f"{output_dir}/findings.parquet")


def job_vet_delivery(
    spark: SparkSession, data_dir: str, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Return the drift between the delivery and the stored taps for each monitored column."""
    output_dir = Scratch(spark).path("vetted")
    with Scratch(spark) as scratch:
        deliveries = read_deliveries(spark, data_dir, scratch)
        baseline = TableFolder(spark, data_dir)
        validate_delivery(
            deliveries, baseline, output_dir, threshold, f"{output_dir}/quarantine"
        )
    return read_findings(spark, output_dir)
