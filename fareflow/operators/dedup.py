"""Deduplication with explicit control over which row is kept."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number

from fareflow.operators.combine import join_null_safe
from fareflow.scratch import Scratch


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null keys compare equal.

    Spark plans a filter on rank 1 as a group limit both before and after the shuffle, so even a
    heavily duplicated key shuffles only one row per map task. Unlike ``min_by`` over a struct,
    this also allows column pruning down to the scan. List the highest-cardinality key first:
    Spark's sort is fast only on its leading column.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_copy", rank).filter(col("_copy") == 1).drop("_copy")


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in ``existing``. Null keys compare equal.

    ``incoming`` should already be materialized. ``existing`` is much larger, so it is first
    semi-joined to the incoming keys. Only its key columns are read, and it is not shuffled as long
    as the incoming keys are small enough to broadcast.
    """
    matched_keys = join_null_safe(
        existing.select(*keys), incoming.select(*keys), keys, "semi"
    )
    return join_null_safe(incoming, scratch.materialize(matched_keys), keys, "anti")


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row: ``total_rows``, ``distinct_ids`` and their difference, ``duplicate_rows``."""
    key_counts = df.groupBy(*keys).count()
    totals = key_counts.agg(
        coalesce(F.sum("count"), lit(0)).alias("total_rows"),
        count("*").alias("distinct_ids"),
    )
    return totals.withColumn("duplicate_rows", col("total_rows") - col("distinct_ids"))
