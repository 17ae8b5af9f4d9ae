"""Consecutive global row numbers without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from fareflow.scratch import Scratch


def number_rows_by_block(
    df: DataFrame, block_keys: Sequence[str], output_col: str, scratch: Scratch
) -> DataFrame:
    """Number rows from 1, ordered by block and then by read order within each block.

    A block, such as a file, is a contiguous range of rows read by one task. The rows are
    materialized with their position in the task, keeping it stable across later reads and task
    retries. The running sum of block sizes processes only one row per block.
    """
    indexed = scratch.materialize(
        df.withColumn("_place", monotonically_increasing_id())
    )
    block_sizes = indexed.groupBy(*block_keys).agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy(*block_keys))
    offsets = block_sizes.select(
        *block_keys, (cumulative_count - col("_last")).alias("_shift")
    )
    return (
        indexed.join(scratch.materialize(offsets), list(block_keys))
        .withColumn(output_col, col("_place") + col("_shift"))
        .drop(*block_keys, "_place", "_shift")
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Number rows from 1 according to ``order_by``, using a range-partitioned sort."""
    sorted_df = df.orderBy(*order_by).withColumn("_range", spark_partition_id())
    return number_rows_by_block(
        sorted_df, ["_range"], output_col, scratch or Scratch(df.sparkSession)
    )
