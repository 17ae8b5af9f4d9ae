"""Iterative proportional fitting of a sparse matrix to known margins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fareflow.scratch import Scratch, materialize

CHECKPOINT_INTERVAL = 5


def fit_margins(
    cells: DataFrame, value_col: str, margins: Mapping[str, str], sweeps: int
) -> DataFrame:
    """Rescale the positive ``value_col`` of each matrix cell towards target row and column totals.

    ``margins`` maps each axis column to the column holding its target total. Each sweep fits the
    axes in that order, so the last axis matches exactly. A task holds one row or column of the
    matrix, never the underlying records.
    """
    with Scratch(cells.sparkSession) as scratch:
        for sweep in range(sweeps):
            if sweep and sweep % CHECKPOINT_INTERVAL == 0:
                cells = scratch.materialize(cells)
            for axis_col, target_col in margins.items():
                current_total = F.sum(value_col).over(Window.partitionBy(axis_col))
                cells = cells.withColumn(
                    value_col, col(value_col) * col(target_col) / current_total
                )
        return materialize(cells)
