"""Fuzzy joins on edit distance without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    substring,
)


def join_by_edit_distance(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, max_edits: int
) -> DataFrame:
    """Return the distinct row pairs whose strings are within ``max_edits``, with ``distance``.

    Each right string is split into ``max_edits + 1`` segments, so at least one appears unchanged
    in any matching left string, shifted by at most ``max_edits`` positions (Li et al., "Pass-Join",
    VLDB 2011). An equi-join on segments therefore finds every match, regardless of string length.
    """
    num_segments = max_edits + 1
    segment_indices = explode(sequence(lit(0), lit(max_edits)))
    shifts = explode(sequence(lit(-max_edits), lit(max_edits)))

    def extract_segment(text_col: str, shift: Column) -> Column:
        start = floor(col("_length") * col("_index") / num_segments)
        stop = floor(col("_length") * (col("_index") + 1) / num_segments)
        return substring(
            text_col, (start + shift + 1).cast("int"), (stop - start).cast("int")
        )

    right_segments = right.select(
        "*", length(right_col).alias("_length"), segment_indices.alias("_index")
    ).withColumn("_piece", extract_segment(right_col, lit(0)))
    left_segments = (
        left.withColumn("_longer_by", shifts)
        .withColumn("_shift", shifts)
        .filter(F.abs("_shift") + F.abs(col("_longer_by") - col("_shift")) <= max_edits)
        .withColumn("_index", segment_indices)
        .withColumn("_length", length(left_col) - col("_longer_by"))
        .withColumn("_piece", extract_segment(left_col, col("_shift")))
    )
    distance = levenshtein(left_col, right_col, max_edits)
    return (
        left_segments.join(right_segments, ["_length", "_index", "_piece"])
        .select(*left.columns, *right.columns, distance.alias("distance"))
        .filter(col("distance") >= 0)
        .distinct()
    )
