"""Null-safe joins, skew join helpers and labelled unions."""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the left key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_all``, adding a leading ``label_col`` column that names each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows_by_label(dfs: Mapping[Hashable, DataFrame]) -> dict[Hashable, int]:
    """Count the rows of each DataFrame in a single query."""
    tagged = union_all(
        df.selectExpr(f"{i} AS part") for i, df in enumerate(dfs.values())
    )
    counts = dict(tagged.groupBy("part").count().collect())
    return {name: counts.get(i, 0) for i, name in enumerate(dfs)}


def summarize_groups(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``count`` and ``agg_exprs`` by ``keys``, for joining back to skewed data.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    The keys are therefore wrapped in a no-op expression that the planner cannot simplify. This
    reshuffles the small aggregate instead of sending every row of a hot key to one task.
    """
    groups = df.groupBy(*keys).agg(count("*").alias("count"), *agg_exprs)
    return groups.withColumns({key: when(col("count") > 0, col(key)) for key in keys})
