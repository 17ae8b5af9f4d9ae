"""Validate values against the warehouse's string length and integer range limits."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, when

from fareflow.schemas import INT32_COLUMNS, TEXT_LIMITS


def get_constrained_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns that have a declared length or range limit."""
    return [name for name in columns if name in TEXT_LIMITS or name in INT32_COLUMNS]


def beyond_limit(name: str) -> Column:
    """Return the string length or integer value if it violates the column's limit, else null."""
    if name in TEXT_LIMITS:
        return when(length(name) > TEXT_LIMITS[name], length(name).cast("long"))
    return when(~col(name).between(-(2**31), 2**31 - 1), col(name).cast("long"))


def satisfies_limits(columns: Iterable[str]) -> Column:
    """Return true for rows with no limit violations in ``columns``."""
    return coalesce(*map(beyond_limit, get_constrained_columns(columns))).isNull()
