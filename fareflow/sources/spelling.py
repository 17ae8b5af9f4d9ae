"""Normalize input values whose formats differ from the warehouse's."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField, StructType

from fareflow.functions.clock import timestamp_ntz_literal
from fareflow.schemas import BOOLEAN, TIMESTAMP


@dataclass(frozen=True)
class ParseOptions:
    """Extra tokens and formats to accept. Formats are Spark datetime patterns, e.g. ``d.M.yyyy``.

    ``false_words`` are case-insensitive. Without them, even ``F`` and ``no`` parse as true.
    """

    null_tokens: Sequence[str] = ()
    false_words: Sequence[str] = ()
    time_format: str | None = None
    date_format: str | None = None

    def to_standard(self, raw_df: DataFrame, schema: StructType) -> DataFrame:
        """Normalize values that match these options, leaving all others unchanged."""
        if self.null_tokens:
            raw_df = raw_df.replace(list(self.null_tokens), None, subset=schema.names)
        normalized = {field.name: self._rewritten(field) for field in schema}
        return raw_df.withColumns(
            {
                name: coalesce(expr, name)
                for name, expr in normalized.items()
                if expr is not None
            }
        )

    def _rewritten(self, field: StructField) -> Column | None:
        if self.false_words and field.dataType == BOOLEAN:
            return when(
                lower(field.name).isin(*map(str.lower, self.false_words)), "false"
            )
        if self.time_format and field.dataType == TIMESTAMP:
            # Parse as UTC so that daylight saving in the session time zone has no effect.
            utc_parse_args = concat(field.name, lit(" Z")), lit(f"{self.time_format} X")
            since_epoch = unix_micros(try_to_timestamp(*utc_parse_args)) * timedelta(
                microseconds=1
            )
            return (timestamp_ntz_literal(date(1970, 1, 1)) + since_epoch).cast(
                "string"
            )
        if self.date_format and field.name == "tanggal_realisasi":
            return F.date_format(try_to_date(field.name, self.date_format), "M/d/yyyy")
        return None
