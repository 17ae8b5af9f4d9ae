"""Strict parsing of CSV fields into typed columns.

Spark's casts are too permissive: they trim whitespace, accept ``1e3`` and parse a bare year as a
timestamp. Each parser therefore validates the format first and returns null for malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    expr,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.types import DataType

from fareflow.schemas import DOUBLE, BOOLEAN, LONG, TEXT, TIMESTAMP

# Strings that represent null in the input files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIMESTAMP_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{{1,6}})?\z"
_MONTH_FIRST_DATE_PATTERN = rf"\A(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\z"
_INTEGER_PATTERN = r"\A-?\d+(\.0+)?\z"
_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?\z"
_FALSE_PATTERN = r"\A((?i)false|-?0+(\.0+)?)\z"


def _is_null_token(text: Column) -> Column:
    # With isin, the code generated for a whole row grows too long for the JVM to compile.
    return array_contains(expr(f"array{NULL_TOKENS}"), text)


def without_null_tokens(text: Column) -> Column:
    """Replace null tokens with null, leaving other values unchanged and untrimmed."""
    return when(~_is_null_token(text), text)


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp.

    Accepts ``T`` or a space as the separator, and up to six fractional digits.
    """
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP))


def parse_month_first_date(text: Column) -> Column:
    """Parse a valid ``M/d/yyyy`` date, with or without zero padding."""
    year_first = regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2")
    return when(text.rlike(_MONTH_FIRST_DATE_PATTERN), year_first.try_cast("date"))


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer. ``3200.0`` is accepted; ``1800.5`` becomes null, not truncated."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(LONG)
    )


def parse_number(text: Column) -> Column:
    """Parse a number in plain decimal notation as a double."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(DOUBLE))


def parse_flag(text: Column) -> Column:
    """Parse ``false`` (any case) and zero as false; all else is true, including null and ``F``."""
    return text.isNull() | ~text.rlike(_FALSE_PATTERN)


_PARSERS = {
    TEXT: without_null_tokens,
    TIMESTAMP: parse_time,
    LONG: parse_whole_number,
    DOUBLE: parse_number,
    BOOLEAN: parse_flag,
}


def parse(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``."""
    return _PARSERS[data_type](text)


def can_fail_parsing(data_type: DataType) -> bool:
    """Return whether parsing can fail for this type. Strings and booleans accept any input."""
    return data_type not in (TEXT, BOOLEAN)


def is_malformed(text: Column, data_type: DataType) -> Column:
    """Check whether a field is neither a null token nor parseable as ``data_type``.

    Null input yields null, except for booleans, which always parse.
    """
    return parse(text, data_type).isNull() & ~_is_null_token(text)
