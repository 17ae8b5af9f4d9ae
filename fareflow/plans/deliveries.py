"""Cast delivered taps to their schema and identify rows and lines that fail to parse."""

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from fareflow.functions.parsing import can_fail_parsing, is_malformed, parse
from fareflow.schemas import FEEDS, MALFORMED_COLUMN, Feed
from fareflow.scratch import Scratch
from fareflow.session import run_concurrently
from fareflow.sources.quarantine import set_aside
from fareflow.sources.tables import read_table

# A CSV field: either quoted, with inner quotes doubled, or unquoted. Possessive quantifiers keep
# matching linear and non-recursive for fields of any length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _build_type_checks(schema: StructType) -> dict[str, Column]:
    fields_to_check = [field for field in schema if can_fail_parsing(field.dataType)]
    return {
        field.name: is_malformed(col(field.name), field.dataType)
        for field in fields_to_check
    }


def has_invalid_field(schema: StructType) -> Column:
    """Return a condition that is true if any raw field fails to parse as its ``schema`` type."""
    return reduce(or_, _build_type_checks(schema).values(), lit(False)).eqNullSafe(True)


def cast_fields(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``; invalid values become null."""
    return raw_df.withColumns({f.name: parse(col(f.name), f.dataType) for f in schema})


def validate_rows(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast all rows, preserving the raw values of invalid or malformed rows in ``rejected``."""
    raw_cols = schema.names
    is_invalid = has_invalid_field(schema)
    if MALFORMED_COLUMN in raw_df.columns:
        raw_cols = [*raw_cols, MALFORMED_COLUMN]
        is_invalid = is_invalid | col(MALFORMED_COLUMN).isNotNull()
    flagged_df = raw_df.withColumn("rejected", when(is_invalid, struct(*raw_cols)))
    return cast_fields(flagged_df, schema).drop(MALFORMED_COLUMN)


class Delivery(NamedTuple):
    """Delivered rows, split into typed valid rows and raw invalid rows."""

    readable: DataFrame
    unreadable: DataFrame


def split_valid_invalid(validated_df: DataFrame) -> Delivery:
    """Split the output of ``validate_rows`` into valid and invalid rows."""
    is_valid = col("rejected").isNull()
    invalid_df = validated_df.filter(~is_valid).drop(
        *validated_df.schema["rejected"].dataType.names
    )
    splits = validated_df.filter(is_valid), invalid_df.select("*", "rejected.*")
    return Delivery(*[df.drop("rejected") for df in splits])


def read_deliveries(
    spark: SparkSession, data_dir: str, scratch: Scratch
) -> dict[Feed, Delivery]:
    """Read and validate both delivery tables, materializing them so each is parsed only once."""

    def read_delivery(feed: Feed) -> Delivery:
        raw_df = read_table(spark, data_dir, feed.delivery)
        return split_valid_invalid(
            scratch.materialize(validate_rows(raw_df, feed.fields))
        )

    return run_concurrently(spark, read_delivery, FEEDS)


def quarantine_invalid_rows(
    deliveries: Mapping[Feed, Delivery], quarantine_dir: str | None
) -> dict[Feed, int]:
    """Quarantine and count each feed's invalid rows.

    If ``quarantine_dir`` is None, any invalid row raises an error.
    """
    return {
        feed: set_aside(
            delivery.unreadable,
            feed.delivery,
            quarantine_dir,
            shown=["line_no", "uuid"],
        )
        for feed, delivery in deliveries.items()
    }


def find_invalid_fields(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per invalid field, with ``line_no``, ``column_name`` and ``raw_value``."""
    field_errors = [
        struct(
            lit(name).alias("column_name"),
            when(is_invalid, col(name)).alias("raw_value"),
        )
        for name, is_invalid in _build_type_checks(schema).items()
    ]
    return raw_df.select("line_no", inline(array(*field_errors))).dropna(
        subset="raw_value"
    )


def _split_line(line: Column, num_fields: int) -> Column:
    """Split a CSV line into unquoted fields; null unless it has ``num_fields`` well-formed ones."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    num_commas = octet_length(line) - octet_length(replace(line, lit(",")))
    simple_split = when(num_commas == num_fields - 1, split(line, ","))
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), simple_split).when(
        is_well_formed, transform(raw_fields, unquote)
    )


def _with_field_columns(lines: DataFrame, feed: Feed) -> DataFrame:
    return lines.withColumns(
        {name: get("fields", i) for i, name in enumerate(feed.fields.names)}
    )


def classify_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``verdict`` to each ``raw_line`` of a corrupt file, and its ``fields`` if it is "ok".

    The other verdicts are "blank", "header", "malformed" and "unreadable". Lines are parsed
    independently because a CSV reader would treat the lines after an unbalanced quote as part of
    the same field.
    """
    field_names = feed.fields.names
    line = col("raw_line")
    verdict = (
        when(line.isNull() | (line == ""), "blank")
        .when(line == ",".join(field_names), "header")
        .when(col("fields").isNull(), "malformed")
        .when(has_invalid_field(feed.fields), "unreadable")
        .otherwise("ok")
    )
    raw_df = _with_field_columns(
        lines.withColumn("fields", _split_line(line, len(field_names))), feed
    )
    fields = when(col("verdict") == "ok", col("fields")).alias("fields")
    return raw_df.withColumn("verdict", verdict).select(
        *lines.columns, "verdict", fields
    )


def cast_lines(classified_lines: DataFrame, feed: Feed) -> DataFrame:
    """Replace the ``fields`` of classified lines with typed columns, null unless a line is "ok"."""
    typed_df = cast_fields(_with_field_columns(classified_lines, feed), feed.fields)
    is_ok = col("fields").isNotNull()
    masked_cols = {name: when(is_ok, col(name)) for name in feed.fields.names}
    return typed_df.withColumns(masked_cols).drop("fields")
