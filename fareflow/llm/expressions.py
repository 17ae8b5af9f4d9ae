"""Column expressions for regex match spans, using only built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat_ws,
    floor,
    get,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array by recursive doubling; appending is quadratic."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(values)))), values, scan_step)

    return let(numbers, scan)


def transform_matches(
    text: Column, pattern: str, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each leftmost, non-overlapping regex match and return an array of results.

    ``func`` receives a struct of ``value``, ``start`` and ``end`` (code points, end exclusive),
    and the context ``before`` and ``after``, truncated at adjacent matches. Spark does not expose
    match offsets, so they are computed from the cumulative lengths of the matches and the gaps
    between them. Text with no match is scanned only once. The pattern must not match the empty
    string.
    """

    def transform_with_offsets(values: Column, gaps: Column) -> Column:
        def transform_match(end: Column, i: Column) -> Column:
            match = struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )
            return let(match, func)

        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_sums(lengths), transform_match)

    def transform_if_matched(values: Column) -> Column:
        results = let(
            split(text, pattern), lambda gaps: transform_with_offsets(values, gaps)
        )
        return when(size(values) > 0, results).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), transform_if_matched)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by ``start``, then by the position of ``kind`` in ``kinds``, then by ``end``."""

    def with_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(kinds)), span["kind"])
        return struct(span["start"], kind_rank, span["end"], span.alias("span"))

    return sort_array(transform(spans, with_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
