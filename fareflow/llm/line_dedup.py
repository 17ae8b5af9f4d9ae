"""Deduplicate runs of lines across a corpus using winnowing, keeping the first occurrence.

A *window* is the shortest run starting at a given line that meets the minimum duplicate length.

1. Winnow (Schleimer, Wilkerson and Aiken, SIGMOD 2003): use the minimum line hash of each window
   as its fingerprint. Every duplicate run contains a full window, so its copies share one.
2. Join positions on fingerprint. Most fingerprints are unique and are filtered out here.
3. Expand each matched position in both directions to the windows that selected it. Positions
   still match if those windows do, and overlapping windows together cover the full run.
4. Remove every occurrence except the first.

Positions are matched by grouping rather than pairwise comparison. A line shared by a third of the
corpus therefore has a cost linear in its occurrences, and does not mask a run that only two of
those documents share.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from fareflow.llm.documents import (
    document_key,
    select_keyed_texts,
    split_by_bloom_filter,
    unused_column_name,
    text_udf,
)
from fareflow.llm.expressions import let
from fareflow.operators.combine import summarize_groups
from fareflow.scratch import Scratch, materialize

_INT64_OFFSET = 2**63
_EXTENT_TYPE = pa.struct({"first": pa.int32(), "last": pa.int32()})
_ANCHOR_TYPE = pa.struct({"fingerprint": pa.int64(), "windows": pa.list_(_EXTENT_TYPE)})
_WINNOW_RESULT_TYPE = pa.struct(
    {
        "numbers": pa.list_(pa.int32()),
        "hashes": pa.list_(pa.int64()),
        "anchors": pa.list_(_ANCHOR_TYPE),
    }
)


def _iter_line_windows(
    word_counts: list[int], min_lines: int, min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield inclusive bounds of the shortest qualifying runs that start or end at each line."""
    offsets = [0, *accumulate(word_counts)]

    def meets_min_length(first: int, last: int) -> bool:
        return (
            last - first + 1 >= min_lines
            or offsets[last + 1] - offsets[first] >= min_words
        )

    first = 0
    for last in range(len(word_counts)):
        if first and not meets_min_length(first, last):
            yield first - 1, last
        while first <= last and meets_min_length(first, last):
            yield first, last
            first += 1


def winnow(text: str, min_lines: int, min_words: int) -> tuple[list, list, list]:
    """Return line numbers and hashes of non-blank lines, and each fingerprint with its windows."""
    line_numbers, hashes, word_counts = [], [], []
    for line_number, line in enumerate(text.split("\n")):
        if line := line.strip():
            line_numbers.append(line_number)
            hashes.append(xxh3_64_intdigest(line.encode()) - _INT64_OFFSET)
            word_counts.append(len(line.split(maxsplit=min_words)))
    anchors = {}
    for first, last in _iter_line_windows(word_counts, min_lines, min_words):
        min_index = min(range(last, first - 1, -1), key=hashes.__getitem__)
        anchors.setdefault(min_index, []).append((first, last))
    return (
        line_numbers,
        hashes,
        [(hashes[i], windows) for i, windows in anchors.items()],
    )


def find_repeated_lines(
    docs: DataFrame, *, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return ``key`` and sorted, zero-based duplicate ``lines`` for each document that has any.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. It is a
    duplicate if it occurs in a document with a smaller key or earlier in the same document. Lines
    that overlap the first occurrence are kept. Comparison ignores leading and trailing whitespace.
    Blank lines neither count toward nor interrupt a run, but are included in a run that spans them.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word.")
    winnow_udf = text_udf(
        lambda texts: [winnow(t, min_lines, min_words) for t in texts],
        _WINNOW_RESULT_TYPE,
    )
    with Scratch(docs.sparkSession) as scratch:
        checkpoint = scratch.materialize
        hashed = select_keyed_texts(docs).select(
            "key", winnow_udf("text").alias("winnowed")
        )
        hashed = checkpoint(hashed.select("key", "winnowed.*"))

        fingerprints = posexplode("anchors.fingerprint").alias("anchor", "fingerprint")
        positions = hashed.select("key", fingerprints)
        duplicate_fingerprints = summarize_groups(positions, ["fingerprint"]).filter(
            "count > 1"
        )
        joined = positions.join(duplicate_fingerprints, "fingerprint")
        matched = summarize_groups(
            joined, ["key"], collect_set("anchor").alias("matched")
        )

        runs = checkpoint(
            hashed.join(matched, "key").select("key", inline(_expand_match_windows()))
        )
        first_occurrence = F.min(struct("key", "last")).alias("earliest")
        earliest = summarize_groups(runs, ["run"], first_occurrence).filter("count > 1")
        first_removable = when(
            col("key") == col("earliest.key"), col("earliest.last") + 1
        )
        duplicate_lines = (
            runs.join(earliest, "run")
            .withColumn("first", greatest("first", first_removable))
            .filter(col("first") <= col("last"))
            .select("key", explode(sequence("first", "last")).alias("line"))
        )
        lines = sort_array(collect_set("line")).alias("lines")
        return materialize(duplicate_lines.groupBy("key").agg(lines))


def _expand_match_windows() -> Column:
    """Expand each matched anchor into its windows, with their line hashes and line ranges."""
    hashes = col("hashes")
    line_numbers = col("numbers")

    def build_run(window: Column) -> Column:
        first, last = window["first"], window["last"]
        return struct(
            F.slice(hashes, first + 1, last - first + 1).alias("run"),
            line_numbers[first].alias("first"),
            line_numbers[last].alias("last"),
        )

    windows = transform("matched", lambda anchor: col("anchors")[anchor]["windows"])
    return transform(flatten(windows), build_run)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove lines from ``text`` in linear time. ``line_numbers`` must be sorted ascending."""

    def join_remaining(lines: Column) -> Column:
        def join_between(lower: Column, upper: Column) -> Column:
            segment = transform(sequence(lower + 1, upper - 1), lambda i: lines[i])
            return when(upper - lower > 1, array_join(segment, "\n"))

        bounds = array_prepend(line_numbers, -1), array_append(
            line_numbers, size(lines)
        )
        return array_join(zip_with(*bounds, join_between), "\n")

    return let(split(text, "\n"), join_remaining)


def drop_repeated_lines(
    docs: DataFrame, *, count_as: str | None = None, **options
) -> DataFrame:
    """Remove lines found by ``find_repeated_lines`` from ``text``, keeping all rows and columns.

    ``count_as`` names a column to add or replace with the number of lines removed. Texts without
    duplicates, including null and empty ones, are unchanged; a fully duplicated text becomes
    empty. Long texts are scanned in full. Rows with the same ID and text are treated as one
    document and get the same result. Null IDs sort last, with a hash of the text as the
    tiebreaker for equal IDs. Empty input produces empty output.
    """
    key_col = unused_column_name(docs, "line_key")
    lines_col = unused_column_name(docs, "line_numbers")
    duplicates = find_repeated_lines(docs, **options).toDF(key_col, lines_col)
    line_numbers = col(lines_col)
    text = col("text")
    updates = {
        "text": when(line_numbers.isNull(), text).otherwise(
            _remove_lines(text, line_numbers)
        )
    }
    if count_as:
        updates[count_as] = coalesce(array_size(line_numbers), lit(0))
    candidates, unmatched = split_by_bloom_filter(
        docs.withColumn(key_col, document_key()), duplicates, key_col
    )
    annotated = candidates.join(duplicates, key_col, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return annotated.withColumns(updates).drop(key_col, lines_col)
