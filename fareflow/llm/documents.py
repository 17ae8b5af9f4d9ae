"""Document keys and helpers for running Python UDFs over text in small chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from fareflow.session import set_default_config

BATCH_BYTES = 2**21
CHUNK_BYTES = 2**19
_BYTES_PER_ROW = 256

MAX_FILTER_WORDS = 2**22
_KEYS_PER_WORD = 6


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a join and sort key that handles null and duplicate IDs.

    Rows with the same ``doc_id`` and text are treated as one document. Keys sort by ID ascending,
    nulls last, with a hash of the text as the tiebreaker.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``key`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup_df`` and rows whose key is not.

    Only the first DataFrame then needs to be shuffled for a join. ``lookup_df`` should already be
    materialized. The Bloom filter uses 64-bit words and has a false positive rate of about 2%. If
    it would exceed ``MAX_FILTER_WORDS`` words, nothing is broadcast and all rows are returned in
    the first DataFrame.
    """
    num_words = lookup_df.count() // _KEYS_PER_WORD + 1
    if num_words > MAX_FILTER_WORDS:
        return df, df.limit(0)
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    bit_offsets = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    index_col = unused_column_name(df, "word")
    bits_col = unused_column_name(df, "bits")
    bloom = broadcast(
        lookup_df.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    )
    might_contain = (col(index_col) == word_index) & (
        col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def hash_sample(df: DataFrame, by: str, size: int) -> DataFrame:
    """Sample the ``size`` rows with the smallest hash of column ``by``, added as ``draw``.

    Prefilters to about twice the sample size; otherwise every partition would send ``size`` rows
    to a single task. ``df`` is scanned twice.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    hashed = df.withColumn("draw", xxhash64(by))
    return (
        hashed.where(col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(size)
    )


def chunk_bounds(
    sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row ranges of about ``chunk_bytes`` each, never splitting a row."""
    chunk_ids = np.cumsum(sizes.astype(np.int64) + _BYTES_PER_ROW) // chunk_bytes
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)])


def text_udf(
    func: Callable[..., Sequence],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps lists of texts to one result per row.

    ``func`` receives one list per input column, with nulls replaced by empty strings and invalid
    bytes by U+FFFD. Each call covers one chunk of an Arrow batch, so working memory scales with
    the longest text rather than the batch. The batch size is also reduced unless the session
    already sets it, because several copies of each batch are held off-heap. Unused Arrow memory is
    released after each batch so that idle workers do not retain their peak allocation.
    """
    set_default_config(
        SparkSession.active(), "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )

    def decode_texts(values: pa.Array) -> list[str]:
        raw = values.cast(pa.large_binary()).to_pylist()
        return [(data or b"").decode(errors="replace") for data in raw]

    def apply(*columns: pa.Array) -> pa.Array:
        sizes = sum(
            pc.binary_length(column).fill_null(0).to_numpy() for column in columns
        )
        results = [
            pa.array(
                func(*(decode_texts(column[start:end]) for column in columns)),
                return_type,
            )
            for start, end in chunk_bounds(sizes, chunk_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(apply, from_arrow_type(return_type))
