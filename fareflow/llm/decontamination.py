"""Detect exact and near-duplicate copies of benchmark items in documents.

Texts are compared as word sequences, ignoring case and punctuation. The benchmark is indexed in
blocks of bounded size (see ``cgk``), and each block requires one scan of the documents. Document
text is never shuffled, so skewed sources and large duplicate clusters add no extra cost.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    flatten,
    getbit,
    lit,
    octet_length,
    size,
    sort_array,
    xxhash64,
)

from fareflow.llm.cgk import PassageIndex
from fareflow.llm.documents import (
    document_key,
    select_keyed_texts,
    split_by_bloom_filter,
    unused_column_name,
    text_udf,
    text_or_empty,
)
from fareflow.llm.words import WordHasher
from fareflow.scratch import materialize


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    edit_rate: float = 0.15,
    target_recall: float = 0.95,
    min_item_words: int = 5,
    block_bytes: int = 2**20,
) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``leaks`` for each document; ``leaks`` is empty if clean.

    Each leak holds an ``item_id`` from ``benchmark``, the word-level edit ``distance`` of the
    closest passage found (the earliest on a tie), and its ``start`` and ``end`` code point offsets.
    An item matches within ``edit_rate`` edits per word of its ``text``, rounded down. Exact copies
    are always found, and copies with the maximum number of edits are found at ``target_recall``.
    Items with fewer than ``min_item_words`` words, including null texts, are skipped because they
    would match by chance. About ``block_bytes`` of items are indexed at a time.

    Documents are deduplicated by id and text, and ids may be null. Null and empty texts are clean,
    long texts are searched in full, and other columns are ignored. If the benchmark is empty, all
    documents are clean. Duplicate benchmark items count once.
    """
    if not (0 <= edit_rate <= 0.3 and 0 < target_recall < 1):
        raise ValueError(
            "edit_rate must be from 0 to 0.3, and target_recall between 0 and 1."
        )
    hasher = WordHasher(plain=True)
    texts = select_keyed_texts(docs)

    def find_block_leaks(block: pa.Table) -> DataFrame:
        word_hashes = hasher.hashes(block["text"].to_pylist())
        items = [
            words if len(words) >= min_item_words else words[:0]
            for words in word_hashes
        ]
        index = PassageIndex(items, edit_rate, target_recall)
        item_ids = block["item_id"].to_pylist()

        def search_batch(batch: list[str]) -> list[list[tuple]]:
            leaks, word_spans = [[] for _ in batch], {}
            for text_idx, item_idx, distance, start_word, end_word in index.search(
                hasher.hashes(batch)
            ):
                if text_idx not in word_spans:
                    word_spans[text_idx] = hasher.spans(batch[text_idx])
                starts, ends = word_spans[text_idx]
                leaks[text_idx].append(
                    (
                        item_ids[item_idx],
                        distance,
                        starts[start_word],
                        ends[end_word - 1],
                    )
                )
            return leaks

        match_fields = {"distance": pa.int32(), "start": pa.int32(), "end": pa.int32()}
        leak_type = pa.struct({"item_id": block["item_id"].type, **match_fields})
        return texts.select(
            "key", text_udf(search_batch, pa.list_(leak_type))("text").alias("leaks")
        )

    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    block_results = reduce(
        DataFrame.union,
        map(find_block_leaks, _iter_benchmark_blocks(items, block_bytes)),
    )
    leaks = sort_array(flatten(collect_set("leaks"))).alias("leaks")
    return block_results.groupBy("key").agg(leaks).select("key", "key.doc_id", "leaks")


def _iter_benchmark_blocks(
    items: DataFrame, block_bytes: int, bit_idx: int = 0
) -> Iterator[pa.Table]:
    """Recursively bisect the items by hash and collect each block to the driver.

    A block is collected only once its measured size fits in ``block_bytes`` or it is a single item.
    """
    num_items, total_bytes = items.agg(
        count("*"), F.sum(octet_length("text") + 1)
    ).first()
    if num_items <= 1 or total_bytes <= block_bytes:
        yield items.toArrow().sort_by([("text", "ascending"), ("item_id", "ascending")])
        return
    hash_bit = getbit(xxhash64("item_id", "text"), lit(bit_idx))
    for value in (0, 1):
        yield from _iter_benchmark_blocks(
            items.filter(hash_bit == value), block_bytes, bit_idx + 1
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows flagged by ``find_leaks``, preserving all columns and duplicate clean rows."""
    join_key = unused_column_name(docs, "key")
    contaminated = find_leaks(docs, benchmark, **options).filter(size("leaks") > 0)
    contaminated_keys = materialize(contaminated.select(col("key").alias(join_key)))
    candidates, clean_docs = split_by_bloom_filter(
        docs.withColumn(join_key, document_key()), contaminated_keys, join_key
    )
    return clean_docs.unionByName(
        candidates.join(contaminated_keys, join_key, "left_anti")
    ).drop(join_key)
