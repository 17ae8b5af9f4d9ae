"""Cluster near-duplicate documents by weighted Jaccard similarity of word shingles.

1. Compute a BagMinHash signature per document and split it into LSH bands. Texts with the same
   word sequence collapse into one node, so exact duplicates add no further cost.
2. Bucket nodes that match in a band. Verify each against only the bucket's leader, so the number
   of comparisons is linear in the size of a near-duplicate group.
3. A bucket is unresolved if its non-leader members still span multiple clusters. Run an exact
   similarity join on those nodes' rarest shingles, across clusters only. No connection is lost,
   and documents that only share boilerplate are never compared with each other.

To handle skew, every shuffle by bucket, shingle or cluster is either a partial aggregation or a
join that adaptive query execution can split on hot keys.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    first,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fareflow.llm.bagminhash import Bag, compute_signatures, weighted_jaccard
from fareflow.llm.documents import (
    document_key,
    select_keyed_texts,
    split_by_bloom_filter,
    unused_column_name,
    text_udf,
)
from fareflow.llm.words import (
    GOLDEN_RATIO_64,
    WordHasher,
    expand_counts,
    mix64,
    hash_ngrams,
)
from fareflow.operators.combine import summarize_groups
from fareflow.operators.graphs import connected_components
from fareflow.scratch import Scratch, materialize

_ROUNDING_TOLERANCE = 1e-9


class _Shingles:
    """Column functions over the multiset of a text's word shingles."""

    def __init__(self, size: int):
        self._size, self._splitter = size, WordHasher()

    def _bag(self, words: np.ndarray) -> Bag:
        return np.unique(
            hash_ngrams(words, min(self._size, max(len(words), 1))), return_counts=True
        )

    def sketch(self, text: str, bands: int, band_slots: int) -> Column:
        """Return a struct of ``content`` (word sequence digest) and ``buckets`` (hash per band)."""
        salts = mix64(np.arange(bands * band_slots, dtype=np.uint64))

        def compute_sketches(texts: list[str]) -> list[tuple]:
            word_hashes = self._splitter.hashes(texts)
            signatures = compute_signatures(
                [self._bag(words) for words in word_hashes], len(salts)
            ).view(np.uint64)
            buckets = (
                mix64(signatures ^ salts).reshape(-1, bands, band_slots).sum(axis=2)
            )
            return list(zip(map(xxh3_128_digest, word_hashes), buckets.view(np.int64)))

        return_type = pa.struct(
            {"content": pa.binary(), "buckets": pa.list_(pa.int64())}
        )
        return text_udf(compute_sketches, return_type)(text)

    def similarity(self, text: str, other_text: str) -> Column:
        """Compute the exact weighted Jaccard similarity between two text columns."""

        def compare(texts: list[str], other_texts: list[str]) -> list[float]:
            distinct = list({*texts, *other_texts})
            bags = dict(zip(distinct, map(self._bag, self._splitter.hashes(distinct))))
            return [
                weighted_jaccard(bags[a], bags[b]) for a, b in zip(texts, other_texts)
            ]

        return text_udf(compare, pa.float64())(text, other_text)

    def tokens(self, text: str) -> Column:
        """Convert the multiset to a token set by hashing each shingle with its occurrence index."""

        def hash_occurrences(words: np.ndarray) -> np.ndarray:
            shingles, counts = self._bag(words)
            indices, occurrences = expand_counts(counts)
            return (
                mix64(shingles)[indices] + occurrences.view(np.uint64) * GOLDEN_RATIO_64
            ).view(np.int64)

        def tokenize(texts: list[str]) -> list[np.ndarray]:
            return list(map(hash_occurrences, self._splitter.hashes(texts)))

        return text_udf(tokenize, pa.list_(pa.int64()))(text)


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_slots: int = 4,
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns ``key``, ``doc_id``, ``class_id``, ``class_size``, ``is_first`` and ``rows`` per
    document. Clusters are the connected components of pairs with similarity of at least
    ``threshold``, and ``class_id`` is the smallest ``doc_id`` in the cluster. With the default
    bands, a pair at exactly 0.8 shares no bucket with a probability of about two in a million.
    Tokenization splits on whitespace and ignores case.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Null,
    empty and blank texts are duplicates of each other. Rows with the same ID and text are treated
    as one document and counted in ``rows``. Null IDs sort last, with a hash of the text as the
    tiebreaker for equal IDs. Other columns are ignored, and empty input produces empty output.
    """
    shingles = _Shingles(shingle_words)
    keyed = select_keyed_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        checkpoint = scratch.materialize
        sketch = shingles.sketch("text", bands, band_slots).alias("sketch")
        sketches = checkpoint(keyed.select("key", sketch).select("key", "sketch.*"))
        nodes = checkpoint(
            sketches.groupBy("content")
            .agg(F.min("key").alias("key"), first("buckets").alias("buckets"))
            .withColumn("node", monotonically_increasing_id())
        )
        members = _find_bucket_members(nodes, scratch)
        candidate_nodes = checkpoint(
            nodes.join(members, "node", "left_semi").select("node", "key")
        )
        candidate_docs, _ = split_by_bloom_filter(keyed, candidate_nodes, "key")
        texts = checkpoint(
            candidate_docs.join(candidate_nodes, "key")
            .select("node", "text")
            .dropDuplicates(["node"])
        )

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            text_pairs = pairs.join(texts.toDF("src", "text"), "src")
            text_pairs = text_pairs.join(texts.toDF("dst", "other_text"), "dst")
            is_similar = shingles.similarity("text", "other_text") >= threshold
            return checkpoint(text_pairs.filter(is_similar).select("src", "dst"))

        followers = members.filter(col("node") != col("leader"))
        edges = verify_pairs(
            followers.select("node", "leader").toDF("src", "dst").distinct()
        )
        components = connected_components(
            candidate_nodes.select("node"), edges, scratch
        )

        unresolved = texts.join(
            checkpoint(_find_unresolved_followers(followers, components)), "node"
        )
        prefix_tokens = _select_prefix_tokens(unresolved, shingles, threshold, scratch)
        new_edges = verify_pairs(
            _pairs_across_classes(prefix_tokens, threshold, scratch)
        )
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            components = connected_components(
                candidate_nodes.select("node"), edges, scratch
            )
        return materialize(_assign_cluster_ids(sketches, nodes, components, scratch))


def _find_bucket_members(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` for buckets with more than one node.

    The leader is the member with the largest total size across its shared buckets. In a group of
    edited copies, this is the one closest to the original and most likely to match the others.
    """
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = summarize_groups(entries, ["bucket"]).filter("count > 1")
    total_bucket_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = scratch.materialize(
        entries.join(shared_buckets, "bucket").select(
            "bucket", "node", total_bucket_size
        )
    )
    leader = F.max(struct("company", "node"))["node"].alias("leader")
    with_leader = members.join(summarize_groups(members, ["bucket"], leader), "bucket")
    return scratch.materialize(with_leader.select("bucket", "node", "leader"))


def _find_unresolved_followers(
    followers: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``node`` and ``component`` for followers in buckets whose followers span clusters."""
    labeled = followers.join(components, "node")
    spans_clusters = (F.min("component") < F.max("component")).alias("mixed")
    buckets = summarize_groups(labeled, ["bucket"], spans_clusters).filter("mixed")
    return components.join(followers.join(buckets, "bucket"), "node", "left_semi")


def _select_prefix_tokens(
    texts: DataFrame, shingles: _Shingles, threshold: float, scratch: Scratch
) -> DataFrame:
    """Select each node's prefix tokens for prefix filtering, ranking the rarest tokens first.

    Tokens that occur in exactly the same nodes, such as those from a shared passage, form one
    ``group``. ``rest`` counts a node's tokens from that group onward, giving an upper bound on any
    overlap that starts there.
    """
    token_sets = texts.select(
        "node", "component", shingles.tokens("text").alias("tokens")
    )
    with_size = token_sets.withColumn("size", F.size("tokens"))
    postings = with_size.select(
        "node", "component", "size", explode_outer("tokens").alias("token")
    )
    token_counts = summarize_groups(
        postings, ["token"], bit_xor(xxhash64("node")).alias("group")
    )
    shared_tokens = token_counts.filter("count > 1").withColumnRenamed(
        "count", "holders"
    )
    groups = postings.join(shared_tokens, "token").groupBy(
        "node", "component", "size", "holders", "group"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "group")
    ranked = groups.count().withColumn("rest", F.sum("count").over(frequency_window))
    in_prefix = col("rest") >= threshold * col("size") - _ROUNDING_TOLERANCE
    return scratch.materialize(ranked.filter(in_prefix).drop("holders", "count"))


def _pairs_across_classes(
    rare: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return all cross-cluster candidate pairs whose overlap could meet the threshold.

    Applies the prefix and positional filters from Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", WWW 2008. Each node is first joined to per-cluster summaries, so pairs
    within its own cluster are never enumerated, regardless of cluster size.
    """
    overlap_ratio = threshold / (1 + threshold)
    src_size, size = col("own_size"), col("size")
    is_candidate = (size <= src_size) & (
        least("own_rest", "rest")
        >= overlap_ratio * src_size + overlap_ratio * size - _ROUNDING_TOLERANCE
    )
    index_prefixes = rare.filter(
        col("rest") >= 2 * overlap_ratio * size - _ROUNDING_TOLERANCE
    )
    bounds = F.min("size").alias("size"), F.max("rest").alias("rest")
    summaries = scratch.materialize(
        index_prefixes.groupBy("group", "component").agg(*bounds)
    )
    src_renames = {
        "node": "src",
        "component": "own_component",
        "size": "own_size",
        "rest": "own_rest",
    }
    return (
        rare.withColumnsRenamed(src_renames)
        .join(summaries, "group")
        .filter((col("component") != col("own_component")) & is_candidate)
        .drop("size", "rest")
        .join(index_prefixes, ["group", "component"])
        .filter(is_candidate & ((size < src_size) | (col("node") < col("src"))))
        .select("src", col("node").alias("dst"))
        .distinct()
    )


def _assign_cluster_ids(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Map each node's cluster to its documents, using the smallest ``doc_id`` as the cluster ID."""
    component = coalesce("component", "node").alias("component")
    content_clusters = nodes.join(components, "node", "left").select(
        "content", component
    )
    documents = sketches.groupBy("key", "content").agg(count("*").alias("rows"))
    labeled = scratch.materialize(
        documents.join(content_clusters, "content").drop("content")
    )
    cluster_stats = summarize_groups(
        labeled, ["component"], F.min("key").alias("first")
    )
    return labeled.join(cluster_stats, "component").select(
        "key",
        "key.doc_id",
        col("first.doc_id").alias("class_id"),
        col("count").alias("class_size"),
        (col("key") == col("first")).alias("is_first"),
        "rows",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row for the first document in each cluster from ``cluster_near_duplicates``.

    All columns are preserved. A full-row hash breaks ties between rows with the same ID and text.
    """
    key_col = unused_column_name(docs, "key")
    rank_col = unused_column_name(docs, "number")
    clusters = cluster_near_duplicates(docs, **options).withColumnRenamed(
        "key", key_col
    )
    duplicates = clusters.filter(~col("is_first") | (col("rows") > 1))
    candidates, unmatched = split_by_bloom_filter(
        docs.withColumn(key_col, document_key()), duplicates, key_col
    )
    window = Window.partitionBy(key_col).orderBy(xxhash64(struct("*").cast("string")))
    deduplicated = candidates.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) == 1
    )
    representatives = deduplicated.join(
        duplicates.filter(~col("is_first")).select(key_col), key_col, "left_anti"
    )
    return unmatched.unionByName(representatives.drop(rank_col)).drop(key_col)
