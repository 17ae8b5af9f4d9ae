"""Byte-level byte-pair encoding (BPE) and decoding using a merge rank file.

Text is split into pre-tokens with a regex. Within each pre-token, the adjacent pair with the lowest
rank is merged, leftmost first, until no ranked pair remains. Rescanning for that pair after every
merge takes quadratic time, so a megabyte of letters without whitespace would stall a task. Instead,
pairs are queued in one bucket per rank, and a two-level bitmap locates the lowest non-empty bucket.
"""

import os
from base64 import b64decode
from collections.abc import Iterator
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from fareflow.llm.documents import BATCH_BYTES, chunk_bounds, text_udf, text_or_empty
from fareflow.llm.words import iter_text_chunks

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern used to build the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, which tiktoken treats as punctuation when splitting.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

MEMO_BYTES = 48 * 2**20

_NO_RANK = 2**29
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CACHE_SCHEMA = pa.schema({"pre_token": pa.binary(), "ids": _TOKEN_IDS_TYPE})


class RankQueue:
    """Bucket priority queue of merge candidates, ordered by rank and then by position.

    Bit ``r % 256`` of word ``r // 256`` is set while rank ``r`` has a bucket, and bit ``w`` of the
    summary is set while word ``w`` is nonzero. Two find-first-set operations give the next rank.
    Bits are indexed from the most significant, so each operation is one ``bit_length`` call.
    """

    def __init__(self, rank_limit: int):
        self._buckets: dict[int, list[int]] = {}
        self._words = [0] * ((rank_limit >> 8) + 1)
        self._summary = 0
        self._word_bits = [1 << bit for bit in reversed(range(256))]
        self._summary_bits = [1 << bit for bit in reversed(range(len(self._words)))]

    def push(self, rank: int, position: int) -> None:
        """Enqueue the pair that starts at ``position``."""
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
        else:
            self._buckets[rank] = [position]
            word_idx = rank >> 8
            self._words[word_idx] |= self._word_bits[rank & 255]
            self._summary |= self._summary_bits[word_idx]

    def drain(self) -> Iterator[tuple[int, int]]:
        """Yield ``(rank, position)`` until the queue is empty. Pushing during iteration is safe."""
        buckets = self._buckets
        words = self._words
        word_count = len(self._words)
        while self._summary:
            word_idx = word_count - self._summary.bit_length()
            bit = 256 - words[word_idx].bit_length()
            rank = (word_idx << 8) + bit
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                del buckets[rank]
                words[word_idx] ^= self._word_bits[bit]
                if not words[word_idx]:
                    self._summary ^= self._summary_bits[word_idx]
            yield rank, position


def merge_pairs(data: bytes, ranks: dict[bytes, int], queue: RankQueue) -> list[int]:
    """Apply BPE merges to one pre-token and return its token ids.

    ``queue`` must be empty on entry and is empty on return.

    Segments form a doubly linked list indexed by start offset. ``pair_ranks`` holds the rank of
    each segment joined with the next, and its last entry is a sentinel for both ends. A queue entry
    whose rank differs from ``pair_ranks`` is stale. A pair cannot merge while an adjacent pair has
    higher priority, so it is enqueued only once it is a local minimum.
    """
    size = len(data)
    get_rank = ranks.get
    push = queue.push
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    pair_ranks = [
        get_rank(data[start : start + 2], _NO_RANK) for start in range(size - 1)
    ]
    pair_ranks += _NO_RANK, _NO_RANK
    for start in range(size - 1):
        if pair_ranks[start - 1] > pair_ranks[start] <= pair_ranks[start + 1]:
            push(pair_ranks[start], start)

    for rank, start in queue.drain():
        if pair_ranks[start] != rank:
            continue
        right = next_pos[start]
        end = next_pos[start] = next_pos[right]
        prev_pos[end] = start
        pair_ranks[right] = _NO_RANK
        pair_ranks[start] = (
            get_rank(data[start : next_pos[end]], _NO_RANK) if end < size else _NO_RANK
        )
        affected = start, end
        if start:
            left = prev_pos[start]
            pair_ranks[left] = get_rank(data[left:end], _NO_RANK)
            affected = prev_pos[left], left, start, end
        for pos in affected:
            if pair_ranks[prev_pos[pos]] > pair_ranks[pos] <= pair_ranks[next_pos[pos]]:
                push(pair_ranks[pos], pos)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[data[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def read_ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a file with one base64 token and its rank per line.

    The default file is read from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    fields = path.read_bytes().split()
    ranks = dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True))
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} must give a rank to each of the 256 single bytes.")
    return ranks


class PreTokenizer:
    """Splits texts with ``SPLIT_PATTERN``, using the Unicode 16 letter and number classes.

    The ``regex`` module also recognizes newer characters. Excluding them slows down matching, so
    the restricted pattern is used only for texts that contain them.
    """

    def __init__(self):
        ranges = regex.sub(
            r"\s*(\w+)\s*", lambda m: chr(int(m[1], 16)), _POST_UNICODE_16_RANGES
        )
        restricted = regex.sub(
            r"\\p\{[LN]\}", lambda m: f"[{m[0]}--[{ranges}]]", SPLIT_PATTERN
        )
        self._newer = f"[{ranges}]"
        self._plain = regex.compile(SPLIT_PATTERN)
        self._narrow = regex.compile(restricted, regex.V1)

    def split(self, texts: list[str]) -> Iterator[pa.Array]:
        """Yield a binary array of pre-tokens for each text."""
        newer_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), self._newer
        )
        for text, has_newer_chars in zip(texts, newer_mask.to_pylist()):
            findall = (self._narrow if has_newer_chars else self._plain).findall
            yield pa.concat_arrays(
                [
                    pa.array(findall(chunk), pa.binary())
                    for chunk in iter_text_chunks(text)
                ]
            )


class _Codec:
    """Executor-side encoder and decoder for a vocabulary.

    Each distinct pre-token is merged once and then served from a cache. The cache is broadcast
    empty, and each Python worker reuses its own copy across tasks.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None):
        ranks = read_ranks(rank_file)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self._pre_tokenizer = PreTokenizer()
        self._shared = spark.sparkContext.broadcast((ranks, {}))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids for each text."""
        pre_tokens_by_text = list(self._pre_tokenizer.split(texts))
        pre_tokens = pa.concat_arrays(pre_tokens_by_text)
        lookup = self._lookup(pre_tokens.unique())
        ids = (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(pre_tokens, lookup["pre_token"]))
        )
        offsets = ids.offsets.take(
            _lengths_to_offsets(list(map(len, pre_tokens_by_text)))
        )
        return pa.ListArray.from_arrays(offsets, ids.values)

    def _lookup(self, pre_tokens: pa.Array) -> pa.Table:
        """Return a table of token ids for distinct pre-tokens, encoding and caching any misses.

        Frequent pre-tokens tend to be cached first, so a full cache evicts its newest entries.
        """
        ranks, worker_state = self._shared.value
        cache = worker_state.get("memo", _CACHE_SCHEMA.empty_table())
        queue = RankQueue(len(self._tokens))
        hits = cache.filter(pc.is_in(cache["pre_token"], pre_tokens))
        misses = pre_tokens.filter(pc.invert(pc.is_in(pre_tokens, hits["pre_token"])))
        ids = [
            [ranks[data]] if data in ranks else merge_pairs(data, ranks, queue)
            for data in misses.to_numpy(zero_copy_only=False)
        ]
        new_entries = pa.table([misses, ids], schema=_CACHE_SCHEMA)
        cache = pa.concat_tables([cache, new_entries])
        while cache.nbytes > MEMO_BYTES:
            cache = cache.take(np.arange(len(cache) * 3 // 4))
        worker_state["memo"] = (
            cache.combine_chunks() if cache["ids"].num_chunks > 64 else cache
        )
        return pa.concat_tables([hits, new_entries])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it is null or contains an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = _lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def _lengths_to_offsets(lengths) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32))


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    rows = np.split(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1])
    return pa.array([row.tobytes() for row in rows], pa.binary())


def encode_texts(
    docs: DataFrame,
    rank_file: str | None = None,
    *,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``token_ids`` (no special tokens).

    With ``packed``, the ids are returned as one binary value of little-endian uint32s (the
    training shard format) instead of an array. ``decode`` adds ``decoded``, the decoded bytes, and
    ``lossless``, which indicates whether they match the original text.

    Rows are processed independently: null or duplicate ids and duplicate rows are preserved, and
    empty input produces empty output. Null or empty texts have no tokens, and long texts are not
    truncated. Pairs with equal rank merge leftmost first. Other columns are ignored.
    """
    codec = _Codec(docs.sparkSession, rank_file)
    fields = {
        "n_tokens": pa.int64(),
        "token_ids": pa.binary() if packed else _TOKEN_IDS_TYPE,
    }
    if decode:
        fields |= {"decoded": pa.binary(), "lossless": pa.bool_()}

    def encode_batch(texts: list[str]) -> pa.StructArray:
        ids = codec.encode(texts)
        columns = [
            ids.value_lengths().cast(pa.int64()),
            _pack_ids(ids) if packed else ids,
        ]
        if decode:
            decoded = codec.decode(ids)
            columns += [decoded, pc.equal(decoded, pa.array(texts, pa.binary()))]
        return pa.StructArray.from_arrays(columns, list(fields))

    tokens = text_udf(encode_batch, pa.struct(fields), 2 * BATCH_BYTES)(text_or_empty())
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def decode_ids(
    spark: SparkSession, token_ids: Column, rank_file: str | None = None
) -> Column:
    """Decode a column of token id arrays to bytes. Truncated sequences may not be valid UTF-8.

    The result is null if the array is null or contains a null or unknown id.
    """
    codec = _Codec(spark, rank_file)

    def decode_batch(ids: pa.Array) -> pa.Array:
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [codec.decode(ids[start:end]) for start, end in chunk_bounds(sizes)]
        )

    return arrow_udf(decode_batch, "binary")(token_ids.cast("array<bigint>"))
