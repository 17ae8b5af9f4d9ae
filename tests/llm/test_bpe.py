"""Tests for byte-pair encoding against tiktoken and a naive quadratic implementation."""

import hashlib
import random
import struct
import sys

import pytest
import tiktoken
from pyspark.sql.functions import col

from fareflow.llm.bpe import (
    SPLIT_PATTERN,
    PreTokenizer,
    RankQueue,
    decode_ids,
    encode_texts,
    merge_pairs,
    read_ranks,
)
from fareflow.llm.queries import token_digests
from tests.builders import frame
from tests.compare import rows
from tests.llm.corpora import documents, generate_text

TEXT_FRAGMENTS = [
    "the",
    "ing",
    "'s",
    "'",
    "LL",
    "é",
    "東京",
    "🚌",
    "12",
    "!?",
    "<|endoftext|>",
    "\0",
    "\x1c",
]
WHITESPACE = [" ", " ", "\n", "\t", "\r\n", "\xa0", "\x85", "\N{IDEOGRAPHIC SPACE}"]


@pytest.fixture(scope="module")
def library_ids():
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": read_ranks(),
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def reference_bpe_encode(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_merges_by_rank_then_position_even_if_merge_creates_lower_rank_pair():
    rng, queue = random.Random(7), RankQueue(70_000)
    for _ in range(300):
        tokens = {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(20)}
        tokens |= {b"a", b"b"}
        ranks = dict(zip(sorted(tokens), rng.sample(range(70_000), len(tokens))))
        data = bytes(rng.choices(b"ab", k=rng.randint(1, 60)))
        assert merge_pairs(data, ranks, queue) == reference_bpe_encode(data, ranks)


@pytest.mark.parametrize("kind, lead", [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_unicode_letter_and_number_classes_match_tiktoken(kind, lead):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    expected = bytes(encoding.encode_ordinary("".join(characters))).decode()
    (split,) = PreTokenizer().split(["".join(f"{lead}{char}\n" for char in characters)])
    pre_tokens = map(bytes.decode, split.to_pylist())
    assert {token[1:] for token in pre_tokens if token[0] == lead} == {"", *expected}


def test_token_ids_match_tiktoken_and_round_trip(spark, library_ids, monkeypatch):
    monkeypatch.setattr("fareflow.llm.bpe.MEMO_BYTES", 50_000)
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS + WHITESPACE, k=30)) for _ in range(2000)
    ]
    texts += [None, "", "".join(rng.choices(TEXT_FRAGMENTS + WHITESPACE, k=150_000))]
    texts += [
        generate_text("word", 4000).replace(" ", ""),
        "a" * 20_001,
        "\U000323b0's 1\U00011de0'd",
    ]
    records = [(None, texts[0]), (0, texts[0]), *enumerate(texts)]
    result_df = encode_texts(documents(spark, records), decode=True)
    result_df = result_df.withColumn("again", decode_ids(spark, col("token_ids")))
    for row, (doc_id, text) in zip(rows(result_df), records, strict=True):
        ids = library_ids(text or "")
        data = (text or "").encode()
        assert row == (doc_id, len(ids), ids, data, True, data)


def test_token_digests_match_tiktoken_on_sample_data(spark, small_dir, library_ids):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = []
    for doc_id, text in rows(docs_df, "doc_id", "text"):
        ids = library_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    assert rows(token_digests(spark, small_dir)) == expected


def test_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [64, None], [-1], [10**6], [64, 65]]
    ids_df = frame(spark, "n int, ids array<int>", list(enumerate(id_lists)))
    actual = rows(ids_df.select("n", decode_ids(spark, col("ids"))))
    assert [data for _, data in actual] == [None, b"", None, None, None, b"ab"]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, tmp_path):
    assert encode_texts(documents(spark, [])).count() == 0
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 single bytes"):
        read_ranks(str(tmp_path / "ranks"))
