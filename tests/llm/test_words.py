"""Tests for word hashing, chunking and sampling."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fareflow.llm.documents import CHUNK_BYTES, chunk_bounds, hash_sample, text_udf
from fareflow.llm.words import TEXT_CHUNK_CHARS, HashIndex, WordHasher, iter_text_chunks
from tests.compare import rows
from tests.llm.corpora import generate_text

SPACED = WordHasher()
PLAIN = WordHasher(plain=True)


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB é.\n\t_9🚌", max_size=30), max_size=5))
def test_hashes_match_iff_lowercased_words_match(texts):
    for hasher, pattern in ((SPACED, r"\S+"), (PLAIN, r"[^\W_]+")):
        expected_words = [re.findall(pattern, text.lower()) for text in texts]
        hashes = hasher.hashes(texts)
        assert list(map(len, hashes)) == list(map(len, expected_words))
        pairs = {
            pair
            for words_and_hashes in zip(expected_words, hashes)
            for pair in zip(*words_and_hashes)
        }
        assert (
            len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})
        )
        for text in texts:
            spans = [word.span() for word in re.finditer(pattern, text)]
            assert list(zip(*hasher.spans(text))) == spans


def test_chunking_long_text_preserves_word_hashes():
    text = generate_text("long", TEXT_CHUNK_CHARS)
    assert (
        len(list(iter_text_chunks(text))) > 3
        and "".join(iter_text_chunks(text)) == text
    )
    assert (
        SPACED.hashes([text])[0] == np.concatenate(SPACED.hashes(text.split()))
    ).all()


def test_cjk_text_is_tokenized_per_character():
    assert list(zip(*PLAIN.spans("ab東京c"))) == [(0, 2), (2, 3), (3, 4), (4, 5)]


def test_hash_index_returns_all_matching_pairs():
    index = HashIndex(np.array([7, 2**63, 7, 9], np.uint64))
    matches = index.matches(np.array([8, 7, 2**63], np.uint64))
    assert list(zip(*matches)) == [(1, 0), (1, 2), (2, 1)]


def test_chunks_cover_all_rows_and_separate_oversized_rows():
    sizes = np.array([1, 1, 5 * CHUNK_BYTES, 5 * CHUNK_BYTES, 1])
    assert list(chunk_bounds(sizes)) == [(0, 2), (2, 3), (3, 5)]


def test_hash_sample_is_independent_of_partitioning(spark):
    samples = [
        rows(hash_sample(spark.range(0, 5000, 1, num_partitions), "id", 40))
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_text_udf_converts_nulls_and_invalid_utf8_to_strings(spark):
    df = spark.sql("SELECT explode(array(NULL, string(x'61ff'))) AS text")
    assert rows(df.select(text_udf(list, pa.string())("text"))) == [
        ("",),
        ("a" + chr(0xFFFD),),
    ]
