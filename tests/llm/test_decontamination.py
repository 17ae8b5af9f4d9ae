"""Tests for decontamination using injected benchmark items and a reference edit distance."""

import random
import tracemalloc

import numpy as np
import pytest

from fareflow.llm.cgk import PassageIndex, find_closest_passage
from fareflow.llm.decontamination import drop_contaminated, find_leaks
from fareflow.llm.words import WordHasher
from tests.builders import frame
from tests.compare import rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns, words

TOKENIZER = WordHasher(plain=True)
BENCHMARK_ITEMS = [words(("item", n), 5 + n) for n in range(120)]


def hash_sequences(sequences: list[list[str]]) -> list[np.ndarray]:
    return TOKENIZER.hashes([" ".join(sequence) for sequence in sequences])


@pytest.fixture(scope="module")
def index() -> PassageIndex:
    return PassageIndex(hash_sequences(BENCHMARK_ITEMS), 0.15, 0.95)


def edit_distance(source, target) -> int:
    row = list(range(len(target) + 1))
    for source_word in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_word != target_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def apply_random_edits(
    item: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(item)
    for pos in sorted(rng.sample(range(len(item)), num_edits), reverse=True):
        edited[pos : pos + 1] = rng.choice(
            [[], [f"new{pos}"], [f"new{pos}", edited[pos]]]
        )
    return edited


def test_closest_passage_minimizes_edit_distance():
    rng = np.random.default_rng(8)
    for _ in range(200):
        item, text = rng.integers(3, size=6), rng.integers(4, size=12)
        distance, start, end = find_closest_passage(item, text)
        passages = [text[i:j] for i in range(12) for j in range(i, 13)]
        assert distance == edit_distance(item, text[start:end])
        assert distance == min(edit_distance(item, passage) for passage in passages)


@pytest.mark.parametrize("after", [0, 30])
def test_finds_exact_matches_at_every_offset(index, after):
    for offset in range(25):
        texts = [
            words(offset, offset) + item + words("after", after)
            for item in BENCHMARK_ITEMS
        ]
        expected = [
            (n, n, 0, offset, offset + len(item))
            for n, item in enumerate(BENCHMARK_ITEMS)
        ]
        assert index.search(hash_sequences(texts)) == expected


def test_meets_recall_target_at_edit_threshold_and_never_matches_beyond_it(index):
    rng = random.Random(8)
    edited_items = [
        apply_random_edits(item, len(item) * 15 // 100, rng)
        for item in BENCHMARK_ITEMS * 10
    ]
    texts = [
        words(n, n % 40) + edited + words(-n, 20)
        for n, edited in enumerate(edited_items)
    ]
    matches = index.search(hash_sequences(texts))
    assert len(matches) >= 0.95 * len(texts)
    for text_idx, item_idx, distance, start, end in matches[::10]:
        assert item_idx == text_idx % len(BENCHMARK_ITEMS)
        assert distance == edit_distance(
            BENCHMARK_ITEMS[item_idx], texts[text_idx][start:end]
        )
    truncated_items = [
        item[: len(item) - len(item) * 15 // 100 - 1] for item in BENCHMARK_ITEMS
    ]
    assert index.search(hash_sequences(truncated_items)) == []


def test_memory_stays_bounded_on_repetitive_input():
    index = PassageIndex(hash_sequences([["0"] * 30, ["0"] * 29 + ["1"]]), 0.15, 0.95)
    text_hashes = hash_sequences([["0"] * 500_000 + ["1"]])
    tracemalloc.start()
    matches, (_, peak_bytes) = (
        index.search(text_hashes),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert matches == [(0, 0, 0, 0, 30), (0, 1, 0, 499_971, 500_001)]
    assert peak_bytes < 100 * 2**20


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_handles_edge_case_rows_regardless_of_block_size(spark, block_bytes):
    first_item = generate_text("first", 20)
    second_item = generate_text("second", 30)
    filler = generate_text("long", 300_000) + " 🚌 "
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "an"),
    ]
    benchmark_df = with_conflicting_columns(
        frame(spark, "item_id long, text string", items)
    )
    reformatted_item = first_item.upper().replace(" ", "!\n")
    records = [
        (None, reformatted_item),
        (1, None),
        (2, ""),
        (3, "an"),
        (3, "an"),
        (4, filler + second_item),
    ]
    docs_df = documents(spark, records + [(5, f"{first_item} {first_item}")] * 2)

    actual = find_leaks(docs_df, benchmark_df, block_bytes=block_bytes).collect()
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in actual} == {
        None: [(1, 0, 0, len(reformatted_item))],
        **dict.fromkeys([1, 2, 3], []),
        4: [(None, 0, len(filler), len(filler + second_item))],
        5: [(1, 0, 0, len(first_item))],
    }
    assert len(actual) == 6
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == records[1:5]


def test_handles_empty_corpus_or_benchmark(spark):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, [(1, generate_text(1, 20))])
    for docs_df, benchmark_df in ((empty_df, single_row_df), (single_row_df, empty_df)):
        clean_df = drop_contaminated(
            docs_df, benchmark_df.withColumnRenamed("doc_id", "item_id")
        )
        assert clean_df.count() == docs_df.count()
