"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fareflow.llm import near_dedup
from fareflow.llm.bagminhash import compute_signatures, weighted_jaccard
from fareflow.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.compare import rows
from tests.llm.corpora import documents, generate_text, words


def reference_near_dedup(texts: list[list[str]]) -> list[tuple[int, int]]:
    bags = [Counter(zip(*(text[i:] for i in range(5)))) for text in texts]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [10]),
        ([3, 20, 1], [30, 7, 1]),
        ([1] * 50, [2] * 50),
        ([70_001, 5], [50_000, 9_000]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second):
    elements = np.sort(
        np.random.default_rng(9).integers(2**64, size=(300, 50), dtype=np.uint64)
    )
    bags = [
        (row[: len(first)], np.array(counts))
        for row in elements
        for counts in (first, second)
    ]
    signatures = compute_signatures(bags, 64)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    exact = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert weighted_jaccard(*bags[:2]) == exact
    assert estimates.mean() == pytest.approx(exact, abs=0.012)
    assert estimates.var() == pytest.approx(exact * (1 - exact) / 64, rel=0.3)
    assert (compute_signatures(bags[3:4], 64) == signatures[3]).all()


def test_clusters_match_brute_force_reference(spark):
    rng, texts = random.Random(9), []
    for seed in range(12):
        variants = [words(seed, rng.choice([40, 120, 200]))]
        for n in range(14):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 5)):
                variant[rng.randrange(len(variant))] = f"edit{n}"
            variants.append(variant)
        texts += variants
    texts += [["la"] * count for count in (44, 54, 100, 125)]
    rng.shuffle(texts)
    docs_df = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    expected = reference_near_dedup(texts)
    assert rows(cluster_near_duplicates(docs_df), "doc_id", "class_id") == expected
    assert 30 < len({cluster_id for _, cluster_id in expected}) < 150


def test_boilerplate_does_not_hide_duplicates_or_add_candidate_pairs(
    spark, monkeypatch
):
    texts = [
        words("frame", 100) + [f"own{n}.{i}" for i in range(16)] for n in range(150)
    ]
    texts += [texts[n][:-1] + ["changed"] for n in range(40)]
    original_pairs_fn = near_dedup._pairs_across_classes
    pair_counts = []

    def record_pair_count(*args):
        pairs_df = original_pairs_fn(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(near_dedup, "_pairs_across_classes", record_pair_count)
    docs_df = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    # Use few LSH bands so that most true pairs collide only in the boilerplate buckets.
    clusters_df = cluster_near_duplicates(docs_df, bands=4, band_slots=1)
    assert rows(clusters_df, "doc_id", "class_id") == [(n, n % 150) for n in range(190)]
    assert 0 < pair_counts[0] <= 40


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    short_text = "just three words"
    records = [
        (None, short_text),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, short_text),
        (4, short_text),
        (5, long_text),
    ]
    records += [
        (6, f"{long_text} more"),
        (7, short_text.upper()),
        (8, "three words"),
        (8, "same id"),
    ]
    docs_df = documents(spark, [*records, (None, "no id"), (9, long_text[:20_000])])
    deduped_table = drop_near_duplicates(docs_df).toArrow()
    assert deduped_table.column_names == docs_df.columns
    assert rows(deduped_table, "doc_id", "text") == [
        (None, "no id"),
        (1, None),
        (4, short_text),
        (5, long_text),
        (8, "same id"),
        (8, "three words"),
        (9, long_text[:20_000]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
