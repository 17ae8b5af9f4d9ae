"""Tests for the quality classifier, including its accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from fareflow.llm.quality import (
    drop_low_quality,
    score_quality,
    subword_bag,
    train_quality_model,
)
from fareflow.llm.queries import quality_scores
from fareflow.llm.words import WordHasher
from tests.builders import frame
from tests.compare import rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns, words


def generate_low_quality_text(seed: int, num_words: int = 60) -> str:
    """Text that is deliberately corrupted for the test: by symbols, shouting or repetition."""
    tokens = words(seed, num_words)
    return (
        "$$$ ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:2] * (num_words // 2)),
    )[seed % 3]


def labels(spark, records):
    return with_conflicting_columns(frame(spark, "doc_id long, quality int", records))


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (n, generate_text(n, 60) if n % 2 else generate_low_quality_text(n))
        for n in range(200)
    ]
    label_records = [(n, n % 2) for n in range(200)] + [
        (1, 1),
        (2, 1),
        (None, 0),
        (3, None),
        (999, 1),
    ]
    docs_df = documents(spark, [*records, records[5], (None, "no id"), (7, None)])
    return train_quality_model(docs_df, labels(spark, label_records))


def test_drops_only_low_quality_documents_from_unseen_data(spark, model):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 90) if n % 2 else generate_low_quality_text(n))
            for n in range(1000, 1200)
        ],
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "score") == [
        (n, "extra") for n in range(1001, 1200, 2)
    ]


def test_scores_match_softmax_of_full_text_mean_embedding(spark, model):
    text_with_noisy_suffix = generate_text("start", 20_000) + generate_low_quality_text(
        0, 200_000
    )
    records = [
        (None, "é🚌"),
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, text_with_noisy_suffix),
    ]
    actual = rows(score_quality(documents(spark, records), model))
    texts = [text or "" for _, text in records]
    bags = map(subword_bag, texts, WordHasher().hashes(texts))
    for row, (doc_id, _), (buckets, weights) in zip(actual, records, bags, strict=True):
        exp_logits = np.exp(
            weights @ model.vectors[buckets] @ model.output + model.bias
        )
        assert row == (
            doc_id,
            pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4),
            exp_logits.argmax(),
        )
    assert actual[-1][2] == 0


def test_score_is_one_half_without_training_data(spark):
    model = train_quality_model(documents(spark, []), labels(spark, []))
    assert rows(score_quality(documents(spark, [(1, "text")]), model)) == [(1, 0.5, 1)]
    assert score_quality(documents(spark, []), model).count() == 0


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    true_labels = dict(
        rows(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id", "quality")
    )
    scored_rows = rows(quality_scores(spark, medium_dir))
    assert all(
        is_held_out == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, is_held_out, *_ in scored_rows
    )
    held_out = {
        n: predicted
        for n, is_held_out, _, predicted in scored_rows
        if is_held_out and n in true_labels
    }
    assert (
        np.mean([true_labels[n] == predicted for n, predicted in held_out.items()])
        >= 0.97
    )

    flipped_labels = [
        (n, 1 - label if n in held_out else label) for n, label in true_labels.items()
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(quality_scores(spark, str(tmp_path))) == scored_rows
