"""Tests for line deduplication against hand-written cases and a brute-force reference."""

import random

import pytest

from fareflow.llm.line_dedup import drop_repeated_lines, winnow
from tests.compare import rows
from tests.llm.corpora import documents, generate_text


def reference_line_dedup(texts: list[str], min_lines: int, min_words: int) -> list[str]:
    """Remove every run of lines that meets either size threshold and appears in an earlier text."""
    seen_runs, results = set(), []
    for text in texts:
        lines, duplicate_indices, current_runs = text.split("\n"), set(), set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                if j - i >= min_lines or len(" ".join(lines[i:j]).split()) >= min_words:
                    current_runs.add(run := tuple(lines[i:j]))
                    duplicate_indices |= set(range(i, j)) if run in seen_runs else set()
        seen_runs |= current_runs
        results.append(
            "\n".join(
                line for n, line in enumerate(lines) if n not in duplicate_indices
            )
        )
    return results


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 12)])
def test_removes_duplicate_runs_and_keeps_first_occurrence(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        f"{n} " + generate_text(n, rng.choice([1, 2, 5, 30, 60])) for n in range(14)
    ]
    texts = ["\n".join(rng.sample(line_pool, rng.randint(1, 12))) for _ in range(300)]
    docs_df = documents(spark, list(enumerate(texts)))
    deduped_df = drop_repeated_lines(docs_df, min_lines=min_lines, min_words=min_words)
    expected = reference_line_dedup(texts, min_lines, min_words)
    assert rows(deduped_df, "doc_id", "text") == list(enumerate(expected))


def test_winnowing_covers_every_window_at_expected_density():
    *_, anchors = winnow("\n".join(map(str, range(2000))), 9, 50)
    assert sorted(w for _, windows in anchors for w in windows) == [
        (n, n + 8) for n in range(1992)
    ]
    assert len(anchors) == pytest.approx(2000 * 2 / 10, rel=0.15)


def test_handles_hand_written_and_edge_case_rows(spark):
    at_threshold = generate_text("fifty", 50)
    below_threshold = generate_text("fewer", 49)
    long_text = "\n".join(f"line {n}" for n in range(60_000))
    cases = [
        (0, f"a\nb\nc\n{at_threshold}\nx\n{below_threshold}", ..., 0),
        (1, "top\n a \r\n\nb\nc\n\nend", "top\n\nend", 4),
        (
            2,
            f"{below_threshold}\ny\n{at_threshold}\na\nb",
            f"{below_threshold}\ny\na\nb",
            1,
        ),
        (3, "\n".join(["again"] * 9), "again\nagain\nagain", 6),
        (4, None, ..., 0),
        (5, "", ..., 0),
        (6, "\n\n\n\n\n\n\n", ..., 0),
        (7, "p\nq\nr", ..., 0),
        (7, "p\nq\nr", ..., 0),
        (8, long_text, ..., 0),
        (9, f"{long_text}\nnew", "new", 60_000),
    ]
    cases.insert(0, (None, "p\nq\nr", "", 3))
    docs_df = documents(spark, [case[:2] for case in cases])
    deduped_table = drop_repeated_lines(docs_df, count_as="gone").toArrow()
    assert deduped_table.column_names == [*docs_df.columns, "gone"]
    assert rows(deduped_table, "doc_id", "text", "gone", "lines") == [
        (
            doc_id,
            text if expected_text is ... else expected_text,
            removed_count,
            "extra",
        )
        for doc_id, text, expected_text, removed_count in cases
    ]


def test_keeps_run_once_across_documents_with_same_id(spark):
    deduped_df = drop_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nd"), (1, "a\nb\nc\ne")])
    )
    assert sorted(len(text) for text, in rows(deduped_df, "text")) == [1, 7]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
