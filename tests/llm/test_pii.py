"""Tests for PII detection against a Python regex reference. All personal data is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from fareflow.llm.pii import find_personal_data, propose_candidates
from fareflow.llm.queries import personal_data
from fareflow.llm.weak_supervision import estimate_reliabilities, fit_classifier
from tests.compare import rows
from tests.llm.corpora import documents, generate_text


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "x@b.",
    "_",
    ".",
    ".1.",
    "0",
    "25",
    "256.",
    " ",
    "-",
    "+4",
    "(55)",
    "41111111",
    "🚌\n",
]


def reference_pii_scan(doc_id: int | None, text: str | None) -> tuple:
    spans = [
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized_spans = ",".join(span for *_, span in sorted(spans))
    counts = [sum(span[1] == rule_idx for span in spans) for rule_idx in range(4)]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_valid_spans_match_reference_on_random_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(6)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(600)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "0000255.1.1.01",
        "é a@b.cd" * 10_000,
        "7" * 100_000 + " @",
    ]
    records = [(None, texts[0]), (0, texts[0]), *enumerate(texts)]
    documents(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        *(reference_pii_scan(*row) for row in records[:-1]),
        reference_pii_scan(records[-1][0], ""),
    ]
    assert rows(personal_data(spark, str(tmp_path)).drop("spans")) == expected
    assert all(sum(row[col_idx] for row in expected) >= 5 for col_idx in (1, 2, 3, 4))


def test_classifier_detects_pii_spans_without_false_positives(spark):
    pii_cases = [
        ("person", "Dear ", "Maria Garcia", ", hello"),
        ("person", "ask Dr. ", "John Zorblat", " now"),
        ("person", "we met ", "Peter Schmidt", " there"),
        ("local_phone", "please call ", "(202) 555-0143", " today"),
        ("card", "my card is ", "4111 1111 1111 1112", " thanks"),
        ("address", "who lives at ", "12 Maple Street", ", Springfield"),
        ("spelled_email", "write to ", "sam [at] example [dot] org", " soon"),
    ]
    hard_negatives = [
        "The Apache License covers General Public use",
        "see invoice 9783161484100 and order 12 3456 7890",
        "version 10.0.19041.1 of Wilson Road Company",
        "after 3 Big Days " + generate_text("clean", 200),
    ]
    texts = ["".join(case[1:]) for case in pii_cases] + hard_negatives
    result_rows = (
        find_personal_data(documents(spark, list(enumerate(texts)) * 20))
        .distinct()
        .collect()
    )
    actual = {
        n: [(s.kind, texts[n][s.start : s.end]) for s in spans]
        for n, spans in result_rows
    }
    expected = [[(kind, value)] for kind, _, value, _ in pii_cases] + [[]] * len(
        hard_negatives
    )
    assert actual == dict(enumerate(expected))


def test_expectation_maximisation_recovers_reliabilities_and_beats_majority_vote():
    rng = np.random.default_rng(6)
    tpr = np.array([0.95, 0.8, 0.6, 0.6, 0.05])
    fpr = np.array([0.03, 0.1, 0.5, 0.55, 0.6])
    is_positive_rule = tpr > fpr
    y_true = rng.random(50_000) < 0.3
    votes = rng.random((len(y_true), 5)) < np.where(y_true[:, None], tpr, fpr)
    vote_patterns, counts = np.unique(votes.astype(int), axis=0, return_counts=True)

    model, posteriors = estimate_reliabilities(
        vote_patterns, is_positive_rule, np.zeros(len(vote_patterns), bool), counts
    )
    assert model.share == pytest.approx(0.3, abs=0.02)
    assert model.on_true == pytest.approx(tpr, abs=0.02)
    assert model.on_false == pytest.approx(fpr, abs=0.02)

    weights = fit_classifier(vote_patterns, posteriors, counts, np.zeros(6))
    accuracy = ((weights[0] + votes @ weights[1:] > 0) == y_true).mean()
    assert (
        accuracy
        > 0.96
        > 0.85
        > ((votes @ np.where(is_positive_rule, 1, -1) > 0) == y_true).mean()
    )


def test_candidate_plan_has_no_python_udfs_and_empty_input_returns_no_rows(
    spark, capsys
):
    propose_candidates(documents(spark, [(1, "text")])).explain()
    assert not re.search("EvalPython|InPandas|InArrow", capsys.readouterr().out)
    assert find_personal_data(documents(spark, [])).count() == 0
