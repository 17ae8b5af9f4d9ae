"""Tests for license detection against hand-written cases and a brute-force passage search."""

import random
import re
from collections import Counter

import pytest

from fareflow.llm.license_templates import (
    Template,
    read_templates,
    build_standard_templates,
)
from fareflow.llm.licenses import LicenseMatcher, scan_licenses
from tests.compare import rows
from tests.llm.corpora import documents, generate_text

MATCHER = LicenseMatcher(build_standard_templates(), 0.85)
FULL_TEXTS = {
    name: text for name, text in build_standard_templates() if len(text) > 150
}


def names(text: str) -> list[str]:
    return [match[0] for match in MATCHER.scan([text])[0]]


@pytest.mark.parametrize("name", FULL_TEXTS)
def test_edited_comment_header_matches_only_its_own_license(name):
    edited = FULL_TEXTS[name].replace(" the ", " said ", 1).upper()
    header = "".join(f" * {line}\n" for line in edited.splitlines())
    assert names(
        f"{generate_text(1, 300)}\n/*\n{header} */\n{generate_text(2, 300)}"
    ) == [name]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        ("Licensed under the GNU General Public License.", ["GPL-1.0-or-later"]),
        (
            "Licensed under CC BY-NC 4.0. Released under the MIT Licence",
            ["CC-BY-NC-4.0", "MIT"],
        ),
        ("# SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        ("ALL!! RIGHTS!! RESERVED.!!", ["LicenseRef-All-Rights-Reserved"]),
        ("They studied at the MIT under the terms of a license.", []),
    ],
)
def test_detects_license_notices(text, expected):
    assert names(text) == expected


def test_size_bounds_never_prune_the_best_passage():
    def count_bigrams(words: list[str]) -> Counter:
        return Counter(zip(words, words[1:]))

    def dice_score(passage: Counter, template: Counter) -> float:
        return 2 * (passage & template).total() / (passage.total() + template.total())

    rng, match_count = random.Random(1), 0
    for _ in range(100):
        template, text = rng.choices("abc", k=rng.randint(4, 12)), rng.choices(
            "abcd", k=25
        )
        passages = [text[i:j] for i in range(25) for j in range(i + 2, 26)]
        best_score = max(
            dice_score(count_bigrams(passage), count_bigrams(template))
            for passage in passages
        )
        [matches] = LicenseMatcher([Template("x", " ".join(template))], 0.7).scan(
            [" ".join(text)]
        )
        assert bool(matches) == (best_score >= 0.7)
        for _, score, start, end in matches:
            passage = re.findall(r"\w", " ".join(text)[start:end])
            assert (
                0.7
                <= score
                == pytest.approx(
                    dice_score(count_bigrams(passage), count_bigrams(template))
                )
            )
        match_count += bool(matches)
    assert 10 < match_count < 90


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License"
    filler = "🚌 " + generate_text("long", 300_000) + " "
    records = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, filler + notice),
        (4, "x"),
        (4, "x"),
    ]
    result_df = scan_licenses(documents(spark, records)).selectExpr(
        "*", "matches.start"
    )
    assert rows(result_df, "doc_id", "licenses", "start") == [
        (None, ["MIT"], [0]),
        (1, [], []),
        (2, [], []),
        (3, ["MIT"], [len(filler)]),
        (4, [], []),
        (4, [], []),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_custom_templates_break_ties_by_name(tmp_path):
    for name in ("Second", "First"):
        (tmp_path / f"{name}.txt").write_text("Do as you please with this")
    matches = LicenseMatcher(read_templates(tmp_path), 0.85).scan(
        ["So: do as you please with this."]
    )
    assert matches == [[("First", 1.0, 4, 30)]]
