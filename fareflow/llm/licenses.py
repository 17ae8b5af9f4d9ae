"""Detect license texts and notices using the Dice coefficient over word bigrams.

A passage ``P`` matches a template ``T`` if ``2 * shared / (|P| + |T|)`` meets a threshold ``t``.
This implies two bounds: at least ``|T| * t / (2 - t)`` shared bigrams, and a passage length of at
most ``|T| * (2 - t) / t``. The first prunes nearly all document-template pairs, and together they
leave few passages to score. The scan runs in a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from fareflow.llm.documents import text_udf, text_or_empty
from fareflow.llm.license_templates import Template, build_standard_templates
from fareflow.llm.words import HashIndex, WordHasher, hash_ngrams

# Spelling variants that are normalized before matching.
CANONICAL_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "sublicence": "sublicense",
}

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "score": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


class _Passage(NamedTuple):
    margin: float
    first_word: int
    last_word: int
    score: float
    license: str


class LicenseMatcher:
    """Match text passages against templates using multisets of normalized word bigrams."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        self._splitter = WordHasher(plain=True)
        self._threshold = threshold
        self._variants = HashIndex(
            np.concatenate(self._splitter.hashes(list(CANONICAL_SPELLINGS)))
        )
        self._standard = np.concatenate(
            self._splitter.hashes(list(CANONICAL_SPELLINGS.values()))
        )
        self._licenses = [template.license for template in templates]
        bigrams = self._bigrams([template.text for template in templates])
        distinct, counts = zip(
            *(np.unique(hashes, return_counts=True) for hashes in bigrams)
        )
        self._index = HashIndex(np.concatenate(distinct))
        self._counts = np.concatenate(counts)
        self._owners = np.repeat(np.arange(len(templates)), list(map(len, distinct)))
        self._sizes = np.array(list(map(len, bigrams)))
        ratio = threshold / (2 - threshold)
        self._least_shared = np.maximum(np.ceil(self._sizes * ratio - 1e-9), 1)
        self._longest = np.floor(self._sizes / ratio + 1e-9)

    def _bigrams(self, texts: Sequence[str]) -> list[np.ndarray]:
        def hash_normalized_bigrams(word_hashes: np.ndarray) -> np.ndarray:
            if self._variants.may_hold(word_hashes).any():
                positions, variants = self._variants.matches(word_hashes)
                word_hashes[positions] = self._standard[variants]
            return hash_ngrams(word_hashes, 2)

        return list(map(hash_normalized_bigrams, self._splitter.hashes(texts)))

    def scan(self, texts: Sequence[str]) -> list[list[tuple[str, float, int, int]]]:
        """Return the ``(license, score, start, end)`` matches for each text, sorted by start."""
        return list(map(self._matches, texts, self._bigrams(texts)))

    def _matches(
        self, text: str, bigrams: np.ndarray
    ) -> list[tuple[str, float, int, int]]:
        positions, entries = self._index.matches(bigrams)
        template_ids = self._owners[entries]
        is_candidate = (
            np.bincount(template_ids, minlength=len(self._sizes)) >= self._least_shared
        )
        passages = []
        for template_id in np.flatnonzero(is_candidate):
            mask = template_ids == template_id
            passages += self._passages(template_id, positions[mask], entries[mask])
        if not passages:
            return []
        (starts, ends), selected = self._splitter.spans(text), []
        covered = np.zeros(len(starts), bool)
        for _, first, last, score, name in sorted(
            passages, key=lambda p: (-p.margin, p)
        ):
            if not covered[first : last + 1].any():
                covered[first : last + 1] = True
                selected.append((name, score, starts[first], ends[last]))
        return sorted(selected, key=lambda match: match[2])

    def _passages(
        self, template_id: int, positions: np.ndarray, entries: np.ndarray
    ) -> Iterator[_Passage]:
        """Yield the best passage starting at each shared bigram, if it meets the threshold."""
        stops = positions.searchsorted(positions + self._longest[template_id])
        starts = np.flatnonzero(
            stops - np.arange(len(positions)) >= self._least_shared[template_id]
        )
        nth_previous = (
            _nth_previous_occurrence(entries, self._counts[entries])
            if len(starts)
            else None
        )
        for start in starts:
            window = slice(start, stops[start])
            overlap = np.cumsum(nth_previous[window] < start)
            total_size = (
                positions[window] - positions[start] + 1 + self._sizes[template_id]
            )
            end = (overlap / total_size).argmax()
            score = 2 * overlap[end] / total_size[end]
            if score >= self._threshold:
                margin = (score - self._threshold) * total_size[end]
                last_word = positions[start + end] + 1
                yield _Passage(
                    margin,
                    positions[start],
                    last_word,
                    score,
                    self._licenses[template_id],
                )


def _nth_previous_occurrence(values: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """Return the index of the ``lags[i]``-th previous occurrence of each ``values[i]``, or -1.

    Used for multiset intersection: a bigram that occurs ``n`` times in a template counts toward
    the overlap only for its first ``n`` occurrences in the passage.
    """
    order = np.argsort(values, kind="stable")
    lagged = np.arange(len(values)) - lags[order]
    candidate = order[np.maximum(lagged, 0)]
    previous = np.empty(len(values), np.int64)
    previous[order] = np.where(
        (lagged >= 0) & (values[candidate] == values[order]), candidate, -1
    )
    return previous


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    *,
    threshold: float = 0.85
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and the supporting ``matches`` for each row.

    Each match has ``license``, ``score``, and ``start`` and ``end`` offsets in code points.
    Matching ignores case, punctuation, comment markers and line breaks. Among overlapping
    passages, the one that exceeds the threshold by the most bigrams is kept, so a three-clause
    license is not also reported as a two-clause one. Ties are broken by earliest position, then by
    license name.

    Texts are scanned in full; null or empty texts have no matches. Null or duplicate IDs and
    duplicate rows pass through, other columns are ignored, and empty input produces empty output.
    """
    matcher = LicenseMatcher(templates or build_standard_templates(), threshold)
    matches = text_udf(matcher.scan, pa.list_(_MATCH_TYPE))(text_or_empty())
    licenses = sort_array(array_distinct("matches.license")).alias("licenses")
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id", licenses, "matches"
    )
