"""64-bit word hashing and array helpers shared by the text operators."""

import re
import sys
from collections.abc import Iterator, Sequence

import numpy as np

TEXT_CHUNK_CHARS = 2**16

# Kana and CJK ideographs are written without spaces, so each counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)
_CASED_CODE_POINT_LIMIT = 0x20000
_WORD_END = re.compile(r"(?<=\S)[ \n]")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def iter_text_chunks(text: str) -> Iterator[str]:
    """Yield chunks of about ``TEXT_CHUNK_CHARS`` characters, split at word boundaries."""
    start = 0
    while boundary := _WORD_END.search(text, start + TEXT_CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class WordHasher:
    """Splits texts into words and hashes them, ignoring case.

    Words are whitespace-delimited tokens or, with ``plain``, runs of alphanumeric characters.
    """

    def __init__(self, *, plain: bool = False):
        self._folded = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = self._folded.view("<U1")
        is_separator = (
            ~np.char.isalnum(characters) if plain else np.char.isspace(characters)
        )
        self._folded[:_CASED_CODE_POINT_LIMIT] = [
            ord(chr(code).lower()[0]) for code in range(_CASED_CODE_POINT_LIMIT)
        ]
        self._folded[is_separator] = 0

    def hashes(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the word hashes of each text. Hashes are deterministic across machines."""
        hashes, positions, offset = [], [], 0
        for chunk in iter_text_chunks("\n".join(texts)):
            codes = self._codes(chunk)
            starts = _word_starts(codes)
            hashes.append(_polynomial_hashes(codes, starts))
            positions.append(starts + offset)
            offset += len(chunk)
        text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        split_indices = np.concatenate(positions).searchsorted(text_ends)
        return np.split(np.concatenate(hashes), split_indices)[:-1]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word, in code points."""
        codes = self._codes(text)
        return _word_starts(codes), len(codes) - _word_starts(codes[::-1])[::-1]

    def _codes(self, text: str) -> np.ndarray:
        return self._folded.take(code_points(text))


def code_points(text: str) -> np.ndarray:
    """Return the text's code points as an array of unsigned 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _word_starts(codes: np.ndarray) -> np.ndarray:
    is_start = codes != 0
    is_joinable = is_start & (
        (codes < _CJK_CODE_POINTS.start) | (codes >= _CJK_CODE_POINTS.stop)
    )
    is_start[1:] &= ~(is_joinable[1:] & is_joinable[:-1])
    return np.flatnonzero(is_start)


def _polynomial_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash per word, normalized to be independent of the word's offset."""
    powers = np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(codes)))
    sums = np.add.reduceat(powers * codes, starts)
    return mix64(
        sums
        * powers[::-1][starts]
        * np.uint64(pow(int(GOLDEN_RATIO_64), -len(codes), 2**64))
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` consecutive hashes. Shorter input gives an empty array."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count]
    for offset in range(1, size):
        ngrams = ngrams * GOLDEN_RATIO_64 + hashes[offset : offset + count]
    return ngrams


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


class HashIndex:
    """Looks up hash positions in a fixed array. A bitmap prefilter rejects most non-matches."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        bits = min(len(hashes).bit_length() + 5, 26)
        self._shift = np.uint64(64 - bits)
        self._flags = np.zeros(2**bits, bool)
        self._flags[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with a few false positives but no false negatives."""
        return self._flags.take((hashes >> self._shift).view(np.int64))

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``hashes`` and in the indexed array of all matching pairs."""
        candidates = np.flatnonzero(self.may_hold(hashes))
        starts = self._sorted.searchsorted(hashes[candidates], "left")
        group_ids, offsets = expand_counts(
            self._sorted.searchsorted(hashes[candidates], "right") - starts
        )
        return candidates[group_ids], self._order[starts[group_ids] + offsets]
