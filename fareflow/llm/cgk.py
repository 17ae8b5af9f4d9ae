"""Approximate search for known word sequences in longer texts, using edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence.
Each step emits the current word and uses a random bit, determined by the step and the word, to
decide whether to advance. Two walks misaligned by an edit quickly realign, so a small edit distance
maps to a small Hamming distance. Sampling a few positions of the embedding then gives a
locality-sensitive hash (LSH), which is repeated with new walks until the target recall is reached.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fareflow.llm.words import (
    GOLDEN_RATIO_64,
    HashIndex,
    expand_counts,
    mix64,
    hash_ngrams,
)

TABLES_PER_WALK = 4
SAMPLES_PER_TABLE = 5
RECALL_TRIALS = 1_000

_WINDOW_BATCH_SIZE = 2**15
_FILTER_CELLS = 2**18


class Match(NamedTuple):
    """A passage of a text, from word ``start`` to ``end``, and its edit distance to an item."""

    text: int
    item: int
    distance: int
    start: int
    end: int


class _Windows(NamedTuple):
    """The sequence index of each window and the stream offsets of its first and last words."""

    owners: np.ndarray
    first: np.ndarray
    last: np.ndarray


class _Stream:
    """Concatenated word sequences with their start and end offsets."""

    def __init__(self, sequences: Sequence[np.ndarray]):
        self.words = np.concatenate(sequences)
        self.lengths = np.array([len(words) for words in sequences])
        self.ends = np.cumsum(self.lengths)
        self.begins = self.ends - self.lengths

    def windows(self, size: int, stride: int, min_size: int) -> _Windows:
        """Return sliding windows of ``min_size`` to ``size`` words, spaced ``stride`` apart."""
        sequence_idx, steps = expand_counts(
            np.maximum((self.lengths - min_size) // stride + 1, 0)
        )
        first = self.begins[sequence_idx] + steps * stride
        return _Windows(
            sequence_idx, first, np.minimum(first + size, self.ends[sequence_idx]) - 1
        )


class Walk:
    """A random CGK embedding for windows of ``size`` words, with each table's sampled positions.

    The walk advances every other step on average, so it is truncated to ``2 * size`` steps. Each
    table samples one position per segment, since adjacent positions often hold the same word.
    """

    def __init__(self, size: int, rng: np.random.Generator):
        num_steps = 2 * size
        self._coins = rng.integers(2**64, size=-(-num_steps // 8), dtype=np.uint64) | 1
        segments = np.array_split(
            np.arange(num_steps), min(SAMPLES_PER_TABLE, num_steps)
        )
        self._tables_at = [[] for _ in range(num_steps)]
        for table in range(TABLES_PER_WALK):
            for segment in segments:
                self._tables_at[rng.choice(segment)].append(table)

    def keys(self, stream: _Stream, windows: _Windows) -> np.ndarray:
        """Compute LSH keys of shape (tables, windows), padding each window with its last word."""
        offset = windows.first[0]
        words = stream.words[offset : windows.last[-1] + 1]
        positions = windows.first - offset
        last = windows.last - offset
        keys = np.empty((TABLES_PER_WALK, len(positions)), np.uint64)
        keys[:] = np.arange(TABLES_PER_WALK)[:, None]
        for step, tables in enumerate(self._tables_at):
            if tables:
                emitted = words.take(np.minimum(positions, last))
                for table in tables:
                    keys[table] += emitted
                    keys[table] *= GOLDEN_RATIO_64
            if step % 8 == 0:
                advance_bits = ((words * self._coins[step // 8]) >> 56).astype(np.uint8)
            positions += (
                advance_bits.take(positions, mode="clip") & (1 << step % 8)
            ) != 0
        return keys


class _Tables:
    """LSH tables for one walk, deduplicated by key and item since an item may repeat content."""

    def __init__(self, walk: Walk, items: _Stream, windows: _Windows):
        keys = walk.keys(items, windows).ravel()
        item_idx = np.tile(windows.owners, TABLES_PER_WALK)
        _, unique_idx = np.unique(
            keys + mix64(item_idx.view(np.uint64)), return_index=True
        )
        self._walk = walk
        self._index = HashIndex(keys[unique_idx])
        self._owners = item_idx[unique_idx]

    def collisions(
        self, texts: _Stream, windows: _Windows
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of the window and item indices that share an LSH key."""
        hits, entries = self._index.matches(self._walk.keys(texts, windows).ravel())
        return hits % len(windows.first), self._owners[entries]


class _SizeClass:
    """LSH tables for items of similar length that share a window size.

    Texts are embedded every ``stride`` words and items at every word. This guarantees that any
    exact copy has a window that aligns with an indexed window and collides in every table.
    """

    def __init__(self, items: list[np.ndarray], edit_rate: float, target_recall: float):
        self.items = _Stream(items)
        self.edits = (self.items.lengths * edit_rate + 1e-9).astype(np.int64)
        min_length = int(self.items.lengths.min())
        self.stride = min_length // 4 + 1
        self.size = min_length - self.stride + 1
        self._salts = mix64(np.arange(1, len(items) + 1, dtype=np.uint64))
        bigrams = [
            hash_ngrams(words, 2) + salt for words, salt in zip(items, self._salts)
        ]
        self._word_pairs = HashIndex(np.concatenate(bigrams))
        self.tables: list[_Tables] = []
        self._add_walks(items, target_recall, np.random.default_rng(min_length))

    def _add_walks(
        self, items: list[np.ndarray], target_recall: float, rng: np.random.Generator
    ):
        """Add walks until ``target_recall`` is met on synthetic copies with the maximum edits."""
        source_idx = rng.integers(len(items), size=RECALL_TRIALS)
        trials = _Stream(
            [
                _apply_random_edits(items[i], self.edits[i], self.stride, rng)
                for i in source_idx
            ]
        )
        trial_windows = self._text_windows(trials)
        item_windows = self.items.windows(self.size, 1, self.size)
        found = np.zeros(RECALL_TRIALS, bool)
        while found.mean() < target_recall:
            self.tables.append(_Tables(Walk(self.size, rng), self.items, item_windows))
            window_idx, item_idx = self.tables[-1].collisions(trials, trial_windows)
            trial_idx = trial_windows.owners[window_idx]
            found[trial_idx[source_idx[trial_idx] == item_idx]] = True

    def _text_windows(self, texts: _Stream) -> _Windows:
        return texts.windows(self.size, self.stride, (self.size + 1) // 2)

    def candidates(self, texts: _Stream) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate word ranges to verify, as ``(text_idx, item_idx, start, end)``.

        Overlapping ranges are usually, but not always, consecutive.
        """
        all_windows = self._text_windows(texts)
        lengths = self.items.lengths
        for offset in range(0, len(all_windows.first), _WINDOW_BATCH_SIZE):
            windows = _Windows(
                *(
                    values[offset : offset + _WINDOW_BATCH_SIZE]
                    for values in all_windows
                )
            )
            window_idx, item_idx = np.hstack(
                [tables.collisions(texts, windows) for tables in self.tables]
            )
            pairs = np.unique(item_idx * _WINDOW_BATCH_SIZE + window_idx)
            for batch in np.array_split(
                pairs, len(pairs) * lengths.max() // _FILTER_CELLS + 1
            ):
                item_idx, window_idx = np.divmod(batch, _WINDOW_BATCH_SIZE)
                text_idx, first = windows.owners[window_idx], windows.first[window_idx]
                max_span = lengths[item_idx] + self.edits[item_idx] + self.stride
                start = np.maximum(first + self.size - max_span, texts.begins[text_idx])
                end = np.minimum(first + max_span, texts.ends[text_idx])
                mask = self._share_enough_pairs(texts.words, item_idx, start, end)
                yield from zip(
                    *(
                        values[mask].tolist()
                        for values in (text_idx, item_idx, start, end)
                    )
                )

    def _share_enough_pairs(self, words, item_idx, start, end) -> np.ndarray:
        """Return a mask of the ranges that share enough bigrams with their item to match.

        An edit changes at most two bigrams, so this filter has no false negatives.
        """
        positions = np.arange((end - start).max(initial=1))[:, None] + start
        bigrams = hash_ngrams(words.take(positions, mode="clip"), 2)
        num_shared = self._word_pairs.may_hold(bigrams + self._salts[item_idx]).sum(
            axis=0
        )
        return num_shared >= self.items.lengths[item_idx] - 1 - 2 * self.edits[item_idx]


def _apply_random_edits(
    words: np.ndarray, num_edits: int, stride: int, rng: np.random.Generator
) -> np.ndarray:
    """Randomly substitute, insert and delete words, then prepend noise to vary the alignment."""
    noise = rng.integers(2**64, size=num_edits + stride, dtype=np.uint64).tolist()
    edited = words.tolist()
    for pos in sorted(rng.choice(len(words), num_edits, replace=False), reverse=True):
        new_word = noise.pop()
        edited[pos : pos + 1] = ([new_word], [new_word, edited[pos]], [])[
            rng.integers(3)
        ]
    return np.array(noise[: rng.integers(stride)] + edited, np.uint64)


def find_closest_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return ``(edit distance, start, end)`` for the first range of ``words`` closest to ``item``.

    Each cell of the dynamic programming table stores ``distance * scale + start``, which avoids a
    traceback pass. A cumulative minimum vectorizes the insertions for each row.
    """
    scale = len(words) + 1
    row = np.arange(scale)
    insertion_costs = row * scale
    for word in item:
        next_row = row + scale
        np.minimum(next_row[1:], row[:-1] + (words != word) * scale, out=next_row[1:])
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), scale), end


class PassageIndex:
    """LSH index for finding items in texts, within ``floor(edit_rate * len(item))`` word edits.

    Exact copies are always found, and matches beyond the edit limit are never reported. For copies
    with the maximum number of randomly placed edits, recall is about ``target_recall`` or higher.
    """

    def __init__(self, items: list[np.ndarray], edit_rate: float, target_recall: float):
        self._items = items
        self.classes: list[tuple[np.ndarray, _SizeClass]] = []
        lengths = np.array([len(words) for words in items], np.int64)
        remaining = np.flatnonzero(lengths)
        while len(remaining):
            in_class = lengths[remaining] < 2 * lengths[remaining].min()
            members, remaining = remaining[in_class], remaining[~in_class]
            size_class = _SizeClass(
                [items[i] for i in members], edit_rate, target_recall
            )
            self.classes.append((members, size_class))

    def search(self, texts: Sequence[np.ndarray]) -> list[Match]:
        """Return the closest verified match per text and item, breaking ties by earliest start."""
        stream, best_matches = _Stream(texts), {}
        for members, size_class in self.classes:
            for text_idx, member_idx, start, end in _merge_overlapping_ranges(
                size_class.candidates(stream)
            ):
                item_idx = int(members[member_idx])
                distance, match_start, match_end = find_closest_passage(
                    self._items[item_idx], stream.words[start:end]
                )
                if distance <= size_class.edits[member_idx]:
                    offset = start - int(stream.begins[text_idx])
                    match = Match(
                        text_idx,
                        item_idx,
                        distance,
                        match_start + offset,
                        match_end + offset,
                    )
                    best_matches[text_idx, item_idx] = min(
                        match, best_matches.get((text_idx, item_idx), match)
                    )
        return sorted(best_matches.values())


def _merge_overlapping_ranges(
    ranges: Iterator[tuple[int, int, int, int]],
) -> list[list[int]]:
    """Merge consecutive overlapping ranges per text and item to avoid redundant verification."""
    merged = []
    for text_idx, item_idx, start, end in ranges:
        if merged and merged[-1][:2] == [text_idx, item_idx] and start <= merged[-1][3]:
            merged[-1][3] = end
        else:
            merged.append([text_idx, item_idx, start, end])
    return merged
