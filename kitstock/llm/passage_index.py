"""In-memory index for finding approximate matches of benchmark items within longer texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kitstock.llm.edit_embedding import WalkHash, find_best_match, repetitions_for
from kitstock.llm.words import Words, ngram_hashes, merge_spans, ranges

# Longer items are hashed in segments. If an item is within the allowed edit rate, at least one segment is too.
MAX_WINDOW = 64

_KEY_BATCH_SIZE = 1 << 15
_MIN_PREFILTER_BITS = 18


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching settings. ``edit_share`` is the maximum edit distance as a fraction of an item's word count.

    Matches at that limit are found with probability ``recall``, closer matches more often, and exact matches always.
    Item lines with at least ``min_line_words`` words also match on their own, as cleaning may have removed the others.
    """

    edit_share: float = 0.15
    recall: float = 0.99
    min_line_words: int = 8

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share <= 1 / 3 and 0 < self.recall < 1):
            raise ValueError(
                "edit_share must lie between 0 and 1/3, and recall between 0 and 1"
            )

    def edits(self, num_words: int) -> int:
        return int(num_words * self.edit_share + 1e-9)

    def repetitions(self, num_words: int) -> int:
        """Return the hash repetitions for the shortest window with the same edit budget, where edits are densest."""
        min_size = next(
            size
            for size in range(1, num_words + 1)
            if self.edits(size) == self.edits(num_words)
        )
        return repetitions_for(min_size, self.edits(num_words), self.recall)


@dataclass(frozen=True)
class _SegmentHashTable:
    """Sorted hash keys for all segments of one size, with the starting word offset of each key's segment."""

    walk: WalkHash
    keys: np.ndarray
    segments: np.ndarray


class PassageIndex:
    """Index that matches items by word-level edit distance, ignoring case and punctuation."""

    def __init__(self, items: pa.Array, tolerance: MatchTolerance) -> None:
        words = Words.plain(items)
        self._tolerance = tolerance
        self._words = words.hashes
        self._bounds = words.bounds
        self._tables: dict[int, _SegmentHashTable] = {}
        prefilter_bits = max(len(words.hashes).bit_length() + 1, _MIN_PREFILTER_BITS)
        self._screen = np.zeros(1 << prefilter_bits, np.uint64)
        self._screen_shift = 64 - prefilter_bits

        segment_counts = -(-words.counts // MAX_WINDOW)
        item_indices = np.repeat(np.arange(len(items)), segment_counts)
        segment_indices = ranges(np.zeros_like(segment_counts), segment_counts)
        starts, stops = (
            words.bounds[item_indices]
            + np.stack([segment_indices, segment_indices + 1])
            * words.counts[item_indices]
            // segment_counts[item_indices]
        )
        slots = self._screen_slots(words)
        for size in np.unique(stops - starts).tolist():
            segment_starts = starts[stops - starts == size]
            positions = segment_starts[:, None] + np.arange(size)
            self._screen[slots[positions[:, :-1]]] |= np.uint64(1 << size - 1)
            hasher = WalkHash.of(size, range(tolerance.repetitions(size)))
            keys = hasher.keys(words.hashes[positions])
            order = keys.argsort(axis=None)
            self._tables[size] = _SegmentHashTable(
                hasher,
                keys.ravel()[order],
                segment_starts[order // keys.shape[1]].astype(np.int32),
            )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, item word count, edit distance, end word offset) for each matching pair."""
        words = Words.plain(texts)
        candidate_spans = defaultdict(list)
        for size, window_starts, segment_starts in self._collisions(words):
            item_indices = (
                np.searchsorted(self._bounds, segment_starts, side="right") - 1
            )
            for text_idx, item_idx, start in zip(
                words.owners[window_starts],
                item_indices,
                window_starts - segment_starts + self._bounds[item_indices],
            ):
                item_length = self._bounds[item_idx + 1] - self._bounds[item_idx]
                padding = size + self._tolerance.edits(item_length)
                text_start, text_end = words.bounds[text_idx : text_idx + 2]
                candidate_spans[text_idx, item_idx].append(
                    (
                        max(start - padding, text_start),
                        min(start + item_length + padding, text_end),
                    )
                )

        for (text_idx, item_idx), spans in candidate_spans.items():
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            matches = (
                (find_best_match(pattern, words.hashes[lo:hi].tolist()), lo)
                for lo, hi in merge_spans(spans)
            )
            distance, end = min(
                (distance, start + end) for (distance, end), start in matches
            )
            if distance <= self._tolerance.edits(len(pattern)):
                yield text_idx, item_idx, len(pattern), distance, end - words.bounds[
                    text_idx
                ]

    def _collisions(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each segment size with the start offsets of windows and segments that collide in any repetition."""
        size_masks = self._screen[self._screen_slots(words)]
        bigram_hits = np.flatnonzero(size_masks)
        size_masks = size_masks[bigram_hits]
        for size, table in self._tables.items():
            starts = self._possible_starts(
                bigram_hits[size_masks & np.uint64(1 << size - 1) > 0], size, words
            )
            batch_size = max(_KEY_BATCH_SIZE // table.walk.coins.shape[1], 1)
            for offset in range(0, len(starts), batch_size):
                batch = starts[offset : offset + batch_size]
                positions = batch[:, None] + np.arange(size)
                in_bounds = positions < words.bounds[words.owners[batch] + 1][:, None]
                keys = table.walk.keys(
                    words.hashes.take(positions, mode="clip") * in_bounds
                )
                lo, hi = (
                    np.searchsorted(table.keys, keys, side)
                    for side in ("left", "right")
                )
                window_starts = np.repeat(batch, (hi - lo).sum(axis=1))
                segment_starts = table.segments[ranges(lo.ravel(), (hi - lo).ravel())]
                yield size, *np.divmod(
                    np.unique(window_starts * len(self._words) + segment_starts),
                    len(self._words),
                )

    def _possible_starts(
        self, bigram_hits: np.ndarray, size: int, words: Words
    ) -> np.ndarray:
        """Return window starts with enough bigram hits to embed. Lossless, as an edit breaks at most two bigrams."""
        max_edits = self._tolerance.edits(size)
        min_hits = size - 1 - 2 * max_edits
        max_offset = size + max_edits - 2
        if min_hits <= 0:
            return np.arange(len(words.hashes))
        min_starts = np.maximum(bigram_hits[min_hits - 1 :] - max_offset, 0)
        return np.unique(
            ranges(
                min_starts,
                np.maximum(bigram_hits[: len(min_starts)] - min_starts + 1, 0),
            )
        )

    def _screen_slots(self, words: Words) -> np.ndarray:
        return (ngram_hashes(words.hashes, 2) >> self._screen_shift).view(np.int64)
