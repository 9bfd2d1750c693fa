"""Word-level edit distance: a Hamming-space embedding for hashing, and an exact computation.

See Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding and Computing Edit Distance in the
Low Distance Regime" (2016). At each step, a random walk emits the current word and advances according to a random
bit that depends only on that word and the step. Two walks misaligned by an edit quickly resynchronize and stay
aligned, so a small number of edits leaves most positions of the two embeddings equal.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from kitstock.llm.words import GOLDEN_RATIO_64, mix64

SAMPLED_POSITIONS = 4

_TRIALS, _REPETITIONS_AT_A_TIME = 1000, 32


@dataclass(frozen=True)
class WalkHash:
    """Independent repetitions of the walk, each sampling its own positions. Arrays have shape (steps, repetitions)."""

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: int, repetitions: range) -> WalkHash:
        """Build the hash for sequences of length ``words``, using walks of ``2 * words`` steps."""
        steps = np.arange(1, 2 * words + 1, dtype=np.uint64)[:, None]
        seeds = mix64(steps * GOLDEN_RATIO_64 + mix64(np.array(repetitions, np.uint64)))
        sample_keys = mix64(seeds)
        is_sampled = sample_keys.argsort(axis=0).argsort(axis=0) < SAMPLED_POSITIONS
        return cls(
            seeds | np.uint64(1),
            np.where(is_sampled, mix64(sample_keys) | np.uint64(1), np.uint64(0)),
        )

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Hash the sampled positions for each row of word fingerprints and each repetition. A 0 terminates a row."""
        padded = np.pad(fingerprints, ((0, 0), (0, 1)))
        positions = np.repeat(
            np.arange(len(fingerprints))[:, None] * padded.shape[1],
            self.coins.shape[1],
            axis=1,
        )
        keys = np.tile(self.coins[0], (len(fingerprints), 1))
        for seeds, weights in zip(self.coins, self.weights):
            words = padded.take(positions)
            keys += words * weights
            positions += (words * seeds).view(np.int64) < 0
        return keys


@cache
def repetitions_for(words: int, edits: int, recall: float) -> int:
    """Estimate the repetitions needed to match a copy with ``edits`` random edits with probability ``recall``.

    The theoretical bounds are far too loose to use, so key collisions are measured on synthetic sequences
    generated from a fixed seed.
    """
    rng = np.random.default_rng([words, edits])
    originals = rng.integers(1, 2**64, (_TRIALS, words + edits), np.uint64)
    edited = np.array(
        [_apply_random_edits(row, words, edits, rng) for row in originals.tolist()],
        np.uint64,
    )
    repetitions_needed = np.full(_TRIALS, np.inf)
    unmatched = np.arange(_TRIALS)
    n_repetitions = 0
    while len(unmatched) > (1 - recall) * _TRIALS:
        hasher = WalkHash.of(
            words, range(n_repetitions, n_repetitions + _REPETITIONS_AT_A_TIME)
        )
        collisions = hasher.keys(originals[unmatched, :words]) == hasher.keys(
            edited[unmatched]
        )
        has_collision = collisions.any(axis=1)
        repetitions_needed[unmatched[has_collision]] = (
            n_repetitions + 1 + collisions[has_collision].argmax(axis=1)
        )
        unmatched = unmatched[~has_collision]
        n_repetitions = n_repetitions + _REPETITIONS_AT_A_TIME
    return int(
        min(
            np.quantile(repetitions_needed, recall, method="inverted_cdf"),
            n_repetitions,
        )
    )


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end position of the span of ``text`` closest to ``pattern``, the first if tied.

    Uses the bit-parallel algorithm of Myers (1999), which encodes a column of the distance matrix as two integers.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = column_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, word in enumerate(text, start=1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & column_mask
        vert_neg = horiz_pos << 1 & diag_zero & column_mask
        if distance < best[0]:
            best = distance, end
    return best


def _apply_random_edits(
    sequence: list[int], words: int, edits: int, rng: np.random.Generator
) -> list[int]:
    """Return the first ``words`` words after ``edits`` random substitutions, insertions or deletions among them."""
    for position in sorted(
        rng.choice(words, edits, replace=False).tolist(), reverse=True
    ):
        new_word = int(rng.integers(1, 2**63))
        sequence[position : position + 1] = (
            [new_word],
            [new_word, sequence[position]],
            [],
        )[new_word % 3]
    return sequence[:words]
