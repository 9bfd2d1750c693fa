"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard Similarity"
(2020). If no shingle repeats within a text, the similarity equals the standard Jaccard index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kitstock.llm.words import GOLDEN_RATIO_64, Words, ngram_hashes, mix64, ranges

# The shingle key and text index are packed into one integer, which sorts many times faster than two.
_KEY_BITS = 43
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles for a batch of texts, ordered by text. Each text's ``masses`` sum to 1.

    ``digests`` holds a 128-bit hash per text. Texts with the same multiset of shingles have the same digest.
    """

    owners: np.ndarray
    keys: np.ndarray
    masses: np.ndarray
    digests: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> Shingles:
        """Extract lowercase shingles of ``size`` words, weighted by frequency. A shorter text yields one shingle."""
        words = Words.split(pc.utf8_lower(texts))
        # Zero-pad each text so that a short text's shingle does not include words from the next text.
        padded = np.zeros(len(words.hashes) + len(texts) * size, np.uint64)
        padded[np.arange(len(words.hashes)) + words.owners * size] = words.hashes
        ngrams_per_text = np.maximum(words.counts - size + 1, words.counts > 0)
        ngrams = ngram_hashes(padded, size)[
            ranges(words.bounds[:-1] + np.arange(len(texts)) * size, ngrams_per_text)
        ]
        text_indices = np.repeat(np.arange(len(texts)), ngrams_per_text)

        digests = np.zeros((2, len(texts)), np.uint64)
        np.add.at(digests[0], text_indices, ngrams)
        np.add.at(digests[1], text_indices, mix64(ngrams))
        packed, counts = np.unique(
            text_indices.view(np.uint64) << _KEY_BITS | ngrams >> 64 - _KEY_BITS,
            return_counts=True,
        )
        text_indices = (packed >> _KEY_BITS).view(np.int64)
        return cls(
            text_indices,
            packed & np.uint64(2**_KEY_BITS - 1),
            counts / ngrams_per_text[text_indices],
            digests.view(np.int64),
        )

    def __len__(self) -> int:
        """Return the number of texts."""
        return self.digests.shape[1]

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return one row of shingle keys per text. Two texts match in a register with probability equal to their similarity.

        Each shingle generates arrivals from a Poisson process whose rate is its mass. Each arrival goes to a random
        register, which keeps the earliest shingle. A shingle stops once it can no longer improve any register of
        its text, so most shingles of a long text need only one arrival rather than one per register.
        """
        min_arrivals = np.full(len(self) * num_registers, np.inf)
        signatures = np.zeros(len(min_arrivals), np.uint64)
        active = np.arange(len(self.keys))
        unscaled_arrivals = np.zeros(len(self.keys))
        seeds, num_draws = mix64(self.keys), 0
        while len(active):
            draw_indices = np.arange(
                num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
            )
            draws = mix64(draw_indices[:, None] * GOLDEN_RATIO_64 + seeds[active])
            unscaled_arrivals = unscaled_arrivals - np.log(
                ((draws >> 20).view(np.int64) + 0.5) * 2.0**-44
            ).cumsum(axis=0)
            arrivals = unscaled_arrivals / self.masses[active]
            text_indices = self.owners[active]
            slots = text_indices * num_registers + (
                (draws & np.uint64(2**20 - 1)).view(np.int64) * num_registers >> 20
            )
            np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
            min_indices = np.nonzero(min_arrivals[slots] == arrivals)
            signatures[slots[min_indices]] = self.keys[active[min_indices[1]]]

            can_improve = (
                arrivals[-1]
                < min_arrivals.reshape(-1, num_registers).max(axis=1)[text_indices]
            )
            active = active[can_improve]
            unscaled_arrivals = unscaled_arrivals[-1, can_improve]
            num_draws = num_draws + len(draw_indices)
        return signatures.reshape(-1, num_registers)

    def buckets(self, bands: int, band_rows: int) -> np.ndarray:
        """Hash each band of each text's signature to an LSH bucket."""
        buckets = np.tile(mix64(np.arange(bands, dtype=np.uint64)), (len(self), 1))
        for row in np.split(self.signatures(bands * band_rows), band_rows, axis=1):
            buckets = mix64(buckets + row)
        return buckets.view(np.int64)

    def spanning_links(
        self, cluster_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of similar texts that form a spanning forest over the clusters in ``cluster_ids``.

        A pair is skipped only if it is already connected, or if the upper bound from its shared mass
        is below the threshold.
        """
        threshold = threshold - _ROUNDING_TOLERANCE
        cluster_ids = cluster_ids.copy()
        _, shingle_ids, doc_freqs = np.unique(
            self.keys, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        shingle_ids = shingle_ids[is_shared]
        masses = self.masses[is_shared]
        sizes = np.bincount(self.owners[is_shared], minlength=len(self))
        shared_mass = np.bincount(self.owners[is_shared], masses, len(self))
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(-shared_mass, kind="stable")[
            : np.count_nonzero(shared_mass >= threshold)
        ]

        for rank, left in enumerate(order):
            candidates = order[rank + 1 :]
            candidates = candidates[
                (cluster_ids[candidates] != cluster_ids[left])
                & (
                    _similarity_upper_bound(shared_mass[left], shared_mass[candidates])
                    >= threshold
                )
            ]
            if not len(candidates):
                continue
            left_slice = slice(starts[left], starts[left] + sizes[left])
            entries = ranges(starts[candidates], sizes[candidates])
            offsets = np.cumsum(sizes[candidates]) - sizes[candidates]
            left_masses = np.bincount(
                shingle_ids[left_slice], masses[left_slice], len(doc_freqs)
            )[shingle_ids[entries]]
            right_masses = np.where(left_masses > 0, masses[entries], 0)
            may_match = (
                _similarity_upper_bound(
                    np.add.reduceat(left_masses, offsets),
                    np.add.reduceat(right_masses, offsets),
                )
                >= threshold
            )
            for right, offset in zip(candidates[may_match], offsets[may_match]):
                pair_slice = slice(offset, offset + sizes[right])
                if (
                    cluster_ids[right] != cluster_ids[left]
                    and probability_jaccard(
                        left_masses[pair_slice], right_masses[pair_slice]
                    )
                    >= threshold
                ):
                    cluster_ids[cluster_ids == cluster_ids[right]] = cluster_ids[left]
                    yield left, right


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute probability Jaccard similarity from aligned shingle masses. Unshared shingles may be omitted."""
    common = np.flatnonzero((left > 0) & (right > 0))
    common = common[np.argsort(left[common] / right[common])]
    left, right = left[common], right[common]
    # In each shingle's denominator, the left text dominates for shingles with a higher ratio, the right for the rest.
    higher_ratio_mass = 1 - (np.cumsum(left) - left)
    lower_ratio_mass = 1 - right.sum() + (np.cumsum(right) - right)
    return float((1 / (higher_ratio_mass / left + lower_ratio_mass / right)).sum())


def _similarity_upper_bound(
    left_mass: np.ndarray, right_mass: np.ndarray
) -> np.ndarray:
    """Return the maximum possible similarity of two texts, given each text's mass on shared shingles."""
    return (
        left_mass
        * right_mass
        / np.maximum(
            left_mass + right_mass - left_mass * right_mass, _ROUNDING_TOLERANCE
        )
    )
