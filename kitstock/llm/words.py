"""Vectorized word tokenization and 64-bit hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word indices span the batch: text ``i`` has ``bounds[i]`` up to ``bounds[i + 1]``.

    ``data`` holds the concatenated UTF-8 texts, each followed by a space; text ``i`` starts at ``offsets[i]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    in_word: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace without normalizing. A null text has no words."""
        data, offsets = _to_terminated_buffer(texts)
        return cls(
            data, offsets, (data != SPACE) & (data - np.uint8(0x09) > 0x0D - 0x09)
        )

    @classmethod
    def plain(cls, texts: pa.Array, digits: bool = True) -> Words:
        """Lowercase and tokenize on whitespace and punctuation. If ``digits`` is false, digits are delimiters too."""
        data, offsets = _to_terminated_buffer(pc.utf8_lower(texts))
        in_word = (data >= 0x80) | (data - np.uint8(ord("a")) < 26)
        if digits:
            in_word |= data - np.uint8(ord("0")) < 10
        # U+0080 to U+00BF are the Latin-1 symbols; U+2000 to U+207F and U+3000 to U+303F are spaces and punctuation.
        lead2 = np.flatnonzero(data == 0xC2)
        lead3 = np.flatnonzero(data >> 1 == 0xE2 >> 1)
        lead3 = lead3[
            (data[lead3 + 1] == 0x80)
            | ((data[lead3] == 0xE2) & (data[lead3 + 1] == 0x81))
        ]
        in_word[np.concatenate([lead2, lead2 + 1, lead3, lead3 + 1, lead3 + 2])] = False
        return cls(data, offsets, in_word)

    @cached_property
    def _edges(self) -> np.ndarray:
        return (
            np.flatnonzero(np.diff(self.in_word, prepend=False)).reshape(-1, 2).T.copy()
        )

    @property
    def starts(self) -> np.ndarray:
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        return self._edges[1]

    @cached_property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word. Short words are hashed in vectorized passes over 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
            if not len(pending):
                break
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the first word index of every sliding window of ``size`` words that fits within one text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and each text's offset into it."""
        keep_mask = self.in_word.copy()
        keep_mask[1:] |= self.in_word[:-1]
        offsets = self.offsets - np.searchsorted(
            np.flatnonzero(~keep_mask), self.offsets
        )
        return np.where(self.in_word, self.data, np.uint8(SPACE))[keep_mask], offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ values >> 30) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word. N-grams near the end are truncated."""
    ngrams = hashes.copy()
    for offset in range(1, size):
        ngrams *= GOLDEN_RATIO_64
        ngrams[:-offset] += hashes[offset:]
    return mix64(ngrams)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def _to_terminated_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    joined = pc.binary_join_element_wise(
        texts.cast(pa.large_string()), empty, space, null_handling="replace"
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(joined) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets
