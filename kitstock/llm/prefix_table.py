"""Single-pass, left-to-right BPE encoding that avoids applying the merges explicitly.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair's text in isolation yields the same two tokens. Each prefix of a text therefore has a unique last token: among
the automaton's matches ending at that position, the one compatible with the last token of the preceding prefix.
Token ids are recovered by backtracking through this table of last tokens.

No piece spans a word boundary, so each word has its own table. Tables for short words are filled in vectorized
batches. The few long words would slow a batch down, so they stream through an Aho-Corasick automaton instead.
"""

from __future__ import annotations

import codecs
import math
import re
import sys
from collections.abc import Callable, Iterable
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pandas as pd

from kitstock.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    PieceModel,
    UnsupportedModelError,
)
from kitstock.llm.words import GOLDEN_RATIO_64, ranges

SPACE_MARK = "▁"

# Per-worker cache sizes for words and token pairs. They bound memory use and do not affect the token ids.
REMEMBERED_WORDS = 150_000
REMEMBERED_PAIRS = 100_000
_VERDICT_SLOT_BITS = 21

_LONG_WORD, _WORDS_AT_A_TIME = 48, 4096
_CODE_POINTS = sys.maxunicode + 1

# Table sentinel for the start of the text or an out-of-vocabulary character. Neither takes part in merges.
_BARRIER = -1

_REPLACE_EACH_BYTE = "kitstock.replace_each_byte"
codecs.register_error(_REPLACE_EACH_BYTE, lambda error: ("�", error.start + 1))


class _BoundedCache(dict):
    """Memoization cache for a single-argument function. All entries are evicted when it is full."""

    def __init__(self, function: Callable, capacity: int) -> None:
        self._function = function
        self._capacity = capacity

    def __missing__(self, key):
        if len(self) >= self._capacity:
            self.clear()
        self[key] = result = self._function(key)
        return result


class _PredicateCache:
    """Direct-mapped predicate cache for integer arrays. Each slot stores one key, with its result in the lowest bit."""

    def __init__(self, predicate: Callable[[int], bool]) -> None:
        self._test = predicate
        self._slots = np.full(1 << _VERDICT_SLOT_BITS, np.iinfo(np.int64).min)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _VERDICT_SLOT_BITS
        ).view(np.int64)
        entries = self._slots[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = np.fromiter(map(self._test, new_keys.tolist()), bool)
            self._slots[slots[misses]] = entries[misses] = (new_keys << 1 | results)[
                inverse
            ]
        return entries & 1 == 1


class _ArrayAutomaton:
    """Vectorized trie with one state per piece prefix. Matching starts from every position in the text at once."""

    def __init__(self, vocab: dict[str, int]) -> None:
        prefixes = sorted(
            {piece[: end + 1] for piece in vocab for end in range(len(piece))}
        )
        states = {
            prefix: state for state, prefix in enumerate(["", *prefixes], start=-1)
        }
        self._moves = pd.Index(
            [
                states[prefix[:-1]] * _CODE_POINTS + ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self._accepted = np.array([vocab.get(prefix, _BARRIER) for prefix in prefixes])

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and token id of every match. The last character must not occur in any piece."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        matches = []
        positions = np.arange(len(code_points))
        states = np.full(len(code_points), -1)
        while len(positions):
            states = self._moves.get_indexer(
                states * _CODE_POINTS + code_points[positions]
            )
            active = np.flatnonzero(states >= 0)
            positions = positions[active]
            states = states[active]
            accepting = np.flatnonzero(self._accepted[states] != _BARRIER)
            matches.append((positions[accepting], self._accepted[states[accepting]]))
            positions += 1
        ends, tokens = map(np.concatenate, zip(*matches))
        return ends, tokens


class PieceCodec:
    """Encoder and decoder whose output matches the sentencepiece library for the same model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._size = len(model.pieces)
        self._lengths = [len(piece) for piece in model.pieces]
        self._packed = [token.to_bytes(4, "little") for token in range(self._size)]
        # Use plain spaces instead of SPACE_MARK so Python can store most words with one byte per character.
        self._spelled = [piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        vocab = {
            self._spelled[token]: token
            for token, kind in enumerate(model.kinds)
            if kind == NORMAL
        }
        if not vocab.keys() >= set(" ".join(vocab)):
            raise UnsupportedModelError(
                "The model has pieces with characters that are no pieces themselves"
            )
        self._scores = {piece: model.scores[token] for piece, token in vocab.items()}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, token in vocab.items():
            self._automaton.add_word(piece, token)
        self._automaton.make_automaton()
        self._array_automaton = _ArrayAutomaton(vocab)

        self._surfaces = np.array(
            [self._surface(token) for token in range(self._size)], object
        )
        self._is_control = np.array(model.kinds) == CONTROL
        byte_tokens = [token for token, kind in enumerate(model.kinds) if kind == BYTE]
        self._packed_bytes = {
            self._surfaces[token][0]: self._packed[token] for token in byte_tokens
        }

        self._words = _build_word_pattern([piece for piece in vocab if len(piece) > 1])
        self._length_array = np.array(self._lengths)
        self._encoded: dict[str, bytes] = {}
        self._compatible = _BoundedCache(self._test_pair, REMEMBERED_PAIRS)
        self._are_compatible = _PredicateCache(self._test_pair)
        self._histories = _BoundedCache(self._merge_history, self._size)

    def encode(self, text: str, begin_and_end: bool = True) -> np.ndarray:
        return self.encode_all([text], begin_and_end)[0]

    def encode_all(
        self, texts: Iterable[str], begin_and_end: bool = True
    ) -> list[np.ndarray]:
        """Return the token ids for each text. Batching many short texts is much faster than encoding them one by one."""
        dummy_prefix = " " if self._model.adds_space else ""
        cache = self._encoded
        words_per_text = [
            (
                self._words.findall(dummy_prefix + text.replace(SPACE_MARK, " "))
                if text
                else []
            )
            for text in texts
        ]
        uncached = [
            word
            for word in set(chain.from_iterable(words_per_text))
            if word not in cache
        ]
        # Out-of-vocabulary characters are always single-character words, so the length check excludes them.
        batchable = [word for word in uncached if 1 < len(word) < _LONG_WORD]
        unbatched = {
            word: self._encode_word(word)
            for word in uncached
            if not 1 < len(word) < _LONG_WORD
        }
        for start in range(0, len(batchable), _WORDS_AT_A_TIME):
            words = batchable[start : start + _WORDS_AT_A_TIME]
            cache.update(zip(words, self._encode_side_by_side(words)))
        cache.update(unbatched)

        special_tokens = (
            self._packed[self._model.begin_id],
            self._packed[self._model.end_id],
        )
        bos, eos = special_tokens if begin_and_end else (b"", b"")
        encoded = [
            np.frombuffer(bos + b"".join(map(cache.__getitem__, words)) + eos, "<i4")
            for words in words_per_text
        ]
        for word in unbatched:
            del cache[word]
        if len(cache) > REMEMBERED_WORDS:
            cache.clear()
        return encoded

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode token ids, replacing each invalid UTF-8 byte with U+FFFD. Return None if any id is out of range."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._size:
            return None
        boundaries = [-1, *np.flatnonzero(self._is_control[ids]).tolist(), len(ids)]
        runs = [
            ids[left + 1 : right]
            for left, right in zip(boundaries, boundaries[1:])
            if left + 1 < right
        ]
        text = "".join(
            b"".join(self._surfaces[run].tolist()).decode(errors=_REPLACE_EACH_BYTE)
            for run in runs
        )
        has_dummy_prefix = (
            self._model.adds_space
            and runs
            and self._spelled[runs[0][0]].startswith(" ")
        )
        return text[1:] if has_dummy_prefix else text

    def _encode_side_by_side(self, words: list[str]) -> list[bytes]:
        """Vectorized :meth:`_encode_word` for in-vocabulary characters. Each step advances all words by one character."""
        # SPACE_MARK has been replaced in every piece, so it never matches and can separate the words.
        joined = SPACE_MARK.join(["", *words, ""])
        lengths = self._length_array
        padded_lengths = np.fromiter(map(len, words), np.int64) + 1
        ends, tokens = self._array_automaton.matches(joined)
        steps = ranges(np.zeros_like(padded_lengths), padded_lengths).astype(np.uint8)[
            ends
        ]
        last_token = np.full(len(joined), _BARRIER)
        for matches in np.split(
            np.argsort(steps, kind="stable"), np.cumsum(np.bincount(steps))
        ):
            end, token = ends[matches], tokens[matches]
            is_compatible = self._are_compatible(
                last_token[end - lengths[token]] * self._size + token
            )
            last_token[end[is_compatible]] = token[is_compatible]

        is_token_end = np.zeros(len(joined), bool)
        end = word_ends = np.cumsum(padded_lengths) - 1
        while len(end := end[last_token[end] != _BARRIER]):
            is_token_end[end] = True
            end = end - lengths[last_token[end]]
        packed = last_token[is_token_end].astype("<i4").tobytes()
        byte_offsets = 4 * np.cumsum(is_token_end)[word_ends]
        return [
            packed[start:stop] for start, stop in pairwise([0, *byte_offsets.tolist()])
        ]

    def _encode_word(self, word: str) -> bytes:
        lengths = self._lengths
        compatible = self._compatible
        vocab_size = self._size
        # ``last_token[i]`` is the final token of ``word[: i + 1]``. The extra slot is the sentinel at index -1.
        last_token = [_BARRIER] * (len(word) + 1)
        resolved_end = -1
        for end, token in self._automaton.iter(word):
            if (
                end != resolved_end
                and compatible[last_token[end - lengths[token]] * vocab_size + token]
            ):
                last_token[end], resolved_end = token, end

        reversed_ids, end = [], len(word) - 1
        while end >= 0:
            if (token := last_token[end]) == _BARRIER:
                reversed_ids.extend(
                    self._packed_bytes[byte] for byte in reversed(word[end].encode())
                )
                end -= 1
            else:
                reversed_ids.append(self._packed[token])
                end -= lengths[token]
        return b"".join(reversed_ids[::-1])

    def _test_pair(self, pair_key: int) -> bool:
        """Replay both tokens' merges and return True if no merge across their boundary takes priority."""
        left_token, right_token = divmod(pair_key, self._size)
        right_history = self._histories[right_token]
        if left_token == _BARRIER or not right_history:
            return bool(right_history)
        left_history = self._histories[left_token]
        left_step = right_step = 0
        while True:
            _, left_symbol, left_score = left_history[left_step]
            right_symbol, _, right_score = right_history[right_step]
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            # The highest-scoring pair merges first; ties go to the leftmost pair.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _merge_history(self, token: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) per step, or [] if merges cannot produce the token."""
        symbols, history = list(self._spelled[token]), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return history if len(symbols) == 1 else []
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]

    def _surface(self, token: int) -> bytes:
        piece = self._spelled[token]
        kind = self._model.kinds[token]
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return (self._model.unknown_surface if kind == UNKNOWN else piece).encode()


def _build_word_pattern(merged_pieces: list[str]) -> re.Pattern:
    """Build a pre-tokenization regex that splits only where no piece can span, so words encode independently."""
    word_chars = {
        character for piece in merged_pieces for character in piece.lstrip(" ")
    }
    char_class = f"[{re.escape(''.join(sorted(word_chars)))}]" if word_chars else "(?!)"
    return re.compile(f" +{char_class}*|{char_class}+|.", re.DOTALL)
