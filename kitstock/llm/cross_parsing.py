"""Ziv-Merhav cross-parsing: count the phrases in a greedy parse of a text against a reference text.

Each phrase is the longest prefix of the remaining text that occurs in the reference, or one byte if none does.
See Ziv and Merhav, "A Measure of Relative Entropy Between Individual Sequences" (1993).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kitstock.llm.words import ranges

LANE_BYTES, RUN_UP_BYTES = 256, 48

# Pads the last lane of each text. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class Lanes:
    """Texts split into fixed-length lanes for vectorized parsing. ``steps[i]`` holds byte ``i`` of every lane."""

    steps: np.ndarray
    owners: np.ndarray
    filled: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Lanes:
        lengths = np.diff(offsets)
        lane_counts = -(-lengths // LANE_BYTES)
        pad_lengths = lane_counts * LANE_BYTES - lengths
        is_text = np.ones(lane_counts.sum() * LANE_BYTES, bool)
        is_text[
            ranges(np.cumsum(lane_counts) * LANE_BYTES - pad_lengths, pad_lengths)
        ] = False
        lanes = np.full(len(is_text), _PADDING_BYTE, np.uint8)
        lanes[is_text] = data
        return cls(
            lanes.reshape(-1, LANE_BYTES).T.copy(),
            np.repeat(np.arange(len(lane_counts)), lane_counts),
            pad_lengths,
        )


@dataclass(frozen=True)
class CrossParser:
    """Suffix automaton of a reference, stored as a table in which a missing transition starts a new phrase.

    ``symbols`` maps each byte to its column, or to 0 if the byte is not in the reference. The first rows, one per
    column, are the states reached after the first byte of a phrase; entering one increments the phrase count.
    """

    symbols: np.ndarray
    moves: np.ndarray
    reference_bytes: int

    @classmethod
    def of(cls, reference: bytes) -> CrossParser:
        alphabet = sorted(set(reference))
        n_symbols = len(alphabet) + 1
        symbols = np.zeros(256, np.uint8)
        symbols[alphabet] = range(1, n_symbols)
        states = _build_suffix_automaton(
            symbols[np.frombuffer(reference, np.uint8)].tolist()
        )

        n_rows = n_symbols + len(states)
        transitions = np.tile(
            np.arange(n_symbols, dtype=np.min_scalar_type(n_rows)), (n_rows, 1)
        )
        for state, edges in enumerate(states, start=n_symbols):
            for symbol, target in edges.items():
                transitions[state, symbol] = n_symbols + target
        for symbol, target in states[0].items():
            transitions[symbol] = transitions[n_symbols + target]
        return cls(symbols, transitions, len(reference))

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Return the exact number of phrases in each text.

        Each lane starts in the end state of the previous one. Greedy parses synchronize quickly, so that state is
        predicted from a short warm-up, and mispredicted lanes are reparsed until all start states are correct.
        """
        steps = self.symbols.take(lanes.steps)
        non_final = np.flatnonzero(lanes.owners[1:] == lanes.owners[:-1])
        start_states = np.zeros(len(lanes.owners), self.moves.dtype)
        start_states[non_final + 1] = self._walk(steps[-RUN_UP_BYTES:], start_states)[
            0
        ][non_final]
        end_states, phrase_counts = self._walk(steps, start_states)
        while len(
            mispredicted := non_final[
                end_states[non_final] != start_states[non_final + 1]
            ]
            + 1
        ):
            start_states[mispredicted] = end_states[mispredicted - 1]
            end_states[mispredicted], phrase_counts[mispredicted] = self._walk(
                steps.take(mispredicted, axis=1), start_states[mispredicted]
            )
        return (
            np.bincount(lanes.owners, phrase_counts, len(lanes.filled)).astype(np.int64)
            - lanes.filled
        )

    def _walk(
        self, steps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = self.moves.ravel()
        n_symbols = self.moves.shape[1]
        visited = np.empty(steps.shape, transitions.dtype)
        flat_indices = np.empty(len(states), np.intp)
        for symbols, next_states in zip(steps, visited):
            np.multiply(states, np.intp(n_symbols), out=flat_indices)
            flat_indices += symbols
            states = transitions.take(flat_indices, out=next_states, mode="clip")
        return states, (visited < n_symbols).sum(axis=0, dtype=np.uint16)


def _build_suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions, using the online algorithm of Blumer et al. (1985). The initial state is 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        lengths.append(lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        lengths.append(lengths[state] + 1)
        suffix_links.append(suffix_links[target])
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions
