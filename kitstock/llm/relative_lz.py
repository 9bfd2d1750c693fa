"""Relative Lempel-Ziv parsing of word sequences against a reference block indexed by a suffix array.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes" (2010).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import repeat
from os.path import commonprefix

_UNKNOWN_WORD_CHAR = "\0"


class ReferenceBlock:
    """Suffix index that encodes each distinct word as one character, so sequences slice and compare as strings."""

    def __init__(self, words: Sequence[str]) -> None:
        self._letters = {
            word: chr(code_point)
            for code_point, word in enumerate(dict.fromkeys(words), start=1)
        }
        text = self._spell(words)
        self._suffixes = sorted(text[start:] for start in range(len(text)))

    def repeated_spans(
        self, words: Sequence[str], window: int, is_self_reference: bool = False
    ) -> Iterator[tuple[int, int]]:
        """Yield spans that together cover exactly the ``window``-word sequences that also occur in the block.

        Set ``is_self_reference`` when matching the block against itself, so that only earlier occurrences count.

        The input is parsed greedily into the longest factors that occur in the block. A repeated window is either
        contained in one factor or crosses the boundary between two. In the latter case it starts after the first
        factor starts and ends before the second ends, or one of them would have been longer. Only those start
        positions are checked.
        """
        text = self._spell(words)
        prev_boundary = boundary = 0
        while boundary < len(text):
            length = (
                self._longest_match(text[boundary:], is_self_reference)
                if text[boundary] != _UNKNOWN_WORD_CHAR
                else 0
            )
            if length >= window:
                yield boundary, boundary + length
            for start in range(
                max(prev_boundary, boundary - window) + 1,
                min(boundary, boundary + length - window + 1),
            ):
                if (
                    match_length := self._longest_match(text[start:], is_self_reference)
                ) >= window:
                    yield start, start + match_length
            prev_boundary = boundary
            boundary = boundary + max(length, 1)

    def _longest_match(self, query: str, earlier_only: bool) -> int:
        """Return the longest prefix match length. Only the two eligible suffixes sorted around ``query`` matter."""
        suffixes = self._suffixes
        length_threshold = len(query) if earlier_only else 0
        insertion_point = bisect_left(suffixes, query)
        longest = 0
        for ranks in range(insertion_point - 1, -1, -1), range(
            insertion_point, len(suffixes)
        ):
            for rank in ranks:
                if len(suffixes[rank]) > length_threshold:
                    longest = max(longest, len(commonprefix([query, suffixes[rank]])))
                    break
        return longest

    def _spell(self, words: Sequence[str]) -> str:
        return "".join(map(self._letters.get, words, repeat(_UNKNOWN_WORD_CHAR)))
