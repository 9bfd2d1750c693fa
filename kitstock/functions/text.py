"""Case- and accent-insensitive text matching.

Tables are joined on a normalized key rather than a collated column: a plain string is fast to hash, sort and
broadcast, and can be persisted. Results always preserve the original spelling.
"""

from __future__ import annotations

import operator
import unicodedata
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
KeyFunction = Callable[[ColumnOrName], Column]

# Unicode blocks for Latin, Greek, Cyrillic and kana letters, and their combining accents.
_LETTER_BLOCKS = (
    range(0x00C0, 0x0250),
    range(0x0370, 0x0500),
    range(0x1E00, 0x2000),
    range(0x3040, 0x3100),
)
_COMBINING_ACCENTS = "".join(
    map(chr, chain(range(0x0300, 0x0370), range(0x3099, 0x309B)))
)


def _strip_accent(letter: str) -> str:
    """Remove a letter's accent. Strokes and final sigma have no Unicode decomposition, so they are mapped by name."""
    name = unicodedata.name(unicodedata.normalize("NFD", letter)[0])
    try:
        return unicodedata.lookup(
            name.removesuffix(" WITH STROKE").replace("FINAL ", "")
        )
    except KeyError:
        return letter


_LOWERCASE_LETTERS = (
    letter
    for letter in map(chr, chain(*_LETTER_BLOCKS))
    if letter.isalpha() and letter == letter.lower()
)
_ACCENTED_LETTERS = "".join(
    letter for letter in _LOWERCASE_LETTERS if _strip_accent(letter) != letter
)
_UNACCENTED_LETTERS = "".join(map(_strip_accent, _ACCENTED_LETTERS))
_ACCENT_FOLDING_TABLE = str.maketrans(
    _ACCENTED_LETTERS, _UNACCENTED_LETTERS, _COMBINING_ACCENTS
)


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def fold(text: ColumnOrName) -> Column:
    """Normalize text to a lowercase, accent-free join key. Whitespace and punctuation are preserved."""
    text = as_column(text)
    lower = F.lower(text)
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, lower).otherwise(
        F.translate(lower, _ACCENTED_LETTERS + _COMBINING_ACCENTS, _UNACCENTED_LETTERS)
    )


def fold_literal(text: str) -> str:
    """Apply the :func:`fold` normalization to a Python string, such as a setting or search term."""
    return text.lower().translate(_ACCENT_FOLDING_TABLE)


def collated(text: ColumnOrName) -> Column:
    """Apply the default case- and accent-insensitive Unicode collation, for linguistic sort order.

    As a join key it is slower than :func:`fold` and matches more: ``ß`` equals ``ss``, and ``æ`` equals ``ae``.
    """
    return F.collate(text, "UNICODE_CI_AI")


def contains_any(key: Column, tokens: Iterable[str]) -> Column:
    """Return whether a normalized string contains any of the tokens; false if ``tokens`` is empty."""
    conditions = [key.contains(fold_literal(token)) for token in tokens]
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def contains_all(key: Column, tokens: Iterable[str]) -> Column:
    """Return whether a normalized string contains every token, in any order; true if ``tokens`` is empty."""
    conditions = [key.contains(fold_literal(token)) for token in tokens]
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def is_named(text: ColumnOrName) -> Column:
    """Return whether a string is neither null nor empty. The result is never null."""
    return null_to_empty(text) != ""
